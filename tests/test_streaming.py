"""Streaming jobs fed in waves, restarted from their checkpoints, against the batch jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from replytone.functions.times import valid_date
from replytone.operators.sentiment import LexiconScorer
from replytone.plans import report as R
from replytone.sources.tables import Tables
from replytone.streaming import counts as SC
from replytone.streaming import ingest as SI
from tests.conftest import tables


def land_in_waves(df, key: str, folder: str, waves: int = 2):
    """Write rows so each value of ``key`` lands whole in one file, one append per wave.

    Yields after each wave so the caller can run the job between arrivals.
    """
    wave = F.pmod(F.xxhash64(key), F.lit(waves))
    for w in range(waves):
        df.where(wave == w).repartition(3, key).write.mode("append").parquet(folder)
        yield w


def _ensure(folder: str, i: int) -> str:
    import os
    os.makedirs(folder, exist_ok=True)
    return f"{folder}/file-{i}.csv"


def test_stream_reply_counts_equals_batch(spark, scratch):
    t = Tables(spark, tables("sf0.01"))
    tweets, timeline, scorer = t.tweets, t.timeline, LexiconScorer(t.lexicon)
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    for _ in land_in_waves(tweets, "source_file", landing):
        SC.stream_reply_counts(spark, landing, tweets.schema, timeline, scorer, table, ckpt, max_files_per_trigger=3)
    out = SC.stream_reply_counts(spark, landing, tweets.schema, timeline, scorer, table, ckpt)
    batch = R.count_reply_sentiment(R.attach_reply_scores(R.extract_replies(tweets, timeline), scorer))
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in batch.collect())


def test_stream_keyword_volume_counts_late_files(spark, scratch):
    tweets = Tables(spark, tables("sf0.01")).tweets
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    # Newer files first, the oldest last: nothing is dropped for arriving late.
    year = F.regexp_extract("source_file", r"^(20[0-9]{2})", 1).cast("int")
    for part in (tweets.where(year >= 2016), tweets.where(year < 2016)):
        part.repartition(3, "source_file").write.mode("append").parquet(landing)
        SC.stream_keyword_volume(spark, landing, tweets.schema, table, ckpt, max_files_per_trigger=2)
    out = SC.stream_keyword_volume(spark, landing, tweets.schema, table, ckpt)
    batch = (tweets.select(valid_date("date").alias("day"), "search_keyword", "id").where(F.col("day").isNotNull())
             .groupBy("day", "search_keyword").agg(F.countDistinct("id").alias("posts")))
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in batch.collect())


def test_change_log_reads_latest_and_tolerates_replays(spark, scratch):
    from replytone.streaming.common import append_changes, latest_values
    sink = append_changes(f"{scratch}/log")
    sink(spark.createDataFrame([(1, 2, 0), (2, 1, 1)], "anchor_id bigint, positive bigint, negative bigint"), 0)
    batch1 = spark.createDataFrame([(1, 5, 1)], "anchor_id bigint, positive bigint, negative bigint")
    sink(batch1, 1)
    sink(batch1, 1)  # a replay of the same batch after a failure
    got = sorted(tuple(r) for r in latest_values(
        spark, f"{scratch}/log", ["anchor_id"], "anchor_id bigint, positive bigint, negative bigint").collect())
    assert got == [(1, 5, 1), (2, 1, 1)]


def test_streams_start_before_anything_has_landed(spark, scratch):
    import os
    t = Tables(spark, tables("sf0.001"))
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    scorer = LexiconScorer(t.lexicon)
    archive = t.tweets.schema
    results = [
        SI.ingest_incremental(spark, landing, f"{scratch}/a", f"{scratch}/ca"),
        SI.stream_ingest_audit(spark, landing, f"{scratch}/b", f"{scratch}/cb"),
        SC.stream_reply_counts(spark, landing, archive, t.timeline, scorer, f"{scratch}/c", f"{scratch}/cc"),
        SC.stream_keyword_volume(spark, landing, archive, f"{scratch}/d", f"{scratch}/cd")]
    assert [r.count() for r in results] == [0] * 4
    assert results[1].columns == ["status", "language", "lines"]
