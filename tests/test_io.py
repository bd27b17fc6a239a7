"""Round trips through the sources and sinks, each in a new folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from replytone import jobs
from replytone.sources import archive as AR
from replytone.sources.csv_io import csv_line, join_array, scan_csv_multiline, scan_csv_schema, write_csv, write_lines
from replytone.sources.csv_lines import read_raw_lines
from replytone.sources.tables import Tables
from tests.conftest import tables


def test_report_csv_round_trip_with_header(spark, scratch):
    report = jobs.reply_sentiment_report(spark, tables("sf0.01"))
    write_csv(report, f"{scratch}/report", header=True)
    back = scan_csv_schema(spark, f"{scratch}/report", report.schema, header=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in report.collect())
    first = next(f for f in sorted(os.listdir(f"{scratch}/report")) if f.startswith("part"))
    with open(f"{scratch}/report/{first}", encoding="utf-8") as fh:
        assert fh.readline().strip() == "date_utc,anchor_id,replies_count,positive,negative"


def test_scores_csv_in_fixed_file_count(spark, scratch):
    scores = jobs.score_replies(spark, tables("sf0.01")).select("reply_id", join_array("labels").alias("labels"))
    write_csv(scores, f"{scratch}/scores", partitions=16)
    assert len([f for f in os.listdir(f"{scratch}/scores") if f.startswith("part")]) == 16
    back = scan_csv_schema(spark, f"{scratch}/scores", "reply_id bigint, labels string")
    assert back.count() == scores.count()


def test_cleaned_replies_written_as_valid_csv(spark, scratch):
    replies = jobs.clean_replies(spark, tables("odd"))
    write_lines(replies, ["anchor_id", "reply_id", "text"], f"{scratch}/lines")
    back = scan_csv_schema(spark, f"{scratch}/lines", replies.schema)
    # Empty text is written as "" and read back as empty; nothing else changes.
    norm = back.withColumn("text", F.coalesce("text", F.lit("")))
    assert sorted(tuple(r) for r in norm.collect()) == sorted(tuple(r) for r in replies.collect())


def test_replies_with_line_breaks_keep_their_rows(spark, scratch):
    replies = jobs.extract_replies(spark, tables("sf0.001"))
    assert replies.where(F.col("text").contains("\n")).count()
    write_lines(replies, replies.columns, f"{scratch}/replies")
    back = scan_csv_schema(spark, f"{scratch}/replies", replies.schema, multiline=True)
    plain = [df.withColumn("text", F.coalesce("text", F.lit(""))) for df in (back, replies)]
    assert sorted(map(tuple, plain[0].collect())) == sorted(map(tuple, plain[1].collect()))


def test_multiline_question_csv(spark, scratch):
    questions = Tables(spark, tables("sf0.01")).questions.select("id", "title", "body")
    write_csv(questions, f"{scratch}/q", header=True)
    back = scan_csv_multiline(spark, f"{scratch}/q", "id bigint, title string, body string", partitions=4)
    norm = back.withColumn("body", F.when(F.col("body") == "", None).otherwise(F.col("body")))
    src = questions.withColumn("body", F.when(F.col("body") == "", None).otherwise(F.col("body")))
    assert sorted(tuple(r) for r in norm.collect()) == sorted(tuple(r) for r in src.collect())
    inferred = scan_csv_multiline(spark, f"{scratch}/q")
    assert inferred.count() == questions.count()


def test_raw_lines_round_trip(spark, scratch):
    lines = Tables(spark, tables("sf0.001")).landing_lines
    names = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").limit(6).collect()]
    os.makedirs(f"{scratch}/raw")
    for i, name in enumerate(names):
        body = [r.line for r in lines.where(F.col("file_name") == name).orderBy("line_no").collect()]
        with open(f"{scratch}/raw/f{i}.csv", "w", encoding="utf-8") as fh:
            fh.write("\n".join(body) + "\n")
    back = read_raw_lines(spark, f"{scratch}/raw")
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in back.collect())
    # The byte-order mark that some files start with is no part of their text.
    want = sorted((f"f{names.index(r.file_name)}.csv", r.line_no, r.line.removeprefix("\ufeff"))
                  for r in lines.where(F.col("file_name").isin(names)).collect())
    assert got == want


def test_csv_line_quotes_and_keeps_spaces(spark):
    df = spark.createDataFrame([(1, ' a,"b" ')], "id int, t string")
    assert df.select(csv_line(["id", "t"])).first()[0] == '1," a,""b"" "'


def test_partitioned_archive_round_trip_and_pruning(spark, scratch):
    tweets = Tables(spark, tables("sf0.001")).tweets
    AR.write_partitioned(tweets, f"{scratch}/arch")
    back = AR.read_partitioned(spark, f"{scratch}/arch", tweets.schema)
    assert sorted(tuple(r) for r in back.select(*tweets.columns).collect()) == sorted(
        tuple(r) for r in tweets.collect())
    day = tweets.select("search_since").first()[0]
    pruned = back.where(F.col("search_since") == F.lit(day))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "search_since" in plan
    files = AR.files_of(pruned).collect()
    assert files and all(f"search_since={day}" in r.file for r in files)
    assert pruned.count() == tweets.where(F.col("search_since") == F.lit(day)).count()


def test_compaction_keeps_rows_and_source(spark, scratch):
    tweets = Tables(spark, tables("sf0.001")).tweets
    tweets.repartition(40).write.parquet(f"{scratch}/parts")
    before = sorted(os.listdir(f"{scratch}/parts"))
    out = AR.compact_parts(spark, f"{scratch}/parts", f"{scratch}/one", 1).first()
    assert (out.output_files, out.rows) == (1, tweets.count())
    assert sorted(os.listdir(f"{scratch}/parts")) == before
    back = spark.read.parquet(f"{scratch}/one")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in tweets.collect())
    sized = AR.compact_parts(spark, f"{scratch}/parts", f"{scratch}/auto", None).first()
    assert sized.output_files == 1


def test_partitioned_archive_job(spark):
    out = jobs.write_partitioned_archive(spark, tables("sf0.001"))
    assert out.agg(F.sum("rows")).first()[0] == Tables(spark, tables("sf0.001")).tweets.count()


def test_compaction_can_make_more_files_than_the_scan_has_partitions(spark, scratch):
    from replytone.sources.archive import compact_parts
    spark.range(5000).coalesce(2).write.parquet(f"{scratch}/few")
    for n in (1, 100):
        assert tuple(compact_parts(spark, f"{scratch}/few", f"{scratch}/{n}", n).first()) == (n, 5000)
