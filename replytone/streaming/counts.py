"""Per-anchor label counts and daily keyword volume, maintained as archive files stream in.

Archive files arrive in a folder as Parquet, each search file whole. Both
jobs deduplicate in streaming state (RocksDB), so a post or reply seen again
in a later file adds nothing, and no watermark is used: a file arriving
arbitrarily late still counts. Each micro-batch appends the keys whose counts
changed to a change-log table (nothing is rewritten or removed), and the
current counts are the latest row per key; the checkpoint makes a restart
resume exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from replytone.functions.times import valid_date
from replytone.operators.aggregates import count_sentiment
from replytone.plans.report import FOUNDER, Scorer, extract_replies
from replytone.streaming.common import (append_changes, latest_values, parquet_file_stream, run_available,
                                        use_rocksdb_state)


def _start(counts: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = (counts.writeStream.outputMode("update").foreachBatch(append_changes(table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_reply_counts(spark: SparkSession, archive_dir: str, schema: StructType, timeline: DataFrame,
                       scorer: Scorer, table_dir: str, checkpoint_dir: str, account: str = FOUNDER,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start keeping positive/negative label counts per anchor up to date in ``table_dir``."""
    use_rocksdb_state(spark)
    posts = parquet_file_stream(spark, archive_dir, schema, max_files_per_trigger)
    replies = extract_replies(posts, timeline, account).where(F.col("text").isNotNull())
    triples = scorer.labels(replies, "text", "labels").select("reply_id", "anchor_id", "labels")
    return _start(count_sentiment(triples.dropDuplicates(["reply_id", "anchor_id", "labels"])),
                  table_dir, checkpoint_dir, available_now)


def stream_reply_counts(spark: SparkSession, archive_dir: str, schema: StructType, timeline: DataFrame,
                        scorer: Scorer, table_dir: str, checkpoint_dir: str, account: str = FOUNDER,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold every unseen archive file into the counts, then return the counts table."""
    run_available(start_reply_counts(spark, archive_dir, schema, timeline, scorer, table_dir,
                                     checkpoint_dir, account, max_files_per_trigger))
    return latest_values(spark, table_dir, ["anchor_id"], "anchor_id bigint, positive bigint, negative bigint")


def start_keyword_volume(spark: SparkSession, archive_dir: str, schema: StructType, table_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start keeping distinct posts per ``(day, search_keyword)`` up to date in ``table_dir``."""
    use_rocksdb_state(spark)
    posts = parquet_file_stream(spark, archive_dir, schema, max_files_per_trigger)
    days = (posts.select(valid_date("date").alias("day"), "search_keyword", "id")
            .where(F.col("day").isNotNull()).dropDuplicates(["day", "search_keyword", "id"]))
    counts = days.groupBy("day", "search_keyword").agg(F.count(F.lit(1)).alias("posts"))
    return _start(counts, table_dir, checkpoint_dir, available_now)


def stream_keyword_volume(spark: SparkSession, archive_dir: str, schema: StructType, table_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold every unseen archive file into the daily volume, then return the volume table."""
    run_available(start_keyword_volume(spark, archive_dir, schema, table_dir, checkpoint_dir,
                                       max_files_per_trigger))
    return latest_values(
        spark, table_dir, ["day", "search_keyword"], "day date, search_keyword string, posts bigint")
