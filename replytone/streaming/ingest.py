"""Incremental ingest of landed files, and a running audit of line outcomes.

The landing collector writes each landed CSV file either as raw text or as
a Parquet table of its lines ``(file_name, line_no, line)``. The ingest job
parses records exactly like the batch ingest, appends them to a Parquet
table through Spark's exactly-once file sink, and keeps a checkpoint so a
restart reads only unseen files and a rerun without new files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from replytone.plans.ingest import audit_ingest
from replytone.schemas import LANDING_LINE_SCHEMA
from replytone.sources.csv_lines import parse_records
from replytone.streaming.common import (append_changes, latest_values, parquet_file_stream, read_or_empty, run_available,
                                        text_file_stream, use_rocksdb_state)


def landed_lines(spark: SparkSession, landing_dir: str, fmt: str = "lines",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``(file_name, line_no, line)`` from a landing folder.

    ``fmt='lines'`` reads Parquet line tables; ``fmt='text'`` reads raw CSV
    files whole and numbers their lines.
    """
    if fmt == "lines":
        return parquet_file_stream(spark, landing_dir, LANDING_LINE_SCHEMA, max_files_per_trigger)
    files = text_file_stream(spark, landing_dir, max_files_per_trigger)
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return (files.select("file_name", F.posexplode(F.split(body, "\n")).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                    F.regexp_replace("line", r"\r\z", "").alias("line")))


def start_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                 fmt: str = "lines", max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start appending parsed records of newly landed files to the Parquet table ``table_dir``."""
    records = parse_records(landed_lines(spark, landing_dir, fmt, max_files_per_trigger))
    writer = (records.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", table_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_incremental(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                       fmt: str = "lines", max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every file not yet seen by ``checkpoint_dir``, then return the table."""
    run_available(start_ingest(spark, landing_dir, table_dir, checkpoint_dir, fmt, max_files_per_trigger))
    records = parse_records(spark.createDataFrame([], LANDING_LINE_SCHEMA))
    return read_or_empty(spark, table_dir, records.schema)


def start_ingest_audit(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                       fmt: str = "lines", max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start keeping line counts per ``(status, language)`` up to date in the change log ``table_dir``."""
    use_rocksdb_state(spark)
    counts = audit_ingest(landed_lines(spark, landing_dir, fmt, max_files_per_trigger))
    writer = (counts.writeStream.outputMode("update").foreachBatch(append_changes(table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_ingest_audit(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        fmt: str = "lines", max_files_per_trigger: int | None = None) -> DataFrame:
    """Update the audit counts with every unseen landed file, then return the counts table."""
    run_available(start_ingest_audit(spark, landing_dir, table_dir, checkpoint_dir, fmt,
                                     max_files_per_trigger))
    return latest_values(spark, table_dir, ["status", "language"], "status string, language string, lines bigint")
