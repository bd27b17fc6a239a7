"""Shared pieces of the streaming jobs: file sources, state store and batch runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (off-heap, incrementally checkpointed) unless set otherwise."""
    if not spark.conf.get(STATE_PROVIDER_KEY, None) or \
            spark.conf.get(STATE_PROVIDER_KEY).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def parquet_file_stream(spark: SparkSession, folder: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` as a stream; each file is read once, whole."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def text_file_stream(spark: SparkSession, folder: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """New raw text files of ``folder`` as a stream of whole files (``value``) with their path."""
    from pyspark.sql import functions as F
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(F.col("_metadata.file_path").alias("file_name"), "value")


def append_changes(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink appending each batch's changed rows, tagged with the batch id.

    Nothing is ever removed: the table is a change log, and the current value
    of a key is its row from the latest batch (:func:`latest_values`). A batch
    replayed after a failure appends identical rows under the same id, so
    reading stays exact.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import functions as F
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return sink


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one while nothing has been written to it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_values(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Current value per key of a change-log table written by :func:`append_changes`.

    ``schema`` is that of the table, for when nothing has been written yet.
    """
    from pyspark.sql import functions as F
    changes = read_or_empty(spark, path, schema + ", batch_id bigint")
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_available(query: StreamingQuery, timeout_s: int | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input and stop; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
