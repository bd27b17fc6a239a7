"""Archive layout: partitioned writes, partition-pruned reads and compaction."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMNS = ("year", "search_since", "search_keyword")
TARGET_FILE_BYTES = 512 * 1024 * 1024


def with_partition_columns(posts: DataFrame) -> DataFrame:
    """Add ``year``: the year of the search window start."""
    return posts.withColumn("year", F.year("search_since"))


def write_partitioned(posts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the archive as Parquet partitioned by year, window start and keyword.

    A rebalance hint lets adaptive execution split a hot partition over
    several tasks and merge small ones, instead of one writer per key.
    """
    data = with_partition_columns(posts).hint("rebalance", *PARTITION_COLUMNS)
    data.write.mode(mode).partitionBy(*PARTITION_COLUMNS).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned archive back with the archive's own schema plus ``year``.

    Filters on ``year``, ``search_since`` or ``search_keyword`` prune whole
    folders before any file is opened.
    """
    full = T.StructType([*schema.fields, T.StructField("year", T.IntegerType(), True)])
    return spark.read.schema(full).parquet(path)


def partition_counts(df: DataFrame) -> DataFrame:
    """Rows per ``(year, search_since, search_keyword)``."""
    return df.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def files_of(df: DataFrame) -> DataFrame:
    """Distinct data files a DataFrame was read from."""
    return df.select(F.col("_metadata.file_path").alias("file")).distinct()


def compact_parts(spark: SparkSession, src: str, dst: str, n: int | None = 1, fmt: str = "parquet",
                  target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the files under ``src`` as ``n`` files in the new folder ``dst``; ``src`` is kept.

    With ``n=None`` the file count follows the input size (``target_file_bytes``
    per file). Returns one row ``(output_files, rows)`` read back from ``dst``.
    """
    data = spark.read.format(fmt).load(src)
    if n is None:
        n = max(1, math.ceil(input_bytes(data) / target_file_bytes))
    # Merging partitions can't make more of them.
    data = data.coalesce(n) if data.rdd.getNumPartitions() >= n else data.repartition(n)
    data.write.mode("errorifexists").format(fmt).save(dst)
    back = spark.read.format(fmt).load(dst)
    files = files_of(back).agg(F.count(F.lit(1)).alias("output_files"))
    rows = back.agg(F.count(F.lit(1)).alias("rows"))
    both = files.select(F.lit(1).alias("_k"), "output_files").join(
        rows.select(F.lit(1).alias("_k"), "rows"), "_k")
    return both.select(F.col("output_files").cast("bigint"), F.col("rows").cast("bigint"))


def input_bytes(df: DataFrame) -> int:
    """Size in bytes of the files a scan reads, from the optimizer's statistics."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
