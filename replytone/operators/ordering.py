"""Sorting at sinks, repeatable previews and repartitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_by_text_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total order on the keys compared as text (so '10' sorts before '9'), as a text sink needs."""
    return df.orderBy(*[F.col(k).cast("string") for k in keys])


def sort_by_line(df: DataFrame) -> DataFrame:
    """Total order on each row's whole comma-joined line."""
    line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    return df.orderBy(line)


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows under a fixed order, with their position."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    from replytone.operators.windows import top_k
    return top_k(df, cols, n, rank_col="position")


def show_preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 20) -> None:
    """Print the first ``n`` rows untruncated."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    df.orderBy(*cols).show(n, truncate=False)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin repartition into ``n`` partitions (spreads rows before expensive scoring)."""
    return df.repartition(n)


def rebalance_at_least(df: DataFrame, n: int) -> DataFrame:
    """Spread rows over at least ``n`` partitions; an input with more keeps its partitioning."""
    if df.isStreaming or df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n)


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per partition, to inspect a layout."""
    return df.groupBy(F.spark_partition_id().alias("partition")).count()


def spread(df: DataFrame, per_core: int = 2) -> DataFrame:
    """Spread a small input over the cluster's cores before CPU-heavy row work.

    A scan of few, large splits (a single row group, one text file) would
    otherwise parse or score every row in one or two tasks. When the input
    already has at least as many partitions as cores, nothing is added, so a
    large input keeps its scan partitioning and pays no shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores * per_core)
