"""Time windows and ranked top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_day_windows(df: DataFrame, ts: str, size_days: int = 2, step_days: int = 1) -> DataFrame:
    """Add ``window_start``/``window_end`` for each half-open sliding day window holding ``ts``.

    With the defaults each instant lies in two windows, the scraper's two-day
    search spans starting at every UTC midnight.
    """
    w = F.window(F.col(ts), f"{size_days} days", f"{step_days} day")
    return df.select("*", w.alias("_w")).select(
        *df.columns, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per group and a large
    group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k, planned as a distributed top-k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
