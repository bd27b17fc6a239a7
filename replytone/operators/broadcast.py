"""Broadcasting only behind a size check.

A side is broadcast when a bounded count proves it has at most ``max_rows``
rows; otherwise the join is left to the planner (sort-merge with adaptive skew
handling). The count reads at most ``max_rows + 1`` rows of that side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two million single-bigint keys stay well under a hundred megabytes as a hash relation.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, reading no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it provably has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df
