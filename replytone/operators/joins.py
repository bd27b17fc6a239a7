"""Joins between replies, scores and anchors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replytone.operators.broadcast import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small


def semi_join_small(big: DataFrame, small_keys: DataFrame, big_key: str, small_key: str,
                    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``big`` whose ``big_key`` is among ``small_keys``; duplicates of ``big`` survive.

    The key side is broadcast when it provably fits, so the big side is
    filtered in its scan stage without a shuffle; otherwise a shuffled semi
    join is planned.
    """
    keys = broadcast_if_small(small_keys.select(F.col(small_key).alias("_key")), max_rows)
    return big.join(keys, big[big_key] == keys["_key"], "left_semi")


def anti_join_small(big: DataFrame, small_keys: DataFrame, big_key: str, small_key: str,
                    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``big`` whose ``big_key`` is not among ``small_keys`` (null keys are kept out)."""
    keys = broadcast_if_small(small_keys.select(F.col(small_key).alias("_key")), max_rows)
    return big.where(F.col(big_key).isNotNull()).join(keys, big[big_key] == keys["_key"], "left_anti")


def join_scores_by_text(rows: DataFrame, scores: DataFrame, text: str = "text") -> DataFrame:
    """Attach labels to rows through equal text; ``scores`` must hold one row per text.

    A text carried by ``k`` rows yields ``k`` rows, never ``k * k``; null text drops out.
    """
    return rows.where(F.col(text).isNotNull()).join(scores, text, "inner")


def join_scores_to_replies(scores: DataFrame, replies: DataFrame) -> DataFrame:
    """Inner join of reply scores with replies on reply id: ``(reply_id, anchor_id, labels)``."""
    return scores.join(replies.select("reply_id", "anchor_id"), "reply_id", "inner").select(
        "reply_id", "anchor_id", "labels")


def join_anchor_counts(anchors: DataFrame, counts: DataFrame) -> DataFrame:
    """Anchor rows with their label counts; anchors without counts drop out."""
    return anchors.join(counts, "anchor_id", "inner").select(
        "date_utc", "anchor_id", "replies_count", "positive", "negative")
