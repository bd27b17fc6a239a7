"""Aggregations: deduplication, label counts, row counts and calendar coverage.

Every aggregate here is a hash aggregate with a partial (map-side) step, so a
hot key is combined before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replytone.functions.labels import NEGATIVE, NO_LABEL, POSITIVE, count_label


def dedup_by_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` tuple (nulls smallest).

    Planned as ``min(struct(order_by..., rest...))`` per key, which combines
    partially on the map side, so repeated keys never gather in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.min(F.struct(*[F.col(c) for c in (*order_by, *rest)])).alias("_row")
    return (df.groupBy(*keys).agg(packed)
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in df.columns if c not in keys])
              .select(*df.columns))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct."""
    return df.distinct()


def count_sentiment(triples: DataFrame, key: str = "anchor_id", labels: str = "labels") -> DataFrame:
    """Positive and negative label totals per key; a row counts once per label.

    A key gets a row only when some row carries an empty label list or a
    label other than 'na'; keys whose labels are all 'na' get none.
    """
    lab = F.col(labels)
    keep = (F.size(lab) == 0) | F.exists(lab, lambda x: x != NO_LABEL)
    return (triples.groupBy(key)
            .agg(F.sum(count_label(lab, POSITIVE)).alias("positive"),
                 F.sum(count_label(lab, NEGATIVE)).alias("negative"),
                 F.bool_or(keep).alias("_keep"))
            .where("_keep")
            .select(key, "positive", "negative"))


def count_rows(df: DataFrame, stage: str) -> DataFrame:
    """One row ``(stage, rows)`` with the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")


def day_keyword_grid(spark, keywords: Sequence[str], since: str, until: str) -> DataFrame:
    """Every ``(day, keyword)`` with ``since <= day < until``, generated from the range itself."""
    days = F.sequence(F.lit(since).cast("date"), F.date_sub(F.lit(until).cast("date"), 1))
    return (spark.range(1)
            .select(F.explode(days).alias("day"))
            .select("day", F.explode(F.array(*[F.lit(k) for k in keywords])).alias("keyword")))


def explode_labels(df: DataFrame, col: str = "labels", sep: str = "|") -> DataFrame:
    """One row per label, 'na' dropped; a row with no label at all gives one '' label.

    ``col`` is an array of labels or a ``sep``-joined string (trailing
    separators ignored). The '' rows keep label-less replies countable as
    ``0, 0`` by :func:`count_sentiment` style counts.
    """
    from pyspark.sql.types import StringType
    c = F.col(col)
    if isinstance(df.schema[col].dataType, StringType):
        trimmed = F.regexp_replace(c, "(" + _escape(sep) + r")+\z", "")
        c = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _escape(sep)))
    rest = [x for x in df.columns if x != col]
    exploded = df.select(*rest, F.explode_outer(c).alias(col)).withColumn(col, F.coalesce(F.col(col), F.lit("")))
    return exploded.where(F.col(col) != NO_LABEL)


def _escape(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def polarity_counts(labels: DataFrame, key: str = "anchor_id", col: str = "labels") -> DataFrame:
    """Negative and positive counts per key from exploded labels (one row per label)."""
    from replytone.functions.labels import label_polarity
    p = label_polarity(col)
    return labels.groupBy(key).agg(F.count_if(p == 1).alias("positive"), F.count_if(p == -1).alias("negative"))
