"""Row filters and projections over post tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replytone.functions.times import valid_date


def drop_header_rows(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Drop rows whose date field is the word 'date' (repeated CSV headers)."""
    return df.where(~F.col(date_col).eqNullSafe("date"))


def filter_language(df: DataFrame, lang: str = "en", col: str = "language") -> DataFrame:
    """Exact, case-sensitive match on the stored language tag; null never matches."""
    return df.where(F.col(col) == lang)


def filter_min_length(df: DataFrame, col: str, n: int = 10) -> DataFrame:
    """Keep rows whose text, trimmed of spaces, has at least ``n`` code points; text is kept untrimmed."""
    return df.where(F.length(F.trim(F.col(col))) >= n)


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Select, reorder and rename columns; a source may be a nested field such as ``s.result``."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def author_timeline(df: DataFrame, username: str, col: str = "username") -> DataFrame:
    """All posts by one account, matching the user name without regard to case."""
    return df.where(F.lower(F.col(col)) == username.lower())


def search_keywords(df: DataFrame, keywords: Iterable[str], since: str, until: str,
                    text_col: str = "tweet", date_col: str = "date") -> DataFrame:
    """Posts mentioning each keyword (case-insensitive substring) with ``since <= date < until``.

    A post appears once per keyword it matches; the output has a ``keyword`` column
    in front of the input columns.
    """
    kws = [k.lower() for k in keywords]
    day = valid_date(date_col)
    in_range = (day >= F.lit(since).cast("date")) & (day < F.lit(until).cast("date"))
    lowered = F.lower(F.col(text_col))
    hits = F.filter(F.array(*[F.lit(k) for k in kws]), lambda k: F.contains(lowered, k))
    # The same range as text, which a Parquet scan can use to skip row groups.
    in_range &= (F.col(date_col) >= since) & (F.col(date_col) < until)
    return (df.where(in_range & F.col(text_col).isNotNull())
              .select(F.explode(hits).alias("keyword"), *df.columns))


def is_reply(df: DataFrame) -> Column:
    """A post is a reply when its conversation differs from its own id."""
    return F.col("conversation_id") != F.col("id")
