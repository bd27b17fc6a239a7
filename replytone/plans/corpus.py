"""Clean corpus of the keyword archive and per-post text transforms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replytone.functions.text import normalize_text, strip_social_markup
from replytone.functions.times import iso_utc_text, local_to_utc
from replytone.operators.aggregates import dedup_by_key
from replytone.operators.filters import drop_header_rows, filter_language
from replytone.operators.filters import search_keywords as keyword_hits

KEYWORDS = ("qorvane", "qorvane_lead")


def clean_corpus(posts: DataFrame, lang: str = "en", offset_hours: float = -7) -> DataFrame:
    """English posts with their UTC time as ISO text, one row per id.

    The language filter runs first; an id with several rows keeps its
    smallest ``(time_utc, text)``, null text first. Rows without a valid local
    date and time drop out.
    """
    kept = filter_language(drop_header_rows(posts), lang)
    ts = local_to_utc("date", "time", offset_hours)
    rows = (kept.select(F.col("id").cast("bigint").alias("id"), iso_utc_text(ts).alias("time_utc"),
                        F.col("tweet").alias("text"))
            .where(F.col("time_utc").isNotNull() & F.col("id").isNotNull()))
    return dedup_by_key(rows, "id", ["time_utc", "text"])


def _distinct_texts(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("tweet").isNotNull()).select(
        F.col("id").cast("bigint").alias("id"), "tweet").distinct()


def strip_post_markup(posts: DataFrame) -> DataFrame:
    """Per distinct ``(id, tweet)``: text without retweet prefixes, mentions, links and short links."""
    return _distinct_texts(posts).withColumn("text", strip_social_markup("tweet"))


def normalize_post_text(posts: DataFrame) -> DataFrame:
    """Per distinct ``(id, tweet)``: lower-cased text, punctuation as spaces, white space collapsed."""
    return _distinct_texts(posts).withColumn("text", normalize_text("tweet"))


def search_keywords(posts: DataFrame, keywords: Sequence[str] = KEYWORDS,
                    since: str = "2018-01-01", until: str = "2019-01-01") -> DataFrame:
    """Distinct ``(keyword, id)`` of posts mentioning the keyword within ``[since, until)``."""
    hits = keyword_hits(posts.select("id", "tweet", "date"), keywords, since, until)
    return hits.select("keyword", F.col("id").cast("bigint").alias("id")).distinct()


# Reference SQL (DuckDB) of what the jobs above return; the tests compare the jobs with it.
from replytone.plans import sqlparts as _q

CLEAN_CORPUS_SQL = f"""
WITH kept AS (SELECT id, {_q.local_utc()} AS ts, tweet AS text FROM tweets
              WHERE language = 'en' AND date IS DISTINCT FROM 'date'),
fmt AS (SELECT id, CASE WHEN second(ts) = 0 THEN strftime(ts, '%Y-%m-%dT%H:%MZ')
                        ELSE strftime(ts, '%Y-%m-%dT%H:%M:%SZ') END AS time_utc, text
        FROM kept WHERE ts IS NOT NULL AND id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY time_utc, text NULLS FIRST) AS rn FROM fmt)
SELECT id, time_utc, text FROM ranked WHERE rn = 1"""

STRIP_SOCIAL_MARKUP_SQL = r"""
SELECT id, tweet,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(tweet,
         'RT\s@[A-Za-z][A-Za-z0-9_-]+', '', 'g'), '@[A-Za-z][A-Za-z0-9_-]+', '', 'g'),
         'http\S+', '', 'g'), 'bit.ly/\S+', '', 'g') AS text
FROM (SELECT DISTINCT id, tweet FROM tweets WHERE tweet IS NOT NULL)"""

NORMALIZE_POST_TEXT_SQL = r"""
SELECT id, tweet,
       lower(regexp_replace(regexp_replace(tweet, '[^A-Za-z0-9 \t\n\v\f\r]', ' ', 'g'), '[ \t\n\v\f\r]+', ' ', 'g'))
         AS text
FROM (SELECT DISTINCT id, tweet FROM tweets WHERE tweet IS NOT NULL)"""

SEARCH_KEYWORDS_SQL = f"""
SELECT DISTINCT k.keyword, t.id
FROM tweets t, (VALUES ('qorvane'), ('qorvane_lead')) k(keyword)
WHERE t.tweet IS NOT NULL AND contains(lower(t.tweet), k.keyword)
  AND {_q.valid_day('t.date')} >= DATE '2018-01-01' AND {_q.valid_day('t.date')} < DATE '2019-01-01'"""
