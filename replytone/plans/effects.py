"""The tone of the wider conversation around each of the tracked account's posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replytone.functions.labels import NEGATIVE, POSITIVE, count_label
from replytone.operators.broadcast import broadcast_if_small
from replytone.operators.filters import author_timeline, drop_header_rows
from replytone.operators.sentiment import Scorer
from replytone.plans import sqlparts as _q
from replytone.plans.report import FOUNDER

WINDOW_MS = 24 * 60 * 60 * 1000


def anchor_times(timeline: DataFrame, account: str = FOUNDER) -> DataFrame:
    """``anchor_id, anchor_ms``: the account's posts with their earliest creation time."""
    posts = drop_header_rows(author_timeline(timeline, account)).where(F.col("id").isNotNull())
    return posts.groupBy(F.col("id").alias("anchor_id")).agg(F.min("created_at").alias("anchor_ms"))


def timed_tone(posts: DataFrame, scorer: Scorer, lang: str = "en") -> DataFrame:
    """``id, ms, threads, positive, negative`` for each post with a text in ``lang``.

    Labels are summed over the post's distinct texts; ``threads`` holds every conversation that a row
    of the post names, in any language.
    """
    kept = (F.col("language") == lang) & F.col("tweet").isNotNull()
    by_id = posts.groupBy("id").agg(
        F.min(F.when(kept, F.col("created_at"))).alias("ms"),
        F.collect_set(F.when(kept, F.col("tweet"))).alias("texts"),
        F.collect_set("conversation_id").alias("threads"))
    texts = by_id.where(F.col("ms").isNotNull()).select("id", "ms", "threads", F.explode("texts").alias("text"))
    labels = scorer.labels(texts, "text", "labels")
    return labels.groupBy("id").agg(
        F.first("ms").alias("ms"), F.first("threads").alias("threads"),
        F.sum(count_label("labels", POSITIVE)).alias("positive"),
        F.sum(count_label("labels", NEGATIVE)).alias("negative"))


def founder_post_effect(posts: DataFrame, timeline: DataFrame, scorer: Scorer, account: str = FOUNDER,
                        window_ms: int = WINDOW_MS) -> DataFrame:
    """Per anchor: posts and their label totals in the time before it and in the time from it on.

    Before covers ``[anchor time - window, anchor time)``, after ``[anchor time, anchor time + window)``.
    Posts in the anchor's own conversation are left out. A post near several anchors counts for each;
    anchors without posts around them have zeros.

    Time is cut into spans as long as the window. A post lies in one span and an anchor's windows
    touch three at most, so posts and anchors meet by equal spans.
    """
    anchors = anchor_times(timeline, account)
    spans = F.sequence(F.floor((F.col("anchor_ms") - window_ms) / window_ms), F.floor((F.col("anchor_ms") + window_ms - 1) / window_ms))
    around = broadcast_if_small(anchors.select("anchor_id", "anchor_ms", F.explode(spans).alias("span")))
    near = timed_tone(posts, scorer).withColumn("span", F.floor(F.col("ms") / window_ms)).join(around, "span").where(
        (F.col("ms") >= F.col("anchor_ms") - window_ms) & (F.col("ms") < F.col("anchor_ms") + window_ms)
        & ~F.array_contains("threads", F.col("anchor_id")))
    before = F.col("ms") < F.col("anchor_ms")
    counted = []
    for name, side in (("before", before), ("after", ~before)):
        counted += [F.count_if(side).alias(f"posts_{name}"),
                    *[F.sum(F.when(side, F.col(c))).alias(f"{c}_{name}") for c in ("positive", "negative")]]
    totals = near.groupBy("anchor_id").agg(*counted)
    names = [c for c in totals.columns if c != "anchor_id"]
    return anchors.join(totals, "anchor_id", "left").select(
        F.col("anchor_id").cast("bigint"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in names])


# Reference SQL (DuckDB) of what the job returns; the tests compare the job with it.
FOUNDER_POST_EFFECT_SQL = f"""
WITH anchors AS (
  SELECT id AS anchor_id, min(created_at) AS anchor_ms FROM timeline
  WHERE lower(username) = {_q.FOUNDER_SQL} AND id IS NOT NULL AND date IS DISTINCT FROM 'date' GROUP BY id),
posts AS (SELECT DISTINCT id, tweet AS text FROM tweets WHERE language = 'en' AND tweet IS NOT NULL),
times AS (SELECT id, min(created_at) AS ms FROM tweets WHERE language = 'en' AND tweet IS NOT NULL GROUP BY id),
texts AS (SELECT DISTINCT text FROM posts),
{_q.text_labels()},
tone AS (SELECT id, sum(len(list_filter(labels, lambda x: x = 'positive'))) AS p,
                sum(len(list_filter(labels, lambda x: x = 'negative'))) AS n
         FROM posts JOIN text_labels USING (text) GROUP BY id),
near AS (SELECT a.anchor_id, t.ms < a.anchor_ms AS before, p, n
         FROM anchors a JOIN times t ON t.ms >= a.anchor_ms - 86400000 AND t.ms < a.anchor_ms + 86400000
         JOIN tone USING (id)
         WHERE (a.anchor_id, t.id) NOT IN (SELECT (conversation_id, id) FROM tweets WHERE conversation_id IS NOT NULL))
SELECT anchor_id, count(*) FILTER (before) AS posts_before,
       CAST(coalesce(sum(p) FILTER (before), 0) AS BIGINT) AS positive_before,
       CAST(coalesce(sum(n) FILTER (before), 0) AS BIGINT) AS negative_before,
       count(*) FILTER (NOT before) AS posts_after,
       CAST(coalesce(sum(p) FILTER (NOT before), 0) AS BIGINT) AS positive_after,
       CAST(coalesce(sum(n) FILTER (NOT before), 0) AS BIGINT) AS negative_after
FROM anchors LEFT JOIN near USING (anchor_id) GROUP BY anchor_id"""
