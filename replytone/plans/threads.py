"""Analytics over the replies to the tracked account's posts.

All jobs start from :func:`replytone.plans.report.extract_replies` (a
broadcast semi join against the anchor ids) and then aggregate. Aggregates
keyed by anchor alone are computed in two levels (first per reply, then per
anchor) so the one thread that holds a tenth of all rows is combined on the
map side rather than shuffled whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replytone.functions.labels import NEGATIVE, POSITIVE, count_label, first_label, words
from replytone.functions.times import epoch_ms_date, valid_date
from replytone.operators.broadcast import broadcast_if_small
from replytone.operators.filters import author_timeline, drop_header_rows, filter_language
from replytone.operators.joins import semi_join_small
from replytone.operators.windows import top_k, top_k_per_group
from replytone.plans.report import FOUNDER, Scorer, anchor_ids, clean_anchors, extract_replies

REPLY_COLUMNS = ("user_id", "username", "created_at", "language")

# Quantile sketch accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# Theta sketch size: exact up to 2^14 accounts, then about 0.8% relative standard error.
SKETCH_LG_K = 14


def replies_with_accounts(posts: DataFrame, timeline: DataFrame, account: str = FOUNDER) -> DataFrame:
    """Replies with the replying account, its creation time and language tag."""
    return extract_replies(posts, timeline, account, keep=REPLY_COLUMNS)


def reply_language_mix(posts: DataFrame, timeline: DataFrame, account: str = FOUNDER) -> DataFrame:
    """Distinct reply ids per ``(anchor_id, language)``; a null tag is its own group."""
    r = replies_with_accounts(posts, timeline, account)
    return r.groupBy("anchor_id", "language").agg(F.countDistinct("reply_id").alias("replies"))


def top_anchors_by_replies(posts: DataFrame, timeline: DataFrame, k: int = 10,
                           account: str = FOUNDER) -> DataFrame:
    """Per UTC year of the anchor, the ``k`` anchors with the most distinct replies."""
    years = clean_anchors(timeline, account).select("anchor_id", F.year("date_utc").alias("year")).distinct()
    per_anchor = (extract_replies(posts, timeline, account)
                  .groupBy("anchor_id").agg(F.countDistinct("reply_id").alias("replies")))
    ranked = top_k_per_group(per_anchor.join(years, "anchor_id"), ["year"],
                             [F.desc("replies"), F.asc("anchor_id")], k)
    return ranked.select("year", F.col("rank").cast("int"), "anchor_id", "replies")


def silent_anchors(posts: DataFrame, timeline: DataFrame, account: str = FOUNDER) -> DataFrame:
    """Anchors that no archived post names as its conversation, with their largest scraped reply count.

    The archive is reduced to the anchor conversations it holds first, so only
    that small set meets the anchors.
    """
    anchors = (drop_header_rows(author_timeline(timeline, account)).where(F.col("id").isNotNull())
               .groupBy(F.col("id").alias("anchor_id"))
               .agg(F.max("replies_count").cast("bigint").alias("scraped_replies")))
    answered = semi_join_small(posts.select("conversation_id"), anchor_ids(timeline, account),
                               "conversation_id", "anchor_id").distinct()
    return anchors.join(answered, anchors["anchor_id"] == answered["conversation_id"],
                        "left_anti")


def _first_seen(replies: DataFrame) -> DataFrame:
    """``(anchor_id, reply_id, first_ms)``: each reply's smallest creation time."""
    return replies.groupBy("anchor_id", "reply_id").agg(F.min("created_at").alias("first_ms"))


def anchor_reply_timeline(posts: DataFrame, timeline: DataFrame, account: str = FOUNDER) -> DataFrame:
    """Distinct replies per anchor per UTC day of each reply's first creation time."""
    firsts = _first_seen(replies_with_accounts(posts, timeline, account))
    return (firsts.groupBy("anchor_id", epoch_ms_date("first_ms").alias("day"))
            .agg(F.count(F.lit(1)).alias("replies")))


def _delays(posts: DataFrame, timeline: DataFrame, account: str) -> DataFrame:
    """``(anchor_id, reply_id, minutes)`` from each reply's and anchor's smallest creation time."""
    anchor_ms = (drop_header_rows(author_timeline(timeline, account))
                 .groupBy(F.col("id").alias("anchor_id")).agg(F.min("created_at").alias("anchor_ms")))
    firsts = _first_seen(replies_with_accounts(posts, timeline, account))
    return (firsts.join(broadcast_if_small(anchor_ms), "anchor_id")
            .select("anchor_id", "reply_id",
                    ((F.col("first_ms") - F.col("anchor_ms")) / F.lit(60000.0)).alias("minutes")))


def reply_delay_stats(posts: DataFrame, timeline: DataFrame, account: str = FOUNDER) -> DataFrame:
    """Per anchor: distinct replies, first and mean reply delay in minutes (may be negative)."""
    return (_delays(posts, timeline, account).groupBy("anchor_id")
            .agg(F.count(F.lit(1)).alias("replies"), F.min("minutes").alias("first_minutes"),
                 F.avg("minutes").alias("mean_minutes")))


def approx_reply_delay_quantiles(posts: DataFrame, timeline: DataFrame, account: str = FOUNDER,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per anchor: exact distinct replies and sketched median and 90th percentile delay."""
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return (_delays(posts, timeline, account).groupBy("anchor_id")
            .agg(F.count(F.lit(1)).alias("replies"), q.alias("_q"))
            .select("anchor_id", "replies", F.col("_q")[0].cast("double").alias("p50_minutes"),
                    F.col("_q")[1].cast("double").alias("p90_minutes")))


def approx_distinct_repliers(posts: DataFrame, timeline: DataFrame, account: str = FOUNDER,
                             lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per anchor with replies: estimate of the distinct replying accounts, exact until the sketch is full.

    The sketch is built per task and merged, so a hot thread costs one
    fixed-size sketch per task instead of a shuffle of its accounts.
    """
    r = replies_with_accounts(posts, timeline, account)
    return (r.groupBy("anchor_id").agg(F.theta_sketch_agg("user_id", lg_k).alias("_s"))
            .select("anchor_id", F.round(F.theta_sketch_estimate("_s")).cast("bigint").alias("repliers")))


def top_repliers(posts: DataFrame, timeline: DataFrame, scorer: Scorer, k: int = 20,
                 account: str = FOUNDER) -> DataFrame:
    """The ``k`` accounts with the most distinct replies, with their label totals."""
    replies = replies_with_accounts(posts, timeline, account).where(F.col("text").isNotNull())
    triples = scorer.distinct_labels(replies, ["reply_id", "anchor_id", "user_id"], "text", "labels",
                                     [F.min("username").alias("username")])
    per_user = (triples.groupBy("user_id")
                .agg(F.countDistinct("reply_id").alias("replies"),
                     F.sum(count_label("labels", POSITIVE)).alias("positive"),
                     F.sum(count_label("labels", NEGATIVE)).alias("negative"),
                     F.min("username").alias("username")).where(F.col("user_id").isNotNull()))
    best = top_k(per_user, [F.desc("replies"), F.asc("user_id")], k)
    return best.select(F.col("rank").cast("int"), F.col("user_id").cast("bigint"), "username", "replies",
                       F.col("positive").cast("bigint"), F.col("negative").cast("bigint"))


def reply_sentiment_decay(posts: DataFrame, timeline: DataFrame, scorer: Scorer,
                          account: str = FOUNDER) -> DataFrame:
    """Per anchor and whole hour since it was posted: distinct replies and their label totals.

    A reply's hour is ``floor((first reply time - first anchor time) / 1 h)``
    over its earliest copy (negative when the reply was stamped earlier).
    Labels count over distinct ``(reply, anchor, labels)`` triples.
    """
    replies = replies_with_accounts(posts, timeline, account).where(F.col("text").isNotNull())
    triples = scorer.distinct_labels(replies, ["reply_id", "anchor_id"], "text", "labels",
                                     [F.min("created_at").alias("first_ms")]).where(F.col("reply_id").isNotNull())
    anchor_ms = (drop_header_rows(author_timeline(timeline, account))
                 .groupBy(F.col("id").alias("anchor_id")).agg(F.min("created_at").alias("anchor_ms")))
    timed = triples.join(broadcast_if_small(anchor_ms), "anchor_id")
    hour = F.floor((F.col("first_ms") - F.col("anchor_ms")) / F.lit(3_600_000)).cast("bigint")
    return (timed.groupBy("anchor_id", hour.alias("hour"))
            .agg(F.countDistinct("reply_id").alias("replies"),
                 F.sum(count_label("labels", POSITIVE)).cast("bigint").alias("positive"),
                 F.sum(count_label("labels", NEGATIVE)).cast("bigint").alias("negative")))


def account_tone_profile(posts: DataFrame, timeline: DataFrame, scorer: Scorer,
                         account: str = FOUNDER) -> DataFrame:
    """Per replying account: replies, anchors answered, labelled sentences and the positive share.

    ``positive_share`` is positive / (positive + negative), null for an
    account without any polar sentence.
    """
    replies = replies_with_accounts(posts, timeline, account).where(F.col("text").isNotNull())
    triples = scorer.distinct_labels(replies, ["reply_id", "anchor_id", "user_id"], "text", "labels")
    per = (triples.groupBy("user_id")
           .agg(F.countDistinct("reply_id").alias("replies"), F.countDistinct("anchor_id").alias("anchors"),
                F.sum(F.size("labels")).cast("bigint").alias("sentences"),
                F.sum(count_label("labels", POSITIVE)).cast("bigint").alias("positive"),
                F.sum(count_label("labels", NEGATIVE)).cast("bigint").alias("negative")))
    polar = F.col("positive") + F.col("negative")
    return per.withColumn("positive_share",
                          F.when(polar > 0, F.col("positive") / polar).cast("double"))


def spam_texts(posts: DataFrame, timeline: DataFrame, min_ids: int = 5,
               account: str = FOUNDER) -> DataFrame:
    """Reply texts carried by at least ``min_ids`` distinct reply ids, with their accounts."""
    r = replies_with_accounts(posts, timeline, account).where(F.col("text").isNotNull())
    return (r.groupBy("text").agg(F.countDistinct("reply_id").alias("reply_ids"),
                                  F.countDistinct("user_id").alias("accounts"))
            .where(F.col("reply_ids") >= min_ids))


def _label_total(triples: F.Column, label: str) -> F.Column:
    """Number of ``label`` entries over the ``labels`` of an array of triples."""
    return F.aggregate(triples, F.lit(0).cast("bigint"), lambda acc, t: acc + count_label(t["labels"], label))


def daily_sentiment(posts: DataFrame, timeline: DataFrame, scorer: Scorer,
                    account: str = FOUNDER) -> DataFrame:
    """Per UTC day of each reply's first creation time: replies and label totals of its triples.

    Replies are grouped once by id, keeping their first creation time and the
    distinct ``(anchor, text)`` pairs; each distinct text is scored after the
    grouping, so repeated copies are never scored twice.
    """
    replies = replies_with_accounts(posts, timeline, account).where(F.col("text").isNotNull())
    per_reply = replies.groupBy("reply_id").agg(
        F.min("created_at").alias("first_ms"), F.collect_set(F.struct("anchor_id", "text")).alias("_p"))
    day = epoch_ms_date("first_ms").alias("day")
    if scorer.label_expr(F.col("text")) is not None:
        triples = F.array_distinct(F.transform("_p", lambda p: F.struct(
            p["anchor_id"].alias("anchor_id"), scorer.label_expr(p["text"]).alias("labels"))))
        per = per_reply.select(day, _label_total(triples, POSITIVE).alias("p"),
                               _label_total(triples, NEGATIVE).alias("n"))
        return per.groupBy("day").agg(F.count(F.lit(1)).alias("replies"),
                                      F.sum("p").cast("bigint").alias("positive"),
                                      F.sum("n").cast("bigint").alias("negative"))
    pairs = per_reply.select("reply_id", "first_ms", F.explode("_p").alias("_q")).select(
        "reply_id", "first_ms", "_q.anchor_id", "_q.text")
    triples = scorer.labels(pairs, "text", "labels").select("reply_id", "first_ms", "anchor_id",
                                                            "labels").distinct()
    return (triples.groupBy(day)
            .agg(F.countDistinct("reply_id").alias("replies"),
                 F.sum(count_label("labels", POSITIVE)).cast("bigint").alias("positive"),
                 F.sum(count_label("labels", NEGATIVE)).cast("bigint").alias("negative")))


def keyword_sentiment(posts: DataFrame, scorer: Scorer, lang: str = "en") -> DataFrame:
    """Per search keyword and month: distinct English posts and their label totals."""
    units = (filter_language(posts, lang).where(F.col("tweet").isNotNull())
             .select("search_keyword", "id", F.col("tweet").alias("text"),
                     F.date_format(valid_date("date"), "yyyy-MM").alias("month"))
             .where(F.col("month").isNotNull()).distinct())
    lab = scorer.labels(units, "text", "labels")
    return (lab.groupBy("search_keyword", "month")
            .agg(F.countDistinct("id").alias("posts"),
                 F.sum(count_label("labels", POSITIVE)).cast("bigint").alias("positive"),
                 F.sum(count_label("labels", NEGATIVE)).cast("bigint").alias("negative")))


def top_terms(posts: DataFrame, k: int = 10, lang: str = "en") -> DataFrame:
    """Per year, the ``k`` words used by the most English posts (a post counts once per word).

    Counting is exact: words are combined per task before the shuffle, so
    the shuffled volume is bounded by the vocabulary, not by the posts.
    """
    units = (filter_language(posts, lang)
             .select(F.year(valid_date("date")).alias("year"), "id", "tweet")
             .where(F.col("year").isNotNull()).distinct())
    terms = units.select("year", F.explode(F.array_distinct(words(F.coalesce("tweet", F.lit(""))))).alias("term"))
    counts = terms.groupBy("year", "term").agg(F.count(F.lit(1)).alias("posts"))
    ranked = top_k_per_group(counts, ["year"], [F.desc("posts"), F.asc("term")], k)
    return ranked.select("year", F.col("rank").cast("int"), "term", "posts")


def sample_for_review(scored: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample of scored replies, stratified by first label ('none' for no label).

    Membership is a hash of ``(seed, reply_id, text)`` mapped to [0, 1), so
    the sample does not depend on partitioning and is the same when a lost
    task is recomputed.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), "reply_id", "text"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    stratum = F.when(F.size("labels") == 0, F.lit("none")).otherwise(first_label("labels"))
    return scored.where(u < fraction).select("reply_id", "text", stratum.alias("stratum"))


# Reference SQL (DuckDB) of what the jobs above return; the tests compare the jobs with it.
from replytone.plans import sqlparts as _q

_EPOCH_DAY = "(DATE '1970-01-01' + CAST(floor({ms} / 86400000) AS INTEGER))"

REPLY_LANGUAGE_MIX_SQL = f"""
WITH {_q.ANCHOR_IDS}, {_q.REPLIES}
SELECT anchor_id, language, count(DISTINCT reply_id) AS replies FROM replies GROUP BY 1, 2"""

TOP_ANCHORS_BY_REPLIES_SQL = f"""
WITH {_q.ANCHOR_IDS}, {_q.REPLIES}, {_q.CLEAN_ANCHORS},
years AS (SELECT DISTINCT anchor_id, CAST(year(date_utc) AS INTEGER) AS year FROM clean_anchors),
per AS (SELECT anchor_id, count(DISTINCT reply_id) AS replies FROM replies GROUP BY 1),
ranked AS (SELECT y.year, p.anchor_id, p.replies,
                  row_number() OVER (PARTITION BY y.year ORDER BY p.replies DESC, p.anchor_id) AS rank
           FROM per p JOIN years y USING (anchor_id))
SELECT year, CAST(rank AS INTEGER) AS rank, anchor_id, replies FROM ranked WHERE rank <= 10"""

SILENT_ANCHORS_SQL = f"""
SELECT id AS anchor_id, max(replies_count) AS scraped_replies FROM timeline
WHERE lower(username) = {_q.FOUNDER_SQL} AND id IS NOT NULL AND date IS DISTINCT FROM 'date'
GROUP BY id
HAVING id NOT IN (SELECT conversation_id FROM tweets WHERE conversation_id IS NOT NULL)"""

ANCHOR_REPLY_TIMELINE_SQL = f"""
WITH {_q.ANCHOR_IDS}, {_q.REPLIES},
firsts AS (SELECT anchor_id, reply_id, min(created_at) AS first_ms FROM replies GROUP BY 1, 2)
SELECT anchor_id, {_EPOCH_DAY.format(ms='first_ms')} AS day, count(*) AS replies FROM firsts GROUP BY 1, 2"""

_DELAYS = f"""
{_q.ANCHOR_IDS}, {_q.REPLIES},
anchor_ms AS (SELECT id AS anchor_id, min(created_at) AS anchor_ms FROM timeline
              WHERE lower(username) = {_q.FOUNDER_SQL} AND date IS DISTINCT FROM 'date' GROUP BY id),
firsts AS (SELECT anchor_id, reply_id, min(created_at) AS first_ms FROM replies GROUP BY 1, 2),
delays AS (SELECT f.anchor_id, f.reply_id, (f.first_ms - a.anchor_ms) / 60000.0 AS minutes
           FROM firsts f JOIN anchor_ms a USING (anchor_id))"""

REPLY_DELAY_STATS_SQL = f"""
WITH {_DELAYS}
SELECT anchor_id, count(*) AS replies, min(minutes) AS first_minutes, avg(minutes) AS mean_minutes
FROM delays GROUP BY anchor_id"""

_LABELLED = f"""
{_q.ANCHOR_IDS}, {_q.REPLIES},
texts AS (SELECT DISTINCT text FROM replies WHERE text IS NOT NULL),
{_q.text_labels()},
lab AS (SELECT r.*, l.labels FROM replies r JOIN text_labels l ON r.text = l.text)"""

_POS = "len(list_filter(labels, lambda x: x = 'positive'))"
_NEG = "len(list_filter(labels, lambda x: x = 'negative'))"

TOP_REPLIERS_SQL = f"""
WITH {_LABELLED},
triples AS (SELECT DISTINCT reply_id, anchor_id, labels, user_id FROM lab),
per AS (SELECT user_id, count(DISTINCT reply_id) AS replies,
               CAST(sum({_POS}) AS BIGINT) AS positive, CAST(sum({_NEG}) AS BIGINT) AS negative
        FROM triples GROUP BY user_id),
names AS (SELECT user_id, min(username) AS username FROM lab GROUP BY user_id),
ranked AS (SELECT p.*, n.username, row_number() OVER (ORDER BY p.replies DESC, p.user_id) AS rank
           FROM per p JOIN names n USING (user_id))
SELECT CAST(rank AS INTEGER) AS rank, user_id, username, replies, positive, negative
FROM ranked WHERE rank <= 20"""

SPAM_TEXTS_SQL = f"""
WITH {_q.ANCHOR_IDS}, {_q.REPLIES}
SELECT text, count(DISTINCT reply_id) AS reply_ids, count(DISTINCT user_id) AS accounts
FROM replies WHERE text IS NOT NULL GROUP BY text HAVING count(DISTINCT reply_id) >= 5"""

DAILY_SENTIMENT_SQL = f"""
WITH {_LABELLED},
firsts AS (SELECT reply_id, min(created_at) AS first_ms FROM lab GROUP BY reply_id),
triples AS (SELECT DISTINCT reply_id, anchor_id, labels FROM lab)
SELECT {_EPOCH_DAY.format(ms='f.first_ms')} AS day, count(DISTINCT t.reply_id) AS replies,
       CAST(sum({_POS}) AS BIGINT) AS positive, CAST(sum({_NEG}) AS BIGINT) AS negative
FROM triples t JOIN firsts f USING (reply_id) GROUP BY 1"""

REPLY_SENTIMENT_DECAY_SQL = f"""
WITH {_LABELLED},
triples AS (SELECT DISTINCT reply_id, anchor_id, labels FROM lab),
firsts AS (SELECT anchor_id, reply_id, min(created_at) AS first_ms FROM lab GROUP BY 1, 2),
anchor_ms AS (SELECT id AS anchor_id, min(created_at) AS anchor_ms FROM timeline
              WHERE lower(username) = {_q.FOUNDER_SQL} AND date IS DISTINCT FROM 'date' GROUP BY id)
SELECT t.anchor_id, CAST(floor((f.first_ms - a.anchor_ms) / 3600000) AS BIGINT) AS hour,
       count(DISTINCT t.reply_id) AS replies,
       CAST(sum({_POS}) AS BIGINT) AS positive, CAST(sum({_NEG}) AS BIGINT) AS negative
FROM triples t JOIN firsts f USING (anchor_id, reply_id) JOIN anchor_ms a USING (anchor_id)
GROUP BY 1, 2"""

ACCOUNT_TONE_PROFILE_SQL = f"""
WITH {_LABELLED},
triples AS (SELECT DISTINCT reply_id, anchor_id, user_id, labels FROM lab),
per AS (SELECT user_id, count(DISTINCT reply_id) AS replies, count(DISTINCT anchor_id) AS anchors,
               CAST(sum(len(labels)) AS BIGINT) AS sentences,
               CAST(sum({_POS}) AS BIGINT) AS positive, CAST(sum({_NEG}) AS BIGINT) AS negative
        FROM triples GROUP BY user_id)
SELECT *, CASE WHEN positive + negative > 0 THEN positive / (positive + negative) END AS positive_share FROM per"""

KEYWORD_SENTIMENT_SQL = f"""
WITH units AS (SELECT DISTINCT search_keyword, id, tweet AS text, strftime({_q.valid_day()}, '%Y-%m') AS month
               FROM tweets WHERE language = 'en' AND tweet IS NOT NULL AND {_q.valid_day()} IS NOT NULL),
texts AS (SELECT DISTINCT text FROM units),
{_q.text_labels()}
SELECT u.search_keyword, u.month, count(DISTINCT u.id) AS posts,
       CAST(sum({_POS}) AS BIGINT) AS positive, CAST(sum({_NEG}) AS BIGINT) AS negative
FROM units u JOIN text_labels l ON u.text = l.text GROUP BY 1, 2"""
