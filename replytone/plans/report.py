"""The reply-sentiment report and the stages it is built from.

For each post of the tracked account (an *anchor*), the report gives its UTC
date, its scraped reply count and how many sentence labels among its archived
replies are positive and negative. The whole chain is one lazy plan:

    timeline --author filter--> anchor ids --broadcast semi join--> replies
    replies --lexicon labels (narrow)--> distinct triples --partial agg--> counts
    timeline --clean anchors--> anchors --join counts--> report

Scoring is a narrow expression, so the only shuffles are the triple distinct
and the per-anchor count, both with map-side combining; a hot thread (a tenth
of all rows) is combined before it reaches any one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replytone.functions.text import strip_symbols
from replytone.functions.times import local_to_utc, utc_date
from replytone.operators.aggregates import count_sentiment
from replytone.operators.filters import author_timeline, drop_header_rows, filter_language
from replytone.operators.joins import join_anchor_counts, join_scores_by_text, semi_join_small
from replytone.operators.sentiment import Scorer
from replytone.sources.csv_io import scan_csv_schema, write_csv
from replytone.sources.stages import StageFiles

# The tracked account whose posts are the anchors.
FOUNDER = "qorvane_lead"
# Fixed offset the scraper's local times are read at.
LOCAL_OFFSET_HOURS = -7
MIN_REPLY_LENGTH = 10


def anchor_ids(timeline: DataFrame, account: str = FOUNDER) -> DataFrame:
    """Distinct ids of the account's posts, as ``anchor_id``."""
    posts = drop_header_rows(author_timeline(timeline, account))
    return posts.select(F.col("id").alias("anchor_id")).where(F.col("anchor_id").isNotNull()).distinct()


def clean_anchors(timeline: DataFrame, account: str = FOUNDER,
                  offset_hours: float = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Distinct ``(date_utc, anchor_id, text, replies_count)`` of the account's posts.

    Local date and time are read at a fixed offset; rows without a valid date
    and time drop out. A post scraped with two reply counts gives two rows.
    """
    posts = drop_header_rows(author_timeline(timeline, account))
    ts = local_to_utc("date", "time", offset_hours)
    return (posts.select(utc_date(ts).alias("date_utc"),
                         F.col("id").cast("bigint").alias("anchor_id"),
                         F.col("tweet").alias("text"),
                         F.col("replies_count").cast("bigint").alias("replies_count"))
            .where(F.col("date_utc").isNotNull() & F.col("anchor_id").isNotNull())
            .distinct())


def extract_replies(posts: DataFrame, timeline: DataFrame, account: str = FOUNDER,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Every archived post whose conversation is an anchor: ``(anchor_id, reply_id, text, *keep)``.

    Repeated archive rows all survive; repeated anchors add none. The anchor
    ids are the small side of a semi join.
    """
    hits = semi_join_small(posts, anchor_ids(timeline, account), "conversation_id", "anchor_id")
    return hits.select(F.col("conversation_id").cast("bigint").alias("anchor_id"),
                       F.col("id").cast("bigint").alias("reply_id"),
                       F.col("tweet").alias("text"), *keep)


def clean_replies(replies: DataFrame, min_length: int = MIN_REPLY_LENGTH) -> DataFrame:
    """Replies with symbols stripped; those shorter than ``min_length`` after trimming drop out."""
    # A one-row generator: texts are cleaned once, and only after the rows were joined and filtered.
    cleaned = F.explode(F.array(strip_symbols("text"))).alias("text")
    cleaned = replies.where(F.col("text").isNotNull()).select(
        *[cleaned if c == "text" else c for c in replies.columns])
    return cleaned.where(F.length(F.trim("text")) >= min_length)


def score_replies(replies: DataFrame, scorer: Scorer) -> DataFrame:
    """One row per distinct ``(reply_id, text)`` of non-null text, with its sentence labels."""
    texts = replies.where(F.col("text").isNotNull()).select("reply_id", "text").distinct()
    return scorer.labels(texts, "text", "labels")


def attach_reply_scores(replies: DataFrame, scorer: Scorer) -> DataFrame:
    """Distinct ``(reply_id, anchor_id, labels)`` triples of replies with non-null text."""
    return scorer.distinct_labels(replies, ["reply_id", "anchor_id"], "text", "labels").select(
        "reply_id", "anchor_id", "labels")


def count_reply_sentiment(triples: DataFrame) -> DataFrame:
    """Positive and negative label totals per anchor over distinct triples."""
    return count_sentiment(triples, "anchor_id", "labels")


def report_from_replies(anchors: DataFrame, replies: DataFrame, scorer: Scorer) -> DataFrame:
    """Anchors joined with the label counts of their replies; anchors without counts drop out."""
    return join_anchor_counts(anchors, count_reply_sentiment(attach_reply_scores(replies, scorer)))


def reply_sentiment_report(posts: DataFrame, timeline: DataFrame, scorer: Scorer,
                           account: str = FOUNDER,
                           offset_hours: float = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Per anchor row: ``date_utc, anchor_id, replies_count, positive, negative``."""
    return report_from_replies(clean_anchors(timeline, account, offset_hours),
                               extract_replies(posts, timeline, account), scorer)


def english_reply_report(posts: DataFrame, timeline: DataFrame, scorer: Scorer,
                         account: str = FOUNDER, lang: str = "en") -> DataFrame:
    """The report counting only replies tagged ``lang`` and never an anchor answering itself."""
    replies = extract_replies(filter_language(posts, lang), timeline, account)
    replies = replies.where(F.col("reply_id") != F.col("anchor_id"))
    return report_from_replies(clean_anchors(timeline, account), replies, scorer)


def clean_reply_report(posts: DataFrame, timeline: DataFrame, scorer: Scorer,
                       account: str = FOUNDER) -> DataFrame:
    """The report over symbol-stripped replies, near-empty ones dropped before scoring."""
    replies = clean_replies(extract_replies(posts, timeline, account))
    return report_from_replies(clean_anchors(timeline, account), replies, scorer)


def typed_ids(records: DataFrame) -> DataFrame:
    """``id, conversation_id, tweet`` of parsed records whose ids cast to bigint."""
    return (records.select(F.col("id").try_cast("bigint").alias("id"),
                           F.col("conversation_id").try_cast("bigint").alias("conversation_id"),
                           "tweet")
            .where(F.col("id").isNotNull() & F.col("conversation_id").isNotNull()))


def merged_reply_report(posts: DataFrame, records: DataFrame, timeline: DataFrame, scorer: Scorer,
                        account: str = FOUNDER) -> DataFrame:
    """The report over archive posts and newly landed records together.

    ``records`` are parsed landing records (all fields text); those whose id
    or conversation id do not cast to bigint are skipped.
    """
    both = posts.select("id", "conversation_id", "tweet").unionByName(typed_ids(records))
    return report_from_replies(clean_anchors(timeline, account),
                               extract_replies(both, timeline, account), scorer)


def report_from_raw_files(files: StageFiles, records: DataFrame, timeline: DataFrame, scorer: Scorer,
                          account: str = FOUNDER, offset_hours: float = LOCAL_OFFSET_HOURS) -> DataFrame:
    """The report over raw records alone, built in stages that each read what the one before wrote.

    ``records`` are parsed lines of scraped files (all fields text); those whose id or conversation id
    does not cast to bigint are skipped. Anchors, replies, scores, scores with their anchors and
    counts stay in ``files``, and so does the report, as CSV with a header.
    """
    anchors = files.keep("anchors", clean_anchors(timeline, account, offset_hours))
    ids = anchors.select("anchor_id").distinct()
    replies = files.keep("replies", semi_join_small(typed_ids(records), ids, "conversation_id", "anchor_id").select(
        F.col("conversation_id").alias("anchor_id"), F.col("id").alias("reply_id"), F.col("tweet").alias("text")))
    scores = files.keep("scores", score_replies(replies, scorer))
    attached = files.keep("attached-scores", replies.join(scores, ["reply_id", "text"]).select(
        "reply_id", "anchor_id", "labels").distinct())
    counts = files.keep("counts", count_reply_sentiment(attached))
    report = join_anchor_counts(anchors, counts)
    write_csv(report, f"{files.folder}/report", header=True)
    return scan_csv_schema(files.spark, f"{files.folder}/report", report.schema, header=True)


def long_route_report(posts: DataFrame, timeline: DataFrame, scorer: Scorer,
                      account: str = FOUNDER) -> DataFrame:
    """The report built by scoring distinct texts and joining labels back through the text.

    Scores are computed once per distinct text, so a text carried by ``k``
    replies yields ``k`` rows, never ``k * k``. The result equals
    :func:`reply_sentiment_report`.
    """
    replies = extract_replies(posts, timeline, account)
    texts = replies.where(F.col("text").isNotNull()).select("text").distinct()
    scores = scorer.labels(texts, "text", "labels")
    attached = join_scores_by_text(replies, scores).select("reply_id", "anchor_id", "labels").distinct()
    return join_anchor_counts(clean_anchors(timeline, account), count_reply_sentiment(attached))


def yearly_report_summary(report: DataFrame) -> DataFrame:
    """Per UTC year of the report: anchors, scraped replies and label totals (rows summed as they are)."""
    return (report.groupBy(F.year("date_utc").alias("year"))
            .agg(F.countDistinct("anchor_id").alias("anchors"),
                 F.sum("replies_count").cast("bigint").alias("scraped_replies"),
                 F.sum("positive").cast("bigint").alias("positive"),
                 F.sum("negative").cast("bigint").alias("negative")))


# Reference SQL (DuckDB) of what the jobs above return; the tests compare the jobs with it.
from replytone.plans import sqlparts as _q

_REPORT_BODY = f"""
texts AS (SELECT DISTINCT text FROM replies WHERE text IS NOT NULL),
{_q.text_labels()},
triples AS (SELECT DISTINCT r.reply_id, r.anchor_id, l.labels
            FROM replies r JOIN text_labels l ON r.text = l.text),
{_q.counts_of()},
{_q.CLEAN_ANCHORS}
SELECT a.date_utc, a.anchor_id, a.replies_count, c.positive, c.negative
FROM clean_anchors a JOIN counts c USING (anchor_id)"""

REPLY_SENTIMENT_REPORT_SQL = f"WITH {_q.ANCHOR_IDS}, {_q.REPLIES}, {_REPORT_BODY}"

CLEAN_ANCHORS_SQL = f"WITH {_q.CLEAN_ANCHORS} SELECT date_utc, anchor_id, text, replies_count FROM clean_anchors"

EXTRACT_REPLIES_SQL = f"WITH {_q.ANCHOR_IDS}, {_q.REPLIES} SELECT anchor_id, reply_id, text FROM replies"

_CLEANED = r"regexp_replace(text, '[^\p{L}\p{N}\p{P}\p{Z}]', '', 'g')"

CLEAN_REPLIES_SQL = f"""WITH {_q.ANCHOR_IDS}, {_q.REPLIES},
cleaned AS (SELECT anchor_id, reply_id, {_CLEANED} AS text FROM replies WHERE text IS NOT NULL)
SELECT anchor_id, reply_id, text FROM cleaned WHERE length(trim(text, ' ')) >= 10"""

SCORE_REPLIES_SQL = f"""WITH {_q.ANCHOR_IDS}, {_q.REPLIES},
texts AS (SELECT DISTINCT text FROM replies WHERE text IS NOT NULL),
{_q.text_labels()}
SELECT DISTINCT r.reply_id, r.text, l.labels FROM replies r JOIN text_labels l ON r.text = l.text"""

ATTACH_REPLY_SCORES_SQL = f"""WITH {_q.ANCHOR_IDS}, {_q.REPLIES},
texts AS (SELECT DISTINCT text FROM replies WHERE text IS NOT NULL),
{_q.text_labels()}
SELECT DISTINCT r.reply_id, r.anchor_id, l.labels FROM replies r JOIN text_labels l ON r.text = l.text"""

COUNT_REPLY_SENTIMENT_SQL = f"""WITH {_q.ANCHOR_IDS}, {_q.REPLIES},
texts AS (SELECT DISTINCT text FROM replies WHERE text IS NOT NULL),
{_q.text_labels()},
triples AS (SELECT DISTINCT r.reply_id, r.anchor_id, l.labels
            FROM replies r JOIN text_labels l ON r.text = l.text),
{_q.counts_of()}
SELECT anchor_id, positive, negative FROM counts"""

LONG_ROUTE_REPORT_SQL = REPLY_SENTIMENT_REPORT_SQL

ENGLISH_REPLY_REPORT_SQL = f"""WITH {_q.ANCHOR_IDS},
all_replies AS (SELECT t.conversation_id AS anchor_id, t.id AS reply_id, t.tweet AS text, t.language
                FROM tweets t JOIN anchor_ids a ON t.conversation_id = a.anchor_id),
replies AS (SELECT * FROM all_replies WHERE language = 'en' AND reply_id <> anchor_id),
{_REPORT_BODY}"""

CLEAN_REPLY_REPORT_SQL = f"""WITH {_q.ANCHOR_IDS},
raw_replies AS (SELECT t.conversation_id AS anchor_id, t.id AS reply_id, t.tweet AS text
                FROM tweets t JOIN anchor_ids a ON t.conversation_id = a.anchor_id),
stripped AS (SELECT anchor_id, reply_id, {_CLEANED} AS text FROM raw_replies WHERE text IS NOT NULL),
replies AS (SELECT * FROM stripped WHERE length(trim(text, ' ')) >= 10),
{_REPORT_BODY}"""

YEARLY_REPORT_SUMMARY_SQL = f"""WITH report AS ({REPLY_SENTIMENT_REPORT_SQL})
SELECT CAST(year(date_utc) AS INTEGER) AS year, count(DISTINCT anchor_id) AS anchors,
       CAST(sum(replies_count) AS BIGINT) AS scraped_replies,
       CAST(sum(positive) AS BIGINT) AS positive, CAST(sum(negative) AS BIGINT) AS negative
FROM report GROUP BY 1"""
