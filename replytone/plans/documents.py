"""Sentiment and tokens of HTML documents (Q&A questions and answers).

A body is lower-cased, tags and '.', ',' and '?' become spaces, white space
is collapsed and trimmed; the document's label is the first sentence label of
that text ('' when there is none). Scoring is a narrow expression; the bodies
are spread over a fixed number of partitions first so that a few very long
bodies do not leave most tasks idle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replytone.functions.labels import NEGATIVE, NO_LABEL, POSITIVE, first_label
from replytone.functions.text import clean_document, normalized_tokens, tokens
from replytone.operators.ordering import rebalance_at_least
from replytone.plans.report import Scorer

SCORING_PARTITIONS = 128


def document_labels(docs: DataFrame, scorer: Scorer, body: str = "body",
                    partitions: int | None = SCORING_PARTITIONS) -> DataFrame:
    """Add ``sentiment``: the first sentence label of the cleaned body, '' for none.

    Bodies are spread over at least ``partitions`` partitions before scoring;
    a larger input keeps its own partitioning and pays no shuffle.
    """
    src = rebalance_at_least(docs, partitions) if partitions else docs
    cleaned = src.withColumn("_doc", clean_document(F.coalesce(F.col(body), F.lit(""))))
    return scorer.labels(cleaned, "_doc", "_labels").withColumn(
        "sentiment", first_label("_labels")).drop("_doc", "_labels")


def document_sentiment(questions: DataFrame, scorer: Scorer,
                       partitions: int | None = SCORING_PARTITIONS) -> DataFrame:
    """One label per question: ``id, sentiment``."""
    return document_labels(questions.select("id", "body"), scorer, partitions=partitions).select(
        "id", "sentiment")


def answer_sentiment(answers: DataFrame, scorer: Scorer,
                     partitions: int | None = SCORING_PARTITIONS) -> DataFrame:
    """One label per answer: ``id, parent_id, sentiment``."""
    return document_labels(answers.select("id", "parent_id", "body"), scorer, partitions=partitions).select(
        "id", "parent_id", "sentiment")


def answer_thread_sentiment(answers: DataFrame, scorer: Scorer) -> DataFrame:
    """Per question id named by answers: answers, and how many read positive and negative."""
    lab = answer_sentiment(answers, scorer, partitions=None)
    return (lab.groupBy("parent_id")
            .agg(F.count(F.lit(1)).alias("answers"),
                 F.count_if(F.col("sentiment") == POSITIVE).alias("positive"),
                 F.count_if(F.col("sentiment") == NEGATIVE).alias("negative")))


def utc_month(ts: str) -> F.Column:
    """``YYYY-MM`` of an instant in UTC, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))
    return F.substring(day.cast("string"), 1, 7)


def question_sentiment_by_month(questions: DataFrame, scorer: Scorer) -> DataFrame:
    """Per UTC month of creation: questions and how many read positive, negative or neither."""
    lab = document_labels(questions.select("id", "creation_date", "body"), scorer, partitions=None)
    return (lab.groupBy(utc_month("creation_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("questions"),
                 F.count_if(F.col("sentiment") == POSITIVE).alias("positive"),
                 F.count_if(F.col("sentiment") == NEGATIVE).alias("negative"),
                 F.count_if(F.col("sentiment").isin(NO_LABEL, "")).alias("none")))


def tokenize_text(docs: DataFrame, body: str = "body") -> DataFrame:
    """One row per token of the cleaned body: ``id, position, token`` (0-based positions)."""
    toks = docs.select("id", tokens(clean_document(F.col(body))).alias("_t"))
    return toks.select("id", F.posexplode("_t").alias("position", "token")).select(
        "id", F.col("position").cast("int"), "token")


def normalize_tokens(docs: DataFrame, body: str = "body") -> DataFrame:
    """Letter-only tokens of the cleaned body, empty ones dropped and positions renumbered."""
    toks = docs.select("id", normalized_tokens(tokens(clean_document(F.col(body)))).alias("_t"))
    return toks.select("id", F.posexplode("_t").alias("position", "token")).select(
        "id", F.col("position").cast("int"), "token")


# Reference SQL (DuckDB) of what the jobs above return; the tests compare the jobs with it.
from replytone.plans import sqlparts as _q

_TOKEN = r"'[^\s()?!.-](?:[^\s-]*[^\s()?!.-])?|[()?!.]+'"


def _doc_labels(table: str, cols: str) -> str:
    return f"""
docs AS (SELECT {cols}, {_q.html_text()} AS text FROM {table}),
texts AS (SELECT DISTINCT text FROM docs),
{_q.text_labels()},
labelled AS (SELECT d.*, coalesce(l.labels[1], '') AS sentiment FROM docs d JOIN text_labels l USING (text))"""


DOCUMENT_SENTIMENT_SQL = f"WITH {_doc_labels('questions', 'id')} SELECT id, sentiment FROM labelled"

ANSWER_SENTIMENT_SQL = f"WITH {_doc_labels('answers', 'id, parent_id')} SELECT id, parent_id, sentiment FROM labelled"

ANSWER_THREAD_SENTIMENT_SQL = f"""WITH {_doc_labels('answers', 'id, parent_id')}
SELECT parent_id, count(*) AS answers, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM labelled GROUP BY parent_id"""

QUESTION_SENTIMENT_BY_MONTH_SQL = f"""WITH {_doc_labels('questions', 'id, creation_date')}
SELECT strftime(creation_date AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS questions,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment IN ('na', '')) AS none
FROM labelled GROUP BY 1"""

TOKENIZE_TEXT_SQL = f"""
WITH t AS (SELECT id, regexp_extract_all({_q.html_text()}, {_TOKEN}) AS toks FROM questions)
SELECT id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS position, unnest(toks) AS token
FROM t WHERE len(toks) > 0"""

NORMALIZE_TOKENS_SQL = f"""
WITH t AS (SELECT id, list_filter(list_transform(regexp_extract_all({_q.html_text()}, {_TOKEN}),
             lambda x: regexp_replace(regexp_replace(x, '<[^>]*>', '', 'g'), '[^A-Za-z]', '', 'g')),
             lambda x: x <> '') AS toks FROM questions)
SELECT id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS position, unnest(toks) AS token
FROM t WHERE len(toks) > 0"""
