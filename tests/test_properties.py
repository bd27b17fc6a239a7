"""Laws the jobs must keep: repeats and layout do not matter, routes agree, cleaning is idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F

from replytone import jobs
from replytone.operators.sentiment import LexiconScorer
from replytone.plans import report as R
from replytone.sources.tables import Tables
from tests.conftest import tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_report_ignores_repeats_and_partitioning(spark):
    t = Tables(spark, tables("sf0.01"))
    scorer = LexiconScorer(t.lexicon)
    base = rows(R.reply_sentiment_report(t.tweets, t.timeline, scorer))
    shaken = R.reply_sentiment_report(t.tweets.unionByName(t.tweets.sample(0.3, seed=3)).repartition(13),
                                      t.timeline.unionByName(t.timeline).repartition(3), scorer)
    assert rows(shaken) == base


def test_join_route_scores_like_map_route(spark):
    t = Tables(spark, tables("sf0.01"))
    replies = R.extract_replies(t.tweets, t.timeline)
    by_map = R.count_reply_sentiment(R.attach_reply_scores(replies, LexiconScorer(t.lexicon)))
    by_join = R.count_reply_sentiment(R.attach_reply_scores(replies, LexiconScorer(t.lexicon, force_join=True)))
    assert rows(by_map) == rows(by_join)


def test_english_report_never_exceeds_flagship(spark):
    full = {(r.anchor_id, r.replies_count): (r.positive, r.negative)
            for r in jobs.reply_sentiment_report(spark, tables("sf0.01")).collect()}
    for r in jobs.english_reply_report(spark, tables("sf0.01")).collect():
        p, n = full[(r.anchor_id, r.replies_count)]
        assert r.positive <= p and r.negative <= n


def test_reply_row_count_law(spark):
    t = Tables(spark, tables("odd"))
    ids = [r.id for r in t.timeline.where(F.lower("username") == "qorvane_lead").select("id").distinct().collect()]
    expected = t.tweets.where(F.col("conversation_id").isin(ids)).count()
    assert jobs.extract_replies(spark, tables("odd")).count() == expected


def test_search_law_and_keyword_layout(spark):
    hits = jobs.search_keywords(spark, tables("sf0.01"))
    lead = {r.id for r in hits.where(F.col("keyword") == "qorvane_lead").collect()}
    plain = {r.id for r in hits.where(F.col("keyword") == "qorvane").collect()}
    assert lead <= plain


def test_partition_counts_sum_to_archive(spark):
    t = Tables(spark, tables("sf0.01"))
    audit = jobs.duplicate_scrape_audit(spark, tables("sf0.01"))
    assert audit.agg(F.sum("rows")).first()[0] == t.tweets.count()


def test_one_conversation_is_hot(spark):
    sizes = jobs.thread_sizes(spark, tables("sf0.1"))
    total = Tables(spark, tables("sf0.1")).tweets.select("id").distinct().count()
    assert sizes.agg(F.max("posts")).first()[0] > 0.05 * total
