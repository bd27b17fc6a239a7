"""Sketch-based and sampling jobs against exact answers computed with plain Spark aggregates."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from replytone import jobs
from replytone.functions.labels import words
from replytone.functions.times import valid_date
from replytone.plans.report import extract_replies
from replytone.plans.threads import REPLY_COLUMNS, sample_for_review
from replytone.sources.tables import Tables
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_repliers_within_bound(spark, scale):
    t = Tables(spark, tables(scale))
    exact = {r.anchor_id: r.n for r in extract_replies(t.tweets, t.timeline, keep=REPLY_COLUMNS)
             .groupBy("anchor_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.anchor_id: r.repliers for r in jobs.approx_distinct_repliers(spark, tables(scale)).collect()}
    assert set(got) == set(exact)
    for a, n in exact.items():
        if n <= 100:
            assert got[a] == n
        else:
            assert abs(got[a] - n) <= math.ceil(0.05 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_delay_quantiles_rank_within_bound(spark, scale):
    t = Tables(spark, tables(scale))
    from replytone.plans.threads import _delays
    delays = {}
    for r in _delays(t.tweets, t.timeline, "qorvane_lead").collect():
        delays.setdefault(r.anchor_id, []).append(r.minutes)
    for r in jobs.approx_reply_delay_quantiles(spark, tables(scale)).collect():
        values = sorted(delays[r.anchor_id])
        n = len(values)
        assert r.replies == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_top_terms_within_bound(spark):
    base = tables("sf0.1")
    posts = Tables(spark, base).tweets
    units = (posts.where(F.col("language") == "en")
             .select(F.year(valid_date("date")).alias("year"), "id", "tweet").where(F.col("year").isNotNull())
             .distinct())
    n_posts = {r.year: r.n for r in units.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
    exact = {}
    for r in (units.select("year", F.explode(F.array_distinct(words(F.coalesce("tweet", F.lit(""))))).alias("w"))
              .groupBy("year", "w").count().collect()):
        exact.setdefault(r.year, {})[r.w] = r["count"]
    got = {}
    for r in jobs.approx_top_terms(spark, base).collect():
        got.setdefault(r.year, []).append((r.rank, r.term, r.posts))
    assert set(got) == set(exact)
    for year, ranked in got.items():
        ranked.sort()
        assert [rk for rk, _, _ in ranked] == list(range(1, 11))
        tol = 0.01 * n_posts[year]
        for _, term, posts in ranked:
            assert abs(posts - exact[year][term]) <= tol
        tenth = sorted(exact[year].values(), reverse=True)[9]
        must = {w for w, c in exact[year].items() if c > tenth + 0.02 * n_posts[year]}
        assert must <= {term for _, term, _ in ranked}


def test_sample_size_and_repeatability(spark):
    scored = jobs.score_replies(spark, tables("sf0.1"))
    sample = sample_for_review(scored, 0.01, seed=11)
    strata = {r.stratum: r.n for r in scored.select(
        F.when(F.size("labels") == 0, "none").otherwise(F.col("labels")[0]).alias("stratum"))
        .groupBy("stratum").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {r.stratum: r.n for r in sample.groupBy("stratum").agg(F.count(F.lit(1)).alias("n")).collect()}
    for stratum, n in strata.items():
        assert abs(sizes.get(stratum, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    again = sample_for_review(scored.repartition(7), 0.01, seed=11)
    assert sorted(tuple(r) for r in sample.collect()) == sorted(tuple(r) for r in again.collect())
    other = sample_for_review(scored, 0.01, seed=12)
    assert sorted(tuple(r) for r in other.collect()) != sorted(tuple(r) for r in sample.collect())
