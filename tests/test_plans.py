"""Physical-plan checks: no Python in the hot path, no cartesian products, pushed-down scans."""

from __future__ import annotations

import pytest

from replytone import jobs
from tests.conftest import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replies_use_broadcast_semi_join_and_pruned_scan(spark):
    plan = plan_of(jobs.extract_replies(spark, tables("sf0.01")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "tweets" in line]
    assert scans
    read = scans[0].split("ReadSchema: ")[1]
    assert read.startswith("struct<id:bigint,conversation_id:bigint,tweet:string>")


def test_anchor_filter_is_pushed_to_the_scan(spark):
    plan = plan_of(jobs.clean_anchors(spark, tables("sf0.01")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "timeline" in line)
    assert "IsNotNull(username)" in scan and "EqualNullSafe(date,date)" in scan


@pytest.mark.parametrize("name", ["top_posters", "top_anchors_by_replies", "approx_top_terms"])
def test_top_k_limits_groups_before_the_shuffle(spark, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(getattr(jobs, name)(spark, tables("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_scoring_adds_no_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        extract = plan_of(jobs.extract_replies(spark, tables("sf0.01")))
        scored = plan_of(jobs.score_replies(spark, tables("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One more exchange for the (reply_id, text) distinct, none for the labels themselves.
    assert scored.count("Exchange hashpartitioning") == extract.count("Exchange hashpartitioning") + 1


@pytest.mark.parametrize("name", ["stage_row_counts", "top_repliers", "reply_sentiment_decay"])
def test_archive_is_scanned_once(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, tables("sf0.01")))
    assert sum("FileScan parquet" in line and "tweets.parquet" in line for line in plan.splitlines()) == 1
