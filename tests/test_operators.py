"""Operators on small made-up tables: projections, joins, label explode, unions, ordering."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from replytone.functions.labels import finish_annotations
from replytone.operators.aggregates import count_rows, count_sentiment, explode_labels, polarity_counts
from replytone.operators.filters import project_rename
from replytone.operators.joins import anti_join_small, join_scores_to_replies
from replytone.operators.ordering import partition_sizes, preview, rebalance, sort_by_text_key
from replytone.operators.windows import assign_day_windows
from replytone.sources.csv_lines import read_posts
from tests.conftest import tables


def test_project_rename_nested(spark):
    df = spark.createDataFrame([(1, [("s1", "positive")])], "id int, sentiment array<struct<sentence:string,result:string>>")
    out = project_rename(df, {"id": "doc_id", "sentiment.result": "labels"})
    assert out.columns == ["doc_id", "labels"] and out.first().labels == ["positive"]


def test_scores_join_replies_many_to_many(spark):
    scores = spark.createDataFrame([(1, ["na"]), (1, ["na"]), (2, ["positive"])], "reply_id bigint, labels array<string>")
    replies = spark.createDataFrame([(10, 1, "a"), (10, 1, "a"), (20, 2, "b")], "anchor_id bigint, reply_id bigint, text string")
    assert join_scores_to_replies(scores, replies).count() == 5


def test_explode_labels_string_and_array(spark):
    piped = spark.createDataFrame([(1, "positive|na|negative|"), (2, "na"), (3, ""), (4, "neutral")],
                                  "anchor_id bigint, labels string")
    got = sorted(tuple(r) for r in explode_labels(piped).collect())
    assert got == [(1, "negative"), (1, "positive"), (3, ""), (4, "neutral")]
    counts = {r.anchor_id: (r.positive, r.negative) for r in polarity_counts(explode_labels(piped)).collect()}
    arrays = spark.createDataFrame([(1, ["positive", "na", "negative"]), (2, ["na"]), (3, []), (4, ["neutral"])],
                                   "anchor_id bigint, labels array<string>")
    assert counts == {r.anchor_id: (r.positive, r.negative) for r in count_sentiment(arrays).collect()}


def test_finish_annotations(spark):
    df = spark.createDataFrame([([("Good car", "positive"), ("Meh", "na")],)],
                               "a array<struct<sentence:string,result:string>>")
    row = df.select(finish_annotations("a").alias("x"), finish_annotations("a", False).alias("y"),
                    finish_annotations("a", False, True).alias("z")).first()
    assert row.x == ["positive", "na"] and row.y == "positive@na" and row.z == "positive#Good car@na#Meh"


def test_anti_join_small(spark):
    big = spark.createDataFrame([(1,), (2,), (None,), (3,)], "k bigint")
    small = spark.createDataFrame([(2,)], "k bigint")
    assert sorted(r.k for r in anti_join_small(big, small, "k", "k").collect()) == [1, 3]


def test_ordering_helpers(spark):
    df = spark.createDataFrame([(9,), (10,), (2,)], "id bigint")
    assert [r.id for r in sort_by_text_key(df, ["id"]).collect()] == [10, 2, 9]
    top = preview(df, ["id"], 2).collect()
    assert [(r.id, r.position) for r in top] == [(2, 1), (9, 2)]
    spread = rebalance(df, 3)
    assert spread.rdd.getNumPartitions() == 3
    assert partition_sizes(spread).agg(F.sum("count")).first()[0] == 3
    assert count_rows(df, "rows_seen").first().asDict() == {"stage": "rows_seen", "rows": 3}


def test_day_windows_hold_each_instant_twice(spark):
    df = spark.createDataFrame([(1, 86_400_000 + 5)], "id int, ms bigint").select("id", F.timestamp_millis("ms").alias("ts"))
    out = assign_day_windows(df, "ts").collect()
    assert len(out) == 2
    assert sorted(int(r.window_start.timestamp()) for r in out) == [0, 86400]
