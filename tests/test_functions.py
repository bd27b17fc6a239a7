"""Column expressions on small made-up rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from replytone.functions import labels as L
from replytone.functions import times as TM
from replytone.operators.aggregates import count_sentiment, dedup_by_key
from replytone.operators.filters import filter_min_length
from replytone.operators.sentiment import LexiconScorer
from replytone.sources.csv_lines import field_count

TEST_LEXICON = [("good", 1), ("great", 1), ("love", 1), ("bad", -1), ("hate", -1)]


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_local_times_to_iso_utc(spark):
    df = spark.createDataFrame(
        [("2012-08-23", "20:08:43"), ("2020-01-01", "00:30:00"), ("2020-01-01", "24:30:00"),
         ("2019-12-31", "17:00:00"), ("2019-02-30", "10:00:00"), ("date", "time"), ("2020-01-01", "1:2:3")],
        "d string, t string")
    ts = TM.local_to_utc("d", "t")
    got = [(r.iso, r.day) for r in df.select(TM.iso_utc_text(ts).alias("iso"), TM.utc_date(ts).alias("day")).collect()]
    assert got == [("2012-08-24T03:08:43Z", dt.date(2012, 8, 24)), ("2020-01-01T07:30Z", dt.date(2020, 1, 1)),
                   ("2020-01-01T07:30Z", dt.date(2020, 1, 1)), ("2020-01-01T00:00Z", dt.date(2020, 1, 1)),
                   (None, None), (None, None), (None, None)]


def test_local_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        df = spark.createDataFrame([("2020-03-08", "02:30:00")], "d string, t string")
        assert df.select(TM.iso_utc_text(TM.local_to_utc("d", "t"))).first()[0] == "2020-03-08T09:30Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_epoch_ms_date_is_utc(spark):
    df = spark.createDataFrame([(0,), (86_399_999,), (86_400_000,), (-1,)], "ms bigint")
    assert [r[0] for r in df.select(TM.epoch_ms_date("ms")).collect()] == [
        dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1969, 12, 31)]


def test_min_length_keeps_untrimmed_text(spark):
    df = spark.createDataFrame([(" 123456789 ",), (" 1234567890 ",), (None,)], "text string")
    assert [r.text for r in filter_min_length(df, "text", 10).collect()] == [" 1234567890 "]


def test_lexicon_labels_edge_cases(spark):
    scorer = LexiconScorer(spark.createDataFrame(TEST_LEXICON, "word string, weight int"))
    texts = ["Not good. Great!", "", None, "  \t ", "never bad", "no no good", "GOOD. bad?", "ok 👍",
             "Bad price, good car. I hate it."]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.labels for r in scorer.labels(df).collect()}
    assert got == {0: ["negative", "positive"], 1: [], 2: [], 3: [], 4: ["positive"], 5: ["negative"],
                   6: ["positive", "negative"], 7: ["na"], 8: ["na", "negative"]}


def test_map_and_join_routes_agree(spark):
    lexicon = spark.createDataFrame(TEST_LEXICON, "word string, weight int")
    texts = ["Not good. Great!", "", None, "love love hate. no bad!", "x.y.z", "Never hate... good?"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    by_map = {r.i: r.labels for r in LexiconScorer(lexicon).labels(df).collect()}
    by_join = {r.i: r.labels for r in LexiconScorer(lexicon, force_join=True).labels(df).collect()}
    assert by_map == by_join
    assert not LexiconScorer(lexicon, force_join=True).uses_map


def test_distinct_labels_carry_values_of_their_key(spark):
    lexicon = spark.createDataFrame(TEST_LEXICON, "word string, weight int")
    rows = [(1, "Great!", 5), (1, "Not good.", 3), (1, "Great!", 9), (2, None, 1), (None, "Love.", 4)]
    df = spark.createDataFrame(rows, "k int, text string, at int")
    found = [sorted((str(r.k), r.labels, r.first) for r in LexiconScorer(lexicon, force_join=force_join).distinct_labels(
        df, ["k"], per_key=[F.min("at").alias("first")]).collect()) for force_join in (False, True)]
    assert found[0] == found[1] == [("1", ["negative"], 3), ("1", ["positive"], 3), ("None", ["positive"], 4)]


def test_first_label_and_polarity(spark):
    df = spark.createDataFrame([([],), (["na", "positive"],)], "l array<string>")
    assert [r[0] for r in df.select(L.first_label("l")).collect()] == ["", "na"]
    pol = spark.createDataFrame([("negative",), ("positive",), ("Positive",)], "v string")
    assert [r[0] for r in pol.select(L.label_polarity("v")).collect()] == [-1, 1, 0]


def test_count_sentiment_row_presence(spark):
    df = spark.createDataFrame(
        [(1, ["na"]), (1, ["na", "na"]), (2, ["neutral"]), (3, []), (4, ["positive", "negative", "positive"])],
        "anchor_id bigint, labels array<string>")
    got = {r.anchor_id: (r.positive, r.negative) for r in count_sentiment(df).collect()}
    assert got == {2: (0, 0), 3: (0, 0), 4: (2, 1)}


def test_dedup_by_key_takes_smallest_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, "b", "x"), (1, "a", None), (1, "a", "y"), (2, "c", "z")],
                               "id int, t string, text string")
    once = dedup_by_key(df, "id", ["t", "text"])
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a", None), (2, "c", "z")]
    assert sorted(tuple(r) for r in dedup_by_key(once, "id", ["t", "text"]).collect()) == sorted(
        tuple(r) for r in once.collect())


def test_field_count_rule(spark):
    lines = ["", "a,b", '"a,b",c', 'x,"y""z",w', '"a,b', 'tail",x,y', ",,,"]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    assert [r[0] for r in df.select(field_count("line")).collect()] == [1, 2, 2, 3, 2, 3, 4]


def test_sentences_trim_and_drop_blank(spark):
    got = one(spark, L.sentences("v"), "  Hi there.\t\n! Two  ? ")
    assert got == ["Hi there", "Two"]
    assert one(spark, F.size(L.sentences("v")), None) == 0


def test_repeated_and_many_lexicon_words(spark):
    rows = [("Sick", 3), ("sick", -1), ("ugly", -2)]  # made-up weights
    padded = rows + [(f"unused{i}", 1) for i in range(5000)]
    df = spark.createDataFrame([(0, "so sick. Ugly! not ugly"), (1, None)], "i int, text string")
    expected = {0: ["positive", "negative", "positive"], 1: []}
    for words in (rows, padded):
        for force_join in (False, True):
            scorer = LexiconScorer(spark.createDataFrame(words, "word string, weight int"), force_join=force_join)
            assert scorer.uses_map != force_join
            assert {r.i: r.labels for r in scorer.labels(df).collect()} == expected
