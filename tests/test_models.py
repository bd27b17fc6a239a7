"""The trained sentiment model: quality, save/reload identity and the smoothing search."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from replytone import jobs
from replytone.functions.labels import sentences
from replytone.operators.models import load_model, predict, save_model, train_sentiment
from replytone.operators.sentiment import LexiconScorer
from replytone.plans import modelled as M
from replytone.sources.tables import Tables
from tests.conftest import tables


def plain_nb(rows, alpha):
    """Multinomial naive Bayes on distinct-word presence, written out directly."""
    docs, counts, vocab = {}, {}, set()
    for text, label in rows:
        ws = set(re.findall(r"[a-z]+", text.lower()))
        vocab |= ws
        docs[label] = docs.get(label, 0) + 1
        c = counts.setdefault(label, {})
        for w in ws:
            c[w] = c.get(w, 0) + 1
    n = sum(docs.values())
    model = {}
    for label in docs:
        total = sum(counts[label].values())
        model[label] = (math.log(docs[label] / n),
                        {w: math.log((counts[label].get(w, 0) + alpha) / (total + alpha * len(vocab))) for w in vocab})

    def predict_one(text):
        ws = set(re.findall(r"[a-z]+", text.lower()))
        scores = {lab: p + sum(th[w] for w in ws if w in th) for lab, (p, th) in model.items()}
        best = max(scores.values())
        return sorted(lab for lab, v in scores.items() if v == best)[0]
    return predict_one


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_accuracy(spark, scale):
    rows = jobs.train_sentiment_model(spark, tables(scale)).collect()
    assert rows and all(r.predicted in ("positive", "negative") for r in rows)
    assert all(r.example_id % 5 == 0 for r in rows)
    assert sum(r.predicted == r.label for r in rows) / len(rows) >= 0.75


def test_reloaded_model_predicts_identically(spark, scratch):
    examples = Tables(spark, tables("sf0.01")).sentiment_examples
    model = train_sentiment(examples.where(~M.is_held_out()))
    save_model(model, f"{scratch}/model")
    held = examples.where(M.is_held_out())
    before = sorted(tuple(r) for r in predict(model, held).select("example_id", "predicted", "known").collect())
    after = sorted(tuple(r) for r in predict(load_model(spark, f"{scratch}/model"), held)
                   .select("example_id", "predicted", "known").collect())
    assert before == after


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd", "sf0.1"])
def test_smoothing_search_matches_direct_model(spark, scale):
    examples = pq.read_table(f"{tables(scale)}/sentiment_examples.parquet").to_pylist()
    train = [r for r in examples if r["example_id"] % 5 != 0]
    expected = {}
    for alpha in (0.1, 0.5, 1.0, 2.0):
        accs = []
        for fold in range(5):
            fit = plain_nb([(r["text"], r["label"]) for r in train if (r["example_id"] // 5) % 5 != fold], alpha)
            test = [r for r in train if (r["example_id"] // 5) % 5 == fold]
            if test:
                accs.append(sum(fit(r["text"]) == r["label"] for r in test) / len(test))
        expected[alpha] = sum(accs) / len(accs)
    got = {r.alpha: (r.accuracy, r.chosen) for r in jobs.tune_sentiment_smoothing(spark, tables(scale)).collect()}
    assert sorted(got) == [0.1, 0.5, 1.0, 2.0]
    for alpha, acc in expected.items():
        assert got[alpha][0] == pytest.approx(acc, abs=1e-12)
    best = max(expected.values())
    chosen = min(a for a, v in expected.items() if v == best)
    assert [a for a, (_, c) in got.items() if c] == [chosen]


def test_model_labels_agree_with_lexicon_on_polar_sentences(spark):
    base = tables("sf0.01")
    scored = jobs.score_with_trained_model(spark, base)
    lex = LexiconScorer(Tables(spark, base).lexicon)
    both = lex.labels(scored.select("reply_id", "text", F.col("labels").alias("model")), "text", "lexicon")
    pairs = both.select(F.explode(F.arrays_zip("model", "lexicon")).alias("p")).select("p.model", "p.lexicon")
    polar = pairs.where(F.col("lexicon").isin("positive", "negative"))
    total = polar.count()
    agree = polar.where(F.col("model") == F.col("lexicon")).count()
    assert total > 0 and agree / total >= 0.70
    # One label per sentence, in order.
    check = scored.select(F.size("labels").alias("n"), F.size(sentences("text")).alias("s"))
    assert check.where(F.col("n") != F.col("s")).count() == 0


def test_trained_report_bounds(spark):
    base = tables("sf0.01")
    report = jobs.trained_reply_report(spark, base)
    lexicon_report = jobs.reply_sentiment_report(spark, base)
    assert report.columns == lexicon_report.columns
    t = Tables(spark, base)
    from replytone.plans.report import extract_replies
    per_anchor = (extract_replies(t.tweets, t.timeline).where(F.col("text").isNotNull())
                  .select("anchor_id", "reply_id", "text").distinct()
                  .groupBy("anchor_id").agg(F.sum(F.size(sentences("text"))).alias("sentences")))
    joined = report.join(per_anchor, "anchor_id")
    assert joined.count() == report.count()
    assert joined.where(F.col("positive") + F.col("negative") > F.col("sentences")).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_scorer_agreement(spark, scale):
    base = tables(scale)
    examples = pq.read_table(f"{base}/sentiment_examples.parquet").to_pylist()
    seen = {w for r in examples for w in re.findall("[a-z]+", r["text"].lower())}
    lexicon = {(r["reply_id"], r["text"]): r["labels"] for r in jobs.score_replies(spark, base).collect()}
    model = {(r["reply_id"], r["text"]): r["labels"] for r in jobs.score_with_trained_model(spark, base).collect()}
    replies = {tuple(r) for r in jobs.extract_replies(spark, base).collect() if r["text"] is not None}
    expected = {}
    for anchor, reply, text in replies:
        for a, b in zip(lexicon[reply, text], model[reply, text], strict=True):
            counts = expected.setdefault(anchor, [0] * 5)
            kind = 1 if a == b else 3 if a == "na" else 4 if b == "na" else 2
            counts[0] += 1
            counts[kind] += 1
        parts = [s for s in re.findall("[^.!?]+", text) if s.strip()]
        if len(parts) == len(model[reply, text]):
            for part, label in zip(parts, model[reply, text], strict=True):
                assert (label == "na") == (not seen & set(re.findall("[a-z]+", part.lower())))
    found = {r["anchor_id"]: list(r)[1:6] for r in jobs.scorer_agreement(spark, base).collect()}
    assert found == expected
    sentences, _, opposed, missed, unknown = map(sum, zip(*expected.values()))
    if len(examples) >= 200:
        labelled = sum(label != "na" for anchor, *key in replies for label in lexicon[tuple(key)])
        assert opposed + unknown <= 0.3 * labelled


def test_word_odds_match_a_direct_model(spark):
    """Texts made up so that negated words matter and one ties."""
    rows = [("good day", "positive"), ("not bad at all", "positive"), ("bad day", "negative"), ("not good", "negative")]
    model = train_sentiment(spark.createDataFrame(rows, "text string, label string"))
    asked = ["good", "bad", "not good", "not bad", "day", "", "unheard of", None]
    found = {r["text"]: (r["predicted"], r["known"]) for r in predict(
        model, spark.createDataFrame([(t,) for t in asked], "text string")).collect()}
    assert found == {"good": ("positive", True), "bad": ("negative", True), "not good": ("negative", True),
                     "not bad": ("positive", True), "day": ("negative", True), "": ("negative", False),
                     "unheard of": ("negative", False), None: ("negative", False)}
