"""Jobs driven by the trained sentiment model instead of the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replytone.functions.labels import NO_LABEL
from replytone.operators.models import (ModelScorer, cross_validate_smoothing, load_model, predict,
                                        save_model, train_sentiment)
from replytone.operators.sentiment import Scorer
from replytone.plans.report import FOUNDER, extract_replies, reply_sentiment_report, score_replies

HOLDOUT_MODULUS = 5


def is_held_out(example_id: str = "example_id") -> F.Column:
    """Examples whose id is a multiple of five are held out of training."""
    return F.col(example_id) % HOLDOUT_MODULUS == 0


def train_and_evaluate(examples: DataFrame, model_path: str, smoothing: float = 1.0) -> DataFrame:
    """Fit on the training rows, save to ``model_path``, reload, and predict the held-out rows.

    Returns ``example_id, label, predicted`` for each held-out example, from
    the reloaded model.
    """
    train = examples.where(~is_held_out())
    save_model(train_sentiment(train, smoothing), model_path)
    reloaded = load_model(examples.sparkSession, model_path)
    held = examples.where(is_held_out()).select("example_id", "label", "text")
    return predict(reloaded, held).select("example_id", "label", "predicted")


def tune_smoothing(examples: DataFrame) -> DataFrame:
    """Five-fold cross-validated accuracy of each smoothing value on the training rows."""
    train = examples.where(~is_held_out()).withColumn(
        "fold", (F.floor(F.col("example_id") / HOLDOUT_MODULUS) % 5).cast("int"))
    return cross_validate_smoothing(train, "fold")


def trained_scorer(examples: DataFrame, model_path: str) -> ModelScorer:
    """Fit on all examples, save to ``model_path`` and return a scorer over the reloaded model."""
    save_model(train_sentiment(examples), model_path)
    return ModelScorer(load_model(examples.sparkSession, model_path))


def score_with_model(posts: DataFrame, timeline: DataFrame, scorer: ModelScorer,
                     account: str = FOUNDER) -> DataFrame:
    """Model labels per distinct ``(reply_id, text)`` of the account's replies."""
    return score_replies(extract_replies(posts, timeline, account), scorer)


def trained_reply_report(posts: DataFrame, timeline: DataFrame, scorer: ModelScorer,
                         account: str = FOUNDER) -> DataFrame:
    """The reply report with the model's labels."""
    return reply_sentiment_report(posts, timeline, scorer, account)


def score_replies_pretrained(posts: DataFrame, timeline: DataFrame, model_path: str,
                             account: str = FOUNDER) -> DataFrame:
    """Labels of the account's replies from a saved model loaded from ``model_path``."""
    return score_replies(extract_replies(posts, timeline, account), ModelScorer(load_model(posts.sparkSession, model_path)))


def scorer_agreement(posts: DataFrame, timeline: DataFrame, lexicon: Scorer, model: Scorer,
                     account: str = FOUNDER) -> DataFrame:
    """Per anchor, how the two scorers' labels of its reply sentences compare.

    ``sentences`` of distinct (reply, text) pairs; ``agree`` on the same label; ``opposed``: one says
    positive, the other negative; ``missed``: only the lexicon has none; ``unknown``: only the model
    has none. The last four add up to the sentences. Anchors without a sentence have no row.
    """
    replies = extract_replies(posts, timeline, account).where(F.col("text").isNotNull()).select(
        "anchor_id", "reply_id", "text").distinct()
    both = model.labels(lexicon.labels(replies, "text", "lexicon"), "text", "model")
    pairs = both.select("anchor_id", F.explode(F.arrays_zip("lexicon", "model")).alias("pair")).select("anchor_id", "pair.*")
    same, no_word, no_model = (F.col("lexicon") == F.col("model"), F.col("lexicon") == NO_LABEL, F.col("model") == NO_LABEL)
    counts = pairs.groupBy("anchor_id").agg(
        F.count("*").alias("sentences"), F.count_if(same).alias("agree"),
        F.count_if(~same & ~no_word & ~no_model).alias("opposed"),
        F.count_if(~same & no_word).alias("missed"), F.count_if(~same & no_model).alias("unknown"))
    return counts.withColumn("agreement", F.col("agree") / F.col("sentences"))
