"""A trained sentence-sentiment model that is a table of word counts.

Naive Bayes on word presence (Narayanan, Arora and Bhatia, 2013): words are the maximal runs
of a-z in the lower-cased text, each text counts once for each of its words, and the counts of
either label are smoothed additively. As in that paper, a word directly after 'not', 'no' or
'never' is a word of its own (negation handling); the smoothing search does without that.

The model is one row per word, saved as Parquet. Texts are scored by joining their words with it
and summing, so neither the driver nor any row ever holds the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replytone.functions.labels import NEGATIVE, NO_LABEL, POSITIVE, negated, sentences, words
from replytone.operators.broadcast import broadcast_if_small
from replytone.operators.sentiment import Scorer

SMOOTHING_GRID = (0.1, 0.5, 1.0, 2.0)
# Sums of logarithms that differ by less are equal but for rounding.
_TIE = 1e-9


def _words_of(text: str | Column, mark_negation: bool) -> Column:
    """Distinct ``(word, negated)`` of a text."""
    def marked(found: Column) -> Column:
        return F.transform(found, lambda w, i: F.struct(
            w.alias("word"), (negated(found, i) if mark_negation else F.lit(False)).alias("negated")))
    text = F.col(text) if isinstance(text, str) else text
    return F.array_distinct(F.transform(F.array(words(text)), marked)[0])


def _odds(positive: Column, negative: Column, totals: dict[str, Column], smoothing: float) -> Column:
    """How much a word speaks for 'positive' over 'negative'; 0 for a word without counts."""
    a = F.lit(float(smoothing))
    odds = (F.log((positive + a) / (totals[POSITIVE] + a * totals["words"]))
            - F.log((negative + a) / (totals[NEGATIVE] + a * totals["words"])))
    return F.when(positive + negative > 0, odds).otherwise(F.lit(0.0))


@dataclass(frozen=True)
class WordModel:
    """``words``: one row per word with the training texts that have it, by label, plain and negated.

    ``totals``: one row with the texts of each label, the sums of those counts and the number of
    different words.
    """

    words: DataFrame
    totals: DataFrame
    smoothing: float = 1.0

    def scores(self, rows: DataFrame, keys: list[str], text: str) -> DataFrame:
        """``keys``, ``predicted`` and ``known`` (whether a word was seen in training) per row of ``rows``.

        ``keys`` tell the rows apart. Equal odds give 'negative'.
        """
        used = rows.select(*keys, F.explode_outer(_words_of(text, True)).alias("use"))
        totals = self.totals.first().asDict()
        known = {name: F.lit(totals[name]) for name in (POSITIVE, NEGATIVE, "words")}
        odds = F.when(F.col("use.negated"), _odds(F.col("negated_positive"), F.col("negated_negative"), known, self.smoothing))
        odds = odds.otherwise(_odds(F.col("plain_positive"), F.col("plain_negative"), known, self.smoothing))
        counts = broadcast_if_small(self.words.withColumnRenamed("word", "_word"))
        joined = used.join(counts, F.col("use.word") == F.col("_word"), "left")
        prior = F.log(F.lit(float(totals["positive_texts"]))) - F.log(F.lit(float(totals["negative_texts"])))
        if not totals["positive_texts"] or not totals["negative_texts"]:
            prior = F.lit(float("inf") if totals["positive_texts"] else float("-inf"))
        score = prior + F.coalesce(F.sum(odds), F.lit(0.0))
        return joined.groupBy(*keys).agg(
            F.when(score > _TIE, POSITIVE).otherwise(NEGATIVE).alias("predicted"),
            F.bool_or(F.col("_word").isNotNull()).alias("known"))


def _label_counts(prefix: str, condition: Column) -> list[Column]:
    return [F.count_if(condition & (F.col("label") == label)).alias(f"{prefix}_{label}") for label in (POSITIVE, NEGATIVE)]


def train_sentiment(examples: DataFrame, smoothing: float = 1.0) -> WordModel:
    """Count the words of ``(text, label)`` rows; labels are 'positive' or 'negative'."""
    used = examples.select("label", F.explode(_words_of("text", True)).alias("use")).select("label", "use.*")
    counts = used.groupBy("word").agg(*_label_counts("plain", ~F.col("negated")), *_label_counts("negated", F.col("negated")))
    texts = examples.agg(*_label_counts("texts", F.col("text").isNotNull())).select(
        F.lit(0).alias("_k"), *[F.col(f"texts_{label}").alias(f"{label}_texts") for label in (POSITIVE, NEGATIVE)])
    kinds = ("plain", "negated")
    sums = counts.agg(
        *[F.coalesce(F.sum(sum(F.col(f"{kind}_{label}") for kind in kinds)), F.lit(0)).alias(label) for label in (POSITIVE, NEGATIVE)],
        F.coalesce(F.sum(sum((F.col(f"{kind}_{POSITIVE}") + F.col(f"{kind}_{NEGATIVE}") > 0).cast("bigint") for kind in kinds)),
                   F.lit(0)).alias("words")).withColumn("_k", F.lit(0))
    return WordModel(counts, sums.join(texts, "_k").drop("_k"), smoothing)


def save_model(model: WordModel, path: str) -> str:
    """Save to a new ``path``; an existing path is an error, never replaced."""
    model.words.write.mode("errorifexists").parquet(f"{path}/words")
    model.totals.withColumn("smoothing", F.lit(float(model.smoothing))).write.mode("errorifexists").parquet(f"{path}/totals")
    return path


def load_model(spark: SparkSession, path: str) -> WordModel:
    totals = spark.read.parquet(f"{path}/totals")
    return WordModel(spark.read.parquet(f"{path}/words"), totals, totals.first()["smoothing"])


def predict(model: WordModel, df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``predicted`` and ``known`` to ``df``; null text is known by no word."""
    texts = df.select(F.coalesce(text, F.lit("")).alias("_t")).distinct()
    scored = model.scores(texts, ["_t"], "_t")
    return df.join(scored, F.coalesce(df[text], F.lit("")) == F.col("_t")).drop("_t")


def cross_validate_smoothing(examples: DataFrame, fold_col: str = "fold", n_folds: int = 5,
                             grid: tuple[float, ...] = SMOOTHING_GRID) -> DataFrame:
    """``alpha, accuracy, chosen`` per smoothing value; ``chosen`` marks the best (smallest on ties).

    Each fold (``fold_col`` from 0 to ``n_folds`` - 1) is scored by the counts of all others, which are those of all texts
    less its own. ``accuracy`` is the mean over the folds that have rows.
    """
    texts = examples.groupBy(F.col(fold_col).alias("fold"), "label", "text").agg(F.count("*").alias("copies"))
    used = texts.select("*", F.explode(_words_of("text", False)["word"]).alias("word"))

    def by_label(prefix: str = "") -> list[Column]:
        return [F.sum(F.when(F.col("label") == label, F.col("copies")).otherwise(F.lit(0))).alias(prefix + label)
                for label in (POSITIVE, NEGATIVE)]

    # Per word, what is left of its counts without each fold.
    folds = texts.groupBy("fold").agg(*by_label("texts_"))
    in_fold = used.groupBy("word", "fold").agg(*by_label())
    everywhere = in_fold.groupBy("word").agg(
        F.sum(POSITIVE).alias("all_" + POSITIVE), F.sum(NEGATIVE).alias("all_" + NEGATIVE),
        F.map_from_entries(F.collect_list(F.struct("fold", F.struct(POSITIVE, NEGATIVE)))).alias("own"))
    left = {label: F.col("all_" + label) - F.coalesce(F.try_element_at("own", F.col("fold"))[label], F.lit(0))
            for label in (POSITIVE, NEGATIVE)}
    # One row per fold: the sums over all words without it, and the number of words left.
    without = everywhere.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
    rest = without.groupBy("fold").agg(
        *[F.sum(n).alias("sum_" + label) for label, n in left.items()],
        F.count_if(left[POSITIVE] + left[NEGATIVE] > 0).alias("words"))
    every = Window.partitionBy()
    priors = folds.select("fold", *[(F.sum(f"texts_{label}").over(every) - F.col(f"texts_{label}")).alias(f"rest_{label}")
                                    for label in (POSITIVE, NEGATIVE)])
    rest = rest.join(priors, "fold")

    totals = {POSITIVE: F.col("sum_" + POSITIVE), NEGATIVE: F.col("sum_" + NEGATIVE), "words": F.col("words")}
    row = ["fold", "label", "text", "copies"]
    scored = texts.select(*row, F.explode_outer(_words_of("text", False)["word"]).alias("word")).join(
        everywhere, "word", "left").join(F.broadcast(rest), "fold")
    odds = [F.coalesce(F.sum(_odds(left[POSITIVE], left[NEGATIVE], totals, a)), F.lit(0.0)).alias(f"odds_{i}")
            for i, a in enumerate(grid)]
    prior = F.first(F.log(F.col("rest_" + POSITIVE) / F.col("rest_" + NEGATIVE))).alias("prior")
    summed = scored.groupBy(*row).agg(prior, *odds)
    tries = F.explode(F.array(*[F.struct(F.lit(float(a)).alias("alpha"), F.col(f"odds_{i}").alias("odds"))
                                for i, a in enumerate(grid)])).alias("try")
    right = F.when(F.col("prior") + F.col("try.odds") > _TIE, POSITIVE).otherwise(NEGATIVE) == F.col("label")
    accuracy = summed.select("*", tries).groupBy("fold", F.col("try.alpha").alias("alpha")).agg(
        (F.sum(F.when(right, F.col("copies")).otherwise(F.lit(0))) / F.sum("copies")).alias("accuracy"))
    means = accuracy.groupBy("alpha").agg(F.avg("accuracy").alias("accuracy"))
    best = F.row_number().over(Window.orderBy(F.desc(F.round("accuracy", 12)), "alpha")) == 1
    return means.select("alpha", "accuracy", best.alias("chosen"))


class ModelScorer(Scorer):
    """Sentence labels from a trained model; 'na' for a sentence with no training word.

    Sentences of each distinct text are exploded, scored by the model and put
    back in order per text, then joined to the rows by text.
    """

    def __init__(self, model: WordModel):
        self.model = model

    def labels(self, df: DataFrame, text: str = "text", out: str = "labels") -> DataFrame:
        texts = df.select(F.col(text).alias("_t")).where(F.col("_t").isNotNull()).distinct()
        sent = texts.select("_t", F.posexplode(sentences("_t")).alias("_sp", "_s"))
        scored = self.model.scores(sent, ["_t", "_sp"], "_s").select(
            "_t", "_sp", F.when(F.col("known"), F.col("predicted")).otherwise(F.lit(NO_LABEL)).alias("_l"))
        per_text = (scored.groupBy("_t")
                    .agg(F.array_sort(F.collect_list(F.struct("_sp", "_l"))).alias("_ls"))
                    .select("_t", F.transform("_ls", lambda x: x["_l"]).alias("_labels")))
        joined = df.join(per_text, df[text].eqNullSafe(per_text["_t"]), "left")
        return joined.withColumn(out, F.coalesce(F.col("_labels"), F.array().cast("array<string>"))).drop(
            "_t", "_labels")
