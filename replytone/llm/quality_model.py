"""Text quality scores from a logistic regression over hashed word n-grams.

Words and runs of punctuation, and pairs of neighbours among them, are hashed
into a fixed number of buckets. Weights are trained with follow-the-regularised-
leader updates (FTRL-Proximal), so rare features stay at zero. A text's score is
the sigmoid of the dot product between the weights and its feature frequencies.

Null and empty texts have no features and get the score of the bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replytone.llm.text_arrays import (
    WORDS_AND_MARKS, buffer_of, find_words, hash_words, mix, slices)
from replytone.session import keep_batches_small

BUCKETS = 1 << 20
# Labelled texts that a model is fitted on at most; those with the smallest hash of their id.
MAX_EXAMPLES = 8_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.1
# A feature's value is its share of the text's features times this.
SCALE = 100.0

_REPEAT = np.uint64(0x5BD1E9955BD1E995)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every unigram and bigram, and the index of its text (ascending)."""
    starts, ends, texts = find_words(data, offsets, WORDS_AND_MARKS)
    words = hash_words(data, starts, ends, fold_case=False)
    if not len(words):
        return np.empty(0, np.int64), texts
    same_text = texts[1:] == texts[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    pairs[words[1:] == words[:-1]] = _REPEAT  # any word said twice in a row
    buckets = np.concatenate([words, pairs[same_text]]) & np.uint64(BUCKETS - 1)
    owner = np.concatenate([texts, texts[1:][same_text]])
    order = np.argsort(owner, kind="stable")
    return buckets[order].astype(np.int64), owner[order]


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def fit(examples: list[tuple[np.ndarray, float]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights (the last is the bias) from (buckets, label) pairs, in the order given."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    counted = []
    for buckets, label in examples:
        at, times = np.unique(buckets, return_counts=True)
        value = np.append(times * (SCALE / max(1, len(buckets))), 1.0)
        counted.append((np.append(at, BUCKETS), value, label))

    def weights(zs, ns):
        return np.where(np.abs(zs) <= L1, 0.0,
                        (np.sign(zs) * L1 - zs) / ((BETA + np.sqrt(ns)) / ALPHA + L2))

    for _ in range(epochs):
        for at, value, label in counted:
            zs, ns = z[at], n[at]
            w = weights(zs, ns)
            gradient = (_sigmoid(w @ value) - label) * value
            squares = gradient * gradient
            z[at] = zs + gradient - (np.sqrt(ns + squares) - np.sqrt(ns)) / ALPHA * w
            n[at] = ns + squares
    return weights(z, n).astype(np.float32)


def predict(weights: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text."""
    count = len(offsets) - 1
    buckets, texts = features(data, offsets)
    sums = np.bincount(texts, weights[buckets], count)
    sizes = np.bincount(texts, minlength=count)
    return _sigmoid(sums * SCALE / np.maximum(sizes, 1) + weights[-1])


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "label", max_examples: int = MAX_EXAMPLES) -> np.ndarray:
    """Fit weights on at most ``max_examples`` rows of ``labelled`` (label 0 or 1).

    Rows without a label or id are left out. The weights have a fixed size, so they
    fit on the driver whatever the size of the corpus. Without any row, all weights
    are 0 and every score is 0.5.
    """
    keep_batches_small(labelled.sparkSession)
    picked = (labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                              F.col(label_col).cast("double").alias("label"))
              .where("id IS NOT NULL AND label IS NOT NULL")
              .withColumn("turn", F.xxhash64("id")).orderBy("turn", "label").limit(max_examples))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            buckets, texts = features(*buffer_of(batch.column("text")))
            cuts = np.searchsorted(texts, np.arange(batch.num_rows + 1))
            packed = [buckets[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.record_batch({"turn": batch.column("turn"), "label": batch.column("label"),
                                   "buckets": pa.array(packed, pa.binary())})

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
        rows.sort()
        weights = fit([(np.frombuffer(buckets, np.int32), label) for _, label, buckets in rows])
        yield pa.record_batch({"weights": pa.array([weights.tobytes()], pa.binary())})

    found = (picked.mapInArrow(extract, "turn long, label double, buckets binary")
             .coalesce(1).mapInArrow(fit_all, "weights binary").first())
    return np.frombuffer(found["weights"], np.float32)


def score(texts: DataFrame, weights: np.ndarray, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher: label 1 is likelier) for every row of ``texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            scores = predict(weights, *buffer_of(batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    rows = texts.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")


def keep_good(texts: DataFrame, weights: np.ndarray, threshold: float,
              text_col: str = "text") -> DataFrame:
    """The rows of ``texts``, all columns, that score at least ``threshold``."""
    keep_batches_small(texts.sparkSession)
    at = texts.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            yield batch.filter(pa.array(predict(weights, *buffer_of(batch.column(at))) >= threshold))

    return texts.mapInArrow(run, texts.schema)
