"""Lexicon sentiment scoring of a text column.

Two physical routes give the same labels:

* **map route** (default): the lexicon is read once, provably bounded by a
  row limit, and becomes a literal array of small maps in the plan. Scoring is
  then a narrow expression evaluated where the rows already are: no shuffle,
  no Python.
* **join route**: for a lexicon above the bound, sentences and words are
  exploded, joined to the lexicon (broadcast only when its size is proven) and
  re-assembled per distinct text.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replytone.functions import labels as L
from replytone.operators.broadcast import broadcast_if_small

# Largest lexicon that becomes part of the plan, at some tens of bytes a word.
MAX_MAP_ENTRIES = 50_000
# Map lookups scan the keys, so a word is looked up in one of many maps of about this size.
_WORDS_PER_MAP = 4


def _hashed_maps(weights: dict[str, int]) -> Column:
    """A literal array of maps; the CRC-32 of a word picks its map."""
    maps: list[dict[str, int]] = [{} for _ in range(len(weights) // _WORDS_PER_MAP + 1)]
    for word, weight in weights.items():
        maps[zlib.crc32(word.encode()) % len(maps)][word] = weight
    return F.from_json(F.lit(json.dumps(maps)), "array<map<string,bigint>>")


class Scorer:
    """Something that labels the sentences of a text column."""

    def labels(self, df: DataFrame, text: str = "text", out: str = "labels") -> DataFrame:
        raise NotImplementedError

    def distinct_labels(self, df: DataFrame, keys: list[str], text: str = "text",
                        out: str = "labels", per_key: Sequence[Column] = ()) -> DataFrame:
        """Distinct ``(keys..., labels)`` over the rows of ``df`` with non-null text.

        ``per_key`` are named aggregates over all rows of a key, such as its first time; they
        follow the labels as columns and need no second pass over ``df``.
        """
        rows = df.where(F.col(text).isNotNull())
        if not per_key:
            return self.labels(rows.select(*keys, text), text, out).select(*keys, out).distinct()
        rows = self.labels(rows, text, out)
        return rows.groupBy(*keys).agg(F.collect_set(out).alias("_labels"), *per_key).withColumn(
            out, F.explode("_labels")).drop("_labels")

    def label_expr(self, text: Column) -> Column | None:
        """The labels of ``text`` as one column expression, when the scorer has one."""
        return None


class LexiconScorer(Scorer):
    """Labels every sentence of a text column with the sign of its summed word weights."""

    def __init__(self, lexicon: DataFrame, max_map_entries: int = MAX_MAP_ENTRIES,
                 force_join: bool = False):
        # The weights of a word that occurs more than once, in any letter case, add up.
        self.lexicon = (lexicon.where(F.col("word").isNotNull()).groupBy(F.lower("word").alias("word"))
                        .agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("weight")))
        self.weights: Column | None = None
        if not force_join:
            rows = self.lexicon.limit(max_map_entries + 1).collect()
            if len(rows) <= max_map_entries:
                self.weights = _hashed_maps({r["word"]: r["weight"] for r in sorted(rows)})

    @property
    def uses_map(self) -> bool:
        return self.weights is not None

    def label_expr(self, text: Column) -> Column | None:
        return L.sentence_labels(text, self.weights) if self.weights is not None else None

    def labels(self, df: DataFrame, text: str = "text", out: str = "labels") -> DataFrame:
        """Add ``out``: one label per sentence of ``text``, in order ([] for null or no sentence)."""
        if self.weights is not None:
            return df.withColumn(out, L.sentence_labels(text, self.weights))
        return self._labels_by_join(df, text, out)

    def distinct_labels(self, df: DataFrame, keys: list[str], text: str = "text",
                        out: str = "labels", per_key: Sequence[Column] = ()) -> DataFrame:
        """Distinct ``(keys..., labels)`` over the rows of ``df`` with non-null text, and ``per_key``.

        On the map route, rows are grouped by ``keys`` collecting their distinct
        texts (deduplicated on the map side), each distinct text is scored once,
        and equal label lists collapse inside the group: one shuffle in total.
        """
        if self.weights is None:
            return super().distinct_labels(df, keys, text, out, per_key)
        weights = self.weights
        grouped = (df.where(F.col(text).isNotNull()).groupBy(*keys)
                   .agg(F.collect_set(text).alias("_texts"), *per_key))
        scored = F.array_distinct(F.transform("_texts", lambda t: L.sentence_labels(t, weights)))
        return grouped.withColumn(out, F.explode(scored)).drop("_texts")

    def annotations(self, df: DataFrame, text: str = "text", out: str = "sentiment") -> DataFrame:
        """Add ``out``: ``array<struct<sentence, result>>`` for each sentence of ``text``."""
        if self.weights is not None:
            return df.withColumn(out, L.sentence_annotations(text, self.weights))
        labelled = self._labels_by_join(df, text, "_labels")
        return labelled.withColumn(out, F.arrays_zip(
            L.sentences(text).alias("sentence"), F.col("_labels").alias("result"))).drop("_labels")

    def _labels_by_join(self, df: DataFrame, text: str, out: str) -> DataFrame:
        texts = df.select(F.col(text).alias("_t")).where(F.col("_t").isNotNull()).distinct()
        sent = texts.select("_t", F.posexplode(L.sentences("_t")).alias("_sp", "_s"))
        ws = L.words(F.col("_s"))
        tagged = sent.select(
            "_t", "_sp",
            F.explode_outer(F.transform(ws, lambda w, i: F.struct(
                w.alias("word"),
                F.when(L.negated(ws, i), F.lit(-1)).otherwise(F.lit(1)).alias("sign")))).alias("_w"))
        lex = broadcast_if_small(self.lexicon)
        scored = (tagged.join(lex, tagged["_w.word"] == lex["word"], "left")
                  .groupBy("_t", "_sp")
                  .agg(F.sum(F.coalesce(F.col("weight"), F.lit(0)) * F.coalesce(F.col("_w.sign"), F.lit(1)))
                       .alias("_score")))
        per_text = (scored.groupBy("_t")
                    .agg(F.array_sort(F.collect_list(F.struct("_sp", L.sign_label(F.col("_score")).alias("l"))))
                         .alias("_ls"))
                    .select("_t", F.transform("_ls", lambda x: x["l"]).alias("_labels")))
        joined = df.join(per_text, df[text].eqNullSafe(per_text["_t"]), "left")
        return joined.withColumn(out, F.coalesce(F.col("_labels"), F.array().cast("array<string>"))).drop(
            "_t", "_labels")
