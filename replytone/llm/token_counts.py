"""Exact token counts of a corpus for every context limit, from one length histogram.

Documents are encoded once and only their lengths are kept, counted per length.
Sums over that small table then answer how many documents fit a limit, how many
tokens they hold, and how many are left when longer documents are truncated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replytone.llm import tokenizing
from replytone.llm.text_arrays import buffer_of, slices

# Lengths summed in one group before the groups' totals are added up.
_GROUP = 1024


def length_histogram(texts: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``n_tokens`` and ``n_docs``: how many rows of ``texts`` have each encoded length.

    Null and empty texts have length 0. An empty table gives an empty histogram.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizing.load(tokenizer)
        for batch in slices(batches, 0):
            _, offsets = bpe.encode(*buffer_of(batch.column(0)))
            lengths, docs = np.unique(np.diff(offsets), return_counts=True)
            yield pa.record_batch({"n_tokens": lengths, "n_docs": docs.astype(np.int64)})

    return (texts.select(text_col).mapInArrow(run, "n_tokens long, n_docs long")
            .groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Each length of a histogram as a context limit, with the corpus seen through it.

    - ``docs_within``, ``tokens_within``: documents of at most ``n_tokens`` tokens, and their tokens
    - ``docs_longer``, ``tokens_longer``: the other documents, and their tokens in full
    - ``truncated_tokens``: all tokens when longer documents are cut at the limit
    - ``quantile``: the share of documents within the limit

    Between two neighbouring lengths ``docs_longer`` stays as it is, so ``truncated_at``
    answers any other limit exactly.
    """
    sized = histogram.withColumn("part", F.floor(F.col("n_tokens") / _GROUP)).withColumn(
        "tokens", F.col("n_tokens") * F.col("n_docs"))
    later = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = sized.groupBy("part").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
    parts = parts.select(
        F.col("part").alias("of"), F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(Window.partitionBy()).alias("all_docs"),
        F.sum("t").over(Window.partitionBy()).alias("all_tokens"))
    longer = Window.partitionBy("part").orderBy(F.desc("n_tokens")).rowsBetween(
        Window.unboundedPreceding, -1)
    # Null-safe, since a filter for nulls on one side alone would encode the texts twice.
    summed = (sized.join(F.broadcast(parts), F.col("part").eqNullSafe(F.col("of")))
              .withColumn("docs_longer", F.col("later_docs") + F.coalesce(
                  F.sum("n_docs").over(longer), F.lit(0)))
              .withColumn("tokens_longer", F.col("later_tokens") + F.coalesce(
                  F.sum("tokens").over(longer), F.lit(0))))
    return summed.select(
        "n_tokens", "n_docs",
        (F.col("all_docs") - F.col("docs_longer")).alias("docs_within"),
        (F.col("all_tokens") - F.col("tokens_longer")).alias("tokens_within"),
        "docs_longer", "tokens_longer",
        (F.col("all_tokens") - F.col("tokens_longer")
         + F.col("n_tokens") * F.col("docs_longer")).alias("truncated_tokens"),
        ((F.col("all_docs") - F.col("docs_longer")) / F.col("all_docs")).alias("quantile"))


def truncated_at(histogram: DataFrame, limit: int) -> DataFrame:
    """One row: ``tokens`` left when every document is cut at ``limit`` tokens."""
    return histogram.agg(F.coalesce(F.sum(
        F.least(F.col("n_tokens"), F.lit(limit)) * F.col("n_docs")), F.lit(0)).alias("tokens"))
