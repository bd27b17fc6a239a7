"""Exact top-k search by inner product, with histograms of all scores.

Vectors are dealt into blocks, and each block of queries meets each block of
candidates. Instead of sending scores around, every pair of blocks reports how
many of its scores fall into each bin of a histogram, down to its own k-th best. The
summed histograms show in which bin a query's k-th best score lies; the next round
splits that bin, until it is one score wide. A last pass returns the scores above that
value and, among those equal to it, the candidates with the smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replytone.llm.storage import checkpointed
from replytone.llm.vectors import NO_SCORE, best_of_rows, matrix, products, quantised

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
# Score bits that one round of histograms resolves.
ROUND_BITS = 12
# No score is lower.
LOWEST = -(1 << 63)


def _spread(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
    """Deal rows into ``blocks`` blocks, and repeat each row for every block of the other side."""
    return rows.withColumn(own, F.pmod(F.xxhash64("id", "v"), F.lit(blocks))).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))


def _scores(queries: pa.Table, candidates: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and their exact scores; NO_SCORE where both are the same row."""
    ids, others = queries.column("id").to_numpy(), candidates.column("id").to_numpy()
    scores = products(matrix(queries.column("v")), matrix(candidates.column("v")))
    scores[ids[:, None] == others[None, :]] = NO_SCORE
    return ids, others, scores


def _bin_counts(k: int, bits: int):
    """Counts per query and bin of 2**bits scores, down to the bin of the block's k-th best score."""
    def run(key, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {"id": np.empty(0, np.int64), "bin": np.empty(0, np.int64), "n": np.empty(0, np.int64)}
        if queries.num_rows and candidates.num_rows:
            ids, others, scores = _scores(queries, candidates)
            kth = max(0, len(others) - k)
            # Bins below the one chosen in the round before can't hold the k-th best score.
            least = np.maximum(np.partition(scores, kth, axis=1)[:, kth], queries.column("least").to_numpy()) >> bits
            bins = scores >> bits
            row, at = np.nonzero((bins >= least[:, None]) & (scores != NO_SCORE))
            pairs, n = np.unique(np.stack([row, bins[row, at]]), axis=1, return_counts=True)
            found = {"id": ids[pairs[0]], "bin": pairs[1], "n": n.astype(np.int64)}
        return pa.table(found)
    return run


def _best(k: int):
    """Scores from each query's k-th best score on; of a block's equal scores the k smallest ids."""
    def run(key, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {"id": np.empty(0, np.int64), "other": np.empty(0, np.int64), "score": np.empty(0, np.int64)}
        if queries.num_rows and candidates.num_rows:
            ids, others, scores = _scores(queries, candidates)
            scores[scores < queries.column("least").to_numpy()[:, None]] = NO_SCORE
            row, at = best_of_rows(scores, others, k)
            found = {"id": ids[row], "other": others[at], "score": scores[row, at]}
        return pa.table(found)
    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for each query.

    Columns: ``query_id``, ``rank`` (from 1), the candidate's id and ``score``. Equal scores go
    by the smaller id. A candidate with the query's own id is left out. Vectors that are null
    or hold null or non-finite components take no part. Scores beyond 64 bits count as the nearest
    number within. All vectors have one width. Candidates
    that repeat an id each count; of queries that do, the smallest vector is used.
    """
    candidates = quantised(candidates, id_col, vector_col)
    queries = quantised(queries, id_col, vector_col).groupBy("id").agg(F.min("v").alias("v"))
    squares = F.max(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    sizes = candidates.agg(F.count("*").alias("n"), squares.alias("s")).first()
    asked = queries.agg(F.count("*").alias("n"), squares.alias("s")).first()
    blocks, query_blocks = sizes["n"] // CANDIDATE_BLOCK + 1, asked["n"] // QUERY_BLOCK + 1
    # No score lies further from 0 than the larger of the squared lengths.
    bits = min(64, int(max(sizes["s"] or 0, asked["s"] or 0) + 1).bit_length() + 1)

    right = _spread(candidates, "block", blocks, "query_block", query_blocks).groupBy("query_block", "block")

    def meet(least: DataFrame | None, function, schema: str) -> DataFrame:
        left = queries.withColumn("least", F.lit(LOWEST).cast("long")) if least is None else queries.join(least, "id")
        left = _spread(left, "query_block", query_blocks, "block", blocks)
        return left.groupBy("query_block", "block").cogroup(right).applyInArrow(function, schema)

    least = None
    while bits > 0:
        bits = max(0, bits - ROUND_BITS)
        counts = meet(least, _bin_counts(k, bits), "id long, bin long, n long")
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        upto = counts.groupBy("id", "bin").agg(F.sum("n").alias("n")).withColumn("upto", F.sum("n").over(down))
        # The first bin from above with which k scores are reached, or the last one there is.
        chosen = F.coalesce(F.max(F.when(F.col("upto") >= k, F.col("bin"))), F.min("bin"))
        least = checkpointed(upto.groupBy("id").agg((chosen * (1 << bits)).alias("least")))
    found = meet(least, _best(k), "id long, other long, score long")
    best = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("id").alias("query_id"), "rank", F.col("other").alias(id_col), "score"))
