"""Hard negatives: vectors of other labels that are nearly as close to an anchor as its positives.

Every vector stores its length and its angles to a few reference directions. Angles obey the
triangle inequality, so two vectors' angles to one direction bound the angle between them, and
the lengths turn that into bounds on their inner product. Only where these bounds overlap the
scores that are asked for are products computed, exactly and in whole numbers.

A first pass finds each anchor's positives, among vectors of its label. A second pass finds, for
each positive, the best vectors of other labels within a range below its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replytone.llm.storage import checkpointed, written
from replytone.llm.vectors import NO_SCORE, best_of_rows, matrix, products, quantised

POSITIVES, NEGATIVES = 5, 3
# A negative's score lies between these percentages of the positive's.
BETWEEN = (50, 95)

# Reference directions, and the sample of vectors that they are chosen from.
DIRECTIONS, SAMPLE = 8, 256
ANCHOR_BLOCK, VECTOR_BLOCK, TILE = 1024, 8192, 1024
# More than the rounding errors of an angle, and of a bound in proportion to the lengths.
_ANGLE_SLACK, _SLACK = 1e-6, 1e-9

_FOUND = "anchor long, place int, id long, score long"


def choose_directions(vectors: np.ndarray, count: int = DIRECTIONS) -> np.ndarray:
    """Rows of ``vectors``, at length 1, that lie far apart: each is the furthest from those before."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors[lengths > 0] / lengths[lengths > 0][:, None]
    chosen = units[:1]
    while 0 < len(chosen) < min(count, len(units)):
        chosen = np.vstack([chosen, units[(units @ chosen.T).max(axis=1).argmin()]])
    return chosen


def _indexed(rows: DataFrame, directions: np.ndarray, label_type: str) -> DataFrame:
    """Adds each vector's ``length`` and its ``angles`` to the directions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = matrix(batch.column("v")).astype(np.float64)
            lengths = np.linalg.norm(whole, axis=1)
            cosines = whole @ directions.T / np.maximum(lengths, 1)[:, None]
            angles = np.arccos(np.clip(cosines, -1, 1))
            bounds = np.arange(batch.num_rows + 1, dtype=np.int32) * len(directions)
            yield pa.record_batch({
                **{c: batch.column(c) for c in ("id", "v", "label")}, "length": lengths,
                "angles": pa.ListArray.from_arrays(bounds.astype(np.int32), angles.ravel())})

    return rows.mapInArrow(run, f"id long, v array<long>, label {label_type}, length double, angles array<double>")


class _Block:
    """The vectors of one side of a block, with those near one direction next to each other."""

    def __init__(self, rows: pa.Table):
        angles = rows.column("angles").combine_chunks()
        angles = np.asarray(angles.flatten()).reshape(rows.num_rows, -1)
        order = np.argsort(angles.argmin(axis=1), kind="stable") if angles.size else np.arange(rows.num_rows)
        self.rows = rows.take(pa.array(order))
        self.angles = angles[order]
        self.ids = self.rows.column("id").to_numpy()
        self.lengths = self.rows.column("length").to_numpy()
        self.vectors = matrix(self.rows.column("v"))


def score_bounds(angles: np.ndarray, lengths: np.ndarray, other_angles: np.ndarray,
                 other_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A lower and an upper bound on the inner product of each pair, from stored angles and lengths."""
    least, most = np.zeros((len(lengths), len(other_lengths))), np.full((len(lengths), len(other_lengths)), np.pi)
    for a, b in zip(angles.T, other_angles.T, strict=True):
        total = a[:, None] + b
        np.maximum(least, np.abs(a[:, None] - b), out=least)
        np.minimum(most, np.minimum(total, 2 * np.pi - total), out=most)
    sizes = lengths[:, None] * other_lengths
    slack = sizes * _SLACK + 1
    return (sizes * np.cos(np.minimum(most + _ANGLE_SLACK, np.pi)) - slack,
            sizes * np.cos(np.maximum(least - _ANGLE_SLACK, 0)) + slack)


def _scored_tiles(anchors: _Block, others: _Block, least: np.ndarray, most: np.ndarray):
    """Tiles (rows, columns, scores) that hold all pairs with a score from ``least`` to ``most`` of the
    anchor. ``least`` may rise on the way. Scores of a row with itself are NO_SCORE."""
    for first in range(0, len(anchors.ids), TILE):
        here = slice(first, first + TILE)
        for start in range(0, len(others.ids), TILE):
            there = slice(start, start + TILE)
            low, high = score_bounds(anchors.angles[here], anchors.lengths[here],
                                     others.angles[there], others.lengths[there])
            meet = (high >= least[here, None]) & (low <= most[here, None])
            rows, columns = np.flatnonzero(meet.any(axis=1)) + first, np.flatnonzero(meet.any(axis=0)) + start
            if len(rows):
                scores = products(anchors.vectors[rows], others.vectors[columns])
                scores[anchors.ids[rows][:, None] == others.ids[columns]] = NO_SCORE
                yield rows, columns, scores


def _found(rows: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = [np.concatenate(part) for part in zip(*rows, strict=True)] or [np.empty(0, np.int64)] * 4
    return pa.table(dict(zip(("anchor", "place", "id", "score"), columns, strict=True))).cast(
        pa.schema([("anchor", pa.int64()), ("place", pa.int32()), ("id", pa.int64()), ("score", pa.int64())]))


def _closest(k: int):
    """The ``k`` best scores of each anchor in one block of vectors of its label."""
    def run(key, anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and others.num_rows:
            left, right = _Block(anchors), _Block(others)
            best = np.full((len(left.ids), k), NO_SCORE)
            for rows, columns, scores in _scored_tiles(
                    left, right, best[:, 0], np.full(len(left.ids), np.inf)):
                row, at = best_of_rows(scores, right.ids[columns], k)
                found.append((left.ids[rows[row]], np.zeros(len(row), np.int32), right.ids[columns[at]], scores[row, at]))
                # In order, so that the first column, which the tiles watch, is the k-th best so far.
                best[rows] = np.sort(np.hstack([best[rows], scores]), axis=1)[:, -k:]
        return _found(found)
    return run


def _within(k: int):
    """For each positive of each anchor, the ``k`` best scores of other labels in its range."""
    def run(key, anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and others.num_rows:
            left, right = _Block(anchors), _Block(others)
            least, most = matrix(left.rows.column("least")), matrix(left.rows.column("most"))
            labels, other_labels = (np.array(side.rows.column("label").to_pylist(), object) for side in (left, right))
            _, codes = np.unique(np.concatenate([labels, other_labels]).astype(str), return_inverse=True)
            codes, other_codes = codes[:len(labels)], codes[len(labels):]
            for rows, columns, scores in _scored_tiles(left, right, least.min(axis=1), most.max(axis=1)):
                scores[codes[rows][:, None] == other_codes[columns]] = NO_SCORE
                for place in range(least.shape[1]):
                    inside = (scores >= least[rows, place, None]) & (scores <= most[rows, place, None])
                    row, at = best_of_rows(np.where(inside, scores, NO_SCORE), right.ids[columns], k)
                    found.append((left.ids[rows[row]], np.full(len(row), place), right.ids[columns[at]], scores[row, at]))
        return _found(found)
    return run


def _dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
    """Deal rows into ``blocks`` blocks, and repeat each row for every block of the other side."""
    return rows.withColumn(own, F.pmod(F.xxhash64("id", "v"), F.lit(blocks))).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))


def _first(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(anchors: DataFrame, vectors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
         between: tuple[int, int] = BETWEEN, id_col: str = "vec_id", vector_col: str = "embedding",
         label_col: str = "label") -> DataFrame:
    """Up to ``negatives`` hard negatives for each of an anchor's ``positives`` closest vectors.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score`` and ``positive_rank``. Scores are inner products of vectors whose components
    are multiplied by 256 and rounded down; higher ones come first, equal ones by the smaller id.
    Positives have the anchor's label, negatives another one and a score between ``between``
    percent of the positive's. A row with the anchor's id is neither. Rows with a null label or id
    or an unusable vector take no part. Vectors that repeat an id each count; of anchors that do, the
    smallest is used. All vectors have one width.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return quantised(rows.where(F.col(label_col).isNotNull()).withColumn("label", F.col(label_col)),
                         id_col, vector_col, "label")

    whole = usable(vectors)
    sample = [row["v"] for row in whole.orderBy(F.xxhash64("id"), "v").limit(SAMPLE).collect()]
    directions = choose_directions(np.array(sample or np.empty((0, 0)), np.float64))
    label_type = whole.schema["label"].dataType.simpleString()
    index = written(_indexed(whole, directions, label_type), "vector-angles")
    asked = _indexed(usable(anchors), directions, label_type).groupBy("id").agg(
        F.min(F.struct("label", "v", "length", "angles")).alias("row")).select("id", "row.*")
    asked = written(asked, "anchor-angles")
    blocks, anchor_blocks = index.count() // VECTOR_BLOCK + 1, asked.count() // ANCHOR_BLOCK + 1

    right = _dealt(index, "block", blocks, "anchor_block", anchor_blocks)
    left = _dealt(asked, "anchor_block", anchor_blocks, "block", blocks)
    same = ("label", "anchor_block", "block")
    close = left.groupBy(*same).cogroup(right.groupBy(*same)).applyInArrow(_closest(positives), _FOUND)
    close = checkpointed(_first(close, positives))

    least = F.ceil(F.col("score").cast("decimal(38,0)") * between[0] / 100).cast("long")
    most = F.floor(F.col("score").cast("decimal(38,0)") * between[1] / 100).cast("long")
    # As many ranges for every anchor; those without a positive hold no score.
    ranges = close.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", least.alias("least"), most.alias("most")))).alias("r"))
    none = F.array_repeat(F.lit(0).cast("long"), F.lit(positives) - F.size("r"))
    ranges = ranges.select(F.col("anchor").alias("id"), F.concat(F.col("r.least"), F.transform(none, lambda x: x + 1)).alias("least"),
                           F.concat(F.col("r.most"), none).alias("most"))
    left = _dealt(asked.join(ranges, "id"), "anchor_block", anchor_blocks, "block", blocks)
    different = ("anchor_block", "block")
    hard = left.groupBy(*different).cogroup(right.groupBy(*different)).applyInArrow(_within(negatives), _FOUND)
    hard = _first(hard, negatives).select("anchor", (F.col("place") + 1).alias("positive_rank"), "rank",
                                          F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    close = close.select("anchor", F.col("rank").alias("positive_rank"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return hard.join(close, ["anchor", "positive_rank"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score",
        "negative_score", "positive_rank")
