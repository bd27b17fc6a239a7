"""Groups of near-duplicate texts, by BagMinHash signatures over bags of word 5-grams.

A signature estimates weighted Jaccard similarity: the words two texts share, repeats
included, over all they have. Each shingle drives Poisson processes, one for each power of
two of its count, so a signature costs little more than one random number per shingle.
Texts that agree in a band of their signatures are candidates, and the exact overlap of
their bags decides.

Texts with the same words are one text from the start. In a bucket of candidates, each text
is compared with a few leaders instead of with all others: texts that share bands with many,
as a text that many others were edited from does. That connects most texts at little cost.

The texts of buckets that are still not connected are then searched exactly. Texts of some
similarity must share one of their rarest shingles, so only texts that do are compared,
and a passage that thousands of them repeat costs nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replytone.llm.storage import written
from replytone.llm.text_arrays import buffer_of, find_words, hash_words, mix, ngrams, slices
from replytone.operators.components import stars
from replytone.session import keep_batches_small

WORDS_PER_SHINGLE = 5
MIN_SIMILARITY = 0.8
# 16 bands of 4 values: two texts at similarity 0.8 share a band with probability 0.9998.
BANDS, ROWS = 16, 4
# Rounds with leaders, and how many of them lead a bucket once some of its texts are connected. These
# only save work: what they leave apart is searched afterwards.
ROUNDS, LEADERS = 3, 4
# Numbers of 64 bits that sum up a text's set of shingles.
MARKS = 4

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SIZE = BANDS * ROWS


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def _bags(shingles: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their text and how often they occur in it."""
    _, at, counts = np.unique(shingles + texts.astype(np.uint64) * _STEP, return_index=True, return_counts=True)
    return shingles[at], texts[at], counts


def signatures(shingles: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    """BagMinHash signatures of ``count`` texts; the value of two texts' component is equal
    with a probability of their weighted Jaccard similarity."""
    shingles, texts, weights = _bags(shingles, texts)
    total = np.bincount(texts, weights, count)
    # Weight is cut into [0, 1), [1, 2), [2, 4), ...; each part that a count reaches has a process.
    level = np.zeros(len(shingles), np.int64)
    parts = [(shingles, texts, weights, level)]
    reach = 1
    while (more := weights > reach).any():
        shingles, texts, weights = shingles[more], texts[more], weights[more]
        level = np.full(len(shingles), reach, np.int64)
        parts.append((shingles, texts, weights, level))
        reach *= 2
    seeds, texts, weights, level = (np.concatenate(part) for part in zip(*parts, strict=True))
    seeds = mix(seeds + level.astype(np.uint64) * _STEP)
    width = np.maximum(level, 1).astype(np.float64)

    best = np.full(count * _SIZE, np.inf)
    # By this time all components of nearly every text have a point; the others go on for longer.
    horizon = (np.log(_SIZE) + 5) / np.maximum(total, 1)
    open_texts = total > 0
    while open_texts.any():
        at = np.flatnonzero(open_texts[texts])
        time, step = np.zeros(len(at)), 0
        while len(at):
            step = (step + int(_STEP)) % (1 << 64)
            bits = mix(seeds[at] + np.uint64(step))
            time = time - np.log(_uniform(bits)) / (width[at] * _SIZE)
            early = time <= horizon[texts[at]]
            at, time, bits = at[early], time[early], mix(bits[early] ^ _STEP)
            height = level[at] + width[at] * _uniform(bits)
            hit = height < weights[at]
            # The low bits choose the component; they have no part in the height.
            slot = texts[at[hit]] * _SIZE + (bits[hit] & np.uint64(_SIZE - 1)).astype(np.int64)
            np.minimum.at(best, slot, time[hit])
        open_texts = open_texts & np.isinf(best.reshape(count, _SIZE)).any(axis=1)
        horizon = np.where(open_texts, horizon * 4, horizon)
    return best.reshape(count, _SIZE)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = buffer_of(texts)
    starts, ends, owner = find_words(data, offsets)
    words = hash_words(data, starts, ends)
    return *ngrams(words, owner, WORDS_PER_SHINGLE), words, owner


def _content(words: np.ndarray, owner: np.ndarray, count: int, seed: int) -> np.ndarray:
    """A hash of each text's sequence of words."""
    place = np.arange(len(words)) - np.searchsorted(owner, owner)
    out = np.zeros(count, np.uint64)
    np.add.at(out, owner, mix(words + place.astype(np.uint64) * _STEP + np.uint64(seed)))
    return mix(out)


def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of each pair of texts; 0 where both have no words."""
    count = len(left)
    (a, a_of, *_), (b, b_of, *_) = _shingles(left), _shingles(right)
    owner = np.concatenate([a_of, b_of])
    _, first, which = np.unique(np.concatenate([a, b]) + owner.astype(np.uint64) * _STEP,
                                return_index=True, return_inverse=True)
    in_left = np.bincount(which[:len(a)], minlength=len(first))
    in_right = np.bincount(which[len(a):], minlength=len(first))
    shared = np.bincount(owner[first], np.minimum(in_left, in_right), count)
    return shared / np.maximum(np.bincount(owner[first], np.maximum(in_left, in_right), count), 1)


def _signed(rows: DataFrame) -> DataFrame:
    """Columns ``id``, ``key``, ``row``, the hash ``c1``, ``c2`` of the words, and the hash of each band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            count = batch.num_rows
            shingles, owner, words, word_owner = _shingles(batch.column("text"))
            signature = signatures(shingles, owner, count).view(np.uint64)
            bits = signature.reshape(count, BANDS, ROWS)
            bands = np.zeros((count, BANDS), np.uint64)
            for i in range(ROWS):
                bands = mix(bands * np.uint64(31) + bits[:, :, i])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64) * _STEP)
            empty = np.bincount(word_owner, minlength=count) == 0
            hashes = [pa.array(_content(words, word_owner, count, seed).view(np.int64), mask=empty)
                      for seed in (1, 2)]
            yield pa.record_batch({
                "id": batch.column("id"), "key": batch.column("key"), "row": batch.column("row"),
                "c1": hashes[0], "c2": hashes[1],
                "bands": pa.ListArray.from_arrays(
                    np.arange(0, count * BANDS + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel())})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, key long, row long, c1 long, c2 long, bands array<bigint>")


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least ``threshold`` similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "left"):
            for part in slices(iter([batch]), "right"):
                close = similarity(part.column("left"), part.column("right")) >= threshold
                yield part.select(["a", "b"]).filter(pa.array(close))

    # The text that many pairs share comes first: its copies lie side by side and compress well.
    right = texts.select(F.col("key").alias("b"), F.col("text").alias("right"))
    left = texts.select(F.col("key").alias("a"), F.col("text").alias("left"))
    return written(pairs, "pairs").join(right, "b").join(left, "a").select("a", "b", "left", "right").mapInArrow(
        run, "a long, b long")


def _leader_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of a text and a leader out of another part of its largest open bucket.

    The largest part of a bucket leads, so few texts are left to compare. Its texts are dealt
    to ``LEADERS`` seats, anew each turn; in each, the one that met the most texts leads.
    """
    seats = placed.groupBy("bucket", "part", F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(LEADERS)).alias("seat")).agg(
        F.count("*").alias("n"), F.max(F.struct("met", "key")).alias("leader"))
    parts = seats.groupBy("bucket", "part").agg(
        F.sum("n").alias("n"), F.max("leader").alias("first"), F.collect_list("leader.key").alias("leaders"))
    leading = parts.groupBy("bucket").agg(
        F.max(F.struct("n", "first", "part", "leaders")).alias("top"), F.sum("n").alias("n"),
        F.count("*").alias("parts")).where("parts > 1")
    outside = placed.select("bucket", "key", "part").join(leading, "bucket").where("part <> top.part")
    return outside.groupBy("key").agg(F.max(F.struct("n", "bucket", "top.leaders")).alias("met")).select(
        F.col("key").alias("a"), F.explode("met.leaders").alias("b"))


def _marks(elements: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """``MARKS`` numbers for each set, whose bits tell if an odd number of its elements falls on them.

    An element that only one of two sets has changes one bit, so the sets differ in at least as many
    elements as their marks do in bits.
    """
    bits = np.bincount(owner * (64 * MARKS) + (elements & np.uint64(64 * MARKS - 1)).astype(np.int64),
                       minlength=count * 64 * MARKS) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64)


def _elements(texts: DataFrame) -> DataFrame:
    """``key``, ``part``, ``marks`` and the shingles of each text; the n-th copy of a shingle is an
    element of its own, so that bags are compared as sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, owner, *_ = _shingles(batch.column("text"))
            shingles, owner, copies = _bags(shingles, owner)
            nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            elements, owner = mix(np.repeat(shingles, copies) + nth.astype(np.uint64) * _STEP), np.repeat(owner, copies)
            marks = _marks(elements, owner, batch.num_rows)
            elements = elements[np.argsort(owner, kind="stable")]
            ends = np.cumsum(np.bincount(owner, minlength=batch.num_rows))
            yield pa.record_batch({
                "key": batch.column("key"), "part": batch.column("part"),
                "marks": pa.ListArray.from_arrays(np.arange(0, len(marks) + 1, MARKS, dtype=np.int32), marks),
                "elements": pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), elements.view(np.int64))})

    return texts.select("key", "part", "text").mapInArrow(
        run, "key long, part long, marks array<bigint>, elements array<bigint>")


def _rarest(bags: DataFrame, threshold: float) -> DataFrame:
    """The elements by which a text can be found: ``element``, ``key``, ``part``, ``size``, ``marks``
    and ``place``.

    Put in one order for all texts, two sets of that similarity share an element among the first
    fifth (at 0.8) of each. Elements that occur in one part only link nothing and come first, then
    rare ones.
    """
    each = bags.select("key", "part", F.size("elements").alias("size"), F.explode("elements").alias("element"))
    linking = each.groupBy("element").agg(
        F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    placed = each.join(linking.select("element", "n"), "element").groupBy("key").agg(
        F.first("part").alias("part"), F.first("size").alias("size"),
        F.array_sort(F.collect_list(F.struct("n", "element"))).alias("found")).join(
        bags.select("key", "marks").hint("merge"), "key")
    return placed.select("key", "part", "size", "marks", F.size("found").alias("linking"), F.posexplode("found")).select(
        "key", "part", "size", "marks", "col.element", (F.col("size") - F.col("linking") + F.col("pos")).alias("place")).where(
        F.col("place") <= F.col("size") * (1 - threshold) + 1e-6)


def _sharing_rare(rare: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) of different parts that can be that similar, by the rare elements they share."""
    # Sets of that similarity share this part of both their sizes. In the smaller set, the first element
    # that they share comes so early that it leaves room for the others.
    need = threshold / (1 + threshold)
    rare = rare.withColumn("early", F.col("place") <= F.col("size") * (1 - 2 * need) + 1e-6)
    parts = rare.groupBy("element", "part").agg(F.count("*").alias("n"), F.max("early").alias("early"))
    largest = parts.groupBy("element").agg(
        F.max(F.struct("n", "part")).alias("top"), F.count("*").alias("parts"), F.max("early").alias("any_early")).where(
        "parts > 1 AND any_early").select("element", F.col("top.part").alias("largest"))
    known = written(rare.join(largest, "element").select(
        "element", "key", "part", "size", "marks", "place", "early", (F.col("part") != F.col("largest")).alias("outside")), "rare")
    other = known.toDF("element", *(f"other_{name}" for name in known.columns[1:]))
    # Texts of one template share rare elements without being similar; most are told apart by their marks.
    differing = sum(F.bit_count(F.col("marks")[i].bitwiseXOR(F.col("other_marks")[i])) for i in range(MARKS))
    fits = (F.col("part") != F.col("other_part")) & (
        F.struct("size", "key") < F.struct("other_size", "other_key")) & (
        F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
        >= need * (F.col("size") + F.col("other_size")) - 1e-6) & (
        differing <= (1 - 2 * need) * (F.col("size") + F.col("other_size")) + 1e-6)
    # The texts of an element's largest part never meet each other.
    pairs = known.where("early AND outside").join(other, "element").where(fits).union(
        known.where("early AND NOT outside").join(other.where("other_outside"), "element").where(fits))
    return pairs.select(F.col("key").alias("a"), F.col("other_key").alias("b")).distinct()


def _left_apart(placed: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between all similar texts of different parts, among texts of buckets with several."""
    several = placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    unsettled = placed.join(several, "bucket").select("key", "part").distinct()
    bags = written(_elements(texts.join(unsettled, "key")), "bags")
    return _similar(_sharing_rare(_rarest(bags, threshold), threshold), texts, threshold)


def _grouped(texts: DataFrame, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``key`` (a hash of id and text), ``row`` (a number of its own) and ``group_id``."""
    keep_batches_small(texts.sparkSession)
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "key", F.xxhash64("id", "text")).withColumn("row", F.monotonically_increasing_id())
    signed = written(_signed(rows), "signatures")
    # One row for each sequence of words, however many copies it has.
    worded = signed.where("c1 IS NOT NULL")
    nodes = worded.groupBy("c1", "c2").agg(
        F.min("key").alias("key"), F.first("bands").alias("bands"))
    banded = nodes.select("key", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = written(banded.join(buckets, "bucket").groupBy("key").agg(
        F.sum("n").alias("met"), F.collect_list("bucket").alias("buckets")), "candidates")
    # Candidates grow with the texts, so their keys are never broadcast, however few they are.
    candidates = written(rows.select("key", "text").join(
        members.select("key").hint("merge"), "key").dropDuplicates(["key"]), "candidate-texts")

    def placed() -> DataFrame:
        parts = members.withColumn("part", F.col("key")) if links is None else members.join(
            links.select(F.col("a").alias("key"), F.col("b").alias("part")), "key", "left").withColumn(
            "part", F.coalesce("part", "key"))
        return parts.withColumn("bucket", F.explode("buckets")).drop("buckets")

    links = None
    for turn in range(ROUNDS):
        found = _similar(_leader_pairs(placed(), turn), candidates, threshold)
        links = stars(found if links is None else found.union(links))
    links = stars(_left_apart(placed(), candidates, threshold).union(links))

    groups = nodes.select("c1", "c2", "key").join(links.withColumnRenamed("a", "key"), "key", "left").select(
        "c1", "c2", F.coalesce("b", "key").alias("group_id"))
    copies = worded.join(groups, ["c1", "c2"]).select("id", "key", "row", "group_id")
    alone = signed.where("c1 IS NULL").select("id", "key", "row", F.col("key").alias("group_id"))
    return copies.union(alone)


def _first_copies(grouped: DataFrame) -> DataFrame:
    """``row`` and ``key`` of the row with the smallest id in each group."""
    first = grouped.groupBy("group_id").agg(F.min(F.struct("id", "row", "key")).alias("first"))
    return first.select("first.row", "first.key")


def group(texts: DataFrame, threshold: float = MIN_SIMILARITY, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``id_col``, ``group_id`` and ``first_copy`` for every row of ``texts``.

    Rows connected by texts of similarity ``threshold`` or more share a ``group_id``; it means
    nothing else. ``first_copy`` is true for one row of each group: that with the smallest id.
    Texts are compared in lower case (A-Z) and by words alone. A text of fewer than five words
    is one shingle. Texts without words, null ones too, are each a group of their own,
    which they share only with repeated rows of the same id and text.
    """
    grouped = written(_grouped(texts, threshold, id_col, text_col), "groups")
    first = _first_copies(grouped).select("row", F.lit(True).alias("first_copy"))
    return grouped.join(first, "row", "left").select(
        F.col("id").alias(id_col), "group_id", F.coalesce("first_copy", F.lit(False)).alias("first_copy"))


def drop_copies(texts: DataFrame, threshold: float = MIN_SIMILARITY, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest id, in all its columns."""
    kept = _first_copies(written(_grouped(texts, threshold, id_col, text_col), "groups"))
    key = "copy_key"
    while key in map(str.lower, texts.columns):
        key += "_"
    keyed = texts.withColumn(key, F.xxhash64(id_col, text_col))
    return keyed.join(kept.select(F.col("key").alias(key)), key, "left_semi").dropDuplicates([key]).drop(key)
