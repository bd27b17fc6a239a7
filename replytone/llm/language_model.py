"""How likely each text is under byte contexts learned from a corpus.

The model is prediction by partial matching: a byte is predicted from the longest context
of up to five bytes that has been seen, and an escape leads from a context without that
byte to the next shorter one, where bytes the longer one has seen no longer count. A text's
score is its log10 probability, its end included. For comparison, a unigram model of whole
words scores each text too.

Neither model has to fit anywhere. Texts are dealt into blocks; each block asks for the
distinct contexts and words that it holds, and only the answers to those return to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replytone.llm.text_arrays import LOWER, buffer_of, find_words, hash_words, slices
from replytone.session import keep_batches_small

CONTEXT = 5
# Taken from the count of every byte a context has seen, and given to those it hasn't.
DISCOUNT = 0.4
BLOCK_BYTES = 32 << 20
# Text that is taken apart at once; each of its bytes needs some hundred in between.
PART_BYTES = 256 << 10
# Distinct items that wait, at least, before they are merged with those found before.
_WAITING = 1 << 20

# Bytes that UTF-8 never uses stand for what precedes a text and for its end.
_BEFORE, _END = 0xFE, 0xFF
# A count and the number of its block share a column.
_BLOCK_BITS = 24
_SYMBOLS = 255  # all byte values but _BEFORE can follow a context
# Words have the top bit set, byte strings haven't.
_WORD = np.uint64(1 << 63)
_END_WORD = np.uint64((1 << 64) - 1)


def _framed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text with its context before it and its end after it; the new offsets."""
    count = len(offsets) - 1
    out = np.full(len(data) + count * (CONTEXT + 1), _BEFORE, np.uint8)
    framed = offsets + np.arange(count + 1) * (CONTEXT + 1)
    sizes = np.diff(offsets)
    out[np.arange(len(data)) + np.repeat(np.arange(count) * (CONTEXT + 1) + CONTEXT, sizes)] = data
    out[framed[1:] - 1] = _END
    return out, framed


def _strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text, and its end, with its context as one number; the text's index."""
    framed, ends = _framed(data, offsets)
    strings = np.zeros(max(0, len(framed) - CONTEXT), np.uint64)
    for i in range(CONTEXT + 1):
        strings = strings << np.uint64(8) | framed[i:i + len(strings)]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))[CONTEXT:]
    real = framed[CONTEXT:] != _BEFORE
    return strings[real], owner[real]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word of each text, and its end, as a hash; the text's index. Not in order."""
    starts, ends, owner = find_words(data, offsets)
    count = len(offsets) - 1
    return (np.concatenate([hash_words(data, starts, ends) | _WORD, np.full(count, _END_WORD)]),
            np.concatenate([owner, np.arange(count)]))


def _folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = buffer_of(texts)
    return LOWER[data], offsets


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each other byte in texts to learn from; at -1, the size of all texts."""
    counts, size = np.zeros(1 << 16, np.int64), 0
    for batch in slices(batches, "text", PART_BYTES):
        size += len(buffer_of(batch.column("text"))[0])
        strings, _ = _strings(*_folded(batch.filter(batch.column("learn")).column("text")))
        counts += np.bincount((strings & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16)
    at = np.flatnonzero(counts)
    yield pa.record_batch({"pair": np.append(at, -1), "n": np.append(counts[at], size)})


def _pairs(rows: DataFrame) -> tuple[np.ndarray, int]:
    """How often each byte follows each other byte in the texts to learn from, and the size of
    all texts. There are at most 65,536 pairs."""
    found = rows.select("learn", "text").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).collect()
    counts, size = np.zeros(1 << 16, np.int64), 0
    for pair, n in found:
        if pair < 0:
            size = n
        else:
            counts[pair] = n
    return counts.reshape(256, 256), size


def _sums(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, the sum of ``values`` over the rows of its group."""
    _, which = np.unique(groups, return_inverse=True)
    return np.bincount(which, values)[which]


def byte_scores(strings: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each string after the bytes before it.

    ``strings`` are distinct, share the two bytes before the last, and are all that ``counts``
    (0 for one only seen in texts to score) is above 0 for. ``pairs`` are counts of two bytes.
    """
    last = (strings & np.uint64(0xFF)).astype(np.int64)
    score, found = np.zeros(len(strings)), np.zeros(len(strings), bool)
    # Of the context one byte longer: how many bytes it has seen, and their counts in this one.
    seen, seen_counts = np.zeros(len(strings)), np.zeros(len(strings))

    def step(count, total, distinct):
        nonlocal found
        rest = np.broadcast_to(total - seen_counts, count.shape)
        new = np.broadcast_to(distinct - seen, count.shape)
        usable = ~found & (new > 0)
        hit = usable & (count > 0)
        score[hit] += np.log10((count[hit] - DISCOUNT) / rest[hit])
        miss = usable & ~hit
        score[miss] += np.log10(DISCOUNT * new[miss] / rest[miss])
        found = found | hit

    def level(order):
        """Distinct strings with ``order`` bytes of context, where they are, and their counts.

        Below the longest context, a string counts once for each byte that can precede it.
        """
        mask = np.uint64((1 << 8 * (order + 1)) - 1)
        here, first, which = np.unique(strings & mask, return_index=True, return_inverse=True)
        if order == CONTEXT:
            return here, first, which, np.bincount(which, counts)
        _, at, _, n = levels[order + 1]
        return here, first, which, np.bincount(which[at], n > 0, len(here))

    levels = {}
    for order in range(CONTEXT, 1, -1):
        levels[order] = level(order)
    for order in range(CONTEXT, 1, -1):
        here, first, which, n = levels[order]
        context = here >> np.uint64(8)
        known = (n > 0).astype(float)
        step(n[which], _sums(context, n)[which], _sums(context, known)[which])
        # The same bytes' counts in the context that is one byte shorter.
        if order > 2:
            fewer = levels[order - 1][3][levels[order - 1][2][first]]
        else:
            fewer = pairs[int(strings[0] >> np.uint64(8)) & 0xFF][last[first]]
        seen, seen_counts = _sums(context, known)[which], _sums(context, known * fewer)[which]

    row, single = pairs[int(strings[0] >> np.uint64(8)) & 0xFF], pairs.sum(axis=0)
    step(row[last], row.sum(), (row > 0).sum())
    seen, seen_counts = (row > 0).sum(), single[row > 0].sum()
    step(single[last], single.sum(), (single > 0).sum())
    score[~found] -= np.log10(max(1, _SYMBOLS - (single > 0).sum()))
    return score


def _count(key, table):
    """Distinct byte strings and words of a block, with their counts in texts to learn from."""
    found, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]

    def merge():
        items, which = np.unique(np.concatenate(found), return_inverse=True)
        merged = np.bincount(which, np.concatenate(counts), len(items)).astype(np.int64)
        found[:], counts[:] = [items], [merged]

    for batch in slices(table.to_batches(), "text", PART_BYTES):
        learn = np.asarray(batch.column("learn").to_numpy(zero_copy_only=False), bool)
        for part in (_strings, _words):
            items, owner = part(*_folded(batch.column("text")))
            distinct, which = np.unique(items, return_inverse=True)
            found.append(distinct)
            counts.append(np.bincount(which, learn[owner], len(distinct)).astype(np.int64))
        # Merged as they come, so that little more than the distinct ones is kept.
        if sum(map(len, found[1:])) > max(len(found[0]), _WAITING):
            merge()
    merge()
    items, n = found[0], counts[0]
    return pa.table({"item": items.view(np.int64), "place": n << _BLOCK_BITS | key[0].as_py()})


def _score(key, table: pa.Table, answers: pa.Table) -> pa.Table:
    """Sum up the answers for each text of a block."""
    items = answers.column("item").to_numpy().view(np.uint64)
    order = np.argsort(items)
    items, values = items[order], answers.column("value").to_numpy()[order]
    out = []
    for batch in slices(table.to_batches(), "text", PART_BYTES):
        data, offsets = _folded(batch.column("text"))
        count = batch.num_rows
        strings, owner = _strings(data, offsets)
        score = np.bincount(owner, values[np.searchsorted(items, strings)], count)
        words, owner = _words(data, offsets)
        seen = values[np.searchsorted(items, words)]
        out.append(pa.record_batch({
            "id": batch.column("id"), "learn": batch.column("learn"),
            "n_tokens": np.bincount(owner, minlength=count).astype(np.int64),
            "n_known": np.bincount(owner, seen > 0, count).astype(np.int64),
            "log_counts": np.bincount(owner, np.log10(seen + 1), count), "score": score}))
    return pa.Table.from_batches(out, _scored_schema(table.schema.field("id").type))


def _scored_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("id", id_type), ("learn", pa.bool_()), ("n_tokens", pa.int64()),
                      ("n_known", pa.int64()), ("log_counts", pa.float64()), ("score", pa.float64())])


def score(texts: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``texts`` with models of those rows for which ``learn`` holds.

    Columns: the id, ``learned``, ``n_tokens`` (words and one end), ``n_known`` (of them in the
    texts learned from), ``train_tokens``, ``base_score`` (unigrams of words, counts plus one) and
    ``score`` (byte contexts). A-Z count as a-z. Null texts count as empty. With nothing to
    learn from, all bytes are equally likely.
    """
    keep_batches_small(texts.sparkSession)
    rows = texts.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    pairs, size = _pairs(rows)
    blocks = size // BLOCK_BYTES + 1
    # Moved once: counting and scoring read the same blocks.
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int")).repartition(
        max(blocks, texts.sparkSession.sparkContext.defaultParallelism), "block")
    # All that follows reads the same rows after they are moved once. For that, each use needs both
    # columns, and what tells strings from words is an aggregate, which no filter gets past.
    asked = dealt.groupBy("block").applyInArrow(_count, "item long, place long").repartition("item")
    counts = asked.groupBy("item").agg(
        F.sum(F.shiftright("place", _BLOCK_BITS)).alias("n"), F.max("item").alias("kind"))

    def answer(key, table):
        strings, n = table.column("item").to_numpy(), table.column("n").to_numpy()
        return pa.table({"item": strings, "value": byte_scores(strings.view(np.uint64), n, pairs)})

    # Groups share the two bytes before the last, which most of the strings of a language spread over.
    before = F.shiftright("item", 8).bitwiseAND(F.lit(0xFFFF))
    scored = counts.where("kind >= 0").groupBy(before.alias("before")).applyInArrow(answer, "item long, value double")
    known = counts.where("kind < 0").select("item", F.col("n").cast("double").alias("value"))
    block = F.col("place").bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1)).cast("int")
    answers = asked.join(
        scored.union(known).withColumnRenamed("item", "of"), F.col("item").eqNullSafe(F.col("of"))).select(block.alias("block"), "item", "value")

    kind = rows.schema["id"].dataType.simpleString()
    found = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score, f"id {kind}, learn boolean, n_tokens long, n_known long, log_counts double, score double")
    totals = counts.where("kind < 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("train_tokens"),
        F.count(F.when(F.col("n") > 0, 1)).alias("distinct_tokens")).withColumn("all", F.lit(1))
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("distinct_tokens") + 1)
    return found.withColumn("all", F.lit(1)).join(F.broadcast(totals), "all").select(
        F.col("id").alias(id_col), F.col("learn").alias("learned"), "n_tokens", "n_known", "train_tokens",
        base.alias("base_score"), "score")
