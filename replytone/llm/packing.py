"""Packing tokenised documents into training sequences of equal attention cost.

A stretch of ``n`` tokens costs ``n`` for its linear layers and a share of ``n**2``
for attention within it. Stretches go, longest first, to the sequence that costs
least so far and still has room, so that sequences take about as long to train on.

Blocks of documents are packed apart, each in one task and without a shuffle. The
sequences of a block have room for exactly its tokens: all are full, and what is
left over fills sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from replytone.llm import tokenizing
from replytone.llm.text_arrays import buffer_of, slices
from replytone.session import keep_batches_small

MAX_TOKENS = 2048
END_ID = 1
# Text of the documents that are packed together.
BLOCK_BYTES = 4 << 20
# Cost of a stretch of n tokens: n + QUADRATIC * n * n.
QUADRATIC = 1 / 4096


def room_for(total: int, size: int) -> list[int]:
    """Lengths of sequences that together hold exactly ``total`` tokens."""
    rest = total % size
    return [size] * (total // size) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def assign(lengths: np.ndarray, size: int) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of the given lengths: (document, start, length, sequence, offset) each.

    Every token of every document lies in exactly one piece, and the pieces of a
    sequence follow each other without gaps.
    """
    left = np.array(room_for(int(lengths.sum()), size), np.int64)
    used, cost = np.zeros(len(left), np.int64), np.zeros(len(left))
    # Longest stretch first; one longer than a sequence counts as a sequence's length.
    waiting = [(-min(int(n), size), doc, 0, int(n)) for doc, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    pieces = []
    while waiting:
        _, doc, start, rest = heapq.heappop(waiting)
        want = min(rest, size)
        fits = np.flatnonzero(left >= want)
        # Only when no sequence has room for it is a stretch cut, to fill the one with the most.
        sequence = int(fits[cost[fits].argmin()] if len(fits) else left.argmax())
        length = min(want, int(left[sequence]))
        pieces.append((doc, start, length, sequence, int(used[sequence])))
        used[sequence] += length
        left[sequence] -= length
        cost[sequence] += length + QUADRATIC * length * length
        if rest > length:
            heapq.heappush(waiting, (-min(rest - length, size), doc, start + length, rest - length))
    return pieces


def encode(bpe: tokenizing.ByteBpe, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, each text with ``END_ID`` after it, and the offsets between them."""
    parts = [bpe.encode(*buffer_of(part.column(0))) for part in slices(iter([pa.record_batch([texts], ["text"])]))]
    offsets = np.cumsum(np.concatenate([[0], *(np.diff(ends) for _, ends in parts)]))
    ids = np.insert(np.concatenate([ids for ids, _ in parts]), offsets[1:], np.uint32(END_ID))
    return ids, offsets + np.arange(len(offsets))


def pack(texts: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Tokenise every row of ``texts``, end it with ``END_ID`` and pack it.

    One row per piece: the id, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.
    ``max_tokens`` must be a power of two. A null or empty text is its end token alone.
    Repeated rows are packed each for itself.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    keep_batches_small(texts.sparkSession)
    rows = texts.select(id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizing.load(tokenizer)
        sequence_base = TaskContext.get().partitionId() << 36
        for batch in slices(batches, 1, BLOCK_BYTES):
            ids, offsets = encode(bpe, batch.column(1))
            lengths = np.diff(offsets)
            doc, start, length, sequence, offset = np.array(assign(lengths, max_tokens), np.int64).T
            begin = offsets[doc] + start
            packed = [ids[a:b].tobytes() for a, b in zip(begin, begin + length, strict=True)]
            yield pa.record_batch(
                [batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(length),
                 pa.array(packed, pa.binary()), pa.array(lengths[doc]), pa.array(sequence + sequence_base),
                 pa.array(offset)],
                [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence_base += int(sequence.max()) + 1

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, start long, "
                                "length long, ids binary, doc_tokens long, sequence_id long, offset long")
