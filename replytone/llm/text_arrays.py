"""Texts of an Arrow batch as flat NumPy arrays: words, word hashes and word n-grams.

An Arrow string column already holds its texts end to end as UTF-8, so words are
found and hashed for a whole batch at once, without a Python loop over texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; bounds a task's memory whatever the batch size. Python workers keep
# much of the memory that they once needed, so larger slices cost an executor more than their time.
SLICE_BYTES = 1 << 20
# Words longer than this are hashed one by one, so the power tables stay small.
_LONG_WORD = 1 << 16
_BLOCK = 1 << 19

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _rng.integers(0, 1 << 64, 256, dtype=np.uint64)
_ODD = _rng.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# Byte classes: 0 separates words. The white space is space and \t \n \v \f \r.
WORDS = np.ones(256, np.uint8)
WORDS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0

# The same, with runs of ASCII punctuation apart from runs of letters and digits.
WORDS_AND_MARKS = WORDS.copy()
for _byte in range(0x21, 0x7F):
    if not chr(_byte).isalnum():
        WORDS_AND_MARKS[_byte] = 2

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffer_of(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offsets between them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: int | str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def find_words(data: np.ndarray, offsets: np.ndarray,
               classes: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the index of its text.

    A word is a longest run of bytes of one class other than 0 within one text.
    """
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, none
    kind = classes[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    inside = kind[starts] != 0
    starts, ends = starts[inside], ends[inside]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        tables = []
        for factor in (_BASE, _BASE_INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words in any text or batch."""
    out = np.zeros(len(starts), np.uint64)
    codes = _BYTE_CODES[LOWER] if fold_case else _BYTE_CODES
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK, side="right")))
        low, high = starts[first], ends[last - 1]
        if high - low > _BLOCK:  # a single very long word
            out[first] = _long_hash(data[low:high], fold_case)
        else:
            power, inverse = _power_tables(_BLOCK + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(codes[data[low:high]] * power[:high - low], out=sums[1:])
            at = starts[first:last] - low
            out[first:last] = (sums[ends[first:last] - low] - sums[at]) * inverse[at]
            for i in np.flatnonzero(ends[first:last] - starts[first:last] > _LONG_WORD) + first:
                out[i] = _long_hash(data[starts[i]:ends[i]], fold_case)
        first = last
    return mix(out)


def _long_hash(word: np.ndarray, fold_case: bool) -> np.uint64:
    word = LOWER[word] if fold_case else word
    return np.uint64(int.from_bytes(hashlib.blake2b(word.tobytes(), digest_size=8).digest(), "little"))


def ngrams(hashes: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and the index of their text.

    A text with fewer than ``n`` words, but at least one, has one n-gram of all its words.
    """
    if not len(hashes):
        return hashes, texts
    total = hashes * _ODD[0]
    whole = np.ones(len(hashes), bool)
    for j in range(1, n):
        same = np.zeros(len(hashes), bool)
        same[:-j or None] = texts[j:] == texts[:-j]
        total[:-j] += np.where(same[:-j], hashes[j:] * _ODD[j], np.uint64(0))
        whole &= same
    first = np.empty(len(texts), bool)
    first[0] = True
    np.not_equal(texts[1:], texts[:-1], out=first[1:])
    keep = whole | first
    return mix(total[keep]), texts[keep]
