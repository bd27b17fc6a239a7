"""Suffix arrays by two-stage sorting, with NumPy.

Only suffixes that are smaller than their successor are sorted directly. All others
follow from scanning the buckets of first bytes in order: what precedes a suffix in the
text takes the next free place of its own bucket.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end."""
    padded = np.zeros(len(text) + depth + 16, np.uint8)
    padded[:len(text)] = text
    out = np.zeros(len(padded) - 8, np.uint64)
    for i in range(8):
        out |= padded[i:i + len(out)].astype(np.uint64) << np.uint64(56 - 8 * i)
    return out


def _ascending(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later."""
    step = np.zeros(len(text), np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    step[-1] = -1
    # Within a run of equal bytes, the first change after it decides.
    change = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(change[::-1])[::-1]] > 0


def _sort_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` bytes that follow them."""
    order = at[np.argsort(words[at], kind="stable")]
    tied = np.arange(len(order))
    group = np.zeros(len(order), np.int64)
    for offset in range(0, depth, 8):
        if offset:
            keys = words[order[tied] + offset]
            by = np.lexsort([keys, group])
            order[tied] = order[tied][by]
        keys = words[order[tied] + offset]
        new = np.ones(len(tied) + 1, bool)
        new[1:-1] = (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new[:-1])
        more = ~(new[:-1] & new[1:])
        tied, group = tied[more], group[more]
        if not len(tied):
            break
    return order


def suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``text`` (bytes) in the order of their suffixes' first ``depth`` bytes,
    and the eight-byte words that ``common_prefixes`` needs."""
    words = _words(text, depth)
    if not len(text):
        return np.empty(0, np.int64), words
    ascending = _ascending(text)
    small = _sort_directly(np.flatnonzero(ascending), words, depth)
    small_cuts = np.searchsorted(text[small], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    last = len(text) - 1
    induced[text[last]].append(np.array([last]))  # what precedes the end of the text
    out = []

    def place(scanned: np.ndarray, byte: int) -> np.ndarray:
        """Put larger predecessors into their buckets; return those of the same bucket."""
        before = scanned[scanned > 0] - 1
        before = before[~ascending[before]]
        first = text[before]
        same = before[first == byte]
        before, first = before[first != byte], first[first != byte]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, cuts) if len(before) else ():
            induced[text[part[0]]].append(part)
        return same

    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else np.empty(0, np.int64)
        while len(wave):
            out.append(wave)
            wave = place(wave, byte)
        own = small[small_cuts[byte]:small_cuts[byte + 1]]
        if len(own):
            out.append(own)
            place(own, byte)
    return np.concatenate(out), words


def common_prefixes(order: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix of ``order`` shares its first ``depth`` bytes with the one before it."""
    equal = np.zeros(len(order), bool)
    left = np.arange(1, len(order))
    for offset in range(0, depth, 8):
        a, b = words[order[left] + offset], words[order[left - 1] + offset]
        if depth - offset < 8:
            drop = np.uint64(8 * (8 - depth + offset))
            a, b = a >> drop, b >> drop
        left = left[a == b]
    equal[left] = True
    return equal
