"""Byte-level BPE ids of whole texts, from a tokenizer file.

The split pattern of byte-level BPE always cuts before a space that a word
follows, so the pieces between such cuts can be encoded apart. Each worker
encodes a piece once and looks it up afterwards; the ids are those that the
tokenizer gives for the whole text.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

from replytone.llm.text_arrays import hash_words

BYTE_BPE_FILE = "byte_bpe_50k.json"

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space other than space and line feed; a text that has it is encoded in one piece.
_OTHER_SPACE = re.compile("[\\t\\v\\f\\r\\x1c-\\x1f\\x85\\xa0\\u1680\\u180e\\u2000-\\u200b\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]")
_MAY_HAVE_IT = np.zeros(256, bool)
_MAY_HAVE_IT[[0x09, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3, 0xEF]] = True
# Memory for the pieces that a worker remembers; those of one more slice of texts may come on top.
CACHE_BYTES = 32 << 20


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)


def read_ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and ids of a tokenizer file's ordinary tokens, and its added tokens with theirs.

    The file writes each byte as one printable character: itself where it is one
    in Latin-1, else the next free character from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i
            for token, i in spec["model"]["vocab"].items() if token not in added}, added


class ByteBpe:
    """Encodes many texts at once; texts and ids are flat arrays with offsets."""

    def __init__(self, path: str):
        import tiktoken

        ranks, added = read_ranks(path)
        self._encoding = tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT,
                                           mergeable_ranks=ranks, special_tokens=added)
        # Added tokens keep their one id wherever a text has them.
        self._added = [token.encode() for token in added]
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self._token_bytes[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._begins = np.empty(0, np.int64)
        self._counts = np.empty(0, np.int64)
        self._pool = np.empty(0, np.uint32)

    def cached_bytes(self) -> int:
        """Memory that remembered pieces take."""
        return self._hashes.nbytes + self._begins.nbytes + self._counts.nbytes + self._pool.nbytes

    def _added_at(self, data: np.ndarray) -> np.ndarray:
        """Where added tokens start, in order."""
        found, text = [], data.tobytes()
        for token in self._added:
            at = text.find(token)
            while at >= 0:
                found.append(at)
                at = text.find(token, at + len(token))
        return np.array(sorted(found), np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids (unsigned 32-bit) of all texts end to end, and the offsets between texts."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        cuts = self._cuts(data, offsets)
        starts, ends = cuts[:-1], cuts[1:]
        hashes, first, which = np.unique(hash_words(data, starts, ends, fold_case=False),
                                         return_index=True, return_inverse=True)
        if self.cached_bytes() > CACHE_BYTES:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self._hashes)
        known[inside] = self._hashes[at[inside]] == hashes[inside]
        if not known.all():
            new = np.flatnonzero(~known)
            self._learn(data, starts[first[new]], ends[first[new]], hashes[new], at[new])
            at = np.searchsorted(self._hashes, hashes)
        counts = self._counts[at][which]
        token_ends = np.cumsum(counts)
        source = np.arange(token_ends[-1]) + np.repeat(self._begins[at][which] - token_ends + counts, counts)
        upto = np.concatenate([[0], token_ends])
        return self._pool[source], upto[np.searchsorted(cuts, offsets)]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        space = (data == 0x20) | (data == 0x0A)
        edge = np.zeros(len(data) + 1, bool)
        begin = np.zeros(len(data) + 1, bool)
        begin[offsets] = True
        word_start = ~space
        word_start[1:] &= space[:-1] | begin[1:-1]
        at = np.flatnonzero(word_start)
        after = at[~begin[at]]  # words after white space of their own text
        edge[after - 1] = True
        edge[after[data[after - 1] == 0x0A]] = True
        edge[1:-1] |= space[1:] & ~space[:-1]
        whole = np.unique(np.searchsorted(offsets, self._added_at(data), side="right") - 1)
        odd = np.unique(np.searchsorted(offsets, np.flatnonzero(_MAY_HAVE_IT[data]), side="right") - 1)
        for i in whole:
            edge[offsets[i]:offsets[i + 1]] = False
        for i in odd:
            text = data[offsets[i]:offsets[i + 1]]
            if _OTHER_SPACE.search(text.tobytes().decode("utf-8", "replace")):
                edge[offsets[i]:offsets[i + 1]] = False
        edge[offsets] = True
        return np.flatnonzero(edge)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               hashes: np.ndarray, at: np.ndarray) -> None:
        sizes = ends - starts
        # Pieces of a space and a word stay apart when joined, so one call encodes them all.
        plain = (data[starts] == 0x20) & (sizes > 1)
        plain &= ~np.isin(data[np.minimum(starts + 1, len(data) - 1)], (0x20, 0x0A)) & (sizes <= 256)
        odd = np.zeros(len(data) + 1, np.int64)
        np.cumsum(_MAY_HAVE_IT[data], out=odd[1:])
        plain &= odd[starts] == odd[ends]
        added = self._added_at(data)
        plain &= np.searchsorted(added, starts) == np.searchsorted(added, ends)
        counts = np.zeros(len(starts), np.int64)
        ids, order = [], []
        group = np.flatnonzero(plain)
        if len(group):
            joined = b"".join([data[a:b].tobytes() for a, b in zip(starts[group], ends[group], strict=True)])
            found = np.asarray(self._encoding.encode_ordinary(joined.decode("utf-8")), np.uint32)
            token_ends = np.cumsum(self._token_bytes[found])
            upto = np.searchsorted(token_ends, np.cumsum(sizes[group]), side="left") + 1
            counts[group] = np.diff(upto, prepend=0)
            ids.append(found)
            order.append(group)
        for i in np.flatnonzero(~plain):
            text = data[starts[i]:ends[i]].tobytes().decode("utf-8", "replace")
            found = np.asarray(self._encoding.encode(text, allowed_special="all"), np.uint32)
            counts[i] = len(found)
            ids.append(found)
            order.append([i])
        order = np.concatenate(order)
        begins = np.empty(len(starts), np.int64)
        begins[order] = len(self._pool) + np.cumsum(counts[order]) - counts[order]
        self._pool = np.concatenate([self._pool, *ids])
        self._hashes = np.insert(self._hashes, at, hashes)
        self._begins = np.insert(self._begins, at, begins)
        self._counts = np.insert(self._counts, at, counts)


_loaded: dict[str, ByteBpe] = {}


def load(path: str) -> ByteBpe:
    """The tokenizer of this Python worker, kept for its later tasks."""
    if path not in _loaded:
        _loaded[path] = ByteBpe(path)
    return _loaded[path]
