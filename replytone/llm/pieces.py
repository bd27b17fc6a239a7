"""SentencePiece BPE encoding and decoding of whole texts, by suffix-array matching.

The new words of a batch are joined and indexed by a suffix array. A binary search finds
where each piece of the vocabulary occurs; every occurrence is an edge from its start to its
end. Edges are relaxed by position: of those that end at a place, the one that can follow
what was chosen at its start is kept. Which pieces can follow each other is a matter of merge
order: no merge across the border between them may come before those that made them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from replytone.llm.suffix_array import suffix_array
from replytone.llm.text_arrays import slices

PIECE_FILE = "piece_bpe_32k.model"
_SPACE = "\u2581"
# Pieces hold spaces only at their start, so a text can be cut before each run of spaces.
_WORDS = re.compile(r" *[^ ]+| +")
# Memory for words and their ids between batches, with about so many bytes for each dict entry.
CACHE_BYTES, _ENTRY_BYTES = 96 << 20, 150
# Text that is encoded at once; new words are found faster together.
BATCH_BYTES = 4 << 20
_NEVER = np.iinfo(np.int64).max


class Pieces(dict):
    """A SentencePiece BPE model; the dict remembers words and their ids (unsigned 32-bit)."""

    def __init__(self, path: str):
        super().__init__()
        self.held = 0
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(count)]
        self.byte_ids = np.zeros(256, np.int64)
        self.texts = [b""] * count
        ids: dict[str, int] = {}
        for i, name in enumerate(names):
            if model.is_byte(i):
                self.byte_ids[int(name[3:5], 16)] = i
                self.texts[i] = bytes([int(name[3:5], 16)])
            elif not model.is_control(i) and not model.is_unknown(i):
                ids[name.replace(_SPACE, " ")] = i
                self.texts[i] = name.replace(_SPACE, " ").encode()
        self.unknown = count  # a character without a piece; its bytes are encoded
        # Merges in order of their scores; single characters are there from the start.
        self.rank = np.full(count + 1, -1)
        merged = sorted((i for name, i in ids.items() if len(name) > 1), key=lambda i: (-model.get_score(i), i))
        self.rank[merged] = np.arange(len(merged))
        pairs = {(ids[name[:k]], ids[name[k:]]): self.rank[i] for name, i in ids.items() if len(name) > 1
                 for k in range(1, len(name)) if name[:k] in ids and name[k:] in ids}
        self.pairs = np.array([a * (count + 1) + b for a, b in pairs])
        order = np.argsort(self.pairs)
        self.pairs, self.pair_ranks = self.pairs[order], np.array(list(pairs.values()))[order]
        self.left, self.right = np.arange(count + 1), np.arange(count + 1)
        self.matched = []
        for name, i in ids.items():
            parts = [ids.get(c, self.unknown) for c in name]
            while len(parts) > 1:
                rank, at = min((pairs.get(pair, _NEVER), k) for k, pair in enumerate(zip(parts, parts[1:])))
                if rank == _NEVER:
                    break
                if len(parts) == 2:
                    self.left[i], self.right[i] = parts
                parts[at:at + 2] = [merged[rank]]
            if parts == [i]:
                self.matched.append(i)
        self.depth = max(map(len, self.texts))
        self.matched = np.array(self.matched)
        self.sizes = np.array([len(text) for text in self.texts])
        # The least and the greatest eight bytes that each of these pieces can start.
        starts = [self.texts[i][:8] for i in self.matched]
        self.least = np.array([int.from_bytes(x.ljust(8, b"\0"), "big") for x in starts], np.uint64)
        self.most = np.array([int.from_bytes(x.ljust(8, b"\xff"), "big") for x in starts], np.uint64)

    def _can_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether encoding the text of a and b together gives a and b."""
        fits, open_ = np.ones(len(a), bool), np.arange(len(a))
        a, b, limit = a.copy(), b.copy(), np.full(len(a), _NEVER)
        while len(open_):
            key = a * (self.unknown + 1) + b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            early = (self.pairs[at] == key) & (self.pair_ranks[at] < limit)
            fits[open_[early]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            more = ~early & ((rank_a >= 0) | (rank_b >= 0))
            undo = rank_a > rank_b  # take back the later merge; of equal ones, the right one is later
            limit = np.where(undo, rank_a, rank_b + 1)[more]
            a, b = np.where(undo, self.right[a], a)[more], np.where(undo, b, self.left[b])[more]
            open_ = open_[more]
        return fits

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every occurrence of a piece in ``text``."""
        order, words = suffix_array(text, self.depth)
        first = words[order]
        low, high = first.searchsorted(self.least), first.searchsorted(self.most, side="right")
        # Longer pieces are narrowed down by their further bytes.
        for k in np.flatnonzero((self.sizes[self.matched] > 8) & (low < high)):
            piece = self.texts[self.matched[k]]
            for offset in range(8, len(piece), 8):
                part = piece[offset:offset + 8]
                keys = words[order[low[k]:high[k]] + offset]
                least = int.from_bytes(part.ljust(8, b"\0"), "big")
                most = int.from_bytes(part.ljust(8, b"\xff"), "big")
                high[k] = low[k] + keys.searchsorted(np.uint64(most), side="right")
                low[k] += keys.searchsorted(np.uint64(least))
        count = high - low
        upto = np.cumsum(count)
        start = order[np.arange(upto[-1]) + np.repeat(low - upto + count, count)]
        ids = np.repeat(self.matched, count)
        return start, start + self.sizes[ids], ids

    def learn(self, new: list[str]) -> None:
        """Encode words and remember their ids."""
        encoded = [word.encode("utf-8", "replace") for word in new]
        text = np.frombuffer(b"".join(encoded), np.uint8)
        cuts = np.concatenate([[0], np.cumsum([len(word) for word in encoded])])
        start, end, ids = self._edges(text)
        # Characters that are no piece of their own.
        character = np.flatnonzero((text & 0xC0) != 0x80)
        after = np.append(character[1:], len(text))
        next_character = np.zeros(len(text) + 1, np.int64)
        next_character[character] = after
        single = np.zeros(len(text) + 1, bool)
        single[start[end == next_character[start]]] = True
        missing = ~single[character]
        start = np.concatenate([start, character[missing]])
        end = np.concatenate([end, after[missing]])
        ids = np.concatenate([ids, np.full(missing.sum(), self.unknown)])

        word = np.repeat(np.arange(len(new)), np.diff(cuts))[start]
        inside = end <= cuts[word + 1]
        start, end, ids, word = start[inside], end[inside], ids[inside], word[inside]
        place = end - cuts[word]
        order = np.argsort(place, kind="stable")
        start, end, ids, begins = start[order], end[order], ids[order], (start == cuts[word])[order]
        chosen, origin = np.full(len(text) + 1, -1), np.zeros(len(text) + 1, np.int64)
        steps = np.flatnonzero(np.diff(place[order], prepend=-1, append=-1))
        for low, high in zip(steps[:-1], steps[1:], strict=True):
            before = np.where(begins[low:high], self.unknown, chosen[start[low:high]])
            at = np.flatnonzero(before >= 0)
            at = at[self._can_follow(before[at], ids[low:high][at])] + low
            chosen[end[at]], origin[end[at]] = ids[at], start[at]

        found, at, left = [], cuts[1:].copy(), np.arange(len(new))
        while len(left):
            found.append(np.stack([origin[at], at, chosen[at]]))
            at = origin[at]
            more = at > cuts[left]
            at, left = at[more], left[more]
        start, end, ids = np.concatenate(found, axis=1)[:, np.argsort(np.concatenate([f[0] for f in found]))]
        size = np.where(ids == self.unknown, end - start, 1)
        upto = np.cumsum(size)
        source = np.repeat(start - upto + size, size) + np.arange(upto[-1])
        spread = np.repeat(ids, size)
        spread = np.where(spread == self.unknown, self.byte_ids[text[source]], spread).astype(np.uint32)
        upto = np.concatenate([[0], upto])[np.searchsorted(start, cuts)] * 4
        data = spread.tobytes()
        self.held += len(text) + len(data) + _ENTRY_BYTES * len(new)
        self.update({word: data[a:b] for word, a, b in zip(new, upto[:-1], upto[1:], strict=True)})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        split = [_WORDS.findall(" " + text.replace(_SPACE, " ")) if text else [] for text in texts]
        words = {word for words in split for word in words}
        if self.held > CACHE_BYTES:
            # Words that come up now are likely to come again; only the others are forgotten.
            kept = {word: self[word] for word in words & self.keys()}
            self.clear()
            self.update(kept)
            self.held = sum(len(word.encode("utf-8", "replace")) + len(ids) + _ENTRY_BYTES for word, ids in kept.items())
        new = words - self.keys()
        if new:
            self.learn(sorted(new))
        return [b"".join(map(self.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of one sequence of ids."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_loaded: dict[str, Pieces] = {}


def load(path: str) -> Pieces:
    """The model of this Python worker, kept for its later tasks."""
    if path not in _loaded:
        _loaded[path] = Pieces(path)
    return _loaded[path]


def encode(texts: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``pieces`` (ids of the model) and ``decoded`` (their text) of every row of ``texts``.

    Null and empty texts have no pieces. Decoding gives the text back, with U+2581 as a space.
    """
    rows = texts.select(id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in slices(batches, 1, BATCH_BYTES):
            ids = [np.frombuffer(x, np.uint32) for x in pieces.encode(batch.column(1).to_pylist())]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(ends, flat),
                                   pa.array([pieces.decode(x) for x in ids])], [id_col, "pieces", "decoded"])

    return rows.mapInArrow(
        run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, pieces array<int>, decoded string")
