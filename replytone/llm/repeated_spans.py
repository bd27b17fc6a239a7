"""Removes long strings that occur more than once in a corpus, with suffix arrays.

Every window of ``length`` bytes has an anchor: the 32 bytes in it with the smallest hash.
Equal windows have equal anchors, so only text around anchors that occur twice can repeat,
and all that can be equal meets by the anchor's hash. The text around one anchor, its
stretch, holds all windows that the anchor stands for. Equal stretches count once, however
many there are; the different stretches of an anchor are sorted into a suffix array, and
neighbours that share ``length`` bytes are repeats.

An anchor with very many different stretches would fill one task. Its windows are hashed
and counted one by one instead, which combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replytone.llm.storage import written
from replytone.llm.suffix_array import common_prefixes, suffix_array
from replytone.llm.text_arrays import _BYTE_CODES, _power_tables, buffer_of, mix, slices
from replytone.session import keep_batches_small

LENGTH = 200
ANCHOR = 32
# Different stretches of one anchor that are compared in one suffix array.
MAX_STRETCHES = 2000
# Windows looked at in one go, and text sorted in one suffix array.
_BLOCK = 1 << 19
_SORTED_BYTES = 1 << 20


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[:len(data)], out=sums[1:])
    return sums, inverse


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Per run of windows with one anchor: ``text`` (index), ``start`` (of the first window in its
    text), ``windows`` (how many), and hashes of the ``anchor`` and of the whole ``stretch``."""
    found = {name: [] for name in ("text", "start", "windows", "anchor", "stretch")}
    for first in range(0, max(0, len(data) - length + 1), _BLOCK):
        block = data[first:first + _BLOCK + length - 1]
        count = len(block) - length + 1
        sums, inverse = _prefix_sums(block)
        grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:len(block) - ANCHOR + 1])
        # The position in the low bits settles ties: the first of equal anchors counts.
        low = np.uint64((1 << 20) - 1)
        ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_least(ranked, length - ANCHOR + 1) & low).astype(np.int64)
        text = np.searchsorted(offsets, np.arange(first, first + count), side="right") - 1
        inside = np.arange(first, first + count) + length <= offsets[text + 1]
        edge = np.ones(count + 1, bool)
        edge[1:-1] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        cuts = np.flatnonzero(edge)
        begin, end = cuts[:-1], cuts[1:]
        begin, end = begin[inside[begin]], end[inside[begin]]
        size = (end - begin).astype(np.uint64)
        whole = (sums[end + length - 1] - sums[begin]) * inverse[begin]
        found["text"].append(text[begin])
        found["start"].append(begin + first - offsets[text[begin]])
        found["windows"].append(end - begin)
        found["anchor"].append(grams[anchor[begin]])
        found["stretch"].append(mix(mix(whole) + size * np.uint64(1 << 20)
                                    + (anchor[begin] - begin).astype(np.uint64)))
    empty = [np.empty(0, np.int64)]
    return {name: np.concatenate(parts or empty) for name, parts in found.items()}


def _runs(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true ``flags`` with one ``owner``."""
    edge = np.ones(len(flags) + 1, bool)
    edge[1:-1] = (flags[1:] != flags[:-1]) | (owner[1:] != owner[:-1])
    cuts = np.flatnonzero(edge)
    keep = flags[cuts[:-1]] if len(flags) else np.empty(0, bool)
    return cuts[:-1][keep], cuts[1:][keep]


def repeated_windows(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that occur twice or more in ``texts``: text, first window, end."""
    sizes = np.array([len(text) for text in texts], np.int64)
    joined = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(texts)), sizes)
    whole = np.arange(len(joined)) + length <= offsets[owner + 1]
    order, words = suffix_array(joined, length)
    order = order[whole[order]]
    equal = common_prefixes(order, words, length)
    repeated = np.zeros(len(joined), bool)
    repeated[order[equal]] = True
    repeated[order[np.flatnonzero(equal) - 1]] = True
    start, end = _runs(repeated, owner)
    return owner[start], start - offsets[owner[start]], end - offsets[owner[start]]


def _find_stretches(rows: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = stretches(*buffer_of(batch.column("text")), length)
            yield pa.record_batch({
                "key": batch.column("key").take(pa.array(found["text"])),
                "place": found["start"] << 16 | found["windows"],
                "anchor": found["anchor"].view(np.int64), "stretch": found["stretch"].view(np.int64)})

    return rows.select("key", "text").mapInArrow(run, "key long, place long, anchor long, stretch long")


_STRETCH = "anchor long, stretch long, content binary, hashes array<bigint>"
_REPEATS = "anchor long, stretch long, first int, end int"


def _cut_out(rows: DataFrame, length: int) -> DataFrame:
    """The text of each stretch in ``wanted``, or the hashes of its windows where ``crowded``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for row in zip(*(batch.column(c) for c in ("document", "wanted")), strict=True):
                text = (row[0].as_py()["text"] or "").encode()
                for want in row[1].as_py():
                    start, windows = want["place"] >> 16, want["place"] & 0xFFFF
                    content, hashes = text[start:start + windows + length - 1], None
                    if want["crowded"]:
                        sums, inverse = _prefix_sums(np.frombuffer(content, np.uint8))
                        hashes = mix((sums[length:] - sums[:-length]) * inverse[:windows]).view(np.int64)
                        content = None
                    out.append({"anchor": want["anchor"], "stretch": want["stretch"], "content": content,
                                "hashes": hashes})
                    size += windows + length
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(out, _ARROW)
                    out, size = [], 0
            yield pa.RecordBatch.from_pylist(out, _ARROW)

    return rows.mapInArrow(run, _STRETCH)


_ARROW = pa.schema([("anchor", pa.int64()), ("stretch", pa.int64()), ("content", pa.binary()),
                    ("hashes", pa.list_(pa.int64()))])


def _compare(cut: DataFrame, length: int) -> DataFrame:
    """Repeated windows among the stretches of each anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def sort() -> pa.RecordBatch:
            owner, first, end = repeated_windows([row[2] for row in rows], length)
            return pa.record_batch({
                "anchor": pa.array([rows[i][0] for i in owner], pa.int64()),
                "stretch": pa.array([rows[i][1] for i in owner], pa.int64()),
                "first": first.astype(np.int32), "end": end.astype(np.int32)})

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size > _SORTED_BYTES and row[0] != rows[-1][0]:
                    yield sort()
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield sort()

    return (cut.where("content IS NOT NULL").select("anchor", "stretch", "content").repartition("anchor")
            .sortWithinPartitions("anchor", "stretch").mapInArrow(run, _REPEATS))


def _count_windows(cut: DataFrame) -> DataFrame:
    """Repeated windows of crowded anchors, from counts of the windows' hashes."""
    windows = cut.where("hashes IS NOT NULL").select(
        "anchor", "stretch", F.posexplode("hashes").alias("first", "hash"))
    twice = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    return windows.join(twice, "hash").select("anchor", "stretch", "first", (F.col("first") + 1).alias("end"))


def _remove(rows: DataFrame, kind: str, length: int, whole_characters: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for document, repeats in zip(batch.column("document"), batch.column("repeats"), strict=True):
                row = document.as_py()
                text = (row["text"] or "").encode()
                spans: list[list[int]] = []
                for first, end in sorted((r["first"], r["end"]) for r in repeats.as_py() or ()):
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end + length - 1)
                    else:
                        spans.append([first, end + length - 1])
                cuts = [0, *(x for span in spans for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))
                if whole_characters and spans:
                    # What is not valid UTF-8 can only be part of a character at the edge of a removed run.
                    kept = kept.decode("utf-8", "ignore").encode()
                out.append({"id": row["id"], "n_bytes": len(text), "spans": spans, "key": row["key"], "kept": kept})
                size += len(text)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
            yield pa.RecordBatch.from_pylist(out, schema)

    from pyspark.sql.pandas.types import to_arrow_type
    schema = pa.schema([("id", to_arrow_type(rows.schema["document"].dataType["id"].dataType)),
                        ("key", pa.int64()), ("n_bytes", pa.int64()),
                        ("spans", pa.list_(pa.list_(pa.int64()))), ("kept", pa.binary())])
    return rows.select("document", "repeats").mapInArrow(
        run, f"id {kind}, key long, n_bytes long, spans array<array<bigint>>, kept binary")


def remove(texts: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
           text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """Remove every byte of a string of ``length`` bytes that starts at two places or more.

    Texts are compared as UTF-8 bytes; no string reaches beyond its text. All copies go, the
    first one too. One row per row of ``texts``: the id, ``key`` (a hash of id and text),
    ``n_bytes``, ``spans`` (start and end of each removed run) and ``kept`` (the other bytes).
    Null texts count as empty. Repeated rows repeat their text, so it is removed from each.
    With ``whole_characters``, a character cut in two by a removed run goes with it.
    """
    keep_batches_small(texts.sparkSession)
    rows = texts.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"),
                        F.col(text_col).alias("text"))
    found = _find_stretches(rows, length)
    common = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = written(found.join(common, "anchor"), "stretches")

    distinct = found.groupBy("anchor", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "place")).alias("at"))
    rivals = distinct.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    wanted = distinct.join(rivals, "anchor").groupBy("at.key").agg(F.collect_list(F.struct(
        "anchor", "stretch", "at.place", (F.col("rivals") > MAX_STRETCHES).alias("crowded"))).alias("wanted"))
    # One struct for both uses of the documents, so that they are moved once.
    documents = rows.select("key", F.struct("id", "key", "text").alias("document"))
    cut = written(_cut_out(documents.join(wanted, "key").select("document", "wanted"), length), "cut-stretches")

    whole = distinct.where("copies > 1").select(
        "anchor", "stretch", F.lit(0).alias("first"), F.lit(0xFFFF).alias("end"))
    repeats = _compare(cut, length).union(_count_windows(cut)).union(whole)
    start, windows = F.shiftright("place", 16), F.col("place").bitwiseAND(F.lit(0xFFFF))
    spans = found.join(repeats, ["anchor", "stretch"]).groupBy("key").agg(F.collect_set(F.struct(
        (start + F.col("first")).alias("first"),
        (start + F.least("end", windows)).alias("end"))).alias("repeats"))
    kind = rows.schema["id"].dataType.simpleString()
    return _remove(documents.join(spans, "key", "left"), kind, length, whole_characters).withColumnRenamed("id", id_col)


def clean(texts: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """``texts`` in all its columns, with ``text_col`` as ``remove`` leaves it.

    A character cut in two by a removed run goes with it. A column ``n_chars`` is set anew.
    """
    others = texts.select(F.struct(*[c for c in texts.columns if c != text_col]).alias("others"), text_col)
    # A second Python function here would need a second worker for each task, and executors keep their workers.
    left = remove(others, length, "others", text_col, whole_characters=True)
    left = left.select("others.*", F.col("kept").cast("string").alias(text_col))
    if "n_chars" in texts.columns:
        left = left.withColumn("n_chars", F.length(text_col).cast(texts.schema["n_chars"].dataType))
    return left.select(*texts.columns)
