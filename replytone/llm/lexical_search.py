"""Ranked lexical search, term at a time with a limited number of accumulators.

A first pass over the texts keeps, for each document, its length and how often it has each
term of the queries. Then every task scores its documents in blocks. For one query it goes
through the terms from the rarest to the commonest, adding what a term gives to each of its
documents. Once the terms that are left can't lift another document to the ``k``-th best score
so far, only documents that have a score already go on, and their scores end up exact. Each task
returns its ``k`` best per query, and the best of all tasks follow from those.

The score is BM25 in whole numbers: a term's weight times a share that grows with the times it
occurs and falls with the document's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replytone.llm.storage import checkpointed, written
from replytone.llm.text_arrays import LOWER, buffer_of, find_words, hash_words, slices

# A term is a run of ASCII letters and digits and of all characters beyond ASCII.
TERMS = np.ones(256, np.uint8)
for _byte in range(0x80):
    TERMS[_byte] = chr(_byte).isalnum()

# Queries are answered together as long as they have about so many terms in all.
MAX_TERMS = 100_000
INDEX_SCHEMA = "id long, n long, terms array<int>, counts array<int>"


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``query`` and ``term``: each term of each query once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = buffer_of(batch.column("text"))
            starts, ends, owner = find_words(data, offsets, TERMS)
            folded = LOWER[data].tobytes()
            terms = [folded[a:b].decode() for a, b in zip(starts, ends, strict=True)]
            yield pa.record_batch({"query": batch.column("query").take(pa.array(owner)),
                                   "term": pa.array(terms, pa.string())})

    rows = queries.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("query"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "query long, term string").distinct()


class Vocabulary:
    """Terms to look for, found by hash and then compared byte by byte."""

    def __init__(self, terms: list[str]):
        encoded = [term.encode() for term in terms]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        sizes = np.array([len(term) for term in encoded], np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        hashes = hash_words(data, starts, ends)
        self.order = np.argsort(hashes)
        self.hashes, self.data, self.starts, self.sizes = hashes[self.order], data, starts, sizes

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word's term, or -1."""
        found = np.full(len(starts), -1)
        if not len(self.order) or not len(starts):
            return found
        hashes = hash_words(data, starts, ends)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        words = np.flatnonzero(self.hashes[at] == hashes)
        terms = self.order[at[words]]
        sizes = (ends - starts)[words]
        same = self.sizes[terms] == sizes
        words, terms, sizes = words[same], terms[same], sizes[same]
        if len(words):
            first = np.cumsum(sizes) - sizes
            step = np.arange(sizes.sum()) - np.repeat(first, sizes)
            equal = LOWER[data[np.repeat(starts[words], sizes) + step]] == self.data[
                np.repeat(self.starts[terms], sizes) + step]
            same = np.logical_and.reduceat(equal, first)
            found[words[same]] = terms[same]
        return found


def _index(documents: DataFrame, terms: list[str], id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n`` (terms with repeats) and the query terms with their counts, for documents with terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(terms)
        for batch in slices(batches):
            data, offsets = buffer_of(batch.column("text"))
            starts, ends, owner = find_words(data, offsets, TERMS)
            sizes = np.bincount(owner, minlength=batch.num_rows)
            found = vocabulary.find(data, starts, ends)
            known = found >= 0
            pairs, counts = np.unique(owner[known] * len(terms) + found[known], return_counts=True)
            bounds = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(terms)).astype(np.int32)
            here = pairs % max(len(terms), 1)
            yield pa.record_batch({
                "id": batch.column("id"), "n": pa.array(sizes, pa.int64()),
                "terms": pa.ListArray.from_arrays(bounds, here.astype(np.int32)),
                "counts": pa.ListArray.from_arrays(bounds, counts.astype(np.int32))}).filter(pa.array(sizes > 0))

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, INDEX_SCHEMA)


@dataclass
class Statistics:
    """What a score needs to know of all documents, and each query's terms from the rarest on."""

    documents: int
    terms: int
    weights: np.ndarray
    queries: dict[int, np.ndarray]

    def gains(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term that occurs ``counts`` times adds to the score of a document of ``sizes`` terms."""
        length = 50 + 50 * sizes * self.documents // max(self.terms, 1)
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by the smaller id."""
    if len(scores) > k:
        enough = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort([ids, -scores])[:k]
    return ids[order], scores[order]


def _scores(lists: list[tuple[np.ndarray, np.ndarray]], count: int, k: int, least: int) -> np.ndarray:
    """The score of each of ``count`` documents that can be among the ``k`` best; ``lists`` has the
    documents and gains of each term, the rarest first, and ``least`` is a score that ``k`` others reach."""
    left = [int(gains.max()) if len(gains) else 0 for _, gains in lists]
    scores = np.zeros(count, np.int64)
    rest, growing = sum(left), True
    for (documents, gains), most in zip(lists, left, strict=True):
        if growing and rest >= least:
            scores[documents] += gains
        else:
            growing = False
            held = scores[documents] > 0
            scores[documents[held]] += gains[held]
        rest -= most
        if growing and count > k and rest < scores.max():
            least = max(least, int(np.partition(scores, -k)[-k]))
    return scores


def _ranked(index: DataFrame, statistics: Statistics, k: int) -> DataFrame:
    """``query, id, score``: the best documents of each task for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        best = dict.fromkeys(statistics.queries, nothing)
        for batch in batches:
            ids = batch.column("id").to_numpy()
            lists, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
            terms = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            gains = statistics.gains(terms, counts.astype(np.int64), batch.column("n").to_numpy()[owner])
            order = np.argsort(terms, kind="stable")
            owner, gains = owner[order], gains[order]
            bounds = np.searchsorted(terms[order], np.arange(len(statistics.weights) + 1))
            for query, wanted in statistics.queries.items():
                known, reached = best[query]
                least = int(reached[-1]) if len(reached) == k else 1
                parts = [(owner[bounds[t]:bounds[t + 1]], gains[bounds[t]:bounds[t + 1]]) for t in wanted]
                scores = _scores(parts, len(ids), k, least)
                found = np.flatnonzero(scores >= least)
                if len(found):
                    best[query] = _best(np.concatenate([known, ids[found]]),
                                        np.concatenate([reached, scores[found]]), k)
        for query, (ids, scores) in best.items():
            if len(ids):
                yield pa.record_batch({"query": np.full(len(ids), query), "id": ids, "score": scores})

    return index.where("id IS NOT NULL").mapInArrow(run, "query long, id long, score long")


def _answers(asked: DataFrame, documents: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    """``query, id, score`` for the queries whose terms ``asked`` holds."""
    pairs = asked.collect()
    terms = sorted({row["term"] for row in pairs})
    number = {term: i for i, term in enumerate(terms)}
    index = written(_index(documents, terms, id_col, text_col), "term-index")
    total = index.agg(F.count("*"), F.sum("n")).first()
    holders = np.zeros(len(terms), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    wanted: dict[int, list[int]] = {}
    for query, term in pairs:
        wanted.setdefault(query, []).append(number[term])
    queries = {query: np.array(sorted(some, key=lambda t: (holders[t], t))) for query, some in sorted(wanted.items())}
    return _ranked(index, Statistics(total[0], total[1] or 0, weights, queries), k)


def search(queries: DataFrame, documents: DataFrame, k: int = 50, query_id_col: str = "item_id",
           query_text_col: str = "text", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: its id, ``rank`` (from 1), the document's id and ``score``.

    Only scores above 0 count; equal ones go by the smaller document id. Letters A-Z match in
    either case. Rows that share a query id are one query. Queries and documents without terms, null
    ones too, have no rows. Repeated documents are each ranked. A document or query without an id is
    left out of the ranking, but a document still counts as text. The terms of one query must fit in
    the driver's memory; queries with more than ``MAX_TERMS`` terms in all are answered in turns.
    """
    asked = checkpointed(_query_terms(queries, query_id_col, query_text_col))
    turns = asked.count() // MAX_TERMS + 1
    found = None
    for turn in range(turns):
        part = _answers(asked.where(F.pmod(F.xxhash64("query"), F.lit(turns)) == turn),
                        documents, k, id_col, text_col)
        found = part if found is None else found.union(part)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))
