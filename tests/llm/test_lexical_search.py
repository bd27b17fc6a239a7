"""Ranked search on small made-up rows, against a plain scorer that looks at every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from replytone.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(FOLD))


def plain_search(queries, documents, k):
    bags = [(i, Counter(terms(text))) for i, text in documents if terms(text)]
    total, length = len(bags), sum(sum(bag.values()) for _, bag in bags)
    holders = Counter(term for _, bag in bags for term in bag)
    found = []
    for query in {i for i, _ in queries if i is not None}:
        wanted = {term for i, text in queries if i == query for term in terms(text)}
        scores = []
        for i, bag in bags:
            m = 50 + 50 * sum(bag.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in wanted if t in bag)
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(200)] + ["É", "naïve", "日本語", "The", "the"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    made = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randrange(1, 120)))) for i in range(500)]
    odd = [None, "", " .,!", "THE the-The", "a\x00b É", "x" * 5000, "w3 " * 5000]
    return made + list(enumerate(odd, 500)) + [(507, made[0][1]), (508, made[0][1]), (508, made[0][1]), (None, "w1 w190")]


QUERIES = [(1, "w0 w1, w150 w190!"), (2, "THE naïve É"), (2, "the w199"), (3, None), (4, "nowhere"), (5, "w0"),
           (6, " ".join(f"w{i}" for i in range(200))), (None, "w1")]


@pytest.mark.parametrize("k,most_terms", [(5, 100_000), (50, 100_000), (1000, 100_000), (5, 60)])
def test_search_equals_a_plain_scorer(spark, documents, monkeypatch, k, most_terms):
    monkeypatch.setattr(lexical_search, "MAX_TERMS", most_terms)
    frame = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    found = sorted(tuple(r) for r in lexical_search.search(queries, frame, k).collect())
    assert found == plain_search(QUERIES, documents, k)


def test_rare_terms_alone_get_accumulators():
    """A common term that can't lift others to the best score reaches only documents with a score."""
    rare = (np.array([3, 4]), np.array([1000, 900]))
    common = (np.arange(10), np.full(10, 5))
    assert lexical_search._scores([rare, common], 10, 2, 1).tolist() == [0, 0, 0, 1005, 905, 0, 0, 0, 0, 0]


def test_empty_tables(spark):
    frame = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(queries, frame.limit(0)).count() == 0
    assert lexical_search.search(queries.limit(0), frame).count() == 0
