"""The mix of sources on small made-up rows."""

import random
from collections import defaultdict

import pytest

from replytone.llm import mixing

WHITE = " \t\n\x0b\f\r"


def words(text):
    return len([word for word in "".join(" " if c in WHITE else c for c in text or "").split(" ") if word])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice(["a", "a", "a", "b", "É", None]), "x")
            for i in range(400)]
    return made + [(400, None, "b", "x"), (401, "", "a", "x"), (402, " \n one\ttwo\r\n ", "only", None)] + [
        (403, "twice the same", "a", "y")] * 2 + [(None, "no id", "b", None), (404, None, "blank", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Two columns with names that the operator uses itself.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(5)


def plain_targets(sizes, weights, share, most):
    """Shares by weight; what exceeds a limit is dealt out again until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        over = {s for s in free if unit * weight[s] > most * sizes[s]}
        for s in over or free:
            target[s] = most * sizes[s] if over else unit * weight[s]
        left -= sum(target[s] for s in over)
        free = free - over if over else set()
    return target


@pytest.mark.parametrize("share,most", [(1.5, 2), (0.3, 1), (1.0, 3)])
def test_sources_come_near_their_targets(docs, rows, share, most):
    source = {i: s for i, _, s, _ in rows}
    sizes, longest, taken = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, s, _ in rows:
        sizes[s] += words(text)
        longest[s] = max(longest[s], words(text))
    expected = plain_targets(dict(sizes), mixing.WEIGHTS, share, most)
    found = mixing.copies(docs, share=share, most=most).collect()
    assert len(found) == len(rows)
    for row in found:
        s = source[row["doc_id"]]
        assert row["source_size"] == sizes[s] and row["target"] == pytest.approx(expected[s])
        assert 0 <= row["copies"] <= most
        taken[s] += row["copies"] * row["size"]
    assert {r["doc_id"]: r["size"] for r in found} == {i: words(text) for i, text, *_ in rows}
    for s, words_taken in taken.items():
        assert abs(words_taken - expected[s]) <= longest[s]


def test_mix_repeats_documents_and_is_repeatable(docs):
    first = {(r["doc_id"], r["size"]): r["copies"] for r in mixing.copies(docs).collect()}
    again = {(r["doc_id"], r["size"]): r["copies"] for r in mixing.copies(docs.repartition(2)).collect()}
    assert first == again
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    counted = {r["doc_id"]: r["count"] for r in mixed.where("doc_id < 400").groupBy("doc_id").count().collect()}
    assert counted == {i: n for (i, _), n in first.items() if i is not None and i < 400 and n}


def test_seeds_take_different_documents(spark):
    frame = spark.createDataFrame([(i, "one two", "a") for i in range(30)], "doc_id long, text string, source string")
    taken = [{r["doc_id"] for r in mixing.copies(frame, share=0.5, seed=seed).where("copies > 0").collect()}
             for seed in range(4)]
    assert {len(ids) for ids in taken} == {15} and len(set.union(*taken)) == 30


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.copies(empty).count() == mixing.mix(empty).count() == 0
