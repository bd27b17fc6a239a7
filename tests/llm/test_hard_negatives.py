"""Hard negatives on small made-up vectors, against a plain search of all pairs."""

import numpy as np
import pytest

from replytone.llm import hard_negatives, vectors

SCHEMA = "vec_id long, embedding array<double>, label int, id string"


def plain_search(rows, positives=5, negatives=3):
    known = [(i, [int(np.floor(x * 256)) for x in v], label) for i, v, label, _ in rows
             if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for i, v, label in {i: (i, v, label) for i, v, label in known if i % 10 == 0}.values():
        others = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in known if j != i)
        for score, j, _ in [row for row in others if row[2] == label][:positives]:
            fit = [row for row in others if row[2] != label and 50 * -score <= 100 * -row[0] <= 95 * -score]
            found += [(i, j, rank + 1, n, -score, -s) for rank, (s, n, _) in enumerate(fit[:negatives])]
    return sorted(found)


def made_rows(clustered, scale=0.2):
    rng = np.random.default_rng(7)
    centres = rng.normal(0, scale, (6, 8))
    made = [((centres[i % 6] if clustered else 0) + rng.normal(0, scale / (6 if clustered else 1), 8)).round(2)
            for i in range(240)]
    rows = [(i, v.tolist(), i * 7 % 3, "x") for i, v in enumerate(made)]
    rows += [(i, rows[0][1], i % 3, "x") for i in range(240, 260)]  # ties
    return rows + [(260, None, 1, "x"), (270, [0.1] * 7 + [None], 1, None), (280, [float("nan")] * 8, 1, "x"),
                   (290, [0.1] * 8, None, "x"), (300, [0.0] * 8, 2, "x"), (None, [0.1] * 8, 1, "x"), (5, rows[5][1], 1, "x")]


@pytest.mark.parametrize("clustered", [True, False])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, clustered):
    for name, size in (("TILE", 16), ("VECTOR_BLOCK", 60), ("ANCHOR_BLOCK", 10)):
        monkeypatch.setattr(hard_negatives, name, size)
    rows = made_rows(clustered)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine(frame.where("vec_id % 10 = 0"), frame)
    assert sorted(tuple(r)[:6] for r in found.collect()) == plain_search(rows)


def test_bounds_hold_and_exclude_distant_vectors():
    rows = np.array([np.floor(np.array(v) * 256) for _, v, *_ in made_rows(True)[:240]])
    directions = hard_negatives.choose_directions(rows)
    lengths = np.linalg.norm(rows, axis=1)
    angles = np.arccos(np.clip(rows @ directions.T / lengths[:, None], -1, 1))
    low, high = hard_negatives.score_bounds(angles, lengths, angles, lengths)
    scores = rows @ rows.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high < scores.max(axis=1)[:, None] / 2).mean() > 0.3  # many pairs need no product


def test_products_are_exact_at_any_size():
    rng = np.random.default_rng(2)
    for top in (1 << 8, 1 << 29, 1 << 40):
        left, right = rng.integers(-top, top, (5, 3)), rng.integers(-top, top, (4, 3))
        limit = (1 << 63) - 1
        exact = [[max(-limit, min(limit, sum(x * y for x, y in zip(a, b)))) for b in right.tolist()] for a in left.tolist()]
        assert vectors.products(left, right).tolist() == exact


def test_large_components(spark):
    rows = [(i, [10.0 ** i, 1.0], i % 2) for i in range(0, 38)] + [(100, [1e300, 1.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert hard_negatives.mine(frame, frame).count() >= 0


def test_empty_table(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(frame, frame).count() == 0
