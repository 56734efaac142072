"""Hard negatives against sorting every score."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from retailseg.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, low int"


def made_up_vectors():
    """Made-up rows: clusters of near vectors, repeated ones, ties, and rows that take no part."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = []
    for i in range(400):
        near = [c + rng.choice([0, 0.01, 0.1]) for c in centres[rng.randrange(12)]]
        rows.append((i, near if i % 3 else [rng.choice([-1.0, 0.0, 0.5]) for _ in range(6)], rng.randrange(4)))
    rows[30] = (30, rows[7][1], 1)
    odd = [(None, 1), ([None] * 6, 1), ([float("nan")] * 6, 1), ([1.0, float("inf"), 0.0], 1), ([1.0] * 6, None), ([], 1), ([1.0, 2.0], 1)]
    return rows + [(500 + 10 * i, v, label) for i, (v, label) in enumerate(odd)]


def plain(rows, positives=5, negatives=3):
    ok = {
        i: ([math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if v and label is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for a in (i for i in ok if i % 10 == 0):
        vector, label = ok[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i) for i, (v, _) in ok.items() if i != a and len(v) == len(vector))
        for p, positive in [(-s, i) for s, i in scores if ok[i][1] == label][:positives]:
            found = [(-s, i) for s, i in scores if ok[i][1] != label and 50 * p <= -100 * s <= 95 * p][:negatives]
            out += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize(("tile", "group_bytes", "dense"), [(1024, 8 << 20, 0.05), (16, 5000, 1.0)])
def test_same_as_brute_force(spark, monkeypatch, tile, group_bytes, dense):
    monkeypatch.setattr(hn, "TILE_ANCHORS", tile)
    monkeypatch.setattr(hn, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(hn, "DENSE", dense)
    monkeypatch.setattr(hn, "CHUNK_ROWS", 50)
    rows = made_up_vectors()
    found = hn.hard_negatives(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(3), "vec_id % 10 = 0")
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_bounds_spare_scores_and_lose_none(monkeypatch):
    monkeypatch.setattr(hn, "DENSE", 1.0)
    rng = np.random.default_rng(1)
    centres = rng.integers(-200, 200, (5, 16)).astype(float)
    anchors, rows = (centres[rng.integers(0, 5, n)] + rng.integers(-2, 3, (n, 16)) for n in (60, 500))
    scores = anchors @ rows.T
    low, high = np.quantile(scores, 0.99, axis=1), np.full(60, 1e12)
    found, exact = hn.window_scores(anchors, hn.spanning_tree(anchors), rows, np.ones(scores.shape, dtype=bool), low, high)
    assert (found[exact] == scores[exact]).all() and exact[scores >= low[:, None]].all()
    assert exact.mean() < 0.6


def test_repeated_rows_and_few_rows(spark):
    rows = [(10, [1.0, 0.0], 1, 0)] * 2 + [(11, [1.0, 0.0], 1, 0)] * 2 + [(12, [0.75, 0.0], 2, 0)] * 2
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == [(10, 11, 1, 12, 65536, 49152), (10, 11, 2, 12, 65536, 49152)]
    for few in (rows[:1], []):
        assert hn.hard_negatives(spark.createDataFrame(few, SCHEMA), "vec_id % 10 = 0").count() == 0
