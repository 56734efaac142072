"""Nearest vectors against sorting every score."""

from __future__ import annotations

import math
import random

import pytest

from retailseg.llm import vector_search


def made_up_vectors():
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.0, -0.5, 0.0, 0.3, 0.99]) for _ in range(6)]) for i in range(300)]
    rows[7] = (7, rows[20][1])
    odd = [None, [None] * 6, [float("nan")] * 6, [1.0, 2.0, float("inf"), 0.0, 0.0, 0.0]]
    return rows + [(400 + 20 * i, v) for i, v in enumerate(odd)]


def plain(rows, k):
    ok = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in ok if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(ok[q], v, strict=True)), i) for i, v in ok.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return out


@pytest.mark.parametrize(("k", "rows_per_shard"), [(20, 16), (3, 4096), (500, 64)])
def test_same_as_brute_force(spark, monkeypatch, k, rows_per_shard):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", rows_per_shard)
    monkeypatch.setattr(vector_search, "TILE_QUERIES", 4)
    monkeypatch.setattr(vector_search, "LISTS_PER_MERGE", 2)
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, shard int").repartition(3)
    found = vector_search.top_k(vectors, "vec_id % 20 = 0", k)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, k))


def test_few_rows(spark):
    vectors = spark.createDataFrame([(20, [1.0])], "vec_id long, embedding array<float>")
    assert vector_search.top_k(vectors, "vec_id % 20 = 0").count() == 0
    assert vector_search.top_k(vectors.limit(0), "vec_id % 20 = 0").count() == 0
