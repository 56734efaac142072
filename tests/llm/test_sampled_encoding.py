"""Sampled encodings decode to their text, differ from each other and follow the lattice's probabilities."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from brute import ODD_TEXTS

from retailseg.llm import sampled_encoding
from retailseg.llm.sampled_encoding import decode, sample_encodings


def test_round_trip_of_distinct_samples(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, sample int").repartition(3)
    encoded = sample_encodings(docs, samples=3)
    found = defaultdict(list)
    for r in decode(encoded.select("*", encoded.ids.alias("again")), "again").collect():
        assert r["text"] == (ODD_TEXTS[r["doc_id"]] or "")
        assert r["log_prob"] <= r["log_inclusion"] + 5 <= 5 and r["log_prob"] <= 1e-6
        found[r["doc_id"]].append(tuple(r["ids"]))
    assert sorted(found) == list(range(len(ODD_TEXTS)))
    assert all(len(set(ids)) == len(ids) for ids in found.values())
    assert len(found[0]) == len(found[1]) == 1 and len(found[7]) == 3
    assert sorted(sample_encodings(docs.repartition(1), samples=3).collect()) == sorted(encoded.collect())
    assert sample_encodings(docs.limit(0)).count() == 0


def test_first_sample_follows_the_probabilities(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'barn' as text")
    drawn = [r for r in sample_encodings(docs, samples=2).collect()]
    first = Counter(tuple(r["ids"]) for r in drawn if r["sample"] == 1)
    prob = {tuple(r["ids"]): 2.718281828459045 ** r["log_prob"] for r in drawn}
    assert sum(prob.values()) <= 1.0001
    for ids, n in first.most_common(4):
        assert n / 4000 == pytest.approx(prob[ids], abs=0.04)


def test_forgetting_units_changes_no_sample(monkeypatch):
    """Made-up words, more than the bounds allow: paths hold the same tokens as with room for all."""
    texts = [" ".join(f"w{(i * 37 + j) % 900}" for j in range(60)).encode() for i in range(40)]

    def tokens():
        sampler = sampled_encoding.Sampler(sampled_encoding.Paths(vocabulary), 2)
        out = []
        for text in texts:
            data, offsets = np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)])
            for found, path, _, _ in sampler.draw(data, offsets, np.array([5], dtype=np.uint64)):
                out.append(sampler.tokens(path, found, 1).to_pylist())
        return out

    vocabulary = sampled_encoding.Vocabulary(sampled_encoding._path(None), sampled_encoding.SHARPNESS)
    whole = tokens()
    monkeypatch.setattr(sampled_encoding, "CACHED_EDGES", 2000)
    assert tokens() == whole
    monkeypatch.setattr(sampled_encoding, "CACHED_UNITS", 100)
    assert tokens() == whole
