"""Near-duplicate classes against all pairs, and signatures against exact similarities."""

from __future__ import annotations

import random

import numpy as np
from brute import ODD_TEXTS, classes

from retailseg.llm.near_duplicates import COORDINATES, connected, dart_signatures, near_duplicate_classes


def made_up_texts():
    """Invented originals with exact copies, slightly changed copies and clearly different halves."""
    rng = random.Random(11)
    texts = dict(enumerate(ODD_TEXTS, 1000))
    for i in range(12):
        words = [f"{rng.choice('abcdefgh')}{rng.randrange(3000)}" for _ in range(300)]
        texts[i * 10 + 5] = " ".join(words)
        texts[i * 10 + 6] = "\n".join(words)
        changed = words.copy()
        changed[40] = changed[200] = "new"
        texts[i * 10 + 2] = " ".join(changed)
        texts[i * 10 + 8] = " ".join(words[:150] + words[:10])
    return texts


def test_classes_of_clear_cases(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, n int").repartition(7)
    found = {r["doc_id"]: (r["class"], r["is_first"]) for r in near_duplicate_classes(docs).collect()}
    expected = classes(texts)
    assert found == {k: (c, c == k) for k, c in expected.items()}
    assert len({c for c, _ in found.values()}) < len(texts) - 20


def test_texts_alike_only_through_one_original(spark, monkeypatch):
    """Invented variants, each near the original, few near each other; blocks are small so that there are several."""
    monkeypatch.setattr("retailseg.llm.near_duplicates.BLOCK_TEXTS", 40)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = {200: " ".join(words)}
    for key in range(150):
        changed = words.copy()
        for place in rng.sample(range(0, 400, 10), 7):
            changed[place] = f"v{key}"
        texts[key] = " ".join(changed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["class"] for r in near_duplicate_classes(docs).collect()} == {0}


def test_null_and_repeated_keys_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (9, "a b c")], "doc_id long, text string")
    found = near_duplicate_classes(docs)
    assert sorted((r["doc_id"] or 0, r["class"] or 0) for r in found.collect()) == [(0, 0), (4, 4), (4, 4), (9, 4)]
    assert sorted(r["doc_id"] or 0 for r in found.where("is_first").collect()) == [0, 4]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_different_texts_with_one_key(spark):
    texts = [(4, "a b c"), (4, "d e f"), (7, "a b c"), (8, "d e f"), (2, "d e f")]
    found = near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(2, 2, True), (4, 2, False), (4, 4, True), (7, 4, False), (8, 2, False)]


def test_connected_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "a long, b long")
    assert {r["key"]: r["class"] for r in connected(links).collect()} == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    elements = rng.integers(0, 1 << 40, 300, dtype=np.uint64)
    heavy = rng.integers(1, 5, 300)
    light = np.maximum(heavy - rng.integers(0, 2, 300), 1)
    both = np.concatenate([elements, elements])
    text = np.repeat([0, 1], 300)
    agree = [
        (s[0] == s[1]).mean()
        for s in (dart_signatures(text, both + np.uint64(i), np.concatenate([heavy, light]), 2) for i in range(20))
    ]
    exact = np.minimum(heavy, light).sum() / np.maximum(heavy, light).sum()
    assert abs(np.mean(agree) - exact) < 4 * (exact * (1 - exact) / (20 * COORDINATES)) ** 0.5
