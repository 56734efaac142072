"""Removed repeats against a table of all 50-byte strings."""

from __future__ import annotations

import random

import pytest
from brute import ODD_TEXTS, SENTENCE, without_repeats

from retailseg.llm import repeated_spans


def made_up_rows():
    """Invented texts that share passages of many lengths, at odd places and around cuts."""
    rng = random.Random(3)
    words = ["alpha", "beta", "gamma", "delta", "ä", "omega", "xi", "10", "zeta,"]
    text = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    shared = [text(n) for n in (4, 8, 9, 10, 30, 200)]
    rows = [(i, text(rng.randrange(30)) + rng.choice(shared) + text(rng.randrange(20)) + rng.choice(shared)) for i in range(60)]
    return rows + [(100 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(7, SENTENCE), (7, SENTENCE), (200, rows[3][1]), (201, rows[3][1])]


@pytest.mark.parametrize("slice_bytes", [500, 1 << 20])
def test_same_as_brute_force(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(repeated_spans, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(repeated_spans, "ENTRIES_PER_BUCKET", 300)
    rows = made_up_rows()
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, b"x", r[0], {"a": r[1]}) for r in rows], "doc_id long, text string, kept binary, lang int, more map<string,string>").repartition(5)
    found = repeated_spans.remove_repeats(docs).collect()
    assert all(r["lang"] == r["doc_id"] and len((r["more"]["a"] or "").encode()) == r["n_bytes"] for r in found)
    assert sorted((*r[:4], bytes(r[4])) for r in found) == sorted(without_repeats(rows))


def test_empty_table_and_null_key(spark):
    docs = spark.createDataFrame([(None, SENTENCE), (1, SENTENCE)], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in repeated_spans.remove_repeats(docs).collect()} == {1: 0, None: len(SENTENCE)}
    assert repeated_spans.remove_repeats(docs.limit(0)).count() == 0
