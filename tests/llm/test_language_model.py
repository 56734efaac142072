"""Likelihoods against plain recursions, and gains over word frequencies on text with order."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from brute import ODD_TEXTS, WORD

from retailseg.llm import language_model as lm


def tokens(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*WORD.findall(low), None]


@pytest.mark.parametrize("slice_bytes", [200, 1 << 24])
def test_counts_and_base_scores(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(lm, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(lm, "WORDS_PER_BUCKET", 50)
    rows = list(enumerate([*ODD_TEXTS, *ODD_TEXTS]))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, tokens int").repartition(4)
    found = {r["doc_id"]: r for r in lm.score_texts(docs, "doc_id % 3 != 0").collect()}
    count = Counter(t for i, text in rows if i % 3 for t in tokens(text))
    n, v = sum(count.values()), len(count)
    for i, text in rows:
        r, own = found[i], tokens(text)
        base = sum(math.log10((count[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(count[t] > 0 for t in own), n)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_forward_recursion_equals_sum_over_state_paths():
    rng = np.random.default_rng(1)
    part = lambda *shape: rng.uniform(0.1, 1, shape)
    model = lm.Hmm(part(lm.STATES), part(lm.STATES, lm.STATES), part(lm.CLASSES, lm.STATES))
    classes, lengths = rng.integers(0, lm.CLASSES, 6), np.array([1, 3, 2])
    expected = []
    for words in np.split(classes, [1, 4]):
        paths = np.indices([lm.STATES] * len(words)).reshape(len(words), -1)
        p = model.start[paths[0]] * model.emit[words[0], paths[0]]
        for t in range(1, len(words)):
            p = p * model.move[paths[t - 1], paths[t]] * model.emit[words[t], paths[t]]
        expected.append(math.log(p.sum()))
    assert lm._log_likelihoods(classes, lengths, model) == pytest.approx(expected)


def test_learns_which_words_keep_company(spark):
    rng = random.Random(9)
    topics = [[f"{g}{i}" for i in range(12)] for g in "abcd"]
    rows = [(i, " ".join(rng.choice(topics[i % 4]) for _ in range(60))) for i in range(300)]
    scored = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id < 250").where("doc_id >= 250").collect()
    assert sum(r["score"] for r in scored) > 0.85 * sum(r["base_score"] for r in scored)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm.score_texts(docs.limit(0), "true").count() == 0
    assert [r["n_known"] for r in lm.score_texts(docs, "false").collect()] == [0]
