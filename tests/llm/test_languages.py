"""Sums over segmentations against listing them, and held-out accuracy on invented languages."""

from __future__ import annotations

import random

import numpy as np
import pytest
from brute import ODD_TEXTS, segmentations

from retailseg.llm import language_id
from retailseg.llm.pieces import GROWTH, PieceTable, backward, build_lattice, expected_counts, forward

PIECES = {p: n for n, p in enumerate(["a", "b", "ab", "ba", "aba", "bb", "abab"])}


def test_sums_and_expected_counts_over_all_segmentations():
    words = ["abab", "b", "abcab", "aabbaab"]
    probs = np.append(np.linspace(0.05, 0.3, len(PIECES)), 0.001)[:, None]
    lattice = build_lattice(words, PieceTable(PIECES))
    share = {p: probs[n, 0] for p, n in PIECES.items()}
    ways = [segmentations(w, share, 0.001) for w in words]
    total = [sum(w.values()) for w in ways]
    scaled = total * GROWTH ** lattice.last.astype(float)
    assert forward(lattice, probs)[np.arange(4), lattice.last, 0] == pytest.approx(scaled)
    assert backward(lattice, probs, np.ones((4, 1)))[:, 0, 0] == pytest.approx(scaled)
    weight = np.array([[2.0], [1.0], [3.0], [1.0]])
    expected = np.zeros(len(PIECES) + 1)
    for w, t, n in zip(ways, total, weight[:, 0], strict=True):
        for pieces, p in w.items():
            for piece in pieces:
                expected[PIECES.get(piece, -1)] += n * p / t
    assert expected_counts(lattice, probs, weight)[:, 0] == pytest.approx(expected)


def made_up_language(letters: str, seed: int, texts: int) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(2, 9))) for _ in range(200)]
    return [" ".join(rng.choice(words) for _ in range(rng.randrange(5, 40))) for _ in range(texts)]


def test_held_out_texts_and_odd_rows(spark):
    kinds = {"xa": ("aeioulnr", 1), "xb": ("aeiszkth", 2), "xc": ("абвгдеор", 3)}
    rows = [(i, t, lang, 0.5) for lang, (letters, seed) in kinds.items() for i, t in enumerate(made_up_language(letters, seed, 80))]
    docs = spark.createDataFrame(rows, "n int, text string, lang string, score double").repartition(4)
    model = language_id.fit(docs.where("n < 60"))
    found = language_id.identify(docs.where("n >= 60"), model).collect()
    assert len(found) == 60 and sum(r["lang"] == r["lang_pred"] for r in found) >= 58
    assert all(0 <= r["score"] <= 1 for r in found)

    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string")
    for r in language_id.identify(odd, model).collect():
        readable = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] in model.languages) == readable
        assert r["lang_pred"] in model.languages or (r["lang_pred"], r["score"]) == ("und", 0)
    assert language_id.identify(odd.limit(0), model).count() == 0
    nothing = language_id.fit(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify(odd, nothing).collect()} == {"und"}


def test_copies_do_not_crowd_out_other_texts(spark, monkeypatch):
    """Invented texts, one of them copied often: the model is the same as without the copies."""
    monkeypatch.setattr(language_id, "SAMPLE_PER_LANGUAGE", 40)
    texts = made_up_language("aeioulnr", 1, 30)
    once = spark.createDataFrame([(t, "xa") for t in texts], "text string, lang string")
    copied = spark.createDataFrame([(t, "xa") for t in texts + texts[:1] * 500], "text string, lang string")
    assert language_id.fit(copied).probs == pytest.approx(language_id.fit(once).probs)


def test_long_runs_of_unknown_characters(spark):
    """Such runs, in training and in prediction, leave all scores finite and ordinary texts as they are."""
    runs = ["═" * 60, "a═" * 500, "𓀀" * 5000]
    kinds = {"xa": made_up_language("aeioulnr", 1, 40), "xb": made_up_language("eiszkthd", 2, 40)}
    rows = [(t, lang) for lang, texts in kinds.items() for t in texts[:30] + runs]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert np.isfinite(model.probs).all()
    unseen = [(t, lang) for lang, texts in kinds.items() for t in texts[30:]] + [(r, None) for r in runs]
    found = language_id.identify(spark.createDataFrame(unseen, "text string, lang string"), model).collect()
    assert all(0 <= r["score"] <= 1 for r in found)
    assert all(r["lang"] in (None, r["lang_pred"]) for r in found)
