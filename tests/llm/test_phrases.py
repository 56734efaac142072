"""Collocations against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from brute import ODD_TEXTS

from retailseg.llm import phrases


def made_up_texts():
    """Made-up texts with very common pairs, long repeats, odd separators and languages of any name."""
    rng = random.Random(3)
    words = ["the", "of", "New", "york", "city", "x", "é", "ß q", "#1", "a\tb", "end."]
    rows = [(rng.choice(["en", "de", "x y", "", None]), " ".join(rng.choice(words) for _ in range(rng.randrange(60)))) for _ in range(300)]
    rows += [("en", "new york city. " * 300), ("en", "one; two\vone two\r\none two")] * 5
    return rows + [(None, t) for t in ODD_TEXTS]


def plain(rows, most, least=10):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, c in counts.items():
        known = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in known.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * c[q]}
        ranked = []
        for p, a in known.items():
            score, _, l, r = min((1000000 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            if p not in covered:
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize(("most", "automaton", "span"), [(2000, 2_000_000, 1_000_000), (7, 400, 8)])
def test_same_as_brute_force(spark, monkeypatch, most, automaton, span):
    monkeypatch.setattr(phrases, "AUTOMATON_WINDOWS", automaton)
    monkeypatch.setattr(phrases, "RANGE_WINDOWS", span)
    monkeypatch.setattr(phrases, "BOUNDS_SHARE", 1.0)
    monkeypatch.setattr(phrases, "BOUNDS_PER_RANGE", 2)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, a int, name string").repartition(4)
    found = phrases.collocations(docs, most)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, most)


def test_scores_beyond_64_bits_are_exact(spark):
    rows = [(10**14 + 7, 3 * 10**14 + 1, 10**14 + 9, 10**14 + 7, 10**15 - 1), (10, 10, 10, 10, 10)]
    found = phrases.add_score(spark.createDataFrame(rows, "a long, w long, x long, y long, z long"), [("w", "x"), ("y", "z")])
    for r in found.collect():
        score, _, l, rest = min((10**6 * r.a**2 // (l * rest), k, l, rest) for k, (l, rest) in enumerate([(r.w, r.x), (r.y, r.z)]))
        assert (r.score, r.l, r.r) == (score, l, rest)


def test_wide_vocabularies_are_sorted_alike(monkeypatch):
    words = phrases.np.random.default_rng(1).integers(0, 50, (3, 500)).astype("i4")
    assert (words[:, phrases.sorted_order(words, 50)] == words[:, phrases.sorted_order(words, 1 << 30)]).all()


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
