"""The stages chained over a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_columns(spark, out_dir):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("ber", "tan", "mol", "ris", "ke") for b in ("en", "os", "ula", "it", "am", "or")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = text(40)
    rows = [(i, text(100), "xx", "web", 0) for i in range(30)]
    rows += [(30, rows[0][1], "xx", "web", 0), (31, "12 34 !!", None, "web", 0), (32, None, "xx", "web", 0)]
    rows += [(33, text(60) + " " + shared, None, "web", 0), (34, shared + " " + text(60) + " a.b@mail.example.com", "xx", "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, out_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
        assert all(r["n_chars"] == len(r["text"]) for r in kept[name].values() if name in ("repeated_passages", "personal_data"))
    assert set(kept["language"]) == {*range(31), 33, 34} and kept["language"][33]["lang"] == "xx"
    assert set(kept["near_duplicates"]) == {*range(30), 33, 34}
    assert shared in kept["repeated_passages"][33]["text"] and shared not in kept["repeated_passages"][34]["text"]
    assert "a.b@" not in kept["personal_data"][34]["text"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, out_dir)
    assert {r["doc_id"] for r in packed.collect()} == {*range(30), 33, 34}


def test_null_and_repeated_ids_keep_their_texts(spark, out_dir):
    rows = [(None, "one two three"), (None, "four five six"), (3, "one two three"), (5, "seven"), (5, "eight"), (5, "eight")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, out_dir).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, "four five six"), (3, "one two three"), (5, "eight"), (5, "seven")]


def test_documents_stay_when_no_language_is_labelled(spark, out_dir):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.keep_known_languages(spark, docs, out_dir).collect()] == [(1, "some words", None)]
