"""The compression classifier on texts and labels it has not seen."""

from __future__ import annotations

import os
import random

from brute import ODD_TEXTS
from pyspark.sql import functions as F

from retailseg.llm import compression_quality as cq

SCHEMA = "doc_id long, text string, good_text boolean, score string"


def made_up_texts(n):
    """Made-up good texts, and bad ones that shout or repeat themselves."""
    rng = random.Random(8)
    words = ["".join(rng.choice("aeioubcdfglmnprst") for _ in range(rng.randrange(2, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        if i % 3 == 0:
            text = [w.upper() + "!!" for w in text] if i % 2 else text[:2] * 60
        rows.append((i, " ".join(text), i % 3 != 0, "old"))
    return rows


def test_unseen_texts_are_told_apart(spark):
    docs = spark.createDataFrame(made_up_texts(900), SCHEMA).repartition(3)
    model = cq.fit(docs.where("doc_id < 600"), docs)
    found = cq.score(docs, model).join(docs.select("doc_id", "good_text"), "doc_id").where("doc_id >= 600").collect()
    assert len(found) == 300
    assert sum((r.score >= 0.5) == r.good_text for r in found) >= 290


def test_odd_texts_have_scores(spark):
    rows = made_up_texts(60)
    known = spark.createDataFrame(rows + rows[:30] + [(99, None, True, ""), (98, "x", None, "")], SCHEMA)
    model = cq.fit(known, known)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS * 2)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in cq.score(docs, model).collect()}
    assert len(found) == 2 * len(ODD_TEXTS) and all(0 <= s <= 1 for s in found.values())
    assert all(found[i] == found[i + len(ODD_TEXTS)] for i in range(len(ODD_TEXTS)))
    assert found[0] == found[1]
    assert cq.score(docs.limit(0), model).count() == 0


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame(made_up_texts(9), SCHEMA)
    for labelled, share in ((docs.limit(0), 0.5), (docs.where("good_text"), 1.0)):
        scores = {r.score for r in cq.score(docs, cq.fit(docs, labelled)).collect()}
        assert len(scores) == 1 and abs(scores.pop() - share) < 1e-3


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good_text"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = cq.score(docs, cq.fit(docs.where("doc_id % 4 != 0"), labels)).join(labels, "doc_id").where("doc_id % 4 = 0").collect()
    assert sum((r.score >= 0.3) == r.good_text for r in found) >= 0.93 * len(found)
