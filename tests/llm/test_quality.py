"""Rule counts against plain Python, and the likelihood-ratio verdict on made-up corpora."""

from __future__ import annotations

import random

from brute import ODD_TEXTS, rule_counts

from pyspark.sql import Window
from pyspark.sql import functions as F

from retailseg.llm.quality import COUNTS, judge_quality

LABELS = "doc_id long, quality int"


def test_rule_counts_of_odd_texts(spark):
    texts = [*ODD_TEXTS, "a b c a b c", "x|y\n x|y\nx|y\nx|y", "a b a b a b\n\n\n", "é#é $ %\x0bq\x1cz"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int").repartition(3)
    found = judge_quality(docs, spark.createDataFrame([], LABELS)).collect()
    assert {r["doc_id"]: tuple(r[c] for c in COUNTS) for r in found} == {i: rule_counts(t) for i, t in enumerate(texts)}
    for r in found:
        failed = r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]
        assert r["base_failed"] == failed and r["kept"] == (not failed)
    assert judge_quality(docs.limit(0), spark.createDataFrame([], LABELS)).count() == 0


def test_texts_unlike_the_trusted_ones_are_dropped(spark):
    rng = random.Random(4)
    good = [f"plain{i}" for i in range(400)]
    noise = [f"zz{i}qx" for i in range(400)]
    text = lambda words: " ".join(rng.choice(words) for _ in range(120))
    rows = [(i, text(good)) for i in range(200)] + [(1000 + i, text(noise)) for i in range(20)]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 200, 2)] + [(i, 1) for i in (0, 2)] + [(1000, 0)], LABELS)
    found = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert len(found) == 220
    assert all(found[i] for i in range(200)) and not any(found[1000 + i] for i in range(20))


def test_every_trusted_text_counts(spark):
    # Made-up texts. The last thousand by hash have words of their own, as have a few texts without a label.
    place = F.row_number().over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    labelled = spark.range(21_000).withColumnRenamed("id", "doc_id").withColumn("rare", place > 20_000)
    others = spark.range(50_000, 50_005).select(F.col("id").alias("doc_id"), F.lit(True).alias("rare"))
    words = F.expr("concat_ws(' ', transform(sequence(1, 60), i -> concat(if(rare, 'late', 'word'), pmod(hash(doc_id, i), 40))))")
    docs = labelled.union(others).repartition(4).select("doc_id", words.alias("text"))
    found = judge_quality(docs, labelled.select("doc_id", F.lit(1).alias("quality")))
    assert found.where("doc_id >= 50000 and abs(ratio) < 0.1").count() == 5
