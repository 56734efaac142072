"""Text quality judged by how well dictionaries of good and of bad text compress it.

Two zstandard dictionaries are trained, one on good and one on bad labelled
texts. A text is cut into short blocks and each block is compressed with both,
so that a dictionary helps alike at the start and at the end of long texts. The
difference of the two compressed sizes, normalised by the text's size and by its
compressed size, goes through a logistic curve fitted on other labelled texts.
The result is the chance that the text is good. The curve also sees how small
the text becomes: highly repetitive text leaves little difference to judge by.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailseg.llm.common import store

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 112_640
LEVEL = 1
# Bounds of the labelled sample: different texts of each label, and the characters of each that go into a dictionary.
DICTIONARY_TEXTS = 4000
CALIBRATION_TEXTS = 4000
SAMPLE_CHARS = 16_384


class Model(NamedTuple):
    """Dictionaries of bad and good text, and the curve: a weight for each of `features`, then the intercept."""

    dictionaries: tuple[bytes, bytes] | None
    weights: list[float]


def blocks(text: bytes) -> list[bytes]:
    """A text in blocks of at most `BLOCK_BYTES`; none for an empty text."""
    return [text[at : at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)]


def train_dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary of the texts; the texts themselves where they are too few to train on."""
    samples = [block for text in texts for block in blocks(text.encode())]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def compressors(model: Model) -> list[zstandard.ZstdCompressor]:
    """A compressor for each dictionary, without headers that would only add equal bytes."""
    out = []
    for data in model.dictionaries:
        dictionary = zstandard.ZstdCompressionDict(data)
        dictionary.precompute_compress(level=LEVEL)
        out.append(
            zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
            )
        )
    return out


def features(sizes: DataFrame | pd.DataFrame) -> list:
    """What the curve sees of the columns `bytes`, `bad` and `good`: normalised differences and the compressed share."""
    difference, total = sizes["bad"] - sizes["good"], sizes["bad"] + sizes["good"]
    return [difference / sizes["bytes"], difference / total, total / sizes["bytes"]]


def compressed_sizes(texts: DataFrame, model: Model) -> DataFrame:
    """Replace the column `text` by its size in `bytes` and its sizes under the `bad` and `good` dictionaries, 1 at least."""
    others = [c for c in texts.columns if c != "text"]
    sizes = ["bytes", "bad", "good"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, good = (c.compress for c in compressors(model))
        for batch in batches:
            found = np.ones((3, batch.num_rows), dtype=np.int64)
            for i, value in enumerate(pc.fill_null(batch.column("text"), "").cast(pa.binary())):
                text = value.as_py()
                if text:
                    cut = blocks(text)
                    found[:, i] = len(text), sum(len(bad(b)) for b in cut), sum(len(good(b)) for b in cut)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *map(pa.array, found)], [*others, *sizes])

    schema = texts.select(*others, *(F.lit(1).cast("long").alias(c) for c in sizes)).schema
    return texts.mapInArrow(measure, schema)


def fit_curve(sizes: pd.DataFrame) -> list[float]:
    """Weights of a logistic regression of `good` on the features, by Newton steps with a slight pull to 0."""
    x, good = np.stack(features(sizes), 1), sizes["good_text"].to_numpy(dtype=float)
    centre, scale = x.mean(0), np.maximum(x.std(0), 1e-9)
    x = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    weights, pull = np.zeros(x.shape[1]), np.diag([0.01] * len(centre) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (good - p) - pull @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    slopes = weights[:-1] / scale
    return [*slopes.tolist(), float(weights[-1] - slopes @ centre)]


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> Model:
    """Learn from the texts of `docs` that `labels` names as good or not (`good_text`; null ones don't count).

    The sample is bounded: of each label about `DICTIONARY_TEXTS` and
    `CALIBRATION_TEXTS` different texts are chosen by a hash of the text, so copies
    of one text count once. Without texts of both labels every text gets the share of
    good ones, or 0.5 where there are none at all.
    """
    texts = docs.where("text != ''").select(F.col(key).alias("key"), "text", F.xxhash64("text").alias("hash"))
    told = labels.where("good_text is not null").select(F.col(key).alias("key"), "good_text")
    part = F.when(F.pmod(F.xxhash64("hash"), F.lit(4)) == 0, "curve").otherwise("dictionary").alias("part")
    # Texts stay where they are until it is known which are needed.
    labelled = texts.drop("text").join(told, "key").groupBy("hash").agg(F.min("good_text").alias("good_text"))
    labelled = store(labelled.select("*", part), "labelled")
    counts = {(r.good_text, r.part): r["count"] for r in labelled.groupBy("good_text", "part").count().collect()}

    def sample(part: str, most: int) -> DataFrame:
        """One row for each chosen text; twice `most` rows or so are broadcast."""
        share = F.lit(1.0)
        for good in (False, True):
            share = F.when(F.col("good_text") == good, min(1.0, most / counts.get((good, part), 1))).otherwise(share)
        draw = F.pmod(F.xxhash64("hash", F.lit("draw")), F.lit(1 << 20)) / (1 << 20)
        return texts.join(F.broadcast(labelled.where((F.col("part") == part) & (draw < share))), "hash")

    chosen = sample("dictionary", DICTIONARY_TEXTS).select("good_text", "hash", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    chosen = chosen.dropDuplicates(["hash"]).orderBy("hash").toPandas()
    if chosen.good_text.nunique() < 2:
        good, bad = (sum(n for (label, _), n in counts.items() if label == is_good) for is_good in (True, False))
        return Model(None, [float(np.log((good + 1e-6) / (bad + 1e-6)))])
    dictionaries = tuple(train_dictionary(list(chosen.text[chosen.good_text == good])) for good in (False, True))
    model = Model(dictionaries, [])
    for part in ("curve", "dictionary"):  # the second only where texts are too few to set some aside
        seen = sample(part, CALIBRATION_TEXTS).select("good_text", "hash", "text").dropDuplicates(["hash"])
        seen = compressed_sizes(seen, model).toPandas().sort_values("hash")
        if seen.good_text.nunique() == 2:
            break
    return Model(dictionaries, fit_curve(seen))


def score(docs: DataFrame, model: Model, key: str = "doc_id") -> DataFrame:
    """The key of every row and its `score`, the chance from 0 to 1 that the text is good.

    Whole texts are read. Null and empty texts get one score of their own. Equal
    texts get equal scores; repeated rows stay. Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), "text")
    *slopes, intercept = model.weights
    total = F.lit(intercept)
    if slopes:
        rows = compressed_sizes(rows, model)
        for slope, feature in zip(slopes, features(rows), strict=True):
            total = total + feature * slope
    return rows.select(F.col("key").alias(key), (1 / (1 + F.exp(-total))).alias("score"))
