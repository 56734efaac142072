"""Quality rules and a likelihood-ratio filter for text.

Word and bigram hashes fall into a fixed number of buckets. Two multinomials
over the buckets, one of trusted texts and one of the whole corpus, give each
text a mean log-likelihood ratio; texts far below the trusted ones are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailseg.llm.common import SPACE, U64, Words, find_words, mix, prefix_hashes, span_hashes, store, text_chunks

BUCKETS = 1 << 16
DEVIATIONS = 4.0
SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flagged bytes each text has."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def _in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts, so that only repeats within a text are equal."""
    return mix(hashes + text.astype(np.uint64) * U64(0xD6E8FEB86659FD93))


def rule_counts(data: np.ndarray, offsets: np.ndarray, words: Words) -> list[np.ndarray]:
    """The counts named in `COUNTS` for each text of a chunk."""
    texts = len(offsets) - 1
    n_words = np.bincount(words.text, minlength=texts)
    chars = _per_text(~SPACE[data] & ((data & 0xC0) != 0x80), offsets)
    symbols = _per_text(SYMBOL[data], offsets)

    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.union1d(offsets[:-1], breaks + 1)
    line_text = np.searchsorted(offsets, line_start, "right") - 1
    line_end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_start)], offsets[1:][np.minimum(line_text, texts - 1)])
    with_word = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end, line_text = line_start[with_word], line_end[with_word], line_text[with_word]
    lines = _in_text(span_hashes(prefix_hashes(data), line_start, line_end), line_text)
    first = np.unique(lines, return_index=True)[1]
    repeated_lines = np.bincount(line_text, minlength=texts) - np.bincount(line_text[first], minlength=texts)

    covered = np.zeros(len(words.hash), dtype=bool)
    if len(covered) > 2:
        h = words.hash
        at = np.flatnonzero(words.text[2:] == words.text[:-2])
        windows = _in_text(mix(h[at] * U64(3) + mix(h[at + 1] * U64(5) + h[at + 2])), words.text[at])
        _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
        again = at[counts[inverse] > 1]
        for step in range(3):
            covered[again + step] = True
    repeat_words = np.bincount(words.text[covered], minlength=texts)
    return [n_words, chars, symbols, repeated_lines, repeat_words]


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word and of every pair of neighbouring words."""
    same = np.flatnonzero(words.text[1:] == words.text[:-1])
    pairs = mix(words.hash[same] * U64(7) + words.hash[same + 1])
    hashes = np.concatenate([words.hash, pairs])
    return (hashes % U64(BUCKETS)).astype(np.int64), np.concatenate([words.text, words.text[same]])


def bucket_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How many words and word pairs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                counts += np.bincount(features(find_words(data, offsets))[0], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["b", "c"])

    total = docs.select(text).mapInArrow(count, "b long, c long").groupBy("b").agg(F.sum("c").alias("c")).toPandas()  # at most BUCKETS rows
    counts = np.zeros(BUCKETS)
    counts[total.b] = total.c
    return counts


def log_ratios(docs: DataFrame, trusted: DataFrame, text: str) -> np.ndarray:
    """Log ratio of trusted to corpus probability for each bucket, counted over all of `docs` and of `trusted`."""
    target = bucket_counts(trusted, text)
    if not target.sum():
        return np.zeros(BUCKETS)
    corpus = bucket_counts(docs, text)
    # Trusted counts are few, so they are smoothed towards the corpus.
    share = (corpus + 1) / (corpus.sum() + BUCKETS)
    return np.log((target + BUCKETS * share) / (target.sum() + BUCKETS)) - np.log(share)


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rule counts, the mean log-likelihood ratio and a verdict for every text.

    `labels` names trusted texts by `quality` = 1. The ratio is fitted on three
    quarters of them. All others show what ratio an unseen good text has. A
    text fails the rules with fewer than 50 words, or when more than half of its
    words lie in repeated three-word windows. Others are kept unless their ratio
    lies more than `DEVIATIONS` standard deviations below the mean of the unseen
    good texts. Null and empty texts have no words and fail. Without trusted texts
    all ratios are 0 and the rules alone decide. Repeated rows are judged
    alike; other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    trusted = labels.where("quality = 1").select(F.col(key).alias("key"))
    unseen = F.pmod(F.xxhash64("key", F.lit("part")), F.lit(4)) == 0
    # There may be about as many labels as texts, so they are joined by a shuffle at every size.
    fitted = rows.where(~unseen).join(trusted.hint("merge"), "key", "left_semi")
    ratios = log_ratios(rows, fitted, "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                n = len(offsets) - 1
                words = find_words(data, offsets)
                bucket, of = features(words)
                size = np.maximum(np.bincount(of, minlength=n), 1)
                ratio = np.bincount(of, weights=ratios[bucket], minlength=n) / size
                counts = [pa.array(c.astype(np.int64)) for c in rule_counts(data, offsets, words)]
                own = batch.column(0).slice(first, n)
                yield pa.RecordBatch.from_arrays([own, pa.array(ratio), *counts], ["key", "ratio", *COUNTS])

    key_sql = rows.schema["key"].dataType.simpleString()
    schema = f"key {key_sql}, ratio double, " + ", ".join(f"{c} long" for c in COUNTS)
    judged = store(rows.mapInArrow(score, schema), "quality").withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    )
    good = judged.where(unseen & ~F.col("base_failed")).join(trusted, "key", "left_semi")
    usual = good.agg(F.avg("ratio"), F.stddev_pop("ratio")).first()
    least = usual[0] - DEVIATIONS * usual[1] if usual[0] is not None else float("-inf")
    kept = ~F.col("base_failed") & (F.col("ratio") >= least)
    return judged.select(F.col("key").alias(key), *COUNTS, "base_failed", kept.alias("kept"), "ratio")
