"""Language identification by unigram piece models, summed over all segmentations.

Every language has a probability for each piece of one public vocabulary. A
word's probability in a language is the sum over all ways to cut the word into
pieces, found by the forward algorithm; a text's is the product over its words.
The piece probabilities are fitted by expectation maximisation on labelled texts.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailseg.llm.common import HashTable, find_words, store, text_chunks
from retailseg.llm.pieces import GROWTH, LONGEST_WORD, WORD_START, PieceTable, build_lattice, expected_counts, forward, load_pieces

SAMPLE_PER_LANGUAGE = 2_000
ITERATIONS = 3
BACKGROUND_PIECES = 500.0
UNKNOWN_CHARACTER = 1e-7
CACHED_WORDS = 1_500_000
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Languages, their log shares, and piece probabilities (pieces x languages, last row: unknown)."""

    languages: list[str]
    log_share: np.ndarray
    probs: np.ndarray
    vocabulary: str


def _parts(word: str) -> list[str]:
    """A lower-cased word with its start mark; a very long one in parts of `LONGEST_WORD` characters."""
    word = WORD_START + word.lower()
    return [word[i : i + LONGEST_WORD] for i in range(0, len(word), LONGEST_WORD)]


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", vocabulary: str | None = None) -> LanguageModel:
    """Fit piece probabilities on the texts of `labelled` that have a language.

    About `SAMPLE_PER_LANGUAGE` different texts of each language are used, each
    once, chosen by a hash of the text; of a language with fewer, all. Shares of the languages
    are counted over all rows.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counted = rows.groupBy("lang").agg(F.count("*").alias("n"), F.countDistinct(F.xxhash64("text")).alias("texts")).collect()
    sizes = {r["lang"]: r["n"] for r in counted}  # one row per language
    texts = {r["lang"]: r["texts"] for r in counted}
    languages = sorted(sizes)
    size = len(load_pieces(path)) + 1
    probs = np.full((size, len(languages)), 1 / size)
    if not languages:
        return LanguageModel([], np.zeros(0), probs, path)
    shares = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, SAMPLE_PER_LANGUAGE / texts[k]))))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)).dropDuplicates()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for name, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts.update((name, part) for word in content.split() for part in _parts(word))
            names, words = zip(*counts, strict=True) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(words, pa.string()), pa.array(list(counts.values()), pa.int64())],
                ["lang", "word", "n"],
            )

    words = sample.mapInArrow(count_words, "lang string, word string, n long").groupBy("word")
    words = store(words.pivot("lang", languages).sum("n").na.fill(0), "words")

    for _ in range(ITERATIONS):
        current = probs

        def expect(batches: Iterator[pa.RecordBatch], probs: np.ndarray = current) -> Iterator[pa.RecordBatch]:
            pieces = PieceTable(load_pieces(path))
            total = np.zeros_like(probs)
            for batch in batches:
                weight = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]], axis=1).astype(float)
                total += expected_counts(build_lattice(batch.column(0).to_pylist(), pieces), probs, weight)
            piece, language = np.nonzero(total)
            columns = [pa.array(piece), pa.array(language), pa.array(total[piece, language])]
            yield pa.RecordBatch.from_arrays(columns, ["piece", "language", "n"])

        found = words.mapInArrow(expect, "piece long, language long, n double").groupBy("piece", "language")
        table = found.agg(F.sum("n").alias("n")).toPandas()  # at most pieces x languages
        counts = np.zeros_like(probs)
        counts[table.piece, table.language] = table.n
        background = (counts.sum(1, keepdims=True) + 0.01) / (counts.sum() + 0.01 * size)
        probs = (counts + BACKGROUND_PIECES * background) / (counts.sum(0) + BACKGROUND_PIECES)
        probs[-1] = UNKNOWN_CHARACTER
    total = sum(sizes.values())
    return LanguageModel(languages, np.log([sizes[k] / total for k in languages]), probs, path)


class _WordScores:
    """Log probability of words in each language, kept by word hash."""

    def __init__(self, model: LanguageModel):
        self.model, self.pieces = model, PieceTable(load_pieces(model.vocabulary))
        self.known = HashTable(CACHED_WORDS)
        self.scores = np.zeros((CACHED_WORDS, len(model.languages)), dtype=np.float32)

    def _score(self, words: list[str]) -> np.ndarray:
        parts = [_parts(w) for w in words]
        flat = [p for ps in parts for p in ps]
        lattice = build_lattice(flat, self.pieces)
        logs = np.log(forward(lattice, self.model.probs)[np.arange(len(flat)), lattice.last])
        logs -= np.log(GROWTH) * lattice.last[:, None]
        return np.add.reduceat(logs, np.cumsum([0, *(len(p) for p in parts[:-1])]), axis=0)

    def of_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Summed log probabilities, texts x languages."""
        words = find_words(data, offsets)
        number = self.known.find(words.hash)
        new = np.flatnonzero(number < 0)
        new = new[np.unique(words.hash[new], return_index=True)[1]]
        if self.known.count + len(new) > len(self.scores):
            self.known.clear()
            new = np.unique(words.hash, return_index=True)[1]
            if len(new) > len(self.scores):
                self.known = HashTable(len(new))
                self.scores = np.zeros((len(new), self.scores.shape[1]), dtype=np.float32)
        if len(new):
            text = data.tobytes()
            for at in range(0, len(new), 4096):
                some = new[at : at + 4096]
                spans = zip(words.start[some].tolist(), words.end[some].tolist(), strict=True)
                row = self.known.count
                self.scores[row : row + len(some)] = self._score([text[a:b].decode("utf-8", "replace") for a, b in spans])
                self.known.add(words.hash[some])
            number = self.known.find(words.hash)
        n = len(offsets) - 1
        return np.stack([np.bincount(words.text, weights=s[number], minlength=n) for s in self.scores.T], axis=1)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred`, the most probable language, and `score`, its probability (0 to 1).

    A null text, or one without any letter, is `und` with score 0, as is every
    text when the model knows no language. Ties go to the first language in
    alphabetical order. All rows and other columns stay; columns that already
    have one of the two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    at = docs.columns.index(text)
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _WordScores(model) if model.languages else None
        for batch in batches:
            names = np.array([*model.languages, UNDETERMINED], dtype=object)
            best, share = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            for first, data, offsets in text_chunks(batch.column(at)) if scores else ():
                logs = scores.of_texts(data, offsets) + model.log_share
                rows = slice(first, first + len(logs))
                best[rows] = logs.argmax(1)
                share[rows] = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            known = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            best[~known], share[~known] = -1, 0
            columns = [*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(share)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "lang_pred", "score"])

    readable_name = "_readable"
    schema = ", ".join([*fields, "lang_pred string", "score double"])
    return docs.withColumn(readable_name, readable).mapInArrow(predict, schema)
