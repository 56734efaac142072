"""Hidden Markov language model for text.

Latent states emit word classes, and a class emits its words in proportion to
their smoothed corpus counts. Baum-Welch counts are summed over all partitions
in every step of the fit. A scaled forward recursion over the whole text gives
its exact likelihood. Word counts are exact and unbounded: each slice of texts
sends its distinct words to the partition that counts them and gets back the
corpus counts of just these words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailseg.llm.common import LOWER_ASCII, U64, find_words, mix, store, text_chunks

STATES = 8
CLASSES = 4096
SEGMENT_TOKENS = 64
STEPS = 5
SMOOTHING = 0.1
SLICE_BYTES = 8 << 20
WORDS_PER_BUCKET = 2_000_000
END_HASH = U64(0x5851F42D4C957F2D)


class Hmm(NamedTuple):
    """Start, transition (states x states) and class emission (classes x states) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts into slices: keys, token counts, tokens as places in the slice's sorted word hashes."""
    number = TaskContext.get().partitionId() << 32
    keys: list[pa.Array] = []
    parts: list[tuple] = []
    size = 0

    def emit() -> pa.RecordBatch:
        lengths, training, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
        words, tokens = np.unique(hashes, return_inverse=True)
        counts = np.bincount(tokens[np.repeat(training, lengths)], minlength=len(words))
        all_keys = pa.concat_arrays(keys)
        listed = pa.ListArray.from_arrays(pa.array([0, len(all_keys)], pa.int32()), all_keys)
        data = [lengths, training, tokens.astype(np.uint32), words, counts]
        columns = [pa.array([number]), listed, *(pa.array([d.tobytes()], pa.binary()) for d in data), pa.array([len(words)])]
        return pa.RecordBatch.from_arrays(columns, ["slice", "keys", "lengths", "training", "tokens", "words", "counts", "n_words"])

    for batch in batches:
        training = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
        for first, data, offsets in text_chunks(batch.column(1)):
            words = find_words(LOWER_ASCII[data], offsets)
            n = len(offsets) - 1
            lengths = np.bincount(words.text, minlength=n) + 1
            hashes = np.full(lengths.sum(), END_HASH)
            hashes[np.arange(len(words.hash)) + words.text] = words.hash
            keys.append(batch.column(0).slice(first, n))
            parts.append((lengths, training[first : first + n], hashes))
            size += len(data)
            if size >= SLICE_BYTES:
                yield emit()
                number, keys, parts, size = number + 1, [], [], 0
    if parts:
        yield emit()


def _array(row: dict, name: str, kind: str = "i8") -> np.ndarray:
    return np.frombuffer(row[name], dtype=kind)


def _classes(words: np.ndarray) -> np.ndarray:
    return (mix(words) % U64(CLASSES)).astype(np.int64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.RecordBatch]]:
    for batch in batches:
        names = [n for n in batch.schema.names if n != "keys"]
        for i in range(batch.num_rows):
            one = batch.slice(i, 1)
            yield one.select(names).to_pylist()[0], one


def _count_words(buckets: int):
    """Functions that send a slice's words to their buckets and sum the counts of a bucket."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _ in _rows(batches):
            words, counts = _array(row, "words", "u8"), _array(row, "counts")
            splitters = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)
            bounds = [0, *np.searchsorted(words, splitters).tolist(), len(words)]
            cuts = list(zip(bounds[:-1], bounds[1:], strict=True))
            columns = [pa.array(range(buckets), pa.int32()), pa.array([row["slice"]] * buckets)]
            columns += [pa.array([v[a:b].tobytes() for a, b in cuts], pa.binary()) for v in (words, counts)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "slice", "words", "counts"])

    def add(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(w, dtype="u8") for w in table.column("words").to_pylist()]
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), dtype="i8")
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        # Exact for counts below 2**53.
        total = np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)
        seen, in_class = total > 0, _classes(distinct)
        by_class = [np.bincount(in_class[seen], weights=w, minlength=CLASSES) for w in (total[seen], None)]
        ends = np.cumsum([len(w) for w in words])[:-1]
        answers = pa.array([c.tobytes() for c in np.split(total[place], ends)], pa.binary())
        # The class sums of the bucket travel with its first answer.
        sums = pa.array([np.stack(by_class).astype("f8").tobytes()] + [None] * (table.num_rows - 1), pa.binary())
        return pa.Table.from_arrays(
            [table.column("slice"), table.column("bucket"), answers, sums], ["slice", "bucket", "answers", "sums"]
        )

    return send, add


def _sum_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, CLASSES))
    for batch in batches:
        for data in batch.column(0).to_pylist():
            total += np.frombuffer(data, dtype="f8").reshape(2, CLASSES)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(total[0]), pa.array(total[1])], ["c", "n", "types"])


def _baum_welch(observed: np.ndarray, model: Hmm) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of segments (segments x tokens; -1 after their end)."""
    n, length = observed.shape
    inside = observed >= 0
    emitted = np.where(inside[..., None], model.emit[observed], 1.0)
    alpha = np.empty((length, n, STATES))
    scale = np.empty((length, n, 1))
    now = np.broadcast_to(model.start, (n, STATES))
    for t in range(length):
        now = (now if t == 0 else now @ model.move) * emitted[:, t]
        scale[t] = now.sum(1, keepdims=True)
        now = now / scale[t]
        alpha[t] = now
    moves, emissions = np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))
    beta = np.ones((n, STATES))
    for t in range(length - 1, -1, -1):
        use = inside[:, t]
        seen = (alpha[t] * beta)[use]
        for state in range(STATES):
            emissions[:, state] += np.bincount(observed[use, t], weights=seen[:, state], minlength=CLASSES)
        if t == 0:
            return (alpha[0] * beta).sum(0), moves, emissions
        after = emitted[:, t] * beta / scale[t]
        moves += (alpha[t - 1][use].T @ after[use]) * model.move
        beta = np.where(use[:, None], after @ model.move.T, 1.0)
    raise AssertionError("segments have at least one token")


def _segments(row: dict) -> np.ndarray:
    """Word classes of the training texts, cut into segments."""
    lengths, training = _array(row, "lengths"), _array(row, "training", "?")
    first = np.cumsum(lengths) - lengths
    n = -(-lengths[training] // SEGMENT_TOKENS)
    start = np.repeat(first[training], n) + SEGMENT_TOKENS * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
    end = np.repeat((first + lengths)[training], n)
    place = start[:, None] + np.arange(SEGMENT_TOKENS)
    tokens = _array(row, "tokens", "u4")
    classes = _classes(_array(row, "words", "u8"))[tokens[np.minimum(place, len(tokens) - 1)]]
    return np.where(place < end[:, None], classes, -1)


def fit(slices: DataFrame, class_share: np.ndarray) -> Hmm:
    """Fit the model in `STEPS` Baum-Welch steps, each of which counts all training texts."""
    random = np.random.default_rng(7)
    emit = class_share[:, None] * random.uniform(0.5, 1.5, (CLASSES, STATES))
    move = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(move, 0.9)
    model = Hmm(np.full(STATES, 1 / STATES), move, emit / emit.sum(0))
    for _ in range(STEPS):

        def expect(batches: Iterator[pa.RecordBatch], model: Hmm = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1 + STATES + CLASSES, STATES))
            for row, _ in _rows(batches):
                segments = _segments(row)
                for at in range(0, len(segments), 2048):
                    starts, moves, emissions = _baum_welch(segments[at : at + 2048], model)
                    total += np.concatenate([starts[None], moves, emissions])
            places = np.arange(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(places), *(pa.array(c) for c in total.T.copy())], ["row", *names])

        names = [f"s{i}" for i in range(STATES)]
        counted = slices.select("lengths", "training", "tokens", "words").mapInArrow(
            expect, "row long, " + ", ".join(f"{n} double" for n in names)
        )
        rows = counted.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toPandas().sort_values("row")
        total = rows[names].to_numpy()  # one row per state and class, however large the corpus
        starts, moves, emissions = total[0] + 1, total[1 : 1 + STATES] + 1, total[1 + STATES :] + class_share[:, None]
        model = Hmm(starts / starts.sum(), moves / moves.sum(1, keepdims=True), emissions / emissions.sum(0))
    return model


def _log_likelihoods(classes: np.ndarray, lengths: np.ndarray, model: Hmm) -> np.ndarray:
    """Natural log likelihood of each text by the scaled forward recursion; class -1 is emitted by every state alike."""
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    longer = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
    emit = np.concatenate([model.emit, np.ones((1, STATES))])
    result = np.zeros(len(lengths))
    now = np.broadcast_to(model.start, (len(lengths), STATES))
    for t, n in enumerate(longer.tolist()):
        now = (now[:n] if t == 0 else now[:n] @ model.move) * emit[classes[first[:n] + t]]
        scale = now.sum(1)
        result[:n] += np.log(scale)
        now = now / scale[:, None]
    back = np.empty(len(lengths))
    back[order] = result
    return back


def score_texts(docs: DataFrame, training: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all texts by a model learned from the rows where the SQL condition `training` holds.

    Tokens are the words, with A-Z lower-cased, and one end per text. Returns
    the key column, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` (all training tokens), `base_score` (smoothed word
    frequencies alone) and `score` (the hidden Markov model), both log10
    probabilities of the whole text. A null or empty text is its end alone.
    Repeated rows are scored alike. Without training texts nothing is known and
    all scores are 0. Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(F.expr(training), F.lit(False)).alias("training"))
    kind = rows.schema["key"].dataType.simpleString()
    fields = "slice long, keys array<{}>, lengths binary, training binary, tokens binary, words binary, counts binary, n_words long"
    slices = store(rows.mapInArrow(_tokenise, fields.format(kind)), "tokens")

    buckets = max(1, math.ceil((slices.agg(F.sum("n_words")).first()[0] or 0) / WORDS_PER_BUCKET))
    send, add = _count_words(buckets)
    sent = slices.select("slice", "words", "counts").mapInArrow(send, "bucket int, slice long, words binary, counts binary")
    answers = store(sent.groupBy("bucket").applyInArrow(add, "slice long, bucket int, answers binary, sums binary"), "counts")
    sums = answers.where("sums is not null").select("sums").mapInArrow(_sum_classes, "c long, n double, types double")
    by_class = sums.groupBy("c").agg(F.sum("n").alias("n"), F.sum("types").alias("types")).orderBy("c").toPandas()
    counts, types = (by_class[c].to_numpy() if len(by_class) else np.zeros(CLASSES) for c in ("n", "types"))
    tokens, whole = counts.sum(), counts.sum() + SMOOTHING * (types.sum() + 1)
    class_share = (counts + SMOOTHING * types) / whole
    model = fit(slices, (counts + SMOOTHING) / (tokens + SMOOTHING * CLASSES))
    known_share = 1 - SMOOTHING / whole

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, one in _rows(batches):
            lengths, place = _array(row, "lengths"), _array(row, "tokens", "u4")
            count = np.concatenate([np.frombuffer(p["answers"], dtype="i8") for p in row["parts"]])
            in_class = np.where(count > 0, _classes(_array(row, "words", "u8")), -1)
            alone = np.log((count + SMOOTHING) / whole)
            within = alone - np.where(count > 0, np.log(np.maximum(class_share[in_class], 1e-300) / known_share), 0)
            first = np.cumsum(lengths) - lengths
            base, rest, known = (np.add.reduceat(v[place], first) for v in (alone, within, (count > 0).astype(np.int64)))
            total = (_log_likelihoods(in_class[place], lengths, model) + rest) / math.log(10)
            n = len(lengths)
            columns = [lengths, known, np.full(n, int(tokens)), base / math.log(10), total]
            yield pa.RecordBatch.from_arrays(
                [one.column("keys").flatten(), *map(pa.array, columns)],
                ["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    parts = answers.groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("bucket", "answers"))).alias("parts"))
    scored = slices.drop("training", "counts").join(parts, "slice").mapInArrow(
        score, f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("key", key)
