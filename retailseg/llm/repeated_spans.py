"""Removal of byte strings that an earlier document already has.

A sparse suffix array finds the repeats. Suffixes start only at anchors: of all
places in a 50-byte string the one whose next 24 bytes hash lowest, so equal
strings have the same anchor wherever they occur. The suffixes are partitioned
by their leading bytes between sampled splitters, sorted within a partition and
compared with their neighbours. Where all occurrences of an anchor agree in all
strings around it, that settles them; the strings around the other anchors are
compared one by one in the same way. Texts are handled in slices of many
documents. A slice sends each distinct suffix once, so that frequent passages
do not pile up, and gets one byte back for it.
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

from retailseg.llm.common import U64, prefix_hashes, span_hashes, store, text_chunks

LENGTH = 50
ANCHOR_BYTES = 24
PLACES = LENGTH - ANCHOR_BYTES + 1
SLICE_BYTES = 8 << 20
WORK_BYTES = 1 << 20
ENTRIES_PER_BUCKET = 2_000_000
SPLITTER_SLICES, SPLITTERS_PER_SLICE = 256, 256
LAST_KEY = np.iinfo(np.int64).max
# What a slice learns about an entry: other slices have it, one of them in an earlier document, surroundings differ.
ELSEWHERE, EARLIER, MIXED = 1, 2, 4

SLICE_SQL = "slice long, keys binary, offsets binary, text binary, others array<{}>"
COUNTS = ("n_bytes", "n_removed", "n_spans", "kept")
ENTRY = [("lead", "<u8"), ("rest", "<u4"), ("around", "<u4"), ("doc", "<i8")]


def _zip(values: np.ndarray) -> bytes:
    """Compress an array by byte planes, which suits sorted and small numbers."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.Codec("zstd").compress(planes, asbytes=True)


def _unzip(data: bytes, kind: str) -> np.ndarray:
    planes = pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(width, -1).T).view(kind).ravel()


def _slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather documents into slices of about `SLICE_BYTES`."""
    number = TaskContext.get().partitionId() << 32
    waiting, others, size = [], [], 0

    def emit() -> pa.RecordBatch:
        keys, lengths, data = (np.concatenate(x) for x in zip(*waiting, strict=True))
        row = [number, keys.tobytes(), np.concatenate([[0], np.cumsum(lengths)]).tobytes(), _zip(data)]
        listed = pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), pa.concat_arrays(others))
        columns = [*(pa.array([v]) for v in row), listed]
        return pa.RecordBatch.from_arrays(columns, ["slice", "keys", "offsets", "text", "others"])

    for batch in batches:
        keys = batch.column(0).fill_null(LAST_KEY).to_numpy()
        for first, data, offsets in text_chunks(batch.column(1)):
            n = len(offsets) - 1
            waiting.append((keys[first : first + n], np.diff(offsets), data))
            others.append(batch.column(2).slice(first, n))
            size += len(data)
            if size >= SLICE_BYTES:
                yield emit()
                number, waiting, others, size = number + 1, [], [], 0
    if waiting:
        yield emit()


class Runs(NamedTuple):
    """Runs of neighbouring string starts with one anchor: first and last start, document and suffix."""

    first: np.ndarray
    last: np.ndarray
    doc: np.ndarray
    lead: np.ndarray
    rest: np.ndarray
    around: np.ndarray


def _runs(data: np.ndarray, offsets: np.ndarray) -> Runs:
    """Anchors of all strings of `LENGTH` bytes within the documents of a chunk."""
    if len(data) < LENGTH:
        return Runs(*(np.zeros(0, dtype=t) for t in ("i8", "i8", "i8", "u8", "u4", "u4")))
    hashes = prefix_hashes(data)
    place = np.arange(len(data) - ANCHOR_BYTES + 1)
    gram = span_hashes(hashes, place, place + ANCHOR_BYTES)
    bits = U64((1 << max(1, len(data).bit_length())) - 1)
    lowest = (gram & ~bits) | place.astype(np.uint64)
    step = 1
    while 2 * step <= PLACES:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    lowest = np.minimum(lowest[: len(data) - LENGTH + 1], lowest[PLACES - step :])
    anchor = (lowest & bits).astype(np.int64)
    # Strings that reach into the next document do not count.
    fits = np.ones(len(anchor), dtype=bool)
    change = np.zeros(len(anchor) + 1, dtype=bool)
    change[1:-1] = anchor[1:] != anchor[:-1]
    for end in offsets[1:]:
        fits[max(0, end - LENGTH + 1) : end] = False
    change[:-1] |= np.diff(fits, prepend=False)
    first = np.flatnonzero(change[:-1] & fits)
    after = np.flatnonzero(np.append(change[1:-1] | ~fits[1:], True) & fits)
    anchor = anchor[first]
    doc = np.searchsorted(offsets, first, "right") - 1
    lead = data[anchor[:, None] + np.arange(8)].view(">u8").ravel().astype(np.uint64)
    around = span_hashes(hashes, first, after + LENGTH) + (anchor - first).astype(np.uint64)
    return Runs(first, after, doc, lead, (gram[anchor] >> U64(32)).astype(np.uint32), (around >> U64(32)).astype(np.uint32) | np.uint32(1))


class Entries(NamedTuple):
    """Distinct entries of a slice in order, the entry of each row, and whether several documents have it."""

    table: np.ndarray
    of_row: np.ndarray
    several: np.ndarray


def _distinct(lead: np.ndarray, rest: np.ndarray, around: np.ndarray, doc: np.ndarray) -> Entries:
    """One entry per suffix with its first document; `around` is 0 where the surroundings differ."""
    order = np.lexsort((rest, lead))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (lead[order][1:] != lead[order][:-1]) | (rest[order][1:] != rest[order][:-1])
    start = np.flatnonzero(new)
    of_row = np.empty(len(order), dtype=np.int64)
    of_row[order] = np.cumsum(new) - 1
    table = np.zeros(len(start), dtype=ENTRY)
    if len(start):
        table["lead"], table["rest"] = lead[order][start], rest[order][start]
        table["doc"] = np.minimum.reduceat(doc[order], start)
        low, high = (f.reduceat(around[order], start) for f in (np.minimum, np.maximum))
        table["around"] = np.where(low == high, low, 0)
        return Entries(table, of_row, np.maximum.reduceat(doc[order], start) != table["doc"])
    return Entries(table, of_row, np.zeros(0, dtype=bool))


class Slice:
    """The documents of one slice and the anchors of their strings."""

    others: pa.Array

    def __init__(self, row: dict):
        self.number = row["slice"]
        self.keys = np.frombuffer(row["keys"], dtype=np.int64)
        self.offsets = np.frombuffer(row["offsets"], dtype=np.int64)
        self.data = _unzip(row["text"], "u1")

    def chunks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        at = 0
        while at < len(self.keys):
            end = max(at + 1, int(np.searchsorted(self.offsets, self.offsets[at] + WORK_BYTES, "right")) - 1)
            yield at, self.data[self.offsets[at] : self.offsets[end]], self.offsets[at : end + 1] - self.offsets[at]
            at = end

    def suffixes(self) -> tuple[Runs, Entries]:
        parts = []
        for at, data, offsets in self.chunks():
            r = _runs(data, offsets)
            parts.append(r._replace(first=r.first + self.offsets[at], last=r.last + self.offsets[at], doc=r.doc + at))
        runs = Runs(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        return runs, _distinct(runs.lead, runs.rest, runs.around, self.keys[runs.doc])

    def open_strings(self, runs: Runs, entries: Entries, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray, Entries]:
        """Starts, documents and entries of the strings whose anchors differ in their surroundings."""
        open_entry = (entries.several | (answers & ELSEWHERE > 0)) & (answers & MIXED > 0)
        some = np.flatnonzero(open_entry[entries.of_row])
        n = runs.last[some] - runs.first[some] + 1
        start = np.repeat(runs.first[some], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        doc = np.repeat(runs.doc[some], n)
        hashes = np.zeros(len(start), dtype=np.uint64)
        for at, data, offsets in self.chunks():
            base = self.offsets[at]
            part = slice(*np.searchsorted(start, [base, base + len(data)]))
            if part.stop > part.start:
                hashes[part] = span_hashes(prefix_hashes(data), start[part] - base, start[part] - base + LENGTH)
        ones = np.ones(len(start), dtype=np.uint32)
        return start, doc, _distinct(hashes, ones, ones, self.keys[doc])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Slice, list]]:
    for batch in batches:
        names = [n for n in batch.schema.names if n != "others"]
        for i in range(batch.num_rows):
            one = batch.slice(i, 1)
            row = one.select(names).to_pylist()[0]
            found = Slice(row)
            if "others" in batch.schema.names:
                found.others = one.column("others").flatten()
            yield found, [_answers(row.get(c)) for c in ("suffix_answers", "string_answers")]


def _answers(parts: list | None) -> np.ndarray:
    return np.concatenate([_unzip(p["answers"], "u1") for p in parts] or [np.zeros(0, "u1")]) if parts else np.zeros(0, "u1")


def _requests(number: int, entries: Entries, splitters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The entries of a slice, cut at the splitters."""
    bounds = [0, *np.searchsorted(entries.table["lead"], splitters).tolist(), len(entries.table)]
    cuts = [(b, entries.table[x:y]) for b, (x, y) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if y > x]
    columns = [pa.array([b for b, _ in cuts], pa.int32()), pa.array([number] * len(cuts), pa.int64())]
    columns.append(pa.array([_zip(t) for _, t in cuts], pa.binary()))
    yield pa.RecordBatch.from_arrays(columns, ["bucket", "slice", "entries"])


def _compare(table: pa.Table) -> pa.Table:
    """Sort the suffixes of one bucket from all slices and tell each slice what its neighbours hold."""
    tables = [_unzip(e, ENTRY) for e in table.column("entries").to_pylist()]
    sizes = [len(t) for t in tables]
    every = np.concatenate(tables)
    all_of = _distinct(every["lead"], every["rest"], every["around"], every["doc"])
    found = all_of.table[all_of.of_row]
    answers = np.where(np.bincount(all_of.of_row)[all_of.of_row] > 1, ELSEWHERE, 0)
    answers |= np.where(found["doc"] < every["doc"], EARLIER, 0) | np.where(found["around"] == 0, MIXED, 0)
    parts = [pa.array([_zip(a) for a in np.split(answers.astype(np.uint8), np.cumsum(sizes)[:-1])], pa.binary())]
    return pa.Table.from_arrays([table.column("slice"), table.column("bucket"), *parts], ["slice", "bucket", "answers"])


def _ask(requests: DataFrame, column: str) -> DataFrame:
    """One row per slice with the answers to its entries in order."""
    answers = requests.groupBy("bucket").applyInArrow(_compare, "slice long, bucket int, answers binary")
    in_order = F.sort_array(F.collect_list(F.struct("bucket", "answers")))
    return store(answers.groupBy("slice").agg(in_order.alias(column)), "answers")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller key.

    Texts are UTF-8 bytes; null counts as empty. Strings are judged on the
    input, not on what is left, and never cross documents. Returns one row per
    input row: the whole-number key, `n_bytes`, `n_removed`, `n_spans` (maximal
    removed runs), `kept`, the remaining bytes, and the other columns but for
    the text. Other columns named like the added ones are replaced. Rows that
    repeat a key do not affect each other. A null key counts as larger than all
    others. An empty table gives an empty result.
    """
    others = [c for c in docs.columns if c not in (key, text, *COUNTS)]
    # The flag keeps the struct from being empty.
    carried = F.struct(*others, F.col(text).isNull().alias("_no_text"))
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), carried.alias("others"))
    others_sql = rows.schema["others"].dataType.simpleString()
    slices = store(rows.mapInArrow(_slice_texts, SLICE_SQL.format(others_sql)), "slices")
    size = slices.agg(F.count("*").alias("n"), F.sum(F.expr("length(text)")).alias("bytes")).first()
    buckets = max(1, math.ceil(3 * (size["bytes"] or 0) / 14 / ENTRIES_PER_BUCKET))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in _slices(batches):
            at, data, offsets = next(part.chunks())
            lead = np.sort(_runs(data, offsets).lead)
            picked = lead[np.linspace(0, len(lead) - 1, min(len(lead), SPLITTERS_PER_SLICE)).astype(int)]
            yield pa.RecordBatch.from_arrays([pa.array(picked.view(np.int64))], ["lead"])

    share = min(1.0, SPLITTER_SLICES / max(1, size["n"]))
    chosen = slices.where(F.pmod(F.xxhash64("slice"), F.lit(1 << 20)) < share * (1 << 20))
    leads = np.sort(np.array([r[0] for r in chosen.drop("others").mapInArrow(sample, "lead long").collect()], dtype=np.int64).view(np.uint64))
    by_lead = leads[np.linspace(0, len(leads) - 1, buckets + 1).astype(int)[1:-1]] if len(leads) else leads
    by_hash = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)

    def ask_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in _slices(batches):
            yield from _requests(part.number, part.suffixes()[1], by_lead)

    def ask_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (answers, _) in _slices(batches):
            yield from _requests(part.number, part.open_strings(*part.suffixes(), answers)[2], by_hash)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (answers, string_answers) in _slices(batches):
            runs, entries = part.suffixes()
            start, doc, strings = part.open_strings(runs, entries, answers)
            earlier = ((answers & EARLIER > 0)[entries.of_row]) | (part.keys[runs.doc] > entries.table["doc"][entries.of_row])
            settled = earlier & ~(answers & MIXED > 0)[entries.of_row]
            again = ((string_answers & EARLIER > 0)[strings.of_row]) | (part.keys[doc] > strings.table["doc"][strings.of_row])
            depth = np.zeros(len(part.data) + 1, dtype=np.int32)
            np.add.at(depth, np.concatenate([runs.first[settled], start[again]]), 1)
            np.add.at(depth, np.concatenate([runs.last[settled], start[again]]) + LENGTH, -1)
            gone = np.cumsum(depth, out=depth)[:-1] > 0
            yield from _results(part, gone)

    requests = "bucket int, slice long, entries binary"
    suffix_answers = _ask(slices.drop("others").mapInArrow(ask_suffixes, requests), "suffix_answers")
    known = slices.join(suffix_answers, "slice", "left")
    string_answers = _ask(known.drop("others").mapInArrow(ask_strings, requests), "string_answers")
    result = known.join(string_answers, "slice", "left").mapInArrow(
        cut, f"key long, n_bytes long, n_removed long, n_spans long, kept binary, others {others_sql}"
    )
    return result.select(F.col("key").alias(key), *COUNTS, *(F.col(f"others.`{c}`") for c in others))


def _results(part: Slice, gone: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts and remaining bytes of each document of a slice."""
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    first = part.offsets[:-1][np.diff(part.offsets) > 0]
    begins[first] = gone[first]
    n_bytes = np.diff(part.offsets)
    removed, spans = (np.diff(np.searchsorted(np.flatnonzero(x), part.offsets)) for x in (gone, begins))
    ends = np.concatenate([[0], np.cumsum(n_bytes - removed)]).astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(n_bytes), [None, pa.py_buffer(ends), pa.py_buffer(part.data[~gone])])
    keys = pa.array(part.keys, mask=part.keys == LAST_KEY)
    columns = [keys, pa.array(n_bytes), pa.array(removed), pa.array(spans), kept, part.others]
    yield pa.RecordBatch.from_arrays(columns, ["key", *COUNTS, "others"])
