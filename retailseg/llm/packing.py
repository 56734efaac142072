"""Packing of tokenised texts into training sequences of a fixed length.

Each partition packs its texts online in bounded space. A few sequences are
open at a time. A text's last piece goes where it leaves the least room; when
it fits nowhere, the fullest open sequence is topped up with the head of the
piece and closed. What is still open at a partition's end is merged with the
leftovers of a few neighbouring partitions. No step gathers more than that.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailseg.llm.common import Growing, HashTable, Words, find_words, gather_runs, store, text_chunks

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 16
PARTITIONS_PER_MERGE = 8
END_OF_TEXT = 1
CACHED_WORDS = 2_000_000

PIECE_FIELDS = [
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()),
    ("offset", pa.int64()),
    ("ids", pa.binary()),
]
PIECE_SQL = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordTokenizer:
    """Token ids of texts, looked up word by word.

    The vocabulary's pre-tokeniser never joins characters across white space,
    so the ids of a text are the ids of its words in order. Words repeat, hence
    the table; it is emptied when it holds `CACHED_WORDS`.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known = HashTable(CACHED_WORDS)
        self._clear()

    def _clear(self) -> None:
        self.known.clear()
        self._columns = [Growing("i8"), Growing("i4"), Growing("<u4")]
        self.start, self.size, self.ids = (c.extend(np.zeros(0)) for c in self._columns)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Little-endian 32-bit ids of each text of a chunk."""
        words = find_words(data, offsets)
        number = self.known.find(words.hash)
        if (number < 0).any():
            new = np.flatnonzero(number < 0)
            new = new[np.unique(words.hash[new], return_index=True)[1]]
            if self.known.count + len(new) > CACHED_WORDS:
                self._clear()
                new = np.unique(words.hash, return_index=True)[1]
            self._add(data, words, new)
            number = self.known.find(words.hash)
        size = self.size[number]
        ids = gather_runs(self.ids, self.start[number], size)
        ends = 4 * np.concatenate([[0], np.cumsum(size)])[np.searchsorted(words.start, offsets)]
        coded = ids.tobytes()
        return [coded[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def _add(self, data: np.ndarray, words: Words, new: np.ndarray) -> None:
        text = data.tobytes()
        spans = zip(words.start[new].tolist(), words.end[new].tolist(), strict=True)
        coded = self.tokenizer.encode_batch_fast([text[a:b].decode("utf-8", "replace") for a, b in spans], add_special_tokens=False)
        ids = [e.ids for e in coded]
        size = np.array([len(i) for i in ids], dtype=np.int64)
        start = len(self.ids) + np.cumsum(size) - size
        flat = np.fromiter(chain.from_iterable(ids), dtype="<u4", count=int(size.sum()))
        self.start, self.size, self.ids = (c.extend(v) for c, v in zip(self._columns, (start, size, flat), strict=True))
        if self.known.count + len(new) > self.known.most:
            self.known = HashTable(self.known.count + len(new))
        self.known.add(words.hash[new])


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that its table of words is kept."""
    return WordTokenizer(path)


class SequencePacker:
    """Open sequences of one partition; closed ones are collected in `closed`."""

    def __init__(self, capacity: int, most_open: int, first_id: int):
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.open: list[tuple[int, list]] = []  # (free tokens, pieces)
        self.closed: list[tuple] = []

    def _close(self, pieces: list) -> None:
        offset = 0
        for key, start, tokens, ids in pieces:
            n = len(ids) // 4
            self.closed.append((key, start, n, tokens, self.next_id, offset, ids))
            offset += n
        self.next_id += 1

    def add(self, key, ids: bytes, start: int, tokens: int) -> None:
        """Place the ids of a text, or of a piece of it that begins at `start`."""
        size = 4 * self.capacity
        at = 0
        while len(ids) - at >= size:
            self._close([(key, start + at // 4, tokens, ids[at : at + size])])
            at += size
        if at == len(ids):
            return
        rest, start = ids[at:], start + at // 4
        need = len(rest) // 4
        fits = [(free, i) for i, (free, _) in enumerate(self.open) if free >= need]
        if fits:
            free, i = min(fits)
            pieces = self.open[i][1]
            pieces.append((key, start, tokens, rest))
            if free == need:
                self.open.pop(i)
                self._close(pieces)
            else:
                self.open[i] = (free - need, pieces)
            return
        if len(self.open) == self.most_open:
            free, i = min((free, i) for i, (free, _) in enumerate(self.open))
            pieces = self.open.pop(i)[1]
            self._close([*pieces, (key, start, tokens, rest[: 4 * free])])
            rest, start = rest[4 * free :], start + free
        self.open.append((self.capacity - len(rest) // 4, [(key, start, tokens, rest)]))

    def close_rest(self) -> None:
        """Join what is still open and cut it into full sequences and then powers of two."""
        pieces = [p for _, open_pieces in self.open for p in open_pieces]
        self.open = []
        left = sum(len(p[3]) // 4 for p in pieces)
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                key, start, tokens, ids = pieces.pop(0)
                sequence.append((key, start, tokens, ids[: 4 * room]))
                if len(ids) > 4 * room:
                    pieces.insert(0, (key, start + room, tokens, ids[4 * room :]))
                room -= len(sequence[-1][3]) // 4
            self._close(sequence)


def _batch(rows: list[tuple], key_type: pa.DataType, extra: dict[str, pa.Array]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 7
    arrays = [pa.array(columns[0], key_type)]
    arrays += [pa.array(c, t) for c, (_, t) in zip(columns[1:3] + columns[3:], PIECE_FIELDS, strict=True)]
    return pa.RecordBatch.from_arrays([*arrays, *extra.values()], ["key", *(n for n, _ in PIECE_FIELDS), *extra])


def pack_texts(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise texts and pack them, each closed by an end token, into sequences.

    Returns one row per piece: the key column, `start` (the text's ids before
    the piece), `length`, `doc_tokens` (all ids of the text), `sequence_id`,
    `offset` in the sequence and `ids` (little-endian 32-bit). Sequences hold
    `capacity` ids; the last few of a merge hold a power of two, so none needs
    padding. A null or empty text is its end token alone. Repeated rows are
    packed as often as they occur. An empty table gives an empty result. Other
    columns are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        part = TaskContext.get().partitionId()
        packer = SequencePacker(capacity, OPEN_SEQUENCES, part << 36)
        key_type = None

        def out(pieces: list[tuple], is_open: bool) -> pa.RecordBatch:
            group = pa.array([part // PARTITIONS_PER_MERGE if is_open else None] * len(pieces), pa.int64())
            return _batch(pieces, key_type, {"merge": group})

        for batch in batches:
            key_type = batch.schema.field(0).type
            keys = batch.column(0).to_pylist()
            for first, data, offsets in text_chunks(batch.column(1)):
                for row, ids in enumerate(tokenizer.encode(data, offsets), first):
                    packer.add(keys[row], ids + end, 0, len(ids) // 4 + 1)
                yield out(packer.closed, False)
                packer.closed = []
        if key_type is not None:
            yield out(packer.closed, False)
            left = [(k, s, len(i) // 4, t, 0, 0, i) for _, pieces in packer.open for k, s, t, i in pieces]
            yield out(left, True)

    def merge(table: pa.Table) -> pa.Table:
        group = table.column("merge")[0].as_py()
        packer = SequencePacker(capacity, OPEN_SEQUENCES, (1 << 62) + (group << 36))
        table = table.sort_by([("key", "ascending"), ("start", "ascending")])
        columns = [table.column(c).to_pylist() for c in ("key", "ids", "start", "doc_tokens")]
        for piece in zip(*columns, strict=True):
            packer.add(*piece)
        packer.close_rest()
        return pa.Table.from_batches([_batch(packer.closed, table.schema.field("key").type, {})])

    key_sql = rows.schema["key"].dataType.simpleString()
    packed = store(rows.mapInArrow(pack, f"key {key_sql}, {PIECE_SQL}, merge long"), "packed")
    merged = packed.where("merge is not null").groupBy("merge").applyInArrow(merge, f"key {key_sql}, {PIECE_SQL}")
    return packed.where("merge is null").drop("merge").unionByName(merged).withColumnRenamed("key", key)
