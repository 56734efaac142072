"""Collocations: phrases whose words occur together far more often than apart.

Every word starts a window of up to three words of its piece of text. Counts of
all phrases lie in the counts of these windows: a phrase occurs as often as the
windows that begin with it. Each task therefore keeps its windows, sorted, in a
weighted acyclic automaton. Its arcs are words, its states are the beginnings of
windows, all whole windows share one final state, and the weights are counts.

The automata are cut at common bounds into prefix ranges. Automata of one range
are united and their weights summed, which gives the count of every phrase in
the range. Phrases that begin in one range and go on in the next get partial
counts from both, which are then added up. At last the phrases are composed
with the counts of their own parts, a join on the parts' words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailseg.llm.common import (
    LOWER_ASCII,
    U64,
    gather_runs,
    mix,
    prefix_hashes,
    span_hashes,
    store,
    text_chunks,
)

UNKNOWN_LANGUAGE = "und"
# Windows that a task gathers before it sends its automaton on, and that one range holds in about.
AUTOMATON_WINDOWS = 1_000_000
RANGE_WINDOWS = 1_000_000
# Share of the rows read to place the bounds of ranges; it has no influence on counts.
BOUNDS_SHARE = 1 / 32
BOUNDS_PER_RANGE = 16
RANKING_PARTS = 64

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09]] = True
BREAK = np.zeros(256, dtype=bool)
BREAK[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True

AUTOMATON_SQL = (
    "range int, vocabulary binary, name_sizes binary, names binary, "
    "first binary, first_arcs binary, second binary, second_arcs binary, third binary, counts binary"
)
COUNTS_SQL = "size int, a long, b long, c long, name string, count long"


class Windows(NamedTuple):
    """Sorted, distinct windows with their counts, and the words that they are made of.

    `words` has three rows of places in the sorted `vocabulary` of word hashes,
    counted from 1; 0 stands where a piece has ended. `names` holds the words
    themselves, each with its language and a blank before it. Words that start
    no window here may have an empty name.
    """

    words: np.ndarray
    counts: np.ndarray
    vocabulary: np.ndarray
    name_sizes: np.ndarray
    names: np.ndarray

    def part(self, start: int, end: int) -> Windows:
        return self._replace(words=self.words[:, start:end], counts=self.counts[start:end])


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = False
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def sorted_order(words: np.ndarray, largest: int) -> np.ndarray:
    """The order of windows by their three words."""
    bits = int(largest).bit_length()
    if 3 * bits > 63:
        return np.lexsort(words[::-1])
    a, b, c = words.astype(np.int64)
    return np.argsort((a << 2 * bits) | (b << bits) | c, kind="stable")


def unite(parts: list[Windows]) -> Windows:
    """All windows of the parts in order, with their counts summed."""
    vocabulary = np.concatenate([p.vocabulary for p in parts])
    sizes = np.concatenate([p.name_sizes for p in parts])
    starts = np.cumsum(sizes) - sizes
    named_first = np.argsort(sizes == 0, kind="stable")
    vocabulary, at = np.unique(vocabulary[named_first], return_index=True)
    at = named_first[at]
    names = gather_runs(np.concatenate([p.names for p in parts]), starts[at], sizes[at])

    place = [np.append(0, np.searchsorted(vocabulary, p.vocabulary) + 1).astype(np.int32) for p in parts]
    words = np.concatenate([new[p.words] for new, p in zip(place, parts, strict=True)], axis=1)
    order = sorted_order(words, len(vocabulary))
    words = words[:, order]
    at_window = runs(*words)
    counts = np.concatenate([p.counts for p in parts])[order]
    counts = np.add.reduceat(counts, at_window) if len(counts) else counts
    return Windows(words[:, at_window], counts, vocabulary, sizes[at], names)


def find_windows(data: np.ndarray, offsets: np.ndarray, languages: list[bytes]) -> Windows:
    """The windows of a run of texts; for each language an empty word counts all its words."""
    data = LOWER_ASCII[data]
    gap = BLANK[data] | BREAK[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(~gap & (edge[:-1] | np.concatenate([[True], gap[:-1]])))
    end = np.flatnonzero(~gap & (edge[1:] | np.concatenate([gap[1:], [True]]))) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    # Texts and breaks before a word number its piece.
    piece = np.cumsum(BREAK[data])[start] + text if len(start) else start

    tags, tag = np.unique(np.array(languages, dtype=object), return_inverse=True)
    tag_data = np.frombuffer(b"".join(t + b" " for t in tags), dtype=np.uint8)
    tag_sizes = np.array([len(t) + 1 for t in tags])
    tag_starts = np.cumsum(tag_sizes) - tag_sizes
    salt = span_hashes(prefix_hashes(tag_data), tag_starts, tag_starts + tag_sizes)
    # Empty words of each language come first.
    tag = np.concatenate([np.arange(len(tags)), tag[text]])
    hashes = np.concatenate([np.zeros(len(tags), dtype=np.uint64), span_hashes(prefix_hashes(data), start, end)])
    start, size = (np.concatenate([np.zeros(len(tags), dtype=np.int64), x]) for x in (start, end - start))
    vocabulary, at, word = np.unique(mix(hashes ^ salt[tag]), return_index=True, return_inverse=True)

    word = (word + 1).astype(np.int32)
    words = np.zeros((3, len(word)), dtype=np.int32)
    words[0] = word
    for step in (1, 2):
        same = len(tags) + np.flatnonzero(piece[step:] == piece[:-step])
        words[step, same] = word[same + step]
    counts = np.ones(len(word), dtype=np.int64)
    counts[: len(tags)] = np.bincount(tag[len(tags) :], minlength=len(tags))

    spans = np.stack([len(data) + tag_starts[tag[at]], start[at]], 1).ravel()
    sizes = np.stack([tag_sizes[tag[at]], size[at]], 1)
    names = gather_runs(np.concatenate([data, tag_data]), spans, sizes.ravel())
    return unite([Windows(words, counts, vocabulary, sizes.sum(1), names)])


def cut(windows: Windows, bounds: np.ndarray) -> np.ndarray:
    """Where each bound, three word hashes, falls among sorted windows."""
    hashes = np.append(U64(0), windows.vocabulary)
    low, high = np.zeros(bounds.shape[1], dtype=np.int64), np.full(bounds.shape[1], len(windows.counts))
    while (low < high).any():
        on = low < high
        middle = np.minimum((low + high) // 2, len(windows.counts) - 1)
        a, b, c = hashes[windows.words[:, middle]]
        x, y, z = bounds
        less = (a < x) | ((a == x) & ((b < y) | ((b == y) & (c < z))))
        low, high = np.where(on & less, middle + 1, low), np.where(on & ~less, middle, high)
    return low


def to_automaton(number: int, windows: Windows) -> list[int | bytes]:
    """A row of `AUTOMATON_SQL`: the arcs that leave each state, in order, and how many they are."""
    used = np.unique(windows.words)
    used = used[used > 0]
    a, b, c = (np.searchsorted(used, windows.words) + (windows.words > 0)).astype("u2" if len(used) < 1 << 16 else "u4")
    first, second = runs(a), runs(a, b)
    first_arcs = np.diff(np.append(np.searchsorted(second, first), len(second)))
    second_arcs = np.diff(np.append(second, len(c)))
    # Only words that start a window are named.
    starts = np.cumsum(windows.name_sizes) - windows.name_sizes
    named = windows.words[0, first] - 1
    names = gather_runs(windows.names, starts[named], windows.name_sizes[named])
    sizes = np.zeros(len(used), dtype="u4")
    sizes[a[first].astype(np.int64) - 1] = windows.name_sizes[named]
    counts = windows.counts.astype("u1" if windows.counts.max(initial=0) < 256 else "i8")
    arrays = [windows.vocabulary[used - 1], sizes, names, a[first], first_arcs.astype("u4"), b[second], second_arcs.astype("u4"), c, counts]
    return [number, *(x.tobytes() for x in arrays)]


def from_automaton(row: dict) -> Windows:
    """The windows of a row that :func:`to_automaton` made."""
    vocabulary = np.frombuffer(row["vocabulary"], dtype="u8")
    kind = "u2" if len(vocabulary) < 1 << 16 else "u4"
    first, second, third = (np.frombuffer(row[c], dtype=kind) for c in ("first", "second", "third"))
    first_arcs, second_arcs, sizes = (np.frombuffer(row[c], dtype="u4") for c in ("first_arcs", "second_arcs", "name_sizes"))
    counts = np.frombuffer(row["counts"], dtype="u1" if len(row["counts"]) == len(third) else "i8")
    words = np.stack([np.repeat(np.repeat(first, first_arcs), second_arcs), np.repeat(second, second_arcs), third])
    return Windows(words.astype(np.int32), counts.astype(np.int64), vocabulary, sizes.astype(np.int64), np.frombuffer(row["names"], dtype="u1"))


def to_batch(rows: list[list]) -> pa.RecordBatch:
    """Automata as Arrow rows."""
    names = [c.split()[0] for c in AUTOMATON_SQL.split(", ")]
    first, *others = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(first, pa.int32()), *(pa.array(x, pa.binary()) for x in others)], names)


def text_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Windows]:
    """Windows of batches with the columns lang and text, at most `AUTOMATON_WINDOWS` at a time."""
    for batch in batches:
        languages = [v.encode() for v in batch.column(0).to_pylist()]
        for first, data, offsets in text_chunks(batch.column(1)):
            windows = find_windows(data, offsets, languages[first : first + len(offsets) - 1])
            for at in range(0, len(windows.counts), AUTOMATON_WINDOWS):
                yield windows.part(at, at + AUTOMATON_WINDOWS)


def range_bounds(texts: DataFrame) -> np.ndarray:
    """Windows at which all automata are cut, so that ranges are about alike in size.

    Tasks send windows at even distances, from a share of the rows. These are
    sorted by Spark and thinned out once more, so the result has one window for
    each `RANGE_WINDOWS`, some 30 bytes for each 5 MB of text.
    """
    step = max(1, int(RANGE_WINDOWS * BOUNDS_SHARE / BOUNDS_PER_RANGE))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed = 0
        for windows in text_windows(batches):
            some = np.append(U64(0), windows.vocabulary)[windows.words[:, (-passed) % step :: step]]
            passed += len(windows.counts)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in some], ["a", "b", "c"])

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed = 0
        for batch in batches:
            at = np.arange((BOUNDS_PER_RANGE - 1 - passed) % BOUNDS_PER_RANGE, batch.num_rows, BOUNDS_PER_RANGE)
            passed += batch.num_rows
            yield batch.take(pa.array(at))

    picked = texts.sample(BOUNDS_SHARE, seed=1).mapInArrow(pick, "a long, b long, c long")
    bounds = picked.orderBy("a", "b", "c").mapInArrow(thin, "a long, b long, c long").toPandas().drop_duplicates()
    words = bounds.to_numpy(dtype=np.int64).view(np.uint64).reshape(-1, 3).T
    return words[:, np.lexsort(words[::-1])]


def build_automata(texts: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Automata of the windows of all texts, cut into ranges."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send() -> pa.RecordBatch:
            """One row for each range that the gathered windows touch."""
            windows = unite(waiting)
            ends = [0, *cut(windows, bounds).tolist(), len(windows.counts)]
            parts = enumerate(zip(ends, ends[1:], strict=False))
            return to_batch([to_automaton(number, windows.part(x, y)) for number, (x, y) in parts if x < y])

        waiting, size = [], 0
        for windows in text_windows(batches):
            if waiting and size + len(windows.counts) > AUTOMATON_WINDOWS:
                yield send()
                waiting, size = [], 0
            waiting.append(windows)
            size += len(windows.counts)
        if waiting:
            yield send()

    return texts.mapInArrow(build, AUTOMATON_SQL)


def count_phrases(automata: DataFrame, least: int) -> DataFrame:
    """Counts of all phrases with `least` occurrences or more, from the united automata of each range."""

    def count(table: pa.Table) -> pa.Table:
        windows = unite([from_automaton(row) for batch in table.to_batches(64) for row in batch.to_pylist()])
        out = []
        for size in (1, 2, 3):
            words = windows.words[:size]
            at = runs(*words)
            counts = np.add.reduceat(windows.counts, at)
            # The neighbouring ranges may hold more of the first and the last phrase.
            keep = counts >= least
            keep[[0, -1]] = True
            keep &= words[-1][at] != 0
            at, counts = at[keep], counts[keep]
            hashes = [windows.vocabulary[w[at] - 1].view(np.int64) for w in words]
            hashes += [np.zeros(len(at), dtype=np.int64)] * (3 - size)
            names = [None] * len(at)
            if size == 1:
                own = words[0][at] - 1
                ends, sizes = np.cumsum(windows.name_sizes)[own], windows.name_sizes[own]
                names = [windows.names[e - n : e].tobytes().decode() for e, n in zip(ends, sizes, strict=True)]
            out.append([pa.array(np.full(len(at), size, dtype=np.int32)), *map(pa.array, hashes), pa.array(names, pa.string()), pa.array(counts)])
        return pa.concat_tables(pa.Table.from_arrays(c, [x.split()[0] for x in COUNTS_SQL.split(", ")]) for c in out)

    partial = automata.groupBy("range").applyInArrow(count, COUNTS_SQL)
    summed = partial.groupBy("size", "a", "b", "c").agg(F.max("name").alias("name"), F.sum("count").alias("count"))
    return summed.where(F.col("count") >= least)


def add_score(phrases: DataFrame, cuts: list[tuple[str, str]]) -> DataFrame:
    """Add l, r and the score of the weakest cut of phrases with `a` occurrences.

    `cuts` names the columns with the counts of both parts, shortest first part
    first. Scores are floor(1000000 * a * a / (l * r)), exact for counts below 10**15.
    """
    product = lambda x, y: f"(cast({x} as decimal(15, 0)) * cast({y} as decimal(15, 0)))"
    scored = [
        f"struct((1000000 * {product('a', 'a')}) div {product(l, r)} as score, {k} as k, {l} as l, {r} as r)"
        for k, (l, r) in enumerate(cuts)
    ]
    weakest = F.expr(f"array_min(array({', '.join(scored)}))")
    return phrases.withColumn("cut", weakest).select("*", "cut.l", "cut.r", "cut.score").drop("cut")


def collocations(docs: DataFrame, most: int = 2000, least: int = 10, covered: int = 50, lang: str = "lang", text: str = "text") -> DataFrame:
    """The `most` best phrases of two or three words of each language, with their counts.

    A-Z are lower-cased. Phrases don't cross any of ``.,;:!?`` or a line end. A
    phrase with a = `least` or more occurrences is cut in two at each place; l and
    r count the parts, and the lowest floor(1000000 * a * a / (l * r)) is its score
    (ties: the shorter first part). A phrase of which `covered` percent or more of
    the occurrences lie in one longer phrase is left out. Ties in rank go to the
    larger a, then to the phrase that comes first by its bytes.

    A null language counts as "und". Null and empty texts have no words, repeated
    rows count each time, an empty table gives an empty result, other columns are
    ignored. Words are told apart by 64-bit hashes; counts must stay below 10**15.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    texts = texts.where("text != ''")
    automata = build_automata(texts, range_bounds(texts))
    counted = store(count_phrases(automata, least), "phrases")

    known = F.substring_index("name", " ", -1)
    words = counted.where("size = 1").select("a", "name", known.alias("word"), F.col("count").alias("n"))
    totals = words.where("word = ''").select(F.expr("left(name, length(name) - 1)").alias("lang"), "n")
    pairs = (
        counted.where("size = 2")
        .select("a", "b", F.col("count").alias("n_ab"))
        .join(words.select("a", F.col("name").alias("name_a"), F.col("n").alias("n_a")), "a")
        .join(words.select(F.col("a").alias("b"), F.col("word").alias("word_b"), F.col("n").alias("n_b")), "b")
    )
    later = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n_ab").alias("n_bc"), F.col("word_b").alias("word_c"), F.col("n_b").alias("n_c"))
    triples = counted.where("size = 3").select("a", "b", "c", F.col("count").alias("n_abc")).join(pairs, ["a", "b"]).join(later, ["b", "c"])

    longer = triples.select("a", "b", "n_abc").union(triples.select("b", "c", "n_abc")).groupBy("a", "b").agg(F.max("n_abc").alias("most"))
    free = pairs.join(longer, ["a", "b"], "left").where(f"most is null or 100 * most < {covered} * n_ab")
    two = free.select(F.concat_ws(" ", "name_a", "word_b").alias("name"), F.lit(2).alias("size"), F.col("n_ab").alias("a"), "n_a", "n_b")
    three = triples.select(
        F.concat_ws(" ", "name_a", "word_b", "word_c").alias("name"), F.lit(3).alias("size"), F.col("n_abc").alias("a"), "n_a", "n_bc", "n_ab", "n_c"
    )
    columns = ["name", "size", "a", "l", "r", "score"]
    scored = add_score(two, [("n_a", "n_b")]).select(columns).union(add_score(three, [("n_a", "n_bc"), ("n_ab", "n_c")]).select(columns))

    # The words hold no blank, the language may.
    phrase = F.expr("substring_index(name, ' ', -size)")
    scored = scored.withColumn("phrase", phrase).withColumn("lang", F.expr("left(name, length(name) - length(phrase) - 1)"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
