"""Distinct random segmentations of texts into SentencePiece tokens, and decoding.

All segmentations of a text form a lattice. Each has a probability, and adding
Gumbel noise to the log probabilities and taking the k largest draws k distinct
segmentations without replacement. The search never lists them: the largest
noisy value within any set of segmentations can be drawn from the set's total
probability. The best set is opened first: its own best segmentation is walked
to the end, and what branches off along the way becomes new sets.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailseg.llm.common import U64, Growing, HashTable, mix, prefix_hashes, span_hashes, text_chunks
from retailseg.llm.pieces import GROWTH, WORD_START, PieceTable, backward, build_lattice

SAMPLES = 2
# Below 1, rarer segmentations become more likely.
SHARPNESS = 0.3
# Beyond either bound a worker forgets the rarer units it has met; an edge takes 24 bytes.
CACHED_UNITS = 600_000
CACHED_EDGES = 4_000_000
LONGEST_UNIT = 64
NEVER = -np.inf


class Vocabulary:
    """Pieces of a SentencePiece file with token ids; frequent pieces come first and weigh more."""

    def __init__(self, path: str, sharpness: float):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special = [i for i in range(len(model)) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)]
        self.ids = np.array(sorted(set(range(len(model))) - set(special)))
        self.pieces = {model.id_to_piece(i): n for n, i in enumerate(self.ids.tolist())}
        self.first_byte = model.piece_to_id("<0x00>")
        self.table = PieceTable(self.pieces)
        share = 1 / (np.arange(len(self.ids) + 1) + 10.0)
        share[-1] = 1e-9
        self.probs = ((share / share.sum()) ** sharpness)[:, None]


class Paths:
    """The lattices of all units met so far, as one graph of nodes and edges.

    A unit is a word with the blanks before it, or a line feed; no piece reaches
    from one unit into the next. A node's edges follow each other from the most
    probable on; `reach` sums up their probabilities.
    """

    # First node of each unit; first edge of each node; and for each edge what it holds.
    KINDS = {"start": "i4", "first": "i4", "reach": "f8", "log": "f4", "next": "i4", "token": "i8"}

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.known = HashTable(CACHED_UNITS)
        self._columns = {n: Growing(k) for n, k in self.KINDS.items()}
        # `first` has one more value than there are nodes, the end of the last node's edges.
        self._extend(first=np.zeros(1), **{n: np.zeros(0) for n in self.KINDS if n != "first"})

    def forget(self) -> None:
        """Keep only the units that were met first, up to half of either bound: these are the most frequent."""
        units = int(np.searchsorted(self.first[self.start], CACHED_EDGES // 2))
        units = min(units, CACHED_UNITS // 2, len(self.start) - 1)
        used = np.flatnonzero((self.known.numbers >= 0) & (self.known.numbers < units))
        hashes = self.known.hashes[used[np.argsort(self.known.numbers[used])]]
        self.known = HashTable(CACHED_UNITS)
        self.known.add(hashes)
        nodes = int(self.start[units])
        edges = int(self.first[nodes])
        for name, column in self._columns.items():
            setattr(self, name, column.cut({"start": units, "first": nodes + 1}.get(name, edges)))

    def _extend(self, **values: np.ndarray) -> None:
        for name, new in values.items():
            setattr(self, name, self._columns[name].extend(new))

    def add(self, hashes: np.ndarray, units: list[str]) -> None:
        v = self.vocabulary
        lattice = build_lattice([u.replace(" ", WORD_START) for u in units], v.table)
        after = backward(lattice, v.probs, np.ones((len(units), 1)))[..., 0]
        share = v.probs[lattice.piece, 0] * after[lattice.word, lattice.end] / after[lattice.word, lattice.start]
        share *= GROWTH ** (lattice.end - lattice.start).astype(float)
        order = np.lexsort((-share, lattice.start, lattice.word))
        word, start, end, piece, share = (x[order] for x in (lattice.word, lattice.start, lattice.end, lattice.piece, share))
        base = len(self.first) - 1 + np.cumsum(lattice.last) - lattice.last
        node = base[word] + start
        new = np.flatnonzero(np.diff(node, prepend=-1))
        size = np.diff(np.append(new, len(node)))
        total = np.cumsum(share)
        within = total - np.repeat(total[new] - share[new], size)
        within[np.append(new[1:], len(node)) - 1] = 1
        token = v.ids[piece % len(v.ids)]
        for e in np.flatnonzero(piece < 0):
            token[e] = -int.from_bytes(units[word[e]][start[e]].encode(), "little")
        if self.known.count + len(hashes) > self.known.most:
            self.known = HashTable(self.known.count + len(hashes))
        self.known.add(hashes)
        self._extend(
            start=base,
            first=len(self.log) + np.append(new[1:], len(node)),
            reach=within,
            log=np.log(np.minimum(share, 1)),
            next=np.where(end < lattice.last[word], base[word] + end, -1),
            token=token,
        )


@lru_cache(maxsize=1)
def load_paths(path: str, sharpness: float) -> Paths:
    """One graph for all tasks of a Python worker, so that the units met are kept."""
    return Paths(Vocabulary(path, sharpness))


def _units(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every unit."""
    blank, line = data == 0x20, data == 0x0A
    start = line.copy()
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    start[1:] |= (blank[1:] & ~blank[:-1]) | line[:-1]
    places = np.flatnonzero(start)
    sizes = np.diff(np.append(places, len(data)))
    for at, size in zip(places[sizes > LONGEST_UNIT], sizes[sizes > LONGEST_UNIT], strict=True):
        # Very long units are cut, between characters.
        inner = np.flatnonzero((data[at : at + size] & 0xC0) != 0x80)
        start[at + inner[np.searchsorted(inner, np.arange(LONGEST_UNIT, inner[-1] + 1, LONGEST_UNIT))]] = True
    return np.flatnonzero(start)


class Sampler:
    """Draws segmentations for the texts of a chunk; a path keeps the edge taken at byte places."""

    def __init__(self, graph: Paths, samples: int):
        self.graph, self.samples = graph, samples

    def _start_nodes(self, data: np.ndarray, units: np.ndarray) -> np.ndarray:
        ends = np.append(units[1:], len(data))
        hashes = span_hashes(prefix_hashes(data), units, ends)
        number = self.graph.known.find(hashes)
        new = np.flatnonzero(number < 0)
        new = new[np.unique(hashes[new], return_index=True)[1]]
        if self.graph.known.count + len(new) > CACHED_UNITS or len(self.graph.token) > CACHED_EDGES:
            if self.graph.known.count:
                self.graph.forget()
            new = np.flatnonzero(self.graph.known.find(hashes) < 0)
            new = new[np.unique(hashes[new], return_index=True)[1]]
            if self.graph.known.count + len(new) > CACHED_UNITS:
                self.graph.clear()
                new = np.unique(hashes, return_index=True)[1]
        if len(new):
            text = data.tobytes()
            spans = zip(units[new].tolist(), ends[new].tolist(), strict=True)
            self.graph.add(hashes[new], [text[a:b].decode("utf-8", "replace") for a, b in spans])
            number = self.graph.known.find(hashes)
        return self.graph.start[number]

    def _random(self, place: np.ndarray, use: int) -> np.ndarray:
        """Uniform numbers in (0, 1) that depend on the row's seed, the place in its text and the use alone."""
        bits = mix(self.seed[place] + U64(use * 0xC2B2AE3D27D4EB4F % 2**64))
        return ((bits >> U64(12)) + 0.5) / 2.0**52

    def _walk(self, path: np.ndarray, node: np.ndarray, place: np.ndarray, use: int) -> None:
        g = self.graph
        while len(node):
            edge, random = g.first[node], self._random(place, use)
            beyond = np.flatnonzero(random >= g.reach[edge])
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[random[beyond] >= g.reach[edge[beyond]]]
            path[place] = edge
            node, place = g.next[edge], place + 1
            on = node >= 0
            node, place = node[on], place[on]

    def _bounds(self, path: np.ndarray, since: np.ndarray, best: np.ndarray, use: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log probability per text; before each place; and the best noisy value among what branches off there."""
        place = np.flatnonzero(path >= 0)
        text = self.text[place]
        log = self.graph.log[path[place]].astype(np.float64)
        total = np.cumsum(log)
        per_text = np.bincount(text, weights=log, minlength=len(best))
        before_text = np.concatenate([[0], np.cumsum(per_text)[:-1]])
        before = np.zeros(len(path))
        before[place] = total - log - before_text[text]
        bound = np.full(len(path), NEVER)
        free = (place > since[text]) & (log < -1e-9)
        place, text = place[free], text[free]
        mass = before[place] + np.log(-np.expm1(log[free]))
        bound[place] = self._below(mass, best[text], self._random(place, use))
        return per_text, before, bound

    @staticmethod
    def _below(mass, most, random):
        """The largest noisy value of a set with this log probability, given that it is below `most`."""
        return mass - np.log(np.exp(mass - most) - np.log(random))

    def draw(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> Iterator[tuple]:
        """For each sample: the texts that have it, their paths, log probabilities and log inclusion probabilities."""
        g, n = self.graph, len(offsets) - 1
        self.text = np.repeat(np.arange(n), np.diff(offsets))
        inside = (np.arange(len(data)) - offsets[self.text]).astype(np.uint64)
        self.seed = mix(seeds[self.text] + inside * U64(0x9E3779B97F4A7C15))
        units = _units(data, offsets)
        nodes = self._start_nodes(data, units)
        full = np.flatnonzero(np.diff(offsets) > 0)

        path = np.full(len(data), -1, dtype=np.int64)
        self._walk(path, nodes, units, 0)
        best = -np.log(-np.log(((mix(seeds) >> U64(12)) + 0.5) / 2.0**52))
        paths = [path]
        logs, before, bound = (([x]) for x in self._bounds(path, np.full(n, -1), best, 1))
        has = [np.ones(n, dtype=bool)]
        taken: dict[tuple[int, int], list[int]] = {}
        for sample in range(1, self.samples + 1):
            tops = np.full((len(paths), n), NEVER)
            if len(full):
                tops[:, full] = [np.maximum.reduceat(b, offsets[:-1][full]) for b in bound]
            source, best = tops.argmax(0), tops.max(0)
            if sample == self.samples:
                break
            path, since = np.full(len(data), -1, dtype=np.int64), np.full(n, len(data))
            open_nodes, open_places = [], []
            for text in np.flatnonzero(best > NEVER).tolist():
                a, b, r = offsets[text], offsets[text + 1], source[text]
                at = int(a + bound[r][a:b].argmax())
                used = taken.setdefault((r, at), [paths[r][at]])
                node = int(np.searchsorted(g.first, np.int32(used[0]), "right")) - 1
                share = np.exp(g.log[g.first[node] : g.first[node + 1]].astype(np.float64))
                share[np.array(used) - g.first[node]] = 0
                draw = self._random(np.array([at]), 10 * sample + 2 + len(used) * 1000)[0] * share.sum()
                pick = min(int(np.searchsorted(np.cumsum(share), draw, "right")), int(np.flatnonzero(share)[-1]))
                left = share.sum() - share[pick]
                used.append(int(g.first[node]) + pick)
                random = self._random(np.array([at]), 10 * sample + 3 + len(used) * 1000)[0]
                many = np.count_nonzero(share) > 1 and left > 0
                bound[r][at] = self._below(before[r][at] + np.log(left), best[text], random) if many else NEVER
                path[a:at], path[at], since[text] = paths[r][a:at], used[-1], at
                if g.next[used[-1]] >= 0:
                    open_nodes.append(g.next[used[-1]]), open_places.append(at + 1)
            later = units > since[self.text[units]]
            node = np.concatenate([nodes[later], np.array(open_nodes, dtype=np.int64)])
            self._walk(path, node, np.concatenate([units[later], np.array(open_places, dtype=np.int64)]), 10 * sample)
            paths.append(path), has.append(best > NEVER)
            for known, new in zip((logs, before, bound), self._bounds(path, since, best, 10 * sample + 1), strict=True):
                known.append(new)
        for path, log, there in zip(paths, logs, has, strict=True):
            # Below -30 the logarithm of 1 - exp(-exp(x)) is x itself.
            above = np.minimum(log - best, 30)
            inclusion = np.where(above < -30, above, np.log(-np.expm1(-np.exp(np.maximum(above, -30)))))
            yield np.flatnonzero(there), path, log, inclusion

    def tokens(self, path: np.ndarray, texts: np.ndarray, n: int) -> pa.Array:
        """Token ids of a path as one list per text; a character without a piece becomes its bytes."""
        place = np.flatnonzero(path >= 0)
        token, text = self.graph.token[path[place]], self.text[place]
        if (token < 0).any():
            width = np.where(token < 0, 1 + (token <= -(1 << 8)) + (token <= -(1 << 16)) + (token <= -(1 << 24)), 1)
            nth = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            token, text = np.repeat(token, width), np.repeat(text, width)
            token = np.where(token < 0, self.graph.vocabulary.first_byte + ((-token >> (8 * nth)) & 255), token)
        ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n)[texts])])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(token, pa.int32()))


def _path(vocabulary: str | None) -> str:
    return vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sample_encodings(
    docs: DataFrame, key: str = "doc_id", text: str = "text", samples: int = SAMPLES, vocabulary: str | None = None, seed: int = 0
) -> DataFrame:
    """Encode each text in up to `samples` distinct random ways.

    Returns one row per text and sample: the key column, `sample` (from 1),
    `ids`, `log_prob` (the segmentation's natural log probability among all of
    the text) and `log_inclusion` (the natural log probability that it is drawn
    at all, given the best one that was not). A text with fewer segmentations has fewer rows,
    all with log inclusion 0. The draw depends on the seed and the key alone, so
    repeated rows get equal samples. Null and empty texts have one empty
    segmentation. Units longer than `LONGEST_UNIT` bytes are cut first. An
    empty table gives an empty result; other columns are ignored.
    """
    path = _path(vocabulary)
    body = F.when(F.length(text) > 0, F.concat(F.lit(" "), F.col(text))).otherwise("")
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.lit(seed), key).alias("seed"), body.alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(load_paths(path, SHARPNESS), samples)
        for batch in batches:
            seeds = batch.column(1).to_numpy().view(np.uint64)
            for first, data, offsets in text_chunks(batch.column(2)):
                n = len(offsets) - 1
                drawn = sampler.draw(data, offsets, mix(seeds[first : first + n]))
                for sample, (texts, taken, log, inclusion) in enumerate(drawn, 1):
                    ids = sampler.tokens(taken, texts, n)
                    keys = batch.column(0).slice(first, n).take(pa.array(texts))
                    columns = [keys, pa.array([sample] * len(texts), pa.int32()), ids, pa.array(log[texts]), pa.array(inclusion[texts])]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "sample", "ids", "log_prob", "log_inclusion"])

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, sample int, ids array<int>, log_prob double, log_inclusion double"
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)


def decode(encoded: DataFrame, ids: str = "ids", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Replace the token lists in `ids` by their text in `text`; null stays null.

    Bytes that are not valid UTF-8 become replacement characters.
    """
    path = _path(vocabulary)
    others = [c for c in encoded.columns if c not in (ids, text)]
    rows = encoded.select(*others, ids)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema][:-1]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        for batch in batches:
            texts = [None if x is None else model.decode(x) for x in batch.column(len(others)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*others, text])

    return rows.mapInArrow(join, ", ".join([*fields, f"`{text}` string"]))
