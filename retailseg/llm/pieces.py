"""Lattices of vocabulary pieces over words, and sums over all their segmentations."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from retailseg.llm.common import HashTable, code_hashes, span_hashes

WORD_START = "▁"
LONGEST_WORD = 48


def load_pieces(path: str) -> dict[str, int]:
    """The text pieces of a SentencePiece vocabulary file, numbered from 0."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(len(model))
    texts = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {t: n for n, t in enumerate(texts)}


class PieceTable:
    """Finds the number of the piece that a span of characters is."""

    def __init__(self, pieces: dict[str, int]):
        self.longest = max(map(len, pieces), default=1)
        self.table = HashTable(len(pieces) + 1)
        size = np.array([len(p) for p in pieces], dtype=np.int64)
        end = np.cumsum(size)
        self.table.add(span_hashes(code_hashes("".join(pieces)), end - size, end))


# Sums over segmentations are kept times this factor for each character. Otherwise those of long words
# of characters that are in no piece would be too small for a float and count as 0.
GROWTH = 1000.0


class Lattice(NamedTuple):
    """Edges of many words' lattices, ordered by end position and word."""

    words: int
    width: int
    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    last: np.ndarray


def build_lattice(words: list[str], pieces: PieceTable) -> Lattice:
    """Every piece at every place of every word; a character without a piece gets the number -1."""
    last = np.array([len(w) for w in words], dtype=np.int64)
    hashes = code_hashes("".join(words))
    word = np.repeat(np.arange(len(words)), last)
    place = np.arange(len(word))
    start = place - (np.cumsum(last) - last)[word]
    room = last[word] - start
    edges = []
    for size in range(1, pieces.longest + 1):
        at = place[room >= size]
        if not len(at):
            break
        piece = pieces.table.find(span_hashes(hashes, at, at + size))
        if size > 1:
            at, piece = at[piece >= 0], piece[piece >= 0]
        edges.append((word[at], start[at], start[at] + size, piece.astype(np.int64)))
    columns = [np.concatenate(x) for x in zip(*edges, strict=True)] if edges else [place] * 4
    order = np.lexsort((columns[0], columns[2]))
    return Lattice(len(words), int(last.max(initial=0)), *(c[order] for c in columns), last)


def forward(lattice: Lattice, probs: np.ndarray) -> np.ndarray:
    """Probability of all segmentations up to each position, times `GROWTH` ** position, for each column of `probs`.

    `probs` has a row for each piece and a last row for characters without one.
    """
    grown = GROWTH ** np.arange(lattice.width + 1)
    alpha = np.zeros((lattice.words, lattice.width + 1, probs.shape[1]))
    alpha[:, 0] = 1
    bounds = np.searchsorted(lattice.end, np.arange(1, lattice.width + 2))
    for t in range(1, lattice.width + 1):
        at = slice(bounds[t - 1], bounds[t])
        word = lattice.word[at]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        into = alpha[word, lattice.start[at]] * probs[lattice.piece[at]] * grown[t - lattice.start[at], None]
        alpha[word[first], t] = np.add.reduceat(into, first, axis=0)
    return alpha


def backward(lattice: Lattice, probs: np.ndarray, at_end: np.ndarray) -> np.ndarray:
    """Probability of all segmentations from each position on, times `GROWTH` ** length and the word's value `at_end`."""
    grown = GROWTH ** np.arange(lattice.width + 1)
    beta = np.zeros((lattice.words, lattice.width + 1, probs.shape[1]))
    beta[np.arange(lattice.words), lattice.last] = at_end
    order = np.lexsort((lattice.word, -lattice.start))
    word, start, end, piece = (x[order] for x in (lattice.word, lattice.start, lattice.end, lattice.piece))
    bounds = np.searchsorted(-start, np.arange(-lattice.width + 1, 2))
    for t in range(lattice.width):
        at = slice(bounds[t], bounds[t + 1])
        first = np.flatnonzero(np.diff(word[at], prepend=-1))
        if len(first):
            out = beta[word[at], end[at]] * probs[piece[at]] * grown[(end - start)[at], None]
            beta[word[at][first], lattice.width - 1 - t] += np.add.reduceat(out, first, axis=0)
    return beta


def expected_counts(lattice: Lattice, probs: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """How often each piece occurs, averaged over all segmentations; `weight` counts each word per column."""
    alpha = forward(lattice, probs)
    beta = backward(lattice, probs, weight / alpha[np.arange(lattice.words), lattice.last])
    grown = GROWTH ** (lattice.end - lattice.start).astype(float)
    use = alpha[lattice.word, lattice.start] * probs[lattice.piece] * beta[lattice.word, lattice.end] * grown[:, None]
    return np.stack([np.bincount(lattice.piece % len(probs), weights=u, minlength=len(probs)) for u in use.T], axis=1)
