"""Plain re-computations of the corpus operators' results, and odd rows to run them on."""

from __future__ import annotations

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old barn roof near the river"
# Made-up texts: null, empty, blank, very long, repeated, with other scripts, and without letters.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "1234 5678 !!! ###",
    "Zeile eins\nZeile eins\n\nZeile zwei äöü ß",
    "мама мыла раму и пела песню 😀 \u00a0 nbsp",
    SENTENCE,
    SENTENCE,
    SENTENCE.upper() + "\r\n" + SENTENCE,
    " ".join(f"w{i % 977} x{i % 13}" for i in range(9000)),
    "x" * 5000,
    "one two three " * 40,
]


def shingles(text: str | None, size: int = 5) -> set:
    words = WORD.findall(text or "")
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def classes(texts: dict[int, str | None], least: float = 0.8) -> dict[int, int]:
    """Smallest key reachable over pairs of similar texts, from all pairs."""
    sets = {k: shingles(t) for k, t in texts.items()}
    of = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and both / len(sets[a] | sets[b]) >= least and of[b] < of[a]:
                    of[a], changed = of[b], True
    return of


def without_repeats(rows: list[tuple[int, str | None]], size: int = 50) -> list[tuple[int, int, int, int, bytes]]:
    """For each row: key, bytes, removed bytes, removed runs and the rest."""
    data = [(k, (t or "").encode()) for k, t in rows]
    first: dict[bytes, int] = {}
    for k, b in data:
        for i in range(len(b) - size + 1):
            s = b[i : i + size]
            first[s] = min(first.get(s, k), k)
    out = []
    for k, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - size + 1):
            if first[b[i : i + size]] < k:
                gone[i : i + size] = b"\1" * size
        runs = len(re.findall(b"\1+", bytes(gone)))
        out.append((k, len(b), sum(gone), runs, bytes(x for x, g in zip(b, gone, strict=True) if not g)))
    return out


def rule_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated three-word windows."""
    text = text or ""
    words = WORD.findall(text)
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + s for i in range(len(words) - 2) for s in range(3) if windows[tuple(words[i : i + 3])] > 1}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(lines.values()) - len(lines),
        len(inside),
    )


def segmentations(word: str, pieces: dict[str, float], unknown: float) -> dict[tuple[str, ...], float]:
    """Every way to cut a word into pieces, with its probability."""
    if not word:
        return {(): 1.0}
    out = {}
    for end in range(1, len(word) + 1):
        p = pieces.get(word[:end], unknown if end == 1 else 0)
        for rest, q in segmentations(word[end:], pieces, unknown).items() if p else ():
            out[(word[:end], *rest)] = p * q
    return out
