"""Packed sequences hold every token once, and little or no padding."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from brute import ODD_TEXTS
from tokenizers import Tokenizer

from retailseg.llm.packing import END_OF_TEXT, SequencePacker, pack_texts

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def check_pieces(pieces, capacity):
    """Pieces tile their texts and their sequences; returns the sequences' sizes."""
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    sizes = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= capacity
        sizes.append(at)
    return sizes


@pytest.mark.parametrize("partitions", [1, 20])
def test_every_token_lies_in_one_piece(spark, partitions):
    rows = [(i, t, "x", 5) for i, t in enumerate(ODD_TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, merge int").repartition(partitions)
    pieces = [r.asDict() for r in pack_texts(docs, capacity=256).collect()]
    sizes = check_pieces(pieces, 256)
    assert all(s == 256 or s & (s - 1) == 0 for s in sizes)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    of = defaultdict(list)
    for p in pieces:
        of[p["doc_id"]].append(p)
    assert len(of) == len(rows)
    for key, text, *_ in rows:
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_OF_TEXT]
        found = []
        for p in sorted(of[key], key=lambda p: p["start"]):
            ids = np.frombuffer(p["ids"], dtype="<u4").tolist()
            assert p["start"] == len(found) and p["length"] == len(ids) and p["doc_tokens"] == len(expected)
            found += ids
        assert found == expected


def test_repeated_and_null_keys_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert sorted(r["doc_id"] or 0 for r in pack_texts(docs).select("doc_id", "start").where("start = 0").collect()) == [0, 1, 1]
    assert pack_texts(docs.limit(0)).count() == 0


def test_best_fit_among_a_fixed_number_of_open_sequences():
    packer = SequencePacker(10, 2, 0)
    token = b"\1\0\0\0"
    packer.add("a", 6 * token, 0, 6)
    packer.add("b", 7 * token, 0, 7)
    packer.add("c", 3 * token, 0, 3)  # fills the sequence of b, not that of a
    assert [(p[0], p[4], p[5]) for p in packer.closed] == [("b", 0, 0), ("c", 0, 7)]
    packer.add("d", 5 * token, 0, 5)
    packer.add("e", 9 * token, 0, 9)  # fits nowhere: the fullest one is topped up and closed
    assert [(p[0], p[1], p[2]) for p in packer.closed[2:]] == [("a", 0, 6), ("e", 0, 4)]
    assert len(packer.open) == 2
