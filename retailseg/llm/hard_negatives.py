"""Hard negatives: rows of other labels that score just below an anchor's positives.

Anchors are dealt into tiles of near neighbours, and each tile is joined by a
spanning tree that starts at the zero vector. The score of a row and an anchor
can differ from its score with the anchor's parent by the length of the edge
between them times the length of the row's vector, no more. Scores are computed
only for rows whose bounds reach into the window that an anchor looks for.

The search runs twice over pairs of a tile and a group of rows: first for the
best rows of the anchor's own label, its positives, then for the best rows of
other labels within the window below each positive. Only short lists leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailseg.llm.common import store

TILE_ANCHORS = 1024
GROUP_BYTES = 8 << 20
CHUNK_ROWS = 2048
# From this share of possible rows on, a whole matrix product costs less than single scores.
DENSE = 0.05
LEAST, MOST = -(2**62), 2**62
NONE = np.iinfo(np.int64).max

FOUND_SQL = "anchor_id long, anchor long, positive_id long, positive_score long, group int, top array<struct<loss:long,id:long>>"


class Tree(NamedTuple):
    """Each vector's parent (the last place stands for the zero vector), the distance to it, and the vectors by depth."""

    parent: np.ndarray
    distance: np.ndarray
    levels: list[np.ndarray]


def spanning_tree(vectors: np.ndarray) -> Tree:
    """The shortest tree that joins the vectors and the zero vector."""
    n = len(vectors)
    parent, depth = np.full(n, n), np.ones(n, dtype=np.int64)
    distance = np.sqrt((vectors**2).sum(1))
    waiting = np.ones(n, dtype=bool)
    for _ in range(n):
        at = int(np.argmin(np.where(waiting, distance, np.inf)))
        waiting[at] = False
        if parent[at] < n:
            depth[at] = depth[parent[at]] + 1
        new = np.sqrt(((vectors - vectors[at]) ** 2).sum(1))
        nearer = waiting & (new < distance)
        distance[nearer], parent[nearer] = new[nearer], at
    # A little longer than computed, so that rounding never narrows a bound.
    return Tree(parent, distance * (1 + 1e-9), [np.flatnonzero(depth == d) for d in range(1, depth.max(initial=0) + 1)])


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact below 2**63."""
    reach = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * max(1, rows.shape[1])
    if reach < 2**53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def window_scores(anchors: np.ndarray, tree: Tree, rows: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of anchors and rows, and where they were computed.

    That is at least wherever `wanted` holds and the score lies between the
    anchor's `low` and `high`.
    """
    n, lengths = len(anchors), np.sqrt((rows**2).sum(1)) * (1 + 1e-9)
    score = np.zeros((n + 1, len(rows)), dtype=np.int64)
    slack = np.zeros((n + 1, len(rows)))
    exact = np.zeros((n, len(rows)), dtype=bool)
    for level in tree.levels:
        parent = tree.parent[level]
        near = score[parent]
        reach = slack[parent] + tree.distance[level][:, None] * lengths
        possible = wanted[level] & (near + reach >= low[level, None] - 1) & (near - reach <= high[level, None] + 1)
        if possible.mean() > DENSE:
            near, reach, possible = products(anchors[level], rows), np.zeros_like(reach), np.ones_like(possible)
        else:
            i, j = np.nonzero(possible)
            for at in range(0, len(i), CHUNK_ROWS * 8):
                a, b = i[at : at + CHUNK_ROWS * 8], j[at : at + CHUNK_ROWS * 8]
                x, y = anchors[level[a]], rows[b]
                if np.abs(x).max() * np.abs(y).max() * x.shape[1] >= 2**53:
                    x, y = x.astype(np.int64), y.astype(np.int64)
                near[a, b] = (x * y).sum(1)
            reach[possible] = 0
        score[level], slack[level], exact[level] = near, reach, possible
    return score[:n], exact


def keep_best(lists: tuple[np.ndarray, np.ndarray], of: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
    """Merge new (list, score, id) triples into the sorted lists of losses and ids, highest scores and smallest ids first."""
    losses, found = lists
    touched, of = np.unique(of, return_inverse=True)
    k = losses.shape[1]
    group = np.concatenate([np.repeat(np.arange(len(touched)), k), of])
    loss = np.concatenate([losses[touched].ravel(), -score])
    ids = np.concatenate([found[touched].ravel(), ids])
    order = np.lexsort((ids, loss, group))
    starts = np.searchsorted(group[order], np.arange(len(touched)))
    take = order[starts[:, None] + np.arange(k)]
    losses[touched], found[touched] = loss[take], ids[take]


def to_matrix(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors of one length as rows of floor(scale * x)."""
    column = column.combine_chunks()
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) * scale)


def search(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, scale: int, tiles: int, groups: int) -> DataFrame:
    """For each window of each anchor, the k best rows within it that have the anchor's label, or that have another."""

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            left = left.slice(0, 0)
        # An anchor has one row for each of its windows.
        own, first, anchor = np.unique(left.column("anchor").to_numpy(), return_index=True, return_inverse=True)
        vectors = to_matrix(left.column("vector").take(pa.array(first)), scale) if len(own) else np.zeros((0, 1))
        labels, ids = (left.column(c).to_numpy()[first] for c in ("label", "anchor_id"))
        low, high = left.column("low").to_numpy(), left.column("high").to_numpy()
        lists = np.full((len(low), k), NONE), np.full((len(low), k), NONE)
        tree = spanning_tree(vectors)
        for at in range(0, right.num_rows if len(own) else 0, CHUNK_ROWS):
            part = right.slice(at, CHUNK_ROWS)
            row_ids, row_labels = part.column("id").to_numpy(), part.column("label").to_numpy()
            wanted = ((labels[:, None] == row_labels) == same_label) & (ids[:, None] != row_ids)
            # Rows below the worst of a full list can't enter it.
            least = np.where(lists[0][:, -1] == NONE, low, np.maximum(low, -lists[0][:, -1]))
            reach_low, reach_high = np.full(len(own), MOST), np.full(len(own), LEAST)
            np.minimum.at(reach_low, anchor, least)
            np.maximum.at(reach_high, anchor, high)
            score, exact = window_scores(vectors, tree, to_matrix(part.column("vector"), scale), wanted, reach_low, reach_high)
            exact &= wanted & (score >= reach_low[:, None]) & (score <= reach_high[:, None])
            hit_anchor, hit_row = np.nonzero(exact)
            hit_score = score[hit_anchor, hit_row]
            # Hits are in the order of anchors; hand each window those of its anchor.
            ends = np.searchsorted(hit_anchor, np.arange(len(own) + 1))
            sizes = np.diff(ends)[anchor]
            window = np.repeat(np.arange(len(anchor)), sizes)
            hit = np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(ends[:-1][anchor], sizes)
            inside = (hit_score[hit] >= least[window]) & (hit_score[hit] <= high[window])
            window, hit = window[inside], hit[inside]
            keep_best(lists, window, hit_score[hit], row_ids[hit_row[hit]])
        real = lists[0] != NONE
        ends = pa.array(np.concatenate([[0], np.cumsum(real.sum(1))]).astype(np.int32))
        pairs = pa.StructArray.from_arrays([pa.array(x[real]) for x in lists], ["loss", "id"])
        names = ["anchor_id", "anchor", "positive_id", "positive_score"]
        columns = [left.column(c) for c in (*names, "group")]
        return pa.Table.from_arrays([*columns, pa.ListArray.from_arrays(ends, pairs)], [*names, "group", "top"])

    left = anchors.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = rows.withColumn("group", F.pmod(F.xxhash64("id", "vector"), F.lit(groups)).cast("int"))
    right = right.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    keys = ("dim", "tile", "group")
    lists = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(find, FOUND_SQL)
    # Merged in two steps, so that no task holds the lists of all groups.
    lists = lists.withColumn("part", F.col("group") % max(1, math.isqrt(groups)))
    for keys in (["anchor_id", "anchor", "positive_id", "positive_score", "part"], ["anchor_id", "anchor", "positive_id", "positive_score"]):
        lists = lists.groupBy(*keys).agg(F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
    return lists


def deal_tiles(anchors: DataFrame, tiles: int) -> DataFrame:
    """Number the tiles of anchors by where their vectors fall on one line, so that near vectors mostly share a tile."""
    if tiles == 1:
        return anchors.withColumn("tile", F.lit(0))
    line = "aggregate(zip_with(vector, sequence(1, dim), (x, i) -> x * sin(i * i)), 0D, (s, x) -> s + x)"
    # Equal vectors are told apart by a trace of their key, or one tile could get them all.
    placed = anchors.withColumn("place", F.expr(f"{line} / sqrt(aggregate(vector, 1e-9D, (s, x) -> s + x * x)) + anchor / 1e25"))
    inner = placed.approxQuantile("place", [i / tiles for i in range(1, tiles)], 0.25 / tiles)
    splits = [-math.inf, *sorted(set(inner)), math.inf]
    dealt = Bucketizer(splits=splits, inputCol="place", outputCol="tile").transform(placed)
    return dealt.withColumn("tile", F.col("tile").cast("int")).drop("place")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    Components become floor(scale * x); scores are inner products, higher ones
    come first and ties go to the smaller id. Anchors satisfy the SQL condition
    `is_anchor`. An anchor's positives are its best other rows of the same label.
    Negatives have another label and a score within `window`, in percent of the
    positive's score. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows with a null id or label, a null or empty vector, or a null or non-finite
    component take no part. Labels are whole numbers. Vectors are compared with those
    of their own length. Rows with an anchor's id are never its partners. A repeated
    row counts once as an anchor or as a positive, and each time as a negative. An
    empty table gives an empty result; other columns are ignored. Scores must stay
    below 2**62.
    """
    x = F.col("vector")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(
        F.col(id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.expr(is_anchor).alias("is_anchor"),
    )
    rows = rows.where(x.isNotNull() & (F.size(x) > 0) & F.col("id").isNotNull() & F.col("label").isNotNull() & ~bad)
    rows = rows.withColumn("dim", F.size("vector"))
    anchors = rows.where("is_anchor").select(F.col("id").alias("anchor_id"), "label", "vector", "dim", F.xxhash64("id", "label", "vector").alias("anchor"))
    anchors = anchors.dropDuplicates(["anchor"])
    rows = rows.drop("is_anchor")

    components = rows.agg(F.sum("dim")).first()[0] or 0
    groups = max(1, math.ceil(components * 8 / GROUP_BYTES))
    tiles = max(1, math.ceil(anchors.count() / TILE_ANCHORS))
    anchors = store(deal_tiles(anchors, tiles), "anchors")

    no_positive = [F.lit(None).cast("long").alias(c) for c in ("positive_id", "positive_score")]
    everything = [F.lit(LEAST).alias("low"), F.lit(MOST).alias("high")]
    best = search(anchors.select("*", *no_positive, *everything), rows, positives, True, scale, tiles, groups)
    found = best.select("anchor", F.explode(F.array_distinct("top")).alias("hit"))
    found = found.select("anchor", F.col("hit.id").alias("positive_id"), (-F.col("hit.loss")).alias("positive_score"))

    # Whole-number bounds of the window: the lower one rounded up, the upper one down.
    percent = lambda share: f"(({share} * positive_score - pmod({share} * positive_score, 100)) div 100)"
    bounds = [F.expr(f"-{percent(-window[0])}").alias("low"), F.expr(percent(window[1])).alias("high")]
    sought = anchors.join(found, "anchor").select("*", *bounds).where("low <= high")
    best = search(sought, rows, negatives, False, scale, tiles, groups)
    ranked = best.select("anchor_id", "positive_id", "positive_score", F.posexplode("top").alias("at", "hit"))
    return ranked.select(
        "anchor_id",
        "positive_id",
        (F.col("at") + 1).alias("rank"),
        F.col("hit.id").alias("negative_id"),
        "positive_score",
        (-F.col("hit.loss")).alias("negative_score"),
    )
