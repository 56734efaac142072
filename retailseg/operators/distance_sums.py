"""Mean silhouettes of many points without visiting every pair.

A point's silhouette needs its summed distance to every cluster. Space is cut
into a tree of cubes. Distances between neighbouring leaf cubes are summed pair
by pair. The points of a farther cube are replaced by weights on a fixed grid of
Chebyshev nodes: distance is smooth there, so the weighted sum over the nodes
equals the sum over the points to about eight digits. Every point counts on both
sides, and a task holds one leaf cube with its neighbours. Only the cubes' weights
are shared by all tasks; there are far fewer cubes than points.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailseg.operators.kmeans import materialize

ORDER = 8  # nodes of a cube along each axis
LEAF_POINTS = 4000  # most points that share a leaf cube with a point, on average
DEPTHS = range(2, 10)
STRIDE = 1 << 12  # more than the cubes along an axis
BLOCK = 1 << 17

_NODES = np.cos((2 * np.arange(ORDER) + 1) * np.pi / (2 * ORDER))
_GRID = np.stack(np.meshgrid(_NODES, _NODES, _NODES, indexing="ij"), axis=-1).reshape(-1, 3)
_TO_NODES = chebyshev.chebvander(_NODES, ORDER - 1).T * np.where(np.arange(ORDER) == 0, 1, 2)[:, None] / ORDER


class Level(NamedTuple):
    """The occupied cubes of one depth; cube i has the rows starts[i] to starts[i + 1] of kinds and weights."""

    cubes: np.ndarray
    starts: np.ndarray
    kinds: np.ndarray
    weights: np.ndarray


def _axis_weights(x: np.ndarray) -> np.ndarray:
    """Interpolation weights of the nodes for places in [-1, 1]."""
    return chebyshev.chebvander(x, ORDER - 1) @ _TO_NODES


def _plane_weights(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    a, b, c = (_axis_weights(x[:, i]) for i in range(3))
    return (a[:, :, None] * b[:, None, :]).reshape(len(x), -1), c


def _position(code: int | np.ndarray) -> np.ndarray:
    return np.stack([code // STRIDE**2, code // STRIDE % STRIDE, code % STRIDE], axis=-1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All distances by one matrix product; places should be small numbers, so that few digits are lost."""
    left = np.column_stack([-2 * a, (a * a).sum(axis=1), np.ones(len(a))])
    right = np.column_stack([b, np.ones(len(b)), (b * b).sum(axis=1)])
    squares = left @ right.T
    return np.sqrt(np.maximum(squares, 0, out=squares), out=squares)


def _level(position: np.ndarray, kinds: np.ndarray, weights: np.ndarray) -> Level:
    """Rows of the same cube and kind are added up."""
    keys, row = np.unique(np.column_stack([position, kinds]), axis=0, return_inverse=True)
    order = np.argsort(row.ravel(), kind="stable")
    sums = np.add.reduceat(weights[order], np.searchsorted(row.ravel()[order], np.arange(len(keys))), axis=0)
    cubes, starts = np.unique(keys[:, :3], axis=0, return_index=True)
    return Level(cubes, np.append(starts, len(keys)), keys[:, 3], sums)


def _parents(level: Level) -> Level:
    """The next coarser level: the nodes of each cube count as points of its parent."""
    position = np.repeat(level.cubes, np.diff(level.starts), axis=0)
    halves = [_axis_weights((_NODES + side) / 2) for side in (-1, 1)]
    weights = level.weights.reshape(-1, ORDER, ORDER, ORDER)
    moved = np.empty_like(weights)
    for octant in np.ndindex(2, 2, 2):
        own = (position % 2 == octant).all(axis=1)
        a, b, c = (halves[side] for side in octant)
        moved[own] = np.einsum("nijk,ia,jb,kc->nabc", weights[own], a, b, c, optimize=True)
    return _level(position // 2, level.kinds, moved.reshape(len(moved), -1))


def _far_sums(at: np.ndarray, cube: np.ndarray, levels: dict[int, Level], depth: int, clusters: np.ndarray) -> np.ndarray:
    """Summed distance from places in a leaf cube to each cluster's points outside the neighbouring cubes."""
    sums = np.zeros((len(at), clusters.shape[1]))
    for d, level in levels.items():
        own = cube >> (depth - d)
        near_parent = (abs((level.cubes >> 1) - (own >> 1)) <= 1).all(axis=1)
        for i in np.flatnonzero(near_parent & (abs(level.cubes - own) > 1).any(axis=1)):
            rows = slice(level.starts[i], level.starts[i + 1])
            nodes = (level.cubes[i] + (_GRID + 1) / 2) / (1 << d)
            sums += _distances(at, nodes) @ (level.weights[rows].T @ clusters[level.kinds[rows]])
    return sums


def _near_sums(at: np.ndarray, x: np.ndarray, kinds: np.ndarray, weights: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Summed distance from `at` to each cluster's points among `x`, pair by pair."""
    order = np.argsort(kinds, kind="stable")
    x, weights = x[order], weights[order]
    found, starts = np.unique(kinds[order], return_index=True)
    by_kind = np.zeros((len(at), len(found)))
    for i, (start, end) in enumerate(zip(starts, np.append(starts[1:], len(x)))):
        for a in range(start, end, BLOCK):
            b = min(end, a + BLOCK)
            step = max(1, BLOCK // (b - a))
            for t in range(0, len(at), step):
                by_kind[t : t + step, i] += _distances(at[t : t + step], x[a:b]) @ weights[a:b]
    return by_kind @ clusters[found]


def _cube(depth: int) -> Column:
    """Number of the cube in which a place of the unit cube lies."""
    return F.expr(f"(floor(x * {1 << depth}) * {STRIDE} + floor(y * {1 << depth})) * {STRIDE} + floor(z * {1 << depth})")


def _leaf_depth(places: DataFrame) -> int:
    """The least depth at which leaf cubes are small where the points are, however unevenly these lie."""
    cubes = F.inline(F.array(*(F.struct(F.lit(d).alias("depth"), _cube(d).alias("cube")) for d in DEPTHS)))
    sizes = places.select(cubes).groupBy("depth", "cube").agg(F.count("*").cast("double").alias("n"))
    mates = sizes.groupBy("depth").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("mates")).collect()
    return min((r["depth"] for r in mates if r["mates"] <= LEAF_POINTS), default=DEPTHS[-1])


def mean_silhouettes(targets: DataFrame, points: DataFrame, cols: Sequence[str], count: int) -> DataFrame:
    """Mean silhouette of `targets` under each labelling, against the clusters of all `points`: model, silhouette.

    Both tables have `labs` (the point's cluster under each labelling) and three feature columns; targets are
    also points. `count` is the number of points.
    """
    spark = points.sparkSession
    ends = points.agg(*(f(c) for f in (F.min, F.max) for c in cols)).first()
    low, side = ends[:3], max(h - l for l, h in zip(ends[:3], ends[3:])) * (1 + 1e-9) or 1.0

    # A kind is a combination of clusters, one under each labelling.
    labs = [r[0] for r in points.select("labs").distinct().collect()]
    kinds = F.broadcast(spark.createDataFrame(list(enumerate(labs)), "kind int, labs array<int>"))
    names = sorted({(model, c) for lab in labs for model, c in enumerate(lab)})
    clusters = np.array([[float(lab[model] == c) for model, c in names] for lab in labs])
    models = np.array([model for model, _ in names])

    def placed(df: DataFrame) -> DataFrame:
        """Equal points as one row with their number, scaled to the unit cube."""
        unit = [((F.col(c) - l) / side).alias(a) for a, c, l in zip("xyz", cols, low)]
        same = df.select("labs", *unit).groupBy("labs", "x", "y", "z").agg(F.count("*").cast("double").alias("w"))
        return materialize(same.join(kinds, "labs").select("kind", "x", "y", "z", "w"))

    def node_weights(pdf: pd.DataFrame) -> pd.DataFrame:
        cube = int(pdf["cube"].iloc[0])
        rows = []
        for kind, part in pdf.groupby("kind"):
            plane, last = _plane_weights((part[["x", "y", "z"]].to_numpy() * (1 << depth) - _position(cube)) * 2 - 1)
            rows.append((cube, kind, part["w"].sum(), (plane.T @ (last * part[["w"]].to_numpy())).tobytes()))
        return pd.DataFrame(rows, columns=["cube", "kind", "n", "weights"])

    places = placed(points)
    depth = _leaf_depth(places)
    sources = places.withColumn("cube", _cube(depth))
    goals = sources if targets is points else placed(targets).withColumn("cube", _cube(depth))
    leaves = sources.groupBy("cube").applyInPandas(node_weights, "cube long, kind int, n double, weights binary").toPandas()
    weights = np.frombuffer(b"".join(leaves["weights"]), dtype=np.float64).reshape(len(leaves), -1)
    levels = {depth: _level(_position(leaves["cube"].to_numpy()), leaves["kind"].to_numpy(), weights)}
    for d in range(depth - 1, 1, -1):
        levels[d] = _parents(levels[d + 1])
    sizes = leaves["n"].to_numpy() @ clusters[leaves["kind"]]
    shared = spark.sparkContext.broadcast(levels)

    def values(goal: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        at, cube = goal[["x", "y", "z"]].to_numpy(), _position(int(goal["cube"].iloc[0]))
        middle = (cube + 0.5) / (1 << depth)
        sums = _near_sums(at - middle, near[["x", "y", "z"]].to_numpy() - middle, near["kind"].to_numpy(), near["w"].to_numpy(), clusters)
        if len(at) <= len(_GRID):
            sums += _far_sums(at, cube, shared.value, depth, clusters)
        else:
            far = _far_sums((cube + (_GRID + 1) / 2) / (1 << depth), cube, shared.value, depth, clusters)
            for t in range(0, len(at), 1024):
                plane, last = _plane_weights((at[t : t + 1024] * (1 << depth) - cube) * 2 - 1)
                sums[t : t + 1024] += (plane[:, :, None] * last[:, None, :]).reshape(len(plane), -1) @ far
        w, member = goal["w"].to_numpy(), clusters[goal["kind"].to_numpy()] > 0
        rows = []
        for model in range(models[-1] + 1):
            of = models == model
            own, total, size = member[:, of], sums[:, of] * side, sizes[of]
            n = own @ size
            a = (total * own).sum(axis=1) / np.maximum(n - 1, 1)
            b = np.where(own, np.inf, total / size).min(axis=1)
            most = np.maximum(a, b)
            defined = (n > 1) & (most > 0) & np.isfinite(b)
            s = np.divide(b - a, most, out=np.zeros(len(a)), where=defined)
            rows.append((model, float(s @ w), float(w.sum())))
        return pd.DataFrame(rows, columns=["model", "s", "w"])

    around = [(i * STRIDE + j) * STRIDE + k for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    reached = sources.withColumn("cube", F.explode(F.array(*(F.col("cube") + o for o in around))))
    near = reached.toDF(*reached.columns).join(F.broadcast(goals.select("cube").distinct()), "cube", "left_semi")
    # Work grows with the square of a cube's points, so cubes are dealt to many small tasks.
    tasks = max(spark.sparkContext.defaultParallelism, min(2000, count // LEAF_POINTS))
    goals, near = (df.repartition(tasks, "cube").groupBy("cube") for df in (goals, near))
    parts = goals.cogroup(near).applyInPandas(values, "model int, s double, w double")
    return parts.groupBy("model").agg((F.sum("s") / F.sum("w")).alias("silhouette"))
