"""Euclidean k-means on the scaled features, many models per pass.

Every fit here is Lloyd's algorithm driven from the Spark driver, but the
models advance together: one pass over the points evaluates, for every
active model, the nearest of its k literal centroids (a JVM-side ``least``
over (distance, id) structs, so ties go to the lowest id), explodes one
(model, cluster) row per model and point, and averages by (model, cluster).
The averages are combined map-side, so each task ships at most
models × k partial rows and only those centroids reach the driver. Ten
seeded starts of one k, or all starts of a sweep over k, therefore cost one
job per iteration rather than one per model and iteration.

* :func:`deterministic_kmeans` / :func:`deterministic_many` — a reproducible
  start from quantile bands of the score z_F + z_M − z_R, then a fixed number
  of mean-update steps;
* :func:`fit_kmeans` / :func:`fit_many` — seeded k-means++ starts (each
  centre drawn by a distributed weighted draw: one global aggregate per
  centre for all seeds at once), plus the band start, run until no centroid
  moves; the lowest-cost model wins, so every centroid is its members' mean.

Points are checkpointed to the shared folder first, so iterations neither
recompute the RFM plan nor carry its lineage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailseg.functions import percentiles as PCT
from retailseg.operators.features import Z_COLUMNS
from retailseg.session import materialize

Centroids = list[tuple[float, ...]]


def _sq_distance(centroid: Sequence[float], cols: Sequence[str]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, centroid)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest_centroid(centroids: Centroids, cols: Sequence[str] = Z_COLUMNS) -> Column:
    """Struct (d2, cluster) of the nearest centroid; equal distances go to the lowest id."""
    cands = [F.struct(_sq_distance(c, cols).alias("d2"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def assign(points: DataFrame, centroids: Centroids, cols: Sequence[str] = Z_COLUMNS) -> DataFrame:
    """Add ``cluster`` (int) and ``distance`` (Euclidean) to the nearest centroid."""
    near = nearest_centroid(centroids, cols)
    return points.withColumn("_n", near).select(
        *points.columns,
        F.col("_n.cluster").cast("int").alias("cluster"),
        F.sqrt(F.col("_n.d2")).alias("distance"),
    )


_SUMS_SCHEMA = "model int, cluster int, n long, cost double, s0 double, s1 double, s2 double"


def _nearest(x: np.ndarray, cents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (lowest id on ties) and squared distance, summed in feature order."""
    d2 = np.zeros((x.shape[0], cents.shape[0]))
    for j in range(x.shape[1]):
        diff = x[:, j][:, None] - cents[:, j][None, :]
        d2 += diff * diff
    lab = d2.argmin(axis=1)
    return lab, d2[np.arange(x.shape[0]), lab]


def _partial_sums(models: Sequence[Centroids], cols: Sequence[str]):
    arrays = [np.asarray(c, dtype=np.float64) for c in models]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = {}
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype=np.float64)
            if x.shape[0] == 0:
                continue
            for m, cents in enumerate(arrays):
                lab, d2 = _nearest(x, cents)
                k = cents.shape[0]
                n = np.bincount(lab, minlength=k)
                cost = np.bincount(lab, weights=d2, minlength=k)
                sums = [np.bincount(lab, weights=x[:, j], minlength=k) for j in range(x.shape[1])]
                prev = acc.get(m)
                cur = (n, cost, *sums)
                acc[m] = cur if prev is None else tuple(p + c for p, c in zip(prev, cur))
        rows = []
        for m, (n, cost, s0, s1, s2) in acc.items():
            for j in np.nonzero(n)[0]:
                rows.append((m, int(j), int(n[j]), float(cost[j]), float(s0[j]), float(s1[j]), float(s2[j])))
        yield pd.DataFrame(rows, columns=["model", "cluster", "n", "cost", "s0", "s1", "s2"])

    return run


def batch_means(
    points: DataFrame, models: Sequence[Centroids], cols: Sequence[str] = Z_COLUMNS
) -> list[dict[int, tuple[tuple[float, ...], int, float]]]:
    """Per model and cluster: (member mean, members, summed squared distance), one pass.

    Each task assigns its points under every model with NumPy and emits one
    partial row per (model, cluster); Spark adds the partials up.
    """
    rows = (
        points.select(*cols)
        .mapInPandas(_partial_sums(models, cols), _SUMS_SCHEMA)
        .groupBy("model", "cluster")
        .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), F.sum("s0").alias("s0"), F.sum("s1").alias("s1"), F.sum("s2").alias("s2"))
        .collect()
    )
    out: list[dict] = [{} for _ in models]
    for r in rows:
        n = int(r["n"])
        out[r["model"]][r["cluster"]] = ((r["s0"] / n, r["s1"] / n, r["s2"] / n), n, float(r["cost"]))
    return out


def _means(assigned: DataFrame, cols: Sequence[str]) -> dict[int, tuple[tuple[float, ...], int]]:
    rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols], F.count(F.lit(1)).alias("n")).collect()
    return {r["cluster"]: (tuple(float(r[c]) for c in cols), r["n"]) for r in rows}


def _moved(a: Centroids, b: Centroids, tol: float) -> bool:
    return any(abs(x - y) > tol * (1.0 + abs(y)) for ca, cb in zip(a, b) for x, y in zip(ca, cb))


def batch_lloyd(
    points: DataFrame,
    starts: Sequence[Centroids],
    steps: int,
    cols: Sequence[str] = Z_COLUMNS,
    until_stable: bool = False,
    tol: float = 1e-12,
) -> list[Centroids]:
    """Mean-update steps for many models at once; an empty cluster keeps its centroid.

    With ``until_stable`` a model stops once no centroid moves by more than
    ``tol`` (relative), i.e. its assignment no longer changes, and at most
    ``steps`` updates run; otherwise every model runs exactly ``steps``.
    """
    cents = [list(c) for c in starts]
    active = list(range(len(cents)))
    for _ in range(steps):
        if not active:
            break
        means = batch_means(points, [cents[m] for m in active], cols)
        still = []
        for slot, m in enumerate(active):
            new = [means[slot][j][0] if j in means[slot] else cents[m][j] for j in range(len(cents[m]))]
            if not until_stable or _moved(new, cents[m], tol):
                still.append(m)
            cents[m] = new
        active = still
    return [[tuple(c) for c in model] for model in cents]


def update_step(points: DataFrame, centroids: Centroids, cols: Sequence[str] = Z_COLUMNS) -> Centroids:
    """One assignment plus mean update; an empty cluster keeps its centroid."""
    return batch_lloyd(points, [centroids], 1, cols)[0]


def _score(cols: Sequence[str]) -> Column:
    zr, zf, zm = cols
    return F.round(F.col(zf) + F.col(zm) - F.col(zr), 9)


def band_starts(points: DataFrame, ks: Sequence[int], cols: Sequence[str] = Z_COLUMNS) -> list[Centroids]:
    """Start centroids for each k from k bands of s = round(z_F + z_M − z_R, 9).

    Cut points are the exact interpolated percentiles of s at j/k; a
    customer's band is the number of cut points strictly below its s. A band
    with no customer starts at the mean of all customers. The percentiles of
    every k come from one computation and the band means from one pass.
    """
    scored = points.withColumn("_s", _score(cols))
    probs = sorted({j / k for k in ks for j in range(1, k)})
    cut_rows = PCT.exact_percentiles(scored, [], ["_s"], probs).collect() if probs else []
    cut_at = {probs[r["j"]]: r["value"] for r in cut_rows}
    bands = []
    for m, k in enumerate(ks):
        band = F.lit(0)
        for j in range(1, k):
            band = band + F.when(F.col("_s") > F.lit(float(cut_at[j / k])), 1).otherwise(0)
        bands.append(F.struct(F.lit(m).alias("model"), band.alias("cluster")))
    rows = (
        scored.select(*cols, F.explode(F.array(*bands)).alias("_b"))
        .groupBy(F.col("_b.model").alias("model"), F.col("_b.cluster").alias("cluster"))
        .agg(*[F.avg(c).alias(c) for c in cols])
        .collect()
    )
    overall = points.agg(*[F.avg(c).alias(c) for c in cols]).first()
    everyone = tuple(float(overall[c]) for c in cols)
    by = {(r["model"], r["cluster"]): tuple(float(r[c]) for c in cols) for r in rows}
    return [[by.get((m, j), everyone) for j in range(k)] for m, k in enumerate(ks)]


def band_start(points: DataFrame, k: int, cols: Sequence[str] = Z_COLUMNS) -> Centroids:
    return band_starts(points, [k], cols)[0]


def lloyd(points: DataFrame, start: Centroids, steps: int, cols: Sequence[str] = Z_COLUMNS) -> Centroids:
    """A fixed number of mean-update steps from ``start``."""
    return batch_lloyd(points, [start], steps, cols)[0]


def lloyd_until_stable(
    points: DataFrame, start: Centroids, max_steps: int = 300, cols: Sequence[str] = Z_COLUMNS
) -> Centroids:
    """Mean-update steps until no centroid moves (so each is its members' mean)."""
    return batch_lloyd(points, [start], max_steps, cols, until_stable=True)[0]


def deterministic_many(
    points: DataFrame, ks: Sequence[int], steps: int = 10, cols: Sequence[str] = Z_COLUMNS
) -> dict[int, Centroids]:
    """Reproducible k-means at every k of ``ks``: band start, ``steps`` updates, all in one batch."""
    finals = batch_lloyd(points, band_starts(points, ks, cols), steps, cols)
    return dict(zip(ks, finals))


def deterministic_kmeans(
    points: DataFrame, k: int = 4, steps: int = 10, cols: Sequence[str] = Z_COLUMNS
) -> tuple[DataFrame, Centroids]:
    """Reproducible k-means: band start, ``steps`` updates, final assignment.

    Returns (points with cluster and distance, final centroids).
    """
    cents = deterministic_many(points, [k], steps, cols)[k]
    return assign(points, cents, cols), cents


def centroid_table(spark, centroids: Centroids, names: Sequence[str] = ("c_recency", "c_frequency", "c_monetary")) -> DataFrame:
    """Centroids as a small table: cluster and one column per feature."""
    rows = [(i, *map(float, c)) for i, c in enumerate(centroids)]
    return spark.createDataFrame(rows, "cluster int, " + ", ".join(f"{n} double" for n in names))


def clustering_cost(assigned: DataFrame) -> float:
    """Total squared distance of the customers to their centroids."""
    v = assigned.agg(F.sum(F.col("distance") * F.col("distance"))).first()[0]
    return float(v or 0.0)


_MASK64 = (1 << 64) - 1


def _mix64(v: np.ndarray) -> np.ndarray:
    """A 64-bit finalising mix (splitmix64) of unsigned integers."""
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def seeded_uniform(ids: np.ndarray, seed: int, step: int) -> np.ndarray:
    """A reproducible uniform number in (0, 1) per id, for one seed and draw."""
    salt = np.uint64((seed * 0x9E3779B97F4A7C15 + step * 0xD1B54A32D192ED03 + 1) & _MASK64)
    with np.errstate(over="ignore"):
        bits = _mix64(ids.astype(np.uint64) ^ salt) >> np.uint64(11)
    return (bits.astype(np.float64) + 0.5) / float(1 << 53)


_DRAW_SCHEMA = "model int, w double, id long, f0 double, f1 double, f2 double"


def _draw_candidates(specs: Sequence[tuple[int, int]], chosen: Sequence[Centroids], live: Sequence[int], step: int, cols):
    arrays = {m: np.asarray(chosen[m], dtype=np.float64) for m in live}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, tuple] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            ids = pdf["id"].to_numpy(dtype=np.int64)
            x = pdf[list(cols)].to_numpy(dtype=np.float64)
            for m in live:
                u = seeded_uniform(ids, specs[m][1], step)
                if arrays[m].shape[0] == 0:
                    key = -u
                else:
                    _, d2 = _nearest(x, arrays[m])
                    with np.errstate(divide="ignore"):
                        key = np.where(d2 > 0, np.log(u) / np.where(d2 > 0, d2, 1.0), -np.inf)
                order = np.lexsort((ids, key))
                i = order[-1]
                cand = (float(key[i]), int(ids[i]), *map(float, x[i]))
                if m not in best or cand[:2] > best[m][:2]:
                    best[m] = cand
        rows = [(m, *v) for m, v in best.items()]
        yield pd.DataFrame(rows, columns=["model", "w", "id", "f0", "f1", "f2"])

    return run


def kmeans_pp_starts(
    points: DataFrame, specs: Sequence[tuple[int, int]], cols: Sequence[str] = Z_COLUMNS, key: str = "CustomerID"
) -> list[Centroids]:
    """Seeded k-means++ starts for each (k, seed) of ``specs``.

    The first centre is a uniformly drawn point; each next one is drawn with
    probability proportional to its squared distance to the nearest chosen
    centre, as the largest log(u) / d² (an exponential race, exact weighted
    sampling). Each task proposes its best candidate per model and one small
    aggregate picks the winners, so a draw for every model costs one pass.
    """
    pts = points.select(F.col(key).cast("long").alias("id"), *cols)
    chosen: list[Centroids] = [[] for _ in specs]
    for step in range(max(k for k, _ in specs)):
        live = [m for m, (k, _) in enumerate(specs) if len(chosen[m]) < k]
        rows = (
            pts.mapInPandas(_draw_candidates(specs, chosen, live, step, cols), _DRAW_SCHEMA)
            .groupBy("model")
            .agg(F.max(F.struct("w", "id", "f0", "f1", "f2")).alias("b"))
            .collect()
        )
        for r in rows:
            # with fewer distinct points than k a centre repeats; Lloyd leaves its twin empty
            chosen[r["model"]].append((r["b"]["f0"], r["b"]["f1"], r["b"]["f2"]))
    return chosen


@dataclass
class Fit:
    """One fitted model: centroids (renumbered by sorted centroid) and total cost."""

    centroids: Centroids
    cost: float


def fit_many(
    points: DataFrame,
    ks: Sequence[int],
    seed: int = 42,
    n_init: int = 10,
    max_iter: int = 300,
    cols: Sequence[str] = Z_COLUMNS,
    key: str = "CustomerID",
) -> dict[int, Fit]:
    """Lowest-cost k-means at each k of ``ks`` from ``n_init`` seeded starts and the band start.

    All starts of all k run together until stable. Clusters left without
    members are dropped and the rest renumbered by sorted centroid, so ids
    do not depend on the start.
    """
    specs = [(k, seed + i) for k in ks for i in range(n_init)]
    starts = kmeans_pp_starts(points, specs, cols, key) + band_starts(points, ks, cols)
    owners = [k for k, _ in specs] + list(ks)
    finals = batch_lloyd(points, starts, max_iter, cols, until_stable=True)
    stats = batch_means(points, finals, cols)
    best: dict[int, tuple[float, int]] = {}
    for m, k in enumerate(owners):
        cost = sum(v[2] for v in stats[m].values())
        if k not in best or cost < best[k][0]:
            best[k] = (cost, m)
    out = {}
    for k, (cost, m) in best.items():
        kept = sorted(finals[m][j] for j in stats[m])
        out[k] = Fit(kept, cost)
    return out


def fit_kmeans(
    points: DataFrame,
    k: int = 4,
    seed: int = 42,
    n_init: int = 10,
    max_iter: int = 300,
    cols: Sequence[str] = Z_COLUMNS,
    key: str = "CustomerID",
) -> tuple[DataFrame, Centroids, float]:
    """Lowest-cost k-means of ``n_init`` seeded starts (seeds seed, seed+1, ...).

    Returns (points with cluster and distance, centroids, cost).
    """
    fit = fit_many(points, [k], seed, n_init, max_iter, cols, key)[k]
    assigned = assign(points, fit.centroids, cols)
    return assigned, fit.centroids, fit.cost


def is_finite(x: float | None) -> bool:
    return x is not None and not math.isnan(x) and not math.isinf(x)
