"""Silhouette of a clustering, Euclidean, exact or from a fixed-size sample.

The exact score needs every point's summed distance to every cluster, which
is quadratic and does not decompose into per-cluster sums. It is computed
in square tiles: points are hashed into B blocks of about ``tile_rows``
points, and tile (i, j) receives block i as its left side and block j as its
right side (each point is sent to 2B tiles). A tile's task computes its
distance matrix with NumPy and emits only, per left point and cluster, the
summed distance and count of right points; no pair ever becomes a row and no
task holds more than two blocks. Sums are then added up per point by a
regular aggregation. The sampled score uses the same tiles with only the
sampled points on the left side, so it is linear in the number of points.

Beyond `TILED_POINTS` points the sums come from :mod:`distance_sums`, which
counts every point too but doesn't visit every pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from retailseg.operators.distance_sums import mean_silhouettes
from retailseg.operators.features import Z_COLUMNS

DEFAULT_TILE_ROWS = 2048
SAMPLE_SIZE = 20000
TILED_POINTS = 20000

_PART_SCHEMA = StructType(
    [
        StructField("model", IntegerType()),
        StructField("id", LongType()),
        StructField("own", IntegerType()),
        StructField("other", IntegerType()),
        StructField("dist_sum", DoubleType()),
        StructField("cnt", LongType()),
    ]
)


def _empty_parts() -> pd.DataFrame:
    return pd.DataFrame(
        {f.name: pd.Series(dtype="float64" if isinstance(f.dataType, DoubleType) else "int64") for f in _PART_SCHEMA}
    )


def _tile_sums(cols: Sequence[str]):
    feats = list(cols)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["side"] == 0]
        right = pdf[pdf["side"] == 1]
        if left.empty or right.empty:
            return _empty_parts()
        lx = left[feats].to_numpy(dtype=np.float64)
        rx = right[feats].to_numpy(dtype=np.float64)
        d2 = np.zeros((lx.shape[0], rx.shape[0]), dtype=np.float64)
        for j in range(lx.shape[1]):
            diff = lx[:, j][:, None] - rx[:, j][None, :]
            d2 += diff * diff
        dist = np.sqrt(d2)
        llabs = np.stack(left["labs"].to_numpy())
        rlabs = np.stack(right["labs"].to_numpy())
        ids = left["id"].to_numpy(dtype=np.int64)
        out = []
        for model in range(rlabs.shape[1]):
            labels, inverse = np.unique(rlabs[:, model], return_inverse=True)
            onehot = np.zeros((rx.shape[0], labels.shape[0]), dtype=np.float64)
            onehot[np.arange(rx.shape[0]), inverse] = 1.0
            sums = dist @ onehot
            counts = onehot.sum(axis=0).astype(np.int64)
            nl, nc = sums.shape
            out.append(
                pd.DataFrame(
                    {
                        "model": np.full(nl * nc, model, dtype=np.int32),
                        "id": np.repeat(ids, nc),
                        "own": np.repeat(llabs[:, model].astype(np.int32), nc),
                        "other": np.tile(labels.astype(np.int32), nl),
                        "dist_sum": sums.reshape(-1),
                        "cnt": np.tile(counts, nl),
                    }
                )
            )
        return pd.concat(out, ignore_index=True)

    return run


def _blocked(points: DataFrame, blocks: int, salt: int) -> DataFrame:
    return points.withColumn("blk", F.pmod(F.xxhash64(F.col("id"), F.lit(salt)), F.lit(blocks)).cast("int"))


def point_silhouettes(
    left: DataFrame,
    right: DataFrame,
    cols: Sequence[str] = Z_COLUMNS,
    tile_rows: int = DEFAULT_TILE_ROWS,
    left_count: int | None = None,
    right_count: int | None = None,
) -> DataFrame:
    """Silhouette value of every ``left`` point against the clusters of ``right``, per labelling.

    Both tables have ``id`` (long), ``labs`` (array of int: the point's
    cluster under each labelling, same length everywhere) and the feature
    columns; each left point must also be a right point. Distances of a tile
    are computed once and serve every labelling. Output: model (index into
    ``labs``), id, cluster, a, b, s.
    """
    nl = left_count if left_count is not None else left.count()
    nr = right_count if right_count is not None else right.count()
    bl = max(1, math.ceil(nl / tile_rows))
    br = max(1, math.ceil(nr / tile_rows))
    keep = ["id", "labs", *cols]
    lrows = (
        _blocked(left.select(*keep), bl, 7)
        .withColumn("tr", F.explode(F.sequence(F.lit(0), F.lit(br - 1))))
        .select(F.col("blk").alias("tl"), "tr", F.lit(0).alias("side"), *keep)
    )
    rrows = (
        _blocked(right.select(*keep), br, 11)
        .withColumn("tl", F.explode(F.sequence(F.lit(0), F.lit(bl - 1))))
        .select("tl", F.col("blk").alias("tr"), F.lit(1).alias("side"), *keep)
    )
    parts = lrows.unionByName(rrows).groupBy("tl", "tr").applyInPandas(_tile_sums(cols), _PART_SCHEMA)
    per = parts.groupBy("model", "id", "own", "other").agg(F.sum("dist_sum").alias("s"), F.sum("cnt").alias("n"))
    own = F.col("other") == F.col("own")
    agg = per.groupBy("model", "id", "own").agg(
        F.max(F.when(own, F.col("s"))).alias("own_sum"),
        F.max(F.when(own, F.col("n"))).alias("own_n"),
        F.min(F.when(~own, F.col("s") / F.col("n"))).alias("b"),
    )
    a = F.when(F.col("own_n") > 1, F.col("own_sum") / (F.col("own_n") - 1))
    out = agg.select("model", "id", F.col("own").alias("cluster"), a.alias("a"), F.col("b"), F.col("own_n"))
    m = F.greatest("a", "b")
    s = (
        F.when((F.col("own_n") <= 1) | F.col("b").isNull(), F.lit(0.0))
        .when(m == 0, F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / m)
    )
    return out.select("model", "id", "cluster", "a", "b", s.alias("s"))


def _means(left: DataFrame, right: DataFrame, cols: Sequence[str], tile_rows: int, nl: int, nr: int) -> DataFrame:
    """Mean silhouette of the ``left`` points under each labelling: model, silhouette."""
    if nr > TILED_POINTS:
        return mean_silhouettes(left, right, cols, nr)
    return point_silhouettes(left, right, cols, tile_rows, nl, nr).groupBy("model").agg(F.avg("s").alias("silhouette"))


def _prepare(clustered: DataFrame, key: str, cols: Sequence[str], label_cols: Sequence[str] = ("cluster",)) -> DataFrame:
    return clustered.select(
        F.col(key).cast("long").alias("id"), F.array(*[F.col(c).cast("int") for c in label_cols]).alias("labs"), *cols
    )


def silhouette_many(
    clustered: DataFrame,
    label_cols: Sequence[str],
    key: str = "CustomerID",
    cols: Sequence[str] = Z_COLUMNS,
    tile_rows: int = DEFAULT_TILE_ROWS,
) -> list[float | None]:
    """Exact mean silhouette of each labelling in ``label_cols``, from one tiled pass.

    A labelling with fewer than two clusters, or one cluster per point, has
    no silhouette (None).
    """
    points = _prepare(clustered, key, cols, label_cols)
    meta = clustered.agg(
        F.count(F.lit(1)).alias("n"), *[F.count_distinct(c).alias(f"c{i}") for i, c in enumerate(label_cols)]
    ).first()
    n = int(meta["n"])
    defined = [2 <= int(meta[f"c{i}"]) < n for i in range(len(label_cols))]
    if not any(defined):
        return [None] * len(label_cols)
    means = {r["model"]: r["silhouette"] for r in _means(points, points, cols, tile_rows, n, n).collect()}
    return [float(means[i]) if defined[i] and means.get(i) is not None else None for i in range(len(label_cols))]


def silhouette_score(
    clustered: DataFrame, key: str = "CustomerID", cols: Sequence[str] = Z_COLUMNS, tile_rows: int = DEFAULT_TILE_ROWS
) -> DataFrame:
    """One row: exact mean silhouette over all points, non-empty clusters, points.

    Null when there are fewer than two clusters or every point is its own cluster.
    """
    points = _prepare(clustered, key, cols)
    meta = clustered.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("cluster").alias("c")).first()
    n, c = int(meta["n"]), int(meta["c"])
    spark = clustered.sparkSession
    if c < 2 or c >= n:
        return spark.createDataFrame([(None, c, n)], "silhouette double, clusters int, customers bigint")
    return _means(points, points, cols, tile_rows, n, n).select(
        "silhouette", F.lit(c).cast("int").alias("clusters"), F.lit(n).cast("bigint").alias("customers")
    )


def silhouette_value(clustered: DataFrame, key: str = "CustomerID", cols: Sequence[str] = Z_COLUMNS) -> float | None:
    """The exact silhouette as a Python number (None when undefined)."""
    return silhouette_score(clustered, key, cols).first()["silhouette"]


def silhouette_sampled(
    clustered: DataFrame,
    key: str = "CustomerID",
    cols: Sequence[str] = Z_COLUMNS,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 42,
    tile_rows: int = DEFAULT_TILE_ROWS,
) -> DataFrame:
    """Silhouette from at most ``sample_size`` points scored against all points.

    The sample is the points with the smallest seeded hash of their id, so
    it is uniform and the same on every run. At or below the sample size the
    exact score is returned. One row: silhouette, sampled, customers.
    """
    points = _prepare(clustered, key, cols)
    meta = clustered.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("cluster").alias("c")).first()
    n, c = int(meta["n"]), int(meta["c"])
    spark = clustered.sparkSession
    schema = "silhouette double, sampled boolean, customers bigint"
    if c < 2 or c >= n:
        return spark.createDataFrame([(None, n > sample_size, n)], schema)
    if n <= sample_size:
        means = _means(points, points, cols, tile_rows, n, n)
        sampled = False
    else:
        sample = points.withColumn("_h", F.xxhash64("id", F.lit(seed))).orderBy("_h", "id").limit(sample_size).drop("_h")
        means = _means(sample, points, cols, tile_rows, sample_size, n)
        sampled = True
    return means.select(
        "silhouette", F.lit(sampled).alias("sampled"), F.lit(n).cast("bigint").alias("customers")
    )
