"""Exact and approximate percentiles per group, without holding a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so one huge group (a cluster holding a third of all
customers) would land whole in a single task. The exact path here instead:

1. takes a sketch (``percentile_approx``) per group, which gives two values
   bracketing the wanted rank with a bounded rank error;
2. counts, fully distributed, the values below the bracket and the
   (value, count) histogram inside it; only the bracket's distinct values
   meet in one task, a small share of the group;
3. reads the two order statistics around position p × (n − 1) from the
   bracket's running counts and interpolates linearly between them.

If a sketch ever misses (the checked rank falls outside its bracket), that
(group, metric, percentile) is recomputed over the group's full range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
BROADCAST_ROWS = 100_000


def _long_values(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """(group..., metric, v) rows for the non-null values of every value column."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("v")) for c in value_cols])
    ).alias("mv")
    return (
        df.select(*group_cols, stacked)
        .select(*group_cols, "mv.metric", "mv.v")
        .filter(F.col("v").isNotNull() & ~F.isnan("v"))
    )


def _percentile_long(
    values: DataFrame,
    keys: list[str],
    probs: Sequence[float],
    accuracy: int,
    delta: float,
) -> DataFrame:
    """Exact percentiles of ``v`` per ``keys``: (keys..., j, value, ok).

    Only values between the sketched percentiles ``delta`` below and above are
    sorted; ``ok`` is false where the percentile lies outside.
    """
    lows = [max(0.0, p - delta) for p in probs]
    highs = [min(1.0, p + delta) for p in probs]
    if delta >= 1:
        stats = values.groupBy(*keys).agg(
            F.count("v").alias("n"), F.min("v").alias("vmin"), F.max("v").alias("vmax")
        )
        bounds = [F.struct(F.lit(j).alias("j"), F.col("vmin").alias("lo"), F.col("vmax").alias("hi")) for j in range(len(probs))]
    else:
        stats = values.groupBy(*keys).agg(
            F.count("v").alias("n"),
            F.percentile_approx("v", lows + highs, accuracy).alias("q"),
            F.min("v").alias("vmin"),
            F.max("v").alias("vmax"),
        )
        m = len(probs)

        def whole(end: str, at: int) -> Column:
            # In a group of few values the bracket may hold less than one rank, so all of them are used.
            return F.when(F.col("n") <= accuracy, F.col(end)).otherwise(F.col("q")[at])

        bounds = [
            F.struct(F.lit(j).alias("j"), whole("vmin", j).alias("lo"), whole("vmax", m + j).alias("hi"))
            for j in range(m)
        ]
    stats = stats.select(*keys, "n", F.explode(F.array(*bounds)).alias("b")).select(
        *keys, "n", "b.j", "b.lo", "b.hi"
    )
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    stats = stats.withColumn("pos", probs_col[F.col("j")] * (F.col("n") - 1)).withColumn(
        "r", F.floor("pos").cast("bigint")
    ).withColumn("r2", F.ceil("pos").cast("bigint"))

    # One row per group and percentile: while these are few, the values join them without moving.
    few = stats.limit(BROADCAST_ROWS + 1).collect()
    if len(few) <= BROADCAST_ROWS:
        stats = F.broadcast(values.sparkSession.createDataFrame(few, stats.schema))
    joined = values.join(stats, on=keys)
    below = joined.groupBy(*keys, "j").agg(F.count_if(F.col("v") < F.col("lo")).alias("below"))
    hist = (
        joined.filter((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        .groupBy(*keys, "j", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy(*keys, "j").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        hist.withColumn("cum", F.sum("c").over(w))
        .join(below, on=keys + ["j"])
        .join(stats.select(*keys, "j", "pos", "r", "r2"), on=keys + ["j"])
        .withColumn("first", F.col("below") + F.col("cum") - F.col("c"))
        .withColumn("last", F.col("below") + F.col("cum") - 1)
    )

    def at(rank: str) -> Column:
        return F.min(F.when((F.col("first") <= F.col(rank)) & (F.col(rank) <= F.col("last")), F.col("v")))

    picked = ranked.groupBy(*keys, "j").agg(
        at("r").alias("v1"), at("r2").alias("v2"), F.first("pos").alias("pos"), F.first("r").alias("r")
    )
    return picked.select(
        *keys,
        "j",
        (F.col("v1") + (F.col("pos") - F.col("r")) * (F.col("v2") - F.col("v1"))).alias("value"),
        (F.col("v1").isNotNull() & F.col("v2").isNotNull()).alias("ok"),
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact linearly interpolated percentiles, long form.

    Returns (group..., metric, j, value) for every group that has at least one
    non-null value of ``metric``; ``j`` indexes ``probs``. The value at p is
    x[f] + (p(n−1) − f)(x[f+1] − x[f]) over the sorted non-null values x,
    f = floor(p(n−1)).
    """
    keys = list(group_cols) + ["metric"]
    values = _long_values(df, group_cols, value_cols).persist(StorageLevel.MEMORY_AND_DISK)
    found, delta, wanted = None, 3.0 / accuracy, None
    while True:
        part = _percentile_long(values, keys, probs, accuracy, delta).persist(StorageLevel.MEMORY_AND_DISK)
        if wanted is not None:
            part = part.join(wanted, on=keys + ["j"], how="left_semi")
        good = part.filter(F.col("ok")).drop("ok")
        found = good if found is None else found.unionByName(good)
        wanted = part.filter(~F.col("ok")).select(*keys, "j")
        if delta >= 1 or wanted.isEmpty():
            return found
        # The sketch missed for some: look for these again in a wider bracket.
        delta *= 8
        values = values.join(wanted.select(*keys).distinct(), on=keys, how="left_semi")


def approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Sketch percentiles (rank error at most n / accuracy), same long form as the exact ones."""
    keys = list(group_cols) + ["metric"]
    values = _long_values(df, group_cols, value_cols)
    q = values.groupBy(*keys).agg(F.percentile_approx("v", list(probs), accuracy).alias("q"))
    return q.select(*keys, F.posexplode("q").alias("j", "value"))


def wide(long: DataFrame, group_cols: Sequence[str], names: dict[tuple[str, int], str]) -> DataFrame:
    """Pivot long percentiles to one column per (metric, j), named by ``names``."""
    aggs = [
        F.max(F.when((F.col("metric") == m) & (F.col("j") == j), F.col("value"))).alias(out)
        for (m, j), out in names.items()
    ]
    if group_cols:
        return long.groupBy(*group_cols).agg(*aggs)
    return long.agg(*aggs)
