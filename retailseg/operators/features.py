"""Clustering features: log transform and standardisation of RFM values.

Both are narrow projections. Standardisation needs three means and three
population deviations, which one global aggregate (partial sums combined
map-side) returns to the driver as six numbers; they are then applied as
literals, so the scaled table is again a plain projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailseg.functions import aliases as A

RFM_COLUMNS = ("Recency", "Frequency", "Monetary")
LOG_COLUMNS = ("log_recency", "log_frequency", "log_monetary")
Z_COLUMNS = ("z_recency", "z_frequency", "z_monetary")


class FeatureError(ValueError):
    """A feature value cannot be transformed or is missing."""


def conform_rfm(rfm: DataFrame) -> DataFrame:
    """Rename the customer RFM table to CustomerID, Recency, Frequency, Monetary.

    Exact-name renames; other columns pass through. A required column that is
    still missing afterwards fails with an error naming it.
    """
    renames = {k: v for k, v in A.RFM_RENAMES.items() if k in rfm.columns}
    if "customer_id" in rfm.columns and "CustomerID" not in rfm.columns:
        renames["customer_id"] = "CustomerID"
    out = rfm.withColumnsRenamed(renames)
    missing = [c for c in A.RFM_REQUIRED if c not in out.columns]
    if missing:
        raise A.MissingColumnsError(
            f"customer RFM table: missing required columns {missing}; found columns {rfm.columns}"
        )
    return out


def _checked_log1p(c: str, key: str) -> F.Column:
    x = F.col(c).cast("double")
    return F.when(
        x <= -1,
        F.raise_error(F.concat(F.lit(f"{c} of customer "), F.col(key).cast("string"), F.lit(" is -1 or below; it has no logarithm"))),
    ).otherwise(F.log1p(x))


def log_features(
    rfm: DataFrame, columns: Sequence[str] = RFM_COLUMNS, key: str = "CustomerID", logged: Sequence[bool] | None = None
) -> DataFrame:
    """ln(1 + x) of each RFM column (as double), one row per customer.

    ``logged`` switches the log off per column (the value is kept linear).
    A value of -1 or below fails the job with an error naming the customer.
    """
    logged = list(logged) if logged is not None else [True] * len(columns)
    out = []
    for c, name, lg in zip(columns, LOG_COLUMNS, logged):
        out.append((_checked_log1p(c, key) if lg else F.col(c).cast("double")).alias(name))
    return rfm.select(key, *out)


@dataclass(frozen=True)
class ScalerStats:
    """Means and population deviations of the features; a zero deviation is kept as 1."""

    columns: tuple[str, ...]
    mean: tuple[float, ...]
    std: tuple[float, ...]

    def as_rows(self) -> list[tuple[str, float, float]]:
        return list(zip(self.columns, self.mean, self.std))


def fit_scaler(features: DataFrame, columns: Sequence[str] = LOG_COLUMNS) -> ScalerStats:
    """Population mean and deviation of each feature, in one aggregate pass.

    A null feature fails with an error giving how many values are missing.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"), F.count_if(F.col(c).isNull()).alias(f"n_{c}")]
    row = features.agg(*aggs).first()
    nulls = {c: row[f"n_{c}"] for c in columns if row[f"n_{c}"]}
    if nulls:
        raise FeatureError(f"null feature values, cannot standardise: {nulls}")
    means = tuple(float(row[f"m_{c}"]) if row[f"m_{c}"] is not None else 0.0 for c in columns)
    stds = tuple(
        float(row[f"s_{c}"]) if row[f"s_{c}"] not in (None, 0.0) else 1.0 for c in columns
    )
    return ScalerStats(tuple(columns), means, stds)


def apply_scaler(
    features: DataFrame, stats: ScalerStats, out: Sequence[str] = Z_COLUMNS, keep: Sequence[str] = ("CustomerID",)
) -> DataFrame:
    """z = (x − mean) / deviation with the given statistics (a constant feature gives 0)."""
    zs = [
        ((F.col(c) - F.lit(m)) / F.lit(s)).alias(o)
        for c, m, s, o in zip(stats.columns, stats.mean, stats.std, out)
    ]
    return features.select(*keep, *zs)


def standardize(features: DataFrame, columns: Sequence[str] = LOG_COLUMNS) -> tuple[DataFrame, ScalerStats]:
    """Z-scores of the features over all customers, with the statistics used."""
    stats = fit_scaler(features, columns)
    return apply_scaler(features, stats), stats


def scaler_table(spark, stats: ScalerStats) -> DataFrame:
    """The scaler statistics as a small model table (feature, mean, std)."""
    return spark.createDataFrame(stats.as_rows(), "feature string, mean double, std double")
