"""Segmentation jobs: features, k-means, model selection, naming and the stored model.

The customer table is staged once (written and read back) so the many small
clustering jobs that follow read a compact stored table instead of
re-running the cleaning plan; the scaled points are checkpointed to the
shared folder for the same reason. Only scaler statistics, k centroids and
per-k scores ever reach the driver.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailseg.operators import cleaning as C
from retailseg.operators import features as FT
from retailseg.operators import kmeans as KM
from retailseg.operators import rfm as R
from retailseg.operators import segments as SG
from retailseg.operators import silhouette as SL
from retailseg.plans import tables as T
from retailseg.sources import files as FS

SCORED_TABLE = "customers_rfm_scored"
MODEL_DIR = "model"
K_RANGE = tuple(range(2, 11))
FALLBACK_K = 4
ALL_LOGGED = (True, True, True)
SCORED_COLUMNS = ("CustomerID", "Recency", "Frequency", "Monetary", "country", "cluster", "segment_name")


def stage(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (under ``out_dir`` or the shared folder) and read it back."""
    spark = df.sparkSession
    path = os.path.join(out_dir, name) if out_dir else T.output_dir(spark, name)
    FS.write_parquet(df, path)
    return spark.read.parquet(path)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer RFM of the CSV extract's clean lines, conformed for segmentation and staged."""
    return stage(FT.conform_rfm(R.build_rfm(T.clean_invoice_lines(spark, data_dir))), "rfm")


@dataclass
class Features:
    """Scaled points (checkpointed), the statistics that scaled them and whether each feature was logged before."""

    points: DataFrame
    stats: FT.ScalerStats
    logged: tuple[bool, ...] = ALL_LOGGED


def scaled_features(rfm: DataFrame, fm_only: bool = False) -> Features:
    """log(1 + x) of R, F, M (of F and M only with ``fm_only``), standardised."""
    logged = (False, True, True) if fm_only else ALL_LOGGED
    feats = FT.log_features(rfm, logged=logged)
    scaled, stats = FT.standardize(feats)
    return Features(KM.materialize(scaled), stats, logged)


@dataclass
class Segmentation:
    """A fitted segmentation: labelled customers, its model parts and its quality."""

    scored: DataFrame
    assigned: DataFrame
    stats: FT.ScalerStats
    centroids: KM.Centroids
    names: DataFrame
    k: int
    silhouette: float | None = None
    logged: tuple[bool, ...] = ALL_LOGGED


def _fit(points: DataFrame, k: int, method: str, seed: int, n_init: int) -> tuple[DataFrame, KM.Centroids]:
    if method == "deterministic":
        return KM.deterministic_kmeans(points, k)
    assigned, cents, _ = KM.fit_kmeans(points, k, seed=seed, n_init=n_init)
    return assigned, cents


def fit_all_k(
    points: DataFrame, ks=K_RANGE, method: str = "deterministic", seed: int = 42, n_init: int = 10
) -> dict[int, KM.Centroids]:
    """Centroids at every k, all models advancing in the same passes."""
    if method == "deterministic":
        return KM.deterministic_many(points, ks)
    return {k: fit.centroids for k, fit in KM.fit_many(points, ks, seed=seed, n_init=n_init).items()}


def labelled_by_k(points: DataFrame, fits: dict[int, KM.Centroids]) -> DataFrame:
    """The points with one cluster column ``cluster_k`` per fitted k (narrow projection)."""
    cols = [KM.nearest_centroid(c)["cluster"].cast("int").alias(f"cluster_{k}") for k, c in fits.items()]
    return points.select("*", *cols)


def segment(
    rfm: DataFrame,
    k: int = 4,
    method: str = "seeded",
    seed: int = 42,
    n_init: int = 10,
    fm_only: bool = False,
    naming: str = "ranks",
    features: Features | None = None,
    centroids: KM.Centroids | None = None,
) -> Segmentation:
    """Cluster the customers and name the clusters.

    ``method`` is 'seeded' (lowest cost of ``n_init`` seeded fits) or
    'deterministic' (band start, ten mean-update steps). ``naming`` is
    'ranks' (median ranks, four names) or 'score' (five score tiers).
    Given ``centroids`` (an earlier fit), customers are only assigned.
    """
    feats = features or scaled_features(rfm, fm_only)
    if centroids is None:
        assigned, cents = _fit(feats.points, k, method, seed, n_init)
    else:
        cents = list(centroids)
        assigned = KM.assign(feats.points, cents)
    assigned = KM.materialize(assigned)
    labels = rfm.join(assigned.select("CustomerID", "cluster"), "CustomerID")
    if naming == "score":
        names = SG.name_clusters_by_score(assigned).select("cluster", "segment_name")
    else:
        names = SG.segment_names_by_cluster(labels)
    names = stage(names, "names")
    scored = SG.label_customers(labels, names).select(*SCORED_COLUMNS)
    return Segmentation(scored, assigned, feats.stats, cents, names, k, logged=feats.logged)


def with_silhouette(seg: Segmentation) -> Segmentation:
    seg.silhouette = SL.silhouette_value(seg.assigned)
    return seg


def score_fits(points: DataFrame, fits: dict[int, KM.Centroids]) -> list[tuple[int, float | None]]:
    """Exact silhouette of every fit, all labellings scored in one tiled pass."""
    labelled = KM.materialize(labelled_by_k(points, fits))
    scores = SL.silhouette_many(labelled, [f"cluster_{k}" for k in fits])
    return list(zip(fits, scores))


def sweep_k(points: DataFrame, ks=K_RANGE, method: str = "deterministic", seed: int = 42, n_init: int = 10) -> list[tuple[int, float | None]]:
    """Exact silhouette of the fit at every k."""
    return score_fits(points, fit_all_k(points, ks, method, seed, n_init))


def choose_k(scores: list[tuple[int, float | None]]) -> int | None:
    """Highest score, smallest k on a tie; null scores never win."""
    valid = [(s, k) for k, s in scores if s is not None]
    if not valid:
        return None
    best = max(s for s, _ in valid)
    return min(k for s, k in valid if s == best)


def k_table(spark: SparkSession, scores: list[tuple[int, float | None]]) -> DataFrame:
    chosen = choose_k(scores)
    rows = [(k, s, k == chosen) for k, s in scores]
    return spark.createDataFrame(rows, "k int, silhouette double, chosen boolean")


# -- model tables ---------------------------------------------------------------------------


def write_model(spark: SparkSession, seg: Segmentation, folder: str) -> None:
    """Scaler statistics with the logged features, centroids and names as three small Parquet tables."""
    logged = F.create_map(*(F.lit(x) for pair in zip(seg.stats.columns, seg.logged, strict=True) for x in pair))
    scaler = FT.scaler_table(spark, seg.stats).withColumn("logged", logged[F.col("feature")])
    FS.write_parquet(scaler, os.path.join(folder, "scaler"))
    FS.write_parquet(KM.centroid_table(spark, seg.centroids), os.path.join(folder, "centroids"))
    FS.write_parquet(seg.names.select("cluster", "segment_name"), os.path.join(folder, "names"))


@dataclass
class StoredModel:
    stats: FT.ScalerStats
    centroids: KM.Centroids
    names: DataFrame
    logged: tuple[bool, ...]


def load_model(spark: SparkSession, folder: str) -> StoredModel:
    """Read a stored model back (k + 3 small rows reach the driver)."""
    sc = spark.read.parquet(os.path.join(folder, "scaler")).collect()
    by = {r["feature"]: r for r in sc}
    cols = FT.LOG_COLUMNS
    stats = FT.ScalerStats(cols, tuple(by[c]["mean"] for c in cols), tuple(by[c]["std"] for c in cols))
    cents = sorted(spark.read.parquet(os.path.join(folder, "centroids")).collect(), key=lambda r: r["cluster"])
    centroids = [(r["c_recency"], r["c_frequency"], r["c_monetary"]) for r in cents]
    names = spark.read.parquet(os.path.join(folder, "names"))
    return StoredModel(stats, centroids, names, tuple(by[c]["logged"] for c in cols))


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model, one row per cluster: centroid, name and the scaler statistics."""
    m = load_model(spark, folder)
    cents = spark.read.parquet(os.path.join(folder, "centroids"))
    return cents.join(m.names, "cluster", "left").select(
        F.col("cluster").cast("int"),
        F.array("c_recency", "c_frequency", "c_monetary").alias("centroid"),
        "segment_name",
        F.array(*[F.lit(float(v)) for v in m.stats.mean]).alias("feature_mean"),
        F.array(*[F.lit(float(v)) for v in m.stats.std]).alias("feature_std"),
    )


def score_with_model(rfm: DataFrame, model: StoredModel) -> DataFrame:
    """Label customers with a stored model: its statistics, nearest stored centroid, stored name."""
    feats = FT.log_features(rfm, logged=model.logged)
    scaled = FT.apply_scaler(feats, model.stats)
    assigned = KM.assign(scaled, model.centroids).select("CustomerID", "cluster")
    labelled = rfm.join(assigned, "CustomerID")
    return SG.label_customers(labelled, model.names)


# -- reports ---------------------------------------------------------------------------------


def summary_table(spark: SparkSession, customers: int, k: int, silhouette: float | None, scores=None) -> DataFrame:
    """One-row model summary; ``scores``, when several k were tried, adds the silhouette of each."""
    sil = F.bround(F.lit(silhouette).cast("double"), 3)
    head = spark.range(1).select(
        F.lit(customers).cast("bigint").alias("customers"), F.lit(k).cast("int").alias("k"), sil.alias("silhouette")
    )
    if scores:
        by_k = F.create_map(*(F.lit(x).cast(t) for k_tried, s in scores for x, t in ((k_tried, "int"), (s, "double"))))
        head = head.withColumn("silhouette_by_k", by_k)
    return head


def write_reports(seg: Segmentation, base: str, scores=None) -> None:
    """Scored table, model tables, segment sizes, medians and the model summary under ``base``."""
    spark = seg.scored.sparkSession
    FS.write_parquet(seg.scored, os.path.join(base, SCORED_TABLE))
    scored = spark.read.parquet(os.path.join(base, SCORED_TABLE))
    write_model(spark, seg, os.path.join(base, MODEL_DIR))
    FS.write_parquet(SG.segment_sizes(scored), os.path.join(base, "segment_sizes"))
    FS.write_parquet(SG.segment_medians(scored), os.path.join(base, "segment_medians"))
    n = scored.count()
    FS.write_parquet(summary_table(spark, n, seg.k, seg.silhouette, scores), os.path.join(base, "model_summary"))


# -- registered jobs -------------------------------------------------------------------------


def log_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.log_features(customer_rfm(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Z-scored log features; the means and deviations are stored as a model table."""
    base = T.output_dir(spark, "scaler", out_dir)
    feats = scaled_features(customer_rfm(spark, data_dir))
    FS.write_parquet(FT.scaler_table(spark, feats.stats), os.path.join(base, "scaler"))
    return feats.points


def log_features_fm(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaled_features(customer_rfm(spark, data_dir), fm_only=True).points


def deterministic_kmeans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reproducible k = 4 clustering; the final centroids are stored as a table."""
    base = T.output_dir(spark, "kmeans", out_dir)
    feats = scaled_features(customer_rfm(spark, data_dir))
    assigned, cents = KM.deterministic_kmeans(feats.points, 4)
    FS.write_parquet(KM.centroid_table(spark, cents), os.path.join(base, "centroids"))
    return assigned.select("CustomerID", "cluster", "distance")


def fit_kmeans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lowest-cost of ten seeded k = 4 fits: centroid, members and cost per cluster."""
    base = T.output_dir(spark, "kmeans", out_dir)
    feats = scaled_features(customer_rfm(spark, data_dir))
    assigned, cents, _ = KM.fit_kmeans(feats.points, 4, seed=42, n_init=10)
    table = KM.centroid_table(spark, cents)
    FS.write_parquet(table, os.path.join(base, "centroids"))
    per = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"), F.sum(F.col("distance") * F.col("distance")).alias("cost")
    )
    return table.join(per, "cluster", "left").select(
        "cluster", "c_recency", "c_frequency", "c_monetary",
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
    )


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of the reproducible clustering's centroids, with unscaled RFM kept."""
    rfm = customer_rfm(spark, data_dir)
    feats = scaled_features(rfm)
    _, cents = KM.deterministic_kmeans(feats.points, 4)
    near = KM.assign(feats.points, cents).select("CustomerID", "cluster")
    return rfm.join(near, "CustomerID").select("CustomerID", "Recency", "Frequency", "Monetary", "country", "cluster")


def _deterministic_assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = scaled_features(customer_rfm(spark, data_dir))
    assigned, _ = KM.deterministic_kmeans(feats.points, 4)
    return assigned


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return SL.silhouette_score(_deterministic_assigned(spark, data_dir))


def silhouette_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return SL.silhouette_sampled(_deterministic_assigned(spark, data_dir), sample_size=SL.SAMPLE_SIZE)


def select_k_by_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = scaled_features(customer_rfm(spark, data_dir))
    return k_table(spark, sweep_k(feats.points))


def select_k_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = scaled_features(customer_rfm(spark, data_dir))
    scores = sweep_k(feats.points)
    k = choose_k(scores)
    if k is None:
        return spark.createDataFrame([(FALLBACK_K, None, True)], "chosen_k int, silhouette double, fell_back boolean")
    return spark.createDataFrame([(k, dict(scores)[k], False)], "chosen_k int, silhouette double, fell_back boolean")


def segment_customers_deterministic(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment(customer_rfm(spark, data_dir), 4, method="deterministic").scored


def name_clusters_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.name_clusters_by_score(_deterministic_assigned(spark, data_dir))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, k and silhouette (3 places) of the reproducible k = 4 segmentation."""
    seg = with_silhouette(segment(customer_rfm(spark, data_dir), 4, method="deterministic"))
    return summary_table(spark, seg.scored.count(), 4, seg.silhouette)


def segment_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 4, silhouette: bool = False
) -> DataFrame:
    """Four named segments from the lowest-cost of ten seeded k-means fits; reports stored.

    The stored summary has the exact silhouette only on request: its cost grows
    with the square of the number of customers.
    """
    base = T.output_dir(spark, "segments", out_dir)
    seg = segment(customer_rfm(spark, data_dir), k)
    write_reports(with_silhouette(seg) if silhouette else seg, base)
    return spark.read.parquet(os.path.join(base, SCORED_TABLE))


def _auto_k(rfm: DataFrame, fm_only: bool, naming: str, fallback: bool) -> tuple[Segmentation, list]:
    feats = scaled_features(rfm, fm_only)
    fits = fit_all_k(feats.points, K_RANGE, method="seeded")
    scores = score_fits(feats.points, fits)
    k = choose_k(scores)
    if k is None:
        if not fallback:
            raise ValueError("no number of clusters has a silhouette")
        k = FALLBACK_K
    seg = segment(rfm, k, features=feats, naming=naming, centroids=fits[k])
    seg.silhouette = dict(scores)[k]
    return seg, scores


def segment_customers_auto_k(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Segments at the k from 2 to 10 with the best silhouette; each k's score recorded."""
    base = T.output_dir(spark, "segments-auto", out_dir)
    seg, scores = _auto_k(customer_rfm(spark, data_dir), fm_only=False, naming="ranks", fallback=False)
    write_reports(seg, base, scores)
    FS.write_parquet(k_table(spark, scores), os.path.join(base, "silhouette_by_k"))
    scored = spark.read.parquet(os.path.join(base, SCORED_TABLE))
    return scored.select(
        *SCORED_COLUMNS, F.lit(seg.k).cast("int").alias("chosen_k"), F.lit(seg.silhouette).cast("double").alias("silhouette")
    )


def segment_customers_documented(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Documented variant: log of F and M only, k by silhouette with fallback, score tiers."""
    base = T.output_dir(spark, "segments-documented", out_dir)
    seg, scores = _auto_k(customer_rfm(spark, data_dir), fm_only=True, naming="score", fallback=True)
    write_reports(seg, base, scores)
    FS.write_parquet(k_table(spark, scores), os.path.join(base, "silhouette_by_k"))
    scored = spark.read.parquet(os.path.join(base, SCORED_TABLE))
    return scored.select("CustomerID", "cluster", "segment_name", F.lit(seg.k).cast("int").alias("chosen_k"))


def save_segmentation_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, store the model tables, reload them and check that they re-score identically."""
    base = T.output_dir(spark, "model", out_dir)
    rfm = customer_rfm(spark, data_dir)
    seg = segment(rfm, 4)
    folder = os.path.join(base, MODEL_DIR)
    write_model(spark, seg, folder)
    rescored = score_with_model(rfm, load_model(spark, folder))
    diff = rescored.select("CustomerID", "cluster", "segment_name").exceptAll(
        seg.scored.select("CustomerID", "cluster", "segment_name")
    )
    if diff.limit(1).count():
        raise AssertionError("the stored segmentation model does not re-score its own customers identically")
    return model_rows(spark, folder)


def score_new_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Legacy-export customers scored with the model stored from the CSV extract's fit."""
    base = T.output_dir(spark, "model", out_dir)
    folder = os.path.join(base, MODEL_DIR)
    write_model(spark, segment(customer_rfm(spark, data_dir), 4), folder)
    legacy_clean = C.clean_typed(T.legacy_typed(spark, data_dir))
    rfm = stage(FT.conform_rfm(R.build_rfm(legacy_clean)), "legacy-rfm")
    out = score_with_model(rfm, load_model(spark, folder))
    return out.select("CustomerID", "Recency", "Frequency", "Monetary", "cluster", "segment_name")
