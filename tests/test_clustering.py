"""K-means and silhouette against straightforward NumPy computations on small point sets."""

import numpy as np
import pytest

from retailseg.operators import distance_sums
from retailseg.operators import kmeans as KM
from retailseg.operators import silhouette as SL

COLS = ("z_recency", "z_frequency", "z_monetary")


def points(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    centers = np.array([[0, 0, 0], [4, 4, 0], [0, 4, 4], [4, 0, 4]], dtype=float)
    x = np.vstack([centers[i % 4] + rng.normal(0, 0.7, 3) for i in range(n)])
    x[5] = x[6]  # a repeated point
    rows = [(int(i + 1), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "CustomerID long, z_recency double, z_frequency double, z_monetary double"), x


def brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in np.unique(labels) if c != labels[i])
        m = max(a, b)
        s[i] = 0.0 if m == 0 else (b - a) / m
    return s.mean()


def test_assignment_is_nearest_with_lowest_id_on_ties(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, 0.0), (2, 1.0, 0.0, 0.0)], "CustomerID long, z_recency double, z_frequency double, z_monetary double")
    got = {r["CustomerID"]: r["cluster"] for r in KM.assign(df, [(2.0, 0.0, 0.0), (0.0, 0.0, 0.0), (1.0, 0.0, 0.0)]).collect()}
    assert got == {1: 1, 2: 2}
    tie = KM.assign(df.filter("CustomerID = 1"), [(1.0, 0.0, 0.0), (-1.0, 0.0, 0.0)]).first()
    assert tie["cluster"] == 0


def test_deterministic_kmeans_matches_numpy(spark):
    df, x = points(spark)
    assigned, cents = KM.deterministic_kmeans(df, k=4, steps=10)
    # the same algorithm in NumPy: bands of s = zF + zM - zR by interpolated percentiles, ten updates
    s = np.round(x[:, 1] + x[:, 2] - x[:, 0], 9)
    cuts = np.percentile(s, [100 * j / 4 for j in range(1, 4)])
    band = (s[:, None] > cuts[None, :]).sum(1)
    c = np.array([x[band == j].mean(0) for j in range(4)])
    for _ in range(10):
        lab = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
        c = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(4)])
    np.testing.assert_allclose(np.array(cents), c, atol=1e-9)
    lab = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
    got = dict((r["CustomerID"], r["cluster"]) for r in assigned.collect())
    assert [got[i + 1] for i in range(len(x))] == list(lab)


def test_fit_kmeans_laws(spark):
    df, x = points(spark, n=200, seed=5)
    assigned, cents, cost = KM.fit_kmeans(df, k=4, seed=42, n_init=3)
    lab = np.array([r["cluster"] for r in assigned.orderBy("CustomerID").collect()])
    c = np.array(cents)
    assert sorted(set(lab)) == [0, 1, 2, 3]
    for j in range(4):
        np.testing.assert_allclose(x[lab == j].mean(0), c[j], atol=1e-6)
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    assert (d[np.arange(len(x)), lab] <= d.min(1) + 1e-9).all()
    assert cost == pytest.approx(d.min(1).sum(), rel=1e-9)
    _, det_cents = KM.deterministic_kmeans(df, 4)
    assert cost <= KM.clustering_cost(KM.assign(df, det_cents)) * 1.02


@pytest.mark.parametrize("tile_rows", [2048, 37])
def test_exact_silhouette_matches_brute_force(spark, tile_rows):
    df, x = points(spark, n=250, seed=11)
    assigned, _ = KM.deterministic_kmeans(df, 4)
    lab = np.array([r["cluster"] for r in assigned.orderBy("CustomerID").collect()])
    got = SL.silhouette_score(assigned, tile_rows=tile_rows).first()
    assert got["silhouette"] == pytest.approx(brute_silhouette(x, lab), abs=1e-9)
    assert got["clusters"] == 4 and got["customers"] == 250


def test_silhouette_singleton_cluster_and_undefined_cases(spark):
    rows = [(1, 0.0, 0.0, 0.0, 0), (2, 0.1, 0.0, 0.0, 0), (3, 5.0, 0.0, 0.0, 1)]
    df = spark.createDataFrame(rows, "CustomerID long, z_recency double, z_frequency double, z_monetary double, cluster int")
    x = np.array([r[1:4] for r in rows])
    got = SL.silhouette_score(df, tile_rows=2).first()["silhouette"]
    assert got == pytest.approx(brute_silhouette(x, np.array([0, 0, 1])), abs=1e-12)
    one = SL.silhouette_score(df.withColumn("cluster", df["cluster"] * 0)).first()
    assert one["silhouette"] is None


def test_sampled_silhouette_is_exact_at_or_below_sample_size(spark):
    df, x = points(spark, n=120, seed=2)
    assigned, _ = KM.deterministic_kmeans(df, 3)
    exact = SL.silhouette_score(assigned).first()["silhouette"]
    small = SL.silhouette_sampled(assigned, sample_size=1000).first()
    assert small["sampled"] is False and small["silhouette"] == pytest.approx(exact, abs=1e-12)
    est = SL.silhouette_sampled(assigned, sample_size=60, tile_rows=16).first()
    assert est["sampled"] is True and abs(est["silhouette"] - exact) < 0.1


def test_silhouette_of_many_points_equals_that_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(SL, "TILED_POINTS", 1000)
    monkeypatch.setattr(distance_sums, "LEAF_POINTS", 20)
    df, x = points(spark, n=1500, seed=8)
    assigned, _ = KM.deterministic_kmeans(df, 4)
    lab = np.array([r["cluster"] for r in assigned.orderBy("CustomerID").collect()])
    exact = brute_silhouette(x, lab)
    assert SL.silhouette_score(assigned).first()["silhouette"] == pytest.approx(exact, abs=1e-7)
    assert SL.silhouette_many(assigned, ["cluster"]) == pytest.approx([exact], abs=1e-7)
    est = SL.silhouette_sampled(assigned, sample_size=700).first()
    assert est["sampled"] is True and abs(est["silhouette"] - exact) < 0.05


def test_leaf_cubes_are_small_where_most_points_lie(spark, monkeypatch):
    monkeypatch.setattr(distance_sums, "LEAF_POINTS", 100)
    x = np.random.default_rng(3).uniform(0, 0.05, (2000, 3))
    x[0] = 0.99
    depth = distance_sums._leaf_depth(spark.createDataFrame(x.tolist(), "x double, y double, z double"))
    _, sizes = np.unique((x * 2**depth).astype(int), axis=0, return_counts=True)
    assert depth > 4 and (sizes**2).sum() / len(x) <= 100
