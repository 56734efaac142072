"""Cluster profiles, ranks, names and orders on small made-up customers."""

from __future__ import annotations

import pytest
from retailseg.plans import segmentation

CUSTOMERS = "CustomerID long, Recency double, Frequency double, Monetary double, cluster int, segment_name string"


@pytest.fixture()
def customers(spark):
    rows = [
        (1, 1.0, 9.0, 1.0, 0, "A"),
        (2, 2.0, 9.0, 2.0, 0, "A"),
        (3, 3.0, 9.0, 3.0, 0, "A"),
        (4, 10.0, 9.0, 10.0, 0, "A"),
        (4, 50.0, None, 2.5, 1, "B"),
        (5, 60.0, 1.0, 2.5, 1, "B"),
        (6, 7.0, None, None, 2, None),
        (7, 7.0, 1.0, 8.0, None, "C"),
    ]
    return spark.createDataFrame(rows, CUSTOMERS)


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("fm_only", [False, True])
def test_a_stored_model_scores_its_customers_alike(spark, tmp_path, fm_only):
    data = [(i, float(i * i % 97), float(1 + i % 13), float(i * 37 % 1009), "UK") for i in range(60)]
    rfm = spark.createDataFrame(data, "CustomerID long, Recency double, Frequency double, Monetary double, country string")
    fitted = segmentation.segment(rfm, 3, method="deterministic", fm_only=fm_only)
    segmentation.write_model(spark, fitted, str(tmp_path))
    again = segmentation.score_with_model(rfm, segmentation.load_model(spark, str(tmp_path)))
    columns = ["CustomerID", "cluster", "segment_name"]
    assert rows(again.select(columns)) == rows(fitted.scored.select(columns))
