"""Deliveries, cohorts, country revenue, segment moves and workbook conversion on small tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailseg.functions.percentiles import exact_percentiles
from retailseg.operators import history as H
from retailseg.operators import rfm as R
from retailseg.plans import history, jobs, segmentation
from retailseg.plans import tables as T
from retailseg.sources.workbooks import scan_workbooks


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_latest_deliveries(spark):
    one, two = dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 3)
    data = [("5", "a", one), (" 5", "b", two), ("5 ", "b", two), ("6", "c", one), (None, "d", one), (" ", "e", two), (None, "d", one)]
    lines = spark.createDataFrame(data, "InvoiceNo string, x string, loaded_at timestamp")
    assert rows(H.latest_deliveries(lines)) == sorted(data[1:], key=repr)
    assert rows(H.latest_deliveries(H.latest_deliveries(lines))) == sorted(data[1:], key=repr)


def test_cohorts_and_countries(spark):
    data = [(1, "2023-01-31", "FR", "2.5"), (1, "2023-02-01", "FR", "1"), (2, "2023-01-02", "fr", "4"), (2, "2023-01-03", None, "1"), (3, "2023-02-05", "FR", "7")]
    clean = spark.createDataFrame(data, "CustomerID long, d string, Country string, t string").select(
        "CustomerID", F.col("d").cast("timestamp_ntz").alias("InvoiceDate"), "Country", F.col("t").cast("decimal(37,8)").alias("LineTotal")
    )
    january, february = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    assert rows(H.cohort_retention(clean)) == [
        (january, 0, 2, 1.0, Decimal("7.5")), (january, 1, 1, 0.5, Decimal(1)), (february, 0, 1, 1.0, Decimal(7))
    ]
    assert rows(H.monthly_revenue_by_country(clean)) == [
        (january, "FR", Decimal("2.5")), (january, "fr", Decimal(4)), (february, "FR", Decimal(8))
    ]


def test_segment_migration(spark):
    schema = "CustomerID long, Segment string"
    old = spark.createDataFrame([(1, "A"), (1, "A"), (2, "A"), (3, "B"), (4, None), (5, "A")], schema)
    new = spark.createDataFrame([(1, "B"), (2, "A"), (2, "B"), (3, None), (4, "A"), (6, "A")], schema)
    assert rows(H.segment_migration(old, new)) == [("A", "B", 2)]


def test_workbooks_convert_whole_and_by_their_own_headers(spark, small_dir, out_dir):
    files = T.read_table(spark, small_dir, "branch_workbooks")
    lines = jobs.converted_lines(files, out_dir)
    positional = spark.read.parquet(f"{out_dir}/_positional")
    assert lines.count() == positional.where("position > 0").count() > 0
    # Later sheets go under the first one's header; the first ones must come out as read by name.
    columns = ["InvoiceNo", "StockCode", "Quantity", "UnitPrice", "CustomerID", "Country"]
    first = scan_workbooks(files).where("sheet = 'Year 2022'").select(columns)
    assert first.exceptAll(lines.select(columns)).count() == 0 < first.count()
    widest = max(len(spark.read.option("header", "true").csv(f).columns) for f in jobs.convert_workbooks(files, f"{out_dir}/again"))
    assert widest >= positional.agg(F.max(F.size("cells"))).first()[0]


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_exact_percentiles_with_ties_and_nulls(spark, accuracy):
    values = {g: np.round(np.random.default_rng(g).exponential(5, 700), g).tolist() for g in range(3)}
    data = [(g, v) for g, vs in values.items() for v in [*vs, None]]
    found = exact_percentiles(spark.createDataFrame(data, "g int, v double"), ["g"], ["v"], [0.0, 0.25, 0.5, 0.99], accuracy=accuracy)
    expected = {(g, j): float(np.percentile(v, 100 * p)) for g, v in values.items() for j, p in enumerate([0, 0.25, 0.5, 0.99])}
    assert {(r["g"], r["j"]): r["value"] for r in found.collect()} == pytest.approx(expected)


def test_customers_by_month_equal_figures_over_the_lines_so_far(spark):
    data = [(1, "5", "2023-01-31 23:00", 2), (1, "5", "2023-02-01 01:00", 3), (1, "6", "2023-04-09", 1), (2, "7", "2023-02-11", 4), (2, None, "2023-02-12", 4)]
    data += [(3, "8", "2023-04-30 12:00", 5), (3, "8", "2023-04-30 12:00", 5)]
    clean = spark.createDataFrame(data, "CustomerID long, InvoiceNo string, d string, t long").select(
        "CustomerID", "InvoiceNo", F.col("d").cast("timestamp_ntz").alias("InvoiceDate"), F.lit("FR").alias("Country"), F.col("t").cast("decimal(37,8)").alias("LineTotal")
    )
    expected = []
    for month, end in (("2023-01-01", "2023-02-01"), ("2023-02-01", "2023-03-01"), ("2023-04-01", "2023-05-01")):
        for r in R.build_rfm(clean.where(f"InvoiceDate < '{end}'")).collect():
            expected.append((r[0], dt.date.fromisoformat(month), r[1], r[2], r[3]))
    assert rows(H.customers_by_month(clean).select("who.*", "Recency", "Frequency", "Monetary")) == sorted(expected, key=repr)


def test_last_month_of_segment_history_is_the_segmentation(spark, small_dir):
    found = history.segment_history(spark, small_dir).collect()
    last = max(r["Month"] for r in found)
    sizes = segmentation.segment_customers_deterministic(spark, small_dir).groupBy("segment_name").count()
    assert {r["segment_name"]: r["customers"] for r in found if r["Month"] == last} == dict(map(tuple, sizes.collect()))
