"""Dashboard figures by hand on a few made-up rows: a customer listed twice, a null segment and an empty slice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailseg.operators import dashboard as D


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def customers(spark):
    data = [(1, "10", "2", "100", "A"), (1, "20", "4", "300", "A"), (2, "30", "x", "50", "B"), (3, "40", "6", None, None)]
    return D.conform_customers(spark.createDataFrame(data, "customer_id string, recency_days string, frequency string, monetary string, segment_name string"))


@pytest.fixture(scope="module")
def sales(spark, customers):
    data = [(1, "2023-01-31 23:59", "FR", 2, "1.5"), (2, "2023-01-01", "FR", 1, "4"), (3, "2023-02-01", None, 1, "5"), (9, "2023-02-02", "DE", 3, "1")]
    lines = spark.createDataFrame(data, "CustomerID long, d string, Country string, Quantity int, p string")
    lines = lines.select("CustomerID", F.col("d").cast("timestamp_ntz").alias("InvoiceDate"), "Country", F.col("Quantity").cast("decimal(18,4)"), F.col("p").cast("decimal(18,4)").alias("UnitPrice"))
    return D.dashboard_sales(lines, customers)


def test_customers_and_sales_are_conformed_and_joined(customers, sales):
    assert rows(D.rfm_scatter_points(customers)) == [(1, 10.0, 100.0, 2.0, "A"), (1, 20.0, 300.0, 4.0, "A"), (2, 30.0, 50.0, None, "B"), (3, 40.0, None, 6.0, None)]
    january, february = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    # The customer listed twice doubles its lines; no customer or no segment gives Unknown.
    assert rows(sales.select("CustomerID", "Month", "segment_name", "TotalPrice")) == [
        (1, january, "A", Decimal(3)), (1, january, "A", Decimal(3)), (2, january, "B", Decimal(4)), (3, february, "Unknown", Decimal(5)), (9, february, "Unknown", Decimal(3))
    ]
    assert rows(D.monthly_revenue_by_segment(sales)) == [(january, "A", Decimal(6)), (january, "B", Decimal(4)), (february, "Unknown", Decimal(8))]


def test_figures_by_segment(customers):
    assert rows(D.customers_by_segment(customers)) == [(1, "A", 1), (2, "B", 1)]
    assert rows(D.avg_monetary_by_segment(customers)) == [(1, "A", 200.0, 1), (2, "B", 50.0, 1)]
    assert rows(D.monetary_box_stats(customers)) == [("A", 2, 100.0, 150.0, 200.0, 250.0, 300.0), ("B", 1, 50.0, 50.0, 50.0, 50.0, 50.0)]


def test_slices_and_their_headline_figures(customers, sales):
    def figures(**chosen):
        return rows(D.kpis(*D.slice_view(customers, sales, **chosen)))

    assert figures() == [(3, 25.0, 4.0, Decimal(18))]
    # The country choice filters sales only.
    assert figures(country="FR") == [(3, 25.0, 4.0, Decimal(10))]
    assert figures(country="DE", segment="A") == [(1, 15.0, 3.0, Decimal(0))]
    assert figures(segment="none") == [(0, 0.0, 0.0, Decimal(0))]
    assert rows(D.kpis_from_monetary(customers)) == [(3, 25.0, 4.0, 450.0)]
    assert rows(D.kpis_from_monetary(customers.where("false"))) == [(0, 0.0, 0.0, 0.0)]
    bought, sold = D.slice_view_multi(customers, sales, countries=["FR", "DE"], segments=["A"])
    assert (bought.count(), sold.count()) == (2, 2)
    bought, sold = D.slice_view_multi(customers, sales, countries=["DE"])
    assert (bought.count(), sold.count()) == (0, 1)


def test_all_slices_equal_each_slice(customers, sales):
    options = rows(D.filter_options(customers, sales))
    assert options == [("country", 0, "All"), ("country", 1, "DE"), ("country", 2, "FR"), ("segment", 0, "All"), ("segment", 1, "A"), ("segment", 2, "B")]
    found = {r[:2]: r[2:] for r in rows(D.kpis_for_all_slices(customers, sales))}
    assert len(found) == 9
    assert found["All", "All"] == (3, 25.0, 4.0, Decimal(18))
    assert found["FR", "A"] == (1, 15.0, 3.0, Decimal(6))
    # B's only frequency can't be read, so it has no mean.
    assert found["DE", "B"] == (1, 30.0, None, Decimal(0))
