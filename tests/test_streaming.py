"""Streaming jobs equal the batch figures after several batches and a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailseg.operators import cleaning as C
from retailseg.operators import rfm as R
from retailseg.streaming import invoices as ST

RAW = "InvoiceNo string, StockCode string, Description string, Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string, loaded_at timestamp"


def raw_lines(spark):
    """Made-up lines: invoices that arrive in several batches, a tie of countries, a null country and lines to drop."""
    rows = []
    for i in range(60):
        day = dt.datetime(2023, 1, 1 + i % 28, 10, i)
        country = ["France", "Norway", None][i % 3]
        rows.append((f"5{i % 17:03}", "A", "made up", str(1 + i % 4), f"{day:%Y-%m-%d %H:%M:%S}", "2.50", str(100 + i % 5), country, day))
    start = dt.datetime(2023, 2, 1)
    rows += [
        ("C900", "A", "returned", "-1", "2023-01-05 10:00:00", "2.50", "100", "France", start),
        (None, "A", "no number", "1", "2023-01-06 10:00:00", "1", "101", "Norway", start),
        (None, "A", "no number", "1", "2023-01-06 10:00:00", "1", "101", "Norway", start),
        ("5999", "A", "bad date", "1", "someday", "1", "102", "Norway", start),
        ("5998", "A", "guest", "1", "2023-12-06 10:00:00", "1", None, "Norway", start),
    ]
    return spark.createDataFrame(rows, RAW)


def in_two_runs(spark, lines, folder, start):
    """Land the lines in two waves of three files; the query stops in between and goes on from its checkpoint."""
    for wave in (0, 1):
        lines.where(F.pmod(F.minute("loaded_at"), F.lit(2)) == wave).repartition(3).write.mode("append").parquet(f"{folder}/landing")
        query = start(ST.invoice_line_stream(spark, f"{folder}/landing", lines.schema))
        query.awaitTermination()
        assert query.exception() is None


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", ["customers", "quality"])
def test_equal_to_batch(spark, out_dir, name):
    lines = raw_lines(spark)
    typed = C.typed_transactions(lines.drop("loaded_at"))
    if name == "customers":
        in_two_runs(spark, lines, out_dir, lambda s: ST.rfm_stream(s, f"{out_dir}/state", f"{out_dir}/ck"))
        found, expected = ST.customer_table(spark, f"{out_dir}/state"), R.build_rfm(C.clean_typed(typed))
    else:
        in_two_runs(spark, lines, out_dir, lambda s: ST.data_quality_stream(s, f"{out_dir}/state", f"{out_dir}/ck"))
        found, expected = ST.quality_totals(spark, f"{out_dir}/state"), C.data_quality_report(typed)
    assert rows_of(found.select(*expected.columns)) == rows_of(expected)


def test_nothing_landed_yet(spark, out_dir):
    assert ST.customer_table(spark, out_dir).count() == 0
    assert tuple(ST.quality_totals(spark, out_dir).first()) == (0,) * 8 + (None,)
