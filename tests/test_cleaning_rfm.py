"""Cleaning, quality profile and customer RFM, checked against a plain pandas computation."""

import datetime as dt
from decimal import Decimal

import pandas as pd

from retailseg.operators import cleaning as C
from retailseg.operators import rfm as R

HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]

# Made-up invoice lines with the usual dirt: cancellations, guests, junk numbers,
# an exact repeat, a hot customer and a country tie.
ROWS = [
    ("536365", "85123A", "HEART", "6", "2023-01-01 08:26:00", "2.55", "17850", "United Kingdom"),
    ("536365", "71053", "LANTERN", "6", "2023-01-01 08:26:00", "3.39", "17850", "United Kingdom"),
    ("536365", "71053", "LANTERN", "6", "2023-01-01 08:26:00", "3.39", "17850", "United Kingdom"),
    ("536366", "22633", "HAND WARMER", "2.0", "1/2/2023 8:28", "1.85", "17850.0", "France"),
    ("C536379", "D", "Discount", "-1", "2023-01-03 09:41:00", "27.50", "14527", "United Kingdom"),
    ("536380", "22727", "ALARM CLOCK", "many", "2023-01-03 09:41:00", "3.75", "14527", "United Kingdom"),
    ("536381", "22727", "ALARM CLOCK", "24", "2023-01-04 10:00:00", "0", "14527", "United Kingdom"),
    ("536382", "22727", "ALARM CLOCK", "24", "2023-01-04 10:00:00", "1.65", None, "United Kingdom"),
    ("A536383", "B", "Adjust bad debt", "1", "2023-01-05 10:00:00", "-11062.06", "", "United Kingdom"),
    ("536384", "22960", "JAM SET", "3", "2023-01-06 11:30:00", "4.25", "12583", "France"),
    ("536385", "22960", "JAM SET", "3", "2023-01-06 11:30:00", "4.25", "12583", "Germany"),
    ("536386", "22961", "JAM POT", "12 ", "2023-01-07 12:00:00", "1.45", " 12583", "Germany"),
    ("536387", "22961", "JAM POT", "12", "2023-02-30 12:00:00", "1.45", "12583", "Germany"),
    (None, "22961", "JAM POT", "1", "2023-01-08 12:00:00", "1.45", "12583", None),
    ("536388", "POST", "POSTAGE", "1", "2023-01-09 13:00:00", "£18", "12583", "France"),
    ("c536389", "22961", "JAM POT", "2", "2023-01-09 13:00:00", "1.45", "13047", "Italy"),
]


def raw(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"`{h}` string" for h in HEADER))


def test_clean_lines_keep_only_complete_positive_sales(spark):
    clean = C.clean_transactions(raw(spark)).collect()
    keys = sorted((r["InvoiceNo"], r["StockCode"]) for r in clean)
    assert keys == sorted(
        [
            ("536365", "85123A"), ("536365", "71053"), ("536365", "71053"), ("536366", "22633"),
            ("536384", "22960"), ("536385", "22960"), ("536386", "22961"), ("nan", "22961"),
            ("c536389", "22961"),
        ]
    )
    first = [r for r in clean if r["StockCode"] == "85123A"][0]
    assert first["LineTotal"] == Decimal("15.30")


def test_rejected_lines_give_first_rule(spark):
    rej = {(r["InvoiceNo"], r["reason"]) for r in C.rejected_lines(C.typed_transactions(raw(spark))).collect()}
    assert ("C536379", "cancelled") in rej
    assert ("536380", "incomplete") in rej
    assert ("536381", "non_positive") in rej
    assert ("536382", "incomplete") in rej
    assert ("A536383", "incomplete") in rej
    assert ("536387", "incomplete") in rej
    assert ("536388", "incomplete") in rej
    clean_n = C.clean_transactions(raw(spark)).count()
    assert len(rej) + clean_n == len(ROWS)


def test_quality_report_counts(spark):
    r = C.data_quality_report(C.typed_transactions(raw(spark))).first()
    assert r["raw_rows"] == len(ROWS)
    assert r["missing_invoice_date"] == 1
    assert r["missing_customer"] == 2
    assert r["missing_unit_price"] == 1
    assert r["missing_quantity"] == 1
    assert r["cancellations"] == 1
    assert r["clean_rows"] == 9
    assert r["customers"] == 3
    assert r["snapshot_date"] == dt.date(2023, 1, 10)


def test_rfm_matches_pandas(spark):
    clean = C.clean_transactions(raw(spark))
    got = R.build_rfm(clean).toPandas().set_index("CustomerID").sort_index()
    pdf = clean.toPandas()
    snap = pdf["InvoiceDate"].max() + pd.Timedelta(days=1)
    exp = pdf.groupby("CustomerID").agg(
        last=("InvoiceDate", "max"), freq=("InvoiceNo", "nunique"), mon=("LineTotal", "sum")
    )
    exp["rec"] = (snap - exp["last"]).dt.days
    assert list(got.index) == list(exp.index)
    assert list(got["recency_days"]) == list(exp["rec"])
    assert list(got["frequency_invoices"]) == list(exp["freq"])
    assert [Decimal(x) for x in got["monetary_value"]] == [Decimal(x) for x in exp["mon"]]
    # 12583 has France 1 line, Germany 2 lines (one via padded id), null 1: Germany wins
    assert got.loc[12583, "country"] == "Germany"


def test_main_country_tie_goes_to_lowest_text(spark):
    rows = [
        ("1", "A", "x", "1", "2023-01-01 10:00:00", "1", "5", "Spain"),
        ("2", "A", "x", "1", "2023-01-02 10:00:00", "1", "5", "Austria"),
        ("3", "A", "x", "1", "2023-01-03 10:00:00", "1", "6", None),
    ]
    clean = C.clean_transactions(spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in HEADER)))
    got = {r["CustomerID"]: (r["country"], r["lines"]) for r in R.customer_main_country(clean).collect()}
    assert got[5] == ("Austria", 1)
    assert got[6] == (None, 0)
    rfm = {r["CustomerID"]: r["country"] for r in R.build_rfm(clean).collect()}
    assert rfm[5] == "Austria" and rfm[6] is None


def test_recency_counts_whole_days(spark):
    rows = [
        ("1", "A", "x", "1", "2023-01-01 23:59:00", "1", "5", "UK"),
        ("2", "A", "x", "1", "2023-01-03 00:01:00", "1", "6", "UK"),
    ]
    clean = C.clean_transactions(spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in HEADER)))
    got = {r["CustomerID"]: r["recency_days"] for r in R.build_rfm(clean).collect()}
    # snapshot 2023-01-04 00:01; customer 5 is 2 days and 2 minutes before it
    assert got == {5: 2, 6: 1}


def test_the_customer_table_reads_the_lines_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    line = (1, "A1", dt.datetime(2023, 1, 5, 10), Decimal(2), "France")
    lines = spark.createDataFrame([line] * 7, "CustomerID long, InvoiceNo string, InvoiceDate timestamp_ntz, LineTotal decimal(37,8), Country string")
    customers = R.build_rfm(lines.mapInPandas(counted, lines.schema)).collect()
    assert [tuple(c) for c in customers] == [(1, 1, 1, Decimal(14), "France")]
    assert read.value == 7


def test_an_invoice_of_several_countries_counts_once_without_growing_buffers(spark):
    at = dt.datetime(2023, 1, 5, 10)
    lines = [
        (1, "A1", at, Decimal(2), "France"),
        (1, "A1", at, Decimal(3), "Spain"),
        (1, "A2", at, Decimal(4), "Spain"),
        (1, None, at, Decimal(5), None),
        (2, None, at, Decimal(6), None),
    ]
    clean = spark.createDataFrame(lines, "CustomerID long, InvoiceNo string, InvoiceDate timestamp_ntz, LineTotal decimal(37,8), Country string")
    per = R._per_customer(clean)
    assert sorted(map(tuple, per.collect())) == [(1, at, 2, Decimal(14), "Spain"), (2, at, 0, Decimal(6), None)]
    # An object aggregate keeps a map of countries for each customer.
    assert "ObjectHashAggregate" not in per._jdf.queryExecution().toString()
