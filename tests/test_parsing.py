"""Typing raw invoice-line text: every dirty spelling becomes a value or null, never an error."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailseg.functions import parsing as P
from retailseg.operators import cleaning as C

HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def typed(spark, rows):
    raw = spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in HEADER))
    return {r["InvoiceNo"]: r for r in C.typed_transactions(raw).collect()}


def test_quantity_price_customer_and_date_spellings(spark):
    rows = [
        ("1", "A", "x", "2.0", "2023-01-05 10:00:00", "2.5", "20345.0", "UK"),
        ("2", "A", "x", "12 ", "1/5/2023 9:07", "£2.10", " 17001", "UK"),
        ("3", "A", "x", "many", "not a date", "1,25", "abc", "UK"),
        ("4", "A", "x", "1O", "2023-02-30 10:00:00", "NaN", "", "UK"),
        ("5", "A", "x", "NA", "NaT", "N/A", None, "UK"),
        ("6", "A", "x", "-", "0", "null", "20345.5", "UK"),
        ("7", "A", "x", "", "", "", "12", None),
    ]
    t = typed(spark, rows)
    assert t["1"]["Quantity"] == Decimal("2") and t["1"]["UnitPrice"] == Decimal("2.5")
    assert t["1"]["CustomerID"] == 20345
    assert t["1"]["InvoiceDate"] == dt.datetime(2023, 1, 5, 10, 0)
    assert t["2"]["Quantity"] == Decimal("12")
    assert t["2"]["InvoiceDate"] == dt.datetime(2023, 1, 5, 9, 7)
    assert t["2"]["UnitPrice"] is None
    assert t["2"]["CustomerID"] == 17001
    for k in ("3", "4", "5", "6"):
        assert t[k]["Quantity"] is None
        assert t[k]["InvoiceDate"] is None
        assert t[k]["UnitPrice"] is None
        assert t[k]["CustomerID"] is None
    assert t["7"]["CustomerID"] == 12 and t["7"]["Country"] is None


def test_cancellation_flag_is_upper_case_c_only(spark):
    rows = [
        ("C100", "A", "x", "-1", "2023-01-05 10:00:00", "1", "1", "UK"),
        ("c101", "A", "x", "-1", "2023-01-05 10:00:00", "1", "1", "UK"),
        ("A102", "A", "x", "1", "2023-01-05 10:00:00", "-1", "1", "UK"),
        (" C103", "A", "x", "1", "2023-01-05 10:00:00", "1", "1", "UK"),
    ]
    t = typed(spark, rows)
    assert t["C100"]["cancelled"] is True
    assert t["c101"]["cancelled"] is False
    assert t["A102"]["cancelled"] is False
    assert t[" C103"]["cancelled"] is False


def test_missing_invoice_becomes_text_nan(spark):
    raw = spark.createDataFrame(
        [(None, "A", "x", "1", "2023-01-05 10:00:00", "1", "1", "UK")], ", ".join(f"`{h}` string" for h in HEADER)
    )
    assert C.typed_transactions(raw).first()["InvoiceNo"] == "nan"


def test_undecodable_bytes_go_without_a_pattern(spark):
    # Made-up texts: a replacement character, a lone lead byte and a cut-off three-byte character.
    texts = [(bytearray("café �mug".encode()),), (bytearray(b"red\xc3 bowl"),), (bytearray(b"tin\xe2\x82"),), (None,)]
    raw = spark.createDataFrame(texts, "b binary").select(F.col("b").cast("string").alias("t"))
    out = raw.select(P.strip_replacement_chars("t").alias("t"))
    assert [r["t"] for r in out.collect()] == ["café mug", "red bowl", "tin", None]
    # A pattern decodes and copies every text, which took longer than all other typing.
    assert "regexp" not in out._jdf.queryExecution().toString()


def test_second_60_is_the_next_minute(spark):
    rows = [(t,) for t in ("2023-01-05 10:59:60", "2023-01-05 24:00:00", "2023-01-05 10:00:61", "2023-01-05T10:00:00", " 2023-01-05 10:00:59 ")]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(P.to_timestamp_ntz("t")).collect()]
    assert got == [dt.datetime(2023, 1, 5, 11, 0), None, None, None, dt.datetime(2023, 1, 5, 10, 0, 59)]


def test_a_filter_does_not_parse_dates_again(spark, capsys):
    lines = spark.createDataFrame([("1", "A", "a", "2", "2023-01-31 10:00:00", "1.5", "7", "France")], list(C.A.CANONICAL))
    clean = C.clean_transactions(lines)
    assert [r.InvoiceDate for r in clean.collect()] == [dt.datetime(2023, 1, 31, 10)]
    clean.explain()
    assert capsys.readouterr().out.count("try_make_timestamp_ntz") == 1
