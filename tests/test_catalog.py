"""Keyed loads of the customer catalog, from small made-up exports."""

from __future__ import annotations

import uuid
from decimal import Decimal

from retailseg.plans import catalog, jobs

SCHEMA = "CustomerID long, Recency string, Frequency string, Monetary string, country string, cluster int, Segment string"


def test_exports_replace_customers_once(spark, tmp_path):
    database, location = f"catalog_{uuid.uuid4().hex[:8]}", str(tmp_path)
    first = [
        (1, "5", "2.0", " 1234.50", "UK", 0, "A"),
        (1, "5", "2", "1234.5", "UK", 0, "A"),  # equal after typing
        (2, "5", "2", "1", "UK", 0, "A"),
        (2, "5", "2", "1", "UK", 1, "B"),  # contradicts the row above
        (3, "NaN", "2.5", "0.00005", None, None, None),
        (4, "1", "1", "1", "FR", 1, "B"),
    ]
    later = [(2, "6", "3", "2", "UK", 1, "B"), (3, "7", "1", "", "DE", 1, "B"), (4, "1", "1", "1", "FR", 1, "B"), (4, "1", "1", "2", "FR", 1, "B")]
    table = catalog.load_export(spark, spark.createDataFrame(first, SCHEMA), database, location)
    assert sorted(map(tuple, table.collect())) == [
        ("1", "UK", 5, 2, Decimal("1234.5000"), 0, "A"),
        ("3", None, None, None, Decimal("0.0001"), None, None),
        ("4", "FR", 1, 1, Decimal("1.0000"), 1, "B"),
    ]
    expected = [
        ("1", "UK", 5, 2, Decimal("1234.5000"), 0, "A"),
        ("2", "UK", 6, 3, Decimal("2.0000"), 1, "B"),
        ("3", "DE", 7, 1, None, 1, "B"),
        ("4", "FR", 1, 1, Decimal("1.0000"), 1, "B"),
    ]
    for _ in range(2):
        table = catalog.load_export(spark, spark.createDataFrame(later, SCHEMA), database, location)
        assert sorted(map(tuple, table.collect())) == expected
        assert spark.table(f"{database}.{catalog.SET_ASIDE}").count() == 4


def test_a_second_load_of_the_catalog_changes_nothing(spark, tmp_path):
    database, location = f"catalog_{uuid.uuid4().hex[:8]}", str(tmp_path)
    clean = spark.sql(
        "select '1' InvoiceNo, 's' StockCode, 'd' Description, 2 Quantity, timestamp_ntz'2023-01-01 10:00:00' InvoiceDate,"
        " 1.5BD UnitPrice, 7L CustomerID, 'UK' Country, 3.0BD LineTotal"
    )
    scored = spark.sql("select 7L CustomerID, 'UK' country, 1L Recency, 1L Frequency, 3.0BD Monetary, 0 cluster, 'A' segment_name")
    for _ in range(2):
        assert jobs.load_catalog(spark, clean, scored, database, location).count() == 1
        assert spark.table(f"{database}.customers_rfm_scored").count() == 1
