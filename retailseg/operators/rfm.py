"""Recency, frequency and monetary value per customer.

Plan shape: the clean lines are summed up once by customer, invoice and country,
in a plain hash aggregate that is combined map-side. Everything else works on these
few rows. So neither distinct invoices nor the most frequent country needs buffers
that grow with a customer, and a customer holding a large share of all lines does not
land whole in one task. The snapshot (the latest clean time plus one day) is read from
the stored per-customer aggregate. Spark prunes the columns of a subquery over the
aggregate, which makes it another plan and would read and type all lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailseg.session import materialize


def one_day():
    """An interval of exactly 24 hours."""
    return F.make_dt_interval(F.lit(1))


def snapshot_date(clean: DataFrame) -> DataFrame:
    """One row: the latest clean invoice time plus exactly 24 hours; null if none."""
    return clean.agg((F.max("InvoiceDate") + one_day()).alias("snapshot"))


def whole_days(start, end):
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    return F.timestamp_diff("DAY", start, end)


def _per_customer(clean: DataFrame) -> DataFrame:
    keys = ["CustomerID", "InvoiceNo"]
    invoices = clean.groupBy(*keys, "Country").agg(
        F.max("InvoiceDate").alias("last"), F.sum("LineTotal").alias("spend"), F.count("*").alias("lines")
    )
    # An invoice whose lines name several countries still counts once.
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("Country")) == 1
    countries = (
        invoices.withColumn("first", first & F.col("InvoiceNo").isNotNull())
        .groupBy("CustomerID", "Country")
        .agg(F.max("last").alias("last"), F.sum("spend").alias("spend"), F.sum("lines").alias("lines"), F.count_if("first").alias("invoices"))
    )
    main = F.min(F.when(F.col("Country").isNotNull(), F.struct(-F.col("lines"), "Country")))
    return countries.groupBy("CustomerID").agg(
        F.max("last").alias("last_purchase"),
        F.sum("invoices").alias("frequency_invoices"),
        F.sum("spend").alias("monetary_value"),
        main["Country"].alias("country"),
    )


def build_rfm(clean: DataFrame) -> DataFrame:
    """One row per customer with a clean line: recency, frequency, spend, main country.

    Recency counts whole days from the customer's last purchase to the common
    snapshot, so it is at least 1. The main country is the most frequent
    country text, lowest on a tie, null when all are null.
    """
    per = materialize(_per_customer(clean))
    snap = per.select((F.max("last_purchase") + one_day()).alias("s")).scalar()
    return per.select(
        "CustomerID",
        whole_days(F.col("last_purchase"), snap).alias("recency_days"),
        "frequency_invoices",
        "monetary_value",
        "country",
    )


def customer_recency(clean: DataFrame) -> DataFrame:
    """Last clean purchase per customer and whole days from it to the snapshot."""
    per = clean.groupBy("CustomerID").agg(F.max("InvoiceDate").alias("last_purchase"))
    snap = per.select((F.max("last_purchase") + one_day()).alias("s")).scalar()
    return per.select(
        "CustomerID",
        "last_purchase",
        whole_days(F.col("last_purchase"), snap).alias("recency_days"),
    )


def customer_frequency(clean: DataFrame) -> DataFrame:
    """Distinct invoice texts per customer; 'nan' counts as one invoice."""
    return clean.groupBy("CustomerID").agg(
        F.count_distinct("InvoiceNo").alias("frequency_invoices")
    )


def customer_monetary(clean: DataFrame) -> DataFrame:
    """Exact total spend per customer over its clean lines."""
    return clean.groupBy("CustomerID").agg(F.sum("LineTotal").alias("monetary_value"))


def customer_main_country(clean: DataFrame) -> DataFrame:
    """Most frequent country text per customer and its line count.

    Counted by (customer, country) first, which Spark combines map-side, then
    the winner is the minimum of (-lines, country): most lines, then lowest
    text. Customers whose lines all lack a country get null and 0.
    """
    counts = clean.groupBy("CustomerID", "Country").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("CustomerID").agg(
        F.min(
            F.when(
                F.col("Country").isNotNull(),
                F.struct((-F.col("n")).alias("neg"), F.col("Country").alias("c")),
            )
        ).alias("b")
    )
    return best.select(
        "CustomerID",
        F.col("b.c").alias("country"),
        F.coalesce(-F.col("b.neg"), F.lit(0)).cast("bigint").alias("lines"),
    )
