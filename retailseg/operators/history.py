"""Purchase and segment history: deliveries, cohorts, revenue over time and moves between segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailseg.operators import rfm as R

REVENUE = "decimal(38,8)"


def month_of_invoice() -> Column:
    """First day of the month of InvoiceDate."""
    return F.trunc(F.to_date("InvoiceDate"), "month")


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """The raw lines of each invoice's latest delivery; lines without an invoice number all stay.

    An invoice's lines with the same ``loaded_at`` are one delivery.
    """
    number = F.trim("InvoiceNo")
    known = F.coalesce(number != "", F.lit(False))
    latest = lines.where(known).groupBy(number.alias("_number")).agg(F.max("loaded_at").alias("_latest"))
    current = lines.where(known).withColumn("_number", number).join(latest, "_number")
    current = current.where(F.col("loaded_at").eqNullSafe(F.col("_latest"))).select(*lines.columns)
    return current.unionByName(lines.where(~known))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers, their share and their revenue per month of first purchase and months since then."""
    monthly = clean.groupBy("CustomerID", month_of_invoice().alias("month")).agg(F.sum("LineTotal").alias("spend"))
    monthly = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("CustomerID")))
    since = F.months_between("month", "cohort").cast("int")
    kept = monthly.groupBy("cohort", since.alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("spend").cast(REVENUE).alias("revenue")
    )
    whole = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return kept.select("cohort", "months_since", "customers", (F.col("customers") / whole).alias("retention"), "revenue")


def monthly_revenue_by_country(clean: DataFrame) -> DataFrame:
    """Exact revenue per month and country as written; lines without a country are left out."""
    lines = clean.where(F.col("Country").isNotNull())
    return lines.groupBy(month_of_invoice().alias("Month"), "Country").agg(F.sum("LineTotal").cast(REVENUE).alias("revenue"))


def segment_migration(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Distinct customers per pair of different segments in an earlier and a later customer export."""
    old, new = (
        d.where(F.col("Segment").isNotNull()).select("CustomerID", F.col("Segment").alias(name)).distinct()
        for d, name in ((earlier, "old_segment"), (later, "new_segment"))
    )
    moved = old.join(new, "CustomerID").where("old_segment != new_segment")
    return moved.groupBy("old_segment", "new_segment").agg(F.count("*").alias("customers"))


def customers_by_month(clean: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of each customer at the end of each month, from its first purchase on.

    `who` holds the CustomerID and the Month. Months without any clean line are left out. Each month's figures
    follow from running totals per customer, so that lines are read once however many months there are.
    """
    lines = clean.select("CustomerID", "InvoiceNo", "InvoiceDate", "LineTotal", month_of_invoice().alias("Month"))
    spend = lines.groupBy("CustomerID", "Month").agg(F.max("InvoiceDate").alias("last"), F.sum("LineTotal").alias("spend"))
    # An invoice counts in the first month in which the customer has it.
    invoices = lines.where("InvoiceNo is not null").groupBy("CustomerID", "InvoiceNo").agg(F.min("Month").alias("Month"))
    invoices = invoices.groupBy("CustomerID", "Month").agg(F.count("*").alias("invoices"))
    months = lines.groupBy("Month").agg((F.max("InvoiceDate") + R.one_day()).alias("snapshot"))
    # One entry for each calendar month.
    calendar = months.agg(F.collect_list(F.struct("Month", "snapshot"))).scalar()

    in_order = Window.partitionBy("CustomerID").orderBy("Month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    totals = spend.join(invoices, ["CustomerID", "Month"], "left").select(
        "CustomerID",
        "Month",
        "last",
        F.lead("Month").over(in_order).alias("next"),
        F.coalesce(F.sum("invoices").over(so_far), F.lit(0)).alias("Frequency"),
        F.sum("spend").over(so_far).alias("Monetary"),
    )
    totals = totals.withColumn("calendar", calendar)
    until = F.filter("calendar", lambda m: (m["Month"] >= F.col("Month")) & (F.isnull("next") | (m["Month"] < F.col("next"))))
    return totals.withColumn("at", F.explode(until)).select(
        F.struct("CustomerID", "at.Month").alias("who"), R.whole_days(F.col("last"), F.col("at.snapshot")).alias("Recency"), "Frequency", "Monetary"
    )
