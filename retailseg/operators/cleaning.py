"""Typing, validation and profiling of raw invoice lines.

The whole chain from raw text to clean lines is narrow (no shuffle): Catalyst
fuses projection, typing and the three filters into one whole-stage-codegen
stage right after the scan. Profiles are single global aggregates whose
partial results are combined map-side, so they cost one tiny shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailseg.functions import aliases as A
from retailseg.functions import parsing as P


def quote(name: str) -> Column:
    """Column reference that is safe for header texts with dots or blanks."""
    return F.col("`" + name.replace("`", "``") + "`")


def conform_transactions(raw: DataFrame, where: str = "input") -> DataFrame:
    """Rename a raw table's headers to the eight canonical invoice-line columns.

    Extra columns are dropped. Fails with one error naming every missing
    column and every column found.
    """
    found = A.require_headers(raw.columns, A.INVOICE_LINE_ALIASES, where)
    return raw.select(*[quote(found[c]).alias(c) for c in A.CANONICAL])


def coerce_types(lines: DataFrame) -> DataFrame:
    """Type canonical text columns; unparsable values become null, no row is dropped."""
    typed = lines.select(
        P.invoice_text("InvoiceNo").alias("InvoiceNo"),
        F.col("StockCode").cast("string").alias("StockCode"),
        F.col("Description").cast("string").alias("Description"),
        P.to_decimal(F.col("Quantity").cast("string")).alias("Quantity"),
        P.to_timestamp_ntz(F.col("InvoiceDate").cast("string")).alias("InvoiceDate"),
        P.to_decimal(F.col("UnitPrice").cast("string")).alias("UnitPrice"),
        P.to_customer_id(F.col("CustomerID").cast("string")).alias("CustomerID"),
        F.col("Country").cast("string").alias("Country"),
    )
    return P.computed_once(typed, "InvoiceDate")


def with_cancellation_flag(typed: DataFrame) -> DataFrame:
    """Add ``cancelled``: the invoice text starts with upper-case 'C'."""
    return typed.withColumn("cancelled", P.is_cancellation("InvoiceNo"))


def complete_condition() -> Column:
    return (
        F.col("InvoiceDate").isNotNull()
        & F.col("CustomerID").isNotNull()
        & F.col("Quantity").isNotNull()
        & F.col("UnitPrice").isNotNull()
    )


def positive_condition() -> Column:
    return (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)


def valid_condition() -> Column:
    """A typed line is a clean sale: complete, not cancelled, positive."""
    return complete_condition() & ~P.is_cancellation("InvoiceNo") & positive_condition()


def add_line_total(df: DataFrame) -> DataFrame:
    """LineTotal = Quantity × UnitPrice, exact decimal(37,8)."""
    return df.withColumn(
        "LineTotal", (F.col("Quantity") * F.col("UnitPrice")).cast(P.LINE_TOTAL)
    )


def clean_typed(typed: DataFrame) -> DataFrame:
    """Valid sale lines of an already typed table, with their line total."""
    return add_line_total(typed.filter(valid_condition()).select(*A.CANONICAL))


def clean_transactions(raw: DataFrame, where: str = "input") -> DataFrame:
    """Raw invoice lines to typed, valid sale lines; repeated lines are kept."""
    return clean_typed(coerce_types(conform_transactions(raw, where)))


def typed_transactions(raw: DataFrame, where: str = "input") -> DataFrame:
    """Raw lines typed, with the cancellation flag; nothing dropped."""
    return with_cancellation_flag(coerce_types(conform_transactions(raw, where)))


def rejected_lines(typed: DataFrame) -> DataFrame:
    """Lines that cleaning drops, each with the first rule that drops it."""
    reason = (
        F.when(~complete_condition(), F.lit("incomplete"))
        .when(P.is_cancellation("InvoiceNo"), F.lit("cancelled"))
        .when(~positive_condition(), F.lit("non_positive"))
    )
    return (
        typed.select(*A.CANONICAL)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
    )


def _missing_counts() -> list[Column]:
    return [
        F.count_if(F.col("InvoiceDate").isNull()).alias("missing_invoice_date"),
        F.count_if(F.col("CustomerID").isNull()).alias("missing_customer"),
        F.count_if(F.col("UnitPrice").isNull()).alias("missing_unit_price"),
        F.count_if(F.col("Quantity").isNull()).alias("missing_quantity"),
    ]


def null_profile(typed: DataFrame) -> DataFrame:
    """One row: all rows and rows missing date, customer, price or quantity."""
    return typed.agg(F.count(F.lit(1)).alias("rows"), *_missing_counts())


def cancellation_count(typed: DataFrame) -> DataFrame:
    """One row: cancelled lines and distinct cancelled invoice texts."""
    flag = P.is_cancellation("InvoiceNo")
    return typed.agg(
        F.count_if(flag).alias("cancelled_lines"),
        F.count_distinct(F.when(flag, F.col("InvoiceNo"))).alias("cancelled_invoices"),
    )


def data_quality_report(typed: DataFrame) -> DataFrame:
    """One-row quality profile of a typed raw load, in a single aggregate pass.

    The snapshot date is the calendar date of the latest clean invoice time
    plus one day; with no clean line it is null and the clean counts are 0.
    """
    valid = valid_condition()
    return typed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *_missing_counts(),
        F.count_if(P.is_cancellation("InvoiceNo")).alias("cancellations"),
        F.count_if(valid).alias("clean_rows"),
        F.count_distinct(F.when(valid, F.col("CustomerID"))).alias("customers"),
        F.to_date(
            F.max(F.when(valid, F.col("InvoiceDate"))) + F.expr("INTERVAL 1 DAY")
        ).alias("snapshot_date"),
    )


def conform_legacy_lines(legacy: DataFrame, where: str = "legacy export") -> DataFrame:
    """Map the typed legacy export to the canonical invoice-line columns and types.

    Headers resolve as for any raw source ('Invoice', 'Price', 'customer_id').
    Typed values keep their meaning: a whole-number float customer becomes a
    long (NaN and fractions null), a float price a decimal(18,4) (NaN and
    infinities null). Text columns are typed as the CSV extract is. No row
    is dropped.
    """
    found = A.require_headers(legacy.columns, A.INVOICE_LINE_ALIASES, where)
    types = dict(legacy.dtypes)

    def numeric(name: str) -> bool:
        return types[found[name]] in ("double", "float") or types[found[name]].startswith("decimal")

    def integral(name: str) -> bool:
        return types[found[name]] in ("bigint", "int", "smallint", "tinyint")

    q = {c: quote(found[c]) for c in A.CANONICAL}
    if integral("Quantity"):
        qty = q["Quantity"].cast(P.MONEY)
    elif numeric("Quantity"):
        qty = P.double_to_money(q["Quantity"].cast("double"))
    else:
        qty = P.to_decimal(q["Quantity"].cast("string"))
    if types[found["InvoiceDate"]].startswith("timestamp"):
        date = q["InvoiceDate"].cast("timestamp_ntz")
    else:
        date = P.to_timestamp_ntz(q["InvoiceDate"].cast("string"))
    price = (
        P.double_to_money(q["UnitPrice"].cast("double"))
        if numeric("UnitPrice") or integral("UnitPrice")
        else P.to_decimal(q["UnitPrice"].cast("string"))
    )
    if numeric("CustomerID"):
        cust = P.double_to_customer_id(q["CustomerID"].cast("double"))
    elif integral("CustomerID"):
        cust = q["CustomerID"].cast("bigint")
    else:
        cust = P.to_customer_id(q["CustomerID"].cast("string"))
    return legacy.select(
        P.invoice_text(q["InvoiceNo"]).alias("InvoiceNo"),
        q["StockCode"].cast("string").alias("StockCode"),
        q["Description"].cast("string").alias("Description"),
        qty.alias("Quantity"),
        date.alias("InvoiceDate"),
        price.alias("UnitPrice"),
        cust.alias("CustomerID"),
        q["Country"].cast("string").alias("Country"),
    )
