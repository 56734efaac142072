"""Catalog tables that loads keep current by key."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailseg.operators import dashboard as D
from retailseg.plans import tables as T

CUSTOMERS = "customers_rfm_scored"
SET_ASIDE = "customers_set_aside"
CUSTOMER_COLUMNS = """
  CustomerID STRING, Country STRING, Recency BIGINT, Frequency BIGINT,
  Monetary DECIMAL(18,4), cluster INT, segment_name STRING
"""


def create_table(spark: SparkSession, database: str, name: str, columns: str, location: str) -> str:
    """Declare a Parquet table unless it exists; returns its full name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet LOCATION '{os.path.join(location, name)}'")
    return f"{database}.{name}"


def replace_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Overwrite a table by rows that may have been read from it: they are stored elsewhere first."""
    path = T.output_dir(spark, "replacement")
    rows.select(*spark.table(table).columns).write.parquet(path)
    spark.read.parquet(path).write.insertInto(table, overwrite=True)


def upsert(spark: SparkSession, table: str, rows: DataFrame, key: str) -> None:
    """Put `rows`, unique by `key`, in place of the table's rows of the same keys; others stay.

    Loading the same rows again leaves the table as it is.
    """
    others = spark.table(table).join(rows.select(key), key, "left_anti")
    replace_rows(spark, table, others.unionByName(rows))


def typed_export(export: DataFrame) -> DataFrame:
    """A scored customer export in the catalog's columns and types; rows without a customer are left out."""
    rows = D.conform_customers(export)
    whole = lambda c: F.when(F.col(c) == F.floor(c), F.col(c).cast("bigint"))
    return rows.where("CustomerID is not null").select(
        F.col("CustomerID").cast("string").alias("CustomerID"),
        F.col("country").alias("Country"),
        whole("RecencyDays").alias("Recency"),
        whole("Frequency").alias("Frequency"),
        F.round(F.col("Monetary").cast("decimal(30,12)"), 4).cast("decimal(18,4)").alias("Monetary"),
        "cluster",
        "segment_name",
    )


def load_export(spark: SparkSession, export: DataFrame, database: str, location: str) -> DataFrame:
    """Bring the customer table up to date with one export; returns the table.

    Rows that are equal after typing count as one. Where an export contradicts
    itself about a customer, nothing tells which row is right: all of them go to a
    table of their own, once, and the customer's row stays as it was.
    """
    table = create_table(spark, database, CUSTOMERS, CUSTOMER_COLUMNS, location)
    aside = create_table(spark, database, SET_ASIDE, CUSTOMER_COLUMNS, location)
    rows = typed_export(export).distinct()
    repeated = rows.groupBy("CustomerID").count().where("count > 1").select("CustomerID")
    upsert(spark, table, rows.join(repeated, "CustomerID", "left_anti"), "CustomerID")
    contradicting = rows.join(repeated, "CustomerID", "left_semi")
    replace_rows(spark, aside, spark.table(aside).unionByName(contradicting).distinct())
    return spark.table(table)


def update_customer_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None, database: str | None = None) -> DataFrame:
    """The catalog's scored customers after the earlier and the later export."""
    base = T.output_dir(spark, "customer-catalog", out_dir)
    database = database or "retail_" + os.path.basename(base.rstrip("/")).replace("-", "_")
    for name in ("scored_customers", "scored_customers_later"):
        table = load_export(spark, T.read_table(spark, data_dir, name), database, os.path.join(base, "tables"))
    return table
