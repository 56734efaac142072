"""Dashboard jobs: the conformed customer and sales tables and every figure over them.

The sales table is found among candidate datasets (the clean table under
its known names) and joined to the customer export; figures are grouped
aggregates over the two tables, kept apart so that a country filter never
changes customer figures.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailseg.operators import dashboard as D
from retailseg.plans import ingest as I
from retailseg.plans import tables as T
from retailseg.sources import files as FS

SALES_NAMES = ("transactions_clean", "transactions_cleaned", "transactions")
CUSTOMER_NAMES = ("scored_customers", "customers_rfm")

DEFAULT_COUNTRY = "United Kingdom"
DEFAULT_SEGMENT = "Champions"
DEFAULT_COUNTRIES = ("United Kingdom", "Germany", "France")
DEFAULT_SEGMENTS = ("Champions", "Loyal (Re-engage)")


def dashboard_tables(
    spark: SparkSession, customer_paths: Sequence[str], sales_paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """(customers, sales) from the first existing dataset of each candidate list."""
    customers = D.conform_customers(FS.read_first_existing(spark, customer_paths))
    raw_sales = D.conform_sales(FS.read_first_existing(spark, sales_paths))
    sales = D.attach_segments(raw_sales, customers).select(
        "CustomerID", "InvoiceDate", "Country", F.col("TotalPrice").cast("decimal(37,8)").alias("TotalPrice"),
        "segment_name", D.month_of("InvoiceDate").alias("Month"),
    )
    return customers, sales


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.conform_customers(T.scored_customers(spark, data_dir))


def tables_for(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Customers from the export; sales from a freshly stored clean table."""
    stage = T.output_dir(spark, "dashboard")
    I.clean_transactions(spark, data_dir, stage)
    customer_paths = [T.table_path(data_dir, n) for n in CUSTOMER_NAMES]
    sales_paths = [os.path.join(stage, n) for n in SALES_NAMES]
    return dashboard_tables(spark, customer_paths, sales_paths)


def conform_dashboard_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers(spark, data_dir)


def load_dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_for(spark, data_dir)[1]


def slice_dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    c, s = tables_for(spark, data_dir)
    return D.view_rows(*D.slice_view(c, s, DEFAULT_COUNTRY, DEFAULT_SEGMENT))


def slice_dashboard_view_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    c, s = tables_for(spark, data_dir)
    return D.view_rows(*D.slice_view_multi(c, s, DEFAULT_COUNTRIES, DEFAULT_SEGMENTS))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.filter_options(*tables_for(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.kpis(*D.slice_view(*tables_for(spark, data_dir), D.ALL, D.ALL))


def kpis_from_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.kpis_from_monetary(customers(spark, data_dir))


def customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.customers_by_segment(customers(spark, data_dir))


def avg_monetary_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.avg_monetary_by_segment(customers(spark, data_dir))


def monthly_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.monthly_revenue_by_segment(load_dashboard_data(spark, data_dir))


def rfm_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.rfm_scatter_points(customers(spark, data_dir))


def monetary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.monetary_box_stats(customers(spark, data_dir))


def kpis_for_all_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.kpis_for_all_slices(*tables_for(spark, data_dir))


def monthly_revenue_for_all_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.monthly_revenue_for_all_slices(load_dashboard_data(spark, data_dir))
