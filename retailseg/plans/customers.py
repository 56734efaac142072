"""Customer RFM jobs over the clean lines of the CSV extract."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retailseg.operators import features as FT
from retailseg.operators import rfm as R
from retailseg.plans import tables as T
from retailseg.plans.ingest import CUSTOMER_TABLE
from retailseg.sources import files as FS


def build_rfm(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per customer with recency, frequency, spend and main country; stored."""
    out = os.path.join(T.output_dir(spark, "customers", out_dir), CUSTOMER_TABLE)
    FS.write_parquet(R.build_rfm(T.clean_invoice_lines(spark, data_dir)), out)
    return spark.read.parquet(out)


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.snapshot_date(T.clean_invoice_lines(spark, data_dir))


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_recency(T.clean_invoice_lines(spark, data_dir))


def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_frequency(T.clean_invoice_lines(spark, data_dir))


def customer_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_monetary(T.clean_invoice_lines(spark, data_dir))


def customer_main_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_main_country(T.clean_invoice_lines(spark, data_dir))


def conform_rfm_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.conform_rfm(R.build_rfm(T.clean_invoice_lines(spark, data_dir)))
