"""End-to-end jobs: raw files to stored clean, customer, quality and segment tables.

A job runs its steps in order and stores each step's product before the
next one reads it back, so a later step starts from stored data and an
executor lost mid-run costs at most the step it was in. The first failing
step stops the run with a :class:`StepError` naming it; nothing after it is
written. Every output folder is replaced on a rerun, so rerunning after a
stop gives the same tables.
"""

from __future__ import annotations

import os
from functools import reduce
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailseg.functions import aliases as A
from retailseg.functions import parsing as P
from retailseg.operators import cleaning as C
from retailseg.operators import features as FT
from retailseg.operators import rfm as R
from retailseg.plans import segmentation as S
from retailseg.plans import tables as T
from retailseg.plans.catalog import upsert
from retailseg.plans.ingest import CLEAN_TABLE, CUSTOMER_TABLE, QUALITY_TABLE
from retailseg.sources import files as FS
from retailseg.sources.workbooks import workbook_rows_by_position


class StepError(RuntimeError):
    """A job step failed; the message names the step and the cause."""


def run_step(name: str, fn: Callable[[], DataFrame | None]):
    try:
        return fn()
    except StepError:
        raise
    except Exception as e:
        raise StepError(f"step '{name}' failed: {type(e).__name__}: {e}") from e


def _stored(df: DataFrame, path: str) -> DataFrame:
    FS.write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def segment_raw_lines(raw: DataFrame, out_dir: str, k: int = 4, source: str = "raw invoice lines") -> DataFrame:
    """Clean, profile, build RFM and segment all-text raw lines; every table under ``out_dir``.

    Steps: resolve the headers by alias and type the lines; store the clean
    table and the quality report; store the customer table; fit, name and
    store the scored customers with the model tables, segment sizes,
    medians and the model summary. Returns the scored customers as stored.
    """
    spark = raw.sparkSession
    typed = run_step("resolve columns", lambda: C.typed_transactions(raw, source))
    clean = run_step("clean lines", lambda: _stored(C.clean_typed(typed), os.path.join(out_dir, CLEAN_TABLE)))
    run_step("quality report", lambda: _stored(C.data_quality_report(typed), os.path.join(out_dir, QUALITY_TABLE)))

    def customers() -> DataFrame:
        if clean.limit(1).count() == 0:
            raise ValueError("no clean invoice line to build customers from")
        return _stored(R.build_rfm(clean), os.path.join(out_dir, CUSTOMER_TABLE))

    rfm = run_step("customer table", customers)

    def segments() -> DataFrame:
        seg = S.with_silhouette(S.segment(S.stage(FT.conform_rfm(rfm), "rfm-conformed", out_dir), k))
        S.write_reports(seg, out_dir)
        return spark.read.parquet(os.path.join(out_dir, S.SCORED_TABLE))

    return run_step("segments", segments)


def run_segmentation_job(spark: SparkSession, input_path: str, out_dir: str, k: int = 4) -> DataFrame:
    """Raw invoice-line files (headed CSV or Parquet) to named segments under ``out_dir``."""
    raw = run_step("read input", lambda: FS.read_transactions(spark, input_path))
    return segment_raw_lines(raw, out_dir, k, input_path)


def segmentation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full segmentation run over the CSV extract's files in a data folder."""
    base = T.output_dir(spark, "segmentation-job", out_dir)
    return run_segmentation_job(spark, T.table_path(data_dir, "invoice_lines"), base)


# -- workbooks -------------------------------------------------------------------------------


def _column_names(header: list[str | None]) -> list[str]:
    """Names for all cells of a header row; an unnamed one, and one named again later, gets its number."""
    names, seen = [], {"book"}
    for i in reversed(range(len(header))):
        name = header[i]
        if not name or name.lower() in seen:
            name = f"column{i}"
        seen.add(name.lower())
        names.append(name)
    return names[::-1]


def convert_workbooks(files: DataFrame, out_dir: str) -> list[str]:
    """Write each workbook as headed CSV: its sheets appended by position under the first header.

    Rows of a later sheet whose columns are in another order stay under the
    first sheet's names, as a positional append does. Every value is written
    as it is, every column is kept. Returns one folder for each distinct
    header; in it each workbook lands in ``book=<file name>``.
    """
    spark = files.sparkSession
    rows = workbook_rows_by_position(files).withColumn("book", F.element_at(F.split("path", "/"), -1))
    stored = _stored(rows, os.path.join(out_dir, "_positional"))
    heads = stored.filter(F.col("position") == 0).select("path", "cells", F.sha2(F.to_json("cells"), 256).alias("layout"))
    folders = []
    for kind in heads.groupBy("layout").agg(F.first("cells").alias("cells")).orderBy("layout").collect():  # one row per header
        books = heads.filter(F.col("layout") == kind["layout"]).select("path")
        body = stored.filter(F.col("position") > 0).join(books, "path", "left_semi").repartition("book")
        cells = [F.get("cells", F.lit(i)).alias(n) for i, n in enumerate(_column_names(kind["cells"]))]
        folders.append(os.path.join(out_dir, "csv", kind["layout"][:16]))
        FS.write_table(body.select("book", *cells), folders[-1], partition_by="book")
    return folders


def converted_lines(files: DataFrame, out_dir: str) -> DataFrame:
    """Workbooks converted to CSV and read back, each header resolved by itself to the eight columns."""
    folders = run_step("convert workbooks", lambda: convert_workbooks(files, out_dir))
    if not folders:
        raise ValueError("no workbook to convert")

    def read() -> DataFrame:
        parts = [C.conform_transactions(FS.read_transactions(files.sparkSession, f, fmt="csv"), f) for f in folders]
        return reduce(DataFrame.unionByName, parts)

    return run_step("read converted", read)


def convert_branch_workbooks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The branches' workbooks as headed CSV, read back as raw invoice lines."""
    return converted_lines(T.read_table(spark, data_dir, "branch_workbooks"), T.output_dir(spark, "branch-csv", out_dir))


def workbook_segmentation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store workbooks converted to CSV, then the full segmentation run over those files."""
    base = T.output_dir(spark, "workbook-job", out_dir)
    raw = converted_lines(T.read_table(spark, data_dir, "workbook_files"), base)
    return segment_raw_lines(raw, base, 4, "converted workbooks")


# -- stage tables and catalog --------------------------------------------------------------


def typed_clean_text(df: DataFrame) -> DataFrame:
    """A clean table read back as text, typed as the clean table's columns."""
    return df.select(
        F.col("InvoiceNo"),
        F.col("StockCode"),
        F.col("Description"),
        F.col("Quantity").try_cast(P.MONEY).alias("Quantity"),
        P.to_timestamp_ntz("InvoiceDate").alias("InvoiceDate"),
        F.col("UnitPrice").try_cast(P.MONEY).alias("UnitPrice"),
        F.col("CustomerID").try_cast("bigint").alias("CustomerID"),
        F.col("Country"),
        F.col("LineTotal").try_cast(P.LINE_TOTAL).alias("LineTotal"),
    )


def write_stage_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, customer and scored tables as headed CSV folders; the clean one read back typed."""
    base = T.output_dir(spark, "stage-csv", out_dir)
    work = os.path.join(base, "_work")
    clean = _stored(T.clean_invoice_lines(spark, data_dir), os.path.join(work, CLEAN_TABLE))
    rfm = _stored(R.build_rfm(clean), os.path.join(work, CUSTOMER_TABLE))
    seg = S.segment(S.stage(FT.conform_rfm(rfm), "rfm-conformed", work), 4)
    for name, df in ((CLEAN_TABLE, clean), (CUSTOMER_TABLE, rfm), (S.SCORED_TABLE, seg.scored)):
        FS.write_table(df, os.path.join(base, name))
    return typed_clean_text(FS.read_table_text(spark, os.path.join(base, CLEAN_TABLE)))


CATALOG_TRANSACTIONS = """
CREATE TABLE IF NOT EXISTS {db}.transactions_clean (
  InvoiceNo STRING, StockCode STRING, Description STRING, Quantity INT,
  InvoiceDate TIMESTAMP_NTZ, UnitPrice DECIMAL(18,4), CustomerID STRING,
  Country STRING, TotalPrice DECIMAL(18,4)
) USING parquet LOCATION '{location}'
"""

CATALOG_CUSTOMERS = """
CREATE TABLE IF NOT EXISTS {db}.customers_rfm_scored (
  CustomerID STRING, Country STRING, Recency BIGINT, Frequency BIGINT,
  Monetary DECIMAL(38,8), cluster INT, segment_name STRING
) USING parquet LOCATION '{location}'
"""


class DuplicateKeyError(ValueError):
    """A table that must be unique on its key holds a key more than once."""


def curated_lines(clean: DataFrame) -> DataFrame:
    """Clean lines in the catalog's types: integer quantity, customer digits as text, rounded total."""
    return clean.select(
        "InvoiceNo", "StockCode", "Description",
        F.col("Quantity").cast("int").alias("Quantity"),
        "InvoiceDate",
        F.col("UnitPrice").cast(P.MONEY).alias("UnitPrice"),
        F.col("CustomerID").cast("string").alias("CustomerID"),
        "Country",
        F.round(F.col("LineTotal"), 4).cast(P.MONEY).alias("TotalPrice"),
    )


def load_catalog(
    spark: SparkSession, clean: DataFrame, scored: DataFrame, database: str, location: str
) -> DataFrame:
    """Declare the two catalog tables if absent, then insert by column name.

    The scored customers are checked for a repeated CustomerID first (one
    aggregate); a repeat fails their load and nothing is written to them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(CATALOG_TRANSACTIONS.format(db=database, location=os.path.join(location, "transactions_clean")))
    spark.sql(CATALOG_CUSTOMERS.format(db=database, location=os.path.join(location, "customers_rfm_scored")))
    lines = curated_lines(clean)
    target = spark.table(f"{database}.transactions_clean")
    # The lines are a whole extract, so a second load takes the place of the first.
    lines.select(*target.columns).write.insertInto(f"{database}.transactions_clean", overwrite=True)
    repeats = scored.groupBy("CustomerID").count().filter(F.col("count") > 1).agg(
        F.count(F.lit(1)).alias("keys"), F.sum("count").alias("rows")
    ).first()
    if repeats["keys"]:
        raise DuplicateKeyError(
            f"customers_rfm_scored: {repeats['keys']} CustomerID values repeat ({repeats['rows']} rows); nothing loaded"
        )
    customers = scored.select(
        F.col("CustomerID").cast("string").alias("CustomerID"),
        F.col("country").alias("Country"),
        "Recency", "Frequency", "Monetary", "cluster", "segment_name",
    )
    upsert(spark, f"{database}.customers_rfm_scored", customers, "CustomerID")
    return spark.table(f"{database}.transactions_clean")


def curated_catalog_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, database: str | None = None
) -> DataFrame:
    """Clean lines and scored customers of the CSV extract loaded into typed catalog tables."""
    base = T.output_dir(spark, "catalog", out_dir)
    db = database or "retail_" + os.path.basename(base).replace("-", "_")
    clean = _stored(T.clean_invoice_lines(spark, data_dir), os.path.join(base, "_work", CLEAN_TABLE))
    rfm = _stored(R.build_rfm(clean), os.path.join(base, "_work", CUSTOMER_TABLE))
    seg = S.segment(S.stage(FT.conform_rfm(rfm), "rfm-conformed", os.path.join(base, "_work")), 4)
    return load_catalog(spark, clean, seg.scored, db, os.path.join(base, "tables"))
