"""Ingest jobs: typing, cleaning and profiling the raw invoice-line sources.

Each function takes a data folder holding the raw tables and returns a
DataFrame; jobs whose product is a stored table also write it (to
``out_dir`` or a fresh folder under the shared checkpoint folder) and return
the table as read back, so later steps start from stored data, not lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailseg.functions import aliases as A
from retailseg.operators import cleaning as C
from retailseg.operators import rfm as R
from retailseg.plans import tables as T
from retailseg.sources import files as FS
from retailseg.sources.workbooks import workbook_header_aliases

CLEAN_TABLE = "transactions_clean"
CUSTOMER_TABLE = "customers_rfm"
QUALITY_TABLE = "data_quality_report"


def clean_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean sale lines of the CSV extract, stored as the clean table."""
    out = os.path.join(T.output_dir(spark, "clean", out_dir), CLEAN_TABLE)
    FS.write_parquet(T.clean_invoice_lines(spark, data_dir), out)
    return spark.read.parquet(out)


def coerce_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw lines typed, with the cancellation flag."""
    return T.typed_invoice_lines(spark, data_dir)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that cleaning drops, with the first rule that drops each."""
    return C.rejected_lines(T.typed_invoice_lines(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.null_profile(T.typed_invoice_lines(spark, data_dir))


def cancellation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cancellation_count(T.typed_invoice_lines(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-row quality profile of the raw load, stored beside the clean tables."""
    out = os.path.join(T.output_dir(spark, "quality", out_dir), QUALITY_TABLE)
    FS.write_parquet(C.data_quality_report(T.typed_invoice_lines(spark, data_dir)), out)
    return spark.read.parquet(out)


def conform_legacy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.legacy_typed(spark, data_dir)


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.workbook_rows(spark, data_dir)


def _typed_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.typed_transactions(T.workbook_rows(spark, data_dir).select(*A.CANONICAL), "workbooks")


def null_profile_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality profile of each raw source on its own, one row per source."""
    sources = {
        "invoice_lines": T.typed_invoice_lines(spark, data_dir),
        "legacy_lines": C.with_cancellation_flag(T.legacy_typed(spark, data_dir)),
        "workbooks": _typed_workbooks(spark, data_dir),
    }
    parts = [C.data_quality_report(df).select(F.lit(name).alias("source"), "*") for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_column_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which header supplies each canonical column, per source and workbook sheet.

    Fails with one error that lists the missing and the found columns of every
    source that lacks any.
    """
    rows = []
    for name in ("invoice_lines", "legacy_lines"):
        cols = T.read_table(spark, data_dir, name).columns
        found = A.resolve_headers(cols, A.INVOICE_LINE_ALIASES)
        A.require_headers(cols, A.INVOICE_LINE_ALIASES, name)
        rows += [(name, c, found[c]) for c in A.CANONICAL]
    table_part = spark.createDataFrame(rows, "source string, canonical string, header string")
    sheets = workbook_header_aliases(T.read_table(spark, data_dir, "workbook_files")).persist()
    missing = F.sort_array(F.collect_list(F.when(F.col("header").isNull(), F.col("canonical"))))
    bad = sheets.groupBy("source").agg(missing.alias("missing"), F.sort_array(F.collect_list("header")).alias("found"))
    bad = bad.where(F.size("missing") > 0).orderBy("source").collect()  # a few short lists for each faulty sheet
    if bad:
        sheets.unpersist()
        raise A.MissingColumnsError(
            "; ".join(f"{r['source']}: missing required columns {r['missing']}; found columns {r['found']}" for r in bad)
        )
    return table_part.unionByName(sheets)


def clean_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of the CSV extract, the legacy export and the workbook sheets, appended.

    Every source is conformed by its own headers (every sheet by its own)
    before the union, so no column is lost to a header spelling.
    """
    csv = T.clean_invoice_lines(spark, data_dir)
    legacy = C.clean_typed(T.legacy_typed(spark, data_dir))
    books = C.clean_typed(_typed_workbooks(spark, data_dir))
    return csv.unionByName(legacy).unionByName(books)


def build_rfm_all_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer RFM over all three raw sources with one snapshot; stores both tables."""
    base = T.output_dir(spark, "all-sources", out_dir)
    clean_path = os.path.join(base, CLEAN_TABLE)
    FS.write_parquet(clean_all_sources(spark, data_dir), clean_path)
    rfm_path = os.path.join(base, CUSTOMER_TABLE)
    FS.write_parquet(R.build_rfm(spark.read.parquet(clean_path)), rfm_path)
    return spark.read.parquet(rfm_path)
