"""Loading the raw retail tables and the shared output folder of a run.

A data folder holds one Parquet dataset per table (``invoice_lines``,
``legacy_lines``, ``workbook_files``, ``scored_customers``). Jobs take the
folder as an argument; outputs go to a folder given by the caller or, when
none is given, to a fresh folder under the session's shared checkpoint
folder, which every executor can reach.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retailseg.operators import cleaning as C
from retailseg.session import configure, scratch_path
from retailseg.sources.workbooks import scan_workbooks


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named table of a data folder."""
    configure(spark)
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    Parquet splits only at row groups, so a few large files can land on a
    handful of tasks while typing raw text is CPU-bound. Only then the rows
    are dealt round-robin to one partition per core; a scan of many files
    is left as it is, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw invoice-line table, spread over the cores for the typing work."""
    return spread(read_table(spark, data_dir, name))


def output_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """The caller's output folder, or a fresh one under the shared checkpoint folder."""
    return out_dir if out_dir else scratch_path(spark, name)


def raw_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV extract's raw text lines (arrival time dropped)."""
    return read_lines(spark, data_dir, "invoice_lines").drop("loaded_at")


def typed_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV extract typed, with the cancellation flag; no row dropped."""
    return C.typed_transactions(raw_invoice_lines(spark, data_dir), "invoice_lines")


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sale lines of the CSV extract."""
    return C.clean_transactions(raw_invoice_lines(spark, data_dir), "invoice_lines")


def legacy_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy export in canonical columns and types."""
    return C.conform_legacy_lines(read_lines(spark, data_dir, "legacy_lines"))


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet row of the stored workbooks, conformed by its sheet header."""
    return scan_workbooks(read_table(spark, data_dir, "workbook_files"))


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer export of an earlier segmentation run, as stored."""
    return read_table(spark, data_dir, "scored_customers")
