"""Reading and writing invoice-line files.

CSV is read as all-text columns with doubled-quote escaping; typing happens
later in Spark expressions. Folders are read whole by one Spark scan, so
parallelism follows the file splits.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailseg.functions import parsing as P

CSV_EXTENSIONS = (".csv", ".txt")
PARQUET_EXTENSIONS = (".parquet", ".pq")
WORKBOOK_EXTENSIONS = (".xlsx",)

# Timestamp layout used when stage tables are written as CSV; it is one of
# the layouts the typing step reads back.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A CSV file whose values may hold line breaks is read by one task, so none may grow with the table.
ROWS_PER_CSV_FILE = 500_000


class UnsupportedFormatError(ValueError):
    """Raised for a file whose extension names no supported format."""


def _extension(path: str) -> str:
    base = os.path.basename(path.rstrip("/"))
    _, ext = os.path.splitext(base)
    return ext.lower()


def _folder_extensions(spark: SparkSession, path: str) -> list[str]:
    """Distinct lower-cased extensions of the data files under a folder.

    Only file names are listed (the binary content column is pruned away).
    Hidden and marker files such as ``_SUCCESS`` or ``.crc`` are ignored.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.element_at(F.split("path", "/"), -1).alias("name"))
        .filter(~F.col("name").startswith("_") & ~F.col("name").startswith("."))
        .select(F.lower(F.regexp_extract("name", r"(\.[^.]*)$", 1)).alias("ext"))
        .distinct()
    )
    return sorted(r["ext"] for r in listing.collect())


def csv_reader(spark: SparkSession, multi_line: bool = True):
    """CSV reader for headed UTF-8 files with doubled-quote escaping, all text.

    ``multiLine`` keeps line breaks inside quoted values; it makes every file
    one split, so folders of many files keep the read parallel.
    """
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("quote", '"')
        .option("multiLine", "true" if multi_line else "false")
        .option("encoding", "UTF-8")
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
    )


def _text_cleanup(df: DataFrame) -> DataFrame:
    """Missing-value tokens become null and undecodable bytes are removed."""
    return df.select(
        *[
            P.null_tokens_to_null(P.strip_replacement_chars(F.col(f"`{c}`"))).alias(c)
            for c in df.columns
        ]
    )


def read_transactions(
    spark: SparkSession, path: str, fmt: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Read raw invoice-line files into an all-text table.

    The format follows the lower-cased file extension (for a folder, that of
    its files), or ``fmt`` when given: headed CSV or Parquet. Workbooks are
    read by :func:`retailseg.sources.workbooks.read_workbook_folder`, and CSV files
    with different headers by :func:`retailseg.sources.extracts.read_mixed_extracts`. Any other
    extension fails with an error naming the path.
    """
    kind = fmt.lower() if fmt else None
    if kind is None:
        ext = _extension(path)
        exts = [ext] if ext else _folder_extensions(spark, path)
        kinds = set()
        for e in exts:
            if e in CSV_EXTENSIONS:
                kinds.add("csv")
            elif e in PARQUET_EXTENSIONS:
                kinds.add("parquet")
            elif e in WORKBOOK_EXTENSIONS:
                kinds.add("xlsx")
            else:
                raise UnsupportedFormatError(
                    f"unsupported file format {e or '(none)'!r} under {path}"
                )
        if len(kinds) != 1:
            raise UnsupportedFormatError(f"cannot read mixed or no formats {sorted(kinds)} at {path}")
        kind = kinds.pop()
    if kind == "csv":
        # With files of different headers, reading fails instead of mixing up columns.
        reader = csv_reader(spark, multi_line).option("enforceSchema", "false")
        raw = reader.option("recursiveFileLookup", "true").csv(path)
        return _text_cleanup(raw)
    if kind == "parquet":
        raw = spark.read.option("recursiveFileLookup", "true").parquet(path)
        return _text_cleanup(raw.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in raw.columns]))
    if kind == "xlsx":
        from retailseg.sources.workbooks import read_workbook_folder

        return read_workbook_folder(spark, path)
    raise UnsupportedFormatError(f"unsupported file format {kind!r} for {path}")


def read_first_existing(
    spark: SparkSession, paths: Sequence[str], fmt: str = "parquet"
) -> DataFrame:
    """Read the first dataset that exists among ``paths``, in order.

    Only a missing path moves on to the next candidate; a path that exists
    but cannot be read raises. With no existing candidate the error lists all.
    """
    for p in paths:
        try:
            if fmt == "csv":
                return csv_reader(spark).csv(p)
            return spark.read.format(fmt).load(p)
        except AnalysisException as e:
            if (e.getCondition() or "") != "PATH_NOT_FOUND":
                raise
    raise FileNotFoundError(f"none of the candidate datasets exists: {list(paths)}")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite ``path`` with a headed CSV folder that reads back unchanged.

    Quotes are doubled, blanks at either end of a value are kept, nulls are
    written as unquoted empty fields and empty texts as a quoted pair. A long
    table is cut into many files, so that many tasks can read it back.
    """
    writer = df.write.mode("overwrite")
    (
        (writer.partitionBy(partition_by) if partition_by else writer)
        .option("header", "true")
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
        .csv(path)
    )


def read_table_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_table` back as text columns.

    Only unquoted empty fields are null, so texts such as 'NA' survive and a
    quoted empty pair reads back as an empty text. The parser reports an
    unquoted empty field as its null marker; a NUL marker keeps that apart
    from the quoted empty text.
    """
    return csv_reader(spark).option("nullValue", "\u0000").option("emptyValue", "").csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a Parquet folder (the stage format between jobs)."""
    df.write.mode("overwrite").parquet(path)
