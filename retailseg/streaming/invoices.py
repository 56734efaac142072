"""Structured Streaming jobs over invoice-line files and workbooks as they land.

Every job reads a landing folder with Spark's file source, which records the
files of each micro-batch in its checkpoint before processing them, so a
restarted job replays an unfinished batch with exactly the same files and
never reads a committed file again.

Sinks are exactly-once in one of two ways:

* the clean-line stream appends through the Parquet file sink, whose commit
  log ignores a replayed batch;
* the other jobs write from ``foreachBatch`` into a folder named by the
  batch id (``batch=<id>``) with overwrite, so a replay replaces what the
  failed attempt left instead of adding to it.

The results are order-free: each job adds up changes, and what must count once
(an invoice, a customer) is remembered in the state store. So late rows and
re-delivered invoices land in the right customer or month whatever batch they
arrive in, and a batch costs what it brings, however much came before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType, DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

from retailseg.functions import parsing as P
from retailseg.operators import cleaning as C
from retailseg.operators import dashboard as D
from retailseg.operators import rfm as R
from retailseg.sources.workbooks import ROW_SCHEMA, scan_workbooks_quarantined

SOURCE = "invoice-line stream"


def invoice_line_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Raw invoice-line Parquet files of a landing folder as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def _start(writer, available_now: bool) -> StreamingQuery:
    """Run until the folder is drained (``available_now``) or keep polling."""
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.start()


def _batch_path(folder: str, batch_id: int) -> str:
    return os.path.join(folder, f"batch={batch_id}")


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Idempotent per-batch write: a replay of the batch overwrites its own folder only."""
    df.write.mode("overwrite").parquet(_batch_path(folder, batch_id))


def _read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All committed per-batch folders of ``folder`` as one table (batch id dropped)."""
    try:
        return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
    except AnalysisException as e:
        if (e.getCondition() or "") != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# -- clean lines -------------------------------------------------------------------------------


def clean_transactions_stream(
    lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean each micro-batch of raw lines and append it to the clean Parquet table."""
    clean = C.clean_transactions(lines.drop("loaded_at"), SOURCE)
    writer = (
        clean.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, available_now)


# -- customer RFM ------------------------------------------------------------------------------

CHANGE_SCHEMA = StructType([
    StructField("CustomerID", LongType()),
    StructField("Country", StringType()),
    StructField("last_purchase", TimestampNTZType()),
    StructField("spend", DecimalType(38, 8)),
    StructField("lines", LongType()),
    StructField("invoices", LongType()),
])


def customer_changes(clean: DataFrame) -> DataFrame:
    """Clean lines as additive changes to their customers.

    An invoice counts in the row that first brings it. On a stream the invoices
    seen so far are kept in the state store, so one that arrives in several
    batches still counts once.
    """
    lines = clean.select(
        "CustomerID", "Country", F.col("InvoiceDate").alias("last_purchase"), F.col("LineTotal").cast("decimal(38,8)").alias("spend"),
        F.lit(1).cast("bigint").alias("lines"), F.lit(0).cast("bigint").alias("invoices"),
    )
    first_seen = clean.select("CustomerID", "InvoiceNo").dropDuplicates(["CustomerID", "InvoiceNo"]).select(
        "CustomerID", F.lit(None).cast("string").alias("Country"), F.lit(None).cast("timestamp_ntz").alias("last_purchase"),
        F.lit(0).cast("decimal(38,8)").alias("spend"), F.lit(0).cast("bigint").alias("lines"), F.lit(1).cast("bigint").alias("invoices"),
    )
    return lines.unionByName(first_seen)


def sum_changes(changes: DataFrame) -> DataFrame:
    """Changes combined to one row per customer and country."""
    return changes.groupBy("CustomerID", "Country").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("spend").cast("decimal(38,8)").alias("spend"),
        F.sum("lines").alias("lines"),
        F.sum("invoices").alias("invoices"),
    )


def customer_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current customer table: one row per customer from all committed changes.

    Recency counts from the day after the latest purchase. The main country is
    the one with most lines, the lowest text on a tie.
    """
    changes = sum_changes(_read_batches(spark, os.path.join(state_dir, "changes"), CHANGE_SCHEMA))
    country = F.when(F.col("Country").isNotNull(), F.struct((-F.col("lines")).alias("fewest"), F.col("Country").alias("name")))
    state = changes.groupBy("CustomerID").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("invoices").alias("frequency_invoices"),
        F.sum("spend").cast("decimal(38,8)").alias("monetary_value"),
        F.min(country).alias("main"),
    )
    snap = changes.select((F.max("last_purchase") + R.one_day()).alias("s")).scalar()
    return state.select(
        "CustomerID",
        R.whole_days(F.col("last_purchase"), snap).alias("recency_days"),
        "frequency_invoices",
        "monetary_value",
        F.col("main.name").alias("country"),
    )


def rfm_stream(lines: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the customer table current: each batch adds the changes to the customers it touches.

    A batch writes only its own changes, under its batch id, so a replayed batch
    replaces what it wrote before; :func:`customer_table` merges them on reading.
    """
    changes = customer_changes(C.clean_transactions(lines.drop("loaded_at"), SOURCE))

    def add(batch: DataFrame, batch_id: int) -> None:
        _write_batch(sum_changes(batch), os.path.join(state_dir, "changes"), batch_id)

    writer = changes.writeStream.outputMode("append").foreachBatch(add).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


# -- data quality ------------------------------------------------------------------------------

COUNTS = ("raw_rows", "missing_invoice_date", "missing_customer", "missing_unit_price",
          "missing_quantity", "cancellations", "clean_rows", "customers")
TOTALS_SCHEMA = StructType([*(StructField(c, LongType()) for c in COUNTS), StructField("last_clean", TimestampNTZType())])


def quality_changes(typed: DataFrame) -> DataFrame:
    """What each typed line adds to the quality counts.

    A customer counts with the first clean line; on a stream the customers seen
    so far are kept in the state store.
    """
    valid = C.valid_condition()
    flags = {
        "raw_rows": F.lit(True),
        "missing_invoice_date": F.col("InvoiceDate").isNull(),
        "missing_customer": F.col("CustomerID").isNull(),
        "missing_unit_price": F.col("UnitPrice").isNull(),
        "missing_quantity": F.col("Quantity").isNull(),
        "cancellations": P.is_cancellation("InvoiceNo"),
        "clean_rows": F.coalesce(valid, F.lit(False)),
        "customers": F.lit(False),
    }
    lines = typed.select(*(f.cast("bigint").alias(c) for c, f in flags.items()), F.when(valid, F.col("InvoiceDate")).alias("last_clean"))
    first_seen = typed.filter(valid).select("CustomerID").dropDuplicates(["CustomerID"]).select(
        *(F.lit(int(c == "customers")).cast("bigint").alias(c) for c in COUNTS), F.lit(None).cast("timestamp_ntz").alias("last_clean")
    )
    return lines.unionByName(first_seen)


def sum_quality(changes: DataFrame) -> DataFrame:
    """One row of totals, zeros when there are no changes."""
    return changes.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS), F.max("last_clean").alias("last_clean"))


def quality_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The running totals after the latest committed batch."""
    folder = os.path.join(state_dir, "running")
    try:
        latest = spark.read.parquet(folder).agg(F.max("batch")).first()[0]
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(_batch_path(folder, latest))
    except AnalysisException as e:
        if (e.getCondition() or "") != "PATH_NOT_FOUND":
            raise
        totals = sum_quality(spark.createDataFrame([], TOTALS_SCHEMA))
    return totals.select(*COUNTS, F.to_date(F.col("last_clean") + R.one_day()).alias("snapshot_date"))


def data_quality_stream(lines: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """After each batch, store one row of running totals: those of the batch before plus what this one adds."""
    spark = lines.sparkSession
    folder = os.path.join(state_dir, "running")
    changes = quality_changes(C.typed_transactions(lines.drop("loaded_at"), SOURCE))

    def update(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            batch = batch.unionByName(spark.read.schema(TOTALS_SCHEMA).parquet(_batch_path(folder, batch_id - 1)))
        _write_batch(sum_quality(batch), folder, batch_id)

    writer = changes.writeStream.outputMode("append").foreachBatch(update).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


# -- monthly revenue ---------------------------------------------------------------------------


def monthly_revenue_stream(
    lines: DataFrame, customers: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Monthly revenue per segment as a stateful streaming aggregate.

    Clean lines are joined to the fixed, conformed customer table (a
    stream-static left join) and summed by (Month, segment). No watermark:
    a late line still adds to its month. The running sums live in the
    checkpointed state store; each batch rewrites the small monthly table.
    """
    clean = C.clean_transactions(lines.drop("loaded_at"), SOURCE)
    sales = D.attach_segments(D.conform_sales(clean), customers).withColumn("Month", D.month_of("InvoiceDate"))
    monthly = D.monthly_revenue_by_segment(sales)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = monthly.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


# -- workbooks ---------------------------------------------------------------------------------

QUARANTINE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("error", StringType()),
])


# The fixed schema of Spark's binaryFile source; a streaming file source must be given it.
BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])


def workbook_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Workbook files of a landing folder as a stream, oldest first."""
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.xlsx")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .load(folder)
    )


def scan_workbooks_stream(files: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each landed workbook's sheet rows once; set aside workbooks that fail with their error."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows, errors = scan_workbooks_quarantined(batch)
        _write_batch(rows, os.path.join(state_dir, "rows"), batch_id)
        _write_batch(errors, os.path.join(state_dir, "quarantine"), batch_id)
        batch.unpersist()

    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def workbook_rows_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read_batches(spark, os.path.join(state_dir, "rows"), ROW_SCHEMA)


def quarantined_workbooks(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read_batches(spark, os.path.join(state_dir, "quarantine"), QUARANTINE_SCHEMA)
