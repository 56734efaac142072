"""End-to-end jobs: stored outputs, CSV round trip, catalog key check and step failures."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retailseg.plans import ingest, jobs, segmentation
from retailseg.plans import tables as T
from retailseg.sources import files as FS


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stage_tables_read_back_unchanged(spark, small_dir):
    out = tempfile.mkdtemp(prefix="retailseg-stage-")
    back = jobs.write_stage_tables(spark, small_dir, out)
    clean = ingest.clean_transactions(spark, small_dir)
    assert back.columns == clean.columns
    assert _same_rows(back, clean.select(*back.columns))
    for name in ("transactions_clean", "customers_rfm", "customers_rfm_scored"):
        assert os.path.isdir(os.path.join(out, name))


def test_stage_tables_keep_awkward_text(spark):
    out = tempfile.mkdtemp(prefix="retailseg-text-")
    # Made-up descriptions chosen to stress CSV quoting, not real products.
    texts = ['say "hi", then', "  padded  ", "line\nbreak", "NA", "", None, "été", "x" * 5000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, Description string")
    FS.write_table(df, os.path.join(out, "t"))
    back = FS.read_table_text(spark, os.path.join(out, "t")).select(
        F.col("id").cast("int").alias("id"), "Description"
    )
    assert sorted(back.collect()) == sorted(df.collect())


def test_segmentation_job_writes_every_table(spark, small_dir):
    out = tempfile.mkdtemp(prefix="retailseg-job-")
    scored = jobs.segmentation_job(spark, small_dir, out)
    assert scored.columns == list(segmentation.SCORED_COLUMNS)
    assert scored.count() == scored.select("CustomerID").distinct().count()
    for name in ("transactions_clean", "customers_rfm", "data_quality_report", "customers_rfm_scored"):
        assert os.path.isdir(os.path.join(out, name)), name
    rfm = spark.read.parquet(os.path.join(out, "customers_rfm"))
    assert rfm.count() == scored.count()


def test_job_stops_at_first_failing_step(spark, tmp_path):
    src = str(tmp_path / "lines")
    # Made-up lines that lack the customer column, so column resolution fails.
    spark.createDataFrame([("1", "A", "x")], "InvoiceNo string, StockCode string, Description string").write.csv(
        src, header=True
    )
    out = str(tmp_path / "out")
    with pytest.raises(jobs.StepError, match="resolve columns"):
        jobs.run_segmentation_job(spark, src, out)
    assert not os.path.exists(os.path.join(out, "transactions_clean"))


def test_unknown_format_fails(spark, tmp_path):
    p = tmp_path / "lines.json"
    p.write_text("{}")
    with pytest.raises(jobs.StepError, match="read input"):
        jobs.run_segmentation_job(spark, str(p), str(tmp_path / "out"))


def test_catalog_rejects_repeated_customer(spark, small_dir):
    base = tempfile.mkdtemp(prefix="retailseg-cat-")
    clean = T.clean_invoice_lines(spark, small_dir)
    scored = spark.createDataFrame(
        [(1, "UK", 3, 2, 10.0, 0, "Champions"), (1, "UK", 3, 2, 10.0, 0, "Champions")],
        "CustomerID bigint, country string, Recency bigint, Frequency bigint, Monetary double, cluster int, "
        "segment_name string",
    ).withColumn("Monetary", F.col("Monetary").cast("decimal(38,8)"))
    db = "retail_dup_check"
    with pytest.raises(jobs.DuplicateKeyError, match="1 CustomerID"):
        jobs.load_catalog(spark, clean, scored, db, base)
    assert spark.table(f"{db}.customers_rfm_scored").count() == 0
    assert spark.table(f"{db}.transactions_clean").count() == clean.count()


def test_a_long_table_is_cut_into_several_csv_files(spark, out_dir):
    rows = FS.ROWS_PER_CSV_FILE + 5
    path = os.path.join(out_dir, "t")
    FS.write_table(spark.range(rows).coalesce(1), path)
    back = FS.read_table_text(spark, path)
    per_file = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sorted(per_file) == [5, FS.ROWS_PER_CSV_FILE]
    assert back.agg(F.count_distinct("id")).first()[0] == rows
