"""History jobs over the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailseg.operators import baskets as B
from retailseg.operators import features as FT
from retailseg.operators import history as H
from retailseg.operators import kmeans as KM
from retailseg.plans import segmentation as S
from retailseg.plans import tables as T
from retailseg.sources import files as FS


def latest_invoice_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current invoice table: raw lines of each invoice's latest delivery, stored."""
    path = T.output_dir(spark, "current-invoices", out_dir)
    FS.write_parquet(H.latest_deliveries(T.read_table(spark, data_dir, "invoice_lines")), path)
    return spark.read.parquet(path)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month keep buying, and what they spend."""
    return H.cohort_retention(T.clean_invoice_lines(spark, data_dir))


def monthly_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month and country."""
    return H.monthly_revenue_by_country(T.clean_invoice_lines(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose segment changed between the two stored customer exports."""
    return H.segment_migration(T.scored_customers(spark, data_dir), T.read_table(spark, data_dir, "scored_customers_later"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share invoices, for bundles and cross-selling."""
    items = T.output_dir(spark, "invoice-products")
    B.invoice_products(T.clean_invoice_lines(spark, data_dir)).write.parquet(items)
    return B.product_pairs(spark.read.parquet(items))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment at the end of each month, all judged by the reproducible model of the whole history."""
    model = S.segment(S.customer_rfm(spark, data_dir), 4, method="deterministic")
    features = FT.log_features(H.customers_by_month(T.clean_invoice_lines(spark, data_dir)), key="who")
    assigned = KM.assign(FT.apply_scaler(features, model.stats, keep=("who",)), model.centroids)
    sizes = assigned.groupBy("who.Month", "cluster").agg(F.count("*").alias("customers"))
    return sizes.join(model.names, "cluster").select("Month", "segment_name", "customers")
