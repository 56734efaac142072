"""Jobs over the customer export of a segmentation run: profiles, ranks, names and sizes.

The export's Recency, Frequency and Monetary are text; they are read as
numbers (unparsable text null). Every row counts, so a customer listed
twice counts twice, as the export states it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailseg.operators import segments as SG
from retailseg.plans import tables as T


def export_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with numeric R, F, M and its Segment column as segment_name."""
    df = SG.numeric_rfm(T.scored_customers(spark, data_dir))
    return df.withColumnRenamed("Segment", "segment_name")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.cluster_profile(export_rfm(spark, data_dir))


def cluster_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.cluster_profile(export_rfm(spark, data_dir), exact=False)


def rank_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.rank_clusters(cluster_profile(spark, data_dir))


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.name_clusters(rank_clusters(spark, data_dir))


def disambiguate_segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.disambiguate_names(name_clusters(spark, data_dir))


def segment_names_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.segment_names_by_cluster(export_rfm(spark, data_dir))


def label_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export row's segment by its cluster's name (the export's own Segment is ignored)."""
    rows = export_rfm(spark, data_dir)
    names = SG.segment_names_by_cluster(rows)
    return SG.label_customers(rows.select("CustomerID", F.col("cluster").cast("int")), names).select(
        "CustomerID", "cluster", "segment_name"
    )


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.segment_sizes(export_rfm(spark, data_dir))


def segment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.segment_medians(export_rfm(spark, data_dir))


def segment_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.segment_medians(export_rfm(spark, data_dir), exact=False)


def order_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.order_segments(export_rfm(spark, data_dir))


def segment_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.segment_actions(rank_clusters(spark, data_dir))
