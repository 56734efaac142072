"""The corpus operators as jobs over a folder of Parquet tables.

Each function takes (spark, data_dir) and returns the operator's result over
the whole table, with derived columns where a compact report is wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailseg.llm import compression_quality as compression
from retailseg.llm import hard_negatives as negatives
from retailseg.llm import language_id, packing, phrases, quality, url_rules, vector_search
from retailseg.llm.common import read_table
from retailseg.llm.language_model import score_texts
from retailseg.llm.near_duplicates import near_duplicate_classes
from retailseg.llm.repeated_spans import remove_repeats
from retailseg.llm.sampled_encoding import sample_encodings
from retailseg.llm.surrogates import replace_personal_data

# Not a secret: a release that must resist guessing passes a key of its own.
SURROGATE_KEY = "documents"

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_texts(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's host, path, deciding rule and verdict under the house rules for sources."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    judged = url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the keep-or-drop verdict of every document."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language_id.fit(docs.where("not held_out"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, SURROGATE_KEY)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under models learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(docs, "crc32(cast(cast(doc_id as string) as binary)) % 10 != 0")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def sampled_document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct random tokenisations of every document, for subword regularisation."""
    return sample_encodings(read_table(spark, data_dir, "documents"))


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good_text"))
    model = compression.fit(docs.where(~held_out), labels)
    scored = compression.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training triples from the embeddings: every fiftieth row, its positives and their hardest negatives.

    A seventh of the rows first moves to the next label. These stand for wrong
    labels, which put true neighbours among the negatives.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").withColumn("label", label)
    return negatives.hard_negatives(vectors, "vec_id % 50 = 0")
