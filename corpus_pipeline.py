"""From raw documents to packed training sequences, in five stored stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. Its result is
written as Parquet and read back as the next stage's documents, so a lost
executor costs no more than the stage at work. All stages but the last keep the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailseg.llm import language_id
from retailseg.llm.common import read_table, store
from retailseg.llm.near_duplicates import near_duplicate_classes
from retailseg.llm.packing import pack_texts
from retailseg.llm.queries import SURROGATE_KEY
from retailseg.llm.repeated_spans import remove_repeats
from retailseg.llm.surrogates import replace_personal_data


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; fill in missing languages, if there are labelled documents to learn from."""
    found = language_id.identify(docs, language_id.fit(docs)).where(F.col("text").rlike(r"\p{L}"))
    told = F.nullif("lang_pred", F.lit(language_id.UNDETERMINED))
    return found.withColumn("lang", F.coalesce("lang", told)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates, whether or not its doc_id is null or repeated."""
    # Rows go by their id and text; those with an id come first.
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    rows = docs.withColumn("_row", row)
    first = near_duplicate_classes(rows, "_row").where("is_first").select("_row")
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which no word is left."""
    kept = F.col("kept").cast("string")
    # A cut can split a character; the halves are dropped.
    rest = F.regexp_replace(F.make_valid_utf8(kept), "�", "")
    cut = remove_repeats(docs).withColumn("text", F.when(F.col("n_removed") > 0, rest).otherwise(kept))
    cut = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def replace_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    replaced = replace_personal_data(docs, SURROGATE_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", replace_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
