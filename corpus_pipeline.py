"""Prepare a text corpus for language-model training, from raw documents to
packed sequences.

Every stage takes the documents its predecessor kept and is stored before the
next one starts, so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.packing import pack_documents
from patronage.llm.queries import GOOD_FROM, scored_documents
from patronage.llm.secret_scan import find_secrets, mask_secrets
from patronage.llm.simhash_dedup import near_duplicates
from patronage.session import write_scratch_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the line classifier finds bad."""
    return scored_documents(spark, data_dir, docs).where(F.col("score") >= GOOD_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest ID.

    Repeated and missing IDs make no difference: rows are told apart by a
    number that is stored with them, and those without an ID come last."""
    rows = write_scratch_table(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered-rows")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number")
    groups = near_duplicates(rows.select(place.alias("place"), "text"), "place", shingle=4, max_bits=4)
    kept = groups.where("id <=> component").select("id.row_number")
    return rows.join(kept, "row_number", "left_semi").select(docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts, and count their characters anew."""
    text = mask_secrets(F.col("text"), F.col("secrets"))
    masked = find_secrets(docs).withColumn("text", text)
    return masked.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long"))
                             .otherwise(F.col("n_chars"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
