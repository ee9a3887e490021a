"""Corpus jobs over a data folder: each applies one operator to a whole table
and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.balanced_shards import balanced_shards
from patronage.llm.compression_rules import fails_base_rules, quality_measures
from patronage.llm.fill_in_middle import fill_in_middle, restored_text
from patronage.llm.filter_audit import audit_text_filters
from patronage.llm.line_quality import fit, quality_score, training_sample
from patronage.llm.packing import pack_documents
from patronage.llm.secret_scan import BASE_RULES, describe_spans, find_secrets
from patronage.llm.sentencepiece_codec import round_trip
from patronage.llm.simhash_dedup import near_duplicates
from patronage.llm.surrogates import replace_personal_data
from patronage.llm.topk_search import top_inner_products
from patronage.llm.url_filter import HostRule, judge_url

GOOD_FROM = 0.3
URL_RULES = (
    HostRule("allow", "com", "/"), HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"), HostRule("block", "net", "/es/"), HostRule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials: counts by kind, a digest of the
    spans of the base rules, and all spans as text."""
    found = find_secrets(_table(spark, data_dir, "documents")).select("doc_id", "secrets")
    count = lambda n: F.size(F.filter("secrets", lambda s: s["number"] == n)).cast("long")
    base = F.filter("secrets", lambda s: s["number"] < len(BASE_RULES))
    return found.select(
        "doc_id", *[count(n).alias(f"n_{r.kind}") for n, r in enumerate(BASE_RULES)],
        F.sha2(describe_spans(base), 256).alias("base_sha256"), describe_spans(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens, with a
    checksum of each piece's token IDs."""
    return pack_documents(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest ID of its near-duplicates."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=4, max_bits=4).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: a fifth of them, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def scored_documents(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``score``, from a model fitted to the labelled
    documents of the folder that are not held out."""
    labels = _table(spark, data_dir, "labels").where(~held_out("doc_id"))
    model = fit(training_sample(_table(spark, data_dir, "documents"), labels))
    return docs.withColumn("score", quality_score(F.col("text"), model))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, with the verdict good (1) or bad (0)."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return scored_documents(spark, data_dir, docs).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 24 shards of near equal bytes."""
    return balanced_shards(_table(spark, data_dir, "documents"), 24).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of highest inner product with every twentieth one, after
    rounding components down to 64ths. Vectors that are null or hold null or
    non-finite components take no part."""
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < float('inf'))"
    vectors = (_table(spark, data_dir, "embeddings").where(finite)
               .select(F.col("vec_id").alias("id"),
                       F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")))
    found = top_inner_products(vectors, vectors.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host and path, and whether its URL is allowed."""
    pages = _table(spark, data_dir, "pages")
    return pages.select("page_id", judge_url(F.col("url"), URL_RULES).alias("judged")).select("page_id", "judged.*")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token IDs of every document, their number, and whether decoding
    them gives the text back (a null text counts as empty)."""
    docs = _table(spark, data_dir, "documents")
    return (docs.select("doc_id", round_trip(F.col("text")).alias("encoded"))
            .select("doc_id", "encoded.ids", F.size("encoded.ids").alias("n_tokens"), "encoded.restored"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for the personal data in their texts."""
    return replace_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"), key="corpus")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language's documents, at every
    step of every order they could run in."""
    return audit_text_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document arranged for fill-in-middle training: its form, lengths
    and digest, with the digest of the text rebuilt from it."""
    docs = _table(spark, data_dir, "documents")
    arranged = docs.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("a")).select("doc_id", "a.*")
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def documents_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats in every document, and whether the
    quality rules keep it."""
    docs = _table(spark, data_dir, "documents")
    measures = F.col("measures")
    return (docs.select("doc_id", quality_measures(F.col("text")).alias("measures"))
            .select("doc_id", *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                    fails_base_rules(measures).alias("base_failed"),
                    (~fails_base_rules(measures) & measures["in_band"]).alias("kept"),
                    F.round(measures["ratio"], 3).alias("compression_ratio")))
