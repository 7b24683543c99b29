"""Queries that run each corpus operator on a full input table with production settings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha1, sha2, size

from layerflow.llm.jaccard_join import group_near_duplicates
from layerflow.llm.mixing import assign_cyclic_weights, plan_mix
from layerflow.llm.packing import chunk_documents, pack_chunks
from layerflow.llm.quality import LikelihoodRatio, evaluate_quality
from layerflow.llm.style_tree import extract_main_text
from layerflow.llm.substring_dedup import remove_repeated_passages
from layerflow.llm.suffix_dedup import remove_repeated_bytes
from layerflow.llm.token_files import read_token_files, write_token_files
from layerflow.llm.tokenizing import Vocabulary
from layerflow.llm.warc import PAGE_FIELD, REFERRED_PAGE_FIELD, Archive, warc_field
from layerflow.session import create_scratch_dir

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
# WARC records require a fetch timestamp, which the pages table does not have.
CRAWL_TIME = datetime(2024, 4, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def fit_quality_model(docs: DataFrame, data_dir: str) -> LikelihoodRatio:
    """Fit the likelihood ratio of high-quality, non-toxic documents to all ``docs``.

    Documents labelled toxic are used to fit the blocklist.
    """
    labels = read_table(docs.sparkSession, data_dir, "labels")
    trusted_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    return LikelihoodRatio.fit(
        docs, trusted_ids, flagged_ids=labels.filter("toxic = 1")
    )


def packing_vocabulary() -> Vocabulary:
    """Load the tokenizer and end token id used for sequence packing."""
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix of 150% of the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word trigrams, with a Jaccard threshold of 0.9."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), packing_vocabulary()
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in an earlier document."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_docs = evaluate_quality(docs, fit_quality_model(docs, data_dir))
    return scored_docs.select(
        "doc_id", *metric_cols, "base_failed", "kept", "score", "has_barred_word"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, then read them back to list each document."""
    output_dir = create_scratch_dir(spark)
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0)
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, vocabulary)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def warc_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, then read it back to list each record."""
    pages = read_table(spark, data_dir, "pages")
    records = Archive.from_pages(pages, create_scratch_dir(spark), CRAWL_TIME).records()
    record = col("record")
    return records.select(
        warc_field(record, PAGE_FIELD).cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        warc_field(record, "WARC-Type").alias("record_type"),
        warc_field(record, REFERRED_PAGE_FIELD).cast("long").alias("refers_to"),
    )
