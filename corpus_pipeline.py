"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Extra columns pass through until packing, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from layerflow.llm.documents import PassthroughFrame
from layerflow.llm.jaccard_join import drop_near_duplicates
from layerflow.llm.mixing import assign_cyclic_weights, mix_sources
from layerflow.llm.packing import chunk_documents, pack_chunks
from layerflow.llm.quality import filter_by_quality
from layerflow.llm.queries import (
    SOURCE_WEIGHT_CYCLE,
    fit_quality_model,
    packing_vocabulary,
    read_table,
)
from layerflow.llm.runtime import store
from layerflow.llm.suffix_dedup import remove_repeated_bytes


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules: junk, toxic, null and empty texts."""
    return filter_by_quality(docs, fit_quality_model(docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every duplicated 200-byte substring and recompute ``n_chars``.

    No rows are dropped. Null and fully duplicated texts become empty strings.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    deduplicated = remove_repeated_bytes(passthrough.rows)
    return passthrough.restore(deduplicated, n_chars=length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Drop texts with no words."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack all rows, duplicates included. Return each chunk's token ids and position."""
    chunks = chunk_documents(docs, packing_vocabulary())
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("mix_sources", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
