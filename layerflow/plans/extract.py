"""The extract job: ingest source files into bronze as the current loads, with lineage columns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from layerflow.functions.basic import collection_literal
from layerflow.operators.lineage import add_load_timestamp, add_source_file
from layerflow.plans.loads import land
from layerflow.plans.tables import (
    DATASETS,
    ENTITIES,
    QUARANTINED_FILES,
    READS,
    TEXTS,
    Dataset,
    Datasets,
)
from layerflow.session import run_in_parallel
from layerflow.sources.files import (
    parse_documents,
    scan_files,
    scan_parquet,
    scan_text_lines,
)
from layerflow.sources.warehouse import Transaction, WriteResult

_REPORT_SCHEMA = "dataset: STRING, loaded_rows: BIGINT, rejected_files: BIGINT"


class Sources(NamedTuple):
    """Source paths for a load: the Parquet export of readings, the texts and the entity names.

    ``datasets`` declares their schemas.
    """

    reads: str
    texts: str
    entities: str
    datasets: Datasets = DATASETS


class ExtractedTexts(NamedTuple):
    """Write results for the parsed rows and the quarantined corrupt files."""

    loaded: WriteResult
    quarantined: WriteResult


def extract(step: Transaction, sources: Sources) -> DataFrame:
    """Load all three sources, and report ``loaded_rows``, ``rejected_files`` and ``written``."""
    datasets = sources.datasets
    reads, texts, entities = run_in_parallel(
        step.spark,
        lambda: extract_reads(step, sources.reads, datasets.reads),
        lambda: extract_texts(step, sources.texts, datasets.texts),
        lambda: extract_entities(step, sources.entities, datasets.entities),
    )
    counts = [
        (reads.count, 0),
        (texts.loaded.count, texts.quarantined.count),
        (entities.count, 0),
    ]
    rows = [
        {"dataset": dataset.name, "loaded_rows": loaded, "rejected_files": rejected}
        for dataset, (loaded, rejected) in zip(datasets, counts)
    ]
    report = inline(collection_literal(rows, f"ARRAY<STRUCT<{_REPORT_SCHEMA}>>"))
    return (
        step.spark.range(1).select(report).withColumn("written", col("loaded_rows") > 0)
    )


def extract_reads(
    step: Transaction, path: str, dataset: Dataset = READS
) -> WriteResult:
    """Load the declared columns of a Parquet export."""
    df = add_source_file(scan_parquet(step.spark, path, dataset.source_schema))
    return _land_with_timestamp(step, dataset, df)


def extract_texts(
    step: Transaction, path: str, dataset: Dataset = TEXTS
) -> ExtractedTexts:
    """Load the declared fields of JSON files, quarantining any that are not a single object."""
    # List the files only once, so that a file arriving mid-run is not reported as corrupt.
    files = scan_files(step.spark, path, ".json")
    files = files.select(col("file_path").alias("etl_source"), "content")
    documents = parse_documents(files, dataset.source_schema)
    loaded = _land_with_timestamp(step, dataset, documents.filter(~col("is_corrupt")))
    # Anti-join on the file path to avoid parsing every file again.
    corrupt = files.select("etl_source").join(loaded.rows, "etl_source", "left_anti")
    return ExtractedTexts(
        loaded, quarantine_files(step, corrupt.withColumn("reason", lit("corrupt")))
    )


def extract_entities(
    step: Transaction, path: str, dataset: Dataset = ENTITIES
) -> WriteResult:
    """Load entity names from text files, one name per line."""
    return _land_with_timestamp(
        step, dataset, scan_text_lines(step.spark, path, "name")
    )


def quarantine_files(step: Transaction, files: DataFrame) -> WriteResult:
    """Append the ``etl_source`` and ``reason`` of rejected files to the quarantine table."""
    return step.append(QUARANTINED_FILES, add_load_timestamp(files, step.load_time))


def _land_with_timestamp(
    step: Transaction, dataset: Dataset, df: DataFrame
) -> WriteResult:
    return land(step, dataset, add_load_timestamp(df, step.load_time))
