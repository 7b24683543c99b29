"""Queries that scan the sources and ingest them into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from layerflow.operators import lineage
from layerflow.operators.snapshots import get_latest_snapshot
from layerflow.plans import extract
from layerflow.plans.loads import current_load
from layerflow.plans.reconcile import reconcile_delivery
from layerflow.plans.tables import ENTITIES, READS, TEXT_STORE, TEXTS
from layerflow.queries import fragments as sql
from layerflow.queries.inputs import (
    RUN_TIME,
    input_path,
    load_latest_model,
    read_input,
    create_scratch_warehouse,
)
from layerflow.sources import files


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the readership export with its stored schema, including the exporter's index column."""
    return files.scan_parquet(spark, input_path(data_dir, "readership"))


SCAN_PARQUET_SQL = "SELECT * FROM readership"


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the same load timestamp to every row of the export."""
    return lineage.add_load_timestamp(
        read_input(spark, data_dir, "readership"), RUN_TIME
    )


STAMP_LOAD_TIME_SQL = (
    f"SELECT *, {sql.RUN_TIME_LITERAL} AS etl_created_at FROM readership"
)


def extract_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three sources into bronze, and report rows loaded and files rejected per dataset."""
    landing_path = input_path(data_dir, "landing_files")
    sources = extract.Sources(
        input_path(data_dir, "readership"), landing_path, landing_path
    )
    with create_scratch_warehouse(spark, data_dir).step(RUN_TIME) as step:
        return extract.extract(step, sources)


EXTRACT_TO_BRONZE_SQL = f"""
    SELECT *, loaded_rows > 0 AS written FROM (
        SELECT 'reads' AS dataset, count(*) AS loaded_rows, 0 AS rejected_files FROM readership
        UNION ALL
        SELECT 'texts', count(*) FILTER (NOT is_corrupt), count(*) FILTER (is_corrupt)
        FROM ({sql.json_files()})
        UNION ALL
        SELECT 'entities', count(*), 0 FROM ({sql.ENTITY_LINES})
    )
"""


def extract_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON files into bronze, and return one row per loaded or quarantined file."""
    with create_scratch_warehouse(spark, data_dir).step(RUN_TIME) as step:
        loaded, quarantined = extract.extract_texts(
            step, input_path(data_dir, "landing_files")
        )
    return loaded.rows.unionByName(quarantined.rows, allowMissingColumns=True).select(
        "etl_source",
        "id",
        "text",
        isnotnull("reason").alias("is_corrupt"),
        "etl_created_at",
    )


EXTRACT_TEXT_FILES_SQL = f"""
    SELECT etl_source, id, text, is_corrupt, {sql.RUN_TIME_LITERAL} AS etl_created_at
    FROM ({sql.json_files()})
"""


def extract_entity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entity name lists into bronze, one raw line per row, and return that table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    with warehouse.step(RUN_TIME) as step:
        extract.extract_entities(step, input_path(data_dir, "landing_files"))
    return current_load(warehouse.step(), ENTITIES)


EXTRACT_ENTITY_LINES_SQL = f"""
    SELECT name, {sql.RUN_TIME_LITERAL} AS etl_created_at, etl_source FROM ({sql.ENTITY_LINES})
"""


def extract_readership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readership export into bronze with lineage columns, and return that table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    with warehouse.step(RUN_TIME) as step:
        extract.extract_reads(step, input_path(data_dir, "readership"))
    return current_load(warehouse.step(), READS)


def delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's outcome: why it is filtered out, or the result of its merge."""
    warehouse = create_scratch_warehouse(spark, data_dir, TEXT_STORE)
    loads = read_input(spark, data_dir, "text_loads")
    model = load_latest_model(spark, data_dir)
    warehouse.opening[TEXTS.first_baseline] = get_latest_snapshot(loads)
    with warehouse.step() as step:
        return reconcile_delivery(step, input_path(data_dir, "landing_files"), model)


DELIVERY_RECONCILE_SQL = f"""
    WITH screened AS MATERIALIZED (
        SELECT file_path, id, text, CASE
            WHEN suffix(file_path, '.txt') THEN 'name_list'
            WHEN NOT suffix(file_path, '.json') THEN 'ignored'
            WHEN is_corrupt THEN 'corrupt'
            WHEN id IS NULL OR text IS NULL THEN 'incomplete'
            WHEN EXISTS (FROM ({sql.latest_run("text_loads")}) b
                         WHERE b.id = j.id AND b.text = j.text) THEN 'already_loaded'
        END AS outcome
        FROM landing_files LEFT JOIN ({sql.json_files()}) j ON etl_source = file_path
    ), fresh AS MATERIALIZED (
        SELECT *, first_value(file_path) OVER (PARTITION BY {sql.stripped("text")}
                                               ORDER BY id, file_path) AS kept_path
        FROM screened WHERE outcome IS NULL
    ), kept AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY id) > 1 AS contested
        FROM fresh WHERE kept_path = file_path
    )
    SELECT file_path, outcome, NULL::VARCHAR AS universo_literario, NULL::VARCHAR AS kept_path
    FROM screened WHERE outcome IS NOT NULL
    UNION ALL SELECT file_path, 'duplicate', NULL, kept_path FROM fresh WHERE kept_path <> file_path
    UNION ALL
    SELECT file_path, CASE WHEN contested THEN 'conflict' WHEN s.id IS NULL THEN 'inserted'
                           WHEN universo_literario = label THEN 'same_label' ELSE 'relabelled' END,
           if(contested, NULL, label), NULL
    FROM kept JOIN ({sql.predicted_labels("kept", "file_path")}) USING (file_path)
    LEFT JOIN text_store s ON s.id = kept.id
"""
