"""Queries for name and text cleaning and the underlying column projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerflow.functions import text
from layerflow.operators import clean, columns
from layerflow.operators.identity import resolve_identity_groups
from layerflow.operators.snapshots import compute_run_deltas, run_ids
from layerflow.plans import prepare
from layerflow.queries import fragments as sql
from layerflow.queries.deltas import TEXTS_DELTA_SQL
from layerflow.queries.inputs import input_path, read_input, create_scratch_warehouse
from layerflow.schemas import AUDIT_COLUMNS, LABEL
from layerflow.sources.files import scan_text_lines


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three text store columns the dimension needs, pruning the rest from the scan."""
    return columns.project_columns(
        read_input(spark, data_dir, "text_store"), ["id", "text", LABEL]
    )


PROJECT_COLUMNS_SQL = "SELECT id, text, universo_literario FROM text_store"


def replace_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``text`` in the text loads with a trimmed ``clean_text`` in the same position."""
    loads = read_input(spark, data_dir, "text_loads")
    return columns.replace_column(
        loads, "text", text.strip_whitespace("text"), "clean_text"
    )


REPLACE_COLUMN_SQL = f"""
    SELECT run_id, id, {sql.stripped("text")} AS clean_text, etl_created_at, etl_source
    FROM text_loads
"""


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training texts with leading and trailing whitespace removed."""
    examples = read_input(spark, data_dir, "training_texts")
    return examples.select("example_id", text.strip_whitespace("text").alias("text"))


STRIP_WHITESPACE_SQL = (
    f"SELECT example_id, {sql.stripped('text')} AS text FROM training_texts"
)


def normalize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered name with its trimmed, upper-case form."""
    return _read_delivered_names(spark, data_dir).withColumn(
        "clean_name", text.normalize_name("name")
    )


NORMALIZE_NAME_SQL = f"""
    SELECT *, {sql.upper(sql.stripped("name"))} AS clean_name FROM ({sql.ENTITY_LINES})
"""


def clean_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and deduplicate the newly delivered names, keeping one source file per name."""
    return clean.clean_entities(_read_delivered_names(spark, data_dir))


CLEAN_ENTITIES_SQL = f"""
    SELECT clean_name AS name, min(etl_source) AS etl_source
    FROM ({NORMALIZE_NAME_SQL}) GROUP BY clean_name
"""


def clean_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and deduplicate texts across all loads, keeping the smallest id per text."""
    return clean.clean_texts(
        read_input(spark, data_dir, "text_loads").select("text", "id")
    )


CLEAN_TEXTS_SQL = f"""
    SELECT {sql.stripped("text")} AS text, min(id) AS id
    FROM text_loads WHERE text IS NOT NULL GROUP BY 1
"""


def entities_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the normalized names from all retained loads, deduplicated per run."""
    with create_scratch_warehouse(spark, data_dir).step() as step:
        return prepare.write_clean_entities(
            step, read_input(spark, data_dir, "entity_loads")
        )


ENTITIES_CLEAN_SQL = f"""
    FROM (SELECT * REPLACE ({sql.upper(sql.stripped("name"))} AS name) FROM entity_loads)
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, name ORDER BY etl_created_at, etl_source) = 1
"""


def texts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each load's new texts, trimmed and deduplicated, keeping the smallest id."""
    loads = read_input(spark, data_dir, "text_loads")
    with create_scratch_warehouse(spark, data_dir).step() as step:
        return prepare.write_clean_texts(
            step, compute_run_deltas(loads, run_ids(loads), AUDIT_COLUMNS)
        )


TEXTS_CLEAN_SQL = f"""
    SELECT run_id, text, id, etl_created_at, etl_source
    FROM (SELECT * REPLACE ({sql.stripped("text")} AS text) FROM ({TEXTS_DELTA_SQL}))
    WHERE text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, text
                               ORDER BY id NULLS LAST, etl_created_at, etl_source) = 1
"""


def text_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each id to the smallest id linked to it by a shared text, directly or transitively."""
    return resolve_identity_groups(read_input(spark, data_dir, "text_loads"))


TEXT_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE spokes AS MATERIALIZED (
        SELECT DISTINCT id, if(text <> '', min(id) OVER (PARTITION BY text), id) AS other
        FROM (SELECT id, {sql.stripped("text")} AS text FROM text_loads WHERE id IS NOT NULL)
    ), links AS MATERIALIZED (FROM spokes UNION SELECT other, id FROM spokes),
    reached AS (
        SELECT id, id AS origin FROM links GROUP BY id HAVING id = min(least(id, other))
        UNION SELECT other, origin FROM reached JOIN links USING (id)
    )
    SELECT id, min(origin) AS canonical_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY id
"""


def _read_delivered_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_text_lines(spark, input_path(data_dir, "landing_files"), "name")
