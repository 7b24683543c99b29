"""Data quality checks and profiling queries for the loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from layerflow.functions import hashing
from layerflow.functions.clock import epoch_micros
from layerflow.operators import quality
from layerflow.operators.sketches import estimate_deltas
from layerflow.operators.snapshots import RUN, run_ids
from layerflow.plans.readings import validate_reads
from layerflow.plans.tables import QUARANTINED_READS, VALID_READS
from layerflow.queries.inputs import read_input, read_loads, create_scratch_warehouse
from layerflow.schemas import EXPORT_INDEX_COLUMN, LABEL, READING_COLUMNS

# Maps each input table to its (not-null columns, composite unique key).
CONSTRAINTS = {
    "entity_loads": (["name"], [RUN, "name"]),
    "text_loads": (["id", "text"], [RUN, "id"]),
    "read_loads": (["text_id", "datetime", "readers"], [RUN, "text_id", "datetime"]),
    "scored_texts": (["id", LABEL], ["batch_id", "id"]),
}

_PREVIEW_ORDER = ("datetime", "text_id", "readers", EXPORT_INDEX_COLUMN)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null and unique constraint, which Parquet does not enforce."""
    reports = {
        table: quality.check_constraints(
            read_input(spark, data_dir, table), not_null, [unique_key]
        )
        for table, (not_null, unique_key) in CONSTRAINTS.items()
    }
    return quality.union_named_frames(reports, "table_name")


CHECK_CONSTRAINTS_SQL = """
    SELECT table_name, if(contains(column_names, ','), 'unique', 'not_null') AS rule, column_names,
           checked_rows, violations, violations = 0 AS passed
    FROM (
        SELECT 'entity_loads' AS table_name, count(*) AS checked_rows,
               count(*) - count(name) AS name,
               count(name) - count(DISTINCT run_id || '|' || name) AS "run_id,name"
        FROM entity_loads
        UNION ALL BY NAME
        SELECT 'text_loads' AS table_name, count(*) AS checked_rows,
               count(*) - count(id) AS id, count(*) - count(text) AS text,
               count(id) - count(DISTINCT run_id || '|' || id) AS "run_id,id"
        FROM text_loads
        UNION ALL BY NAME
        SELECT 'read_loads' AS table_name, count(*) AS checked_rows,
               count(*) - count(text_id) AS text_id, count(*) - count(datetime) AS datetime,
               count(*) - count(readers) AS readers,
               count(slot) - count(DISTINCT slot) AS "run_id,text_id,datetime"
        FROM (SELECT *, run_id || '|' || datetime || '|' || text_id AS slot FROM read_loads)
        UNION ALL BY NAME
        SELECT 'scored_texts' AS table_name, count(*) AS checked_rows, count(*) - count(id) AS id,
               count(*) - count(universo_literario) AS universo_literario,
               count(id) - count(DISTINCT batch_id || '|' || id) AS "batch_id,id"
        FROM scored_texts
    ) UNPIVOT (violations FOR column_names IN (COLUMNS(* EXCLUDE (table_name, checked_rows))))
"""


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each dataset's retained snapshots."""
    return quality.load_counts(
        {d.name: df for d, df in read_loads(spark, data_dir).items()}
    )


LOAD_COUNTS_SQL = """
    SELECT 'reads' AS dataset, count(*) AS loaded_rows FROM read_loads
    UNION ALL SELECT 'texts', count(*) FROM text_loads
    UNION ALL SELECT 'entities', count(*) FROM entity_loads
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the new export in a deterministic order."""
    return quality.preview(read_input(spark, data_dir, "readership"), _PREVIEW_ORDER)


PREVIEW_SQL = (
    "FROM readership ORDER BY datetime, text_id, readers, __index_level_0__ LIMIT 20"
)


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of each retained export in a deterministic order."""
    preview_df = quality.preview_loads(
        read_input(spark, data_dir, "read_loads"), _PREVIEW_ORDER
    )
    return preview_df.select(RUN, "position", *_PREVIEW_ORDER)


LOAD_PREVIEW_SQL = """
    SELECT run_id, (row_number() OVER w)::INT AS position,
           datetime, text_id, readers, __index_level_0__
    FROM read_loads
    WINDOW w AS (PARTITION BY run_id ORDER BY datetime, text_id, readers, __index_level_0__)
    QUALIFY position <= 20
"""


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row, null and distinct counts and growth per load and column to catch bad extracts."""
    profiles = {
        dataset.name: quality.profile_loads(loads, dataset.business)
        for dataset, loads in read_loads(spark, data_dir).items()
    }
    return quality.union_named_frames(profiles, "dataset")


LOAD_PROFILE_SQL = """
    SELECT dataset, run_id, column_name, count(*) AS row_count,
           count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
           count(*) / lag(count(*)) OVER (PARTITION BY dataset, column_name ORDER BY run_id)
               AS growth
    FROM (
        SELECT 'reads', run_id, 'datetime', datetime::VARCHAR FROM read_loads
        UNION ALL SELECT 'reads', run_id, 'readers', readers::VARCHAR FROM read_loads
        UNION ALL SELECT 'reads', run_id, 'text_id', text_id FROM read_loads
        UNION ALL SELECT 'texts', run_id, 'id', id FROM text_loads
        UNION ALL SELECT 'texts', run_id, 'text', text FROM text_loads
        UNION ALL SELECT 'entities', run_id, 'name', name FROM entity_loads
    ) cells (dataset, run_id, column_name, value)
    GROUP BY dataset, run_id, column_name
"""


def approx_delta_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct and new reading counts per retained export without shuffling the rows."""
    loads = read_input(spark, data_dir, "read_loads")
    estimates = estimate_deltas(loads, READING_COLUMNS, run_ids(loads))
    return estimates.withColumnsRenamed(
        {"distinct": "distinct_readings", "new": "new_readings"}
    )


def reads_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the export, and return both valid and quarantined readings with their status."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    with warehouse.step() as step:
        validate_reads(step, read_input(spark, data_dir, "readership"))
    valid_df = warehouse.read(VALID_READS).withColumn("verdict", lit("ok"))
    return valid_df.unionByName(warehouse.read(QUARANTINED_READS))


READS_VALIDATE_SQL = """
    SELECT text_id, datetime, readers, count(*) AS copies,
           CASE WHEN text_id IS NULL OR datetime IS NULL THEN 'missing_key'
                WHEN NOT regexp_full_match(text_id, '[0-9a-f]{40}') THEN 'bad_id'
                WHEN readers IS NULL OR readers < 0 THEN 'bad_readers'
                WHEN count(*) FILTER (readers >= 0) OVER (PARTITION BY text_id, datetime) > 1
                    THEN 'conflict'
                ELSE 'ok' END AS verdict
    FROM readership GROUP BY text_id, datetime, readers
"""


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored text's SHA-1 hash and an MD5 fingerprint of its label and text."""
    return read_input(spark, data_dir, "text_store").select(
        "id",
        hashing.content_hash("text").alias("text_sha1"),
        hashing.row_fingerprint([LABEL, "text"]).alias("md5"),
    )


CONTENT_HASH_SQL = """
    SELECT id, sha1(text) AS text_sha1,
           md5(concat('=' || universo_literario, '|', '=' || text)) AS md5
    FROM text_store
"""


def content_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each loaded text's id matches its content hash and source file name."""
    return quality.audit_content_hashes(read_input(spark, data_dir, "text_loads"))


CONTENT_HASH_AUDIT_SQL = """
    SELECT DISTINCT run_id, id, etl_source, sha1(text) AS text_sha1,
           coalesce(id = sha1(text), false) AS hash_matches,
           coalesce(string_split(etl_source, '/')[-1] = id || '.json', false) AS file_matches
    FROM text_loads
"""


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retained reading with an MD5 of its business columns, stable across loads."""
    md5 = hashing.row_fingerprint(
        [epoch_micros("datetime"), "readers", "text_id"]
    ).alias("md5")
    loads = read_input(spark, data_dir, "read_loads")
    return loads.select(RUN, "datetime", "readers", "text_id", md5)


ROW_FINGERPRINTS_SQL = """
    SELECT run_id, datetime, readers, text_id,
           md5(concat('=' || epoch_us(datetime), '|', '=' || readers, '|', '=' || text_id)) AS md5
    FROM read_loads
"""
