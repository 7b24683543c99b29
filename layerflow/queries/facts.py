"""Queries that load facts, resolve surrogate keys and apply reading corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from layerflow.operators import facts, ordering
from layerflow.operators.dimensions import current_versions
from layerflow.operators.readings import (
    totals_per_text,
    filter_valid_rows,
    distinct_valid_readings,
)
from layerflow.operators.skew import LookupTable
from layerflow.operators.snapshots import RUN, last_run_id, run_ids, snapshot
from layerflow.plans import facts as jobs
from layerflow.plans.dimension import load_dimension
from layerflow.plans.readings import merge_read_corrections, refresh_daily_totals
from layerflow.plans.tables import (
    DAILY_TOTAL_CHANGES,
    DIM_TEXT,
    FACT_READS,
    MERGED_READS,
)
from layerflow.queries import fragments as sql
from layerflow.queries.deltas import READS_DELTA_SQL
from layerflow.queries.inputs import next_run_id, read_input, create_scratch_warehouse
from layerflow.schemas import EXPORT_INDEX_COLUMN, LABEL, READING_COLUMNS


def fact_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row with its text's current surrogate key, or -1 if unmatched."""
    readings = read_input(spark, data_dir, "readership").select(*READING_COLUMNS)
    return facts.fact_reads(readings, read_input(spark, data_dir, "dim_text"))


FACT_READS_SQL = sql.keyed_facts("SELECT text_id, datetime, readers FROM readership")


def fact_reads_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export's new readings to the fact table, and return the appended rows."""
    loads, export = (
        read_input(spark, data_dir, name) for name in ("read_loads", "readership")
    )
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_TEXT)
    last_run = last_run_id(loads)
    jobs.load_facts(warehouse, next_run_id(last_run), export, snapshot(loads, last_run))
    return warehouse.read(FACT_READS).select("text_sk", *READING_COLUMNS)


FACT_READS_LOAD_SQL = sql.keyed_facts(
    f"SELECT text_id, datetime, readers FROM ({READS_DELTA_SQL})"
)


def fact_reads_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts from all retained exports, simulating a failure and restart in the last run."""
    loads = read_input(spark, data_dir, "read_loads")
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_TEXT)
    *_, baseline_run, last_run = [None, None, *run_ids(loads)]
    if last_run is not None:
        jobs.load_fact_history(warehouse, loads.filter(col(RUN) < last_run))
        uncommitted_step = warehouse.step()
        key_lookup = facts.CurrentKeyLookup(warehouse.read(DIM_TEXT))
        export = snapshot(loads, last_run)
        previous = snapshot(loads, baseline_run)
        jobs.append_new_readings(
            uncommitted_step, last_run, export, previous, key_lookup
        )
    jobs.load_fact_history(warehouse, loads)
    return warehouse.read(FACT_READS).select(RUN, "text_sk", *READING_COLUMNS)


_NEW_PER_RUN = f"""
    SELECT run_id, text_id, datetime, readers FROM read_loads
    EXCEPT SELECT run_id, text_id, datetime, readers FROM ({sql.baselines("read_loads")})
"""

FACT_READS_RESTART_SQL = f"""
    SELECT run_id, text_sk, text_id, datetime, readers FROM ({sql.keyed_facts(_NEW_PER_RUN)})
"""


def fact_reads_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid reading with its text's surrogate key and label as of the reading time."""
    reads = read_input(spark, data_dir, "readership")
    dim = read_input(spark, data_dir, "dim_text")
    return facts.with_version_as_of(
        distinct_valid_readings(reads), dim, [LABEL], filter_valid_rows(reads)
    )


FACT_READS_AS_OF_SQL = f"""
    SELECT r.*, coalesce(sk, -1) AS text_sk, universo_literario
    FROM ({sql.VALID_READINGS}) r
    ASOF LEFT JOIN (FROM dim_text QUALIFY sk = max(sk) OVER (PARTITION BY id, effective_from))
                ON text_id = id AND datetime >= effective_from
"""


def fact_late_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts, then late-arriving dimension rows; re-key and return the newly matched facts."""
    export = read_input(spark, data_dir, "readership")
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_TEXT)
    jobs.load_facts(warehouse, 1, export, previous=export.limit(0))
    with warehouse.step() as step:
        load_dimension(step, read_input(spark, data_dir, "text_changes"))
        rekeyed = jobs.rekey_unknown_facts(step)
    versions = current_versions(
        warehouse.read(DIM_TEXT), ["id"], [LABEL, "effective_from"]
    )
    dim_lookup = LookupTable(
        versions.drop("id").withColumnRenamed("sk", "text_sk"), ["text_sk"]
    )
    return dim_lookup.join(rekeyed).select(
        *READING_COLUMNS, "text_sk", LABEL, "effective_from"
    )


FACT_LATE_KEYS_SQL = f"""
    SELECT DISTINCT text_id, datetime, readers, sk AS text_sk, universo_literario, effective_from
    FROM readership JOIN ({sql.dimension_after(sql.VERSION_CHANGES)}) ON id = text_id
    WHERE is_effective AND text_id NOT IN (SELECT id FROM dim_text WHERE is_effective)
"""


def orphan_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report texts with orphaned readings: the reason, totals and any candidate replacement id."""
    totals = totals_per_text(read_input(spark, data_dir, "readership"))
    dim = read_input(spark, data_dir, "dim_text")
    loads = read_input(spark, data_dir, "text_loads")
    orphans = facts.explain_orphans(totals, dim, loads)
    return orphans.select("text_id", "reason", "twin_id", "readings", "total_readers")


ORPHAN_READS_SQL = f"""
    WITH current_ids AS (SELECT id FROM dim_text WHERE is_effective),
    texts AS (SELECT DISTINCT id, nullif({sql.stripped("text")}, '') AS text FROM text_loads),
    twins AS (
        SELECT a.id AS text_id, min(b.id) AS twin_id
        FROM texts a JOIN texts b USING (text) WHERE b.id IN (FROM current_ids) GROUP BY ALL
    )
    SELECT text_id,
           CASE WHEN text_id IN (SELECT id FROM dim_text) THEN 'no_current_version'
                WHEN twin_id IS NOT NULL THEN 'duplicate_text'
                WHEN text_id IN (SELECT id FROM texts) THEN 'not_loaded'
                ELSE 'unknown' END AS reason,
           twin_id, count(*) AS readings, sum(readers)::BIGINT AS total_readers
    FROM ({sql.VALID_READINGS}) LEFT JOIN twins USING (text_id)
    WHERE text_id NOT IN (FROM current_ids)
    GROUP BY text_id, twin_id
"""


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless, deterministic keys to the export, offset by the ``read_loads`` row count."""
    sort_columns = [*READING_COLUMNS, EXPORT_INDEX_COLUMN]
    key_offset = read_input(spark, data_dir, "read_loads").count()
    export = read_input(spark, data_dir, "readership").select(*sort_columns)
    return ordering.assign_surrogate_keys(export, key_offset, sort_columns)


ASSIGN_SURROGATE_KEYS_SQL = """
    SELECT (SELECT count(*) FROM read_loads)
               + row_number() OVER (ORDER BY text_id, datetime, readers, __index_level_0__) AS sk,
           text_id, datetime, readers, __index_level_0__
    FROM readership
"""


def reads_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all exports into one count per text and timestamp, overwriting corrected counts."""
    loads = read_input(spark, data_dir, "read_loads").select(*READING_COLUMNS, RUN)
    run_id = lit(next_run_id(last_run_id(loads))).alias(RUN)
    export = read_input(spark, data_dir, "readership").select(*READING_COLUMNS, run_id)
    warehouse = create_scratch_warehouse(spark, data_dir)
    with warehouse.step() as step:
        merge_read_corrections(step, loads.unionByName(export))
    return warehouse.read(MERGED_READS)


READS_CORRECTIONS_MERGE_SQL = """
    WITH counts AS (
        SELECT text_id, datetime, max(readers) AS readers, row_number() OVER w AS turn,
               max(readers) <> lag(max(readers)) OVER w AS corrected
        FROM (FROM read_loads UNION ALL BY NAME FROM readership)
        WHERE text_id IS NOT NULL AND datetime IS NOT NULL AND readers >= 0
        GROUP BY text_id, datetime, run_id
        WINDOW w AS (PARTITION BY text_id, datetime ORDER BY run_id NULLS LAST)
    )
    SELECT text_id, datetime, arg_max(readers, turn) AS readers,
           arg_min(readers, turn) AS first_readers, count(*) FILTER (corrected) AS corrections
    FROM counts GROUP BY text_id, datetime
"""


def daily_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily totals per text from each retained export, and return the changes per run."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    with warehouse.step() as step:
        refresh_daily_totals(step, read_input(spark, data_dir, "read_loads"))
    return warehouse.read(DAILY_TOTAL_CHANGES)


_DAILY_TOTALS = """
    SELECT run_id, text_id, datetime::DATE AS day, sum(readers)::BIGINT AS total
    FROM (SELECT DISTINCT run_id, text_id, datetime, readers FROM ({loads})
          WHERE text_id IS NOT NULL AND datetime IS NOT NULL AND readers >= 0)
    GROUP BY ALL
"""

DAILY_TOTALS_REFRESH_SQL = f"""
    SELECT run_id, text_id, day, earlier.total AS old_total, later.total AS new_total
    FROM ({_DAILY_TOTALS.format(loads=sql.baselines("read_loads"))}) earlier
    FULL JOIN ({_DAILY_TOTALS.format(loads="FROM read_loads")}) later USING (run_id, text_id, day)
    WHERE earlier.total IS DISTINCT FROM later.total
"""
