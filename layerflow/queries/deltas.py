"""Queries that detect changes between consecutive full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from layerflow.operators import snapshots
from layerflow.operators.lineage import add_load_timestamp, add_source_file
from layerflow.operators.snapshots import RUN, get_latest_snapshot, run_ids, snapshot
from layerflow.plans import delta
from layerflow.plans import loads as bronze
from layerflow.plans.extract import extract_texts
from layerflow.plans.tables import (
    DELTA_LOG,
    READS,
    READS_HISTORY,
    SOURCE_CHANGES,
    TEXTS,
    Dataset,
)
from layerflow.queries import fragments as sql
from layerflow.queries.inputs import (
    RUN_TIME,
    input_path,
    next_run_id,
    read_input,
    read_loads,
    create_scratch_warehouse,
)
from layerflow.schemas import AUDIT_COLUMNS, READING_COLUMNS
from layerflow.session import create_scratch_dir
from layerflow.sources.warehouse import Warehouse

TEXTS_WITH_META = Dataset(
    "texts",
    "id STRING, text STRING, meta STRUCT<id: BIGINT, tags: ARRAY<STRING>>",
    business=("id", "text", "meta"),
)


def snapshot_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export rows missing from the latest retained load, comparing the index column too."""
    previous = get_latest_snapshot(read_input(spark, data_dir, "read_loads"))
    return snapshots.snapshot_minus(read_input(spark, data_dir, "readership"), previous)


SNAPSHOT_MINUS_SQL = f"""
    SELECT datetime, readers, text_id, __index_level_0__ FROM readership
    EXCEPT SELECT datetime, readers, text_id, __index_level_0__ FROM ({sql.latest_run("read_loads")})
"""


def reads_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the readings that are new or corrected since the latest retained load."""
    loads = read_input(spark, data_dir, "read_loads")
    last_run_id = snapshots.last_run_id(loads)
    export = add_load_timestamp(
        add_source_file(read_input(spark, data_dir, "readership")), RUN_TIME
    )
    baseline = {READS.first_baseline: snapshot(loads, last_run_id)}
    with Warehouse(spark, create_scratch_dir(spark), baseline).step() as step:
        write_result = delta.write_delta(step, READS, next_run_id(last_run_id), export)
    return write_result.rows.select("datetime", "readers", "text_id")


READS_DELTA_SQL = f"""
    SELECT datetime, readers, text_id FROM readership
    EXCEPT SELECT datetime, readers, text_id FROM ({sql.latest_run("read_loads")})
"""


def snapshot_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load's texts that have no exact match in the text store, with lineage."""
    latest = get_latest_snapshot(read_input(spark, data_dir, "text_loads"))
    return snapshots.snapshot_delta(
        latest, read_input(spark, data_dir, "text_store"), AUDIT_COLUMNS
    )


SNAPSHOT_DELTA_SQL = f"""
    SELECT id, text, etl_created_at, etl_source FROM ({sql.latest_run("text_loads")}) l
    WHERE NOT EXISTS (FROM text_store s WHERE s.id = l.id AND s.text IS NOT DISTINCT FROM l.text)
    QUALIFY row_number() OVER (PARTITION BY id, text ORDER BY etl_created_at, etl_source) = 1
"""


def texts_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the new and changed texts of each retained load, partitioned by run."""
    loads = read_input(spark, data_dir, "text_loads")
    with create_scratch_warehouse(spark, data_dir).step() as step:
        return step.replace(
            TEXTS.delta,
            snapshots.compute_run_deltas(loads, run_ids(loads), AUDIT_COLUMNS),
        ).rows


TEXTS_DELTA_SQL = f"""
    SELECT run_id, id, text, etl_created_at, etl_source FROM text_loads l
    WHERE NOT EXISTS (
        FROM ({sql.baselines("text_loads")}) b
        WHERE b.run_id = l.run_id
          AND b.id IS NOT DISTINCT FROM l.id AND b.text IS NOT DISTINCT FROM l.text
    )
    QUALIFY row_number() OVER (PARTITION BY run_id, id, text
                               ORDER BY etl_created_at, etl_source) = 1
"""


def declared_columns_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered texts with an extra ``meta`` field in the schema and return the delta."""
    loads = read_input(spark, data_dir, "text_loads")
    warehouse = create_scratch_warehouse(spark, data_dir)
    last_run_id = snapshots.last_run_id(loads)
    warehouse.opening[TEXTS_WITH_META.first_baseline] = snapshot(loads, last_run_id)
    with warehouse.step(RUN_TIME) as step:
        extract_texts(step, input_path(data_dir, "landing_files"), TEXTS_WITH_META)
        delta.write_deltas_and_rotate(step, next_run_id(last_run_id), [TEXTS_WITH_META])
    meta_columns = [
        col(f"meta.{name}").alias(f"meta_{name}") for name in ("id", "tags")
    ]
    delta_df = warehouse.read(TEXTS_WITH_META.delta)
    return delta_df.select("etl_source", "id", "text", *meta_columns, "etl_created_at")


DECLARED_COLUMNS_LOAD_SQL = f"""
    SELECT min(etl_source) AS etl_source, id, text, meta.id AS meta_id, meta.tags AS meta_tags,
           {sql.RUN_TIME_LITERAL} AS etl_created_at
    FROM (SELECT j.*, from_json(TRY_CAST(content AS JSON) -> '$.meta',
                                '{{"id": "BIGINT", "tags": ["VARCHAR"]}}') AS meta
          FROM ({sql.json_files()}) j JOIN landing_files ON file_path = etl_source
          WHERE NOT is_corrupt) f
    WHERE meta IS NOT NULL OR NOT EXISTS (
        FROM ({sql.latest_run("text_loads")}) b
        WHERE b.id IS NOT DISTINCT FROM f.id AND b.text IS NOT DISTINCT FROM f.text
    )
    GROUP BY id, text, meta
"""


def snapshot_delta_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all retained loads through the delta job in run order and return the job's log."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    delta.replay_loads(warehouse, read_loads(spark, data_dir))
    return warehouse.read(DELTA_LOG)


SNAPSHOT_DELTA_ROTATE_SQL = """
    WITH loads AS (
        SELECT 'reads' AS dataset, run_id, json_array(datetime, readers, text_id) AS content
        FROM read_loads
        UNION ALL SELECT 'texts', run_id, json_array(id, text) FROM text_loads
        UNION ALL SELECT 'entities', run_id, json_array(name) FROM entity_loads
    ), runs AS (
        SELECT *, (SELECT max(run_id) FROM loads WHERE dataset = r.dataset AND run_id < r.run_id)
                      AS baseline_run_id
        FROM (SELECT unnest(['reads', 'texts', 'entities']) AS dataset, run_id
              FROM (SELECT DISTINCT run_id FROM loads)) r
    )
    SELECT dataset, run_id, baseline_run_id, count(content) AS loaded_rows,
           count(DISTINCT content) FILTER (known IS NULL) AS delta_rows
    FROM runs
    LEFT JOIN loads USING (dataset, run_id)
    LEFT JOIN (SELECT DISTINCT dataset, run_id AS baseline_run_id, content, 1 AS known FROM loads)
    USING (dataset, baseline_run_id, content)
    GROUP BY ALL
"""


def snapshot_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and rotate each retained text load in run order and return the final baseline."""
    loads = read_input(spark, data_dir, "text_loads")
    warehouse = create_scratch_warehouse(spark, data_dir)
    for run_id in run_ids(loads):
        with warehouse.step() as step:
            bronze.land(step, TEXTS, snapshot(loads, run_id))
            bronze.snapshot_rotate(step, TEXTS, run_id)
    return bronze.previous_load(warehouse.step(), TEXTS)


SNAPSHOT_ROTATE_SQL = f"SELECT * EXCLUDE ({RUN}) FROM ({sql.latest_run('text_loads')})"


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the inserts, updates and deletes between consecutive text loads."""
    loads = read_input(spark, data_dir, "text_loads")
    rows_with_id = loads.filter(col("id").isNotNull())
    change_feed = snapshots.compute_snapshot_changes(
        rows_with_id, ["id"], "text", run_ids(loads)
    )
    with create_scratch_warehouse(spark, data_dir).step() as step:
        return step.replace(SOURCE_CHANGES, change_feed).rows


SNAPSHOT_CHANGE_FEED_SQL = f"""
    WITH now AS (
        SELECT run_id, id, min(text) AS text FROM text_loads WHERE id IS NOT NULL GROUP BY ALL
    ), earlier AS (
        SELECT run_id, id, min(text) AS text FROM ({sql.baselines("text_loads")})
        WHERE id IS NOT NULL GROUP BY ALL
    )
    SELECT run_id, id, change_action, count(*) OVER (PARTITION BY run_id, id) = 2 AS is_update, text
    FROM (SELECT *, 'INSERT' AS change_action FROM (FROM now EXCEPT FROM earlier)
          UNION ALL SELECT *, 'DELETE' FROM (FROM earlier EXCEPT FROM now))
"""


def snapshot_presence_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranges of consecutive runs in which each reading was present."""
    loads = read_input(spark, data_dir, "read_loads")
    history = snapshots.compute_presence_ranges(loads, READING_COLUMNS, run_ids(loads))
    with create_scratch_warehouse(spark, data_dir).step() as step:
        return step.replace(READS_HISTORY, history).rows


SNAPSHOT_PRESENCE_RANGES_SQL = """
    SELECT text_id, datetime, readers, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
           count(*) AS runs, max(run_id) = (SELECT max(run_id) FROM read_loads) AS is_current
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY run_id)
                  - row_number() OVER (PARTITION BY text_id, datetime, readers ORDER BY run_id)
                      AS stretch
        FROM (SELECT DISTINCT run_id, text_id, datetime, readers FROM read_loads)
    )
    GROUP BY text_id, datetime, readers, stretch
"""
