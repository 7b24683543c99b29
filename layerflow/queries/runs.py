"""End-to-end pipeline runs that return the dimension or fact table with per-id version numbers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from layerflow.operators.dimensions import number_versions
from layerflow.operators.skew import LookupTable
from layerflow.operators.snapshots import RUN, last_run_id, snapshot
from layerflow.plans import nightly
from layerflow.plans.backfill import backfill
from layerflow.plans.extract import Sources
from layerflow.plans.rollout import rescore
from layerflow.plans.tables import DIM_TEXT, FACT_READS, TEXT_STORE
from layerflow.queries import fragments as sql
from layerflow.queries.cleaning import TEXTS_CLEAN_SQL
from layerflow.queries.inputs import (
    RUN_TIME,
    input_path,
    load_latest_model,
    read_latest_names,
    next_run_id,
    read_input,
    read_loads,
    create_scoring_warehouse,
    create_scratch_warehouse,
)
from layerflow.schemas import LABEL, READING_COLUMNS
from layerflow.session import run_in_parallel


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load to gold, diffing the new delivery and export against the last loads."""
    warehouse = create_scratch_warehouse(spark, data_dir, TEXT_STORE, DIM_TEXT)
    loads = read_loads(spark, data_dir)
    latest_run_ids = run_in_parallel(
        spark, *[partial(last_run_id, df) for df in loads.values()]
    )
    for dataset, run_id in zip(loads, latest_run_ids):
        warehouse.opening[dataset.first_baseline] = snapshot(loads[dataset], run_id)
    delivery_path = input_path(data_dir, "landing_files")
    sources = Sources(input_path(data_dir, "readership"), delivery_path, delivery_path)
    model = load_latest_model(spark, data_dir)
    nightly.incremental_load(
        warehouse, sources, next_run_id(*latest_run_ids), RUN_TIME, model
    )
    return number_versions(warehouse.read(DIM_TEXT), ["id"])


_DELIVERY_CHANGES = f"""
    WITH accepted AS MATERIALIZED (
        FROM (SELECT {sql.stripped("text")} AS text, min(id) AS id
              FROM (SELECT id, text FROM ({sql.json_files()})
                    WHERE id IS NOT NULL AND text IS NOT NULL
                    EXCEPT SELECT id, text FROM ({sql.latest_run("text_loads")}))
              GROUP BY 1)
        QUALIFY count(*) OVER (PARTITION BY id) = 1
    )
    SELECT 0 AS batch_id, a.id, if(s.id IS NULL, a.text, s.text) AS text,
           label AS universo_literario, {sql.RUN_TIME_LITERAL} AS changed_at
    FROM accepted a JOIN ({sql.predicted_labels("accepted")}) USING (id)
    LEFT JOIN text_store s ON s.id = a.id
    WHERE s.universo_literario IS DISTINCT FROM label
"""

INCREMENTAL_LOAD_SQL = sql.numbered_versions(sql.dimension_after(_DELIVERY_CHANGES))


def rescore_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all stored texts with the latest classifier, adding a version per changed label."""
    warehouse = create_scoring_warehouse(spark, data_dir)
    model = load_latest_model(spark, data_dir)
    entity_names = read_latest_names(spark, data_dir)
    rescore(warehouse, model, entity_names, run_id=1, run_time=RUN_TIME)
    return number_versions(warehouse.read(DIM_TEXT), ["id"])


_RELABELLED = f"""
    SELECT 0 AS batch_id, id, text, label AS universo_literario,
           {sql.RUN_TIME_LITERAL} AS changed_at
    FROM text_store s JOIN ({sql.predicted_labels()}) USING (id)
    WHERE s.universo_literario IS DISTINCT FROM label
"""

RESCORE_RUN_SQL = sql.numbered_versions(sql.dimension_after(_RELABELLED))


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the text store and the dimension using only the retained text loads."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    backfill(
        warehouse,
        read_input(spark, data_dir, "text_loads"),
        load_latest_model(spark, data_dir),
    )
    return number_versions(warehouse.read(DIM_TEXT), ["id"])


_REPLAYED_VERSIONS = f"""
    WITH accepted AS MATERIALIZED (
        FROM ({TEXTS_CLEAN_SQL}) WHERE id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY run_id, id) = 1
    )
    SELECT run_id, id, first_value(text) OVER w AS text, label
    FROM accepted JOIN ({sql.predicted_labels("accepted", "run_id, id")}) USING (run_id, id)
    WINDOW w AS (PARTITION BY id ORDER BY run_id)
    QUALIFY label IS DISTINCT FROM lag(label) OVER w
"""

HISTORY_BACKFILL_SQL = sql.numbered_versions(f"""
    SELECT row_number() OVER (ORDER BY run_id, id) AS sk, id, text, label AS universo_literario,
           (SELECT max(etl_created_at) FROM text_loads WHERE run_id = v.run_id) AS effective_from,
           run_id = max(run_id) OVER (PARTITION BY id) AS is_effective
    FROM ({_REPLAYED_VERSIONS}) v
    """)


def nightly_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained loads as nightly runs and return facts joined to their text versions."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    nightly.replay_nightly_runs(
        warehouse, read_loads(spark, data_dir), load_latest_model(spark, data_dir)
    )
    versions_df = number_versions(
        warehouse.read(DIM_TEXT).select("id", "sk", LABEL), ["id"]
    )
    version_lookup = LookupTable(
        versions_df.withColumnRenamed("sk", "text_sk").drop("id"), ["text_sk"]
    )
    facts_df = version_lookup.join(warehouse.read(FACT_READS))
    return facts_df.select(RUN, *READING_COLUMNS, "text_sk", "version_no", LABEL)


NIGHTLY_SEQUENCE_SQL = f"""
    WITH versions AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY run_id, id) AS sk,
               (row_number() OVER w)::INT AS version_no, lead(run_id) OVER w AS next_run
        FROM ({_REPLAYED_VERSIONS}) WINDOW w AS (PARTITION BY id ORDER BY run_id)
    )
    SELECT f.*, coalesce(sk, -1) AS text_sk, version_no, label AS universo_literario
    FROM (SELECT run_id, text_id, datetime, readers FROM read_loads
          EXCEPT SELECT run_id, text_id, datetime, readers FROM ({sql.baselines("read_loads")})) f
    LEFT JOIN versions v
        ON id = text_id AND (v.run_id <= f.run_id OR version_no = 1)
       AND (f.run_id < next_run OR next_run IS NULL)
"""
