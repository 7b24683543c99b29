"""Queries that create tables, write to them and run SQL against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from layerflow.operators.quality import load_counts, union_named_frames
from layerflow.operators.snapshots import RUN, run_ids
from layerflow.plans import exchange
from layerflow.plans.bootstrap import bootstrap
from layerflow.plans.tables import DIM_TEXT, TEXT_STORE
from layerflow.queries import fragments as sql
from layerflow.queries.inputs import (
    RUN_TIME,
    read_input,
    read_loads,
    scratch_prefix,
    scratch_schema,
    create_scratch_warehouse,
)
from layerflow.schemas import LABEL
from layerflow.sources import catalog
from layerflow.sources.warehouse import Table


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse and return its dimension, seeded with the labelled stored texts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    bootstrap(warehouse, read_input(spark, data_dir, "text_store"), RUN_TIME)
    dim_df = warehouse.read(DIM_TEXT)
    return dim_df.select("id", "sk", "text", LABEL, "effective_from", "is_effective")


WAREHOUSE_BOOTSTRAP_SQL = f"""
    SELECT id, row_number() OVER (ORDER BY id) AS sk, text, universo_literario,
           {sql.RUN_TIME_LITERAL} AS effective_from, true AS is_effective
    FROM text_store WHERE universo_literario IS NOT NULL
"""

_LABEL_OVERVIEW = """
    SELECT universo_literario,
           count(*) AS texts,
           coalesce(sum(length(text)), 0) AS characters,
           coalesce(sum(versions), 0) AS versions,
           count_if(versions IS NULL) AS unversioned_texts
    FROM silver_text_store
    LEFT JOIN (SELECT id, count(*) AS versions FROM gold_dim_text GROUP BY id) USING (id)
    GROUP BY universo_literario
"""


def layer_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a gold table with a SQL result: text, character and version counts per label."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    exchange.import_tables(
        warehouse,
        {t: read_input(spark, data_dir, t.name) for t in (TEXT_STORE, DIM_TEXT)},
    )
    return exchange.run_sql(warehouse, _LABEL_OVERVIEW, Table("gold", "label_overview"))


LAYER_SQL_QUERY_SQL = """
    SELECT universo_literario, count(*) AS texts,
           sum(coalesce(length(text), 0))::BIGINT AS characters,
           sum(n)::BIGINT AS versions, count(*) FILTER (n = 0) AS unversioned_texts
    FROM (SELECT *, (SELECT count(*) FROM dim_text d WHERE d.id = s.id) AS n FROM text_store s)
    GROUP BY ALL
"""

_STALE_VERSIONS = """
    SELECT d.sk, d.id, d.universo_literario AS dim_label, s.universo_literario AS store_label
    FROM gold_dim_text d JOIN silver_text_store s ON s.id = d.id
    WHERE d.is_effective AND s.universo_literario IS DISTINCT FROM d.universo_literario
"""


def scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the silver and gold layers for current dimension versions with stale labels."""
    warehouse = create_scratch_warehouse(spark, data_dir, TEXT_STORE, DIM_TEXT)
    return exchange.scan_query(warehouse, _STALE_VERSIONS)


SCAN_QUERY_SQL = f"""
    WITH gold_dim_text AS (FROM dim_text), silver_text_store AS (FROM text_store) {_STALE_VERSIONS}
"""


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one table per layer to the catalog and return each published table's row count."""
    tables = [Table("bronze", "text_loads"), TEXT_STORE, DIM_TEXT]
    warehouse = create_scratch_warehouse(spark, data_dir, *tables)
    catalog_names = exchange.publish_to_catalog(warehouse, tables, scratch_prefix())
    return load_counts(
        {str(table): spark.table(name) for table, name in catalog_names.items()}
    )


CREATE_LAYERS_SQL = """
    SELECT 'bronze.text_loads' AS dataset, count(*) AS loaded_rows FROM text_loads
    UNION ALL SELECT 'silver.text_store', count(*) FROM text_store
    UNION ALL SELECT 'gold.dim_text', count(*) FROM dim_text
"""


def sink_if_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite tables run by run, skipping empty loads; return the final run ids and row counts."""
    bronze_schema = scratch_schema(spark, "bronze")
    loads = read_loads(spark, data_dir)
    targets = {f"{bronze_schema}.{dataset.name}": df for dataset, df in loads.items()}
    for table_name, df in targets.items():
        catalog.create_table_with_defaults(spark, table_name, df.schema, defaults={})
    for run_id in sorted(set().union(*map(run_ids, loads.values()))):
        catalog.overwrite_tables_if_nonempty(
            {t: df.filter(col(RUN) == run_id) for t, df in targets.items()}
        )
    stored_runs = {
        d.name: spark.table(f"{bronze_schema}.{d.name}").select(RUN) for d in loads
    }
    return (
        union_named_frames(stored_runs, "dataset")
        .groupBy("dataset", RUN)
        .agg(count("*").alias("row_count"))
    )


SINK_IF_NONEMPTY_SQL = f"""
    SELECT dataset, run_id, count(*) AS row_count FROM (
        SELECT 'reads' AS dataset, run_id FROM ({sql.latest_run("read_loads")})
        UNION ALL SELECT 'texts', run_id FROM ({sql.latest_run("text_loads")})
        UNION ALL SELECT 'entities', run_id FROM ({sql.latest_run("entity_loads")})
    ) GROUP BY ALL
"""


def create_table_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored texts into a table with defaults for ``effective_from`` and ``is_effective``."""
    table_name = f"{scratch_schema(spark, 'gold')}.first_versions"
    schema = read_input(spark, data_dir, "dim_text").drop("sk").schema
    defaults = {"effective_from": f"TIMESTAMP_NTZ '{RUN_TIME}'", "is_effective": "true"}
    catalog.create_table_with_defaults(spark, table_name, schema, defaults)
    texts_df = read_input(spark, data_dir, "text_store")
    catalog.append_to_table(texts_df.select("id", "text", LABEL), table_name)
    return spark.table(table_name)


CREATE_TABLE_WITH_DEFAULTS_SQL = f"""
    SELECT id, text, universo_literario, {sql.RUN_TIME_LITERAL} AS effective_from,
           true AS is_effective
    FROM text_store
"""
