"""Queries that load, read and repair the SCD Type 2 text dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from layerflow.functions.clock import timestamp_literal
from layerflow.operators import dimensions
from layerflow.plans.dimension import load_dimension, repair_dimension
from layerflow.plans.tables import DIM_TEXT
from layerflow.queries import fragments as sql
from layerflow.queries.inputs import RUN_TIME, read_input, create_scratch_warehouse
from layerflow.queries.merges import CHANGE_FEED_COMPACT_SQL, change_feed_compact
from layerflow.schemas import LABEL

AS_OF_TIME = datetime(2024, 2, 15, 2)


def dim_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every batch of the change feed to the dimension, and return all its versions."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_TEXT)
    with warehouse.step() as step:
        load_dimension(step, read_input(spark, data_dir, "text_changes"))
    return dimensions.number_versions(warehouse.read(DIM_TEXT), ["id"])


DIM_TEXT_LOAD_SQL = sql.numbered_versions(sql.dimension_after(sql.VERSION_CHANGES))

_NET_VERSIONS = f"""
    SELECT 0 AS batch_id, *, {sql.RUN_TIME_LITERAL} AS changed_at FROM ({CHANGE_FEED_COMPACT_SQL})
    WHERE change_action = 'INSERT' AND universo_literario IS NOT NULL
"""


def scd2_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after expiring the versions superseded by the feed's net changes."""
    dim = read_input(spark, data_dir, "dim_text")
    return dimensions.scd2_expire(dim, _net_changes(spark, data_dir), ["id"])


SCD2_EXPIRE_SQL = f"""
    FROM ({sql.dimension_after(_NET_VERSIONS)}) WHERE sk IN (SELECT sk FROM dim_text)
"""


def scd2_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension with an initial version for each new id in the feed's net changes."""
    dim = read_input(spark, data_dir, "dim_text")
    changes = _net_changes(spark, data_dir)
    return dimensions.scd2_insert_new(dim, changes, ["id"], timestamp_literal(RUN_TIME))


SCD2_INSERT_NEW_SQL = sql.dimension_after(
    f"FROM ({_NET_VERSIONS}) ANTI JOIN dim_text USING (id)"
)


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after applying the feed's net changes as a single batch."""
    dim = read_input(spark, data_dir, "dim_text")
    changes = _net_changes(spark, data_dir)
    return dimensions.scd2_apply(dim, changes, ["id"], timestamp_literal(RUN_TIME))


SCD2_APPLY_SQL = sql.dimension_after(_NET_VERSIONS)


def dim_text_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each version's end time and previous label, which the dimension does not store."""
    dim = read_input(spark, data_dir, "dim_text").drop("text")
    intervals = dimensions.with_version_intervals(dim, ["id"], LABEL)
    return intervals.withColumnRenamed("previous_value", "previous_label").select(
        "sk",
        "id",
        "version_no",
        LABEL,
        "previous_label",
        "effective_from",
        "effective_to",
    )


DIM_TEXT_INTERVALS_SQL = """
    SELECT sk, id, (row_number() OVER w)::INT AS version_no, universo_literario,
           lag(universo_literario) OVER w AS previous_label,
           effective_from, lead(effective_from) OVER w AS effective_to
    FROM dim_text WINDOW w AS (PARTITION BY id ORDER BY effective_from, sk)
"""


def dim_text_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension as of ``AS_OF_TIME``, flagging texts relabelled since then."""
    as_of_df = dimensions.get_versions_as_of(
        read_input(spark, data_dir, "dim_text"), ["id"], AS_OF_TIME, LABEL
    )
    return as_of_df.withColumnRenamed("changed_since", "relabelled_since").select(
        "id", "sk", "text", LABEL, "effective_from", "relabelled_since"
    )


DIM_TEXT_AS_OF_SQL = f"""
    SELECT id, sk, text, universo_literario, effective_from,
           EXISTS (FROM dim_text later
                   WHERE later.id = d.id AND later.effective_from > '{AS_OF_TIME}'
                     AND later.universo_literario <> d.universo_literario) AS relabelled_since
    FROM dim_text d WHERE effective_from <= '{AS_OF_TIME}'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_from DESC, sk DESC) = 1
"""


def dim_text_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the dimension, and return each row's surviving surrogate key and current flag."""
    with create_scratch_warehouse(spark, data_dir, DIM_TEXT).step() as step:
        return repair_dimension(step)


DIM_TEXT_REPAIR_SQL = """
    WITH marked AS (
        SELECT *, if(lag([text, universo_literario]) OVER w
                         IS DISTINCT FROM [text, universo_literario], sk, NULL) AS own
        FROM dim_text WINDOW w AS (PARTITION BY id ORDER BY effective_from, sk)
    ), repaired AS (
        SELECT sk, id, is_effective AS stored, last_value(own IGNORE NULLS) OVER w AS kept_sk,
               sk = last_value(own IGNORE NULLS)
                   OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS flag
        FROM marked WINDOW w AS (PARTITION BY id ORDER BY effective_from, sk)
    )
    SELECT sk, id, kept_sk, flag AS is_effective, stored IS DISTINCT FROM flag AS flag_changed
    FROM repaired
"""


def store_dim_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the text store with the current dimension versions, returning a status per id."""
    store = read_input(spark, data_dir, "text_store")
    dim = read_input(spark, data_dir, "dim_text")
    return dimensions.reconcile(store, dim, "id", LABEL, "text")


STORE_DIM_RECONCILE_SQL = f"""
    SELECT coalesce(s.id, v.id) AS id,
           CASE WHEN s.id IS NULL THEN 'not_in_store'
                WHEN v.id IS NULL THEN 'not_in_dimension'
                WHEN n = 0 THEN 'no_current'
                WHEN n > 1 THEN 'several_current'
                WHEN s.universo_literario IS DISTINCT FROM c.universo_literario THEN 'label_differs'
                WHEN s.text IS DISTINCT FROM c.text THEN 'text_differs'
                ELSE 'ok' END AS status,
           coalesce(n, 0) AS current_versions,
           s.universo_literario AS store_label, c.universo_literario AS dim_label
    FROM text_store s
    FULL JOIN (SELECT id, count(*) FILTER (is_effective) AS n FROM dim_text GROUP BY id) v
           ON v.id = s.id
    LEFT JOIN ({sql.CURRENT_VERSIONS}) c ON c.id = v.id
"""


def _net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed into one batch and drop null-label changes, which the dimension rejects."""
    return change_feed_compact(spark, data_dir).dropna(subset=[LABEL])
