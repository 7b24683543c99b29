"""Queries that upsert into the text store and process its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerflow.operators import changes, merge
from layerflow.operators.dimensions import current_versions
from layerflow.plans.store import merge_batches
from layerflow.plans.tables import TEXT_CHANGES, TEXT_STORE
from layerflow.queries import fragments as sql
from layerflow.queries.inputs import RUN_TIME, read_input, create_scratch_warehouse
from layerflow.schemas import AUDIT_COLUMNS, LABEL
from layerflow.sources.warehouse import Warehouse

_VALUES = ("text", *AUDIT_COLUMNS, LABEL)


def texts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scored batches into the text store and return it. Matches update only the label."""
    return _build_merged_warehouse(spark, data_dir).read(TEXT_STORE)


TEXTS_UPSERT_SQL = f"""
    SELECT id, text, etl_created_at, etl_source,
           first_value(universo_literario)
               OVER (PARTITION BY id ORDER BY batch_id DESC NULLS LAST) AS universo_literario
    FROM (FROM text_store UNION ALL BY NAME ({sql.ACCEPTED_SCORES}))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id NULLS FIRST) = 1
"""


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scored batches, and return the change feed for each batch."""
    feed = _build_merged_warehouse(spark, data_dir).read(TEXT_CHANGES)
    return feed.select("batch_id", "id", "change_action", "is_update", *_VALUES)


UPSERT_CHANGE_FEED_SQL = f"""
    WITH steps AS (
        SELECT batch_id, id, row_number() OVER w > 1 AS is_update,
               first_value(text) OVER w AS text,
               first_value(etl_created_at) OVER w AS etl_created_at,
               first_value(etl_source) OVER w AS etl_source,
               lag(universo_literario) OVER w AS old_label, universo_literario AS new_label
        FROM (FROM text_store UNION ALL BY NAME ({sql.ACCEPTED_SCORES}))
        WINDOW w AS (PARTITION BY id ORDER BY batch_id NULLS FIRST)
    )
    SELECT batch_id, id, change_action, is_update, text, etl_created_at, etl_source,
           if(change_action = 'DELETE', old_label, new_label) AS universo_literario
    FROM (SELECT *, unnest(['DELETE', 'INSERT']) AS change_action FROM steps)
    WHERE batch_id IS NOT NULL
      AND if(is_update, old_label IS DISTINCT FROM new_label, change_action = 'INSERT')
"""


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upsert of the scored batches, and return the resulting text store."""
    accepted = merge.validate_batches(
        read_input(spark, data_dir, "scored_texts"), ["id"]
    ).accepted
    source = merge.compact_upserts(accepted, ["id"], [LABEL])
    return merge.merge_upsert(
        read_input(spark, data_dir, "text_store"), source, ["id"], [LABEL]
    )


MERGE_UPSERT_SQL = TEXTS_UPSERT_SQL


def filter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-image of each update in the change feed."""
    feed = read_input(spark, data_dir, "text_changes")
    return changes.filter_changes(feed, changes.INSERT, is_update=True)


FILTER_CHANGES_SQL = (
    "SELECT * FROM text_changes WHERE change_action = 'INSERT' AND is_update"
)


def change_feed_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed, including deletes, onto the saved text store; return the restored table."""
    feed = read_input(spark, data_dir, "text_changes")
    with create_scratch_warehouse(spark, data_dir, TEXT_STORE).step() as step:
        restored = changes.replay_changes(step.read(TEXT_STORE), feed, ["id"])
        return step.replace(TEXT_STORE, restored).rows


CHANGE_FEED_REPLAY_SQL = f"""
    SELECT id, {sql.STORE_VALUES}
    FROM (SELECT *, 'INSERT' AS change_action FROM text_store UNION ALL BY NAME FROM text_changes)
    WHERE change_action IN ('INSERT', 'DELETE')
    QUALIFY change_action = 'INSERT' AND 1 = row_number() OVER (
        PARTITION BY id ORDER BY batch_id DESC NULLS LAST, change_action DESC
    )
"""


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the changes between the current dimension versions (old) and the text store (new)."""
    current = current_versions(
        read_input(spark, data_dir, "dim_text"), ["id"], ["text", LABEL]
    )
    store = read_input(spark, data_dir, "text_store").drop(*AUDIT_COLUMNS)
    return changes.compute_change_feed(current, store, ["id"])


_NET_CHANGES = """
    SELECT id, change_action, count(*) OVER (PARTITION BY id) = 2 AS is_update,
           * EXCLUDE (id, change_action)
    FROM (SELECT *, 'INSERT' AS change_action FROM (FROM new_rows EXCEPT FROM old_rows)
          UNION ALL SELECT *, 'DELETE' FROM (FROM old_rows EXCEPT FROM new_rows))
"""

CHANGE_FEED_SQL = f"""
    WITH old_rows AS (SELECT id, text, universo_literario FROM ({sql.CURRENT_VERSIONS})),
    new_rows AS (SELECT id, text, universo_literario FROM text_store) {_NET_CHANGES}
"""


def change_feed_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all change feed batches into one net change per text for a lagging consumer."""
    return changes.compact_changes(
        read_input(spark, data_dir, "text_changes"), ["id"], _VALUES
    )


CHANGE_FEED_COMPACT_SQL = f"""
    WITH known AS (FROM text_changes WHERE change_action IN ('INSERT', 'DELETE')),
    old_rows AS (
        SELECT id, {sql.STORE_VALUES} FROM known
        QUALIFY change_action = 'DELETE' AND batch_id = min(batch_id) OVER (PARTITION BY id)
    ), new_rows AS (
        SELECT id, {sql.STORE_VALUES} FROM known
        QUALIFY change_action = 'INSERT' AND batch_id = max(batch_id) OVER (PARTITION BY id)
    ) {_NET_CHANGES}
"""


def label_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change feed's updates by batch, old label and new label."""
    counts = changes.count_value_transitions(
        read_input(spark, data_dir, "text_changes"), ["id"], LABEL
    )
    return counts.withColumnsRenamed({"old": "old_label", "new": "new_label"})


LABEL_TRANSITIONS_SQL = """
    WITH updated AS (SELECT DISTINCT * FROM text_changes WHERE is_update)
    SELECT i.batch_id, d.universo_literario AS old_label, i.universo_literario AS new_label,
           count(*) AS updates, count(*) / sum(count(*)) OVER (PARTITION BY i.batch_id) AS share
    FROM updated i
    LEFT JOIN updated d ON d.batch_id = i.batch_id AND d.id = i.id AND d.change_action = 'DELETE'
    WHERE i.change_action = 'INSERT'
    GROUP BY 1, 2, 3
"""


def _build_merged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir, TEXT_STORE)
    with warehouse.step(RUN_TIME) as step:
        merge_batches(step, read_input(spark, data_dir, "scored_texts"))
    return warehouse
