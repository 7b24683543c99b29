"""Jobs that update the text store. Each appends its changes to the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from layerflow.operators.changes import build_change_rows
from layerflow.operators.merge import (
    build_change_feed,
    get_final_state,
    validate_batches,
    build_upsert_history,
)
from layerflow.plans.progress import claim_batches
from layerflow.plans.tables import MERGE_REJECTS, TEXT_CHANGES, TEXT_STORE
from layerflow.schemas import AUDIT_COLUMNS, LABEL, STORE_COLUMNS
from layerflow.session import run_in_parallel, materialize
from layerflow.sources.warehouse import Transaction

MERGE_JOB = "merge"


def merge_batches(
    step: Transaction, batches: DataFrame, numbers: list[int] | None = None
) -> None:
    """Upsert labelled texts in ``batch_id`` order, skipping batches that are already merged.

    For an existing id, only the label is updated. Invalid rows and rows from late batches (those
    arriving after a higher batch id) are written to ``MERGE_REJECTS`` with a reason. See
    ``claim_batches`` for ``numbers``.
    """
    step.create(TEXT_STORE)
    source = batches.select("batch_id", *STORE_COLUMNS)
    claimed = claim_batches(step, MERGE_JOB, source, "batch_id", numbers)
    if claimed is not None:
        accepted, rejected = validate_batches(claimed.rows, ["id"])
        run_in_parallel(
            step.spark,
            lambda: _upsert(step, accepted),
            lambda: step.append(MERGE_REJECTS, rejected.unionByName(claimed.late)),
        )


def overwrite_labels(step: Transaction, relabelled: DataFrame, batch_id: int) -> None:
    """Overwrite all labels as a single change feed batch, without a join.

    ``relabelled`` is the full text store with a ``new_label`` column. It is read twice, so it
    should be cached.
    """
    require_unused_batch_id(step, batch_id)
    before = struct("text", *AUDIT_COLUMNS, LABEL)
    after = before.withField(LABEL, col("new_label"))
    changes = build_change_rows(relabelled, ["id"], before, after).withColumn(
        "batch_id", lit(batch_id)
    )
    updated_store = TEXT_STORE.keyed(relabelled.withColumn(LABEL, col("new_label")))
    run_in_parallel(
        step.spark,
        lambda: step.amend(TEXT_STORE, updated_store, added=updated_store.limit(0)),
        lambda: step.append(TEXT_CHANGES, changes),
    )
    step.advance(MERGE_JOB, batch_id)


def require_unused_batch_id(step: Transaction, batch_id: int) -> None:
    """Raise if change feed consumers would treat ``batch_id`` as already processed."""
    last_batch_id = step.position(MERGE_JOB)
    if last_batch_id is not None and batch_id <= last_batch_id:
        raise ValueError(
            f"the keyed table is at batch {last_batch_id}; use a higher id"
        )


def _upsert(step: Transaction, updates: DataFrame) -> None:
    """Upsert ``updates``, merging only the affected ids and without rewriting stored texts."""
    store = step.read_keyed(TEXT_STORE)
    ids = updates.select("id")
    matched = store.join(ids, "id", "left_semi").select(*STORE_COLUMNS)
    history = materialize(build_upsert_history(matched, updates, ["id"], [LABEL]))
    merged = TEXT_STORE.keyed(get_final_state(history, ["id"]))
    updated_store = store.join(ids, "id", "left_anti").unionByName(merged)
    run_in_parallel(
        step.spark,
        lambda: step.amend(TEXT_STORE, updated_store, merged),
        lambda: step.append(TEXT_CHANGES, build_change_feed(history, ["id"])),
    )
