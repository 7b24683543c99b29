"""Jobs that load and repair the SCD Type 2 text dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from layerflow.operators.changes import INSERT, filter_changes
from layerflow.operators.dimensions import (
    add_versions,
    apply_repair,
    get_max_surrogate_key,
    plan_repair,
    remap_surrogate_keys,
    changes_to_versions,
)
from layerflow.operators.ordering import KeySequence
from layerflow.operators.quality import ValidationResult, validate_not_null
from layerflow.plans.progress import claim_batches
from layerflow.plans.tables import (
    DIM_BATCHES,
    DIM_KEY_MAP,
    DIM_REJECTS,
    DIM_TEXT,
    TEXT_CHANGES,
)
from layerflow.schemas import LABEL
from layerflow.session import run_in_parallel, materialize
from layerflow.sources.warehouse import Transaction

DIMENSION_JOB = "dimension"

_LAST_KEY = f"{DIM_TEXT}.sk"


def load_dimension(
    step: Transaction, changes: DataFrame | None = None, feed: str = "outside"
) -> None:
    """Apply the unprocessed batches of a change feed to the dimension.

    If ``changes`` is omitted, the warehouse's internal feed is used. Each external ``feed`` has its
    own batch id sequence, and its progress is tracked separately by name.
    """
    if changes is None:
        batch_ids = set(map(int, step.partitions(TEXT_CHANGES))) - set(
            step.done(DIMENSION_JOB)
        )
        _apply_batches(
            step, step.read(TEXT_CHANGES, batch_ids), DIMENSION_JOB, batch_ids
        )
    else:
        _apply_batches(step, changes, f"{DIMENSION_JOB}.from_{feed}")


def apply_own_changes(step: Transaction, changes: DataFrame) -> None:
    """Apply batches from the internal change feed. ``changes`` must contain whole batches."""
    _apply_batches(step, changes, DIMENSION_JOB)


def repair_dimension(step: Transaction) -> DataFrame:
    """Drop redundant versions, ensure one current row per id, and return the repair plan.

    The mapping from dropped to retained surrogate keys is stored so that facts can be remapped.
    """
    dim = step.read(DIM_TEXT)
    reserve_existing_keys(step)
    plan = materialize(plan_repair(dim, ["id"]))
    _, key_map = run_in_parallel(
        step.spark,
        lambda: step.replace(DIM_TEXT, apply_repair(dim, plan)),
        lambda: step.append(DIM_KEY_MAP, plan.filter(col("sk") != col("kept_sk"))),
    )
    if step.exists(DIM_BATCHES):
        step.replace(
            DIM_BATCHES,
            remap_surrogate_keys(step.read(DIM_BATCHES), key_map.rows, "sk"),
        )
    return plan


def validate_versions(df: DataFrame) -> ValidationResult:
    """Split rows into valid and rejected using the dimension's not-null constraints."""
    return validate_not_null(
        df, [name for name in DIM_TEXT.required if name in df.columns]
    )


def build_versions_from_changes(step: Transaction, changes: DataFrame) -> DataFrame:
    """Build a version with a new surrogate key for each ``INSERT``, valid from ``changed_at``."""
    versions = changes_to_versions(
        changes, ["batch_id", "id", "text", LABEL], col("changed_at")
    )
    return allocate_surrogate_keys(step, versions, ["batch_id", "id"])


def allocate_surrogate_keys(
    step: Transaction, versions: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign surrogate keys above the dimension's high-water mark, then advance the mark."""
    key_sequence = KeySequence(_get_last_key(step))
    keyed_df = key_sequence.assign(versions, order_by)
    step.advance(_LAST_KEY, key_sequence.last)
    return keyed_df


def reserve_existing_keys(step: Transaction) -> None:
    """Prevent reuse of the dimension's existing surrogate keys, even if their rows are deleted."""
    step.advance(_LAST_KEY, get_max_surrogate_key(step.read(DIM_TEXT)))


def _apply_batches(
    step: Transaction, changes: DataFrame, job: str, batch_ids: set[int] | None = None
) -> None:
    """Apply all pending batches in one pass. Late and invalid inserts go to the rejects table."""
    step.create(DIM_TEXT)
    claimed = claim_batches(step, job, changes, "batch_id", batch_ids)
    if claimed is None:
        return
    valid_df, invalid_df = validate_versions(filter_changes(claimed.rows, INSERT))
    rejected_df = invalid_df.distinct().unionByName(
        filter_changes(claimed.late, INSERT)
    )

    def write_versions() -> None:
        versions = DIM_TEXT.keyed(build_versions_from_changes(step, valid_df))
        step.amend(
            DIM_TEXT,
            add_versions(step.read_keyed(DIM_TEXT), versions, ["id"]),
            versions,
        )

    run_in_parallel(
        step.spark, write_versions, lambda: step.append(DIM_REJECTS, rejected_df)
    )


def _get_last_key(step: Transaction) -> int:
    last_key = step.position(_LAST_KEY)
    return get_max_surrogate_key(step.read(DIM_TEXT)) if last_key is None else last_key
