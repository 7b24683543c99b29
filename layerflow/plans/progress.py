"""Tracking of each job's pending runs and batches.

Jobs apply each batch once, in ascending id order. A batch that arrives after a higher id has been
applied is out of order, so it is rejected and recorded in ``silver.late_batches``.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from layerflow.plans.tables import LATE_BATCHES
from layerflow.sources.warehouse import Transaction

LATE_BATCH_REASON = "late batch"

_log = logging.getLogger(__name__)


class PendingBatches(NamedTuple):
    """A job's unprocessed batch ids: ``due`` to be applied in order, or rejected as ``late``."""

    due: list[int]
    late: list[int]


class ClaimedBatches(NamedTuple):
    """The claimed batch ids and their ``rows``, plus ``late`` rows with a rejection ``reason``."""

    numbers: list[int]
    rows: DataFrame
    late: DataFrame


def get_pending_batches(
    step: Transaction, job: str, batch_ids: Iterable[int]
) -> PendingBatches:
    """Split the job's unprocessed batch ids into due and late, recording each late batch once."""
    completed = set(step.done(job))
    rejected_key = f"{job}.refused"
    unprocessed = sorted(set(batch_ids) - completed - set(step.done(rejected_key)))
    late = [
        batch_id for batch_id in unprocessed if completed and batch_id < max(completed)
    ]
    if late:
        reason = f"arrived after {max(completed)}"
        _log.warning("%s refuses %s, which %s", job, late, reason)
        report = step.spark.range(1).select(lit(job), explode(lit(late)), lit(reason))
        step.append(LATE_BATCHES, report.toDF("job", "number", "reason"))
        for batch_id in late:
            step.advance(rejected_key, batch_id)
    return PendingBatches(unprocessed[len(late) :], late)


def claim_batches(
    step: Transaction,
    job: str,
    df: DataFrame,
    column: str,
    batch_ids: Collection[int] | None = None,
) -> ClaimedBatches | None:
    """Return the job's unprocessed batches, marking the due ones complete in this transaction.

    Returns ``None`` if there are no new batches. Pass the ``batch_ids`` in ``df`` to avoid a scan.
    """
    if batch_ids is None:
        batch_ids = [row[0] for row in df.select(column).distinct().collect()]
    if None in batch_ids:
        raise ValueError(f"some rows have no {column}, so they cannot be put in order")
    pending, late = get_pending_batches(step, job, batch_ids)
    if not pending and not late:
        return None
    for batch_id in pending:
        step.advance(job, batch_id)
    rejected_df = df.filter(col(column).isin(late)).withColumn(
        "reason", lit(LATE_BATCH_REASON)
    )
    return ClaimedBatches(
        pending, df.filter(col(column).isin(pending)), rejected_df.distinct()
    )
