"""A dataset's full loads in the bronze layer: the current load and its baseline.

Each load is stored in its own partition. Rotation is metadata-only: it records the current load
number as the baseline, and the next run reads those same files as its previous load.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from layerflow.plans.tables import LOAD_NUMBER, Dataset
from layerflow.sources.warehouse import Transaction, WriteResult

_log = logging.getLogger(__name__)


def land(step: Transaction, dataset: Dataset, rows: DataFrame) -> WriteResult:
    """Write ``rows`` as the current load, superseding any existing one.

    An empty extract most likely indicates a failed export, so it leaves the current load unchanged.
    """
    load_id = (step.position(f"{dataset.name}.landed") or 0) + 1
    result = step.append(
        dataset.loads, rows.withColumn(LOAD_NUMBER, lit(load_id)), into=load_id
    )
    _log.info("%s: %d rows loaded", dataset.loads, result.count)
    if result.count:
        step.advance(f"{dataset.name}.landed", load_id)
    return result


def has_current_load(step: Transaction, dataset: Dataset) -> bool:
    """Return whether any rows have landed since the last rotation."""
    return bool(_get_current_load_ids(step, dataset))


def current_load(step: Transaction, dataset: Dataset) -> DataFrame:
    """Return the load being processed, which is empty after a rotation."""
    return step.read(dataset.loads, _get_current_load_ids(step, dataset)).drop(
        LOAD_NUMBER
    )


def previous_load(step: Transaction, dataset: Dataset) -> DataFrame:
    """Return the last rotated load, or the initial baseline if none has been rotated yet."""
    load_id = step.position(f"{dataset.name}.baseline")
    if load_id is None:
        return step.read(dataset.first_baseline).to(dataset.first_baseline.columns)
    return step.read(dataset.loads, [load_id]).drop(LOAD_NUMBER)


def baseline_run(step: Transaction, dataset: Dataset) -> int | None:
    """Return the id of the run that produced the baseline, if any."""
    return step.position(f"{dataset.name}.baseline_run")


def snapshot_rotate(step: Transaction, dataset: Dataset, run_id: int) -> None:
    """Promote the current load to baseline. This is a no-op if the load is empty."""
    for load_id in _get_current_load_ids(step, dataset):
        step.advance(f"{dataset.name}.baseline", load_id)
        step.advance(f"{dataset.name}.baseline_run", run_id)


def _get_current_load_ids(step: Transaction, dataset: Dataset) -> list[int]:
    latest_load_id = step.position(f"{dataset.name}.landed")
    return (
        []
        if latest_load_id == step.position(f"{dataset.name}.baseline")
        else [latest_load_id]
    )
