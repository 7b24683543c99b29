"""Initialization of a new warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from layerflow.plans.dimension import validate_versions, allocate_surrogate_keys
from layerflow.plans.tables import (
    DATASETS,
    DIM_REJECTS,
    DIM_TEXT,
    FACT_READS,
    TEXT_CHANGES,
    TEXT_STORE,
)
from layerflow.schemas import LABEL
from layerflow.session import run_in_parallel
from layerflow.sources.warehouse import Transaction, Warehouse

_SEED_JOB = "seed_dimension"


def bootstrap(
    warehouse: Warehouse,
    texts: DataFrame | None = None,
    load_time: datetime | None = None,
) -> None:
    """Create the layers and any missing core tables, and seed an empty dimension from ``texts``.

    The job is idempotent and leaves existing data unchanged, so it can run before every load.
    """
    warehouse.create_layers()
    with warehouse.step() as step:
        for dataset in DATASETS:
            for table in (dataset.loads, dataset.delta):
                step.create(table)
        for table in (TEXT_STORE, TEXT_CHANGES, DIM_TEXT, FACT_READS):
            step.create(table)
    if texts is not None and warehouse.read(DIM_TEXT).isEmpty():
        warehouse.run_once(
            _SEED_JOB, 1, lambda step: _seed_dimension(step, texts), load_time
        )


def _seed_dimension(step: Transaction, texts: DataFrame) -> None:
    """Write the initial versions, using the table defaults for start time and current flag."""
    valid_df, rejected_df = validate_versions(texts.select("id", "text", LABEL))
    run_in_parallel(
        step.spark,
        lambda: step.append(DIM_TEXT, allocate_surrogate_keys(step, valid_df, ["id"])),
        lambda: step.append(DIM_REJECTS, rejected_df),
    )
