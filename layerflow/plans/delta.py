"""The delta job: write a load's new rows, then make that load the baseline for the next run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from layerflow.functions.basic import collection_literal
from layerflow.operators.columns import other_columns
from layerflow.operators.quality import load_counts
from layerflow.operators.snapshots import (
    RUN,
    bulk_delta,
    run_ids,
    snapshot,
    snapshot_delta,
)
from layerflow.plans.loads import (
    baseline_run,
    current_load,
    has_current_load,
    land,
    previous_load,
    snapshot_rotate,
)
from layerflow.plans.progress import get_pending_batches
from layerflow.plans.tables import DATASETS, DELTA_LOG, Dataset
from layerflow.session import run_in_parallel
from layerflow.sources.warehouse import Transaction, Warehouse, WriteResult

DELTA_JOB = "delta"


def write_delta(
    step: Transaction, dataset: Dataset, run_id: int, load: DataFrame
) -> WriteResult:
    """Write a dataset's delta for the run: the rows of ``load`` that are not in the baseline."""
    metadata_columns = other_columns(load, dataset.business)
    compute_delta = bulk_delta if dataset.bulk else snapshot_delta
    delta = compute_delta(load, previous_load(step, dataset), metadata_columns)
    if dataset.bulk:
        # Cluster rows by id to improve compression in these files and in downstream shuffles.
        delta = delta.sortWithinPartitions(xxhash64(dataset.business[0]))
    return step.replace(
        dataset.delta, delta.withColumn(RUN, lit(run_id)), [run_id], into=run_id
    )


def write_deltas(
    step: Transaction, run_id: int, datasets: Sequence[Dataset] = DATASETS
) -> None:
    """Write the delta of each dataset's current load, and log the load and delta row counts."""

    def write_and_count(dataset: Dataset) -> int:
        step.create(dataset.loads)
        step.create(dataset.delta)
        if not has_current_load(step, dataset):
            return 0
        return write_delta(step, dataset, run_id, loads[dataset.name]).count

    loads = {dataset.name: current_load(step, dataset) for dataset in datasets}
    metrics = {
        "delta_rows": run_in_parallel(
            step.spark, *[partial(write_and_count, d) for d in datasets]
        ),
        "baseline_run_id": [baseline_run(step, dataset) for dataset in datasets],
    }
    columns = {
        name: collection_literal(dict(zip(loads, values)), "map<string,bigint>")[
            col("dataset")
        ]
        for name, values in metrics.items()
    }
    step.append(
        DELTA_LOG, load_counts(loads).withColumns({RUN: lit(run_id), **columns})
    )


def write_deltas_and_rotate(
    step: Transaction, run_id: int, datasets: Sequence[Dataset] = DATASETS
) -> None:
    """Write all deltas before rotating baselines, so a failure cannot lose or duplicate a delta."""
    write_deltas(step, run_id, datasets)
    for dataset in datasets:
        snapshot_rotate(step, dataset, run_id)


def land_snapshots(
    step: Transaction, loads: Mapping[Dataset, DataFrame], run_id: int
) -> None:
    """Land each dataset's historical snapshot for ``run_id`` as its current load."""
    tasks = [
        partial(land, step, dataset, snapshot(df, run_id))
        for dataset, df in loads.items()
    ]
    run_in_parallel(step.spark, *tasks)


def replay_loads(warehouse: Warehouse, loads: Mapping[Dataset, DataFrame]) -> None:
    """Run the delta job on historical snapshots, resuming from the first incomplete run."""
    runs = run_in_parallel(
        warehouse.spark, *[partial(run_ids, df) for df in loads.values()]
    )
    with warehouse.step() as step:
        pending = get_pending_batches(step, DELTA_JOB, set().union(*runs)).due

    def replay_run(step: Transaction, run_id: int) -> None:
        land_snapshots(step, loads, run_id)
        write_deltas_and_rotate(step, run_id, list(loads))

    for run_id in pending:
        warehouse.run_once(DELTA_JOB, run_id, partial(replay_run, run_id=run_id))
