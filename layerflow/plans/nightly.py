"""The end-to-end nightly pipeline, from raw files to the gold dimension and fact tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from layerflow.operators.changes import INSERT, filter_changes
from layerflow.operators.classify import Classifier
from layerflow.operators.facts import CurrentKeyLookup
from layerflow.operators.grouping import estimate_num_partitions
from layerflow.operators.mentions import entity_mentions
from layerflow.operators.quality import validate_not_null
from layerflow.operators.snapshots import RUN
from layerflow.plans.delta import DELTA_JOB, land_snapshots, write_deltas
from layerflow.plans.dimension import load_dimension
from layerflow.plans.extract import Sources, extract, quarantine_files
from layerflow.plans.facts import FACT_JOB, rekey_unknown_facts
from layerflow.plans.loads import (
    current_load,
    has_current_load,
    previous_load,
    snapshot_rotate,
)
from layerflow.plans.prepare import (
    enrich_texts,
    write_clean_entities,
    write_clean_mentions,
    write_clean_texts,
)
from layerflow.plans.progress import get_pending_batches
from layerflow.plans.store import merge_batches, require_unused_batch_id
from layerflow.plans.tables import (
    CLEAN_ENTITIES,
    CLEAN_TEXTS,
    DIM_TEXT,
    ENRICHED_TEXTS,
    ENTITIES,
    FACT_READS,
    MENTIONS,
    READS,
    TEXT_CHANGES,
    TEXTS,
    Dataset,
)
from layerflow.schemas import READING_COLUMNS, STORE_COLUMNS
from layerflow.session import run_in_parallel
from layerflow.sources.warehouse import Transaction, Warehouse

EXTRACT_JOB = "extract"
CLEAN_JOB = "clean"
ENRICH_JOB = "enrich"
PUBLISH_JOB = "publish"


def incremental_load(
    warehouse: Warehouse,
    sources: Sources,
    run_id: int,
    run_time: datetime,
    model: Classifier,
    rescore: bool = False,
) -> None:
    """Extract, compute deltas, clean and enrich the new texts, and publish them with the facts.

    Each of the five steps is a transaction, and a restart resumes from the first incomplete one.
    The text store, change feed, dimension, fact table and baselines are all updated in the last
    step, so an abandoned run loses no data: the next run's delta includes its rows.

    Ids are content hashes, so existing texts are reclassified only with ``rescore``, which runs
    the classifier on the full load instead of its delta.
    """
    extract_fn = partial(extract, sources=sources)
    _run_jobs(warehouse, extract_fn, sources.datasets, run_id, run_time, model, rescore)


def replay_nightly_runs(
    warehouse: Warehouse, loads: Mapping[Dataset, DataFrame], model: Classifier
) -> None:
    """Run the full pipeline for each pending run in the historical loads, in order.

    Each run starts from the tables written by the previous one and uses its own load time.
    """
    timestamps = reduce(
        DataFrame.union, [df.select(RUN, "etl_created_at") for df in loads.values()]
    )
    run_times = dict(timestamps.groupBy(RUN).agg(F.max("etl_created_at")).collect())
    with warehouse.step() as step:
        pending = get_pending_batches(step, PUBLISH_JOB, run_times).due
    for run_id in pending:
        extract_fn = partial(land_snapshots, loads=loads, run_id=run_id)
        _run_jobs(
            warehouse,
            extract_fn,
            list(loads),
            run_id,
            run_times[run_id],
            model,
            rescore=False,
        )


def clean_load(step: Transaction, run_id: int, rescore: bool = False) -> None:
    """Clean the name list and the run's new texts. Files with a null id or text are quarantined."""
    texts = (
        _get_latest_load(step, TEXTS, run_id)
        if rescore
        else step.read(TEXTS.delta, [run_id])
    )
    valid_df, rejected_df = validate_not_null(texts, ["id", "text"])
    run_in_parallel(
        step.spark,
        lambda: write_clean_texts(step, valid_df),
        lambda: write_clean_entities(step, _get_latest_load(step, ENTITIES, run_id)),
        lambda: quarantine_files(step, rejected_df),
    )


def enrich_load(step: Transaction, model: Classifier) -> None:
    """Classify the cleaned texts and write their entity mentions in wide and long format."""
    enriched = enrich_texts(
        step, step.read(CLEAN_TEXTS), step.read(CLEAN_ENTITIES), model
    )
    write_clean_mentions(step, enriched)


def merge_load(step: Transaction, run_id: int) -> None:
    """Merge the enriched texts, and append mentions for new ids if the mentions table exists."""
    require_unused_batch_id(step, run_id)
    enriched = step.read(ENRICHED_TEXTS).select(
        col(RUN).alias("batch_id"), *STORE_COLUMNS
    )
    merge_batches(step, enriched.filter(col("batch_id") == run_id), [run_id])
    if step.exists(MENTIONS):
        new_texts = filter_changes(
            step.read(TEXT_CHANGES, [run_id]), INSERT, is_update=False
        )
        step.append(MENTIONS, entity_mentions(new_texts, step.read(CLEAN_ENTITIES)))


def append_load_facts(
    step: Transaction, run_id: int, lookup: CurrentKeyLookup | None = None
) -> None:
    """Append the run's new readings to the fact table, unless the run is already loaded."""
    if not step.has_done(FACT_JOB, run_id):
        readings = step.read(READS.delta, [run_id]).select(RUN, *READING_COLUMNS)
        lookup = lookup or CurrentKeyLookup(step.read(DIM_TEXT))
        num_partitions = estimate_num_partitions(readings)
        step.append(
            FACT_READS,
            lookup.attach(readings, tasks=num_partitions),
            tasks=num_partitions,
        )
        step.advance(FACT_JOB, run_id)


def _run_jobs(
    warehouse: Warehouse,
    extract_fn: Callable[[Transaction], object],
    datasets: Sequence[Dataset],
    run_id: int,
    run_time: datetime,
    model: Classifier,
    rescore: bool,
) -> None:
    progress = warehouse.step()
    if progress.has_done(PUBLISH_JOB, run_id):
        return
    require_unused_batch_id(progress, run_id)
    if (
        last_run_id := progress.position(EXTRACT_JOB)
    ) is not None and last_run_id > run_id:
        raise ValueError(f"run {run_id} was overtaken by run {last_run_id}")
    jobs = {
        EXTRACT_JOB: extract_fn,
        DELTA_JOB: lambda step: write_deltas(step, run_id, datasets),
        CLEAN_JOB: lambda step: clean_load(step, run_id, rescore),
        ENRICH_JOB: lambda step: enrich_load(step, model),
        PUBLISH_JOB: lambda step: _publish(step, run_id, datasets),
    }
    for job, job_fn in jobs.items():
        warehouse.run_once(job, run_id, job_fn, run_time)


def _publish(step: Transaction, run_id: int, datasets: Sequence[Dataset]) -> None:
    merge_load(step, run_id)
    load_dimension(step)
    lookup = CurrentKeyLookup(step.read(DIM_TEXT))
    rekey_unknown_facts(step, lookup)
    append_load_facts(step, run_id, lookup)
    for dataset in datasets:
        snapshot_rotate(step, dataset, run_id)


def _get_latest_load(step: Transaction, dataset: Dataset, run_id: int) -> DataFrame:
    """Return the current load, falling back to the baseline if it is empty."""
    read_fn = current_load if has_current_load(step, dataset) else previous_load
    return read_fn(step, dataset).withColumn(RUN, lit(run_id))
