"""Backfill of the text store and the dimension from historical text snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from layerflow.functions.basic import any_null
from layerflow.operators.classify import Classifier, classify_texts
from layerflow.operators.clean import clean_texts
from layerflow.operators.snapshots import RUN, compute_run_deltas
from layerflow.plans.dimension import load_dimension
from layerflow.plans.progress import get_pending_batches
from layerflow.plans.store import merge_batches, require_unused_batch_id
from layerflow.schemas import AUDIT_COLUMNS
from layerflow.session import materialize
from layerflow.sources.warehouse import Warehouse

BACKFILL_JOB = "backfill"


def backfill(warehouse: Warehouse, text_loads: DataFrame, model: Classifier) -> None:
    """Replay the snapshots in order, resuming from the first incomplete run.

    The deltas of all pending runs are computed and classified in one pass. Each run then writes
    the text store, change feed and dimension in one transaction, using that run's load time.
    """
    load_times = dict(text_loads.groupBy(RUN).agg(F.max("etl_created_at")).collect())
    with warehouse.step() as step:
        completed = sorted(load_times.keys() & step.done(BACKFILL_JOB))
        pending = get_pending_batches(step, BACKFILL_JOB, load_times).due
    if not pending:
        return
    valid_df = text_loads.filter(~any_null(["id", "text"]))
    deltas = compute_run_deltas(
        valid_df, completed[-1:] + pending, AUDIT_COLUMNS
    ).filter(col(RUN) >= pending[0])
    labelled = classify_texts(clean_texts(deltas, per=[RUN]), model)
    batches = materialize(labelled.withColumnRenamed(RUN, "batch_id"))
    for run_id in pending:
        with warehouse.step(load_times[run_id]) as step:
            require_unused_batch_id(step, run_id)
            merge_batches(step, batches.filter(col("batch_id") == run_id), [run_id])
            load_dimension(step)
            step.advance(BACKFILL_JOB, run_id)
