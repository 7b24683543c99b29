"""Jobs that maintain the readings and daily totals tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from layerflow.operators.changes import DELETE, INSERT, replay_changes
from layerflow.operators.grouping import estimate_num_partitions
from layerflow.operators.merge import merge_corrections
from layerflow.operators.readings import (
    daily_total_changes,
    validate_readings,
    filter_valid_rows,
)
from layerflow.operators.snapshots import RUN
from layerflow.plans.progress import claim_batches
from layerflow.plans.tables import (
    DAILY_TOTAL_CHANGES,
    DAILY_TOTALS,
    MERGED_READS,
    QUARANTINED_READS,
    VALID_READS,
)
from layerflow.schemas import READING_COLUMNS
from layerflow.session import cached, run_in_parallel
from layerflow.sources.warehouse import Transaction

CORRECTIONS_JOB = "corrections"
DAILY_TOTALS_JOB = "daily_totals"


def validate_reads(step: Transaction, readings: DataFrame) -> None:
    """Write the valid, deduplicated readings, and quarantine the rest with their ``verdict``."""
    is_valid = col("verdict") == "ok"
    with cached(validate_readings(readings)) as validated_df:
        run_in_parallel(
            step.spark,
            lambda: step.replace(VALID_READS, validated_df.filter(is_valid)),
            lambda: step.replace(QUARANTINED_READS, validated_df.filter(~is_valid)),
        )


def merge_read_corrections(step: Transaction, read_loads: DataFrame) -> None:
    """Upsert pending runs into the merged readings table, keyed by ``text_id`` and ``datetime``."""
    claimed = claim_batches(step, CORRECTIONS_JOB, read_loads, RUN)
    if claimed is not None and claimed.numbers:
        valid_df = filter_valid_rows(claimed.rows)
        merge_keys = ["text_id", "datetime"]
        partitions = MERGED_READS.partitions_of(valid_df)
        existing_df = step.read(MERGED_READS, partitions)
        merged_df = merge_corrections(
            existing_df, valid_df, merge_keys, "readers", claimed.numbers
        )
        num_partitions = estimate_num_partitions(
            existing_df.select(*READING_COLUMNS).union(
                valid_df.select(*READING_COLUMNS)
            )
        )
        step.replace(MERGED_READS, merged_df, partitions, tasks=num_partitions)


def refresh_daily_totals(step: Transaction, read_loads: DataFrame) -> None:
    """Log and apply each pending run's changes to the daily totals."""
    last_run_id = step.position(DAILY_TOTALS_JOB)
    claimed = claim_batches(step, DAILY_TOTALS_JOB, read_loads, RUN)
    if claimed is None or not claimed.numbers:
        return
    runs, pending_df, _ = claimed
    if last_run_id is None:
        changes = daily_total_changes(pending_df, runs)
    else:
        # Use the stored totals as the baseline, so old snapshots do not need to be retained.
        baseline = step.read(DAILY_TOTALS).select(
            lit(last_run_id).alias(RUN),
            "text_id",
            col("day").cast("timestamp_ntz").alias("datetime"),
            col("total_readers").alias("readers"),
        )
        loads = pending_df.select(*baseline.columns).unionByName(baseline)
        changes = daily_total_changes(loads, [last_run_id, *runs]).filter(
            col(RUN) > last_run_id
        )
    change_log = step.append(DAILY_TOTAL_CHANGES, changes).rows
    action = when(col("new_total").isNull(), DELETE).otherwise(INSERT)
    feed = change_log.withColumns(
        {"change_action": action, "total_readers": col("new_total")}
    )
    partitions = DAILY_TOTALS.partitions_of(change_log)
    totals = replay_changes(
        step.read(DAILY_TOTALS, partitions), feed, ["text_id", "day"], batch=RUN
    )
    step.replace(DAILY_TOTALS, totals, partitions)
