"""Micro-batch jobs for reader counts. Duplicates are dropped no matter how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from layerflow.operators.facts import CurrentKeyLookup, with_current_label
from layerflow.operators.grouping import estimate_num_partitions
from layerflow.operators.readings import filter_valid_rows
from layerflow.operators.reports import hourly_totals
from layerflow.operators.snapshots import snapshot_minus
from layerflow.plans.tables import (
    COUNTED_READS,
    DIM_TEXT,
    FACT_READS,
    HOURLY_TOTALS,
    WAITING,
)
from layerflow.schemas import READING_COLUMNS
from layerflow.sources.warehouse import Transaction, Table
from layerflow.streaming.runner import get_duplicate_candidates


def append_facts(step: Transaction, reads: DataFrame) -> None:
    """Append new readings to the fact table with the current surrogate key of their text."""
    key_lookup = CurrentKeyLookup(step.read(DIM_TEXT))
    num_tasks = estimate_num_partitions(reads.select(*READING_COLUMNS))
    facts_df = key_lookup.attach(
        _filter_new_readings(step, FACT_READS, reads),
        sample_from=reads,
        tasks=num_tasks,
    )
    step.append(FACT_READS, facts_df, tasks=num_tasks)


def update_hourly_totals(step: Transaction, reads: DataFrame) -> None:
    """Incrementally update the totals per label and hour with new, valid readings."""
    new_df = _filter_new_readings(step, COUNTED_READS, filter_valid_rows(reads))
    appended_df = step.append(
        COUNTED_READS,
        new_df,
        tasks=estimate_num_partitions(reads.select(*READING_COLUMNS)),
    ).rows
    labelled_df = with_current_label(appended_df, step.read(DIM_TEXT))
    days = COUNTED_READS.partitions_of(appended_df)
    step.replace(
        HOURLY_TOTALS, hourly_totals(labelled_df, step.read(HOURLY_TOTALS, days)), days
    )


def _filter_new_readings(
    step: Transaction, table: Table, reads: DataFrame
) -> DataFrame:
    """Return distinct readings not yet in the table, scanning only the batch's date partitions."""
    readings_df = reads.select(*READING_COLUMNS)
    days = COUNTED_READS.partitions_of(readings_df)
    existing_df = step.read(table, [*days, *[day + WAITING for day in days]])
    return snapshot_minus(
        readings_df, get_duplicate_candidates(existing_df, readings_df, READING_COLUMNS)
    )
