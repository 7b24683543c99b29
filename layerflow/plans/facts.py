"""Jobs that load and re-key the readings fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from layerflow.operators.dimensions import remap_surrogate_keys
from layerflow.operators.facts import UNKNOWN_KEY, CurrentKeyLookup
from layerflow.operators.grouping import estimate_num_partitions
from layerflow.operators.skew import LookupTable
from layerflow.operators.snapshots import RUN, run_ids, snapshot, snapshot_minus
from layerflow.plans.progress import get_pending_batches
from layerflow.plans.tables import DIM_KEY_MAP, DIM_TEXT, FACT_READS, WAITING
from layerflow.schemas import READING_COLUMNS
from layerflow.sources.warehouse import Transaction, Warehouse

FACT_JOB = "facts"


def load_facts(
    warehouse: Warehouse, run_id: int, current: DataFrame, previous: DataFrame
) -> None:
    """Append the readings in ``current`` that are not in ``previous``. Idempotent per run."""
    lookup = CurrentKeyLookup(warehouse.read(DIM_TEXT))
    warehouse.run_once(
        FACT_JOB,
        run_id,
        lambda step: append_new_readings(step, run_id, current, previous, lookup),
    )


def load_fact_history(warehouse: Warehouse, read_loads: DataFrame) -> None:
    """Load historical snapshots in order, resuming from the first incomplete run."""
    lookup = CurrentKeyLookup(warehouse.read(DIM_TEXT))

    def load_run(step: Transaction, run_id: int) -> None:
        baseline = step.position(FACT_JOB)
        if baseline not in (None, *runs):
            raise ValueError(
                f"the facts are at run {baseline}, whose snapshot is missing"
            )
        current = snapshot(read_loads, run_id)
        previous = snapshot(read_loads, baseline)
        append_new_readings(step, run_id, current, previous, lookup)

    runs = run_ids(read_loads)
    with warehouse.step() as step:
        pending = get_pending_batches(step, FACT_JOB, runs).due
    for run_id in pending:
        warehouse.run_once(FACT_JOB, run_id, partial(load_run, run_id=run_id))


def append_new_readings(
    step: Transaction,
    run_id: int,
    current: DataFrame,
    previous: DataFrame,
    lookup: CurrentKeyLookup,
) -> None:
    """Append one run's facts. They become visible only when the transaction commits."""
    step.create(FACT_READS)
    readings = current.select(*READING_COLUMNS)
    num_partitions = estimate_num_partitions(readings)
    facts = lookup.attach(
        snapshot_minus(readings, previous), sample_from=current, tasks=num_partitions
    )
    step.append(FACT_READS, facts.withColumn(RUN, lit(run_id)), tasks=num_partitions)


def rekey_unknown_facts(
    step: Transaction, lookup: CurrentKeyLookup | None = None
) -> DataFrame:
    """Resolve unknown keys against late-arriving dimension rows, and return the updated facts."""
    if step.folders(FACT_READS, [f"*{WAITING}"]):
        lookup, is_resolved = (
            lookup or CurrentKeyLookup(step.read(DIM_TEXT)),
            col("text_sk") != UNKNOWN_KEY,
        )

        def resolve_keys(partitions: list[str]) -> DataFrame:
            return lookup.attach(step.read(FACT_READS, partitions).drop("text_sk"))

        resolved_df = resolve_keys([f"*{WAITING}"]).filter(is_resolved)
        if partitions := FACT_READS.partitions_of(
            resolved_df.withColumn("text_sk", lit(UNKNOWN_KEY))
        ):
            return step.replace(
                FACT_READS, resolve_keys(partitions), partitions
            ).rows.filter(is_resolved)
    return step.read(FACT_READS, partitions=())


def remap_fact_keys(step: Transaction) -> None:
    """Remap facts to the keys retained by dimension repairs, rewriting only affected partitions."""
    key_map = step.read(DIM_KEY_MAP)
    dropped_keys = LookupTable(key_map.select(col("sk").alias("text_sk")), ["text_sk"])
    partitions = None
    # Mappings can chain: a version retained by one repair may have been dropped by a later one.
    while partitions := FACT_READS.partitions_of(
        dropped_keys.join(step.read(FACT_READS, partitions), "left_semi")
    ):
        step.replace(
            FACT_READS,
            remap_surrogate_keys(step.read(FACT_READS, partitions), key_map, "text_sk"),
            partitions,
        )
