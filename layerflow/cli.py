"""Command-line interface. Each subcommand is a function whose parameters define its options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from layerflow.operators.training import train_classifier
from layerflow.plans import exchange, facts, names, nightly, readings, rollout
from layerflow.plans.backfill import backfill
from layerflow.plans.bootstrap import bootstrap
from layerflow.plans.delta import DELTA_JOB, write_deltas_and_rotate
from layerflow.plans.dimension import (
    apply_own_changes,
    load_dimension,
    repair_dimension,
)
from layerflow.plans.extract import Sources, extract
from layerflow.plans.reconcile import reconcile_delivery
from layerflow.plans.store import merge_batches
from layerflow.plans.tables import (
    BY_NAME,
    CLEAN_ENTITIES,
    DATASETS,
    TEXT_CHANGES,
    TEXT_STORE,
    Datasets,
)
from layerflow.queries.catalogue import all_queries
from layerflow.schemas import INPUT_SCHEMAS
from layerflow.session import build_session
from layerflow.sources.files import scan_parquet
from layerflow.sources.jdbc import JdbcWarehouse
from layerflow.sources.models import load_classifier
from layerflow.sources.warehouse import Table, Warehouse
from layerflow.streaming import runner
from layerflow.streaming.predictions import answer_requests
from layerflow.streaming.readings import append_facts, update_hourly_totals
from layerflow.streaming.texts import (
    apply_dimension_changes,
    ingest_delivery,
    upsert_texts,
)

# Maps each streaming job to its input schema name and micro-batch handler.
_STREAMS = {
    "upsert": ("scored_texts", upsert_texts),
    "dimension": ("text_changes", apply_dimension_changes),
    "facts": ("readership", append_facts),
    "hourly": ("readership", update_hourly_totals),
}


def _table(name: str) -> Table:
    return BY_NAME.get(name) or Table.named(name)


def _outside_warehouse(settings_file: str) -> JdbcWarehouse:
    options = json.loads(Path(settings_file).read_text())
    return JdbcWarehouse(options.pop("url"), options)


def _datasets(declarations_file: str) -> Datasets:
    datasets = DATASETS._asdict()
    for name, config in json.loads(Path(declarations_file).read_text()).items():
        overrides = {
            "source_schema": config["schema"],
            "business": tuple(config["business"]),
        }
        datasets[name] = replace(datasets[name], **overrides)
    return Datasets(**datasets)


_OPTIONS = {
    "reads": {"help": "the Parquet export of reader counts"},
    "texts": {
        "help": "the delivery of JSON texts: a folder, or a packed .parquet table"
    },
    "entities": {
        "help": "the delivery of name lists: a folder, or a packed .parquet table"
    },
    "source": {"help": "the path of the input"},
    "run_id": {"type": int, "help": "higher than that of every earlier run or batch"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "in UTC, such as 2024-04-01T02:00",
    },
    "model": {
        "help": "what train wrote, a saved MLlib pipeline, or a table of model versions"
    },
    "datasets": {
        "type": _datasets,
        "help": "a JSON file with schema and business per dataset",
    },
    "feed": {"help": "the name under which the batches of an outside feed are noted"},
    "rescore": {
        "action": "store_true",
        "help": "label the whole delivery, not only what is new",
    },
    "statement": {
        "help": "a query; in this warehouse, tables are named <layer>_<name>"
    },
    "table": {"type": _table, "help": "<layer>.<name>"},
    "tables": {"type": _table, "nargs": "+", "help": "<layer>.<name> ..."},
    "prefix": {"help": "put before the names of the catalog's schemas"},
    "jdbc": {
        "type": _outside_warehouse,
        "help": "a JSON file with url, user, password and so on",
    },
    "split_by": {"help": "a numeric, date or timestamp column to read in parallel by"},
    "target": {"help": "the table in the outside warehouse"},
    "append": {
        "action": "store_true",
        "help": "add to the target instead of replacing it",
    },
    "job": {"choices": sorted(_STREAMS)},
    "interval": {
        "help": "poll this often, such as '1 minute', instead of ending when caught up"
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "the data folder"},
    "out": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


def load_command(
    warehouse: Warehouse,
    reads: str,
    texts: str,
    entities: str,
    model: str,
    run_id: int,
    run_time: datetime,
    rescore: bool = False,
    datasets: Datasets = DATASETS,
) -> None:
    """Run or resume an end-to-end incremental load, from raw files to the gold tables."""
    sources = Sources(reads, texts, entities, datasets)
    classifier = load_classifier(warehouse.spark, model)
    nightly.incremental_load(warehouse, sources, run_id, run_time, classifier, rescore)


def reconcile_command(warehouse: Warehouse, texts: str, model: str) -> None:
    """Record each delivered file's expected outcome in the next run and show counts by outcome."""
    with warehouse.step() as step:
        report = reconcile_delivery(
            step, texts, load_classifier(warehouse.spark, model)
        )
    report.groupBy("outcome").count().show()


def bootstrap_command(
    warehouse: Warehouse, source: str | None = None, run_time: datetime | None = None
) -> None:
    """Create the layers and tables, and seed the dimension from a keyed table of texts."""
    bootstrap(
        warehouse,
        _read(warehouse.spark, source, "text_store") if source else None,
        run_time,
    )


def import_command(warehouse: Warehouse, source: str, table: Table) -> None:
    """Overwrite a table with data from Parquet files."""
    exchange.import_tables(warehouse, {table: scan_parquet(warehouse.spark, source)})


def extract_command(
    warehouse: Warehouse,
    reads: str,
    texts: str,
    entities: str,
    run_time: datetime,
    datasets: Datasets = DATASETS,
) -> None:
    """Load the three sources into the bronze layer and show a load summary."""
    with warehouse.step(run_time) as step:
        extract(step, Sources(reads, texts, entities, datasets)).show()


def delta_command(
    warehouse: Warehouse, run_id: int, datasets: Datasets = DATASETS
) -> None:
    """Write the deltas for the extracted load and make that load the new baseline."""
    warehouse.run_once(
        DELTA_JOB, run_id, lambda step: write_deltas_and_rotate(step, run_id, datasets)
    )


def clean_command(warehouse: Warehouse, run_id: int, rescore: bool = False) -> None:
    """Clean the entity list and the run's new texts."""
    with warehouse.step() as step:
        nightly.clean_load(step, run_id, rescore)


def enrich_command(warehouse: Warehouse, model: str) -> None:
    """Classify the cleaned texts and flag entity mentions."""
    with warehouse.step() as step:
        nightly.enrich_load(step, load_classifier(warehouse.spark, model))


def upsert_command(warehouse: Warehouse, run_id: int, run_time: datetime) -> None:
    """Upsert the run's enriched texts into the text store."""
    warehouse.run_once(
        "upsert", run_id, partial(nightly.merge_load, run_id=run_id), run_time
    )


def merge_command(
    warehouse: Warehouse, source: str, run_time: datetime | None = None
) -> None:
    """Merge batches of externally scored texts into the text store."""
    with warehouse.step(run_time) as step:
        merge_batches(step, _read(warehouse.spark, source, "scored_texts"))


def dimension_command(
    warehouse: Warehouse, source: str | None = None, feed: str = "outside"
) -> None:
    """Apply a change feed (default: the warehouse's) to the dimension; re-key unmatched facts."""
    changes = _read(warehouse.spark, source, "text_changes") if source else None
    with warehouse.step() as step:
        load_dimension(step, changes, feed)
        facts.rekey_unknown_facts(step)


def facts_command(warehouse: Warehouse, run_id: int) -> None:
    """Append the run's new readings to the fact table."""
    with warehouse.step() as step:
        nightly.append_load_facts(step, run_id)


def repair_command(warehouse: Warehouse) -> None:
    """Repair the dimension and remap fact keys to the surviving versions."""
    with warehouse.step() as step:
        repair_dimension(step)
        facts.remap_fact_keys(step)


def backfill_command(warehouse: Warehouse, source: str, model: str) -> None:
    """Run or resume a rebuild of the text store and dimension from historical text loads."""
    spark = warehouse.spark
    backfill(
        warehouse, _read(spark, source, "text_loads"), load_classifier(spark, model)
    )


def readings_command(warehouse: Warehouse, source: str) -> None:
    """Update the facts, merged counts and daily totals from historical exports."""
    loads = _read(warehouse.spark, source, "read_loads")
    facts.load_fact_history(warehouse, loads)
    with warehouse.step() as step:
        readings.merge_read_corrections(step, loads)
        readings.refresh_daily_totals(step, loads)


def validate_command(warehouse: Warehouse, reads: str) -> None:
    """Split an export into valid and quarantined readings."""
    with warehouse.step() as step:
        readings.validate_reads(step, _read(warehouse.spark, reads, "readership"))


def names_command(warehouse: Warehouse, source: str) -> None:
    """Update the entity registry and mentions from historical entity lists."""
    entity_loads = _read(warehouse.spark, source, "entity_loads")
    with warehouse.step() as step:
        names.register_names(step, entity_loads)
        names.refresh_mentions(step, step.read(TEXT_STORE), entity_loads)


def flags_command(warehouse: Warehouse) -> None:
    """Sync the wide flag table with the text store and the cleaned entities."""
    with warehouse.step() as step:
        names.evolve_flag_columns(
            step, step.read(TEXT_STORE), step.read(CLEAN_ENTITIES)
        )


def train_command(spark: SparkSession, source: str, model: str) -> None:
    """Train a classifier on labelled texts and save it to a new folder."""
    train_classifier(_read(spark, source, "training_texts")).save(model)


def rescore_command(
    warehouse: Warehouse, model: str, run_id: int, run_time: datetime
) -> None:
    """Rescore all stored texts with another model and version those whose label changes."""
    classifier = load_classifier(warehouse.spark, model)
    rollout.rescore(
        warehouse, classifier, warehouse.read(CLEAN_ENTITIES), run_id, run_time
    )


def stream_command(
    warehouse: Warehouse, job: str, source: str, interval: str | None = None
) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    schema_name, handler = _STREAMS[job]
    stream = runner.read_stream(warehouse.spark, source, INPUT_SCHEMAS[schema_name])
    runner.consume_changes(
        warehouse, f"stream_{job}", stream, handler, interval
    ).awaitTermination()


def ingest_command(
    warehouse: Warehouse, texts: str, interval: str | None = None
) -> None:
    """Ingest JSON files as they arrive, deduplicating by text."""
    ingest_delivery(warehouse, "ingest", texts, interval).awaitTermination()


def predict_command(
    warehouse: Warehouse, source: str, model: str, interval: str | None = None
) -> None:
    """Score prediction requests as they arrive in a folder."""
    requests = runner.read_stream(
        warehouse.spark, source, INPUT_SCHEMAS["predict_requests"]
    )
    handler = partial(answer_requests, model=load_classifier(warehouse.spark, model))
    runner.consume_changes(
        warehouse, "predict", requests, handler, interval
    ).awaitTermination()


def follow_command(warehouse: Warehouse, interval: str | None = None) -> None:
    """Stream the warehouse's own change feed into the dimension."""
    query = runner.consume_table(
        warehouse, "follow", TEXT_CHANGES, apply_own_changes, interval
    )
    query.awaitTermination()


def sql_command(
    warehouse: Warehouse, statement: str, table: Table | None = None
) -> None:
    """Show a query's result, or overwrite a table with it."""
    if table is None:
        exchange.scan_query(warehouse, statement).show()
    else:
        exchange.run_sql(warehouse, statement, table)


def publish_command(
    warehouse: Warehouse, tables: list[Table], prefix: str = ""
) -> None:
    """Copy tables into the Spark catalog."""
    exchange.publish_to_catalog(warehouse, tables, prefix)


def pull_command(
    warehouse: Warehouse,
    jdbc: JdbcWarehouse,
    statement: str,
    table: Table,
    split_by: str | None = None,
) -> None:
    """Overwrite a table with the result of a query run in an external warehouse."""
    exchange.import_query(warehouse, jdbc, statement, table, split_by)


def push_command(
    warehouse: Warehouse,
    jdbc: JdbcWarehouse,
    table: Table,
    target: str,
    append: bool = False,
) -> None:
    """Write a table to an external warehouse over JDBC."""
    (jdbc.append if append else jdbc.overwrite)(
        exchange.read_stored(warehouse, table), target
    )


def status_command(warehouse: Warehouse) -> None:
    """List the tables and each job's committed position."""
    for table in warehouse.tables():
        print(f"table {table}")
    for job, position in sorted(warehouse.positions().items()):
        print(f"position {job}: {position}")


def query_command(
    spark: SparkSession, name: str, data: str, out: str | None = None
) -> None:
    """Run a predefined query against a data folder."""
    result = all_queries()[name](spark, data)
    if out is None:
        result.show()
    else:
        result.write.parquet(out)


COMMANDS = (
    load_command,
    reconcile_command,
    bootstrap_command,
    import_command,
    extract_command,
    delta_command,
    clean_command,
    enrich_command,
    upsert_command,
    merge_command,
    dimension_command,
    facts_command,
    repair_command,
    backfill_command,
    readings_command,
    validate_command,
    names_command,
    flags_command,
    train_command,
    rescore_command,
    stream_command,
    ingest_command,
    predict_command,
    follow_command,
    sql_command,
    publish_command,
    pull_command,
    push_command,
    status_command,
    query_command,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, reusing the active Spark session if there is one."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("layerflow").setLevel(logging.INFO)
    context = SparkSession.getActiveSession() or build_session()
    if "root" in options:
        context = Warehouse(context, options.pop("root"))
    options.pop("command")(context, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="layerflow")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.removesuffix("_command")
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        context_parameter, *parameters = inspect.signature(command).parameters.values()
        if context_parameter.name == "warehouse":
            subparser.add_argument(
                "--root", required=True, help="the warehouse's folder"
            )
        for parameter in parameters:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=required,
                default=None if required else parameter.default,
                **_OPTIONS[parameter.name],
            )
    return parser


def _read(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    return scan_parquet(spark, path, INPUT_SCHEMAS[schema_name])
