"""Tests for batch job outputs, failure recovery and idempotent reruns."""

from __future__ import annotations

import json
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, size

from layerflow.functions.text import tokens
from layerflow.operators.changes import replay_changes
from layerflow.operators.clean import clean_entities
from layerflow.operators.dimensions import number_versions
from layerflow.operators.training import train_classifier
from layerflow.plans import dimension, facts, loads, names, readings, tables
from layerflow.plans.backfill import backfill
from layerflow.plans.bootstrap import bootstrap
from layerflow.plans.delta import replay_loads
from layerflow.plans.extract import Sources, extract
from layerflow.plans.nightly import incremental_load
from layerflow.plans.rollout import relabel_with_confidence, rescore
from layerflow.plans.store import merge_batches
from layerflow.queries import fragments
from layerflow.queries.characters import ENTITY_REGISTRY_SQL, MENTIONS_REFRESH_SQL
from layerflow.queries.deltas import SNAPSHOT_ROTATE_SQL, TEXTS_DELTA_SQL
from layerflow.queries.dimension import DIM_TEXT_LOAD_SQL
from layerflow.queries.facts import (
    DAILY_TOTALS_REFRESH_SQL,
    FACT_READS_RESTART_SQL,
    READS_CORRECTIONS_MERGE_SQL,
)
from layerflow.queries.inputs import (
    RUN_TIME,
    load_latest_model,
    read_latest_names,
    read_input,
)
from layerflow.queries.merges import TEXTS_UPSERT_SQL
from layerflow.queries.runs import HISTORY_BACKFILL_SQL, RESCORE_RUN_SQL
from layerflow.schemas import LABEL, READING_SCHEMA, READS_SCHEMA, TEXTS_SCHEMA
from layerflow.sources.warehouse import LAYERS, Transaction, Warehouse
from tests.compare import assert_matches_sql, to_multiset, rows
from tests.frames import (
    create_arrow_table,
    column,
    create_df,
    create_keyword_model,
    write_files,
)

DAY_1, DAY_2, DAY_3 = (datetime(2024, 1, day) for day in (1, 2, 3))

# Synthetic excerpts: a is updated, c duplicates b except for whitespace, d is removed and e is new.
UNCHANGED_TEXTS = {"b": "Frodo left.\n", "c": "Frodo left."}
FIRST_TEXTS = {"a": "  Jon rode north. ", **UNCHANGED_TEXTS, "d": "Harry woke."}
LATER_TEXTS = {"a": "Jon met Harry.", **UNCHANGED_TEXTS, "e": "Arya met Jonas."}
LATER_READS = {"a": 10, "c": 20, "e": 30}
NAME_LIST = " Jon\njon \nArya\nFrodo\n"
DIMENSION_AFTER_TWO_RUNS = to_multiset(
    (1, "a", "Jon rode north.", "got", DAY_1, False),
    (2, "b", "Frodo left.", "lotr", DAY_1, True),
    (3, "d", "Harry woke.", "hp", DAY_1, True),
    (4, "a", "Jon rode north.", "hp", DAY_2, True),
    (5, "e", "Arya met Jonas.", "got", DAY_2, True),
)


def write_delivery(folder, texts, reads, name_list=NAME_LIST) -> Sources:
    documents = {
        f"{key}.json": json.dumps({"id": key, "text": t}) for key, t in texts.items()
    }
    delivery_dir = write_files(folder / "files", {**documents, "names.txt": name_list})
    reads_table = create_arrow_table(
        [(DAY_1, n, key, 0) for key, n in reads.items()], READS_SCHEMA
    )
    pq.write_table(reads_table, folder / "export.parquet")
    return Sources(str(folder / "export.parquet"), delivery_dir, delivery_dir)


@pytest.fixture
def model(spark):
    return create_keyword_model(spark, hp="HARRY", lotr="FRODO")


@pytest.fixture
def given(spark, awkward_dir):
    """Return a function that reads an input table from the edge-case dataset by name."""
    return lambda name: read_input(spark, awkward_dir, name)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that fails the n-th upcoming steps after their writes, just before commit."""

    def inject_failures(*step_numbers):
        original_finish = Transaction.finish
        call_counter = count(1)

        def finish_or_fail(step):
            if step._own and next(call_counter) in step_numbers:
                raise InterruptedError
            original_finish(step)

        monkeypatch.setattr(Transaction, "finish", finish_or_fail)

    return inject_failures


def run_incrementally(warehouse, job, df, sequence_column, *upper_bounds):
    """Run a job on growing subsets of its input, then rerun it on the full input."""
    for upper_bound in (*upper_bounds, 99, 99):
        with warehouse.step(RUN_TIME) as step:
            job(step, df.filter(col(sequence_column) <= upper_bound))


def sizes(warehouse, read_load) -> list[int]:
    return [read_load(warehouse.step(), dataset).count() for dataset in tables.DATASETS]


def test_three_nightly_runs(warehouse, model, tmp_path):
    incremental_load(
        warehouse, write_delivery(tmp_path / "1", FIRST_TEXTS, {}), 1, DAY_1, model
    )
    assert rows(warehouse.read(tables.CLEAN_TEXTS), "id") == to_multiset(*zip("abd"))
    assert rows(warehouse.read(tables.CLEAN_MENTIONS)) == to_multiset(
        ("a", "JON"), ("b", "FRODO")
    )
    with warehouse.step() as step:
        names.rebuild_mentions(
            step, step.read(tables.TEXT_STORE), step.read(tables.CLEAN_ENTITIES)
        )

    later_sources = write_delivery(tmp_path / "2", LATER_TEXTS, LATER_READS)
    incremental_load(warehouse, later_sources, 2, DAY_2, model)
    enriched = warehouse.read(tables.ENRICHED_TEXTS)
    assert rows(enriched, "id", "mentions_arya", "mentions_jon") == to_multiset(
        ("a", False, True), ("e", True, False)
    )

    incremental_load(warehouse, later_sources, 3, DAY_3, model)
    assert rows(warehouse.read(tables.TEXTS.delta), "run_id", "id") == to_multiset(
        *zip([1, 1, 1, 1, 2, 2], "abcdae")
    )
    assert rows(warehouse.read(tables.CLEAN_ENTITIES), "name") == to_multiset(
        ("ARYA",), ("FRODO",), ("JON",)
    )
    feed = warehouse.read(tables.TEXT_CHANGES).filter("batch_id > 1")
    assert rows(feed, "id", "change_action", "is_update", LABEL) == to_multiset(
        ("a", "DELETE", True, "got"),
        ("a", "INSERT", True, "hp"),
        ("e", "INSERT", False, "got"),
    )
    assert rows(warehouse.read(tables.DIM_TEXT)) == DIMENSION_AFTER_TWO_RUNS
    assert rows(warehouse.read(tables.FACT_READS), "text_sk", "readers") == to_multiset(
        (4, 10), (-1, 20), (5, 30)
    )
    assert rows(warehouse.read(tables.MENTIONS)) == to_multiset(
        ("a", "JON", 1), ("b", "FRODO", 1), ("e", "ARYA", 1)
    )


def test_run_recovers_from_failure_in_every_step(spark, model, tmp_path, stop_at):
    root = str(tmp_path / "warehouse")
    later_sources = write_delivery(tmp_path / "2", LATER_TEXTS, LATER_READS)
    first_sources = write_delivery(tmp_path / "1", FIRST_TEXTS, {})
    incremental_load(Warehouse(spark, root), first_sources, 1, DAY_1, model)
    stop_at(1, 3, 5, 7, 9)
    for _ in range(5):
        with pytest.raises(InterruptedError):
            incremental_load(Warehouse(spark, root), later_sources, 2, DAY_2, model)
        assert Warehouse(spark, root).read(tables.FACT_READS).isEmpty()
    for _ in range(2):
        incremental_load(Warehouse(spark, root), later_sources, 2, DAY_2, model)
    assert (
        rows(Warehouse(spark, root).read(tables.DIM_TEXT)) == DIMENSION_AFTER_TWO_RUNS
    )
    assert Warehouse(spark, root).read(tables.FACT_READS).count() == 3


def test_abandoned_run_causes_no_data_loss(spark, model, tmp_path, stop_at):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    sources = write_delivery(tmp_path, LATER_TEXTS, LATER_READS)
    stop_at(3)
    with pytest.raises(InterruptedError):
        incremental_load(warehouse, sources, 1, DAY_1, model)
    stop_at(2)
    with pytest.raises(InterruptedError):
        incremental_load(warehouse, sources, 2, DAY_2, model)
    with pytest.raises(ValueError, match="overtaken by run 2"):
        incremental_load(warehouse, sources, 1, DAY_1, model)
    incremental_load(warehouse, sources, 2, DAY_2, model)
    assert rows(warehouse.read(tables.DIM_TEXT), "id") == to_multiset(*zip("abe"))
    assert rows(warehouse.read(tables.FACT_READS), "readers") == to_multiset(
        *zip(LATER_READS.values())
    )


def test_empty_delivery_preserves_baseline_and_allows_rescoring(spark, model, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    incremental_load(
        warehouse,
        write_delivery(tmp_path / "1", FIRST_TEXTS, {"a": 1}),
        1,
        DAY_1,
        model,
    )
    new_model = create_keyword_model(spark, hp="HARRY", lotr="NORTH")
    incremental_load(
        warehouse,
        write_delivery(tmp_path / "2", {}, {}, ""),
        2,
        DAY_2,
        new_model,
        rescore=True,
    )
    assert sizes(warehouse, loads.previous_load) == [1, 4, 4]
    new_versions = warehouse.read(tables.DIM_TEXT).filter("sk > 3")
    assert rows(new_versions, "id", LABEL) == to_multiset(("a", "lotr"), ("b", "got"))


def test_extract_overwrites_current_load_unless_source_is_empty(warehouse, tmp_path):
    full_sources = write_delivery(tmp_path / "1", FIRST_TEXTS, {"a": 1})
    empty_sources = write_delivery(tmp_path / "2", {}, {}, "")
    # Synthetic JSON file, deliberately truncated.
    write_files(tmp_path / "2" / "files", {"cut.json": '{"id": '})
    for sources in (full_sources, full_sources, empty_sources):
        with warehouse.step(DAY_1) as step:
            report = extract(step, sources)
    assert rows(report) == to_multiset(
        ("reads", 0, 0, False), ("texts", 0, 1, False), ("entities", 0, 0, False)
    )
    assert sizes(warehouse, loads.current_load) == [1, 4, 4]
    assert rows(warehouse.read(tables.QUARANTINED_FILES)) == to_multiset(
        (DAY_1, "cut.json", "corrupt")
    )


def test_bootstrap_is_idempotent(warehouse, given, tmp_path):
    store = given("text_store")
    bootstrap(warehouse, store, DAY_1)
    seeded_rows = rows(warehouse.read(tables.DIM_TEXT))
    bootstrap(warehouse, store, DAY_2)
    assert rows(warehouse.read(tables.DIM_TEXT)) == seeded_rows
    assert all((tmp_path / "warehouse" / layer).is_dir() for layer in LAYERS)
    assert warehouse.read(tables.TEXT_STORE).dtypes == store.dtypes
    assert (
        len(seeded_rows) + warehouse.read(tables.DIM_REJECTS).count() == store.count()
    )


def test_delta_job_resumes_after_failure(warehouse, given, awkward_dir, stop_at):
    load_history = {tables.TEXTS: given("text_loads")}
    stop_at(3)
    with pytest.raises(InterruptedError):
        replay_loads(warehouse, load_history)
    replay_loads(warehouse, load_history)
    step = warehouse.step()
    assert_matches_sql(step.read(tables.TEXTS.delta), TEXTS_DELTA_SQL, awkward_dir)
    assert_matches_sql(
        loads.previous_load(step, tables.TEXTS), SNAPSHOT_ROTATE_SQL, awkward_dir
    )
    assert loads.current_load(step, tables.TEXTS).isEmpty()


def test_nightly_changes_are_applied_after_external_feed(
    warehouse, given, model, tmp_path
):
    with warehouse.step() as step:
        dimension.load_dimension(step, given("text_changes"))
    incremental_load(
        warehouse,
        write_delivery(tmp_path, {"new": "Harry"}, {"new": 1}),
        1,
        DAY_1,
        model,
    )
    keys = rows(
        warehouse.read(tables.DIM_TEXT).filter("id = 'new' AND is_effective"), "sk"
    )
    assert (
        keys == rows(warehouse.read(tables.FACT_READS), "text_sk") != to_multiset((-1,))
    )


def test_fact_is_rekeyed_when_late_dimension_row_arrives(warehouse, model, tmp_path):
    for run_id, texts in enumerate([{}, {"a": "Harry"}, {"a": "Frodo"}]):
        sources = write_delivery(tmp_path / str(run_id), texts, {"a": 1, "b": 2})
        incremental_load(warehouse, sources, run_id, DAY_1, model)
    assert rows(warehouse.read(tables.FACT_READS), "text_id", "text_sk") == to_multiset(
        ("a", 1), ("b", -1)
    )


@pytest.mark.parametrize(
    ("job", "name", "rejects"),
    [
        (merge_batches, "scored_texts", tables.MERGE_REJECTS),
        (dimension.load_dimension, "text_changes", tables.DIM_REJECTS),
    ],
    ids=["merge", "dimension"],
)
def test_out_of_order_batch_is_rejected(opened, given, job, name, rejects):
    for batch_id in (4, 0, 0):
        with opened.step() as step:
            job(step, given(name).filter(col("batch_id") == batch_id))
    late_batch = given(name).filter("batch_id = 0").distinct()
    expected = (
        late_batch.filter("change_action = 'INSERT'")
        if name == "text_changes"
        else late_batch
    )
    assert rows(opened.read(rejects).filter("reason = 'late batch'"), "id") == rows(
        expected, "id"
    )


@pytest.mark.parametrize(
    "job", [readings.merge_read_corrections, readings.refresh_daily_totals]
)
def test_out_of_order_run_is_reported(warehouse, given, job):
    for run_id in (3, 2):
        with warehouse.step() as step:
            job(step, given("read_loads").filter(col("run_id") == run_id))
    assert rows(warehouse.read(tables.LATE_BATCHES), "number") == to_multiset((2,))


def test_table_and_change_feed_stay_consistent(opened, given, awkward_dir):
    run_incrementally(opened, merge_batches, given("scored_texts"), "batch_id", 0, 4)
    feed = opened.read(tables.TEXT_CHANGES)
    assert_matches_sql(opened.read(tables.TEXT_STORE), TEXTS_UPSERT_SQL, awkward_dir)
    replayed = replay_changes(given("text_store"), feed, ["id"])
    assert_matches_sql(replayed, TEXTS_UPSERT_SQL, awkward_dir)
    assert max(rows(feed, "batch_id", "id", "change_action").values()) == 1
    assert max(rows(opened.read(tables.MERGE_REJECTS)).values()) == 1


def test_dimension_consumes_each_batch_once(opened, given, awkward_dir):
    run_incrementally(
        opened, dimension.load_dimension, given("text_changes"), "batch_id", 0, 2
    )
    versions = number_versions(opened.read(tables.DIM_TEXT), ["id"])
    assert_matches_sql(versions, DIM_TEXT_LOAD_SQL, awkward_dir)
    unlabelled = given("text_changes").filter(
        f"change_action = 'INSERT' AND {LABEL} IS NULL"
    )
    assert opened.read(tables.DIM_REJECTS).count() == unlabelled.distinct().count() > 0


def test_repair_leaves_one_current_row_per_id_and_no_orphaned_facts(opened, given):
    facts.load_facts(opened, 1, given("readership"), given("readership").limit(0))
    fact_count = opened.read(tables.FACT_READS).count()
    with opened.step() as step:
        dimension.repair_dimension(step)
        facts.remap_fact_keys(step)
    dim = opened.read(tables.DIM_TEXT)
    stored_facts = opened.read(tables.FACT_READS)
    assert rows(dim.filter("is_effective"), "id") == rows(
        given("dim_text").select("id").distinct()
    )
    assert (
        dim.count() + opened.read(tables.DIM_KEY_MAP).count()
        == given("dim_text").count()
    )
    assert stored_facts.count() == fact_count
    assert set(rows(stored_facts, "text_sk")) <= {(-1,), *rows(dim, "sk")}
    second_repair = dimension.repair_dimension(opened.step())
    assert second_repair.filter("flag_changed OR sk <> kept_sk").isEmpty()


def test_key_remap_rewrites_only_affected_partitions(spark, warehouse):
    schema = f"text_sk BIGINT, {READING_SCHEMA}"
    with warehouse.step() as step:
        step.append(
            tables.FACT_READS,
            create_df(spark, schema, (3, "a", DAY_1, 1), (7, "b", DAY_2, 1)),
        )
        step.append(
            tables.DIM_KEY_MAP,
            create_df(spark, tables.DIM_KEY_MAP.schema, (3, 2), (2, 1)),
        )
        (unaffected_partition,) = step.folders(tables.FACT_READS, [DAY_2.date()])
        facts.remap_fact_keys(step)
    assert rows(warehouse.read(tables.FACT_READS), "text_sk") == to_multiset((1,), (7,))
    assert unaffected_partition in warehouse.step().folders(tables.FACT_READS)


def test_uncommitted_facts_are_not_visible(opened, given, awkward_dir, stop_at):
    stop_at(2)
    with pytest.raises(InterruptedError):
        facts.load_fact_history(opened, given("read_loads"))
    assert set(rows(opened.read(tables.FACT_READS), "run_id")) == {(-1,)}
    with pytest.raises(ValueError, match="snapshot is missing"):
        facts.load_fact_history(opened, given("read_loads").filter("run_id > -1"))
    facts.load_fact_history(opened, given("read_loads"))
    stored_facts = opened.read(tables.FACT_READS).drop("day")
    assert_matches_sql(stored_facts, FACT_READS_RESTART_SQL, awkward_dir)


def test_rekeying_does_not_rewrite_resolved_facts(opened, given):
    facts.load_facts(opened, 1, given("readership"), given("readership").limit(0))
    before = opened.read(tables.FACT_READS)
    resolved_facts = opened.read(tables.FACT_READS, ["*[0-9]"])
    with opened.step() as step:
        dimension.load_dimension(step, given("text_changes"))
        assert not facts.rekey_unknown_facts(step).isEmpty()
    after = opened.read(tables.FACT_READS)
    assert rows(after.drop("text_sk")) == rows(before.drop("text_sk"))
    assert set() < set(resolved_facts.inputFiles()) < set(after.inputFiles())


def test_backfill_resumes_and_preserves_surrogate_keys(
    spark, warehouse, given, awkward_dir, stop_at
):
    stop_at(3)
    with pytest.raises(InterruptedError):
        backfill(warehouse, given("text_loads"), load_latest_model(spark, awkward_dir))
    assigned_keys = rows(warehouse.read(tables.DIM_TEXT), "sk", "id", LABEL)
    for _ in range(2):
        backfill(warehouse, given("text_loads"), load_latest_model(spark, awkward_dir))
    dim = warehouse.read(tables.DIM_TEXT)
    assert assigned_keys and assigned_keys <= rows(dim, "sk", "id", LABEL)
    assert_matches_sql(number_versions(dim, ["id"]), HISTORY_BACKFILL_SQL, awkward_dir)


def test_rescoring_with_same_model_is_idempotent(spark, opened, awkward_dir):
    model = load_latest_model(spark, awkward_dir)
    entity_names = read_latest_names(spark, awkward_dir)
    for run_id in (1, 1, 2):
        rescore(opened, model, entity_names, run_id, RUN_TIME)
    versions = number_versions(opened.read(tables.DIM_TEXT), ["id"])
    assert_matches_sql(versions, RESCORE_RUN_SQL, awkward_dir)
    assert_matches_sql(opened.read(tables.MENTIONS), fragments.mentions(), awkward_dir)
    assert set(rows(opened.read(tables.TEXT_CHANGES), "batch_id")) == {(1,)}
    with pytest.raises(ValueError, match="use a higher id"):
        incremental_load(opened, Sources("", "", ""), 2, RUN_TIME, model)


def test_relabelling_writes_new_labels_and_change_feed(opened, given):
    relabel_with_confidence(
        opened, train_classifier(given("training_texts")), 1, RUN_TIME
    )
    predictions = opened.read(tables.PREDICTIONS)
    store = opened.read(tables.TEXT_STORE)
    feed = opened.read(tables.TEXT_CHANGES)
    assert rows(store, "id", LABEL) == rows(predictions, "id", "new_label")
    assert rows(replay_changes(given("text_store"), feed, ["id"])) == rows(store)
    assert feed.count() == 2 * predictions.filter("changed").count() > 0
    without_tokens = predictions.join(store.filter(size(tokens("text")) == 0), "id")
    assert set(rows(without_tokens, "new_label", "confidence")) == {("got", 1 / 3)}


def test_registry_keys_are_stable(warehouse, given, awkward_dir):
    run_incrementally(
        warehouse, names.register_names, given("entity_loads"), "run_id", 2
    )
    assert_matches_sql(
        warehouse.read(tables.ENTITY_REGISTRY), ENTITY_REGISTRY_SQL, awkward_dir
    )


def test_incremental_mentions_refresh_matches_full_rebuild(
    warehouse, given, awkward_dir
):
    def refresh(step, entity_loads):
        names.refresh_mentions(step, given("text_store"), entity_loads)

    run_incrementally(warehouse, refresh, given("entity_loads"), "run_id", 3)
    assert_matches_sql(
        warehouse.read(tables.MENTIONS), fragments.mentions(), awkward_dir
    )
    change_log = warehouse.read(tables.MENTION_CHANGES).drop("occurrences")
    assert_matches_sql(change_log, MENTIONS_REFRESH_SQL, awkward_dir)


def test_flags_reflect_new_names_and_texts(spark, warehouse):
    texts = [("a", "Jon and Arya and Sam"), ("b", "Sam"), ("c", "Jon")]
    for text_count, entity_names in [(2, ["jon", "arya"]), (3, ["jon", "sam"])]:
        with warehouse.step() as step:
            texts_df = create_df(spark, "id STRING, text STRING", *texts[:text_count])
            names.evolve_flag_columns(
                step,
                texts_df,
                clean_entities(column(spark, "name STRING", entity_names)),
            )
    flags = warehouse.read(tables.ENTITY_FLAGS).drop("text", "mentioned")
    assert flags.columns == ["id", "mentions_jon", "mentions_sam"]
    assert rows(flags) == to_multiset(
        ("a", True, True), ("b", False, True), ("c", True, False)
    )


def test_flags_reflect_deleted_ids_and_updated_texts(either, tmp_path):
    entity_names = column(either, "name STRING", ["JON", "SAM"])
    for texts in (
        [("a", "Jon"), ("b", "Jon"), ("c", "Jon")],
        [("a", "Sam"), ("c", "Jon")],
    ):
        with Warehouse(either, str(tmp_path)).step() as step:
            flags = names.evolve_flag_columns(
                step, create_df(either, TEXTS_SCHEMA, *texts), entity_names
            )
    assert rows(flags.drop("text", "mentioned")) == to_multiset(
        ("a", False, True), ("c", True, False)
    )


def test_flag_columns_scale_to_thousands_of_names(warehouse, model, tmp_path):
    name_list = "".join(f"N{i}\n" for i in range(2500))
    sources = write_delivery(tmp_path, {"a": "n7, n2499"}, {}, name_list)
    incremental_load(warehouse, sources, 1, DAY_1, model)
    texts = warehouse.read(tables.TEXT_STORE)
    entity_names = warehouse.read(tables.CLEAN_ENTITIES)
    evolved = names.evolve_flag_columns(warehouse.step(), texts, entity_names)
    for wide_df in (warehouse.read(tables.ENRICHED_TEXTS), evolved):
        flags = {
            k: v
            for k, v in wide_df.first().asDict().items()
            if k.startswith("mentions_")
        }
        assert flags == {f"mentions_n{i}": i in (7, 2499) for i in range(2500)}


def test_corrections_merge_incrementally(warehouse, given, awkward_dir):
    export = given("readership").withColumn("run_id", lit(50))
    load_history = given("read_loads").unionByName(export, allowMissingColumns=True)
    run_incrementally(
        warehouse, readings.merge_read_corrections, load_history, "run_id", -1, 3
    )
    merged = warehouse.read(tables.MERGED_READS)
    assert_matches_sql(merged, READS_CORRECTIONS_MERGE_SQL, awkward_dir)


def test_daily_totals_reflect_latest_run(warehouse, given, awkward_dir):
    run_incrementally(
        warehouse, readings.refresh_daily_totals, given("read_loads"), "run_id", -1, 3
    )
    change_log = warehouse.read(tables.DAILY_TOTAL_CHANGES)
    assert_matches_sql(change_log, DAILY_TOTALS_REFRESH_SQL, awkward_dir)
    latest_totals_sql = f"""
        WITH readership AS ({fragments.latest_run("read_loads")})
        SELECT text_id, datetime::DATE AS day, sum(readers)::BIGINT AS total_readers
        FROM ({fragments.VALID_READINGS}) GROUP BY ALL
    """
    assert_matches_sql(
        warehouse.read(tables.DAILY_TOTALS), latest_totals_sql, awkward_dir
    )
