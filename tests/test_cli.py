"""End-to-end CLI tests covering the warehouse lifecycle."""

from __future__ import annotations

import json
import shlex

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from layerflow.cli import main
from layerflow.operators.dimensions import number_versions
from layerflow.plans import tables
from layerflow.queries import quality, runs, streams
from layerflow.sources.warehouse import Table, Warehouse
from tests.compare import assert_matches_sql, rows

DELIVERY_ARGS = "--reads @readership --texts @landing_files --entities @landing_files"


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Provide a CLI runner that returns the test warehouse. ``@name`` expands to an input table path."""

    def run_command(line: str) -> Warehouse:
        argv = [
            f"{awkward_dir}/{arg[1:]}.parquet" if arg[0] == "@" else arg
            for arg in shlex.split(line)
        ]
        needs_root = argv[0] not in ("train", "query")
        main(argv + ["--root", str(tmp_path / "warehouse")] * needs_root)
        return Warehouse(spark, str(tmp_path / "warehouse"))

    return run_command


def import_existing_tables(spark, run, awkward_dir, tmp_path):
    run("bootstrap")
    run("import --source @text_store --table silver.text_store")
    run("import --source @dim_text --table gold.dim_text")
    baseline_df = spark.read.parquet(f"{awkward_dir}/text_loads.parquet").filter(
        "run_id = 5"
    )
    baseline_df.write.parquet(str(tmp_path / "baseline"))
    run(f"import --source {tmp_path}/baseline --table bronze.texts_first_baseline")


def test_import_load_and_rescore_end_to_end(spark, run, awkward_dir, tmp_path, capsys):
    import_existing_tables(spark, run, awkward_dir, tmp_path)
    warehouse = run(
        f"load {DELIVERY_ARGS} --model @model_weights --run-id 6 --run-time 2024-04-01T02"
    )
    versions_df = number_versions(warehouse.read(tables.DIM_TEXT), ["id"])
    assert_matches_sql(versions_df, runs.INCREMENTAL_LOAD_SQL, awkward_dir)

    run(f"train --source @training_texts --model {tmp_path}/model")
    run(f"rescore --model {tmp_path}/model --run-id 7 --run-time 2024-04-02")
    for command in ("flags", "repair", "dimension", "follow"):
        run(command)
    assert (
        max(rows(warehouse.read(tables.DIM_TEXT).filter("is_effective"), "id").values())
        == 1
    )

    run(
        "sql --statement 'SELECT count(*) AS n FROM silver_entity_flags' --table gold.size"
    )
    run("publish --tables gold.size --prefix from_cli_")
    assert (
        spark.table("from_cli_gold.size").first().n
        == warehouse.read(tables.TEXT_STORE).count()
    )
    run("status")
    assert {"table gold.size", "position merge: 7"} <= set(
        capsys.readouterr().out.splitlines()
    )


def test_running_stages_individually_matches_full_pipeline(
    spark, run, awkward_dir, tmp_path
):
    import_existing_tables(spark, run, awkward_dir, tmp_path)
    run(f"extract {DELIVERY_ARGS} --run-time 2024-04-01T02")
    run("delta --run-id 6")
    run("clean --run-id 6")
    run("enrich --model @model_weights")
    run("upsert --run-id 6 --run-time 2024-04-01T02")
    run("dimension")
    warehouse = run("facts --run-id 6")
    versions_df = number_versions(warehouse.read(tables.DIM_TEXT), ["id"])
    assert_matches_sql(versions_df, runs.INCREMENTAL_LOAD_SQL, awkward_dir)
    assert (
        warehouse.read(tables.FACT_READS).count()
        == warehouse.read(tables.READS.delta).count()
    )


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("merge --source @scored_texts", tables.TEXT_CHANGES),
        ("validate --reads @readership", tables.QUARANTINED_READS),
        ("names --source @entity_loads", tables.ENTITY_REGISTRY),
        ("readings --source @read_loads", tables.DAILY_TOTALS),
        ("backfill --source @text_loads --model @model_weights", tables.DIM_TEXT),
        ("stream --job hourly --source @readership", tables.HOURLY_TOTALS),
        (
            "reconcile --texts @landing_files --model @model_weights",
            tables.DELIVERY_ACCOUNT,
        ),
        ("ingest --texts @landing_files", tables.DISTINCT_TEXTS),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_command_populates_target_table(run, line, table):
    assert not run(line).read(table).isEmpty()


def test_predict_is_idempotent(run, awkward_dir):
    for _ in range(2):
        warehouse = run("predict --source @predict_requests --model @model_weights")
    replies_df = warehouse.read(tables.REPLIES)
    assert_matches_sql(replies_df, streams.STREAM_CLASSIFY_REQUESTS_SQL, awkward_dir)


def test_scoring_commands_accept_saved_mllib_pipeline(spark, run, tmp_path):
    constant_predictor = SQLTransformer(
        statement="SELECT *, 2 + 0 * length(text) prediction FROM __THIS__"
    )
    PipelineModel([constant_predictor]).save(model_path := str(tmp_path / "model"))
    run(f"load {DELIVERY_ARGS} --model {model_path} --run-id 1 --run-time 2024-04-01")
    run(f"enrich --model {model_path}")
    warehouse = run(f"predict --source @predict_requests --model {model_path}")
    for table in (tables.DIM_TEXT, tables.ENRICHED_TEXTS):
        assert set(rows(warehouse.read(table), "universo_literario")) == {("hp",)}
    assert set(rows(warehouse.read(tables.REPLIES), "label")) == {("hp",), (None,)}


def test_dataset_config_supports_additional_columns(run, tmp_path):
    texts_config = {
        "schema": "id STRING, text STRING, meta STRUCT<text: STRING>",
        "business": ["id"],
    }
    (config_path := tmp_path / "datasets.json").write_text(
        json.dumps({"texts": texts_config})
    )
    run(f"extract {DELIVERY_ARGS} --run-time 2024-04-01 --datasets {config_path}")
    run(f"delta --run-id 1 --datasets {config_path}")
    warehouse = run(
        "sql --statement 'SELECT meta.text FROM silver_texts_delta' --table gold.meta"
    )
    assert ("x",) in rows(warehouse.read(Table.named("gold.meta")))


def test_query_writes_result_to_parquet(spark, run, awkward_dir, tmp_path):
    run(f"query --name load_counts --data {awkward_dir} --out {tmp_path}/out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), quality.LOAD_COUNTS_SQL, awkward_dir
    )
