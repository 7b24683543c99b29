"""Tests for partitioning, shuffling and writing loads that are too large for one task."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, spark_partition_id, when

from layerflow.operators import grouping
from layerflow.operators.facts import CurrentKeyLookup
from layerflow.operators.grouping import (
    TASK_BYTES_SETTING,
    HashEncodedFrame,
    aggregate_by,
)
from layerflow.operators.skew import HOT_KEY_ROWS_SETTING
from layerflow.operators.snapshots import bulk_delta, snapshot_delta
from layerflow.plans.delta import write_delta
from layerflow.plans.facts import append_new_readings, load_fact_history
from layerflow.plans.loads import current_load, land
from layerflow.plans.nightly import append_load_facts
from layerflow.plans.readings import merge_read_corrections
from layerflow.plans.tables import DIM_TEXT, FACT_READS, MERGED_READS, READS
from layerflow.queries.catalogue import all_queries, get_reference_sql
from layerflow.schemas import AUDIT_COLUMNS, EXPORT_INDEX_COLUMN, READING_COLUMNS
from layerflow.sources.warehouse import Warehouse
from layerflow.streaming.readings import append_facts
from tests.compare import assert_matches_sql, get_physical_plan, rows

GROUPING_QUERIES = [
    "nightly_sequence",
    "check_constraints",
    "incremental_load",
    "reads_delta",
    "snapshot_delta_rotate",
    "snapshot_minus",
    "fact_reads_load",
    "fact_reads_restart",
    "daily_totals_refresh",
    "reads_corrections_merge",
]


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session with one shuffle partition and a target task size of a few dozen rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(TASK_BYTES_SETTING, "8000")
    session.conf.set(HOT_KEY_ROWS_SETTING, "1")
    return session


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session configured like ``cramped``, with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(TASK_BYTES_SETTING, "8000")
    session.conf.set(HOT_KEY_ROWS_SETTING, "1")
    return session


@pytest.fixture
def writes(monkeypatch):
    """Record the physical plan and options of every Parquet write."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        recorded_writes.append((get_physical_plan(writer._df), options))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_writes


def export(session, start: int, end: int):
    """Generate synthetic readings that cycle through 40 text ids, one of which is null."""
    return session.range(start, end, numPartitions=2).selectExpr(
        "timestampadd(HOUR, id DIV 40, TIMESTAMP_NTZ '2024-01-01') AS datetime",
        "id % 7 AS readers",
        "'text ' || nullif(id % 40, 0) AS text_id",
        f"id AS {EXPORT_INDEX_COLUMN}",
        "TIMESTAMP_NTZ '2024-04-01' AS etl_created_at",
        "'export' AS etl_source",
    )


def generate_skewed_readings(session, num_rows: int):
    """Generate readings one second apart on a single day, half with the hot key ``featured``."""
    return export(session, 0, num_rows).withColumns(
        {
            "text_id": expr(f"IF({EXPORT_INDEX_COLUMN} % 2 = 0, 'featured', text_id)"),
            "datetime": expr(
                f"timestampadd(SECOND, {EXPORT_INDEX_COLUMN}, TIMESTAMP_NTZ '2024-01-01')"
            ),
        }
    )


def get_max_rows_per_file(folder) -> int:
    return max(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


@pytest.mark.parametrize("name", GROUPING_QUERIES)
def test_readings_are_repartitioned_by_size_before_aggregation(
    cramped, awkward_dir, writes, name
):
    query = all_queries()[name]
    result = query(cramped, awkward_dir)
    plans = "".join(
        [get_physical_plan(result), *[write_plan for write_plan, _ in writes]]
    )
    repartition_pattern = r"hashpartitioning\((?:text_id|run_id#\w+, _piece).*, (\d+)\), REPARTITION_BY_NUM"
    assert max(map(int, re.findall(repartition_pattern, plans)), default=1) > 1
    assert_matches_sql(result, get_reference_sql(query), awkward_dir)


@pytest.mark.parametrize("series", ["id DIV 5", "IF(id % 2 = 0, NULL, id DIV 5)"])
@pytest.mark.parametrize("count", [2_000, 10_000])
def test_aggregation_rows_per_task_stay_bounded_as_load_grows(cramped, series, count):
    df = cramped.range(count, numPartitions=1).selectExpr(f"{series} AS series", "id")
    groups = aggregate_by(df, ["series", "id"], F.count("*"))
    rows_per_task = rows(groups.select(spark_partition_id()))
    assert rows_per_task.total() == count
    assert max(rows_per_task.values()) <= 500


def test_large_duplicate_group_is_partially_aggregated_before_shuffle(cramped):
    df = cramped.range(2_000).selectExpr(
        "IF(id < 900, NULL, id % 3) a", "IF(id < 800, NULL, id) b"
    )
    groups = aggregate_by(df, ["a", "b"], F.count("*"))
    assert re.search(r"Exchange.*\n.*partial_count", get_physical_plan(groups))
    assert rows(groups) == rows(df.groupBy("a", "b").count())


def test_only_low_cardinality_strings_are_hash_encoded(cramped):
    readings = export(cramped, 0, 400).withColumn(
        "note", col(EXPORT_INDEX_COLUMN).cast("string")
    )
    encoded = HashEncodedFrame(readings, "text_id")
    assert dict(encoded.rows.dtypes)["text_id"] == "bigint"
    assert rows(encoded.decode(encoded.rows)) == rows(readings)
    assert HashEncodedFrame(readings, "note").rows is readings


def test_bulk_delta_handles_id_hash_collisions(cramped, monkeypatch):
    monkeypatch.setattr(grouping, "_code", length)
    delta = bulk_delta(
        export(cramped, 0, 400),
        export(cramped, 0, 300),
        [EXPORT_INDEX_COLUMN, *AUDIT_COLUMNS],
    )
    assert rows(delta) == rows(export(cramped, 300, 400))


def test_ids_are_decoded_without_broadcast_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TASK_BYTES_SETTING, "8000")
    session.conf.set(HOT_KEY_ROWS_SETTING, "1")
    index = col(EXPORT_INDEX_COLUMN)
    skewed_id = when(index % 2 == 1, "featured").otherwise(col("text_id"))
    current = export(session, 0, 400).withColumns(
        {"text_id": skewed_id, "readers": index}
    )
    delta = bulk_delta(
        current, current.filter(index < 300), [EXPORT_INDEX_COLUMN, *AUDIT_COLUMNS]
    )
    assert rows(delta) == rows(current.filter(index >= 300))


def test_delta_files_are_compressed_and_clustered_by_text_id(cramped, tmp_path):
    with Warehouse(cramped, str(tmp_path)).step() as step:
        stored_delta = write_delta(step, READS, 1, export(cramped, 0, 400))
    assert rows(stored_delta.rows.drop("run_id")) == rows(export(cramped, 0, 400))
    files = [
        file for file in tmp_path.rglob("*.parquet") if pq.read_metadata(file).num_rows
    ]
    assert files
    for file in map(pq.ParquetFile, files):
        ids = file.read()["text_id"].to_pylist()
        assert ids == sorted(ids, key=ids.index)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_landing_a_load_avoids_partition_by(spark, warehouse, writes):
    with warehouse.step() as step:
        land(step, READS, export(spark, 0, 0))
        assert not step.exists(READS.loads)
        land(step, READS, export(spark, 0, 50))
        land(step, READS, export(spark, 0, 0))
        assert not warehouse.step().exists(READS.loads)
    assert [options.get("partitionBy") for _, options in writes] == [None, None, None]
    assert warehouse.step().partitions(READS.loads) == {"1"}
    assert rows(current_load(warehouse.step(), READS)) == rows(export(spark, 0, 50))


@pytest.mark.parametrize("count", [600, 2_400])
def test_delta_rows_per_task_stay_bounded_when_ids_are_decoded_by_shuffle_join(
    shuffling, tmp_path, count
):
    load = generate_skewed_readings(shuffling, count)
    with Warehouse(shuffling, str(tmp_path)).step() as step:
        stored_delta = write_delta(step, READS, 1, load)
    assert rows(stored_delta.rows.drop("run_id")) == rows(load)
    assert get_max_rows_per_file(tmp_path) <= 300


@pytest.mark.parametrize("count", [600, 2_400])
def test_snapshot_delta_rows_per_task_stay_bounded_as_load_grows(cramped, count):
    # Synthetic texts; the first 100 are duplicates with a null id.
    texts = cramped.range(count, numPartitions=1).selectExpr(
        "IF(id < 100, NULL, id) AS id",
        "'text ' || greatest(id, 99) AS text",
        "id AS file",
    )
    delta = snapshot_delta(texts, texts.filter("file BETWEEN 100 AND 199"), ["file"])
    assert rows(delta) == rows(texts.filter("file = 0 OR file >= 200"))
    assert max(rows(delta.select(spark_partition_id())).values()) <= 300


@pytest.mark.parametrize("job", ["export", "nightly", "stream"])
def test_readings_are_repartitioned_by_size_before_key_lookup(
    shuffling, tmp_path, writes, job
):
    load = generate_skewed_readings(shuffling, 600)
    dim = shuffling.range(7, 8).selectExpr(
        "id AS sk", "'featured' AS id", "true AS is_effective"
    )
    warehouse = Warehouse(shuffling, str(tmp_path), {DIM_TEXT: dim})
    with warehouse.step() as step:
        if job == "export":
            append_new_readings(step, 1, load, load.limit(0), CurrentKeyLookup(dim))
        elif job == "nightly":
            write_delta(step, READS, 1, load)
            append_load_facts(step, 1)
        else:
            append_facts(step, load)
    expected = load.withColumn("text_sk", expr("IF(text_id = 'featured', 7, -1)"))
    assert rows(warehouse.read(FACT_READS), "text_sk", *READING_COLUMNS) == rows(
        expected, "text_sk", *READING_COLUMNS
    )
    repartition_pattern = (
        r"hashpartitioning\(text_id#\w+, _salt#\w+, (\d+)\), REPARTITION_BY_NUM"
    )
    assert max(map(int, re.findall(repartition_pattern, writes[-1][0])), default=1) > 1


@pytest.mark.parametrize("count", [600, 2_400])
def test_fact_rows_per_task_stay_bounded_as_day_partition_grows(
    cramped, tmp_path, count
):
    loads = generate_skewed_readings(cramped, count).withColumn("run_id", lit(1))
    warehouse = Warehouse(cramped, str(tmp_path))
    load_fact_history(warehouse, loads)
    assert rows(warehouse.read(FACT_READS), *READING_COLUMNS) == rows(
        loads, *READING_COLUMNS
    )
    assert get_max_rows_per_file(tmp_path) <= 300


@pytest.mark.parametrize("count", [600, 2_400])
def test_merged_rows_per_task_stay_bounded_as_day_partition_grows(
    cramped, tmp_path, count
):
    initial_load = generate_skewed_readings(cramped, count).withColumn("run_id", lit(1))
    is_corrected = col(EXPORT_INDEX_COLUMN) < 3
    corrections = initial_load.filter(is_corrected).withColumns(
        {"run_id": lit(2), "readers": lit(99)}
    )
    warehouse = Warehouse(cramped, str(tmp_path))
    for load in (initial_load, corrections):
        with warehouse.step() as step:
            merge_read_corrections(step, load)
    expected = rows(
        initial_load.filter(~is_corrected).union(corrections), *READING_COLUMNS
    )
    assert rows(warehouse.read(MERGED_READS), *READING_COLUMNS) == expected
    assert get_max_rows_per_file(tmp_path) <= 300
