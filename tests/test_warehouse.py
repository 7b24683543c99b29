"""Tests for warehouse transactions, commit markers and shared scratch storage."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from layerflow.plans.progress import claim_batches
from layerflow.plans.tables import LATE_BATCHES
from layerflow.session import (
    cached,
    run_in_parallel,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from layerflow.sources.warehouse import LOAD_TIME, Table, Warehouse
from tests.compare import to_multiset, rows
from tests.frames import column

FIRST_TABLE = Table("silver", "first", "id BIGINT")
SECOND_TABLE = Table("gold", "second", "id BIGINT")
PARTITIONED_TABLE = Table("silver", "by_parity", "id BIGINT", partition_by="id % 2")
UPDATABLE_TABLE = Table(
    "silver", "amended", "id BIGINT, n BIGINT", row_key="id", changing=("n",)
)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_transaction_is_atomic_across_tables(spark, warehouse):
    with pytest.raises(InterruptedError), warehouse.step() as txn:
        txn.replace(FIRST_TABLE, spark.range(2))
        txn.advance("job", 1)
        assert ids(txn.read(FIRST_TABLE)) == [0, 1]
        raise InterruptedError
    assert (warehouse.tables(), warehouse.positions()) == ([], {})

    with warehouse.step() as txn:
        txn.append(FIRST_TABLE, spark.range(1))
        txn.append(SECOND_TABLE, spark.range(1))
        assert ids(warehouse.read(FIRST_TABLE)) == []
    reopened = Warehouse(spark, warehouse.root)
    assert ids(reopened.read(FIRST_TABLE)) == ids(reopened.read(SECOND_TABLE)) == [0]


def test_run_once_is_idempotent_and_rejects_late_runs(spark, warehouse):
    for run_id in (0, 0, 2, 0):
        warehouse.run_once(
            "job", run_id, lambda txn: txn.append(FIRST_TABLE, spark.range(1))
        )
    with pytest.raises(ValueError, match="1 comes too late"):
        warehouse.run_once(
            "job", 1, lambda txn: txn.append(FIRST_TABLE, spark.range(1))
        )
    assert ids(warehouse.read(FIRST_TABLE)) == [0, 0]
    assert warehouse.positions() == {"job": 2}


def test_concurrent_transactions_preserve_rows_and_progress(spark, warehouse):
    transactions = [warehouse.step() for _ in range(3)]
    for i, (txn, table) in enumerate(
        zip(transactions, [FIRST_TABLE, SECOND_TABLE, FIRST_TABLE])
    ):
        txn.append(table, spark.range(i, i + 1))
        txn.advance(f"job{i}", i)
    for txn in reversed(transactions):
        txn.finish()
    assert (ids(warehouse.read(FIRST_TABLE)), ids(warehouse.read(SECOND_TABLE))) == (
        [0, 2],
        [1],
    )
    assert warehouse.positions() == {"job0": 0, "job1": 1, "job2": 2}


def test_warehouse_stores_only_parquet_files_and_empty_markers(spark, warehouse):
    warehouse.run_once(
        "job", 1, lambda txn: txn.replace(PARTITIONED_TABLE, spark.range(4))
    )
    files = [path for path in Path(warehouse.root).rglob("[!.]*") if path.is_file()]
    assert {path.suffix for path in files if path.stat().st_size} == {".parquet"}


def test_batches_are_claimed_once_and_require_batch_id(spark, warehouse):
    txn = warehouse.step()
    assert ids(claim_batches(txn, "job", spark.range(-1, 2), "id").rows) == [-1, 0, 1]
    assert claim_batches(txn, "job", spark.range(2), "id") is None
    assert ids(claim_batches(txn, "job", spark.range(3), "id").rows) == [2]
    with pytest.raises(ValueError, match="no id"):
        claim_batches(txn, "job", column(spark, "id BIGINT", [9, None]), "id")


def test_late_batch_is_reported_once(spark, warehouse):
    claims = []
    for batch_ids in ([0, 2], [0, 1, 2, 3], [1]):
        with warehouse.step() as txn:
            claims.append(
                claim_batches(txn, "job", column(spark, "id BIGINT", batch_ids), "id")
            )
    assert (claims[1].numbers, rows(claims[1].late)) == (
        [3],
        to_multiset((1, "late batch")),
    )
    assert claims[2] is None
    late_batches_df = warehouse.read(LATE_BATCHES).drop("refused_at")
    assert rows(late_batches_df) == to_multiset(("job", 1, "arrived after 2"))


def test_first_partial_write_preserves_initial_rows(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        {FIRST_TABLE: spark.range(2), PARTITIONED_TABLE: spark.range(4)},
    )
    assert ids(warehouse.read(PARTITIONED_TABLE, [1])) == [1, 3]
    with warehouse.step() as txn:
        assert ids(txn.append(FIRST_TABLE, spark.range(5, 6)).rows) == [5]
        txn.replace(PARTITIONED_TABLE, spark.range(7, 8), [1])
    assert ids(warehouse.read(FIRST_TABLE)) == [0, 1, 5]
    assert ids(warehouse.read(PARTITIONED_TABLE)) == [0, 2, 7]


def test_amend_appends_new_rows_and_rewrites_only_mutable_state(spark, warehouse):
    for version, keys in enumerate([range(3), range(1, 4), range(2)]):
        updated_df = UPDATABLE_TABLE.keyed(
            column(spark, "id BIGINT", keys).selectExpr("id", f"{version} AS n")
        )
        with warehouse.step() as txn:
            txn.amend(UPDATABLE_TABLE, updated_df, added=updated_df)
        for table in (UPDATABLE_TABLE, Table.named(str(UPDATABLE_TABLE))):
            assert rows(warehouse.read(table)) == to_multiset(
                *[(key, version) for key in keys]
            )
    assert ids(
        warehouse.scan(UPDATABLE_TABLE, warehouse.step().folders(UPDATABLE_TABLE))
    ) == [0, 1, 2, 3]
    with warehouse.step() as txn:
        txn.append(UPDATABLE_TABLE, spark.range(8, 9).selectExpr("id", "8 AS n"))
        assert rows(txn.read(UPDATABLE_TABLE)) == to_multiset((0, 2), (1, 2), (8, 8))
        txn.replace(UPDATABLE_TABLE, spark.range(9, 10).selectExpr("id", "9 AS n"))
    assert rows(warehouse.read(UPDATABLE_TABLE)) == to_multiset((9, 9))


def test_append_fills_defaults_and_enforces_not_null(spark, warehouse):
    schema = "id BIGINT NOT NULL, since TIMESTAMP_NTZ, flag BOOLEAN"
    table = Table(
        "gold", "strict", schema, defaults={"since": LOAD_TIME, "flag": "true"}
    )
    txn = warehouse.step(datetime(2024, 1, 1))
    assert rows(txn.append(table, spark.range(1)).rows) == to_multiset(
        (0, datetime(2024, 1, 1), True)
    )
    with pytest.raises(PySparkException, match="gold.strict.id is NOT NULL"):
        txn.append(table, column(spark, "id BIGINT", [None]))


def test_rejects_unknown_tables_and_invalid_names(warehouse):
    with pytest.raises(LookupError):
        warehouse.read(Table.named("gold.missing"))
    for name in ("report", "platinum.report", "gold.../report"):
        with pytest.raises(ValueError, match="<layer>.<name>"):
            Table.named(name)


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    scratch_file = materialize(spark.range(1)).inputFiles()[0]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_dir = create_scratch_dir(spark)
    with scratch_scope():
        scoped_dirs = [
            create_scratch_dir(spark),
            *run_in_parallel(spark, lambda: create_scratch_dir(spark)),
        ]
    dirs_exist = [
        Path(path.removeprefix("file:")).exists() for path in [outer_dir, *scoped_dirs]
    ]
    assert dirs_exist == [True, False, False]


def test_small_cached_shuffle_is_written_as_one_file(spark, warehouse):
    with cached(spark.range(100).selectExpr("id % 50 AS id").distinct()) as df:
        assert len(warehouse.step().replace(FIRST_TABLE, df).rows.inputFiles()) == 1
    assert not df.is_cached


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(9).count, spark.range(2).count) == [9, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1 / 0)
