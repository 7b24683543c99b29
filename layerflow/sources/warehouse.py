"""A layered warehouse of plain Parquet directories, written in atomic, retryable transactions.

A transaction (``step`` in paths and in the API) covers one run or micro-batch of a job. Its writes
are tagged with its ID and become visible only once it writes an empty commit marker. Writes to
multiple tables are therefore atomic, and an interrupted job can simply retry. Files are never
overwritten or deleted. There is no locking, so each table must have only one writer at a time.

    <layer>/<table>/[_part=<value>/]_step=<txn_id>.<n>/        data files of one write
    <layer>/<table>/[_part=<value>/]_step=<txn_id>.<n>.reset   logically deletes earlier writes here
    progress/<job>/<batch_id>@<txn_id>                         a run or batch processed by a job
    finished/<txn_id>                                          commit marker
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import cached_property
from itertools import count, groupby
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from layerflow.filesystem import Folder
from layerflow.functions.clock import timestamp_literal
from layerflow.session import create_empty_df, run_in_parallel

LAYERS = ("bronze", "silver", "gold")

# Sentinel column default that resolves to the load time of the writing transaction.
LOAD_TIME = "<load time>"

ROW_KEY = "_row_key"

_PARTITION_COLUMN = "_part"
_TRANSACTION_COLUMN = "_step"
_RESET_MARKER = ".reset"
_STATE_SUFFIX = "__state"
_WRITE_OPTIONS = {
    # The commit marker alone determines visibility, so _SUCCESS files are unnecessary.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # The default dictionary page fits about 24,000 IDs before Parquet falls back to plain encoding.
    "parquet.dictionary.page.size": str(8 * 1024**2),
}
_DEFAULT_CODEC = "zstd"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """The definition of a warehouse table.

    Attributes:
        schema: DDL string whose ``NOT NULL`` constraints are enforced on write. If omitted, the
            schema is inferred from the written data.
        defaults: Default SQL expressions for columns that a write may omit.
        partition_by: A non-null SQL expression. Partitions can be read and overwritten separately.
        sparse: Whether to rebalance writes to avoid small files when many tasks emit few rows each.
        split_by: Columns used to range-partition a table partition that is too large for one task.
        row_key: A SQL expression that identifies a row independently of its ``changing`` columns.
        changing: Narrow mutable columns that ``Transaction.amend`` rewrites in a separate table.
    """

    layer: str
    name: str
    schema: str | None = field(default=None, compare=False)
    defaults: Mapping[str, str] = field(default_factory=dict, compare=False)
    partition_by: str | None = field(default=None, compare=False)
    sparse: bool = field(default=False, compare=False)
    split_by: tuple[str, ...] = field(default=(), compare=False, kw_only=True)
    row_key: str | None = field(default=None, compare=False)
    changing: tuple[str, ...] = field(default=(), compare=False)

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @classmethod
    def named(cls, qualified_name: str) -> Table:
        """The table ``<layer>.<name>``, with whatever schema it is stored with."""
        layer, _, name = qualified_name.partition(".")
        if layer not in LAYERS or not name.isidentifier():
            raise ValueError(
                f"expected <layer>.<name> with a layer in {LAYERS}: {qualified_name}"
            )
        return cls(layer, name)

    @cached_property
    def columns(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self.schema)

    @property
    def required(self) -> list[str]:
        """The ``NOT NULL`` columns."""
        return [column.name for column in self.columns if not column.nullable]

    @property
    def home(self) -> str:
        """The table's directory, relative to the warehouse root."""
        return f"{self.layer}/{self.name}"

    @property
    def state(self) -> Table:
        """The state table, which stores the key and ``changing`` columns of each current row."""
        columns_ddl = "".join(
            f", {c} {self.columns[c].dataType.simpleString()}" for c in self.changing
        )
        schema = self.schema and f"{ROW_KEY} STRING{columns_ddl}"
        return Table(self.layer, self.name + _STATE_SUFFIX, schema)

    def keyed(self, df: DataFrame) -> DataFrame:
        """Add the ``ROW_KEY`` column."""
        return df.withColumn(ROW_KEY, F.expr(self.row_key).cast("string"))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [
            row[0]
            for row in df.select(_build_partition_expr(self)).distinct().collect()
        ]


class Warehouse:
    """Tables and job progress stored under one root directory.

    ``opening`` supplies each table's initial data until its first write, so a warehouse can be
    bootstrapped from external data without copying it first.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        opening: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path
        self.opening = dict(opening or {})
        self._finished: set[str] = set()

    def step(self, load_time: datetime | None = None) -> Transaction:
        """Begin a transaction. As a context manager, it commits unless the block raises."""
        return Transaction(self, load_time or datetime.now(timezone.utc))

    def is_finished(self, txn_id: str) -> bool:
        """Return whether the transaction has written its commit marker."""
        if txn_id not in self._finished and self.folder.contains(f"finished/{txn_id}"):
            self._finished.add(txn_id)
        return txn_id in self._finished

    def run_once(
        self,
        job: str,
        batch_id: int,
        process_batch: Callable[[Transaction], object],
        load_time: datetime | None = None,
    ) -> None:
        """Process a run or batch in one transaction, skipping it if it is already committed.

        Raises ``ValueError`` for an unprocessed ``batch_id`` below the latest committed one.
        """
        with self.step(load_time) as txn:
            last_batch_id = txn.position(job)
            if last_batch_id is None or batch_id > last_batch_id:
                process_batch(txn)
                txn.advance(job, batch_id)
            elif txn.has_done(job, batch_id):
                _log.info("%s has done %d already", job, batch_id)
            else:
                raise ValueError(
                    f"{job} is at {last_batch_id}, so {batch_id} comes too late"
                )

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the table's committed data."""
        return self.step().read(table, partitions)

    def tables(self) -> list[Table]:
        """List all existing tables."""
        paths = self.folder.names(f"{{{','.join(LAYERS)}}}/*")
        stored_tables = {
            Table(*path.split("/"))
            for path in paths
            if not path.endswith(_STATE_SUFFIX)
        }
        return sorted(
            filter(self.step().exists, {*self.opening, *stored_tables}), key=str
        )

    def positions(self) -> dict[str, int]:
        """Return the latest committed run or batch ID for each job."""
        jobs = [path.partition("/")[2] for path in self.folder.names("progress/*")]
        return {
            job: batch_id
            for job in jobs
            if (batch_id := self.step().position(job)) is not None
        }

    def create_layers(self) -> None:
        """Create the bronze, silver and gold directories if they do not exist."""
        for layer in LAYERS:
            Folder(self.spark, f"{self.root}/{layer}").create()

    def publish_feed(self, table: Table) -> str:
        """Copy a table's committed writes to a streaming source directory and return its path.

        The table directory cannot be streamed directly because it also contains uncommitted files.
        After the first call, every transaction that writes to the table updates the feed on commit.
        """
        feed_dir = Folder(self.spark, f"{self.root}/feeds/{table}")
        feed_dir.create()
        published = set(feed_dir.names("*"))
        for write_id, folders in groupby(
            self.step().folders(table), lambda f: f.rpartition("=")[2]
        ):
            if write_id not in published:
                staging_dir = f".{uuid4().hex}"
                self.scan(table, list(folders)).write.parquet(
                    f"{feed_dir.path}/{staging_dir}"
                )
                feed_dir.rename(staging_dir, write_id)
        return feed_dir.path

    def scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the given data directories of a table."""
        paths = [f"{self.root}/{folder}" for folder in folders]
        if table.schema is None:
            if not paths:
                raise LookupError(f"{table} has not been written yet")
            return self.spark.read.parquet(*paths, mergeSchema=len(paths) > 1)
        schema = StructType(list(table.columns))
        if table.row_key:
            schema.add(ROW_KEY, "string")
        reader = self.spark.read.schema(schema)
        return reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)


class WriteResult:
    """The output of a single write. Files are listed and read lazily."""

    def __init__(self, read: Callable[[], DataFrame], observation: Observation) -> None:
        self._read = read
        self._counted = observation

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, read back from storage."""
        return self._read()

    @property
    def count(self) -> int:
        """The row count observed during the write."""
        return self._counted.get["rows"]


class Transaction:
    """An atomic set of writes to any number of tables, with read-your-writes semantics."""

    def __init__(self, warehouse: Warehouse, load_time: datetime) -> None:
        self.spark = warehouse.spark
        self.load_time = load_time
        self._warehouse = warehouse
        self._root = warehouse.folder
        self._name: str | None = None
        self._naming = Lock()
        self._numbers = count()
        self._own: dict[str, Table] = {}
        self._progress: set[tuple[str, int]] = set()

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.finish()

    @property
    def name(self) -> str:
        """A unique transaction ID that sorts after all those committed before its first write."""
        with self._naming:
            if self._name is None:
                self._name = (
                    f"{len(self._root.names('finished/*')) + 1:09d}-{uuid4().hex[:8]}"
                )
        return self._name

    def finish(self) -> None:
        """Record job progress, write the commit marker, then update any affected feeds."""
        for job, batch_id in self._progress:
            self._root.publish(f"progress/{job}/{batch_id}@{self.name}")
        if self._own or self._progress:
            self._root.publish(f"finished/{self.name}")
        for table in set(self._own.values()):
            if self._root.contains(f"feeds/{table}"):
                self._warehouse.publish_feed(table)

    def done(self, job: str) -> Iterator[int]:
        """Yield the job's completed run or batch IDs in descending order."""
        entries = [
            path.split("/")[-1].split("@")
            for path in self._root.names(f"progress/{job}/*")
        ]
        entries += [
            (batch_id, None)
            for job_name, batch_id in self._progress.copy()
            if job_name == job
        ]
        for batch_id, txn_id in sorted(entries, key=lambda entry: -int(entry[0])):
            if txn_id is None or self._warehouse.is_finished(txn_id):
                yield int(batch_id)

    def position(self, job: str) -> int | None:
        """Return the job's highest completed run or batch ID, if any."""
        return next(self.done(job), None)

    def has_done(self, job: str, batch_id: int) -> bool:
        """Return whether the job has completed the given run or batch."""
        return batch_id in self.done(job)

    def advance(self, job: str, batch_id: int) -> None:
        """Mark a run or batch as completed, atomically with this transaction's writes."""
        self._progress.add((job, batch_id))

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created, written to or given initial data."""
        return table in self._warehouse.opening or any(self._entries(table))

    def folders(self, table: Table, partitions: Collection | None = None) -> list[str]:
        """List the active data directories of the table or the given partitions, oldest first."""
        paths = [
            path
            for path in self._entries(table, partitions)
            if not path.endswith(_RESET_MARKER)
        ]
        return paths[::-1]

    def partitions(self, table: Table) -> set[str]:
        """Return the values of the non-empty partitions."""
        if self._is_opening(table):
            return set(table.partitions_of(self.read(table)))
        return {
            folder.split("/")[-2].removeprefix(f"{_PARTITION_COLUMN}=")
            for folder in self.folders(table)
        }

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the table, optionally pruning partitions by value or glob pattern.

        A table with a declared schema and no data returns an empty DataFrame.
        """
        df = self.read_keyed(table, partitions)
        return df.drop(ROW_KEY) if ROW_KEY in df.columns else df

    def read_keyed(
        self, table: Table, partitions: Collection | None = None
    ) -> DataFrame:
        """Read the table like ``read``, including the ``ROW_KEY`` column if it has one."""
        if self._is_opening(table):
            df = self._warehouse.opening[table]
            if partitions is not None:
                df = df.filter(
                    _build_partition_expr(table).isin(list(map(str, partitions)))
                )
            return table.keyed(df) if table.row_key else df
        df = self._warehouse.scan(table, self.folders(table, partitions))
        if ROW_KEY not in df.columns or not (state_dirs := self.folders(table.state)):
            return df
        state_df = self._warehouse.scan(table.state, state_dirs)
        return df.drop(*state_df.columns[1:]).join(state_df, ROW_KEY).select(df.columns)

    def create(self, table: Table) -> None:
        """Create an empty table with a declared schema if it does not exist."""
        if not self.exists(table):
            self.truncate(table)

    def truncate(self, table: Table) -> None:
        """Logically delete all rows from a table with a declared schema."""
        self._reset(table, None, self._next_name())

    def append(
        self, table: Table, df: DataFrame, into: int | None = None, tasks: int = 1
    ) -> WriteResult:
        """Append rows to the table. See ``replace`` for ``into`` and ``tasks``."""
        result = self.replace(table, df, partitions=(), into=into, tasks=tasks)
        if table.row_key and self.folders(table.state):
            self.append(table.state, table.keyed(result.rows))
        return result

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection | None = None,
        into: int | None = None,
        tasks: int = 1,
    ) -> WriteResult:
        """Overwrite the table or the given partitions.

        If all rows belong to one partition, pass its value as ``into`` to skip the partition sort.
        If ``tasks`` exceeds 1 and the table has ``split_by``, rows are range-partitioned evenly
        across tasks.
        """
        if partitions is not None:
            if self._is_opening(table):
                self.replace(table, self.read(table))
            if table.schema is None and self.exists(table):
                df = df.to(self.read(table).schema)
        reset_name = self._next_name()
        result = self._write(table, df, into, tasks)
        self._reset(table, partitions, reset_name)
        return result

    def amend(self, table: Table, snapshot_df: DataFrame, added: DataFrame) -> None:
        """Update a table to match ``snapshot_df`` by appending rows and rewriting its state table.

        Both DataFrames must include ``ROW_KEY``. ``added`` must contain at least the rows of
        ``snapshot_df`` that are not stored yet. For existing rows, only the key and the
        ``changing`` columns are read.
        """
        if not (data_dirs := self.folders(table)):
            self.replace(table, snapshot_df)
            return
        new_df = added.join(
            self._warehouse.scan(table, data_dirs), ROW_KEY, "left_anti"
        )
        run_in_parallel(
            self.spark,
            lambda: self._write(table, new_df),
            lambda: self.replace(table.state, snapshot_df.dropDuplicates([ROW_KEY])),
        )

    def _next_name(self) -> str:
        return f"{_TRANSACTION_COLUMN}={self.name}.{next(self._numbers):04d}"

    def _is_opening(self, table: Table) -> bool:
        return table in self._warehouse.opening and not any(
            self._entries(table, partitions=())
        )

    def _entries(
        self, table: Table, partitions: Collection | None = None
    ) -> Iterator[str]:
        """Yield visible data directories and reset markers, newest first, up to the latest reset."""
        paths = self._root.names(f"{table.home}/{_TRANSACTION_COLUMN}=*")
        may_have_partitions = table.partition_by or table.schema is None
        if may_have_partitions and (partitions is None or partitions):
            partition_glob = (
                "*" if partitions is None else f"{{{','.join(map(str, partitions))}}}"
            )
            paths += self._root.names(
                f"{table.home}/{_PARTITION_COLUMN}={partition_glob}/{_TRANSACTION_COLUMN}=*"
            )
        reset_dirs = set()
        for name, parent in sorted(
            (path.rsplit("/", 1)[::-1] for path in paths), reverse=True
        ):
            if reset_dirs.isdisjoint([parent, table.home]) and self._counts(name):
                yield f"{parent}/{name}"
                if name.endswith(_RESET_MARKER):
                    reset_dirs.add(parent)

    def _counts(self, name: str) -> bool:
        txn_id = name.removeprefix(f"{_TRANSACTION_COLUMN}=").partition(".")[0]
        return name in self._own or self._warehouse.is_finished(txn_id)

    def _reset(self, table: Table, partitions: Collection | None, name: str) -> None:
        parents = [
            f"{table.home}/{_PARTITION_COLUMN}={value}"
            for value in set(partitions or ())
        ]
        if partitions is None:
            has_state = table.row_key and self.folders(table.state)
            parents = [table.home, table.state.home] if has_state else [table.home]
        for parent in parents:
            self._root.publish(f"{parent}/{name}{_RESET_MARKER}")
        self._own[name + _RESET_MARKER] = table

    def _write(
        self, table: Table, df: DataFrame, into: int | None = None, tasks: int = 1
    ) -> WriteResult:
        output_df = df if table.schema is None else self._conformed(table, df)
        name = self._next_name()
        table_path = f"{self._root.path}/{table.home}"
        observation = Observation()
        partition_columns = {}
        if table.partition_by and into is None:
            partition_columns = {
                _PARTITION_COLUMN: _build_partition_expr(table),
                _TRANSACTION_COLUMN: lit(name.removeprefix(f"{_TRANSACTION_COLUMN}=")),
            }
            output_df = output_df.withColumns(partition_columns)
        if tasks > 1 and table.split_by:
            # Rebalance sizes partitions by compressed bytes, but sorting needs far more memory.
            num_partitions = max(tasks, self.spark.sparkContext.defaultParallelism)
            output_df = output_df.repartitionByRange(
                num_partitions, *list(partition_columns)[:1], *table.split_by
            )
        elif table.sparse:
            output_df = output_df.hint("rebalance", *list(partition_columns)[:1])
        writer = output_df.observe(
            observation, F.count("*").alias("rows")
        ).write.options(**_WRITE_OPTIONS)
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", _DEFAULT_CODEC
        )
        writer = writer.option("compression", codec)
        if partition_columns:
            writer.parquet(
                table_path, mode="append", partitionBy=list(partition_columns)
            )
        elif table.partition_by:
            partition_dir = Folder(
                self.spark, f"{table_path}/{_PARTITION_COLUMN}={into}"
            )
            writer.parquet(f"{partition_dir.path}/.{name}")
            # Spark writes a file even for an empty DataFrame; avoid publishing an empty partition.
            if observation.get["rows"]:
                partition_dir.rename(f".{name}", name)
        else:
            writer.parquet(f"{table_path}/{name}")
        self._own[name] = table

        def read_output() -> DataFrame:
            if not table.partition_by:
                return self.spark.read.schema(output_df.drop(ROW_KEY).schema).parquet(
                    f"{table_path}/{name}"
                )
            return self._warehouse.scan(
                table, self._root.names(f"{table.home}/{_PARTITION_COLUMN}=*/{name}")
            )

        return WriteResult(read_output, observation)

    def _conformed(self, table: Table, df: DataFrame) -> DataFrame:
        """Cast to the declared schema, applying defaults and enforcing ``NOT NULL`` constraints."""
        default_columns = {
            name: (
                timestamp_literal(self.load_time)
                if default == LOAD_TIME
                else F.expr(default)
            )
            for name, default in table.defaults.items()
            if name not in df.columns
        }
        select_exprs = []
        for column in table.columns:
            expr = f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
            if not column.nullable:
                expr = f"coalesce({expr}, raise_error('{table}.{column.name} is NOT NULL'))"
            select_exprs.append(f"{expr} AS `{column.name}`")
        conformed_df = (
            df.withColumns(default_columns) if default_columns else df
        ).selectExpr(*select_exprs)
        return table.keyed(conformed_df) if table.row_key else conformed_df


def _build_partition_expr(table: Table) -> Column:
    return F.expr(table.partition_by).cast("string")
