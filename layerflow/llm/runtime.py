"""Runtime support for corpus operators: Python executor setup and results in shared storage."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import Context
from functools import wraps
from pathlib import Path
from threading import Lock
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

import layerflow
from layerflow.filesystem import Folder
from layerflow.session import create_scratch_dir, scratch_scope

Batches = Iterator[pa.RecordBatch]

# Tasks allocate tens of bytes of array memory per byte of input batch.
BATCH_BYTES = 4 * 1024**2

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ship_lock = Lock()
_shipped_to: set[str] = set()


def prepare_python_tasks(df: DataFrame) -> DataFrame:
    """Prepare the session to run this package's Python tasks, and return ``df`` unchanged.

    Ships the package to the executors and sets an Arrow batch size limit if none is configured.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    with _ship_lock:
        if spark.sparkContext.applicationId not in _shipped_to:
            # Run outside any scratch scope, so executors added later can still fetch the package.
            Context().run(_ship_package, spark)
            _shipped_to.add(spark.sparkContext.applicationId)
    return df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table, clean up its shuffle files, and read it back."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch storage, so that it survives executor loss."""
    return write_table(df, f"{create_scratch_dir(df.sparkSession)}/rows")


def stored_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result and delete its intermediate data."""

    @wraps(compute)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = f"{create_scratch_dir(prepare_python_tasks(df).sparkSession)}/rows"
        with scratch_scope():
            return write_table(compute(df, *args, **kwargs), path)

    return wrapper


def new_output_folder(spark: SparkSession, path: str) -> str:
    """Create a task output folder and return its qualified URI. Raise if it is not empty."""
    folder = Folder(spark, path)
    if folder.names("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.qualified()


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task, so the task is safe to retry."""
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Hadoop formats local paths with a scheme but without percent-encoding.
    return pyarrow.fs.FileSystem.from_uri(uri.removeprefix("file:"))


def _ship_package(spark: SparkSession) -> None:
    package_dir = Path(layerflow.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_dir(spark))
    folder.publish("layerflow-tasks.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.qualified()}/layerflow-tasks.zip")
