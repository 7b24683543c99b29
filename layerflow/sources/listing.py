"""Distributed listing and reading of individual files on the executors.

Spark's built-in file sources list in one process, skip names that start with ``_`` or ``.``, and
emit no row for an empty file. A load must account for every file, so tasks access the filesystem
directly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, substr

from layerflow.filesystem import Folder
from layerflow.operators.skew import get_shuffle_partitions
from layerflow.session import materialize

_PATTERN_OR_FILE = re.compile(r"/([^/]*(?:[*?\[{].*|\.json|\.txt))$")
# Regex equivalents of glob metacharacters.
_GLOB_TO_REGEX = {
    "*": "[^/]*",
    "?": "[^/]",
    "[": "[",
    "[!": "[^",
    "[^": "[^",
    "]": "]",
    "-": "-",
}

_ENTRY_SCHEMA = (
    "file_path STRING, is_folder BOOLEAN, size BIGINT, modified_at TIMESTAMP_NTZ"
)
_BYTES_PER_BATCH = 8 * 1024**2
_ENTRIES_PER_BATCH = 10_000


class FileListing:
    """List and read a directory, glob or single file, with paths relative to the root directory."""

    def __init__(self, spark: SparkSession, delivery_path: str) -> None:
        self._spark = spark
        path = Folder(spark, delivery_path).qualified()
        self._qualified, self._pattern, *_ = (*_PATTERN_OR_FILE.split(path), "*")
        is_literal = not re.search(r"[*?\[{]", self._pattern)
        if is_literal and not Folder(spark, self._qualified).contains(self._pattern):
            raise FileNotFoundError(delivery_path)
        # Hadoop formats local paths with a scheme but without percent-encoding.
        self._root = self._qualified.removeprefix("file:")

    def relative(self, path: Column) -> Column:
        """Convert a fully qualified path reported by Spark to a path relative to the root."""
        return substr(path, lit(len(self._qualified) + 2))

    def list(self, suffix: str) -> DataFrame:
        """Return a snapshot of ``file_path``, ``size`` and ``modified_at`` for matching files.

        Traversal is breadth-first. Directories are repartitioned at each level, and each one is
        listed by a single task.
        """
        uri = self._root
        num_partitions = get_shuffle_partitions(self._spark)
        batch_size = _ENTRIES_PER_BATCH

        def iter_entries(
            filesystem: fs.FileSystem, directory: str
        ) -> Iterator[fs.FileInfo]:
            # PyArrow returns all entries at once, but local directories can be listed lazily.
            if isinstance(filesystem, fs.LocalFileSystem):
                with os.scandir(directory) as entries:
                    yield from (
                        filesystem.get_file_info(entry.path) for entry in entries
                    )
            else:
                yield from filesystem.get_file_info(fs.FileSelector(directory))

        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(uri)
            for batch in batches:
                entries = (
                    (
                        info.path[len(root) + 1 :],
                        not info.is_file,
                        info.size,
                        info.mtime,
                    )
                    for directory in batch["file_path"].to_pylist()
                    for info in iter_entries(
                        filesystem, f"{root}/{directory}".rstrip("/")
                    )
                    if info.is_file or info.type == fs.FileType.Directory
                )
                columns = batch.schema.names
                while rows := [
                    dict(zip(columns, entry)) for entry in islice(entries, batch_size)
                ]:
                    yield pa.RecordBatch.from_pylist(rows, batch.schema)

        root_entry = struct(lit(""), lit(True), lit(None), lit(None))
        root_df = self._spark.range(1, numPartitions=1).select(
            inline(array(root_entry.cast(f"STRUCT<{_ENTRY_SCHEMA}>")))
        )
        path = col("file_path")
        first_segment = self._pattern.partition("/")[0]
        top_level_df = root_df.mapInArrow(list_partition, _ENTRY_SCHEMA)
        if "{" not in first_segment:
            top_level_df = top_level_df.filter(
                path.rlike(_glob_to_regex(first_segment))
            )
        levels = [materialize(top_level_df)]
        while not (dirs_df := levels[-1].filter("is_folder")).isEmpty():
            levels.append(
                materialize(
                    dirs_df.repartition(num_partitions).mapInArrow(
                        list_partition, _ENTRY_SCHEMA
                    )
                )
            )
        is_match = (
            ~col("is_folder")
            & path.endswith(suffix)
            & path.rlike(_glob_to_regex(self._pattern))
        )
        return reduce(DataFrame.union, levels).filter(is_match).drop("is_folder")

    def read(self, files_df: DataFrame) -> DataFrame:
        """Read the listed files and return their ``file_path``, ``content`` and ``modified_at``."""
        uri = self._root
        target_batch_bytes = _BYTES_PER_BATCH

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(uri)
            for batch in batches:
                contents, buffered_bytes = [], 0
                for num_read, path in enumerate(batch["file_path"].to_pylist(), 1):
                    with filesystem.open_input_stream(
                        f"{root}/{path}", compression=None
                    ) as file:
                        contents.append(file.read())
                    buffered_bytes += len(contents[-1])
                    if buffered_bytes >= target_batch_bytes or num_read == len(batch):
                        yield batch[num_read - len(contents) : num_read].add_column(
                            1, "content", contents
                        )
                        contents, buffered_bytes = [], 0

        repartitioned_df = files_df.select("file_path", "modified_at").repartition(
            get_shuffle_partitions(self._spark)
        )
        raw_df = repartitioned_df.mapInArrow(
            read_partition,
            "file_path STRING, content BINARY, modified_at TIMESTAMP_NTZ",
        )
        return raw_df.withColumn("content", col("content").cast("string"))


def _glob_to_regex(pattern: str) -> str:
    """Convert a glob pattern to a regex that matches the same paths and their descendants."""

    def translate_token(token: str) -> str:
        if len(token) > 1 and token.startswith("{"):
            return f"(?:{'|'.join(map(translate_glob, token[1:-1].split(',')))})"
        return _GLOB_TO_REGEX.get(token) or re.escape(token)

    def translate_glob(glob: str) -> str:
        return "".join(
            map(translate_token, re.findall(r"\{[^{}]*\}|\[[!^]|.", glob, re.DOTALL))
        )

    return rf"\A{translate_glob(pattern)}(?:/|\z)"
