"""Read and write a corpus as grammar-compressed binary files of token ids.

A folder holds shard files whose names sort in corpus order, and a Parquet ``manifest`` that is
written last. A document that does not fit in its shard continues in the next one.

A shard file consists of the magic bytes followed by eight arrays: the grammar's terminals, left
symbols, right symbols, expansion lengths and sequence, then the ids, id null mask and bounds of the
documents that start in the shard. Each array is serialized as a three-character NumPy type code
such as ``<u2``, a little-endian 64-bit count, and the values.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import lru_cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from layerflow.filesystem import Folder
from layerflow.functions.basic import integer_divide
from layerflow.llm.arrays import to_binary_array
from layerflow.llm.documents import text_or_empty
from layerflow.llm.re_pair import MAX_TOKENS, Grammar
from layerflow.llm.runtime import (
    BATCH_BYTES,
    Batches,
    create_file,
    prepare_python_tasks,
    new_output_folder,
    open_file,
    store,
    write_table,
)
from layerflow.llm.tokenizing import Vocabulary
from layerflow.operators.ordering import add_sliced_window_measures, running_sum
from layerflow.operators.skew import get_shuffle_partitions

MAGIC = b"LFREPAIR1\n"

_ARRAY_HEADER = struct.Struct("<3sQ")
_SHARD_SCHEMA = (
    "part INT, number INT, n_tokens BIGINT, n_documents BIGINT, n_bytes BIGINT"
)
_PART_SCHEMA = "start BIGINT, end BIGINT, origin BIGINT, ids BINARY"


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, shard_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Tokenize every row, append the end token, and write the ids in ascending ``doc_id`` order.

    ``folder`` must be new or empty. Returns the manifest: each shard's ``part`` and ``number``, its
    sizes, and its ``start`` offset in the corpus. Null or empty text yields only the end token.
    Null ids sort last, ties on id are broken by a hash of the text, and duplicate rows are kept.
    """
    if not 0 < shard_tokens <= MAX_TOKENS:
        raise ValueError(f"a shard holds between 1 and {MAX_TOKENS} tokens")
    folder = new_output_folder(docs.sparkSession, folder)
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    write = partial(
        _write_shards, folder=folder, vocabulary=vocabulary, shard_tokens=shard_tokens
    )
    shards = store(
        prepare_python_tasks(docs)
        .select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        # Use the input partition id as the last range key to avoid skew from duplicate rows.
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write, _SHARD_SCHEMA)
    )
    cumulative = add_sliced_window_measures(
        shards.withColumn("corpus", lit(0)),
        ["corpus"],
        ["part", "number"],
        {"end": running_sum("n_tokens")},
    )
    start = col("end") - col("n_tokens")
    return write_table(
        cumulative.select(*shards.columns, start.alias("start")), f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder into ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, folder).qualified()
    shards = (
        _read_manifest(spark, folder)
        .filter("n_documents > 0")
        .repartition(get_shuffle_partitions(spark))
    )
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return shards.mapInArrow(partial(_read_shards, folder=folder), schema)


def read_token_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Return the token ``ids`` of each distinct ``[start, end)`` range, decoding only those ranges.

    Ranges are clipped to the corpus. Null, empty and fully out-of-bounds ranges produce no row.
    """
    spark = ranges.sparkSession
    start = col("start")
    end = col("end")
    folder = Folder(spark, folder).qualified()

    def explode_bins(lower: Column, upper: Column) -> Column:
        bin_bounds = [
            integer_divide(offset, lit(MAX_TOKENS)) for offset in (lower, upper - 1)
        ]
        return explode(sequence(*bin_bounds)).alias("stretch")

    # Range join on fixed-width bins. Deduplicate pairs by keeping the bin where the overlap starts.
    shard_start = col("origin")
    shard_end = col("origin") + col("n_tokens")
    shards = _read_manifest(spark, folder).withColumnRenamed("start", "origin")
    valid_ranges = (
        ranges.select(start.cast("long"), end.cast("long"))
        .filter(start < end)
        .distinct()
    )
    low = greatest(start, shard_start)
    high = least(end, shard_end)
    parts = (
        valid_ranges.select("*", explode_bins(start, end))
        .join(shards.select("*", explode_bins(shard_start, shard_end)), "stretch")
        .filter((low < high) & (integer_divide(low, lit(MAX_TOKENS)) == col("stretch")))
        .hint("rebalance", "part", "number")
        .sortWithinPartitions("part", "number")
        .mapInArrow(partial(_read_parts, folder=folder), _PART_SCHEMA)
    )
    sorted_parts = sort_array(collect_list(F.struct("origin", "ids")))["ids"]
    ids = array_join(sorted_parts.cast("array<string>"), "").cast("binary")
    return parts.groupBy("start", "end").agg(ids.alias("ids"))


@dataclass(frozen=True)
class Shard:
    """A shard file's compressed token ids and the documents that start in it.

    The last entry of ``bounds`` exceeds the grammar's length if the last document continues in the
    next shard.
    """

    grammar: Grammar
    doc_ids: pa.Array
    bounds: np.ndarray

    @staticmethod
    def path(folder: str, part: int, number: int) -> str:
        """Return the shard file path for a manifest entry."""
        return f"{folder}/tokens-{part:07d}-{number:06d}.bin"

    @classmethod
    def read(cls, path: str) -> Shard:
        """Load a shard without decoding it. Use ``grammar.decode`` to read any range of its ids."""
        with open_file(path) as file:
            if file.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{path} is no token file")
            arrays = []
            while header := file.read(_ARRAY_HEADER.size):
                type_code, size = _ARRAY_HEADER.unpack(header)
                dtype = np.dtype(type_code.decode())
                arrays.append(
                    np.frombuffer(file.read(size * dtype.itemsize), dtype, size)
                )
        *grammar, doc_ids, is_null, bounds = arrays
        return cls(
            Grammar(*grammar), pa.array(doc_ids, mask=is_null), bounds.astype(np.int64)
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard, downcasting each grammar array to the smallest dtype that fits."""
        arrays = [
            _downcast(getattr(self.grammar, field.name)) for field in fields(Grammar)
        ]
        arrays.append(self.doc_ids.fill_null(0).to_numpy())
        arrays += [
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            _downcast(self.bounds),
        ]
        return MAGIC + b"".join(
            _ARRAY_HEADER.pack(array.dtype.str.encode(), len(array)) + array.tobytes()
            for array in arrays
        )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.schema(f"{_SHARD_SCHEMA}, start BIGINT")
    return prepare_python_tasks(reader.parquet(f"{folder}/manifest"))


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _fill_shards(
    batches: Batches, vocabulary: Vocabulary, shard_tokens: int
) -> Iterator[Shard]:
    ids, starts, doc_ids = (
        np.zeros(0, np.uint32),
        np.zeros(0, np.int64),
        pa.array([], pa.int64()),
    )

    def take_shard() -> Shard:
        nonlocal ids, starts, doc_ids
        n_docs = np.searchsorted(starts, shard_tokens)
        bounds = np.append(starts, len(ids))[: n_docs + 1]
        shard = Shard(Grammar.of(ids[:shard_tokens]), doc_ids[:n_docs], bounds)
        ids, starts, doc_ids = (
            ids[shard_tokens:],
            starts[n_docs:] - shard_tokens,
            doc_ids[n_docs:],
        )
        return shard

    for batch in batches:
        new_ids, bounds = vocabulary.encode(batch["text"])
        ids, starts = np.append(ids, new_ids), np.append(starts, len(ids) + bounds[:-1])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        while len(ids) >= shard_tokens:
            yield take_shard()
    if len(ids):
        yield take_shard()


def _write_shards(
    batches: Batches, folder: str, vocabulary: Vocabulary, shard_tokens: int
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    for shard_index, shard in enumerate(
        _fill_shards(batches, vocabulary, shard_tokens)
    ):
        with create_file(Shard.path(folder, partition_id, shard_index)) as file:
            bytes_written = file.write(shard.to_bytes())
        yield pa.record_batch(
            {
                "part": np.int32([partition_id]),
                "number": np.int32([shard_index]),
                "n_tokens": [len(shard.grammar)],
                "n_documents": [len(shard.doc_ids)],
                "n_bytes": [bytes_written],
            }
        )


def _read_shards(batches: Batches, folder: str) -> Batches:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        shards = (
            Shard.read(Shard.path(folder, entry["part"], n))
            for n in count(entry["number"])
        )
        shard = next(shards)
        bounds = shard.bounds - shard.bounds[0]
        chunks = [shard.grammar.decode(shard.bounds[0])]
        while remaining := bounds[-1] - sum(map(len, chunks)):
            chunks.append(next(shards).grammar.decode(0, remaining))
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids,
                "start": entry["start"] + shard.bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(bounds, np.concatenate(chunks, dtype="<u4")),
            }
        )


def _read_parts(batches: Batches, folder: str) -> Batches:
    read_shard = lru_cache(maxsize=1)(Shard.read)
    for batch in batches:
        decoded, buffered_bytes = [], 0
        for n_read, part in enumerate(batch.to_pylist(), 1):
            grammar = read_shard(
                Shard.path(folder, part["part"], part["number"])
            ).grammar
            start, end = (
                max(part[column] - part["origin"], 0) for column in ("start", "end")
            )
            ids = grammar.decode(start, end)
            decoded.append(ids.astype("<u4").tobytes())
            buffered_bytes += ids.nbytes
            if buffered_bytes >= BATCH_BYTES or n_read == len(batch):
                rows = batch[n_read - len(decoded) : n_read].select(
                    ["start", "end", "origin"]
                )
                yield rows.append_column("ids", decoded)
                decoded, buffered_bytes = [], 0
