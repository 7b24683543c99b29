"""A distributed count-min sketch that scales with the corpus.

Documents are partitioned into *blocks* and the sketch's counters into *shards*, each small enough
for one task. Each block builds a sparse local sketch of its keys and their counts. Each shard
merges its key range from all local sketches and returns to each block the estimates for that
block's keys. Nothing is broadcast, and the overestimation rate is independent of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from layerflow.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    sizes_to_offsets,
    changes,
    lists,
    concat_ranges,
)
from layerflow.llm.documents import document_key, text_or_empty
from layerflow.llm.runtime import Batches, prepare_python_tasks, store
from layerflow.operators.skew import HotKeys, get_shuffle_partitions

BLOCK_BYTES = 4 * 1024**2

# One row per (block, shard). ``first`` is the offset of the row's first entry within the block.
ADDRESS_SCHEMA = "block BIGINT, shard BIGINT, first BIGINT, entries BIGINT"

_RESPONSE_SCHEMA = "block BIGINT, first BIGINT, answers ARRAY<SMALLINT>"
_SKETCH_BYTES_PER_ROW = 32
_BLOCKS_PER_SHARD = 2
# A shard's input batch size, as a multiple of the block size.
_STEP_BLOCKS = 8
_ROW_MULTIPLIERS = (GOLDEN_GAMMA, *MIX_MULTIPLIERS)


class DocumentBlocks:
    """Documents hash-partitioned into blocks that are stable across passes and retries."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        texts = prepare_python_tasks(docs).select(
            "doc_id", text_or_empty().alias("text")
        )
        # Duplicate rows hash to the same block, so deduplicate hot keys first to avoid skew.
        if hot_keys := HotKeys(texts, ["doc_id"]):
            texts = texts.filter(~hot_keys.is_hot).union(
                texts.filter(hot_keys.is_hot).distinct()
            )
        total_bytes = (
            texts.agg(F.sum(octet_length("text") + _SKETCH_BYTES_PER_ROW)).first()[0]
            or 1
        )
        num_blocks = ceil(total_bytes / block_bytes)
        self.block_bytes = block_bytes
        self.shards = ceil(num_blocks / _BLOCKS_PER_SHARD)
        keyed = texts.select(document_key().alias("key"), "text")
        self._tasks = min(num_blocks, get_shuffle_partitions(docs.sparkSession))
        with_block_id = keyed.withColumn("block", pmod(xxhash64("key"), num_blocks))
        self._groups = self.deal(with_block_id, "block")

    def deal(self, rows: DataFrame, id_col: str) -> GroupedData:
        """Group by block or shard id, partitioning round-robin for better balance than hashing."""
        with_int_id = rows.withColumn(id_col, col(id_col).cast("int"))
        return with_int_id.repartitionById(self._tasks, id_col).groupBy(id_col)

    def scan(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block's deduplicated rows of ``block``, ``key`` and ``text``."""
        return self._groups.applyInArrow(
            lambda block: func(_deduplicate_block(block)), schema
        )

    def rescan(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        responses_df: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with its shard responses."""
        cogrouped = self._groups.cogroup(self.deal(responses_df, "block"))
        return cogrouped.applyInArrow(
            lambda block, responses: func(_deduplicate_block(block), responses), schema
        )


def _deduplicate_block(block: pa.Table) -> pa.Table:
    keys = pa.Table.from_struct_array(block["key"]).append_column(
        "row", [np.arange(len(block))]
    )
    first_rows = keys.group_by(["doc_id", "text_hash"], use_threads=False).aggregate(
        [("row", "min")]
    )
    sort_keys = [("doc_id", "ascending"), ("text_hash", "ascending")]
    return block.take(first_rows.sort_by(sort_keys)["row_min"])


class ShardAggregator(Protocol):
    """Per-shard aggregation state, built from the rows sent by the blocks.

    ``settled`` is the terminal response value, which later input cannot change. Rows whose entries
    all have this value get no response.
    """

    settled: int

    def add(self, rows: pa.RecordBatch) -> None:
        """Add a batch of rows to the aggregate."""

    def answer(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return one small integer per entry for previously added rows."""


def address(
    block: pa.Table, keys: np.ndarray, shards: int, **entries: np.ndarray
) -> pa.Table:
    """Split a block's entries into one row per shard. The 64-bit ``keys`` must be ascending."""
    shard_ids = ((keys >> np.uint64(40)).view(np.int64) * shards) >> 24
    starts = np.flatnonzero(changes(shard_ids))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "block": np.full(len(starts), block["block"][0].as_py()),
            "shard": shard_ids[starts],
            "first": starts,
            "entries": np.diff(offsets),
            **{name: lists(offsets, values) for name, values in entries.items()},
        }
    )


def query_shards(
    blocks: DocumentBlocks,
    rows: DataFrame,
    aggregator_factory: Callable[[], ShardAggregator],
) -> DataFrame:
    """Shuffle rows built by ``address`` to their shards and materialize the responses.

    A shard buffers a row only if one of its entries has not reached the terminal value, so a hot
    key present in every block does not exhaust the shard's memory.
    """
    target_bytes = _STEP_BLOCKS * blocks.block_bytes

    def compute_responses(
        aggregator: ShardAggregator, batch: pa.RecordBatch
    ) -> tuple[pa.ListArray, np.ndarray]:
        offsets = sizes_to_offsets(batch["entries"].to_numpy())
        responses = aggregator.answer(batch).astype(np.int16)
        return lists(offsets, responses), np.logical_or.reduceat(
            responses != aggregator.settled, offsets[:-1]
        )

    def process_shard(batches: Batches) -> Batches:
        aggregator, pending = aggregator_factory(), []
        for batch in _coalesce_batches(batches, target_bytes):
            if pending:
                pending[-1] = pending[-1].filter(
                    compute_responses(aggregator, pending[-1])[1]
                )
            aggregator.add(batch)
            pending.append(batch)
        for batch in filter(len, pending):
            responses, needs_response = compute_responses(aggregator, batch)
            yield batch.select(["block", "first"]).append_column(
                "answers", responses
            ).filter(needs_response)

    return store(
        blocks.deal(rows, "shard").applyInArrow(process_shard, _RESPONSE_SCHEMA)
    )


def _coalesce_batches(batches: Batches, target_bytes: int) -> Batches:
    """Coalesce batches to ``target_bytes``, as rows and batches shrink when block count grows."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= target_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def read_responses(
    responses: pa.Table, num_entries: int, terminal_value: int
) -> np.ndarray:
    """Return a block's responses in request order, filling omitted ones with ``terminal_value``."""
    values = np.full(num_entries, terminal_value, np.int16)
    if len(responses):
        sizes = pc.list_value_length(responses["answers"]).to_numpy()
        values[concat_ranges(responses["first"].to_numpy(), sizes)] = pc.list_flatten(
            responses["answers"]
        )
    return values


class CountMinSketch:
    """One sketch shard. Counters saturate at ``ceiling`` and never underestimate below it."""

    def __init__(self, width: int, ceiling: int) -> None:
        self.settled = ceiling
        self._counters = np.zeros((len(_ROW_MULTIPLIERS), width), np.int32)

    def add(self, rows: pa.RecordBatch) -> None:
        """Merge the blocks' sparse sketches into this shard."""
        counts = rows["counts"].flatten().to_numpy().astype(np.int32)
        # Limit the capped counts added at once so that an int32 counter cannot overflow.
        chunk_size = np.iinfo(np.int32).max // self.settled - 1
        for counters, cells in zip(self._counters, self._cells(rows)):
            for start in range(0, len(cells), chunk_size):
                indices = cells[start : start + chunk_size]
                np.add.at(counters, indices, counts[start : start + chunk_size])
                counters[indices] = np.minimum(counters[indices], self.settled)

    def answer(self, rows: pa.RecordBatch) -> np.ndarray:
        """Estimate each entry's count as the minimum of its counters."""
        return np.minimum.reduce(
            [row[idx] for row, idx in zip(self._counters, self._cells(rows))]
        )

    def _cells(self, rows: pa.RecordBatch) -> list[np.ndarray]:
        tags = rows["tags"].flatten().to_numpy().view(np.uint32).astype(np.uint64)
        hashes = [
            (tags * factor >> np.uint64(32)).view(np.int64)
            for factor in _ROW_MULTIPLIERS
        ]
        return [(hashed * self._counters.shape[1]) >> 32 for hashed in hashes]


def estimate_counts(
    blocks: DocumentBlocks,
    count_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    ceiling: int,
) -> DataFrame:
    """Estimate upper bounds on the corpus-wide counts of each block's keys, capped at ``ceiling``.

    ``count_keys`` returns a block's 64-bit keys in ascending order and their local counts. Decode
    the responses with ``read_responses(responses, num_keys, ceiling)``.
    """
    shards = blocks.shards

    def build_sketch(block: pa.Table) -> pa.Table:
        keys, counts = count_keys(block)
        tags = (keys >> np.uint64(8)).astype(np.uint32).view(np.int32)
        capped = np.minimum(counts, ceiling).astype(np.int16)
        return address(block, keys, shards, tags=tags, counts=capped)

    sketches = blocks.scan(
        build_sketch, f"{ADDRESS_SCHEMA}, tags ARRAY<INT>, counts ARRAY<SMALLINT>"
    )
    return query_shards(
        blocks, sketches, partial(CountMinSketch, blocks.block_bytes, ceiling)
    )
