"""Pack documents into fixed-length training sequences using minimum bin slack.

Uses the heuristic of Gupta and Ho (1999), seeding each bin with the longest remaining chunk as in
Fleszar and Hindi (2002). A bitset subset-sum solver finds the best fit for the remaining capacity.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from layerflow.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges
from layerflow.llm.documents import PassthroughFrame, text_or_empty
from layerflow.llm.runtime import Batches, prepare_python_tasks, store
from layerflow.llm.tokenizing import Vocabulary

SEQUENCE_TOKENS = 4096
CHUNKS_PER_POOL = 50_000

_CHUNK_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append the end token, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (offset in the document),
    ``length``, and ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields
    one chunk containing only the end token. Null document IDs are preserved, and duplicate rows
    each produce their own chunks.
    """
    texts = prepare_python_tasks(docs).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        partial(_chunk_batches, vocabulary=vocabulary, capacity=capacity), _CHUNK_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    chunks_per_pool: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Bin-pack chunks by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Chunks are hash-partitioned into pools of about ``chunks_per_pool``, which are packed in
    parallel; the packing tasks receive only lengths, not token data. Duplicate rows are placed
    separately. Rows whose length is null or not between 1 and ``capacity`` get null in both columns.
    """
    passthrough = PassthroughFrame(chunks, "length")
    rows = store(
        prepare_python_tasks(passthrough.rows).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    valid_chunks = rows.filter(col("length").between(1, capacity)).select(
        "row", "length"
    )
    num_pools = max(1, ceil(valid_chunks.count() / chunks_per_pool))
    assignments = (
        valid_chunks.withColumn("pool", pmod(xxhash64("row"), num_pools))
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, num_pools, capacity),
            "row BIGINT, sequence_id BIGINT, offset BIGINT",
        )
    )
    packed = rows.join(assignments, "row", "left")
    return passthrough.restore(packed, sequence_id="sequence_id", offset="offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    chunk = struct("offset", "doc_id", col("ids").cast("string").alias("ids"))
    assigned = packed.filter(col("sequence_id").isNotNull())
    sequences = assigned.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("all")
    )
    return sequences.select(
        "sequence_id",
        array_join("all.ids", "").cast("binary").alias("ids"),
        col("all.doc_id").alias("doc_ids"),
        col("all.offset").alias("offsets"),
    )


def minimum_slack_bins(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins of lengths, each seeded with the longest remaining and filled to minimize slack."""
    length_counts = Counter(lengths)
    available = sorted(length_counts)
    while available:
        seed = available[-1]
        length_counts[seed] -= 1
        selected = [seed, *_solve_subset_sum(available, length_counts, capacity - seed)]
        length_counts[seed] += 1
        required_counts = Counter(selected)
        # The combination stays optimal while enough chunks of each length remain, so reuse it.
        repeats = min(
            length_counts[length] // count for length, count in required_counts.items()
        )
        for length, count in required_counts.items():
            length_counts[length] -= repeats * count
            if not length_counts[length]:
                del available[bisect_right(available, length) - 1]
        yield from [selected] * repeats


def _solve_subset_sum(
    available: list[int], length_counts: Counter, max_sum: int
) -> list[int]:
    """Return the lengths with the largest total up to ``max_sum``, trying longer ones first.

    Bit ``n`` of ``sums`` is set if some subset of the lengths adds up to ``n``.
    """
    sums, mask, steps = 1, (2 << max_sum) - 1, []
    for i in reversed(range(bisect_right(available, max_sum))):
        length = available[i]
        for _ in range(min(length_counts[length], max_sum // length)):
            steps.append((length, sums))
            sums |= (sums << length) & mask
        if sums >> max_sum:
            break
    selected, total = [], sums.bit_length() - 1
    for length, prev_sums in reversed(steps):
        if not prev_sums >> total & 1:
            selected.append(length)
            total -= length
    return selected


def _chunk_batches(batches: Batches, vocabulary: Vocabulary, capacity: int) -> Batches:
    for batch in batches:
        ids, doc_offsets = vocabulary.encode(batch["text"])
        chunk_counts = -(np.diff(doc_offsets) // -capacity)
        row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = concat_ranges(np.zeros(len(batch), np.int64), chunk_counts)
        chunk_offsets = np.append(
            doc_offsets[row_indices] + chunk_indices * capacity, len(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "ids": to_binary_array(chunk_offsets, ids.astype("<u4", copy=False)),
            }
        )


def _pack_pool(pool: pa.Table, num_pools: int, capacity: int) -> pa.Table:
    pool = pool.sort_by([("length", "ascending"), ("row", "ascending")])
    bins = list(minimum_slack_bins(pool["length"].to_pylist(), capacity))
    slots_per_bin = np.array([len(lengths) for lengths in bins])
    slot_lengths = np.array([length for lengths in bins for length in lengths])
    bin_indices = np.repeat(np.arange(len(bins)), slots_per_bin)
    prefix_sums = sizes_to_offsets(slot_lengths)
    offsets = (
        prefix_sums[:-1] - prefix_sums[sizes_to_offsets(slots_per_bin)[bin_indices]]
    )
    # Sort the slots by length to align them with the already sorted chunks.
    sort_order = np.argsort(slot_lengths, kind="stable")
    sequence_ids = bin_indices[sort_order] * num_pools + pool["pool"][0].as_py()
    return pa.table(
        {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets[sort_order]}
    )
