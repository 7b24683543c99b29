"""Exact deduplication of long byte strings using a bucketed suffix array.

Each suffix is bucketed by its *anchor* (minimizer): the short substring with the smallest hash in
its first ``length`` bytes. Suffixes that share those bytes therefore share a bucket. So do most
consecutive suffixes, and each such run is shuffled as one *piece* of text. Tasks sort the suffixes
in their buckets with ``SuffixSorter``; adjacent sorted suffixes that share ``length`` bytes are
duplicates. Hashes only partition the suffixes; matching compares the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from hashlib import blake2b
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from layerflow.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    changes,
    flatten_bytes,
    hash_multiplier,
    concat_ranges,
    reduce_windows,
)
from layerflow.llm.documents import (
    KEY_TYPE,
    PassthroughFrame,
    document_key,
    let,
    text_or_empty,
)
from layerflow.llm.runtime import Batches, store, stored_result
from layerflow.llm.spans import between, total_span_length, merged, span, with_spans
from layerflow.llm.suffix_sort import SuffixSorter
from layerflow.operators.skew import LookupTable

REPEAT_BYTES = 200
SORT_BYTES = 1024**2

_PIECE_SCHEMA = "piece BINARY, copies BIGINT, shift INT, bucket BIGINT, data BINARY"
_REPEAT_SCHEMA = "piece BINARY, start INT, end INT"
_SUFFIXES_PER_STEP = 2**15
_PIECES_PER_BATCH = 2**14


def remove_repeated_bytes(
    docs: DataFrame, length: int = REPEAT_BYTES, sort_bytes: int = SORT_BYTES
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, even within one document, and matches never cross documents.
    Returns every row with ``spans`` (the maximal removed ranges), ``n_bytes`` (the input size),
    ``n_removed``, ``kept`` (the remaining bytes) and ``text`` (the remaining complete characters).
    Null text is treated as empty, ids are ignored, and duplicate rows match each other. Each task
    sorts about ``sort_bytes`` of text at a time, regardless of document length.
    """
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    data = text_or_empty().cast("binary")
    spans = col("spans")
    texts = passthrough.rows.select(document_key().alias("key"), data.alias("data"))
    return passthrough.restore(
        with_spans(passthrough.rows, _find_repeated_spans(texts, length, sort_bytes)),
        text=let(
            data,
            lambda utf8: _remove_spans(utf8, _align_to_char_boundaries(utf8, spans)),
        ),
        kept=let(data, lambda utf8: _remove_spans(utf8, spans)).cast("binary"),
        n_bytes=octet_length(data).cast("long"),
        n_removed=total_span_length(spans),
        spans=spans,
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    slices = between(
        spans, F.length(data), lambda pos, size: data.substr(pos, size).cast("string")
    )
    return array_join(slices, "")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    def find_boundary(offset: Column, step: int) -> Column:
        positions = [offset + step * distance for distance in range(4)]
        is_continuation = [
            data.substr(p + 1, lit(1)).between(b"\x80", b"\xbf") for p in positions
        ]
        return coalesce(
            *[when(~flag, p) for p, flag in zip(positions, is_continuation)], offset
        )

    return transform(
        spans, lambda s: span(find_boundary(s["start"], -1), find_boundary(s["end"], 1))
    )


@stored_result
def _find_repeated_spans(texts: DataFrame, length: int, sort_bytes: int) -> DataFrame:
    candidates = LookupTable(_find_shared_runs(texts, length), ["key"]).join(
        texts, "inner"
    )
    schema = f"key {KEY_TYPE}, origin INT, piece BINARY, bucket BIGINT, data BINARY"
    occurrences = store(
        candidates.mapInArrow(partial(_split_pieces, length=length), schema)
    )
    # Identical pieces are combined before the shuffle, so each is sorted only once.
    pieces = occurrences.groupBy("piece", "bucket", "data").agg(
        F.count("*").alias("copies")
    )
    repeats = _find_piece_repeats(
        store(pieces.withColumn("shift", lit(0))), length, sort_bytes
    )
    spans_by_piece = LookupTable(store(_merge_spans(repeats, "piece")), ["piece"])
    origin = col("origin")
    matches = spans_by_piece.join(occurrences.select("key", origin, "piece"), "inner")
    matches = matches.select("key", origin, inline("spans"))
    return _merge_spans(
        matches.withColumns({c: origin + col(c) for c in ("start", "end")}), "key"
    )


def _merge_spans(repeats: DataFrame, group_key: str) -> DataFrame:
    spans = sort_array(collect_set(struct("start", "end")))
    return repeats.groupBy(group_key).agg(let(spans, merged).alias("spans"))


@stored_result
def _find_shared_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's runs, excluding those whose anchor is unique and so cannot match."""
    schema = f"key {KEY_TYPE}, start INT, size INT, bucket BIGINT, anchors INT"
    runs = store(texts.mapInArrow(partial(_list_runs, length=length), schema))
    shared_buckets = (
        runs.groupBy("bucket")
        .agg(F.sum("anchors").alias("anchors"))
        .filter("anchors > 1")
    )
    shared_runs = LookupTable(store(shared_buckets.select("bucket")), ["bucket"]).join(
        runs, "semi"
    )
    return shared_runs.groupBy("key").agg(
        sort_array(collect_set(struct("start", "size", "bucket"))).alias("runs")
    )


def _find_piece_repeats(pieces: DataFrame, length: int, sort_bytes: int) -> DataFrame:
    """Return the ``start`` and ``end`` of the repeated spans in each ``piece``.

    Oversized buckets are first repartitioned using progressively longer anchors. Once the anchor
    reaches the full length, each bucket holds a single distinct suffix.
    """
    ready_dfs, repeats = [], []
    for anchor in (length - length // 4, length - length // 32, length):
        bucket_sizes = pieces.groupBy("bucket").agg(
            F.sum(F.length("data")).alias("size")
        )
        oversized = store(
            bucket_sizes.filter(col("size") > sort_bytes).select("bucket")
        )
        if oversized.isEmpty():
            break
        oversized = LookupTable(oversized, ["bucket"])
        ready_dfs.append(oversized.join(pieces, "anti"))
        resplit = partial(_resplit_pieces, length=length, anchor=anchor)
        parts = store(oversized.join(pieces, "semi").mapInArrow(resplit, _PIECE_SCHEMA))
        pieces, duplicate_spans = _deduplicate_parts(parts)
        repeats.append(duplicate_spans)

    pieces = reduce(DataFrame.unionByName, ready_dfs, pieces)
    n_batches = ceil((pieces.agg(F.sum(F.length("data"))).first()[0] or 1) / sort_bytes)
    grouped = pieces.withColumn("batch", pmod(xxhash64("bucket"), n_batches)).groupBy(
        "batch"
    )
    matches = grouped.applyInArrow(
        lambda batch: _find_repeats(batch, length), _REPEAT_SCHEMA
    )
    return reduce(DataFrame.union, repeats, matches)


def _deduplicate_parts(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct parts of resplit pieces, and the spans of those that are duplicated."""
    shift = col("shift")
    canonical = F.min(struct("piece", "shift")).alias("one")
    distinct = parts.groupBy("bucket", "data").agg(
        F.sum("copies").alias("copies"), canonical
    )
    distinct = store(distinct.select("one.*", "copies", "bucket", "data"))
    duplicates = LookupTable(
        distinct.filter("copies > 1").select("data"), ["data"]
    ).join(parts, "semi")
    return distinct, duplicates.select("piece", shift, shift + F.length("data"))


class _Runs(NamedTuple):
    """Runs of consecutive suffixes that share a bucket, with each run's anchor occurrence count."""

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    bucket: np.ndarray
    anchors: np.ndarray


def _find_runs(
    data: np.ndarray, bounds: np.ndarray, length: int, anchor: int
) -> Iterator[_Runs]:
    """Yield batches of runs covering every suffix with at least ``length`` bytes in its text."""
    pending_runs, count = [], 0
    for offset in range(0, len(data) - length + 1, _SUFFIXES_PER_STEP):
        step_data = data[offset : offset + _SUFFIXES_PER_STEP + length - 1]
        pending_runs.append(_find_step_runs(step_data, offset, bounds, length, anchor))
        count += len(pending_runs[-1].row)
        if count >= _PIECES_PER_BATCH:
            yield _Runs(*map(np.concatenate, zip(*pending_runs)))
            pending_runs, count = [], 0
    if count:
        yield _Runs(*map(np.concatenate, zip(*pending_runs)))


def _find_step_runs(
    data: np.ndarray, offset: int, bounds: np.ndarray, length: int, anchor: int
) -> _Runs:
    n_candidates = length - anchor + 1
    hashes = reduce_windows(
        data.astype(np.uint64),
        anchor,
        lambda a, b, width: a * hash_multiplier(width) + b,
    )
    # Pack the position into the low bits so the minimum also gives the argmin.
    position_mask = np.uint64((1 << (_SUFFIXES_PER_STEP + length).bit_length()) - 1)
    packed = (hashes + GOLDEN_GAMMA) * MIX_MULTIPLIERS[0] & ~position_mask | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = reduce_windows(packed, n_candidates, lambda a, b, _: np.minimum(a, b))

    local_bounds = (
        bounds[slice(*np.searchsorted(bounds, [offset, offset + len(data) + 1]))]
        - offset
    )
    split_points = np.concatenate([local_bounds, local_bounds - length + 1])
    is_run_start = changes(minimizers)
    is_run_start[
        split_points[(split_points >= 0) & (split_points < len(minimizers))]
    ] = True
    starts = np.flatnonzero(is_run_start)
    sizes = np.diff(starts, append=len(minimizers))
    rows = np.searchsorted(bounds, starts + offset, "right") - 1
    in_bounds = starts + offset + length <= bounds[rows + 1]
    starts = starts[in_bounds]
    sizes = sizes[in_bounds]
    rows = rows[in_bounds]
    buckets = hashes[minimizers[starts] & position_mask].view(np.int64)
    starts += offset - bounds[rows]

    # Periodic text yields consecutive runs with the same anchor. Merge them up to a normal size.
    group_starts = np.maximum.accumulate(
        np.where(changes(rows, buckets), np.arange(len(rows)), 0)
    )
    merge_indices = np.flatnonzero(
        changes(group_starts, (starts - starts[group_starts]) // n_candidates)
    )
    return _Runs(
        row=rows[merge_indices],
        start=starts[merge_indices].astype(np.int32),
        size=np.add.reduceat(sizes, merge_indices).astype(np.int32),
        bucket=buckets[merge_indices],
        anchors=np.diff(merge_indices, append=len(rows)).astype(np.int32),
    )


def _list_runs(batches: Batches, length: int) -> Batches:
    for batch in batches:
        for runs in _find_runs(*flatten_bytes(batch["data"]), length, ceil(length / 6)):
            keys = batch["key"].take(runs.row)
            yield pa.record_batch([keys, *runs[1:]], ["key", *runs._fields[1:]])


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> list[bytes]:
    view = memoryview(data)
    return [
        bytes(view[pos : pos + size])
        for pos, size in zip(starts.tolist(), sizes.tolist())
    ]


def _split_pieces(batches: Batches, length: int) -> Batches:
    for batch in batches:
        data, bounds = flatten_bytes(batch["data"])
        rows = batch["runs"].value_parent_indices()
        run_table = pa.Table.from_struct_array(batch["runs"].flatten()).append_column(
            "row", rows
        )
        for runs in run_table.to_batches(_PIECES_PER_BATCH):
            row, start, size = (
                runs[name].to_numpy() for name in ("row", "start", "size")
            )
            pieces = _slice_bytes(data, bounds[row] + start, size + length - 1)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row),
                    "origin": start,
                    "piece": [
                        blake2b(piece, digest_size=16).digest() for piece in pieces
                    ],
                    "bucket": runs["bucket"],
                    "data": pieces,
                }
            )


def _resplit_pieces(batches: Batches, length: int, anchor: int) -> Batches:
    for batch in batches:
        data, bounds = flatten_bytes(batch["data"])
        for runs in _find_runs(data, bounds, length, anchor):
            yield pa.record_batch(
                {
                    "piece": batch["piece"].take(runs.row),
                    "copies": batch["copies"].take(runs.row),
                    "shift": batch["shift"].to_numpy()[runs.row] + runs.start,
                    "bucket": runs.bucket,
                    "data": _slice_bytes(
                        data, bounds[runs.row] + runs.start, runs.size + length - 1
                    ),
                }
            )


def _find_repeats(pieces: pa.Table, length: int) -> pa.Table:
    """Sort the suffixes in a batch of buckets and return the byte spans covered by repeats."""
    data, bounds = flatten_bytes(pieces["data"])
    sorter = SuffixSorter(data)
    order = sorter.sort(concat_ranges(bounds[:-1], np.diff(bounds) - length + 1))
    # Equal strings are now adjacent. Weight each by its piece's copy count.
    is_group_start = np.ones(len(order), bool)
    is_group_start[sorter.agree(order[:-1], order[1:], length) + 1] = False
    copies = np.repeat(np.minimum(pieces["copies"].to_numpy(), 2), np.diff(bounds))[
        order
    ]
    occurrences = np.add.reduceat(copies, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]

    repeats = np.sort(order[occurrences > 1])
    rows = np.searchsorted(bounds, repeats, "right") - 1
    is_span_start = changes(rows, repeats - np.arange(len(repeats)))
    positions = (repeats - bounds[rows] + pieces["shift"].to_numpy()[rows]).astype(
        np.int32
    )
    piece = pieces["piece"].take(rows[is_span_start])
    ends = positions[np.roll(is_span_start, -1)] + np.int32(length)
    return pa.table({"piece": piece, "start": positions[is_span_start], "end": ends})
