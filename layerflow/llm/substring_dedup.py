"""Cross-document passage deduplication with a count-min sketch prefilter.

Three passes scan the same document blocks. The first sketches the frequency of each word window.
The second groups windows by their 128-bit digests, but only those that the merged sketch estimates
to be repeated; the sketch never underestimates, so no duplicate is missed. The third converts the
windows that also occur under a smaller document id into spans to remove.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, element_at, flatten, lit, transform

from layerflow.llm.arrays import changes, hash_windows, hash_words, lists, concat_ranges
from layerflow.llm.count_min import (
    ADDRESS_SCHEMA,
    BLOCK_BYTES,
    DocumentBlocks,
    address,
    query_shards,
    estimate_counts,
    read_responses,
)
from layerflow.llm.documents import KEY_TYPE, PassthroughFrame, index_range, words
from layerflow.llm.runtime import stored_result
from layerflow.llm.spans import SPANS_TYPE, between, total_span_length, with_spans
from layerflow.operators.columns import with_column_once

WINDOW_WORDS = 50

_MIN_REPEAT_COUNT = 2
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Returns every row with ``text`` (the remaining words joined by single spaces), ``n_words`` (the
    input word count), ``n_removed`` and ``spans`` (the removed word positions). Windows are matched
    against the original input. Null text has no words, and nothing is removed from text shorter
    than a window. Rows with the same id are not deduplicated against each other, so duplicate rows
    get identical results. Null ids have the lowest priority.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    rows = with_spans(
        passthrough.rows, _find_repeated_spans(passthrough.rows, window, block_bytes)
    )
    rows = with_column_once(rows, "words", words())

    def slice_words(start: Column, size: Column) -> Column:
        # Avoid slice(): inside a lambda, it copies the whole array on every call.
        return transform(
            index_range(size), lambda offset: element_at("words", start + offset)
        )

    retained_slices = between(col("spans"), F.size("words"), slice_words)
    return passthrough.restore(
        rows,
        text=array_join(flatten(retained_slices), " "),
        n_words=F.size("words").cast("long"),
        n_removed=total_span_length(col("spans")),
        spans="spans",
    )


@stored_result
def _find_repeated_spans(docs: DataFrame, window: int, block_bytes: int) -> DataFrame:
    blocks = DocumentBlocks(docs, block_bytes)
    estimates = estimate_counts(
        blocks, lambda block: _Windows(block, window).counted(), _MIN_REPEAT_COUNT
    )
    candidates = blocks.rescan(
        partial(_route_candidate_windows, window=window, shards=blocks.shards),
        estimates,
        f"{ADDRESS_SCHEMA}, high ARRAY<BIGINT>, low ARRAY<BIGINT>, owners ARRAY<BIGINT>",
    )
    min_id_flags = query_shards(blocks, candidates, _MinDocIdAggregator)
    responses = estimates.withColumn("is_verdict", lit(False)).union(
        min_id_flags.select("*", lit(True))
    )
    return blocks.rescan(
        partial(_find_spans_to_remove, window=window),
        responses,
        f"key {KEY_TYPE}, spans {SPANS_TYPE}",
    )


class _Windows:
    """The word windows of a block, with the distinct windows sorted by digest."""

    def __init__(self, block: pa.Table, width: int) -> None:
        lanes, self.word_bounds = hash_words(block["text"], lanes=2)
        windows_per_doc = np.maximum(np.diff(self.word_bounds) - width + 1, 0)
        self.starts = concat_ranges(self.word_bounds[:-1], windows_per_doc)
        high, low = (hash_windows(lane, width)[self.starts] for lane in lanes)
        self.order = np.argsort(high)
        high, low = high[self.order], low[self.order]
        self.firsts = np.flatnonzero(changes(high, low))
        self.high, self.low = high[self.firsts], low[self.firsts]
        self.counts = np.diff(self.firsts, append=len(high))
        doc_ids = (
            pc.struct_field(block["key"], "doc_id").fill_null(_MAX_DOC_ID).to_numpy()
        )
        self.ids = np.repeat(doc_ids, windows_per_doc)[self.order]

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash key and occurrence count of each distinct window."""
        return self.high, self.counts

    def owners(self) -> np.ndarray:
        """Return the minimum document id of each distinct window in this block."""
        return np.minimum.reduceat(self.ids, self.firsts)

    def suspects(self, estimates: pa.Table) -> np.ndarray:
        """Return the indices of distinct windows that the sketch flags as duplicate candidates."""
        return np.flatnonzero(
            read_responses(estimates, len(self.high), _MIN_REPEAT_COUNT)
            >= _MIN_REPEAT_COUNT
        )


def _route_candidate_windows(
    block: pa.Table, estimates: pa.Table, window: int, shards: int
) -> pa.Table:
    windows = _Windows(block, window)
    candidates = windows.suspects(estimates)
    high = windows.high[candidates]
    low = windows.low[candidates]
    min_ids = windows.owners()[candidates]
    return address(
        block,
        high,
        shards,
        high=high.view(np.int64),
        low=low.view(np.int64),
        owners=min_ids,
    )


class _MinDocIdAggregator:
    """Tracks each window's exact minimum document id and reports whether a candidate has it."""

    settled = 0

    def __init__(self) -> None:
        self._smallest = pa.schema(
            {"digest": pa.binary(16), "owner": pa.int64()}
        ).empty_table()

    def add(self, rows: pa.RecordBatch) -> None:
        combined = pa.concat_tables([self._smallest, self._claims(rows)])
        min_ids = combined.group_by("digest", use_threads=False).aggregate(
            [("owner", "min")]
        )
        self._smallest = pa.table(
            {"digest": min_ids["digest"], "owner": min_ids["owner_min"]}
        )

    def answer(self, rows: pa.RecordBatch) -> np.ndarray:
        candidates = self._claims(rows)
        indices = pc.index_in(candidates["digest"], self._smallest["digest"])
        return (
            candidates["owner"].to_numpy()
            == self._smallest["owner"].take(indices).to_numpy()
        )

    @staticmethod
    def _claims(rows: pa.RecordBatch) -> pa.Table:
        halves = np.column_stack([rows["high"].flatten(), rows["low"].flatten()])
        digest = pa.Array.from_buffers(
            pa.binary(16), len(halves), [None, pa.py_buffer(halves)]
        )
        return pa.table({"digest": digest, "owner": rows["owners"].flatten()})


def _find_spans_to_remove(block: pa.Table, told: pa.Table, window: int) -> pa.Table:
    windows = _Windows(block, window)
    candidates = windows.suspects(told.filter(pc.invert(told["is_verdict"])))
    min_id_flags = told.filter(told["is_verdict"])
    has_global_min = np.ones(len(windows.high), bool)
    has_global_min[candidates] = read_responses(
        min_id_flags, len(candidates), _MinDocIdAggregator.settled
    )
    is_block_min = windows.ids == np.repeat(windows.owners(), windows.counts)
    is_duplicate = ~(is_block_min & np.repeat(has_global_min, windows.counts))

    starts = np.sort(windows.starts[windows.order[is_duplicate]])
    rows = np.searchsorted(windows.word_bounds, starts, "right") - 1
    is_span_start = changes(rows)
    is_span_start[1:] |= np.diff(starts) > window
    positions = (starts - windows.word_bounds[rows]).astype(np.int32)
    ends = positions[np.roll(is_span_start, -1)] + np.int32(window)
    spans = pa.StructArray.from_arrays(
        [positions[is_span_start], ends], ["start", "end"]
    )
    doc_offsets = np.flatnonzero(changes(rows[is_span_start]))
    keys = block["key"].take(rows[is_span_start][doc_offsets])
    return pa.table(
        {"key": keys, "spans": lists(np.append(doc_offsets, len(spans)), spans)}
    )
