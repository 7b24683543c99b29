"""Per-document sets of word n-grams (shingles), in a global order from rare to common."""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from layerflow.llm.arrays import (
    sizes_to_offsets,
    changes,
    hash_windows,
    hash_words,
    lists,
    concat_ranges,
)
from layerflow.llm.count_min import DocumentBlocks, estimate_counts, read_responses
from layerflow.llm.documents import KEY_TYPE
from layerflow.llm.runtime import stored_result

_MAX_COUNT = np.iinfo(np.int16).max
_HASH_BITS = 56
_RANK_BITS = 32
_GRADE_BITS = 7
_GRADES_PER_DOUBLING = 8


@stored_result
def shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each distinct document's ``key`` and shingle set ``size``, ``digest`` and ``tokens``.

    A token packs a shingle's estimated document frequency bucket into the high bits and its hash
    into the low 56, so tokens sort from rare to common. Shingles unique to a document count towards
    ``size`` but are omitted from ``tokens``. If too few remain to meet ``threshold`` against any
    set, ``digest`` is null.
    """
    blocks = DocumentBlocks(docs, block_bytes)
    counts = estimate_counts(
        blocks, lambda block: _Shingles(block, width).counted(), _MAX_COUNT
    )
    schema = f"key {KEY_TYPE}, size BIGINT, digest BINARY, tokens ARRAY<BIGINT>"
    return blocks.rescan(
        partial(_build_ordered_sets, width=width, threshold=threshold), counts, schema
    )


class _Shingles:
    """A block's distinct shingles and its distinct (row, shingle rank) pairs."""

    def __init__(self, block: pa.Table, width: int) -> None:
        (word_hashes,), offsets = hash_words(pc.ascii_lower(block["text"]), lanes=1)
        lengths = np.diff(offsets)
        hashes = [np.zeros(0, np.uint64)]
        rows = [np.zeros(0, np.int64)]
        # A text with fewer than ``width`` words produces a single, shorter shingle.
        widths = np.minimum(lengths, width)
        for size in np.unique(widths[widths > 0]).tolist():
            row_ids = np.flatnonzero(widths == size)
            row_words = word_hashes[concat_ranges(offsets[row_ids], lengths[row_ids])]
            counts = lengths[row_ids] - size + 1
            hashes.append(
                hash_windows(row_words, size)[
                    concat_ranges(sizes_to_offsets(lengths[row_ids])[:-1], counts)
                ]
            )
            rows.append(np.repeat(row_ids, counts))
        unused_bits = np.uint64(64 - _HASH_BITS)
        hashes = np.concatenate(hashes) >> unused_bits << unused_bits
        order = np.argsort(hashes)
        hashes = hashes[order]
        is_new = changes(hashes)
        pairs = np.sort(
            np.concatenate(rows)[order] << _RANK_BITS | np.cumsum(is_new) - 1
        )
        pairs = pairs[changes(pairs)]
        self.distinct = hashes[is_new]
        self.rows = pairs >> _RANK_BITS
        self.ranks = pairs & (1 << _RANK_BITS) - 1

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingles and their document frequencies within the block."""
        return self.distinct, np.bincount(self.ranks, minlength=len(self.distinct))


def _build_ordered_sets(
    block: pa.Table, told: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    shingles = _Shingles(block, width)
    estimates = read_responses(told, len(shingles.distinct), _MAX_COUNT)
    # Approximate log2 using exact arithmetic, because every machine must produce the same order.
    mantissas, exponents = np.frexp(estimates.astype(float))
    freq_buckets = ((exponents + 2 * mantissas - 2) * _GRADES_PER_DOUBLING).astype(
        np.int64
    )
    hashes = (shingles.distinct >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    rows = shingles.rows
    sorted_keys = np.sort(
        (rows << _GRADE_BITS | freq_buckets[shingles.ranks]) << _RANK_BITS
        | shingles.ranks
    )
    tokens = (freq_buckets << _HASH_BITS | hashes)[sorted_keys & (1 << _RANK_BITS) - 1]

    is_shared = tokens >> _HASH_BITS > 0
    sizes = np.bincount(rows, minlength=len(block))
    n_shared = np.bincount(rows[is_shared], minlength=len(block))
    can_match = (n_shared > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    offsets = sizes_to_offsets(sizes)
    digests = [None] * len(block)
    for row in np.flatnonzero(can_match):
        digests[row] = blake2b(
            tokens[offsets[row] : offsets[row + 1]], digest_size=16
        ).digest()
    return pa.table(
        {
            "key": block["key"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": lists(
                sizes_to_offsets(n_shared * can_match),
                tokens[is_shared & can_match[rows]],
            ),
        }
    )
