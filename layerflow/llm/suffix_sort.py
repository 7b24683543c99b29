"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only the sample
suffixes, whose positions fall in the cover, are ranked up front. Any bucket of suffixes can then be
sorted independently: first by prefix, then by comparing two sample ranks to break ties.
"""

from __future__ import annotations

import numpy as np

from layerflow.llm.arrays import changes, read_limbs

# Every residue modulo the period is the difference of two members of the cover.
PERIOD = 21
DIFFERENCE_COVER = (3, 6, 7, 12, 14)

_IS_SAMPLE = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_IS_SAMPLE_AT_SHIFT = _IS_SAMPLE[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
# For each pair of residues, the smallest shift that makes both positions samples.
_SHIFTS = (_IS_SAMPLE_AT_SHIFT[:, None] & _IS_SAMPLE_AT_SHIFT[None, :]).argmax(axis=2)

_KEY_BYTES = 5


class SuffixSorter:
    """Sorts buckets of suffixes from a single text of up to 32 MiB."""

    def __init__(self, text: np.ndarray) -> None:
        self._size = len(text)
        self._limbs = read_limbs(text, ">u8", padding=PERIOD)
        # Ranks past the end of the text are negative and decreasing, so shorter suffixes sort first.
        self._ranks = self._size - 1 - np.arange(self._size + PERIOD, dtype=np.int32)
        self._rank_samples()

    def sort(self, bucket: np.ndarray) -> np.ndarray:
        """Return the positions in ``bucket`` in lexicographic suffix order."""
        ties = self._sort_by_prefix(bucket)
        rng = np.random.default_rng(0)
        # The samples to compare depend on both suffixes, so break all ties with quicksort.
        while ties:
            suffixes = ties.suffixes()
            pivots = ties.pivots(rng)
            shifts = _SHIFTS[suffixes % PERIOD, pivots % PERIOD]
            ties.split(
                np.sign(self._ranks[suffixes + shifts] - self._ranks[pivots + shifts])
                + 1
            )
        return ties.order

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return the indices of the suffix pairs whose first ``length`` bytes match.

        Every suffix must be at least ``length`` bytes long.
        """
        pairs = np.arange(len(left))
        for offset in range(0, length, 8):
            excess_bits = np.uint64(8 * max(0, offset + 8 - length))
            diff_bits = (
                self._limbs[left[pairs] + offset] ^ self._limbs[right[pairs] + offset]
            )
            pairs = pairs[diff_bits >> excess_bits == 0]
        return pairs

    def _sort_by_prefix(self, positions: np.ndarray) -> _TiedGroups:
        ties = _TiedGroups(positions)
        for offset in range(0, PERIOD, _KEY_BYTES):
            ties.split(
                self._limbs[ties.suffixes() + offset] >> np.uint64(64 - 8 * _KEY_BYTES)
            )
        return ties

    def _rank_samples(self) -> None:
        """Rank samples by prefix doubling; a sample shifted by whole periods is also a sample."""
        ties = self._sort_by_prefix(np.flatnonzero(np.resize(_IS_SAMPLE, self._size)))
        prefix_len = PERIOD
        self._ranks[ties.order] = ties.ranks()
        while ties:
            shifted = ties.suffixes() + prefix_len
            ranks = self._ranks[np.minimum(shifted, self._size)]
            ties.split(
                np.where(shifted < self._size, ranks, self._size - 1 - shifted)
                + prefix_len
            )
            self._ranks[ties.order] = ties.ranks()
            prefix_len *= 2


class _TiedGroups:
    """Partially sorted suffixes, grouped by unresolved ties. Falsy once fully sorted."""

    def __init__(self, positions: np.ndarray) -> None:
        self.order = positions.copy()
        self._tied = np.arange(len(positions))
        self._opens = self._tied == 0

    def __bool__(self) -> bool:
        return bool(len(self._tied))

    def suffixes(self) -> np.ndarray:
        """Return the suffixes that are still tied."""
        return self.order[self._tied]

    def ranks(self) -> np.ndarray:
        """Return the dense rank of each suffix's group."""
        return np.cumsum(self._opens)

    def pivots(self, rng: np.random.Generator) -> np.ndarray:
        """Return one random pivot per group, repeated for each tied suffix in that group."""
        group_starts = np.flatnonzero(self._opens[self._tied])
        sizes = np.diff(group_starts, append=len(self._tied))
        return np.repeat(
            self.order[self._tied[group_starts + rng.integers(sizes)]], sizes
        )

    def split(self, keys: np.ndarray) -> None:
        """Sort each group of tied suffixes by ``keys`` and split it where the keys differ."""
        group_ids = np.cumsum(self._opens[self._tied], dtype=np.uint64)
        keys = group_ids << np.uint64(8 * _KEY_BYTES) | keys.astype(np.uint64)
        sort_order = np.argsort(keys)
        self.order[self._tied] = self.suffixes()[sort_order]
        is_group_start = changes(keys[sort_order])
        self._opens[self._tied] = is_group_start
        self._tied = self._tied[~(is_group_start & np.roll(is_group_start, -1))]
