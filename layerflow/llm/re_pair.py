"""Re-Pair grammar compression of one shard of token ids, with random access.

Based on Larsson and Moffat, "Off-line dictionary-based compression" (2000). Each pass replaces all
frequent pairs at once, except where an overlapping pair is more frequent.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from layerflow.llm.arrays import sizes_to_offsets, changes

MAX_TOKENS = 2**20
# Storing a rule takes three integers, so it only saves space with four or more uses.
MIN_USES = 4
# Stop when a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.02

_POSITION_BITS = 21
_SYMBOL_BITS = 21


@dataclass(frozen=True)
class Grammar:
    """A compressed symbol sequence. The lowest symbol ids map to ``terminals``, the rest to rules.

    Rule ``n`` expands to the symbols ``left[n]`` and ``right[n]``, covering ``lengths[n]`` tokens.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Grammar:
        """Compress up to ``MAX_TOKENS`` ids."""
        if len(ids) > MAX_TOKENS:
            raise ValueError(f"a grammar holds at most {MAX_TOKENS} tokens")
        is_used = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_used)
        sequence = (np.cumsum(is_used, dtype=np.int32) - 1)[ids]
        left = right = np.zeros(0, np.int64)
        lengths = np.ones(len(terminals), np.int64)
        while len(sequence) >= 2 * MIN_USES:
            prev_length = len(sequence)
            sequence, new_left, new_right = _replace_pairs(sequence, len(lengths))
            left = np.append(left, new_left)
            right = np.append(right, new_right)
            lengths = np.append(lengths, lengths[new_left] + lengths[new_right])
            if prev_length - len(sequence) < MIN_GAIN * prev_length:
                break
        return cls(terminals, left, right, lengths[len(terminals) :], sequence)

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, end)``, expanding only the symbols that cover that range."""
        end = len(self) if end is None else min(end, len(self))
        if start >= end:
            return np.zeros(0, np.uint32)
        first = np.searchsorted(self._bounds, start, "right") - 1
        last = np.searchsorted(self._bounds, end)
        base_offset = self._bounds[first]
        decoded = np.empty(self._bounds[last] - base_offset, np.int32)
        symbols = self.sequence[first:last]
        positions = self._bounds[first:last] - base_offset
        while len(symbols):
            decoded[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= len(self.terminals))
            rules = symbols[nonterminals].astype(np.int64) - len(self.terminals)
            positions = positions[nonterminals]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths[left]]
            )
        return self.terminals.astype(np.uint32)[
            decoded[start - base_offset : end - base_offset]
        ]

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.append(np.ones(len(self.terminals), np.int64), self.lengths)

    @cached_property
    def _bounds(self) -> np.ndarray:
        return sizes_to_offsets(self._symbol_lengths[self.sequence])


def _replace_pairs(sequence: np.ndarray, first_rule: int) -> tuple[np.ndarray, ...]:
    """Run one pass and return the shortened sequence and each new rule's left and right symbols."""
    n_pairs = len(sequence) - 1
    symbols = sequence.astype(np.int64)
    packed_keys = (
        symbols[:-1] << _SYMBOL_BITS | symbols[1:]
    ) << _POSITION_BITS | np.arange(n_pairs)
    packed_keys.sort()
    group_starts = np.flatnonzero(changes(packed_keys >> _POSITION_BITS))
    counts = np.diff(group_starts, append=n_pairs)
    is_frequent = counts >= MIN_USES
    positions = packed_keys[np.repeat(is_frequent, counts)] & (1 << _POSITION_BITS) - 1
    counts = counts[is_frequent]

    # Rank frequent pairs by ascending count, starting at 1; all other pairs have rank 0.
    count_order = np.argsort(counts, kind="stable")
    pair_ranks = np.empty(len(counts), np.int32)
    pair_ranks[count_order] = np.arange(1, len(counts) + 1)
    ranks = np.zeros(n_pairs + 2, np.int32)
    ranks[1:][positions] = np.repeat(pair_ranks, counts)
    rank = ranks[1:-1]
    prev_rank = ranks[:-2]
    next_rank = ranks[2:]
    is_selected = (rank > prev_rank) & (rank > next_rank)
    # In a run of one symbol the pair overlaps itself, so break ties by selecting even positions.
    is_selected[::2] = (rank[::2] >= np.maximum(prev_rank[::2], 1)) & (
        rank[::2] >= next_rank[::2]
    )

    selected_positions = np.flatnonzero(is_selected)
    selected_ranks = rank[selected_positions]
    is_rule = np.bincount(selected_ranks, minlength=len(counts) + 1) >= MIN_USES
    has_rule = is_rule[selected_ranks]
    selected_positions = selected_positions[has_rule]
    selected_ranks = selected_ranks[has_rule]
    rule_positions = positions[sizes_to_offsets(counts)[count_order[is_rule[1:]]]]
    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    replaced[selected_positions] = (first_rule - 1 + np.cumsum(is_rule))[selected_ranks]
    keep_mask[selected_positions + 1] = False
    return (
        np.compress(keep_mask, replaced),
        symbols[rule_positions],
        symbols[rule_positions + 1],
    )
