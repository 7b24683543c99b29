"""In-task set similarity join: a prefix tree of ordered sets, probed in vectorized batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from layerflow.llm.arrays import sizes_to_offsets

_PROBES_PER_WALK = 1024
_MEMBERSHIP_BYTES = 32 * 1024**2


@dataclass(frozen=True)
class OrderedSets:
    """Token sets, each sorted ascending. ``sizes`` also counts tokens that are unique to a set."""

    tokens: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> OrderedSets:
        """Build the sets from the ``tokens`` and ``size`` columns."""
        offsets = sizes_to_offsets(pc.list_value_length(batch["tokens"]).to_numpy())
        return cls(
            pc.list_flatten(batch["tokens"]).to_numpy(),
            offsets,
            batch["size"].to_numpy(),
        )

    def part(self, start: int, end: int) -> OrderedSets:
        """Return the sets in the index range ``[start, end)``."""
        offsets = self.bounds[start : end + 1]
        tokens = self.tokens[offsets[0] : offsets[-1]]
        return OrderedSets(tokens, offsets - offsets[0], self.sizes[start:end])


@dataclass(slots=True)
class _Node:
    """A trie node: the edge tokens shared by all sets in its subtree, and bounds for pruning."""

    edge: np.ndarray
    most_tokens_left: int
    smallest_size: int
    ending: list[int]
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie. Overlap is computed only once for each common prefix."""

    def __init__(self, sets: OrderedSets) -> None:
        self._sizes = sets.sizes
        self._vocabulary, ranks = np.unique(sets.tokens, return_inverse=True)
        self._roots = _build_trie(
            [ranks[start:end] for start, end in pairwise(sets.bounds)], sets.sizes
        )

    def similar(
        self, probes: OrderedSets, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all (stored set, probe) index pairs that meet the Jaccard threshold."""
        batch_size = min(
            _PROBES_PER_WALK, _MEMBERSHIP_BYTES // (len(self._vocabulary) + 1) + 1
        )
        for start in range(0, len(probes.sizes), batch_size):
            results = list(
                self._walk(probes.part(start, start + batch_size), threshold)
            )
            if results:
                set_ids, matches = zip(*results)
                yield np.repeat(set_ids, list(map(len, matches))), np.concatenate(
                    matches
                ) + start

    def _walk(
        self, probes: OrderedSets, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Accumulate overlaps depth-first, pruning probes that can no longer meet the threshold."""
        n_probes = len(probes.sizes)
        vocab_size = len(self._vocabulary)
        ranks = np.minimum(
            np.searchsorted(self._vocabulary, probes.tokens), vocab_size - 1
        )
        in_vocab = self._vocabulary[ranks] == probes.tokens
        ranks = ranks[in_vocab]
        probe_ids = np.repeat(np.arange(n_probes), np.diff(probes.bounds))[in_vocab]
        has_token = np.zeros((vocab_size, n_probes), bool)
        has_token[ranks, probe_ids] = True
        packed_keys = probe_ids * vocab_size + ranks
        probe_ends = np.searchsorted(probe_ids, np.arange(n_probes), "right")
        size_factor = threshold.numerator
        overlap_factor = threshold.numerator + threshold.denominator

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return (
                overlap * overlap_factor >= (probes.sizes[active] + size) * size_factor
            )

        stack = [
            (root, np.arange(n_probes), np.zeros(n_probes, np.int64))
            for root in self._roots
        ]
        while stack:
            node, active, overlap = stack.pop()
            remaining = probe_ends[active] - np.searchsorted(
                packed_keys, active * vocab_size + node.edge[0]
            )
            max_overlap = overlap + np.minimum(remaining, node.most_tokens_left)
            can_match = meets_threshold(max_overlap, active, node.smallest_size)
            active = active[can_match]
            if not len(active):
                continue
            overlap = overlap[can_match] + has_token[node.edge][:, active].sum(axis=0)
            for set_id in node.ending:
                yield set_id, active[
                    meets_threshold(overlap, active, self._sizes[set_id])
                ]
            stack += [(child, active, overlap) for child in node.children]


def _build_trie(paths: list[np.ndarray], sizes: np.ndarray) -> list[_Node]:
    roots: list[_Node] = []
    stack = [(roots, range(len(paths)), 0)]
    while stack:
        siblings, set_ids, depth = stack.pop()
        branches: dict[int, list[int]] = {}
        for set_id in set_ids:
            if len(paths[set_id]) > depth:
                branches.setdefault(paths[set_id][depth], []).append(set_id)
        for branch in branches.values():
            lengths = [len(paths[set_id]) for set_id in branch]
            min_length = min(lengths)
            segments = np.array([paths[set_id][depth:min_length] for set_id in branch])
            end = (
                depth + np.append((segments != segments[0]).any(axis=0), True).argmax()
            )
            terminal_ids = [
                set_id for set_id, length in zip(branch, lengths) if length == end
            ]
            edge = paths[branch[0]][depth:end]
            siblings.append(
                _Node(edge, max(lengths) - depth, sizes[branch].min(), terminal_ids)
            )
            stack.append((siblings[-1].children, branch, end))
    return roots
