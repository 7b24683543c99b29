"""Batch text tokenization, with a cache that avoids re-tokenizing repeated words."""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from layerflow.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    hash_slices,
    is_space,
    lists,
    concat_ranges,
)

_WORD_CACHE_SIZE = 2**21
_WORDS_PER_CALL = 512
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_BEFORE_WIDE_SPACE = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_PROBE_TEXT = (
    "It's  a test,\n\n of 12 345 words:\tΟΔΟΣ é \u0301x\xa0  y.\r\n- of the end \n"
)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` file, compressed so that it can be serialized with Spark tasks.

    ``end_id`` is appended to each document. Special token strings are encoded as ordinary text.
    """

    packed: bytes
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(zlib.compress(path.read_bytes(), 1), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and offsets for non-null texts, appending ``end_id`` to each."""
        ids, offsets = _load_encoder(self.packed).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


@lru_cache(maxsize=1)
def _load_encoder(packed: bytes) -> _Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(zlib.decompress(packed))
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _Encoder(tokenizer)


class _Encoder:
    """A tokenizer wrapper with a bounded cache of token ids, keyed by 128-bit word hash.

    A word includes its leading whitespace. Falls back to tokenizing whole texts if word-by-word
    tokenization produces different ids for a probe text.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._by_word = True
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._by_word = np.array_equal(self.encode(probe)[0], self._tokenize(probe)[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return self._tokenize(texts)
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_offsets(data, text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return ids.flatten().to_numpy(), id_offsets.astype(np.int64)

    def _forget(self) -> None:
        # Sorted by hash. The last entry is a sentinel that keeps binary search results in bounds.
        self._hashes = np.full(1, np.iinfo(np.uint64).max)
        self._numbers = np.zeros(1, np.int32)
        # Cache entries in insertion order, located through the entry indices in _numbers.
        self._checks = np.zeros(1, np.uint64)
        self._bounds = np.zeros(2, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if max(len(self._hashes), len(self._ids) // 8) > _WORD_CACHE_SIZE:
            self._forget()
        data, offsets = flatten_bytes(words)
        hashes, checksums = hash_slices(data, offsets[:-1], offsets[1:], lanes=2)
        order = np.argsort(hashes)
        slots = np.empty(len(words), np.int64)
        slots[order] = np.searchsorted(self._hashes, hashes[order])
        entry_indices = self._numbers[slots]
        is_miss = (self._hashes[slots] != hashes) | (
            self._checks[entry_indices] != checksums
        )

        misses = order[is_miss[order]]
        ids, id_offsets = self._tokenize(words.take(misses))
        entry_indices[misses] = len(self._checks) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._numbers = np.insert(self._numbers, slots[misses], entry_indices[misses])
        self._checks = np.append(self._checks, checksums[misses])
        self._bounds = np.append(self._bounds, len(self._ids) + id_offsets[1:])
        self._ids = np.append(self._ids, ids)

        starts = self._bounds[entry_indices]
        sizes = self._bounds[entry_indices + 1] - starts
        return lists(sizes_to_offsets(sizes), self._ids[concat_ranges(starts, sizes)])

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts.slice(start, _WORDS_PER_CALL).to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                sizes.append(len(encoding))
        return np.array(ids, np.uint32), sizes_to_offsets(np.array(sizes, np.int64))


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of whitespace runs known to start in ASCII."""
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & ~space_mask[:-1]
    ambiguous = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80))
    is_boundary[ambiguous[np.isin(data[ambiguous], _BEFORE_WIDE_SPACE)] + 2] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
