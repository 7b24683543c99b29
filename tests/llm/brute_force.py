"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby
from math import inf

from tokenizers import Tokenizer


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rank(doc_id: int | None) -> float:
    """Return the sort key for a document ID, with nulls last."""
    return inf if doc_id is None else doc_id


def get_sliding_windows(items, width: int) -> list:
    """Return all windows of ``width`` consecutive items."""
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def get_shingles(text: str | None, width: int) -> frozenset:
    """Return the distinct word shingles, lowercasing ASCII letters only."""
    tokens = tuple(words((text or "").encode().lower().decode()))
    return frozenset(
        get_sliding_windows(tokens, min(width, len(tokens))) if tokens else ()
    )


def similar_rows(sets: list[frozenset], threshold: float) -> list[tuple[int, int]]:
    """Return the index pairs of all sets with Jaccard similarity of at least ``threshold``."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if denominator * min(len(a), len(b)) >= numerator * max(len(a), len(b)) > 0
        and denominator * len(a & b) >= numerator * len(a | b)
    ]


def cluster_by_jaccard(docs: list[tuple], width: int, threshold: float) -> list[tuple]:
    """Return (ID, shingle count, minimum ID in the cluster) for each document."""
    shingle_sets = [get_shingles(text, width) for _, text in docs]
    clusters = [{i} for i in range(len(docs))]
    for i, j in similar_rows(shingle_sets, threshold):
        for member in (merged := clusters[i] | clusters[j]):
            clusters[member] = merged
    min_ids = [
        min((docs[member][0] for member in cluster), key=rank) for cluster in clusters
    ]
    return [
        (doc[0], len(shingles), min_id)
        for doc, shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]


def remove_duplicate_passages(docs: list[tuple], width: int) -> list[tuple]:
    """Return (ID, deduplicated text, word count, removed word count) for each document."""
    min_id_by_window = defaultdict(lambda: inf)
    for doc_id, text in docs:
        for window in get_sliding_windows(tuple(words(text)), width):
            min_id_by_window[window] = min(min_id_by_window[window], rank(doc_id))
    results = []
    for doc_id, text in docs:
        tokens, removed_positions = tuple(words(text)), set()
        for start, window in enumerate(get_sliding_windows(tokens, width)):
            if min_id_by_window[window] < rank(doc_id):
                removed_positions.update(range(start, start + width))
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        results.append((doc_id, deduped_text, len(tokens), len(removed_positions)))
    return results


def remove_duplicate_substrings(docs: list[tuple], length: int) -> list[tuple]:
    """Return (ID, deduplicated bytes, byte count, bytes removed, spans removed) per document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        window for _, data in encoded for window in get_sliding_windows(data, length)
    )
    results = []
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(get_sliding_windows(data, length)):
            if counts[window] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        span_count = sum(is_duplicate for is_duplicate, _ in groupby(duplicate_mask))
        results.append(
            (doc_id, deduped_bytes, len(data), sum(duplicate_mask), span_count)
        )
    return results


def compute_quality_metrics(text: str | None) -> tuple:
    """Compute the base quality metrics for a text.

    Returns the counts of words, word characters, symbols, duplicate lines and words in repeated
    trigrams, followed by whether the text fails the base quality check.
    """
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = get_sliding_windows(tokens, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def compute_mix_targets(
    sizes: dict, weights: dict, budget_ratio: float = 1.5, max_epochs: int = 2
) -> dict:
    """Compute each source's target size, redistributing excess until none is over its epoch cap."""
    targets, budget = {}, budget_ratio * sum(sizes.values())
    while pending := [source for source in sizes if source not in targets]:
        rate = (budget - sum(targets.values())) / sum(
            weights[source] for source in pending
        )
        capped = {
            s: max_epochs * sizes[s]
            for s in pending
            if rate * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped or {source: rate * weights[source] for source in pending}
    return targets


def tokenize_texts(
    texts: list[str | None], tokenizer_file: str, eos_id: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]
