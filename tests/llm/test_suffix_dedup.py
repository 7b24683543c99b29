"""Tests for suffix sorting and exact substring deduplication."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from layerflow.llm.suffix_dedup import remove_repeated_bytes
from layerflow.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.compare import to_multiset, rows
from tests.llm import brute_force, corpus

RESULT_COLUMNS = ("doc_id", "kept", "n_bytes", "n_removed", "size(spans)")


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20, b"\0" * 50]), min_size=1
    )
)
def test_sorts_bucket_in_suffix_order(parts):
    text = b"".join(parts)
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    for bucket in (np.arange(len(text)), np.arange(0, len(text), 3)):
        assert sorter.sort(bucket).tolist() == sorted(
            bucket, key=lambda offset: text[offset:]
        )


def test_dedup_matches_brute_force_on_edge_cases(huge):
    data = corpus.generate_edge_case_documents()
    deduped_df = remove_repeated_bytes(
        corpus.with_conflicting_columns(corpus.documents(huge, data))
    )
    assert rows(deduped_df.selectExpr(*RESULT_COLUMNS)) == to_multiset(
        *brute_force.remove_duplicate_substrings(data, 200)
    )
    corpus.assert_conflicting_columns_preserved(deduped_df)


def test_splits_oversized_buckets_without_missing_duplicates(spark):
    rng = random.Random(1)

    def random_text() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(50)))

    data = [
        (doc_id, f"{random_text()}a line that is in every single text{random_text()}")
        for doc_id in range(80)
    ]
    deduped_df = remove_repeated_bytes(
        corpus.documents(spark, data), length=40, sort_bytes=300
    )
    assert rows(deduped_df.selectExpr(*RESULT_COLUMNS)) == to_multiset(
        *brute_force.remove_duplicate_substrings(data, 40)
    )


def test_removes_overlapping_duplicates_and_drops_partial_utf8_from_text(spark):
    data = [
        (1, "aaaaaa"),
        (2, "bbbbb"),
        (3, "xé1234è!"),
        (4, "yĩ1234ê?"),
        (5, "12"),
        (6, "34"),
    ]
    deduped_df = remove_repeated_bytes(corpus.documents(spark, data), length=5)
    assert rows(
        deduped_df.filter("n_removed > 0"), "doc_id", "text", "kept", "spans"
    ) == to_multiset(
        (1, "", b"", [(0, 6)]),
        (3, "x!", b"x\xc3\xa8!", [(2, 8)]),
        (4, "y?", b"y\xc4\xaa?", [(2, 8)]),
    )


@pytest.mark.parametrize("data", [[], [(1, None)]], ids=["no rows", "no bytes"])
def test_handles_empty_input(spark, data):
    deduped_df = remove_repeated_bytes(corpus.documents(spark, data))
    assert rows(deduped_df.selectExpr(*RESULT_COLUMNS)) == to_multiset(
        *brute_force.remove_duplicate_substrings(data, 200)
    )
