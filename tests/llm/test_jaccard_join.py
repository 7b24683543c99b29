"""Test that the prefix-tree Jaccard join matches a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from layerflow.llm.arrays import sizes_to_offsets
from layerflow.llm.jaccard_join import (
    _PrefixForest,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from layerflow.llm.prefix_tree import OrderedSets, PrefixTree
from tests.compare import to_multiset, rows
from tests.llm import brute_force, corpus

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")
# Small enough to split every cluster across many blocks and trees.
SMALL_SIZE_LIMITS = {"block_bytes": 4096, "tree_tokens": 3000}


def generate_near_duplicate_documents() -> list[tuple]:
    """Generate a chain of incrementally edited texts, plus similar texts from a tiny vocabulary."""
    rng = random.Random(5)
    words = corpus.generate_words(9, 60)
    texts = []
    for seed in range(40):
        texts.append(words := corpus.replace_random_words(words, seed, 1 + seed % 3))
    texts += [rng.choices("abcd", k=rng.randrange(1, 30)) for _ in range(120)]
    return list(zip(rng.sample(range(999), len(texts)), map(" ".join, texts)))


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.sampled_from([0.3, 0.5, 0.8, 1.0]),
)
def test_prefix_tree_pairs_match_brute_force(sets, threshold):
    sizes = np.array([len(items) for items in sets])
    ordered_sets = OrderedSets(
        np.concatenate(list(map(sorted, sets))), sizes_to_offsets(sizes), sizes
    )
    batches = PrefixTree(ordered_sets).similar(ordered_sets, Fraction(str(threshold)))
    actual = sorted((i, j) for batch in batches for i, j in zip(*batch) if i < j)
    assert actual == brute_force.similar_rows(sets, threshold)


def test_edge_case_clusters_match_brute_force(huge):
    data = corpus.generate_edge_case_documents()
    docs_df = corpus.with_conflicting_columns(corpus.documents(huge, data))
    clusters_df = group_near_duplicates(
        docs_df, 3, 0.9, block_bytes=50_000, tree_tokens=3000
    )
    assert rows(clusters_df, *RESULT_COLUMNS) == to_multiset(
        *brute_force.cluster_by_jaccard(data, 3, 0.9)
    )
    corpus.assert_conflicting_columns_preserved(clusters_df)


@pytest.mark.parametrize(("width", "threshold"), [(2, 0.8), (3, 0.85)])
def test_finds_near_duplicates_across_trees(spark, width, threshold):
    data = generate_near_duplicate_documents()
    clusters_df = group_near_duplicates(
        corpus.documents(spark, data), width, threshold, **SMALL_SIZE_LIMITS
    )
    assert rows(clusters_df, *RESULT_COLUMNS) == to_multiset(
        *brute_force.cluster_by_jaccard(data, width, threshold)
    )


def test_visit_count_is_linear_for_large_cluster_with_poor_representative(
    spark, monkeypatch
):
    base_words = corpus.generate_words(1, 300)
    texts = [[*base_words[:i], f"own{i}", *base_words[i + 1 :]] for i in range(300)]
    # Excerpts contain no unique words, so they appear to be the most representative members.
    texts += [base_words[start : start + 200] for start in range(0, 100, 10)]
    visit_counts = []
    original_visit = _PrefixForest._visit

    def spy_visit(forest, labels, requests, thin):
        visit_counts.append(requests.distinct().count())
        return original_visit(forest, labels, requests, thin)

    monkeypatch.setattr(_PrefixForest, "_visit", spy_visit)
    data = list(enumerate(map(" ".join, texts)))
    clusters_df = group_near_duplicates(
        corpus.documents(spark, data), 3, 0.9, tree_tokens=13_000
    )
    assert rows(clusters_df, *RESULT_COLUMNS) == to_multiset(
        *brute_force.cluster_by_jaccard(data, 3, 0.9)
    )
    assert 0 < sum(visit_counts) < 3 * len(data)


def test_returns_each_similar_pair_of_equivalence_classes_once(spark):
    data = generate_near_duplicate_documents()
    members_df, pairs_df = find_similar_pairs(
        corpus.documents(spark, data), 2, 0.75, **SMALL_SIZE_LIMITS
    )
    id_by_shingles = {}
    for doc_id, text in sorted(data):
        id_by_shingles.setdefault(brute_force.get_shingles(text, 2), doc_id)
    class_ids = list(id_by_shingles.values())
    index_pairs = brute_force.similar_rows(list(id_by_shingles), 0.75)
    assert sorted(map(sorted, pairs_df.collect())) == sorted(
        [class_ids[i], class_ids[j]] for i, j in index_pairs
    )
    assert rows(members_df) == to_multiset(
        *[(i, id_by_shingles[brute_force.get_shingles(t, 2)]) for i, t in data]
    )


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    data = [
        (4, "a b c d e"),
        (3, "a b c d"),
        (3, "a b c d"),
        (None, "A b c d"),
        (9, "a b c"),
    ]
    data += [(5, None), (6, None)]
    deduped_df = drop_near_duplicates(
        corpus.documents(spark, data), width=1, threshold=0.8
    )
    assert rows(deduped_df) == to_multiset(
        (3, "a b c d"), (9, "a b c"), (5, None), (6, None)
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        group_near_duplicates(corpus.documents(spark, []))
        .select(*RESULT_COLUMNS)
        .isEmpty()
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        group_near_duplicates(corpus.documents(spark, []), threshold=0)
