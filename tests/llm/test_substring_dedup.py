"""Test that the count-min prefilter never misses a duplicate window, even in a saturated sketch."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from layerflow.llm.count_min import CountMinSketch
from layerflow.llm.substring_dedup import remove_repeated_passages
from tests.compare import to_multiset, rows
from tests.llm import brute_force, corpus

RESULT_COLUMNS = ("doc_id", "text", "n_words", "n_removed")


@pytest.mark.parametrize(("width", "most_wrong"), [(16, 1.0), (2**14, 0.01)])
def test_merged_sketches_never_underestimate(width, most_wrong):
    partitions = np.random.default_rng(0).integers(-1500, 1500, (3, 900), np.int32)
    batches = [
        pa.record_batch({"tags": [tags], "counts": [np.ones_like(tags)]})
        for tags in partitions
    ]
    sketch = CountMinSketch(width, ceiling=3)
    exact_counts = Counter(partitions.flat)
    for batch in batches:
        sketch.add(batch)
    errors = sketch.answer(batches[0]) - [
        min(exact_counts[tag], 3) for tag in partitions[0]
    ]
    assert errors.min() >= 0
    assert (errors > 0).mean() <= most_wrong


def test_edge_case_deduplication_matches_brute_force(huge):
    data = corpus.generate_edge_case_documents()
    docs_df = corpus.with_conflicting_columns(corpus.documents(huge, data))
    deduped_df = remove_repeated_passages(docs_df, block_bytes=20_000)
    assert rows(deduped_df, *RESULT_COLUMNS) == to_multiset(
        *brute_force.remove_duplicate_passages(data, 50)
    )
    corpus.assert_conflicting_columns_preserved(deduped_df)


def test_handles_shard_split_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    data = [
        (i, " ".join(corpus.generate_words(i, 40, vocabulary=3))) for i in range(60)
    ]
    deduped_df = remove_repeated_passages(
        corpus.documents(session, data), window=4, block_bytes=100
    )
    assert rows(deduped_df, *RESULT_COLUMNS) == to_multiset(
        *brute_force.remove_duplicate_passages(data, 4)
    )


def test_windows_use_original_text_and_respect_document_boundaries(spark):
    data = [
        (1, "a b c"),
        (2, "x a b c d e"),
        (3, "c d e y a b c"),
        (4, "a b"),
        (5, "c"),
    ]
    deduped_df = remove_repeated_passages(corpus.documents(spark, data), window=3)
    assert rows(
        deduped_df.filter("n_removed > 0"), "doc_id", "text", "spans"
    ) == to_multiset((2, "x d e", [(1, 4)]), (3, "y", [(0, 3), (4, 7)]))


@pytest.mark.parametrize("data", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input_and_null_text(spark, data):
    deduped_df = remove_repeated_passages(corpus.documents(spark, data))
    assert rows(deduped_df, *RESULT_COLUMNS) == to_multiset(
        *brute_force.remove_duplicate_passages(data, 50)
    )
