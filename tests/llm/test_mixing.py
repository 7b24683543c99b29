"""Tests for source mixing: weighted targets, filled by full epochs and then quality sampling."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from layerflow.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.compare import to_multiset, rows
from tests.frames import create_df
from tests.llm import brute_force, corpus

SOURCE_DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS = {"B": 3, "a": 1, "hot": 2, "silent": 3, "～": 1, "\U0001f4d6": 2, None: 3}


def generate_documents_with_sources() -> list[tuple]:
    sources = (
        ["hot"] * 8 + ["a"] * 5 + ["B", "～", "\U0001f4d6", "\U0001f4d6", None, None]
    )
    data = [(i, "word " * (1 + i % 17), sources[i % len(sources)]) for i in range(400)]
    data += [
        (1, None, "silent"),
        (2, " ", "a"),
        (None, "no id", "a"),
        (3, "x " * 900, "hot"),
    ]
    return data + data[:3]


def test_sampled_size_is_close_to_target_for_each_source(either):
    data = generate_documents_with_sources()
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(either, data, SOURCE_DOCS_SCHEMA)
    )
    weights_df = assign_cyclic_weights(docs_df, (3, 1, 2))
    assert dict(weights_df.collect()) == WEIGHTS

    sizes = Counter()
    for _, text, source in data:
        sizes[source] += len(brute_force.words(text))
    plan_df = plan_mix(docs_df, weights_df)
    plan_rows = plan_df.collect()
    assert to_multiset(*[row[:3] for row in plan_rows]) == to_multiset(*data)
    for source, target in brute_force.compute_mix_targets(sizes, WEIGHTS).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        epochs = target // max(sizes[source], 1)
        assert {row.copies for row in source_rows if row.size} <= {
            epochs,
            min(epochs + 1, 2),
        }
    corpus.assert_conflicting_columns_preserved(plan_df)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = corpus.documents(
        spark, generate_documents_with_sources(), SOURCE_DOCS_SCHEMA
    ).withColumn("copies", lit("mine"))
    weights_df = assign_cyclic_weights(docs_df, (3, 1, 2))
    plan_rows = plan_mix(docs_df.coalesce(1), weights_df).collect()
    expected = [(*row[:3], "mine") for row in plan_rows for _ in range(row.copies)]
    assert rows(mix_sources(docs_df, weights_df)) == to_multiset(*expected)


def test_samples_documents_in_proportion_to_quality(spark):
    quality = lit([1, 4, None])[(col("id") % 3).cast("int")].alias("worth")
    source = when(col("id") < 9000, "listed").otherwise("unlisted").alias("source")
    docs_df = spark.range(10_000).select(col("id").alias("doc_id"), source, quality)
    weights_df = create_df(spark, "source STRING, weight INT", ("listed", 1))
    plan_df = plan_mix(
        docs_df.withColumn("text", lit("w")), weights_df, 0.05, quality_column="worth"
    )
    sample_counts = rows(plan_df.filter("copies > 0"), "source", "worth")
    assert set(sample_counts) == {("listed", 1), ("listed", 4)}
    assert sample_counts.total() == 500
    assert 3 < sample_counts["listed", 4] / sample_counts["listed", 1] < 5


def test_empty_input_returns_empty_mix(spark):
    docs_df = corpus.documents(spark, [], SOURCE_DOCS_SCHEMA)
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,))).isEmpty()
