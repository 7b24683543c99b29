"""Test that each pipeline stage correctly processes the previous stage's output."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from layerflow.llm.queries import SCHEMAS
from layerflow.llm.runtime import store
from tests.compare import to_multiset, rows
from tests.frames import create_df
from tests.llm import brute_force, corpus


def run_stages(spark, docs_df, folder) -> list:
    create_df(spark, SCHEMAS["labels"], (None, 1, None)).write.parquet(
        f"{folder}/labels.parquet"
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs_df := store(stage(spark, docs_df, str(folder))))
    return results


def test_all_stages_handle_edge_cases(spark, tmp_path):
    data = corpus.generate_edge_case_documents()
    input_rows = [
        (*row, None, ["a", None][len(row[1] or "") % 2], None) for row in data
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, input_rows, SCHEMAS["documents"])
    )
    *stage_dfs, packed_df = run_stages(spark, docs_df, tmp_path)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    corpus.assert_conflicting_columns_preserved(stage_dfs[-1])
    filtered, deduped, substring_deduped, mixed = (
        list(rows(df, "doc_id", "text").elements()) for df in stage_dfs
    )

    assert to_multiset(*filtered) == to_multiset(
        *[row for row in data if not brute_force.compute_quality_metrics(row[1])[-1]]
    )
    clusters = brute_force.cluster_by_jaccard(filtered, 5, 0.8)
    assert {doc_id for doc_id, _ in deduped} == {min_id for *_, min_id in clusters}
    assert not brute_force.similar_rows(
        [brute_force.get_shingles(text, 5) for _, text in deduped], 0.8
    )
    reference_rows = brute_force.remove_duplicate_substrings(deduped, 200)
    expected = [
        (doc_id, text_bytes.decode(errors="ignore"))
        for doc_id, text_bytes, *_ in reference_rows
    ]
    assert (
        to_multiset(*substring_deduped)
        == to_multiset(*expected)
        != to_multiset(*deduped)
    )
    assert stage_dfs[2].filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    assert set(mixed) <= set(substring_deduped) and max(Counter(mixed).values()) == 2
    token_ids = brute_force.tokenize_texts(
        [text for _, text in mixed], "word_bpe_49k.json", 1
    )
    assert sum(row.length for row in packed_df.collect()) == sum(map(len, token_ids))


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    for name in ("documents", "labels"):
        create_df(spark, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
