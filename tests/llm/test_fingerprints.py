"""Test that Order MinHash matches its definition and detects edits, reordering and repetition."""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter

from pyspark.sql.functions import lit

from layerflow.llm.fingerprints import (
    signature_similarity,
    order_minhash,
    signature_to_hex,
    with_fingerprints,
)
from tests.compare import get_physical_plan
from tests.frames import create_df
from tests.llm import brute_force, corpus


def evaluate(spark, expression: str, schema: str, values: list[tuple]) -> list:
    return [
        row[0]
        for row in create_df(spark, schema, *values).selectExpr(expression).collect()
    ]


def test_signature_matches_order_minhash_definition(spark):
    words = corpus.generate_words(1, 200, vocabulary=4)
    low_bits_mask = 2**30 - 1
    hash_expr = f"xxhash64(a, b) & ~{low_bits_mask}L"
    kmers = evaluate(
        spark,
        hash_expr,
        "a STRING, b STRING",
        brute_force.get_sliding_windows(words, 2),
    )
    occurrences = [
        (kmer, Counter(kmers[: i + 1])[kmer]) for i, kmer in enumerate(kmers)
    ]
    hash_ring = sorted(
        zip(
            evaluate(spark, hash_expr, "a BIGINT, b INT", occurrences),
            range(len(kmers)),
        )
    )
    kmer_tuples = []
    for component in range(16):
        start = bisect(hash_ring, ((component * 2**60 - 2**63) | low_bits_mask,))
        selected = [hash_ring[(start + offset) % len(hash_ring)] for offset in range(3)]
        kmer_tuples.append(
            (
                [kmer for kmer, _ in sorted(selected, key=lambda entry: entry[1])],
                component,
            )
        )
    signature = order_minhash(lit(" ".join(words)), k=2, tuple_size=3, components=16)
    expected = evaluate(spark, "hash(a, b)", "a ARRAY<BIGINT>, b INT", kmer_tuples)
    assert spark.range(1).select(signature).first()[0] == expected


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = corpus.generate_words(1, 600)
    variants = {
        "same": words,
        "few edits": corpus.replace_random_words(words, 1, 6),
        "many edits": corpus.replace_random_words(words, 1, 90),
        "halves swapped": words[300:] + words[:300],
        "said twice": words * 2,
        "other": corpus.generate_words(2, 600),
    }
    data = [(name, " ".join(variant)) for name, variant in variants.items()]
    texts_df = create_df(spark, "name STRING, text STRING", *data)
    similarity = signature_similarity(
        order_minhash("text"), order_minhash(lit(" ".join(words)))
    )
    scores = dict(texts_df.select("name", similarity).collect())
    assert (
        scores["same"]
        == 1
        > scores["few edits"]
        > 0.8
        > scores["many edits"]
        > scores["other"]
        == 0
    )
    assert 0.35 < scores["halves swapped"] < 0.65
    assert 0.1 < scores["said twice"] < 0.4


def test_edge_case_fingerprints_match_iff_word_sequences_match(spark):
    data = [
        row
        for row in corpus.generate_edge_case_documents()
        if brute_force.rank(row[0]) >= 100
    ]
    fingerprints_df = with_fingerprints(
        corpus.with_conflicting_columns(corpus.documents(spark, data))
    )
    actual = fingerprints_df.select("text", signature_to_hex("signature")).collect()
    pairs = {
        (tuple(brute_force.words(text)), hex_signature)
        for text, hex_signature in actual
    }
    assert len(actual) == len(data)
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({hex_signature for _, hex_signature in pairs})
    )
    assert all(
        re.fullmatch("[0-9a-f]{1024}", hex_signature) for _, hex_signature in pairs
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(fingerprints_df))
    corpus.assert_conflicting_columns_preserved(fingerprints_df)


def test_empty_input_returns_no_fingerprints(spark):
    assert with_fingerprints(corpus.documents(spark, [])).select("signature").isEmpty()
