"""Tests for word-by-word tokenization, sequence packing and compressed token files."""

from __future__ import annotations

import random
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layerflow.llm.packing import (
    assemble_sequences,
    chunk_documents,
    minimum_slack_bins,
    pack_chunks,
)
from layerflow.llm.re_pair import Grammar
from layerflow.llm.token_files import (
    read_token_files,
    read_token_ranges,
    write_token_files,
)
from layerflow.llm.tokenizing import Vocabulary
from tests.compare import to_multiset, rows
from tests.frames import column, create_df
from tests.llm import brute_force, corpus

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_CHARS = [*" \n\t\r\x1c\x85\xa0\u1680\u180e\u2028\u205f\u3000\u0301'sΣİà1.-"]
EDGE_CASE_CHARS += ["  ", "<|endoftext|>", "ab"]

load_vocabulary = cache(Vocabulary.load)


def as_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_per_word_tokenization_matches_full_text_tokenization(name):
    rng = random.Random(0)
    for _ in range(3):
        texts = [
            "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(12)))
            for _ in range(4000)
        ]
        token_ids, offsets = load_vocabulary(name, 7).encode(pa.array(texts))
        actual = [
            text_tokens.tolist() for text_tokens in np.split(token_ids, offsets[1:-1])
        ]
        assert actual == brute_force.tokenize_texts(texts, name, 7)


@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_bin_minimizes_slack_given_longest_remaining_chunk(lengths):
    remaining = sorted(lengths)
    for bin_lengths in minimum_slack_bins(lengths, 20):
        candidate_totals = [
            remaining[-1] + sum(c)
            for n in range(len(remaining))
            for c in combinations(remaining[:-1], n)
        ]
        assert sum(bin_lengths) == max(
            total for total in candidate_totals if total <= 20
        )
        for length in bin_lengths:
            remaining.remove(length)
    assert not remaining


def test_chunks_and_packs_edge_case_documents_without_gaps(spark):
    data = corpus.generate_edge_case_documents()
    capacity = 512
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, data))
    packed_df = pack_chunks(
        chunk_documents(docs_df, load_vocabulary(WORD_BPE, 1), capacity), capacity, 400
    )
    encoded = brute_force.tokenize_texts([text for _, text in data], WORD_BPE, 1)
    expected = [
        (
            doc_id,
            start // capacity,
            start,
            len(chunk := token_ids[start : start + capacity]),
            as_bytes(chunk),
        )
        for (doc_id, _), token_ids in zip(data, encoded)
        for start in range(0, len(token_ids), capacity)
    ]
    assert rows(packed_df, "doc_id", "piece", "start", "length", "ids") == to_multiset(
        *expected
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        assert sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
    assert max(rows(packed_df, "sequence_id", "offset").values()) == 1
    assert max(map(len, sequences.values())) == 4 * capacity
    assert len(sequences) < 1.02 * sum(map(len, encoded)) / capacity


def test_chunks_with_invalid_length_get_null_offset(spark):
    chunks_df = corpus.with_conflicting_columns(
        column(spark, "length INT", [None, 0, 11, 4, 6])
    )
    packed_df = pack_chunks(chunks_df, capacity=10)
    assert rows(packed_df, "length", "offset") == to_multiset(
        (None, None), (0, None), (11, None), (6, 0), (4, 6)
    )
    corpus.assert_conflicting_columns_preserved(packed_df)


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from([[0], [5, 5, 5], [1, 2], [1, 2, 3] * 5, [70_000]])),
    st.data(),
)
def test_grammar_decodes_any_token_range(parts, data):
    token_ids = [token for part in parts for token in part]
    grammar = Grammar.of(np.array(token_ids, np.uint32))
    start, end = sorted(data.draw(st.integers(0, len(token_ids))) for _ in range(2))
    assert grammar.decode().tolist() == token_ids
    assert grammar.decode(start, end).tolist() == token_ids[start:end]


@pytest.mark.parametrize("period", [1, 37])
def test_grammar_compresses_periodic_input(period):
    grammar = Grammar.of(
        np.resize(np.arange(period, dtype=np.uint32) * 11 % 37, 50_000)
    )
    assert len(grammar) == 50_000
    assert len(grammar.sequence) + 3 * len(grammar.lengths) < 300


def test_token_files_round_trip_edge_case_documents_in_order(huge, tmp_path):
    data = corpus.generate_edge_case_documents()
    output_dir = str(tmp_path / "my tokens")
    docs_df = corpus.with_conflicting_columns(corpus.documents(huge, data))
    manifest_df = write_token_files(
        docs_df, output_dir, load_vocabulary(BYTE_BPE, 0), shard_tokens=20_000
    )
    actual = read_token_files(huge, output_dir).orderBy("start").collect()
    encoded = brute_force.tokenize_texts([text for _, text in data], BYTE_BPE, 0)
    expected = [
        (doc_id, len(token_ids), as_bytes(token_ids))
        for (doc_id, _), token_ids in zip(data, encoded)
    ]
    assert to_multiset(
        *[(row.doc_id, row.n_tokens, row.ids) for row in actual]
    ) == to_multiset(*expected)
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in data), key=brute_force.rank
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    all_tokens = np.frombuffer(b"".join(row.ids for row in actual), "<u4")
    valid_ranges = [
        (-5, 3),
        (50, 99),
        (50, 99),
        (7, 61_000),
        (len(all_tokens) - 1, 3_000_000),
    ]
    ranges_df = create_df(
        huge, "start BIGINT, end BIGINT", *valid_ranges, (9, 9), (None, 4), (-9, 0)
    )
    assert rows(read_token_ranges(ranges_df, output_dir)) == to_multiset(
        *{
            (start, end, all_tokens[max(start, 0) : end].tobytes())
            for start, end in valid_ranges
        }
    )
    assert sum(shard.n_bytes for shard in manifest_df.collect()) < 2 * len(all_tokens)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, load_vocabulary(BYTE_BPE, 0))


def test_empty_input_produces_no_chunks_or_tokens(spark, tmp_path):
    docs_df = corpus.documents(spark, [])
    assert pack_chunks(chunk_documents(docs_df, load_vocabulary(WORD_BPE, 1))).isEmpty()
    assert write_token_files(
        docs_df, str(tmp_path), load_vocabulary(BYTE_BPE, 0)
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
