"""Test each corpus query against brute force, using production settings and a full dataset."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from hashlib import sha1, sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from layerflow.llm import queries
from tests.compare import to_multiset, rows
from tests.llm import brute_force


def read(folder: str, table: str, *columns: str) -> list[tuple]:
    values = pq.read_table(f"{folder}/{table}.parquet").select(columns).to_pydict()
    return sorted(zip(*values.values()))


def crc(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.fixture(scope="module")
def docs(data_dir):
    return read(data_dir, "documents", "doc_id", "text")


def test_source_mix(spark, data_dir):
    sizes = Counter()
    for source, text in read(data_dir, "documents", "source", "text"):
        sizes[source] += len(brute_force.words(text))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    plan_rows = queries.source_mix(spark, data_dir).collect()
    for source, target in brute_force.compute_mix_targets(sizes, weights).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_jaccard_groups(spark, data_dir, docs):
    expected = brute_force.cluster_by_jaccard(docs, 3, 0.9)
    assert rows(queries.jaccard_groups(spark, data_dir)) == to_multiset(*expected)


def test_packed_pieces(spark, data_dir, docs):
    token_ids = brute_force.tokenize_texts(
        [text for _, text in docs], "word_bpe_49k.json", 1
    )
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            crc(ids[start : start + 4096]),
        )
        for (doc_id, _), ids in zip(docs, token_ids)
        for start in range(0, len(ids), 4096)
    ]
    packed_df = queries.packed_pieces(spark, data_dir)
    assert rows(packed_df.drop("sequence_id", "offset")) == to_multiset(*expected)
    assert len(rows(packed_df, "sequence_id")) <= sum(map(len, token_ids)) // 4096 + 2


def test_passage_dedup(spark, data_dir, docs):
    expected = [
        (doc_id, *counts, sha256(deduped_text.encode()).hexdigest())
        for doc_id, deduped_text, *counts in brute_force.remove_duplicate_passages(
            docs, 50
        )
    ]
    assert rows(queries.passage_dedup(spark, data_dir)) == to_multiset(*expected)


def test_quality_verdicts(spark, data_dir, docs):
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in docs
    ]
    metrics_df = queries.quality_verdicts(spark, data_dir).drop(
        "kept", "score", "has_barred_word"
    )
    assert rows(metrics_df) == to_multiset(*expected)


def test_suffix_array_dedup(spark, data_dir, docs):
    expected = [
        (doc_id, *counts, sha256(deduped_bytes).hexdigest())
        for doc_id, deduped_bytes, *counts in brute_force.remove_duplicate_substrings(
            docs, 200
        )
    ]
    assert rows(queries.suffix_array_dedup(spark, data_dir)) == to_multiset(*expected)


def test_token_file_index(spark, data_dir, docs):
    token_ids = brute_force.tokenize_texts(
        [text for _, text in docs], "byte_bpe_50k.json", 0
    )
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc[0], offset, len(ids), crc(ids))
        for doc, offset, ids in zip(docs, offsets, token_ids)
    ]
    assert rows(queries.token_file_index(spark, data_dir)) == to_multiset(*expected)


def test_page_texts(spark, data_dir):
    expected = []
    for page_id, url, page in read(data_dir, "pages", "page_id", "url", "html"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.page_texts(spark, data_dir)) == to_multiset(*expected)


def test_warc_index(spark, data_dir):
    pages = [
        (page_id, page.encode())
        for page_id, page in read(data_dir, "pages", "page_id", "html")
    ]
    last_id_by_payload = {
        payload: page_id for page_id, payload in pages if len(payload) >= 1000
    }
    expected = [
        (page_id, len(payload), sha1(payload).hexdigest())
        + (
            ("response", None)
            if last_id_by_payload.get(payload, page_id) == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        for page_id, payload in pages
    ]
    assert rows(queries.warc_index(spark, data_dir)) == to_multiset(*expected)
