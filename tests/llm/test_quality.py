"""Tests for the base quality metrics and likelihood-ratio classification of held-out text."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, pmod

from layerflow.llm.quality import LikelihoodRatio, evaluate_quality, filter_by_quality
from layerflow.llm.queries import read_table
from tests.compare import to_multiset, get_physical_plan, rows
from tests.frames import column
from tests.llm import brute_force, corpus

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_MODEL = LikelihoodRatio([0])


def test_edge_case_metrics_match_brute_force_without_python_udfs(spark):
    unique = corpus.generate_words(7, 26)
    repeated = corpus.generate_words(8, 13)
    texts = [
        "a\n \na\r\n \na\n\n",
        "<#*$%&|>! \U0001d11e",
        "a a a a",
        "a b c x a b c d a b c d",
    ]
    texts += [
        " ".join(words)
        for words in (repeated + unique + repeated, repeated + unique[1:] + repeated)
    ]
    texts += [" ".join(corpus.generate_words(6, count)) for count in (49, 50)]
    data = corpus.generate_edge_case_documents() + list(enumerate(texts))
    scored_df = evaluate_quality(
        corpus.with_conflicting_columns(corpus.documents(spark, data)), NEUTRAL_MODEL
    )
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in data
    ]
    assert rows(scored_df, "doc_id", *METRIC_COLUMNS, "kept") == to_multiset(
        *[(*row, not row[-1]) for row in expected]
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scored_df))
    corpus.assert_conflicting_columns_preserved(scored_df)


def test_score_is_mean_smoothed_log_ratio(spark):
    docs_df = corpus.documents(
        spark, [(i, "good" if i < 30 else "bad") for i in range(60)]
    )
    model = LikelihoodRatio.fit(
        docs_df, column(spark, "doc_id BIGINT", [*range(30), 0, None, 99])
    )
    scores = dict(
        evaluate_quality(docs_df, model).select("text", "score").distinct().collect()
    )
    expected = {"good": math.log(40 / 25), "bad": math.log(10 / 25)}
    assert scores == pytest.approx(expected, abs=0.001)


def test_drops_low_quality_and_keeps_clean_text_in_holdout(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, f"{data_root}/sf0.1", table)
        for table in ("documents", "labels")
    )
    is_holdout = pmod(F.hash("doc_id"), 3) == 0
    model = LikelihoodRatio.fit(
        docs_df, labels_df.where(~is_holdout).where("quality = 1 AND toxic = 0")
    )
    scored_df = evaluate_quality(
        docs_df.join(labels_df.where(is_holdout).where("toxic = 0"), "doc_id"), model
    )
    pass_rates_df = (
        scored_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.05


def test_drops_toxic_and_keeps_clean_text_in_holdout(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, f"{data_root}/sf0.1", table)
        for table in ("documents", "labels")
    )
    is_holdout = pmod(F.hash("doc_id"), 3) == 0
    trusted_df, flagged_df = (
        labels_df.where(~is_holdout).where(c) for c in ("quality > toxic", "toxic = 1")
    )
    model = LikelihoodRatio.fit(docs_df, trusted_df, flagged_ids=flagged_df)
    scored_df = evaluate_quality(
        docs_df.join(labels_df.where(is_holdout).where("quality = 1"), "doc_id"), model
    )
    pass_rates_df = (
        scored_df.where("NOT base_failed")
        .groupBy("toxic")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[0] > 0.99
    assert pass_rates[1] < 0.05


@pytest.mark.parametrize(
    ("trusted", "flagged", "barred"),
    [
        (range(100), [*range(100, 120), 100, None], {*range(100, 120), 200}),
        (range(100), range(100, 102), set()),
        (range(120), range(100, 120), set()),
        ([], range(100, 120), set()),
    ],
    ids=["enough evidence", "too little evidence", "flagged but trusted", "no target"],
)
def test_blocks_only_words_that_distinguish_flagged_documents(
    spark, trusted, flagged, barred
):
    # "grobnik" is a synthetic toxic word. Half of the flagged texts are exact duplicates.
    data = [(i, f"the day {i}") for i in range(100)]
    data += [(i, f"the grobnik {i}") for i in range(100, 110)]
    data += [(i, "the grobnik heron") for i in range(110, 120)]
    data += [
        (200, " ".join([*corpus.generate_words(1, 5000), "grobnik"])),
        (201, "a heron"),
        (202, None),
    ]
    data += [(i, "the unlabelled copy") for i in range(300, 400)]
    docs_df = corpus.documents(spark, data)
    trusted, flagged = (
        column(spark, "doc_id BIGINT", list(ids)) for ids in (trusted, flagged)
    )
    model = LikelihoodRatio.fit(docs_df, trusted, buckets=8, flagged_ids=flagged)
    blocked_df = evaluate_quality(docs_df, model, threshold=-math.inf).where(
        "has_barred_word"
    )
    assert rows(blocked_df, "doc_id", "kept") == to_multiset(
        *[(doc_id, False) for doc_id in barred]
    )


@pytest.mark.parametrize("insults_per_text", [1, 3])
def test_blocks_toxic_text_despite_noise_in_large_trusted_set(spark, insults_per_text):
    # The languages and toxic words are synthetic. Every toxic word also occurs in trusted texts.
    rng, data = random.Random(0), []
    for lang, scale in {"big": 6, "mid": 2, "small": 1}.items():
        clean_words, toxic_words = (
            [f"{lang}{stem}{i}" for i in range(count)]
            for stem, count in (("", 200), ("grob", 6))
        )
        insertions_by_kind = {
            "trusted": [[]] * 1000 + [[word] for word in toxic_words] * 2,
            "flagged": [rng.sample(toxic_words, insults_per_text) for _ in range(90)],
            "toxic": [rng.sample(toxic_words, insults_per_text) for _ in range(30)],
            "quoting": [[word] for word in toxic_words],
            "clean": [[]] * 30,
        }
        for kind, insertions in insertions_by_kind.items():
            data += [
                (lang, kind, " ".join(rng.sample(clean_words, 20) + words))
                for words in insertions * scale
            ]
    schema = "doc_id BIGINT, lang STRING, kind STRING, text STRING"
    docs_df = corpus.documents(spark, [(i, *row) for i, row in enumerate(data)], schema)
    trusted_df, flagged_df = (
        docs_df.where(col("kind") == kind) for kind in ("trusted", "flagged")
    )
    model = LikelihoodRatio.fit(docs_df, trusted_df, buckets=8, flagged_ids=flagged_df)
    scored_df = evaluate_quality(
        docs_df.where("kind NOT IN ('trusted', 'flagged')"), model
    )
    block_rates_df = scored_df.groupBy("lang", "kind").agg(
        avg(col("has_barred_word").cast("int"))
    )
    # A single toxic word blocks a text only if the flagged texts also contain just one each.
    expected_rates = {
        "toxic": 1.0,
        "clean": 0.0,
        "quoting": float(insults_per_text == 1),
    }
    expected = [
        (lang, *entry)
        for lang in ("big", "mid", "small")
        for entry in expected_rates.items()
    ]
    assert rows(block_rates_df) == to_multiset(*expected)


def test_empty_corpus_returns_neutral_model(spark):
    docs_df = corpus.documents(spark, [])
    model = LikelihoodRatio.fit(docs_df, docs_df, buckets=8, flagged_ids=docs_df)
    assert model.weights == [0] * 8
    assert not model.barred
    assert filter_by_quality(docs_df, model).columns == docs_df.columns
    assert filter_by_quality(docs_df, model).isEmpty()
