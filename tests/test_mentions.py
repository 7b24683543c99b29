"""Tests for mentions, flag columns, and name and id graphs against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations_with_replacement, pairwise

import pytest
from pyspark.sql.functions import col, lpad, when

from layerflow.functions.text import tokens
from layerflow.operators.characters import centrality, build_cooccurrence_matrix
from layerflow.operators.identity import connected_components, resolve_identity_groups
from layerflow.operators.mentions import (
    NameMatcher,
    entity_columns,
    entity_flags,
    entity_mentions,
    flag_column_name,
)
from layerflow.queries import characters, fragments
from tests.compare import to_multiset, get_physical_plan, rows, run_sql
from tests.frames import column, create_df

NAMES = ["JON", "JON SNOW", "JON-SNOW", "HA HA", "MR. X", "TEXT", "", "--"]
TEXTS = [
    ("a", "jon, SNOW met Jonas"),
    ("b", "ha ha ha. Mr X"),
    ("c", None),
    ("d", "snow jon"),
]


@pytest.fixture
def texts(either):
    return create_df(either, "id STRING, text STRING", *TEXTS)


@pytest.fixture
def names(either):
    return column(either, "name STRING", NAMES)


def generate_random_mentions(spark):
    rng = random.Random(5)
    mention_lists = [rng.sample("abcdefghijk", rng.randrange(6)) for _ in range(60)]
    return mention_lists, column(
        spark, "mentioned ARRAY<STRING>", mention_lists
    ).repartition(2)


def test_mentions_match_whole_tokens_and_may_overlap(texts, names):
    assert rows(entity_mentions(texts, names)) == to_multiset(
        *[("a", "JON", 1), ("a", "JON SNOW", 1), ("a", "JON-SNOW", 1)],
        *[("b", "HA HA", 2), ("b", "MR. X", 1), ("d", "JON", 1)],
    )


def test_with_mentioned_adds_sorted_names_to_every_row(texts, names):
    result = NameMatcher(names).with_mentioned(texts.union(texts), tokens("text"))
    expected = [["JON", "JON SNOW", "JON-SNOW"], ["HA HA", "MR. X"], [], ["JON"]]
    assert rows(result, "id", "mentioned") == to_multiset(
        *zip("abcdabcd", expected * 2)
    )


def test_finds_mention_at_end_of_long_text(either, names):
    long_text = create_df(
        either, "id STRING, text STRING", ("a", "word " * 60_000 + "Mr. X")
    )
    assert rows(entity_mentions(long_text, names)) == to_multiset(("a", "MR. X", 1))


def test_empty_name_list_returns_no_mentions(texts, names):
    assert entity_mentions(texts, names.limit(0)).isEmpty()
    result = NameMatcher(names.limit(0)).with_mentioned(texts, tokens("text"))
    assert rows(result, "mentioned") == to_multiset(*[([],)] * 4)


def test_small_name_list_is_matched_without_shuffle(spark):
    texts = create_df(spark, "id STRING, text STRING", *TEXTS)
    flags = entity_flags(texts, column(spark, "name STRING", NAMES))
    assert "Exchange" not in get_physical_plan(flags)
    assert rows(flags, "id", "mentions_jon") == to_multiset(
        *zip("abcd", [True, False, False, True])
    )


def test_flags_never_replace_data_columns(spark):
    texts = create_df(spark, "id STRING, text STRING", ("a", "text"))
    names = column(spark, "name STRING", ["TEXT", "ID", ""])
    expected = {"id": "a", "text": "text", "mentions_id": False, "mentions_text": False}
    assert entity_columns(texts, names).first().asDict() == expected
    with pytest.raises(ValueError, match="would replace"):
        entity_columns(texts, names, prefix="")


def test_joined_and_inlined_name_lists_produce_same_flags(spark, huge):
    for add_flags in (entity_columns, entity_flags):
        inlined, joined = (
            add_flags(
                create_df(s, "id STRING, text STRING", *TEXTS),
                column(s, "name STRING", NAMES),
            )
            for s in (spark, huge)
        )
        assert (joined.columns, rows(joined)) == (inlined.columns, rows(inlined))


def test_similar_names_map_to_distinct_ascii_column_names():
    similar_names = [
        "MR X",
        "MR. X",
        "MR_X",
        "MRX",
        "O`X",
        "K",
        "\u212a",
        "\u0418",
        "\u0420",
    ]
    columns = {flag_column_name(name).lower() for name in similar_names}
    assert len(columns) == len(similar_names)
    assert all(name.isascii() and name.isidentifier() for name in columns)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_evolved_flags_match_mentions_for_latest_name_list(spark, request, folder):
    folder = request.getfixturevalue(folder)
    evolved = characters.entity_flags_evolve(spark, folder).drop("mentioned").toArrow()
    default_flags = characters.entity_columns(spark, folder).toArrow()
    flag_columns = evolved.column_names[1:]
    assert flag_columns == default_flags.column_names[5:]
    assert sorted(evolved["id"].to_pylist()) == sorted(default_flags["id"].to_pylist())
    assert not any(any(default_flags[flag].to_pylist()) for flag in flag_columns)

    true_flags = {
        (row["id"], flag)
        for row in evolved.to_pylist()
        for flag in flag_columns
        if row[flag]
    }
    mentions = run_sql(fragments.mentions(), folder).to_pylist()
    assert true_flags == {
        (row["id"], flag_column_name(row["name"])) for row in mentions
    }


@pytest.mark.parametrize("block", [3, 1024])
def test_cooccurrence_matrix_counts_all_pairs(spark, block):
    mention_lists, df = generate_random_mentions(spark)
    pair_counts = Counter(
        p
        for names in mention_lists
        for p in combinations_with_replacement(sorted(names), 2)
    )
    cells = build_cooccurrence_matrix(df, block).collect()
    assert {(cell.name_a, cell.name_b): cell.texts for cell in cells} == pair_counts


@pytest.mark.parametrize("iterations", [0, 3, 4])
def test_centrality_matches_pagerank_on_bipartite_text_name_graph(spark, iterations):
    mention_lists, df = generate_random_mentions(spark)
    edges = [
        (text_index, name)
        for text_index, names in enumerate(mention_lists)
        for name in names
    ]
    edges += [(name, text_index) for text_index, name in edges]
    degrees = Counter(node for node, _ in edges)
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(iterations):
        previous_scores, scores = scores, dict.fromkeys(degrees, 0.15 / len(degrees))
        for node, neighbour in edges:
            scores[neighbour] += 0.85 * previous_scores[node] / degrees[node]
    actual = {
        row.name: row.score
        for row in centrality(build_cooccurrence_matrix(df), iterations).collect()
    }
    assert actual == pytest.approx(
        {k: v for k, v in scores.items() if isinstance(k, str)}
    )


def test_each_long_chain_forms_one_connected_component(spark):
    shuffled_nodes = random.Random(7).sample(range(100, 300), 200)
    edges = [*pairwise(range(70)), *pairwise(shuffled_nodes), (500, 500)]
    expected = [(node, 0) for node in range(1, 70)] + [
        (node, 100) for node in range(101, 300)
    ]
    assert rows(
        connected_components(create_df(spark, "a INT, b INT", *edges))
    ) == to_multiset(*expected)


def test_text_duplicated_across_many_ids_forms_one_group(huge):
    text = when(col("id") < 2000, " notice").otherwise(" ").alias("text")
    texts = huge.range(2002).select(lpad("id", 4, "0").alias("id"), text)
    groups = (
        resolve_identity_groups(texts).groupBy("canonical_id", "group_size").count()
    )
    assert rows(groups) == to_multiset(
        ("0000", 2000, 2000), ("2000", 1, 1), ("2001", 1, 1)
    )
