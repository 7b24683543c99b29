"""Tests for upserts, change feeds and SCD Type 2 dimensions."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from layerflow.functions.clock import timestamp_literal
from layerflow.operators import changes, dimensions, merge
from layerflow.operators.facts import fact_reads, with_version_as_of
from tests.compare import to_multiset, rows
from tests.frames import create_df

KEYED_SCHEMA = "id STRING, text STRING, label STRING"
FEED_SCHEMA = (
    "batch_id BIGINT, id STRING, label STRING, change_action STRING, is_update BOOLEAN"
)
DIM_SCHEMA = "sk BIGINT, id STRING, label STRING, effective_from TIMESTAMP_NTZ, is_effective BOOLEAN"
THEN = datetime(2024, 1, 1)
NOW = datetime(2024, 1, 2)

VALUE_STRATEGY = st.sampled_from(["x", "y", None])
STATE_STRATEGY = st.dictionaries(
    st.sampled_from("abcdef"), st.tuples(VALUE_STRATEGY, VALUE_STRATEGY)
)


def keyed(spark, state):
    return create_df(
        spark, KEYED_SCHEMA, *[(key, *values) for key, values in state.items()]
    )


def test_upsert_changes_only_update_columns(spark):
    target = create_df(
        spark, KEYED_SCHEMA, ("a", "old", "x"), ("b", "old", "x"), (None, "old", "x")
    )
    source = create_df(
        spark,
        KEYED_SCHEMA,
        ("a", "new", None),
        ("c", "new", "y"),
        *[(None, "new", "y")] * 2,
    )
    assert rows(merge.merge_upsert(target, source, ["id"], ["label"])) == to_multiset(
        ("a", "old", None),
        ("b", "old", "x"),
        ("c", "new", "y"),
        (None, "old", "x"),
        *[(None, "new", "y")] * 2,
    )


@pytest.mark.parametrize("key", ["known", "new"])
def test_upsert_raises_on_duplicate_source_key(spark, key):
    target = create_df(spark, KEYED_SCHEMA, ("known", "t", "x"))
    source = create_df(spark, KEYED_SCHEMA, (key, "t", "x"), (key, "t", "y"))
    with pytest.raises(SparkRuntimeException, match=f"duplicate source key.*{key}"):
        merge.merge_upsert(target, source, ["id"], ["label"]).count()


@settings(max_examples=5)
@given(before=STATE_STRATEGY, after=STATE_STRATEGY)
def test_replaying_change_feed_reproduces_new_snapshot(spark, before, after):
    old_df = keyed(spark, before)
    new_df = keyed(spark, after)
    feed = changes.compute_change_feed(old_df, new_df, ["id"]).withColumn(
        "batch_id", lit(1)
    )
    assert rows(changes.replay_changes(old_df, feed, ["id"])) == rows(new_df)


@settings(max_examples=4)
@given(stored=STATE_STRATEGY, batches=st.lists(STATE_STRATEGY, min_size=2, max_size=3))
def test_all_merge_strategies_match_sequential_upserts(spark, stored, batches):
    expected = dict(stored)
    for batch in batches:
        for key, (text, label) in batch.items():
            expected[key] = (expected.get(key, (text,))[0], label)
    expected = rows(keyed(spark, expected))
    data = [
        (n, key, *values)
        for n, batch in enumerate(batches)
        for key, values in batch.items()
    ]
    target = keyed(spark, stored)
    source = create_df(spark, f"batch_id BIGINT, {KEYED_SCHEMA}", *data)

    history = merge.build_upsert_history(target, source, ["id"], ["label"])
    merged = merge.get_final_state(history, ["id"])
    compacted = merge.compact_upserts(source, ["id"], ["label"])
    assert rows(merged) == expected
    feed = merge.build_change_feed(history, ["id"])
    assert rows(changes.replay_changes(target, feed, ["id"])) == expected
    assert rows(merge.merge_upsert(target, compacted, ["id"], ["label"])) == expected
    assert rows(merge.merge_upsert(merged, compacted, ["id"], ["label"])) == expected


def test_validation_rejects_key_only_in_conflicting_batch(either):
    data = [
        (1, "a", "t", "x"),
        (1, "a", "t", None),
        (2, "a", "t", "y"),
        (1, None, "t", "x"),
    ]
    batches = create_df(either, f"batch_id BIGINT, {KEYED_SCHEMA}", *data, *data)
    accepted, rejected = merge.validate_batches(batches, ["id"])
    assert rows(accepted) == to_multiset((2, "a", "t", "y"))
    assert rows(rejected, "id", "label", "reason") == to_multiset(
        ("a", "x", "conflicting rows"),
        ("a", None, "conflicting rows"),
        (None, "x", "null id"),
    )


def test_compaction_drops_changes_with_no_net_effect(spark):
    feed = create_df(
        spark,
        FEED_SCHEMA,
        *[(1, "back", "x", "DELETE", True), (1, "back", "y", "INSERT", True)],
        *[(2, "back", "y", "DELETE", True), (2, "back", "x", "INSERT", True)],
        *[(1, "brief", "x", "INSERT", False), (2, "brief", "x", "DELETE", False)],
        *[(1, "reborn", "x", "DELETE", False), (3, "reborn", None, "INSERT", False)],
    )
    assert rows(changes.compact_changes(feed, ["id"], ["label"])) == to_multiset(
        ("reborn", "DELETE", True, "x"), ("reborn", "INSERT", True, None)
    )


@pytest.mark.parametrize(
    ("change", "added"),
    [
        (("new", "y", "INSERT", False), True),
        (("new", "y", "INSERT", True), True),
        (("known", "y", "INSERT", True), True),
        (("known", "y", "INSERT", False), True),
        (("known", "x", "DELETE", False), False),
    ],
)
def test_scd2_keeps_one_current_row_per_key_for_all_change_types(spark, change, added):
    dim = create_df(spark, DIM_SCHEMA, (7, "known", "x", THEN, True))
    feed = create_df(spark, FEED_SCHEMA, (1, *change), (1, *change))
    expected = [(7, "known", "x", THEN, not (added and change[0] == "known"))]
    expected += [(8, change[0], "y", NOW, True)] * added
    assert rows(
        dimensions.scd2_apply(dim, feed, ["id"], timestamp_literal(NOW))
    ) == to_multiset(*expected)


def test_scd2_creates_new_version_for_reverted_label(either):
    feed = create_df(
        either,
        FEED_SCHEMA,
        *[(n, "a", label, "INSERT", True) for n, label in enumerate("xyx")],
    )
    dim = dimensions.scd2_apply(
        create_df(either, DIM_SCHEMA),
        feed,
        ["id"],
        timestamp_literal(NOW),
        ["batch_id"],
    )
    assert rows(dim, "sk", "label", "is_effective") == to_multiset(
        (1, "x", False), (2, "y", False), (3, "x", True)
    )


def test_invalid_dimension_does_not_drop_or_duplicate_facts(either):
    versions = [
        (1, "twice", True),
        (2, "twice", True),
        (3, "never", False),
        (4, "unset", None),
    ]
    dim = create_df(
        either, DIM_SCHEMA, *[(sk, key, "x", NOW, flag) for sk, key, flag in versions]
    )
    keys = ["twice", "never", "unset", "TWICE", None]
    readings = create_df(either, "text_id STRING", *[(key,) for key in keys])
    assert rows(fact_reads(readings, dim)) == to_multiset(
        *zip([2, -1, -1, -1, -1], keys)
    )


def test_as_of_join_treats_effective_from_as_inclusive(either):
    dim = create_df(
        either, DIM_SCHEMA, (2, "a", "y", NOW, False), (1, "a", "x", NOW, True)
    )
    readings = create_df(
        either, "text_id STRING, datetime TIMESTAMP_NTZ", ("a", THEN), ("a", NOW)
    )
    assert rows(with_version_as_of(readings, dim, ["label"])) == to_multiset(
        ("a", THEN, -1, None), ("a", NOW, 2, "y")
    )
