"""Tests that skew handling redistributes hot keys across partitions without changing results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from layerflow.operators import ordering
from layerflow.operators.skew import (
    MaterializedLookupTable,
    HotKeys,
    LookupTable,
    fits_broadcast,
)
from layerflow.session import scratch_scope
from tests.compare import to_multiset, get_physical_plan, rows
from tests.frames import column, create_df


def create_skewed_df(spark, size=3000):
    """Create a DataFrame split evenly between key 0, null keys and unique keys."""
    bucket = col("id") % 3
    key = when(bucket == 0, 0).when(bucket == 1, col("id"))
    return spark.range(size, numPartitions=8).withColumn("key", key)


def get_max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def test_detects_hot_keys_including_nulls(huge):
    df = create_skewed_df(huge)
    assert set(rows(df.filter(HotKeys(df, ["key"]).is_hot), "key")) == {(0,), (None,)}


def test_salt_count_increases_with_key_frequency(huge):
    df = column(huge, "key STRING", ["a"] * 60 + ["b"] * 30 + ["c"] * 10)
    salt_counts = dict(df.select("key", HotKeys(df, ["key"]).salts).collect())
    assert salt_counts["a"] > salt_counts["b"] > salt_counts["c"] == 1


def test_small_input_has_no_hot_keys(spark):
    assert not HotKeys(create_skewed_df(spark), ["key"])


def test_detects_hot_keys_from_sample(spark):
    df = create_skewed_df(spark, size=600_000)
    assert df.filter(HotKeys(df, ["key"]).is_hot).count() == 400_000


def test_broadcast_depends_on_measured_bytes(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert fits_broadcast(column(session, "x STRING", ["a" * 900, None]))
    assert not fits_broadcast(column(session, "x STRING", ["a" * 1100]))
    assert not fits_broadcast(column(session, "x ARRAY<STRING>", [["a"] * 400]))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_native_join(either, how):
    facts_df = create_skewed_df(either, size=90)
    lookup_df = create_df(
        either, "key INT, value STRING", (0, "a"), (0, "b"), (4, "c"), (None, "d")
    )
    assert rows(LookupTable(lookup_df, ["key"]).join(facts_df, how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(("keys", "is_broadcast"), [(0, True), (5, True), (500, False)])
def test_materialized_lookup_is_reused_across_joins(spark, keys, is_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    source_df = (
        session.range(5000).selectExpr("id % 1000 AS key").filter(col("key") < keys)
    )
    lookup_df = source_df.groupBy("key").count()
    facts_df = create_skewed_df(session, size=90)
    lookup = MaterializedLookupTable(lookup_df, ["key"])
    for _ in range(2):
        with scratch_scope():
            joined_df = lookup.join(facts_df)
            assert "Aggregate" not in get_physical_plan(joined_df)
            assert ("BroadcastExchange" in get_physical_plan(joined_df)) == is_broadcast
            assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", "left"))


def test_large_lookup_distributes_hot_keys_without_broadcast(huge):
    lookup_df = huge.range(3000).select(
        col("id").alias("key"), col("id").alias("value")
    )
    joined_df = LookupTable(lookup_df, ["key"]).join(create_skewed_df(huge))
    assert "BroadcastExchange" not in get_physical_plan(joined_df)
    for is_hot_key in (col("key") == 0, col("key").isNull()):
        partition_counts = (
            joined_df.groupBy(spark_partition_id()).agg(count_if(is_hot_key)).collect()
        )
        assert max(count for _, count in partition_counts) < 600


def test_large_lookup_distributes_duplicate_rows(huge):
    duplicates_df = huge.range(3200, numPartitions=32).select(
        (col("id") * 0).alias("key")
    )
    joined_df = LookupTable(
        huge.range(9).toDF("key").withColumn("value", lit(1)), ["key"]
    ).join(duplicates_df)
    assert get_max_partition_size(joined_df) <= 1600


def test_window_measures_match_native_window_functions(either):
    rng = random.Random(3)
    data = [
        (
            rng.choice(["hot", "hot", None, None, "a", "b", "c"]),
            i,
            rng.choice([None, None, i]),
        )
        for i in range(300)
    ]
    data += [("hot", i, None) for i in range(300, 500)]
    df = create_df(either, "key STRING, at BIGINT, value BIGINT", *data)
    measures = {
        "position": ordering.position(),
        "so_far": ordering.running_sum("at"),
        "in_all": ordering.group_sum("at"),
        "previous": ordering.previous("value"),
        "following": ordering.following("value"),
        "latest": ordering.latest("value"),
    }
    window = Window.partitionBy("key").orderBy("at")
    expected_df = df.select(
        "*",
        row_number().over(window),
        F.sum("at").over(window),
        F.sum("at").over(Window.partitionBy("key")),
        lag("value").over(window),
        lead("value").over(window),
        last("value", ignorenulls=True).over(window),
    )
    assert rows(ordering.add_window_measures(df, ["key"], ["at"], measures)) == rows(
        expected_df
    )


def test_hot_key_window_is_split_across_partitions(huge):
    hot_key_df = huge.range(4000, numPartitions=8).withColumn("key", lit("hot"))
    numbered_df = ordering.add_window_measures(
        hot_key_df, ["key"], ["id"], {"position": ordering.position()}
    )
    assert get_max_partition_size(numbered_df.filter("position = id + 1")) <= 1500


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_gapless_regardless_of_partitioning(either, partitions):
    names = ["b", None, "a", "\U0001f4d6", "\uff5e", *["same"] * 40]
    df = column(either, "name STRING", names).repartition(partitions)
    sorted_names = [*sorted(name for name in names if name), None]
    keyed_df = ordering.assign_surrogate_keys(df, 100, ["name"])
    assert rows(keyed_df) == to_multiset(*enumerate(sorted_names, start=101))
    assert "SinglePartition" not in get_physical_plan(keyed_df)


def test_duplicate_rows_get_surrogate_keys_across_partitions(huge):
    duplicates_df = huge.range(4000, numPartitions=8).select(lit("same").alias("name"))
    keyed_df = ordering.assign_surrogate_keys(duplicates_df, 0, ["name"])
    assert get_max_partition_size(keyed_df) <= 2000
    assert keyed_df.agg(count_distinct("sk"), F.max("sk")).first() == (4000, 4000)


def test_key_sequence_has_no_gaps_after_empty_batch(spark):
    key_sequence = ordering.KeySequence(5)
    key_sequence.assign(spark.range(3), ["id"])
    key_sequence.assign(spark.range(0), ["id"])
    assert rows(key_sequence.assign(spark.range(1), ["id"])) == to_multiset((9, 0))


def test_deduplicate_by_key_sorts_nulls_last_and_keeps_rows_intact(spark):
    data = [
        ("k", None, "a"),
        ("k", 2, "b"),
        ("k", 1, "z"),
        (None, None, "y"),
        (None, None, "x"),
    ]
    deduped_df = ordering.deduplicate_by_key(
        create_df(spark, "key STRING, n INT, tag STRING", *data), ["key"], ["n"]
    )
    assert rows(deduped_df) == to_multiset(("k", 1, "z"), (None, None, "x"))


def test_top_n_per_group_limits_before_shuffle(spark):
    top_df = ordering.top_n_per_group(
        create_skewed_df(spark, size=9), ["key"], [desc("id")], 1
    )
    assert rows(top_df, "id") == to_multiset((6,), (8,), (1,), (4,), (7,))
    assert "row_number(), 1, Partial" in get_physical_plan(top_df)
