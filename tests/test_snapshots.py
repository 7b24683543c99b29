"""Tests for column projection, data cleaning and snapshot deltas."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, upper

from layerflow.operators import snapshots
from layerflow.operators.clean import clean_entities, clean_texts
from layerflow.operators.columns import project_columns, replace_column
from layerflow.operators.quality import check_constraints, validate_not_null
from tests.compare import to_multiset, get_physical_plan, rows
from tests.frames import column, create_df

VALUE_STRATEGY = st.sampled_from(["a", "A", " a", "", None])
LOADS_STRATEGY = st.lists(
    st.tuples(st.sampled_from([-2, 0, 1, 5]), VALUE_STRATEGY, VALUE_STRATEGY),
    max_size=40,
)
LOAD_SCHEMA = "run_id BIGINT, id STRING, text STRING"


def test_projection_treats_column_names_literally(spark):
    df = spark.range(1).select(lit(1).alias("mr. x"), lit(2).alias("o`neil"), "id")
    assert project_columns(df, ["o`neil", "mr. x"]).first() == (2, 1)


def test_replace_column_preserves_column_order(spark):
    df = create_df(spark, "a STRING, b STRING", ("x", "y"))
    assert replace_column(df, "a", upper("a"), "c").first().asDict() == {
        "c": "X",
        "b": "y",
    }
    with pytest.raises(ValueError, match="exists already"):
        replace_column(df, "a", upper("a"), "B")
    with pytest.raises(ValueError, match="no column"):
        replace_column(df, "z", upper("a"))


def test_clean_entities_normalizes_and_deduplicates_names(spark):
    names_df = column(
        spark, "name STRING", [" Jon", "jon ", "J  on", "", " ", None, "ma\xdf", "MASS"]
    )
    assert rows(clean_entities(names_df)) == to_multiset(
        ("JON",), ("J  ON",), ("",), ("MASS",)
    )


def test_clean_texts_keeps_min_id_and_preserves_case(spark):
    data = [
        ("b", "x "),
        ("a", "\xa0x"),
        (None, "x"),
        ("c", "X"),
        (None, " "),
        ("d", None),
    ]
    cleaned_df = clean_texts(create_df(spark, "id STRING, text STRING", *data))
    assert rows(cleaned_df) == to_multiset(("a", "x"), ("c", "X"), (None, ""))


def test_snapshot_delta_distinguishes_long_texts_without_truncation(spark):
    original_text = "x" * 500 + "a"
    edited_text = "x" * 500 + "b"
    schema = "id STRING, text STRING, source STRING"
    previous_df = create_df(
        spark,
        schema,
        ("1", original_text, "p"),
        (None, None, "p"),
        ("3", original_text, "p"),
    )
    unchanged_rows = [("1", original_text, "c"), (None, None, None)]
    new_rows = [("1", edited_text, "c"), ("2", original_text, None), (None, "", "c")]
    current_df = create_df(
        spark, schema, *unchanged_rows, *new_rows, ("1", edited_text, "d")
    )
    assert rows(
        snapshots.snapshot_delta(current_df, previous_df, ["source"])
    ) == to_multiset(*new_rows)


def test_snapshot_minus_is_null_safe_set_difference(spark):
    current_df = column(spark, "x STRING", ["a", "a", "a", None, "b", "b"])
    previous_df = column(spark, "x STRING", ["a", None, "gone"])
    assert rows(snapshots.snapshot_minus(current_df, previous_df)) == to_multiset(
        ("b",)
    )
    assert snapshots.snapshot_minus(current_df, current_df).isEmpty()


def test_snapshot_delta_ignores_load_metadata_changes(spark):
    schema = "id STRING, loaded INT, source STRING"
    data = [("old", 2, "f"), ("new", 3, "a"), ("new", 2, "b"), (None, 2, "f")]
    current_df = create_df(spark, schema, *data)
    previous_df = create_df(spark, schema, ("old", 1, "e"), (None, 1, "e"))
    delta_df = snapshots.snapshot_delta(current_df, previous_df, ["loaded", "source"])
    assert get_physical_plan(delta_df).count("Exchange") == 1
    assert rows(delta_df) == to_multiset(("new", 2, "b"))


@settings(max_examples=6)
@given(data=LOADS_STRATEGY)
def test_run_deltas_and_presence_ranges_match_python_sets(spark, data):
    loads_df = create_df(spark, LOAD_SCHEMA, *data)
    run_ids = snapshots.run_ids(loads_df)
    run_snapshots = [
        {row[1:] for row in data if row[0] == run_id} for run_id in run_ids
    ]

    deltas_df = snapshots.compute_run_deltas(
        loads_df.withColumn("note", lit(0)), run_ids, ["note"]
    ).drop("note")
    transitions = zip(run_ids, run_snapshots, [set(), *run_snapshots])
    assert rows(deltas_df) == to_multiset(
        *[(run_id, *row) for run_id, curr, prev in transitions for row in curr - prev]
    )

    ranges = snapshots.compute_presence_ranges(
        loads_df, ["id", "text"], run_ids
    ).collect()
    assert len(ranges) == deltas_df.count()
    for run_id, expected in zip(run_ids, run_snapshots):
        rebuilt_snapshot = {
            (r.id, r.text) for r in ranges if r.first_run_id <= run_id <= r.last_run_id
        }
        assert rebuilt_snapshot == expected


def test_rejection_reason_reports_first_null_column(spark):
    df = create_df(spark, "a STRING, b STRING", ("", ""), (None, None), ("x", None))
    valid_df, rejected_df = validate_not_null(df, ["a", "b"])
    assert rows(valid_df) == to_multiset(("", ""))
    assert rows(rejected_df, "reason") == to_multiset(("null a",), ("null b",))


def test_checks_multiple_unique_constraints(spark):
    df = create_df(spark, "a INT, b INT", (1, 1), (1, 2), (1, 2), (None, 3), (None, 4))
    assert rows(check_constraints(df, ["a", "b"], [["a"], ["a", "b"]])) == to_multiset(
        ("not_null", "a", 5, 2, False),
        ("not_null", "b", 5, 0, True),
        ("unique", "a", 5, 2, False),
        ("unique", "a,b", 5, 1, False),
    )
    assert rows(check_constraints(df.limit(0), ["a"])) == to_multiset(
        ("not_null", "a", 0, 0, True)
    )


def test_bulk_delta_takes_ignored_columns_from_same_row(either):
    schema = "n BIGINT, place BIGINT, folder STRING, file STRING"
    new_rows = [(None, 1, "a", None), (None, 2, None, "a"), (None, None, "b", "b")]
    current_df = create_df(
        either, schema, *new_rows, (1, 1, "a", "a"), (2, None, None, None)
    )
    previous_df = create_df(either, schema, (1, 9, "z", "z"), (3, 9, "z", "z"))
    delta_rows = rows(
        snapshots.bulk_delta(current_df, previous_df, ["place", "folder", "file"])
    )
    assert delta_rows in [to_multiset(row, (2, None, None, None)) for row in new_rows]
