"""Test report and data quality queries on small synthetic tables against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from layerflow.queries.catalogue import all_queries
from layerflow.queries.dimension import AS_OF_TIME
from layerflow.queries.inputs import RUN_TIME
from layerflow.schemas import INPUT_SCHEMAS
from tests.compare import to_multiset, rows
from tests.frames import create_arrow_table

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
# This timestamp falls on a day, week and month boundary.
MONDAY = datetime(2024, 4, 1)
SUNDAY = MONDAY - TICK
MARCH = date(2024, 3, 1)
LAST_WEEK = date(2024, 3, 25)
MAR_31 = SUNDAY.date()
APR_1 = MONDAY.date()
CREATED_AT = datetime(2024, 1, 1)
AUDIT_VALUES = (CREATED_AT, "file")


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that writes input tables to Parquet, runs a query and returns its rows."""

    def run_query(query_name, **tables):
        for table_name, records in tables.items():
            path = tmp_path / f"{table_name}.parquet"
            pq.write_table(create_arrow_table(records, INPUT_SCHEMAS[table_name]), path)
        return rows(all_queries()[query_name](spark, str(tmp_path)))

    return run_query


def export(*readings):
    """Build readership rows, adding duplicates and invalid readings that reports must exclude."""
    invalid = [
        (None, MONDAY, 9),
        ("a", None, 9),
        ("a", MONDAY + HOUR, None),
        ("a", CREATED_AT, -1),
    ]
    return [
        (ts, readers, text_id, index)
        for text_id, ts, readers in [*readings, *invalid]
        for index in (0, 1)
    ]


def create_version_row(
    surrogate_key, text_id, label="got", is_current=True, start=CREATED_AT, text="t"
):
    return surrogate_key, text_id, text, label, start, is_current


def stored(text_id, text="t", label="got"):
    return text_id, text, *AUDIT_VALUES, label


def change(batch_id, text_id, label, action, is_update=True):
    return batch_id, *stored(text_id, label=label), action, is_update, CREATED_AT


def loaded(*records):
    return [(*row, *AUDIT_VALUES) for row in records]


# Text "a" has two current versions, so the higher surrogate key is used. Text "c" has none.
LABELLED_VERSIONS = [
    create_version_row(1, "a", "got"),
    create_version_row(2, "a", "hp"),
    create_version_row(3, "b", "hp"),
]
LABELLED_VERSIONS += [
    create_version_row(4, "b", "lotr", False),
    create_version_row(5, "c", "got", None),
]

# Model version 7 changes the predicted label for RING from lotr to hp.
WEIGHTS = [(2, "RING", 1, 2), (7, "RING", 1, 2), (7, "RING", 2, 3), (7, "ELF", 1, 1)]


def test_rollup_aggregates_readership_at_each_level(answer):
    reads = export(
        ("a", SUNDAY, 1), ("a", MONDAY, 2), ("b", MONDAY, 0), ("c", MONDAY, 8)
    )
    assert answer(
        "universe_readership_rollup", readership=reads, dim_text=LABELLED_VERSIONS
    ) == to_multiset(
        ("day", "hp", MARCH, MAR_31, 1, 1, 1),
        ("day", "hp", APR_1, APR_1, 2, 2, 2),
        ("day", "unknown", APR_1, APR_1, 1, 8, 1),
        ("month", "hp", MARCH, None, 1, 1, 1),
        ("month", "hp", APR_1, None, 2, 2, 2),
        ("month", "unknown", APR_1, None, 1, 8, 1),
        ("universe", "hp", None, None, 3, 3, 2),
        ("universe", "unknown", None, None, 1, 8, 1),
        ("all", None, None, None, 4, 11, 3),
    )


def test_weekly_top_texts_break_ties_by_id_and_compute_share_over_all_texts(answer):
    tied_reads = [(text_id, MONDAY, 1) for text_id in "defghijklmn"]
    reads = export(*tied_reads, ("z", MONDAY, 5), ("a", SUNDAY, 0))
    assert answer(
        "top_texts_weekly", readership=reads, dim_text=LABELLED_VERSIONS
    ) == to_multiset(
        ("hp", LAST_WEEK, 1, "a", 0, None),
        ("unknown", APR_1, 1, "z", 5, 5 / 16),
        *[
            ("unknown", APR_1, rank, text_id, 1, 1 / 16)
            for rank, text_id in enumerate("defghijkl", 2)
        ],
    )


def test_trends_compare_with_previous_calendar_day(answer):
    reads = export(
        ("a", SUNDAY, 2),
        ("a", MONDAY, 5),
        ("a", MONDAY + DAY, 5),
        ("B", MONDAY, 3),
        ("B", MONDAY + 2 * DAY, 1),
    )
    assert answer("trending_texts", readership=reads) == to_multiset(
        (MAR_31, 1, "a", 2, 0, 2),
        (APR_1, 1, "B", 3, 0, 3),
        (APR_1, 2, "a", 5, 2, 3),
        (date(2024, 4, 3), 1, "B", 1, 0, 1),
    )


def test_gaps_span_missing_hourly_buckets(answer):
    reads = export(
        *[("a", ts, 0) for ts in (SUNDAY, MONDAY + 2 * HOUR, SUNDAY + 4 * HOUR)]
    )
    assert answer("readership_gaps", readership=reads) == to_multiset(
        ("a", MONDAY, MONDAY + 2 * HOUR, 2)
    )


def test_week_profile_has_exact_medians(answer):
    reads = export(
        *[("a", MONDAY, readers) for readers in (1, 2, 5, 7)],
        *[
            (text_id, SUNDAY, readers)
            for text_id, readers in [("a", 1), ("b", 1), ("b", 3), ("c", 0)]
        ],
    )
    assert answer(
        "readership_week_profile", readership=reads, dim_text=LABELLED_VERSIONS
    ) == to_multiset(
        ("hp", 1, 0, 4, 15, 3.5, 0.75),
        ("hp", 7, 23, 3, 5, 1.0, 0.25),
        ("unknown", 7, 23, 1, 0, 0.0, None),
    )


def test_as_of_includes_cutoff_and_detects_reverted_label_changes(answer):
    dim = [
        create_version_row(surrogate_key, "a", "hp", False, AS_OF_TIME)
        for surrogate_key in (1, 2)
    ]
    dim += [
        create_version_row(3, "a", "got", start=AS_OF_TIME + TICK),
        create_version_row(4, "a", "hp", start=MONDAY),
    ]
    dim += [
        create_version_row(9, "b", text=None),
        create_version_row(5, "b", start=MONDAY),
    ]
    dim += [create_version_row(6, "c", start=AS_OF_TIME + TICK)]
    assert answer("dim_text_as_of", dim_text=dim) == to_multiset(
        ("a", 2, "t", "hp", AS_OF_TIME, True), ("b", 9, None, "got", CREATED_AT, False)
    )


def test_intervals_are_ordered_by_start_time_then_surrogate_key(answer):
    dim = [
        create_version_row(1, "a", "hp", start=MONDAY),
        create_version_row(3, "a", "lotr"),
        create_version_row(2, "a"),
    ]
    assert answer("dim_text_intervals", dim_text=dim) == to_multiset(
        (2, "a", 1, "got", None, CREATED_AT, CREATED_AT),
        (3, "a", 2, "lotr", "got", CREATED_AT, MONDAY),
        (1, "a", 3, "hp", "lotr", MONDAY, None),
    )


def test_reconciliation_reports_first_failed_check(answer):
    store = [stored("a"), stored("b", "other", None), stored("c"), stored("d")]
    store += [stored("e", None), stored("f", None)]
    dim = [
        *LABELLED_VERSIONS,
        create_version_row(6, "e"),
        create_version_row(7, "f", text=None),
        create_version_row(8, "g"),
    ]
    assert answer("store_dim_reconcile", text_store=store, dim_text=dim) == to_multiset(
        ("a", "several_current", 2, "got", "hp"),
        ("b", "label_differs", 1, None, "hp"),
        ("c", "no_current", 0, "got", None),
        ("d", "not_in_dimension", 0, "got", None),
        ("e", "text_differs", 1, "got", "got"),
        ("f", "ok", 1, "got", "got"),
        ("g", "not_in_store", 1, None, "got"),
    )


def test_orphan_reads_report_first_matching_reason_and_min_duplicate_id(answer):
    reads = export(*[(text_id, MONDAY, 2) for text_id in "acdeA"], ("d", SUNDAY, 3))
    loads = loaded((1, "b", "x"), (2, "a", " x"), (1, "c", "x"), (3, "d", "x\n"))
    loads += loaded((1, "a", " "), (1, "e", ""), (1, "e", None), (1, "b", None))
    assert answer(
        "orphan_reads", readership=reads, dim_text=LABELLED_VERSIONS, text_loads=loads
    ) == to_multiset(
        ("c", "no_current_version", "a", 1, 2),
        ("d", "duplicate_text", "a", 2, 5),
        ("e", "not_loaded", None, 1, 2),
        ("A", "unknown", None, 1, 2),
    )


def test_transitions_count_each_update_once(answer):
    changes = [change(1, text_id, "got", "DELETE") for text_id in "aab"]
    changes += [change(1, text_id, "hp", "INSERT") for text_id in "aab"]
    changes += [change(1, "c", "hp", "INSERT"), change(1, "d", "hp", "DELETE")]
    changes += [change(1, "e", "hp", "DELETE"), change(1, "e", None, "INSERT")]
    changes += [change(2, "f", "hp", "INSERT", is_update=False)]
    assert answer("label_transitions", text_changes=changes) == to_multiset(
        (1, "got", "hp", 2, 0.5), (1, None, "hp", 1, 0.25), (1, "hp", None, 1, 0.25)
    )


def test_load_profile_distinguishes_null_from_empty_and_skips_missing_runs(answer):
    entity_loads = loaded(
        (1, None), (1, None), (4, "a"), (4, "a"), (4, "A"), (4, "a "), (4, "")
    )
    tables = {
        "read_loads": [],
        "text_loads": loaded((2, None, "")),
        "entity_loads": entity_loads,
    }
    assert answer("load_profile", **tables) == to_multiset(
        ("texts", 2, "id", 1, 1, 0, None),
        ("texts", 2, "text", 1, 0, 1, None),
        ("entities", 1, "name", 2, 2, 0, None),
        ("entities", 4, "name", 5, 0, 4, 2.5),
    )


def test_previews_keep_duplicates_and_sort_nulls_last(answer):
    preview_rows = [
        (CREATED_AT, 5, "B", 0),
        (CREATED_AT, 1, "a", 0),
        (CREATED_AT, None, "a", 0),
        (CREATED_AT, 0, None, 0),
    ]
    preview_rows += [(MONDAY, 0, "a", None)] * 16
    reads = [(None, 0, "A", 0), *reversed(preview_rows)]
    assert answer("preview", readership=reads) == to_multiset(*preview_rows)
    loads = loaded(*[(1, *row) for row in reads], (2, *reads[0]))
    assert answer("load_preview", read_loads=loads) == to_multiset(
        *[
            (1, row_number, ts, text_id, readers, index)
            for row_number, (ts, readers, text_id, index) in enumerate(preview_rows, 1)
        ],
        (2, 1, None, "A", 0, 0),
    )


def test_validation_reports_first_failed_rule(answer):
    valid_id = "a" * 40
    status_by_reading = {
        (None, CREATED_AT, -1): "missing_key",
        ("x", None, 1): "missing_key",
        (valid_id.upper(), CREATED_AT, -1): "bad_id",
        (valid_id + "\n", CREATED_AT, 1): "bad_id",
        (valid_id, CREATED_AT, None): "bad_readers",
        (valid_id, CREATED_AT, -1): "bad_readers",
        (valid_id, CREATED_AT, 0): "ok",
        (valid_id, MONDAY, 0): "conflict",
        (valid_id, MONDAY, 1): "conflict",
    }
    reads = [
        (ts, readers, text_id, index)
        for text_id, ts, readers in status_by_reading
        for index in (0, None)
    ]
    expected = [(*reading, 2, status) for reading, status in status_by_reading.items()]
    assert answer("reads_validate", readership=reads) == to_multiset(*expected)


def test_audit_flags_are_false_for_null_values(answer):
    empty_sha1 = "da39a3ee5e6b4b0d3255bfef95601890afd80709"
    abc_sha1 = "a9993e364706816aba3e25717850c26c9cd0d89d"
    files = [
        (empty_sha1, "", f"{empty_sha1}.json"),
        ("a", None, "x/a.json"),
        (None, "abc", "a.json/"),
    ]
    loads = [
        (1, text_id, text, ts, path)
        for text_id, text, path in files
        for ts in (CREATED_AT, MONDAY)
    ]
    assert answer("content_hash_audit", text_loads=loads) == to_multiset(
        (1, empty_sha1, f"{empty_sha1}.json", empty_sha1, True, True),
        (1, "a", "x/a.json", None, False, True),
        (1, None, "a.json/", abc_sha1, False, False),
    )


def test_drift_compares_each_model_version_with_previous(answer):
    store = [
        stored(*pair) for pair in zip("abcd", ["ring", "Ring, elf", "rings", None])
    ]
    assert answer(
        "model_version_drift", text_store=store, model_weights=WEIGHTS
    ) == to_multiset(
        (7, "lotr", "hp", 1, 0.25),
        (7, "lotr", "lotr", 1, 0.25),
        (7, "got", "got", 2, 0.5),
    )


def test_uncertain_labels_are_ranked_by_margin_then_id(answer):
    store = [
        stored(*pair) for pair in zip("abcd", ["ring ring", "ring", "elf", "elf ring"])
    ]
    store += [stored(f"{i:02}", None) for i in range(1, 52)]
    assert answer(
        "uncertain_labels", text_store=store, model_weights=WEIGHTS
    ) == to_multiset(
        ("hp", 1, "b", "lotr", 1),
        ("hp", 2, "a", "lotr", 2),
        ("lotr", 1, "d", "hp", 0),
        ("lotr", 2, "c", "got", 1),
        *[("got", rank, f"{rank:02}", "lotr", 0) for rank in range(1, 51)],
    )


def test_entity_readership_counts_each_reading_once_per_mentioned_entity(answer):
    assert answer(
        "entity_readership",
        entity_loads=loaded((1, "Snow"), (2, " jon"), (2, "Jon Snow"), (2, None)),
        text_store=[
            stored("a", "Jon-snow, Jon!"),
            stored("b", "Jon"),
            stored("c", "Jonas"),
        ],
        readership=export(
            ("a", SUNDAY, 1), *[(text_id, MONDAY, 2) for text_id in "abcd"]
        ),
    ) == to_multiset(
        ("JON", LAST_WEEK, 1, 1),
        ("JON", APR_1, 4, 2),
        ("JON SNOW", LAST_WEEK, 1, 1),
        ("JON SNOW", APR_1, 2, 1),
    )


def test_universe_affinity_breaks_ties_by_label_order(answer):
    store = [stored("a", "Jon Jon", "hp"), stored("b", "Jon", "lotr")]
    store += [stored("c", "Jon Sam", None), stored("d", "Jon", "GOT")]
    entity_loads = loaded((1, "Jon"), (1, "Sam"), (1, " "))
    assert answer(
        "entity_universe_affinity", text_store=store, entity_loads=entity_loads
    ) == to_multiset(
        ("JON", 4, 0, 1, 1, "lotr", 0.25),
        ("SAM", 1, 0, 0, 0, None, None),
        ("", 0, 0, 0, 0, None, None),
    )


def test_snapshot_change_feed_emits_inserts_updates_and_deletes(answer):
    loads = loaded(
        (1, "a", "y"), (1, "a", "x"), (1, "a", None), (1, "b", None), (1, None, "n")
    )
    loads += loaded((3, "a", "x "), (3, "b", None), (4, None, "n"))
    assert answer("snapshot_change_feed", text_loads=loads) == to_multiset(
        (1, "a", "INSERT", False, "x"),
        (1, "b", "INSERT", False, None),
        (3, "a", "DELETE", True, "x"),
        (3, "a", "INSERT", True, "x "),
        (4, "a", "DELETE", False, "x "),
        (4, "b", "DELETE", False, None),
    )


def test_scd2_expires_or_adds_versions_only_for_labelled_net_inserts(answer):
    changes = [change(1, "a", "lotr", "INSERT"), change(1, "b", "hp", "DELETE")]
    changes += [change(1, "c", None, "INSERT"), change(1, "new", "got", "INSERT")]
    changes += [change(2, "new", "hp", "INSERT"), change(1, "gone", "hp", "INSERT")]
    changes += [change(2, "gone", "hp", "DELETE")]
    expected_after_expiry = [
        create_version_row(1, "a", "got", False),
        create_version_row(2, "a", "hp", False),
        *LABELLED_VERSIONS[2:],
    ]
    assert answer(
        "scd2_expire", dim_text=LABELLED_VERSIONS, text_changes=changes
    ) == to_multiset(*expected_after_expiry)
    assert answer("scd2_insert_new") == to_multiset(
        *LABELLED_VERSIONS, create_version_row(6, "new", "hp", start=RUN_TIME)
    )
