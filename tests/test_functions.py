"""Tests comparing column expressions with Python's string, JSON, hash and date functions."""

from __future__ import annotations

import hashlib
import json
import sys
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from layerflow.functions import clock
from layerflow.functions.documents import parse_json_object
from layerflow.functions.hashing import content_hash, row_fingerprint
from layerflow.functions.labels import (
    argmax_class,
    decode_label,
    encode_label,
    mask_class,
)
from layerflow.functions.text import (
    WHITESPACE,
    split_lines,
    normalize_name,
    strip_whitespace,
    tokens,
)
from tests.frames import column, create_df

PADDED_TEXT_STRATEGY = st.text(
    st.sampled_from(WHITESPACE + "\u200b\ufeff\x00a\xdf\U0001f4d6"), max_size=8
)


def evaluate(spark, expression, values, data_type="STRING"):
    return [
        row[0]
        for row in column(spark, f"x {data_type}", values).select(expression).collect()
    ]


def test_whitespace_matches_python_isspace():
    assert WHITESPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


@settings(max_examples=15)
@given(texts=st.lists(PADDED_TEXT_STRATEGY | st.text(), min_size=20, max_size=60))
def test_strip_whitespace_matches_python_strip(spark, texts):
    assert evaluate(spark, strip_whitespace("x"), texts) == [
        text.strip() for text in texts
    ]


def test_normalize_name_uses_full_unicode_case_mapping(spark):
    names = [
        " stra\xdfe\t",
        "\ufb01n",
        "\u0131",
        "\u03bf\u03c2",
        "a  b",
        "\u200bx",
        "\u0149",
        "",
    ]
    expected = [name.strip().upper() for name in names]
    assert evaluate(spark, normalize_name("x"), [*names, None]) == [*expected, None]


def test_tokens_are_alphanumeric_sequences(spark):
    texts = ["Mr. O'Neil_2nd\u200bMa\xdf", "\xb2\u0438", " -- ", None]
    expected = [["MR", "O", "NEIL", "2ND", "MASS"], ["\xb2\u0418"], [], []]
    assert evaluate(spark, tokens("x"), texts) == expected


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ("", []),
        ("\n", [""]),
        ("a\r\n\r\nb", ["a", "", "b"]),
        ("a\r\r\n b \n", ["a", "", " b "]),
        ("\ufeff\ufeffa\n\ufeffb", ["\ufeffa", "\ufeffb"]),
        ("a\u2028b\x85c\x0c", ["a\u2028b\x85c\x0c"]),
    ],
)
def test_split_lines(spark, content, expected):
    assert evaluate(spark, split_lines("x"), [content]) == [expected]


def test_parse_json_object_returns_null_for_invalid_input(spark):
    # All of these documents are synthetic and intentionally invalid.
    invalid_documents = [
        *[
            "",
            " ",
            "null",
            "1",
            '"a"',
            "[]",
            '[{"text": "a"}]',
            '{"text": "a',
            '{"text": "a",}',
        ],
        *['{"text": "a"} x', "{}{}", "{},{}", "{}]", "{}}", '{}],"x":[{}', "\ufeff{}"],
        *[
            "{'text': 'a'}",
            '{text: "a"}',
            '{"x": NaN}',
            '{"x": 01}',
            '{"x": "\t"}',
            '{"x": "\\q"}',
        ],
        None,
    ]
    parsed = parse_json_object("x", StructType().add("text", "string"))
    assert evaluate(spark, parsed, invalid_documents) == [None] * len(invalid_documents)


def test_json_fields_with_mismatched_types_are_null(spark):
    values = ["", " a\n", "\U0001f4d6\\", "7", 7, 1.5, True, None, ["a"], {"text": "a"}]
    documents = [
        json.dumps({"x": {"text": "inner"}, "text": v, "Text": "?"}) for v in values
    ]
    parsed = parse_json_object("x", StructType().add("text", "string"))
    expected = [(value if isinstance(value, str) else None,) for value in values]
    assert (
        evaluate(spark, parsed, [f"\n {document}\r\n" for document in documents])
        == expected
    )


def test_parses_numeric_fields_and_ignores_duplicate_keys_outside_schema(spark):
    parsed = parse_json_object("x", StructType().add("pages", "long"))
    assert evaluate(spark, parsed, ['{"x": 1, "x": 2, "pages": 3}', "{}"]) == [
        (3,),
        (None,),
    ]


@pytest.mark.parametrize("algorithm", ["md5", "sha1", "sha256"])
def test_content_hash_uses_utf8_bytes(spark, algorithm):
    texts = ["", " Ma\xdf "]
    expected = [hashlib.new(algorithm, text.encode()).hexdigest() for text in texts]
    assert evaluate(spark, content_hash("x", algorithm), [*texts, None]) == [
        *expected,
        None,
    ]


def test_unknown_hash_algorithm_raises(spark):
    with pytest.raises(ValueError, match="crc"):
        content_hash("x", "crc")


def test_fingerprint_distinguishes_null_from_empty_string(spark):
    df = create_df(spark, "a BIGINT, b STRING", (0, "ab"), (None, ""), (None, None))
    expected = [
        hashlib.md5(serialized).hexdigest() for serialized in (b"=0|=ab", b"|=", b"|")
    ]
    assert [
        row[0] for row in df.select(row_fingerprint(["a", "b"])).collect()
    ] == expected


def test_encodes_and_decodes_labels(spark):
    labels = ["a", "b"]
    decoded = evaluate(spark, decode_label("x", labels), [0, 1, 2, -1, None], "INT")
    assert decoded == ["a", "b", None, None, None]
    assert evaluate(spark, encode_label("x", labels), ["a", "b", "A", None]) == [
        0,
        1,
        None,
        None,
    ]


def test_argmax_breaks_ties_by_lowest_class_index(spark):
    scores = [[0, 0, 0], [1, 5, 5], [-3, -2, -1]]
    runner_up = argmax_class(mask_class("x", argmax_class("x")))
    assert evaluate(spark, argmax_class("x"), scores, "ARRAY<BIGINT>") == [0, 1, 2]
    assert evaluate(spark, runner_up, scores, "ARRAY<BIGINT>") == [1, 2, 1]


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 59, 59, 7),
        datetime(1969, 12, 31, 23, 5),
    ],
)
def test_datetime_functions_ignore_session_time_zone(huge, moment):
    date_parts = struct(
        clock.epoch_micros("x"),
        clock.hour_start("x"),
        clock.week_start("x"),
        clock.iso_weekday("x"),
    )
    assert evaluate(huge, date_parts, [moment], "TIMESTAMP_NTZ") == [
        (
            (moment - datetime(1970, 1, 1)) // timedelta(microseconds=1),
            moment.replace(minute=0, second=0, microsecond=0),
            moment.date() - timedelta(days=moment.weekday()),
            moment.isoweekday(),
        )
    ]


def test_timestamp_literal_converts_aware_datetime_to_utc(huge):
    timestamp = datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert huge.range(1).select(clock.timestamp_literal(timestamp)).first()[
        0
    ] == datetime(2024, 1, 1)
