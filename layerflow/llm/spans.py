"""Column expressions for sorted arrays of half-open ``(start, end)`` spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    get,
    lit,
    struct,
    zip_with,
)

from layerflow.llm.documents import document_key
from layerflow.operators.skew import LookupTable

SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Join ``spans`` on the document key. Unmatched documents get an empty array."""
    joined = LookupTable(spans, ["key"]).join(docs.withColumn("key", document_key()))
    return joined.withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))


def span(start: Column, end: Column) -> Column:
    """Build a ``(start, end)`` span struct."""
    return struct(start.alias("start"), end.alias("end"))


def merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda s, i: coalesce(s["start"] > get(spans, i - 1)["end"], lit(True))
    )
    last_spans = F.filter(
        spans, lambda s, i: coalesce(s["end"] < get(spans, i + 1)["start"], lit(True))
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: span(first["start"], last["end"])
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def between(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return the segments outside the spans, each as ``slice_fn(1-based position, size)``."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    return zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))
