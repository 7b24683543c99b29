"""Surrogate key and attribute lookups from readings to the text dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
)

from layerflow.operators.dimensions import current_versions
from layerflow.operators.identity import compute_text_digests
from layerflow.operators.ordering import latest, add_window_measures
from layerflow.operators.skew import MaterializedLookupTable, LookupTable
from layerflow.schemas import LABEL

UNKNOWN_KEY = -1
UNKNOWN_LABEL = "unknown"


class CurrentKeyLookup:
    """A lookup of a dimension's current surrogate keys, reusable across loads."""

    def __init__(self, dim: DataFrame) -> None:
        current_keys = current_versions(dim, ["id"]).toDF("text_id", "text_sk")
        self._keys = MaterializedLookupTable(current_keys, ["text_id"])

    def attach(
        self, readings: DataFrame, sample_from: DataFrame | None = None, tasks: int = 1
    ) -> DataFrame:
        """Add ``text_sk`` as the first column, using -1 if the text has no current version.

        ``sample_from`` and ``tasks`` are passed to ``MaterializedLookupTable.join``.
        """
        joined = self._keys.join(readings, sample_from=sample_from, tasks=tasks)
        text_sk = coalesce("text_sk", lit(UNKNOWN_KEY)).alias("text_sk")
        return joined.select(text_sk, *readings.columns)


def fact_reads(readings: DataFrame, dim: DataFrame) -> DataFrame:
    """Add the current surrogate key of each reading's text, regardless of event time."""
    return CurrentKeyLookup(dim).attach(readings)


def with_current_label(
    df: DataFrame, dim: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add the label of the current version of each row's ``text_id``, or ``unknown``."""
    labelled = MaterializedLookupTable(_current_labels(dim), ["text_id"]).join(
        df, sample_from=sample_from
    )
    return labelled.fillna(UNKNOWN_LABEL, [LABEL])


def label_totals(totals: DataFrame, dim: DataFrame) -> DataFrame:
    """Add the current label to totals per text and period, which need no skew handling."""
    return totals.join(_current_labels(dim), "text_id", "left").fillna(
        UNKNOWN_LABEL, [LABEL]
    )


def with_version_as_of(
    readings: DataFrame,
    dim: DataFrame,
    attributes: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add the ``text_sk`` and attributes effective at each reading's event time (as-of join).

    Versions and readings are unioned and sorted per text, then versions are forward-filled.
    This avoids a range join, which would first pair every reading with every version of its text.
    """
    versions = dim.select(
        col("id").alias("text_id"),
        col("effective_from").alias("datetime"),
        struct("sk", *attributes).alias("_version"),
    )
    events = readings.unionByName(versions, allowMissingColumns=True)
    text_ids = (readings if sample_from is None else sample_from).select("text_id")
    filled = add_window_measures(
        events,
        ["text_id"],
        ["datetime", asc_nulls_last("_version.sk")],
        {"_in_force": latest("_version")},
        sample_from=text_ids.union(versions.select("text_id")),
    )
    return filled.filter(col("_version").isNull()).select(
        *readings.columns,
        coalesce("_in_force.sk", lit(UNKNOWN_KEY)).alias("text_sk"),
        *[f"_in_force.{name}" for name in attributes],
    )


def explain_orphans(
    read_texts: DataFrame, dim: DataFrame, text_loads: DataFrame
) -> DataFrame:
    """Return the texts that have readings but no current version, each with a ``reason``.

    ``read_texts`` has one row per ``text_id``. ``twin_id``, if set, is a current id that was
    delivered with the same text; deduplication keeps only one of the two.
    """
    dim_ids = dim.groupBy("id").agg((count_if("is_effective") > 0).alias("_current"))
    digests = compute_text_digests(text_loads)
    current_digests = LookupTable(dim_ids.filter("_current").select("id"), ["id"]).join(
        digests, "inner"
    )
    duplicate_lookup = LookupTable(
        current_digests.groupBy("digest").agg(F.min("id").alias("twin_id")), ["digest"]
    )
    loaded_ids = (
        duplicate_lookup.join(digests)
        .groupBy("id")
        .agg(F.min("twin_id").alias("twin_id"))
    )
    reason = (
        when(col("_current").isNotNull(), "no_current_version")
        .when(col("twin_id").isNotNull(), "duplicate_text")
        .when(col("_loaded"), "not_loaded")
        .otherwise("unknown")
    )
    return (
        read_texts.withColumn("id", col("text_id"))
        .join(dim_ids, "id", "left")
        .filter(~col("_current").eqNullSafe(True))
        .join(loaded_ids.withColumn("_loaded", lit(True)), "id", "left")
        .select(*read_texts.columns, reason.alias("reason"), "twin_id")
    )


def _current_labels(dim: DataFrame) -> DataFrame:
    return current_versions(dim, ["id"], [LABEL]).select(
        col("id").alias("text_id"), LABEL
    )
