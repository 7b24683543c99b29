"""Delivery reconciliation: why each file is skipped, or how it would change the text store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from layerflow.functions.hashing import comparison_key
from layerflow.functions.text import strip_whitespace
from layerflow.operators.classify import Classifier, classify_texts
from layerflow.operators.skew import LookupTable
from layerflow.plans.loads import previous_load
from layerflow.plans.tables import DELIVERY_ACCOUNT, TEXT_STORE, TEXTS
from layerflow.schemas import LABEL, TEXTS_SCHEMA
from layerflow.session import materialize
from layerflow.sources.files import parse_documents, scan_files
from layerflow.sources.warehouse import Transaction


def reconcile_delivery(
    step: Transaction, delivery_path: str, model: Classifier
) -> DataFrame:
    """Write and return the ``outcome`` each file would have in a run against the current tables.

    A skipped file gets the first reason that applies: ``name_list``, ``ignored``, ``corrupt``,
    ``incomplete``, ``already_loaded``, ``duplicate`` (of the file at ``kept_path``) or
    ``conflict`` (same id, different text). The remaining files are classified and reported as
    ``inserted``, ``relabelled`` or ``same_label``. Texts are compared by hash.
    """
    path = col("file_path")
    outcome = col("outcome")
    skip_reason = (
        when(path.endswith(".txt"), "name_list")
        .when(~path.endswith(".json"), "ignored")
        .when(col("is_corrupt"), "corrupt")
        .when(isnull("id") | isnull("text"), "incomplete")
    )
    files = materialize(
        parse_documents(scan_files(step.spark, delivery_path, ""), TEXTS_SCHEMA).select(
            "file_path",
            "id",
            "text",
            comparison_key("text").alias("raw"),
            comparison_key(strip_whitespace("text")).alias("clean"),
            skip_reason.alias("outcome"),
        )
    )
    valid_files = files.filter(outcome.isNull())
    compared = _compare_with_baseline(
        valid_files.drop("text", "outcome"), previous_load(step, TEXTS)
    )

    upserts = valid_files.join(
        compared.filter(outcome.isNull()), "file_path", "left_semi"
    )
    stored_labels = step.read(TEXT_STORE).select("id", struct(LABEL).alias("stored"))
    action = (
        when(isnull("stored"), "inserted")
        .when(col("stored")[LABEL].eqNullSafe(col(LABEL)), "same_label")
        .otherwise("relabelled")
    )
    labelled = classify_texts(upserts.select("file_path", "id", "text"), model)
    report = labelled.join(stored_labels, "id", "left").select(
        path, action.alias("outcome"), LABEL
    )
    for outcomes in (files.select(path, outcome), compared):
        report = report.unionByName(
            outcomes.filter(outcome.isNotNull()), allowMissingColumns=True
        )
    return step.replace(DELIVERY_ACCOUNT, report).rows


def _compare_with_baseline(files: DataFrame, baseline: DataFrame) -> DataFrame:
    """Set ``outcome`` for already loaded, duplicate and conflicting files; null for the rest."""
    loaded = baseline.select(
        "id", comparison_key("text").alias("raw"), lit(True).alias("known")
    )
    files = materialize(LookupTable(loaded.distinct(), ["id", "raw"]).join(files))
    is_new = isnull("known")
    deduped = (
        files.filter(is_new)
        .groupBy("clean")
        .agg(F.min(struct("id", "file_path")).alias("f"))
    )
    deduped = materialize(
        deduped.select("clean", "f.id", col("f.file_path").alias("kept_path"))
    )
    counts_by_id = LookupTable(
        deduped.groupBy("id").agg(count("*").alias("texts")), ["id"]
    )
    deduped_with_counts = counts_by_id.join(deduped).drop("id")
    is_duplicate = is_new & (col("kept_path") != col("file_path"))
    outcome = (
        when(~is_new, "already_loaded")
        .when(is_duplicate, "duplicate")
        .when(col("texts") > 1, "conflict")
    )
    kept_path = when(is_duplicate, col("kept_path")).alias("kept_path")
    joined = LookupTable(deduped_with_counts, ["clean"]).join(files)
    return materialize(joined.select("file_path", outcome.alias("outcome"), kept_path))
