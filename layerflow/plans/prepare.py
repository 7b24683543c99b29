"""Cleaning and enrichment jobs that prepare a load for merging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from layerflow.functions.text import tokens
from layerflow.operators.classify import Classifier, classify_texts
from layerflow.operators.clean import clean_entities, clean_texts
from layerflow.operators.columns import with_column_once
from layerflow.operators.mentions import NameMatcher
from layerflow.operators.snapshots import RUN
from layerflow.plans.tables import (
    CLEAN_ENTITIES,
    CLEAN_MENTIONS,
    CLEAN_TEXTS,
    ENRICHED_TEXTS,
)
from layerflow.sources.warehouse import Transaction


def write_clean_entities(step: Transaction, name_lists: DataFrame) -> DataFrame:
    """Overwrite the clean entities table from full name lists, deduplicated per run.

    Full lists are required because cleaning only the delta would drop previously loaded names.
    """
    return step.replace(CLEAN_ENTITIES, clean_entities(name_lists, per=[RUN])).rows


def write_clean_texts(step: Transaction, deltas: DataFrame) -> DataFrame:
    """Overwrite the clean texts table from the given deltas, deduplicated per run."""
    return step.replace(CLEAN_TEXTS, clean_texts(deltas, per=[RUN])).rows


def enrich_texts(
    step: Transaction, texts: DataFrame, names: DataFrame, model: Classifier
) -> DataFrame:
    """Add a label, ``mentioned`` and per-name flags to each text; overwrite the enriched table."""
    matcher = NameMatcher(names)
    tokens_col = col("_tokens")
    tokenized = with_column_once(texts, "_tokens", tokens("text"))
    labelled = classify_texts(tokenized, model, words=tokens_col)
    enriched = matcher.with_mentioned(labelled, tokens_col).drop("_tokens")
    return step.replace(ENRICHED_TEXTS, matcher.with_flags(enriched)).rows


def write_clean_mentions(step: Transaction, enriched: DataFrame) -> None:
    """Overwrite the long-format clean mentions table with one row per text and mentioned name."""
    step.replace(
        CLEAN_MENTIONS, enriched.select("id", explode("mentioned").alias("name"))
    )
