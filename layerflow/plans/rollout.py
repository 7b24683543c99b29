"""Jobs that apply a new classifier to the stored texts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from layerflow.functions.labels import argmax_class, decode_label
from layerflow.functions.text import tokens
from layerflow.operators.classify import Classifier, TokenModel, classify_texts
from layerflow.operators.columns import with_column_once
from layerflow.operators.mentions import NameMatcher, count_matches
from layerflow.operators.training import confidence
from layerflow.plans.dimension import load_dimension
from layerflow.plans.store import overwrite_labels
from layerflow.plans.tables import MENTIONS, PREDICTIONS, TEXT_STORE
from layerflow.schemas import LABEL
from layerflow.session import cached, run_in_parallel
from layerflow.sources.warehouse import Transaction, Warehouse

RESCORE_JOB = "rescore"
RELABEL_JOB = "relabel"


def rescore(
    warehouse: Warehouse,
    model: Classifier,
    names: DataFrame,
    run_id: int,
    run_time: datetime,
) -> None:
    """Reclassify all stored texts, rebuild mentions and version label changes in the dimension."""

    def run_job(step: Transaction) -> None:
        tokens_col = col("_tokens")
        tokenized = with_column_once(step.read(TEXT_STORE), "_tokens", tokens("text"))
        labelled = classify_texts(
            tokenized, model, output="new_label", words=tokens_col
        )
        with cached(
            NameMatcher(names).with_matches(labelled, tokens_col).drop("_tokens")
        ) as rescored:
            matches = rescored.select("id", explode("matches").alias("name"))
            run_in_parallel(
                step.spark,
                lambda: overwrite_labels(step, rescored, run_id),
                lambda: step.replace(MENTIONS, count_matches(matches)),
            )
        load_dimension(step)

    warehouse.run_once(RESCORE_JOB, run_id, run_job, run_time)


def relabel_with_confidence(
    warehouse: Warehouse, model: TokenModel, run_id: int, run_time: datetime
) -> None:
    """Relabel the text store with a fitted model and save each prediction with its probability.

    Label changes go to the change feed and reach the dimension when its job next consumes it.
    """

    def run_job(step: Transaction) -> None:
        predictions = (
            model.score(step.read(TEXT_STORE), tokens("text"))
            .withColumn("old_label", col(LABEL))
            .withColumn("new_label", decode_label(argmax_class("scores"), model.labels))
            .withColumn("confidence", confidence("scores"))
            .withColumn("changed", ~col("old_label").eqNullSafe(col("new_label")))
            .drop("scores")
        )
        with cached(predictions):
            run_in_parallel(
                step.spark,
                lambda: overwrite_labels(step, predictions, run_id),
                lambda: step.replace(PREDICTIONS, predictions),
            )

    warehouse.run_once(RELABEL_JOB, run_id, run_job, run_time)
