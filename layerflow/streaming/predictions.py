"""Streaming prediction service that scores requests and writes replies to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from layerflow.functions.documents import parse_json_object
from layerflow.operators.classify import Classifier, classify_texts
from layerflow.operators.columns import with_column_once
from layerflow.plans.tables import LABELLED_TEXTS, REPLIES
from layerflow.sources.warehouse import Transaction
from layerflow.streaming.runner import get_duplicate_candidates


def label_texts(step: Transaction, texts: DataFrame, model: Classifier) -> None:
    """Classify a micro-batch of texts and append the results. Supports models of any size."""
    step.append(LABELLED_TEXTS, classify_texts(texts, model))


def score_requests(requests: DataFrame, model: Classifier) -> DataFrame:
    """Return the ``status`` and predicted ``label`` of each request.

    A valid request body is a JSON object with a string ``text`` field.
    """
    text = parse_json_object("body", StructType().add("text", "string"))["text"]
    parsed_df = with_column_once(requests, "text", text).select("request_id", "text")
    is_valid = col("text").isNotNull()
    return classify_texts(parsed_df, model, output="label").select(
        "request_id",
        when(is_valid, "ok").otherwise("invalid").alias("status"),
        when(is_valid, col("label")).alias("label"),
    )


def answer_requests(step: Transaction, requests: DataFrame, model: Classifier) -> None:
    """Deduplicate a micro-batch by request ID and append a reply for each unanswered request."""
    pending_df = requests.select("request_id", "body").dropDuplicates(["request_id"])
    if step.exists(REPLIES):
        # Request IDs mostly increase, so a range filter skips the files of older replies.
        id_range = requests.agg(F.min("request_id"), F.max("request_id")).first()
        replies_in_range_df = step.read(REPLIES).filter(
            col("request_id").between(*id_range)
        )
        answered_df = get_duplicate_candidates(
            replies_in_range_df, requests, ["request_id"]
        )
        pending_df = pending_df.join(answered_df, "request_id", "left_anti")
    step.append(REPLIES, score_requests(pending_df, model))
