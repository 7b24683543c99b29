"""Text classification models and operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import Any, Protocol

import pandas as pd
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    pandas_udf,
    posexplode,
    struct,
    transform,
)

from layerflow.functions.basic import collection_literal, dictionary
from layerflow.functions.labels import argmax_class, decode_label, mask_class
from layerflow.functions.text import tokens
from layerflow.operators.columns import get_max_value, other_columns, with_column_once
from layerflow.operators.ordering import ROW_ID, top_n_per_group, with_row_ids
from layerflow.operators.skew import LookupTable
from layerflow.schemas import LABEL, LABELS

INLINE_TOKENS_SETTING = "spark.layerflow.inlineTokens"

_DEFAULT_INLINE_TOKENS = 20_000
_WEIGHTS_SCHEMA = "token STRING, class_index INT, weight BIGINT"


class Classifier(Protocol):
    """Interface for models that predict a zero-based index into ``labels`` for each text."""

    labels: Sequence[str]

    def predict(self, df: DataFrame, text_column: str, words: Column) -> DataFrame:
        """Predict ``class_index`` from the text column or its tokens, treating null as empty."""


class TokenModel:
    """A linear classifier: each token occurrence adds integer weights to the class scores.

    Models with up to ``spark.layerflow.inlineTokens`` tokens are inlined into the query plan, which
    avoids a shuffle and supports streaming. Larger models join the weights table to the tokens.
    """

    def __init__(self, weights: DataFrame, labels: Sequence[str] = LABELS) -> None:
        """``weights`` has the columns ``token`` (upper case), ``class_index`` and ``weight``."""
        self.weights = weights.select("token", "class_index", "weight")
        self.labels = tuple(labels)

    @classmethod
    def of_version(
        cls,
        versions: DataFrame,
        version: int | None = None,
        labels: Sequence[str] = LABELS,
    ) -> TokenModel:
        """Load one ``model_version`` from a versioned weights table, defaulting to the latest."""
        if version is None:
            version = get_max_value(versions, "model_version")
        elif versions.where(col("model_version") == version).isEmpty():
            raise LookupError(f"there is no model version {version}")
        return cls(versions.where(col("model_version") == lit(version)), labels)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TokenModel:
        """Load a model written by ``save``."""
        labels = (
            spark.read.schema("labels ARRAY<STRING>")
            .parquet(f"{path}/labels")
            .first()[0]
        )
        return cls(
            spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{path}/weights"), labels
        )

    def save(self, path: str) -> TokenModel:
        """Write the weights, then the ordered labels, to a new folder; return the saved model."""
        spark = self.weights.sparkSession
        self.weights.write.parquet(f"{path}/weights")
        labels_df = spark.range(1, numPartitions=1).select(
            lit(list(self.labels)).alias("labels")
        )
        labels_df.write.parquet(f"{path}/labels")
        return self.load(spark, path)

    def predict(self, df: DataFrame, text_column: str, words: Column) -> DataFrame:
        """Add ``class_index``, the highest-scoring class, breaking ties by lowest index."""
        scored = self.score(df, words)
        return scored.withColumn("class_index", argmax_class("scores")).drop("scores")

    def score(self, df: DataFrame, words: Column) -> DataFrame:
        """Add ``scores``, the sum of weights per class over the token array ``words``."""
        if self._inline is None:
            return self._score_by_join(df, words)
        get_weights = dictionary(
            {row[0]: row[1:] for row in self._inline}, "array<bigint>"
        )
        matched = with_column_once(
            df, "_hits", array_compact(transform(words, get_weights))
        )
        scores_sql = ", ".join(
            f"aggregate(_hits, 0L, (total, weights) -> total + weights[{index}])"
            for index in range(len(self.labels))
        )
        return with_column_once(matched, "scores", expr(f"array({scores_sql})")).drop(
            "_hits"
        )

    @cached_property
    def _per_token(self) -> DataFrame:
        """The weights pivoted to one row per token and one column per class."""
        columns = [
            expr(f"sum(IF(class_index = {index}, weight, 0)) AS _weight_{index}")
            for index in range(len(self.labels))
        ]
        return self.weights.groupBy("token").agg(*columns)

    @cached_property
    def _inline(self) -> list | None:
        conf = self.weights.sparkSession.conf
        limit = int(conf.get(INLINE_TOKENS_SETTING, str(_DEFAULT_INLINE_TOKENS)))
        rows = self._per_token.take(limit + 1)
        return rows if len(rows) <= limit else None

    def _score_by_join(self, df: DataFrame, words: Column) -> DataFrame:
        if df.isStreaming:
            raise ValueError(
                "this model is too large to inline; apply it inside foreachBatch"
            )
        df_with_ids = with_row_ids(df)
        scores = sum_weights(df_with_ids, [ROW_ID], words, self._per_token)
        return df_with_ids.join(scores, ROW_ID).drop(ROW_ID)


class PipelineClassifier:
    """A fitted MLlib pipeline that maps raw ``text`` to a class index in ``prediction``."""

    def __init__(self, pipeline: Transformer, labels: Sequence[str] = LABELS) -> None:
        self.pipeline = pipeline
        self.labels = tuple(labels)

    @classmethod
    def load(cls, path: str, labels: Sequence[str] = LABELS) -> PipelineClassifier:
        """Load a saved ``PipelineModel`` with arbitrary stages."""
        return cls(PipelineModel.load(path), labels)

    def predict(self, df: DataFrame, text_column: str, words: Column) -> DataFrame:
        """Add ``class_index``, dropping the pipeline's intermediate columns."""
        inputs = df.select(
            struct("*").alias("_row"), coalesce(text_column, lit("")).alias("text")
        )
        predictions = self.pipeline.transform(inputs)
        return predictions.select(
            "_row.*", col("prediction").cast("int").alias("class_index")
        )


class PythonClassifier:
    """An adapter for Python models (e.g. pickled) whose ``predict(texts)`` returns class indices.

    ``load`` runs once per task on the executors, and the model receives whole Arrow batches.
    """

    def __init__(self, load: Callable[[], Any], labels: Sequence[str] = LABELS) -> None:
        self.load = load
        self.labels = tuple(labels)

    def predict(self, df: DataFrame, text_column: str, words: Column) -> DataFrame:
        """Add ``class_index``."""
        load_model = self.load

        @pandas_udf("int")
        def predict_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load_model()
            for texts in batches:
                yield pd.Series(model.predict(texts.fillna("").tolist()), dtype="int32")

        return df.withColumn("class_index", predict_batches(text_column))


def classify_texts(
    df: DataFrame,
    model: Classifier,
    text_column: str = "text",
    output: str = LABEL,
    words: Column | None = None,
) -> DataFrame:
    """Add the predicted label to every row of a batch or streaming DataFrame.

    If the text is already tokenized, pass the tokens as ``words`` to reuse them.
    """
    predictions = model.predict(
        df, text_column, tokens(text_column) if words is None else words
    )
    label = decode_label("class_index", model.labels)
    return predictions.withColumn(output, label).drop("class_index")


def sum_weights(
    texts: DataFrame,
    keys: Sequence[str],
    words: Column,
    weights: DataFrame,
    matching: Sequence[str] = (),
) -> DataFrame:
    """Sum each weight column over each text's tokens, returning ``keys`` and a ``scores`` array.

    ``weights`` is joined on ``token`` and on the subset of ``keys`` listed in ``matching``.
    """
    join_keys = [*matching, "token"]
    columns = [*keys, explode_outer(words).alias("token")]
    # Detect skewed tokens from a 1% sample to avoid tokenizing every text twice.
    sample = texts.sample(0.01, seed=0).select(*columns)
    weighted = LookupTable(weights, join_keys).join(
        texts.select(*columns), sample_from=sample
    )
    sums = [coalesce(F.sum(name), lit(0)) for name in other_columns(weights, join_keys)]
    return weighted.groupBy(*keys).agg(array(*sums).alias("scores"))


def select_least_confident(
    texts: DataFrame, model: TokenModel, count: int
) -> DataFrame:
    """Return the ``count`` ids per predicted label with the smallest margin over the runner-up."""
    margins = (
        model.score(texts.select("id", "text"), tokens("text"))
        .withColumn("_winner", argmax_class("scores"))
        .withColumn("_others", mask_class("scores", "_winner"))
        .select(
            decode_label("_winner", model.labels).alias("label"),
            "id",
            decode_label(argmax_class("_others"), model.labels).alias("runner_up"),
            (array_max("scores") - array_max("_others")).alias("margin"),
        )
    )
    return top_n_per_group(margins, ["label"], ["margin", "id"], count)


def version_drift(
    texts: DataFrame, versions: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Count texts by old and new predicted label for each pair of consecutive model versions.

    Each text is tokenized once and scored against all versions in a single pass.
    """
    version_ids = sorted(
        row[0] for row in versions.select("model_version").distinct().collect()
    ) or [0]
    position = (
        array_position(
            collection_literal(version_ids, "array<int>"), col("model_version")
        )
        - 1
    )
    combined_weights = versions.where(
        col("class_index").between(0, len(labels) - 1)
    ).withColumn("class_index", position * len(labels) + col("class_index"))
    combined_model = TokenModel(combined_weights, list(labels) * len(version_ids))
    scored = combined_model.score(texts.select("text"), tokens("text"))

    def predict_label(version_index: Column) -> Column:
        scores = F.slice("scores", version_index * len(labels) + 1, len(labels))
        return decode_label(argmax_class(scores), labels)

    next_versions = posexplode(collection_literal(version_ids[1:], "array<int>")).alias(
        "_at", "model_version"
    )
    counts = (
        scored.select("scores", next_versions)
        .groupBy(
            "model_version",
            predict_label(col("_at")).alias("old_label"),
            predict_label(col("_at") + 1).alias("new_label"),
        )
        .agg(F.count("*").alias("texts"))
    )
    total_texts = F.sum("texts").over(Window.partitionBy("model_version"))
    return counts.withColumn("share", col("texts") / total_texts)
