"""Training and evaluation of the text classifier.

The model is multinomial naive Bayes with uniform priors. Training is a single aggregation of token
counts, and produces a table of integer weights that any job can load as a ``TokenModel``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    conv,
    count_if,
    exp,
    explode,
    inline,
    lit,
    log,
    posexplode,
    rint,
    struct,
    substring,
    transform,
    try_divide,
)

from layerflow.functions.basic import ColumnOrName
from layerflow.functions.hashing import content_hash
from layerflow.functions.labels import argmax_class, decode_label, encode_label
from layerflow.functions.text import tokens
from layerflow.operators.classify import TokenModel, sum_weights
from layerflow.schemas import LABELS
from layerflow.session import materialize

# Weights are natural logs scaled to integers, so score sums are exact and order-independent.
WEIGHT_SCALE = 1000

# Additive smoothing: a pseudocount per token, distributed in proportion to class size.
SMOOTHING = 3.0


def filter_valid_examples(
    examples: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Return the examples with a non-null ``text`` and a known ``label``."""
    return examples.filter(col("text").isNotNull() & col("label").isin(*labels))


def hash_bucket(text: ColumnOrName) -> Column:
    """Return the first hex digit (0-15) of the text's SHA-1, so duplicates share a split."""
    return conv(substring(content_hash(text), 1, 1), 16, 10).cast("int")


def train_classifier(examples: DataFrame, labels: Sequence[str] = LABELS) -> TokenModel:
    """Train a model on the valid examples."""
    valid_df = filter_valid_examples(examples, labels)
    counts, totals = _token_counts(valid_df, encode_label("label", labels), len(labels))
    weights = _weights([col("counts")[index] for index in range(len(labels))], totals)
    class_weights = posexplode(array(*weights)).alias("class_index", "weight")
    return TokenModel(counts.select("token", class_weights), labels)


def confidence(scores: ColumnOrName) -> Column:
    """Return the top class's softmax probability, given scores scaled by ``WEIGHT_SCALE``."""
    odds = transform(
        scores, lambda score: exp((score - array_max(scores)) / WEIGHT_SCALE)
    )
    return 1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x)


def cross_validate(
    examples: DataFrame, folds: int = 4, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Run k-fold cross-validation and return precision and recall per fold and label.

    Token counts are additive, so one pass trains all the models and one more evaluates them.
    """
    if not 2 <= folds <= 16:
        raise ValueError("folds must be between 2 and 16")
    n_classes = len(labels)
    valid_df = filter_valid_examples(examples, labels).withColumns(
        {"fold": hash_bucket("text") % folds, "_actual": encode_label("label", labels)}
    )
    group_index = col("fold") * n_classes + col("_actual")
    counts, totals = _token_counts(valid_df, group_index, folds * n_classes)

    def fit_fold_model(fold: int) -> Column:
        groups = [
            [f * n_classes + c for f in range(folds) if f != fold]
            for c in range(n_classes)
        ]
        weights = _weights(
            [sum(col("counts")[i] for i in class_groups) for class_groups in groups],
            [sum(totals[i] for i in class_groups) for class_groups in groups],
        )
        return struct(lit(fold).alias("fold"), *weights)

    models = counts.select("token", inline(array(*map(fit_fold_model, range(folds)))))
    keys = ["example_id", "fold", "_actual"]
    scored = sum_weights(valid_df, keys, tokens("text"), models, matching=["fold"])
    predictions = scored.select(
        "fold", "_actual", argmax_class("scores").alias("_predicted")
    )
    return _precision_and_recall(predictions, folds, labels)


def _token_counts(
    examples: DataFrame, group_index: Column, n_groups: int
) -> tuple[DataFrame, list[int]]:
    """Return each token's ``counts`` per group of examples, and each group's total token count."""
    occurrences = examples.select(group_index.alias("_cell"), "text").select(
        "_cell", explode(tokens("text")).alias("token")
    )
    group_counts = array(*[count_if(col("_cell") == i) for i in range(n_groups)])
    counts = materialize(occurrences.groupBy("token").agg(group_counts.alias("counts")))
    totals = counts.agg(*[F.sum(col("counts")[i]) for i in range(n_groups)]).first()
    return counts, [total or 0 for total in totals]


def _weights(counts: Sequence[Column], totals: Sequence[int]) -> list[Column]:
    """Return the smoothed, scaled log ratio of observed to expected token count for each class."""
    shares = [(total + 1) / (sum(totals) + len(totals)) for total in totals]
    ratios = [
        (count / share + SMOOTHING) / (sum(counts) + SMOOTHING)
        for count, share in zip(counts, shares)
    ]
    return [rint(log(ratio) * WEIGHT_SCALE).cast("long") for ratio in ratios]


def _precision_and_recall(
    predictions: DataFrame, folds: int, labels: Sequence[str]
) -> DataFrame:
    # Add a placeholder row per fold so that empty folds still appear in the report.
    placeholders = predictions.sparkSession.range(folds).select(
        col("id").cast("int").alias("fold")
    )
    is_actual, is_predicted = (
        col(name) == col("_class") for name in ("_actual", "_predicted")
    )
    return (
        predictions.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("_class", explode(lit(list(range(len(labels))))))
        .groupBy("fold", decode_label("_class", labels).alias("label"))
        .agg(
            count_if(is_actual).alias("examples"),
            count_if(is_predicted).alias("predicted"),
            count_if(is_actual & is_predicted).alias("correct"),
        )
        .withColumn("precision", try_divide("correct", "predicted"))
        .withColumn("recall", try_divide("correct", "examples"))
    )
