"""Tests for inference with each classifier type and for the quality of trained models."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql.functions import col, when

from layerflow.functions.text import tokens
from layerflow.operators import training
from layerflow.operators.classify import (
    PipelineClassifier,
    PythonClassifier,
    TokenModel,
    classify_texts,
)
from layerflow.plans.tables import LABELLED_TEXTS
from layerflow.queries import classification
from layerflow.queries.inputs import load_latest_model, read_input, stream_input
from layerflow.queries.streams import CLASSIFY_STREAM_SQL
from layerflow.schemas import LABEL, LABELS
from layerflow.streaming.predictions import label_texts
from layerflow.streaming.runner import consume_changes
from tests.compare import assert_matches_sql, to_multiset, get_physical_plan, rows
from tests.frames import column, create_df, create_keyword_model

EXAMPLES_SCHEMA = "example_id BIGINT, text STRING, label STRING"


def test_counts_repeated_tokens_and_breaks_ties_by_label_order(either):
    cases = [
        ("harry", "hp"),
        ("Frodo harry HARRY", "hp"),
        ("harry, frodo", "lotr"),
        ("x", "got"),
    ]
    cases += [("harrys", "got"), ("", "got"), (None, "got"), (None, "got")]
    texts_df = column(either, "text STRING", [text for text, _ in cases])
    model = create_keyword_model(either, hp="HARRY", lotr="FRODO")
    assert rows(classify_texts(texts_df, model)) == to_multiset(*cases)


def test_scores_are_exact_beyond_float_precision(either):
    weights_df = create_df(
        either, "token STRING, class_index INT, weight BIGINT", ("A", 1, 2**60 + 1)
    )
    scored_df = TokenModel(weights_df).score(
        column(either, "text STRING", ["a a a"]), tokens("text")
    )
    assert scored_df.first().scores == [0, 3 * 2**60 + 3, 0]


def test_small_model_avoids_shuffle_and_python_udfs(spark, data_dir):
    texts_df = read_input(spark, data_dir, "text_store")
    labelled_df = classify_texts(texts_df, create_keyword_model(spark, hp="A"))
    assert "Exchange" not in get_physical_plan(labelled_df)
    assert "Python" not in get_physical_plan(labelled_df)


def test_model_without_weights_predicts_first_label(spark):
    labelled_df = classify_texts(
        column(spark, "text STRING", ["a"]), create_keyword_model(spark)
    )
    assert rows(labelled_df) == to_multiset(("a", "got"))


def test_selects_model_version_and_raises_if_missing(spark, awkward_dir):
    weights_df = read_input(spark, awkward_dir, "model_weights")
    expected_df = weights_df.filter("model_version = 4").drop("model_version")
    assert rows(TokenModel.of_version(weights_df, 4).weights) == rows(expected_df)
    with pytest.raises(LookupError):
        TokenModel.of_version(weights_df, 5)


def test_streaming_predictions_match_batch_with_large_model(
    spark, warehouse, awkward_dir
):
    filler_weights_df = spark.range(25_000).selectExpr("'FILLER' || id", "0", "1L")
    model = TokenModel(
        load_latest_model(spark, awkward_dir).weights.union(filler_weights_df)
    )
    stream_df = stream_input(spark, awkward_dir, "text_store")
    consume_changes(
        warehouse, "job", stream_df, partial(label_texts, model=model)
    ).awaitTermination()
    assert_matches_sql(warehouse.read(LABELLED_TEXTS), CLASSIFY_STREAM_SQL, awkward_dir)


def test_python_model_is_loaded_once_per_task(spark):
    load_count = spark.sparkContext.accumulator(0)

    class TextLengthModel:
        def __init__(self):
            load_count.add(1)

        def predict(self, texts):
            return [len(text) for text in texts]

    texts_df = spark.range(30_000, numPartitions=1).select(
        when(col("id") > 0, "ab").alias("text")
    )
    counts_df = (
        classify_texts(texts_df, PythonClassifier(TextLengthModel))
        .groupBy(LABEL)
        .count()
    )
    assert rows(counts_df) == to_multiset(("got", 1), ("hp", 29_999))
    assert load_count.value == 1


def test_mllib_pipeline_adds_only_label_column(spark):
    examples_df = create_df(
        spark, "text STRING, label INT", ("wolf", 0), ("ring", 1), ("wand", 2)
    )
    stages = [
        Tokenizer(inputCol="text", outputCol="words"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=64),
        NaiveBayes(),
    ]
    model = PipelineClassifier(Pipeline(stages=stages).fit(examples_df))
    assert rows(classify_texts(examples_df, model)) == to_multiset(
        ("wolf", 0, "got"), ("ring", 1, "lotr"), ("wand", 2, "hp")
    )


def test_weights_are_smoothed_log_ratios(spark):
    data = [(1, "a a b", "x"), (2, "b", "y"), (3, "a", "other"), (4, None, "y")]
    model = training.train_classifier(
        create_df(spark, EXAMPLES_SCHEMA, *data), labels=["x", "y"]
    )
    token_counts = {"A": [2, 0], "B": [1, 1]}
    class_shares = [4 / 6, 2 / 6]
    expected = {
        (token, class_index): 1000
        * math.log(
            (counts[class_index] / class_shares[class_index] + 3) / (sum(counts) + 3)
        )
        for token, counts in token_counts.items()
        for class_index in range(2)
    }
    actual = {
        (token, class_index): weight
        for token, class_index, weight in model.weights.collect()
    }
    assert actual == pytest.approx(expected, abs=0.5)


def test_save_load_round_trip_preserves_labels_and_predictions(spark, tmp_path):
    examples_df = create_df(
        spark, EXAMPLES_SCHEMA, (1, "wand wand", "z"), (2, "ring", "a")
    )
    trained_model = training.train_classifier(examples_df, labels=["z", "a"])
    trained_model.save(str(tmp_path / "model"))
    loaded_model = TokenModel.load(spark, str(tmp_path / "model"))
    assert loaded_model.labels == ("z", "a")
    assert rows(classify_texts(examples_df, loaded_model)) == rows(
        classify_texts(examples_df, trained_model)
    )
    assert rows(
        classify_texts(examples_df, loaded_model), "label", LABEL
    ) == to_multiset(("z", "z"), ("a", "a"))


def test_cross_validation_matches_training_each_fold_separately(either, awkward_dir):
    examples_df = training.filter_valid_examples(
        read_input(either, awkward_dir, "training_texts")
    )
    expected = []
    for fold in range(2):
        in_fold = training.hash_bucket("text") % 2 == fold
        model = training.train_classifier(examples_df.filter(~in_fold))
        confusion_matrix = rows(
            classify_texts(examples_df.filter(in_fold), model), "label", LABEL
        )
        true_counts, predicted_counts = (
            Counter(pair[i] for pair in confusion_matrix.elements()) for i in range(2)
        )
        expected += [
            (
                fold,
                label,
                true_counts[label],
                predicted_counts[label],
                confusion_matrix[label, label],
            )
            for label in LABELS
        ]
    metrics_df = training.cross_validate(examples_df, folds=2)
    assert rows(metrics_df.drop("precision", "recall")) == to_multiset(*expected)


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.70), ("sf0.1", 0.85)])
def test_held_out_accuracy(spark, data_root, scale, accuracy):
    input_dir = f"{data_root}/{scale}"
    predictions = classification.train_classifier(spark, input_dir).collect()
    held_out_ids = [
        row["example_id"]
        for row in pq.read_table(f"{input_dir}/training_texts.parquet").to_pylist()
        if row["label"] in LABELS
        and row["text"] is not None
        and hashlib.sha1(row["text"].encode()).hexdigest() < "3"
    ]
    assert sorted(row.example_id for row in predictions) == sorted(held_out_ids)
    assert all(LABELS[row.class_index] == row.predicted_label for row in predictions)
    assert sum(r.label == r.predicted_label for r in predictions) >= accuracy * len(
        predictions
    )

    metrics = classification.classifier_cross_validation(spark, input_dir).collect()
    assert len(metrics) == 12
    assert sum(row.correct for row in metrics) >= accuracy * sum(
        row.examples for row in metrics
    )


def test_retrained_model_mostly_matches_stored_labels(spark, data_dir):
    predictions = classification.retrain_and_relabel(spark, data_dir).collect()
    stored_labels = rows(read_input(spark, data_dir, "text_store"), "id", LABEL)
    assert (
        to_multiset(*[(row.id, row.old_label) for row in predictions]) == stored_labels
    )
    assert all(1 / 3 <= row.confidence <= 1 for row in predictions)
    assert all(row.changed == (row.old_label != row.new_label) for row in predictions)
    previously_labelled = [row for row in predictions if row.old_label]
    assert sum(not row.changed for row in previously_labelled) >= 0.7 * len(
        previously_labelled
    )
