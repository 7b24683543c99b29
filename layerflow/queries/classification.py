"""Queries that classify texts with saved models and train new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from layerflow.functions import labels
from layerflow.functions.text import tokens
from layerflow.operators import classify, training
from layerflow.operators.clean import clean_texts
from layerflow.plans.prepare import enrich_texts
from layerflow.plans.rollout import relabel_with_confidence
from layerflow.plans.tables import PREDICTIONS
from layerflow.queries import fragments as sql
from layerflow.queries.cleaning import CLEAN_TEXTS_SQL
from layerflow.queries.inputs import (
    RUN_TIME,
    load_latest_model,
    read_latest_names,
    read_input,
    read_repartitioned,
    create_scoring_warehouse,
    create_scratch_warehouse,
)
from layerflow.session import create_scratch_dir

# Hold out examples whose text's SHA-1 starts with a hex digit below this value (about 3 in 16).
HELD_OUT_DIGITS = 3


def texts_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide enriched table for all cleaned texts and return their labels and mentions."""
    texts = clean_texts(read_input(spark, data_dir, "text_loads"))
    names = read_latest_names(spark, data_dir)
    model = load_latest_model(spark, data_dir)
    with create_scratch_warehouse(spark, data_dir).step() as step:
        enriched = enrich_texts(step, texts, names, model)
    return enriched.select("text", "id", "universo_literario", "mentioned")


TEXTS_ENRICH_SQL = f"""
    WITH clean AS MATERIALIZED ({CLEAN_TEXTS_SQL})
    SELECT text, id, label AS universo_literario, coalesce(names, []) AS mentioned
    FROM clean
    JOIN ({sql.predicted_labels("clean", "text")}) USING (text)
    LEFT JOIN (SELECT text, list(name ORDER BY name) AS names
               FROM ({sql.mentions("clean", "text")}) GROUP BY text) USING (text)
"""


def classify_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text store with the latest model's prediction alongside the stored label."""
    texts = read_repartitioned(spark, data_dir, "text_store")
    return classify.classify_texts(
        texts, load_latest_model(spark, data_dir), output="label"
    )


CLASSIFY_TEXTS_SQL = f"FROM text_store JOIN ({sql.predicted_labels()}) USING (id)"


def decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's score and decoded label for each stored text and class."""
    model = load_latest_model(spark, data_dir)
    scored = model.score(
        read_repartitioned(spark, data_dir, "text_store"), tokens("text")
    )
    class_scores = scored.select(
        "id", posexplode("scores").alias("class_index", "score")
    )
    return class_scores.withColumn(
        "label", labels.decode_label("class_index", model.labels)
    )


DECODE_LABEL_SQL = f"""
    SELECT id, list_position(['got', 'lotr', 'hp'], label) - 1 AS class_index, score, label
    FROM ({sql.ranked_classes()})
    WHERE model_version = (SELECT max(model_version) FROM model_weights)
"""


def model_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored texts by old and new label for each pair of consecutive model versions."""
    texts = read_repartitioned(spark, data_dir, "text_store")
    return classify.version_drift(texts, read_input(spark, data_dir, "model_weights"))


MODEL_VERSION_DRIFT_SQL = f"""
    SELECT model_version, old_label, label AS new_label, count(*) AS texts,
           count(*) / (SELECT count(*) FROM text_store) AS share
    FROM (SELECT *, lag(label) OVER (PARTITION BY id ORDER BY model_version) AS old_label
          FROM ({sql.ranked_classes()}) WHERE place = 1)
    WHERE old_label IS NOT NULL GROUP BY 1, 2, 3
"""


def uncertain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's 50 lowest-margin predictions per label, for review."""
    texts = read_repartitioned(spark, data_dir, "text_store")
    least_confident = classify.select_least_confident(
        texts, load_latest_model(spark, data_dir), count=50
    )
    return least_confident.select("label", "position", "id", "runner_up", "margin")


UNCERTAIN_LABELS_SQL = f"""
    WITH ranked AS (
        FROM ({sql.ranked_classes()})
        WHERE model_version = (SELECT max(model_version) FROM model_weights)
    )
    SELECT a.label,
           (row_number() OVER (PARTITION BY a.label ORDER BY a.score - b.score, id))::INT
               AS position,
           id, b.label AS runner_up, a.score - b.score AS margin
    FROM ranked a JOIN ranked b USING (id) WHERE a.place = 1 AND b.place = 2
    QUALIFY position <= 50
"""


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a classifier, and return the reloaded model's predictions for held-out texts."""
    examples = training.filter_valid_examples(
        read_repartitioned(spark, data_dir, "training_texts")
    )
    is_held_out = training.hash_bucket("text") < HELD_OUT_DIGITS
    model = training.train_classifier(examples.filter(~is_held_out)).save(
        create_scratch_dir(spark)
    )
    predicted_label = labels.decode_label("class_index", model.labels).alias(
        "predicted_label"
    )
    predictions = model.predict(examples.filter(is_held_out), "text", tokens("text"))
    return predictions.select("example_id", "label", "class_index", predicted_label)


def classifier_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall per label from four-fold cross-validation."""
    return training.cross_validate(
        read_repartitioned(spark, data_dir, "training_texts")
    )


def retrain_and_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a classifier, relabel the text store with it, and return its predictions."""
    examples = read_repartitioned(spark, data_dir, "training_texts")
    model = training.train_classifier(examples).save(create_scratch_dir(spark))
    warehouse = create_scoring_warehouse(spark, data_dir)
    relabel_with_confidence(warehouse, model, run_id=1, run_time=RUN_TIME)
    return warehouse.read(PREDICTIONS)
