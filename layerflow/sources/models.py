"""Load a saved classifier, detecting its format from the directory layout."""

from __future__ import annotations

from pyspark.sql import SparkSession

from layerflow.filesystem import Folder
from layerflow.operators.classify import Classifier, PipelineClassifier, TokenModel
from layerflow.schemas import INPUT_SCHEMAS
from layerflow.sources.files import scan_parquet


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a saved MLlib pipeline, a ``TokenModel`` or the latest version in a weights table."""
    model_dir = Folder(spark, path)
    if model_dir.contains("stages"):
        return PipelineClassifier.load(path)
    if model_dir.contains("labels"):
        return TokenModel.load(spark, path)
    model = TokenModel.of_version(
        scan_parquet(spark, path, INPUT_SCHEMAS["model_weights"])
    )
    if model.weights.isEmpty():
        raise LookupError(f"{path} holds no model")
    return model
