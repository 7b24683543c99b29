"""Expressions that convert class scores to class indexes and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    get,
    lit,
    nullif,
    transform,
    when,
)

from layerflow.functions.basic import ColumnOrName, as_column


def decode_label(index: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the label for a zero-based class index, or null if the index is null or unknown."""
    return get(lit(list(labels)), as_column(index).cast("int"))


def encode_label(label: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the zero-based class index for a label, or null if the label is null or unknown."""
    position = array_position(lit(list(labels)), as_column(label))
    return (nullif(position, lit(0)) - 1).cast("int")


def argmax_class(scores: ColumnOrName) -> Column:
    """Return the index of the highest score in an array, breaking ties by lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def mask_class(scores: ColumnOrName, index: ColumnOrName) -> Column:
    """Set one class's score to null so that ``argmax_class`` selects the best remaining class."""
    return transform(scores, lambda score, i: when(i != as_column(index), score))
