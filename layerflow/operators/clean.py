"""Cleaning and deduplication of names and texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from layerflow.functions.text import normalize_name, strip_whitespace
from layerflow.operators.columns import replace_column
from layerflow.operators.ordering import deduplicate_by_key


def clean_entities(
    df: DataFrame, column: str = "name", per: Sequence[str] = ()
) -> DataFrame:
    """Trim and uppercase names, then deduplicate by name within each ``per`` group.

    Null names are dropped. Empty strings are treated as valid names.
    """
    non_null = df.filter(col(column).isNotNull())
    return deduplicate_by_key(
        replace_column(non_null, column, normalize_name(column)), [*per, column]
    )


def clean_texts(
    df: DataFrame,
    column: str = "text",
    order_by: Sequence[str] = ("id",),
    per: Sequence[str] = (),
) -> DataFrame:
    """Trim and deduplicate texts within each ``per`` group, keeping the first row by ``order_by``.

    Null texts are dropped. Comparison is sensitive to case and internal whitespace.
    """
    non_null = df.filter(col(column).isNotNull())
    trimmed = replace_column(non_null, column, strip_whitespace(column))
    return deduplicate_by_key(trimmed, [column, *per], order_by)
