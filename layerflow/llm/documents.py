"""Column expressions and helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from layerflow.functions.basic import ColumnOrName, as_column

# A word is a maximal sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Cast the text to a string, replacing null with an empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def words(text: ColumnOrName = "text") -> Column:
    """Split the text into an array of words, preserving order."""
    return regexp_extract_all(text_or_empty(text), lit(WORD), 0)


def document_key() -> Column:
    """Build the join key for operator results. It is never null and only duplicates share it."""
    return struct("doc_id", xxhash64(text_or_empty())).cast(KEY_TYPE)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


class PassthroughFrame:
    """Preserves the columns of an input DataFrame while an operator runs.

    In ``rows``, columns not listed in ``used_columns`` get temporary names so that they cannot
    collide with the operator's intermediate columns.
    """

    def __init__(self, df: DataFrame, *used_columns: str) -> None:
        self._names = [
            (name, name if name in used_columns else f"_carried_{i}")
            for i, name in enumerate(df.columns)
        ]
        self.rows = df.toDF(*[internal_name for _, internal_name in self._names])

    def restore(self, rows: DataFrame, **results: ColumnOrName) -> DataFrame:
        """Restore the input columns and append ``results``, replacing same-named columns in place."""
        pending, columns = dict(results), []
        for name, internal_name in self._names:
            if name.lower() in pending:
                columns.append(as_column(pending.pop(name.lower())).alias(name.lower()))
            elif name.lower() not in results:
                columns.append(col(internal_name).alias(name))
        return rows.select(
            *columns, *[as_column(c).alias(name) for name, c in pending.items()]
        )
