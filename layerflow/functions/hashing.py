"""Content hashes that other systems can reproduce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    md5,
    octet_length,
    sha1,
    sha2,
    when,
)

from layerflow.functions.basic import ColumnOrName, as_column

_ALGORITHMS = {"md5": md5, "sha1": sha1, "sha256": lambda value: sha2(value, 256)}


def content_hash(text: ColumnOrName, algorithm: str = "sha1") -> Column:
    """Return the lowercase hex digest of a string's UTF-8 bytes. Text ids use the SHA-1 digest."""
    if algorithm not in _ALGORITHMS:
        raise ValueError(
            f"unknown algorithm {algorithm!r}; choose from {sorted(_ALGORITHMS)}"
        )
    return _ALGORITHMS[algorithm](as_column(text))


def comparison_key(text: ColumnOrName) -> Column:
    """Return a compact key to shuffle in place of a string when only equality matters.

    Strings shorter than a SHA-256 hex digest are used as is; all others are hashed.
    """
    is_short = octet_length(text) < 64
    return when(is_short, as_column(text)).otherwise(content_hash(text, "sha256"))


def row_fingerprint(columns: Sequence[ColumnOrName], algorithm: str = "md5") -> Column:
    """Return a non-null hash of the columns that distinguishes null from the empty string.

    Fields are joined with ``|``. Values are prefixed with ``=`` and nulls become empty fields,
    as in ``=0||=ab``. Nothing is escaped, so put a free-text column last.
    """
    fields = [
        coalesce(concat(lit("="), as_column(column).cast("string")), lit(""))
        for column in columns
    ]
    return content_hash(concat_ws("|", *fields), algorithm)
