"""Literal and arithmetic helpers shared by the other column expressions."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, crc32, from_json, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def any_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return reduce(or_, (col(name).isNull() for name in columns), lit(False))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a large array or map literal that is sent in one JVM call and constant-folded."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def dictionary(
    entries: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a function that looks up a string column in a constant mapping (null if not found).

    Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps.
    """
    buckets = [{} for _ in range(2 * len(entries) + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    maps = collection_literal(buckets, f"array<map<string,{value_type}>>")
    return lambda key: maps[(crc32(key) % len(buckets)).cast("int")][key]


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", as_column(dividend), as_column(divisor))
