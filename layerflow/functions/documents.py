"""Strict parsing of JSON documents.

By default, ``from_json`` ignores content after the first value, accepts single quotes and coerces
numbers and arrays to strings. Loads and requests must reject all of these cases.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from layerflow.functions.basic import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    "maxStringLen": str(2**31 - 1),
}

# The field name is random so that input documents cannot spoof it.
_SENTINEL = f"seal_{uuid4().hex}"


def parse_json_object(content: ColumnOrName, schema: StructType) -> Column:
    """Parse top-level fields into a struct, or null unless ``content`` is exactly one JSON object.

    Fields that are missing, null or of the wrong type are returned as null.
    """
    # A variant cannot hold duplicate keys. Per-field parsing nulls only the affected field.
    per_field = [
        _parse_with_sentinel(content, StructType([f]))[f.name].alias(f.name)
        for f in schema
    ]
    is_object = _parse_with_sentinel(content, StructType()).isNotNull()
    return coalesce(
        _parse_with_sentinel(content, schema), when(is_object, struct(*per_field))
    )


def _parse_with_sentinel(content: ColumnOrName, schema: StructType) -> Column:
    """Parse the content wrapped in an array that ends with a sentinel.

    The sentinel is parsed as the second element only if nothing but whitespace follows the object.
    """
    item_schema = StructType(
        [StructField(name, VariantType()) for name in [*schema.names, _SENTINEL]]
    )
    envelope = (
        StructType()
        .add(_SENTINEL, ArrayType(item_schema))
        .add("malformed", StringType())
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), content, lit(f',{{"{_SENTINEL}":1}}]}}')
    )

    def unwrap(parsed: Column) -> Column:
        document = get(parsed[_SENTINEL], 0)
        sentinel = get(parsed[_SENTINEL], 1)[_SENTINEL]
        is_valid = (
            parsed["malformed"].isNull() & document.isNotNull() & sentinel.isNotNull()
        )
        return when(
            is_valid, struct(*[_cast_field(document[f.name], f) for f in schema])
        )

    # The one-element array binds the parse result to a variable, so it is computed once.
    return transform(array(from_json(wrapped, envelope, _STRICT_JSON_OPTIONS)), unwrap)[
        0
    ]


def _cast_field(value: Column, field: StructField) -> Column:
    typed = try_variant_get(value, "$", field.dataType.simpleString())
    if isinstance(field.dataType, StringType):
        typed = when(schema_of_variant(value) == "STRING", typed)
    return typed.alias(field.name)
