"""Strict JSON parsing for geocoder replies, which consist of a single array of objects."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, MapType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)


def parse_json_objects(text: Column | str) -> Column:
    """Parse a JSON array of objects into string maps; return null for any other input.

    ``from_json`` stops at the first complete value and ignores trailing content. To detect
    this, a sentinel is appended that the parser reaches only if nothing follows the array.
    The sentinel contains the hash of the input, so it can't occur in the input itself.
    """
    text_hash = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',[{"seal":"'), text_hash, lit('"}]]'))
    parsed = from_json(
        wrapped, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS
    )

    def validate_and_unwrap(values: Column) -> Column:
        objects = get(values, 0)
        sentinel = get(get(values, 1), 0)
        is_complete = (size(values) == 2) & (sentinel["seal"] == text_hash)
        return when(
            is_complete & forall(objects, lambda item: item.isNotNull()), objects
        )

    # Bind the value to a lambda variable so the JSON is parsed once, not once per reference.
    return transform(array(parsed), validate_and_unwrap)[0]


def parse_finite_double(text: Column) -> Column:
    """Parse a string as a double; return null unless it is a finite decimal number."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def cast_json_value(text: Column, data_type: DataType) -> Column:
    """Cast a JSON value from a string to the given type; return null if the cast fails."""
    if isinstance(data_type, DoubleType):
        return parse_finite_double(text)
    if isinstance(data_type, ArrayType | MapType | StructType):
        return from_json(text, data_type)
    return text.try_cast(data_type)


def extract_typed_fields(item: Column, schema: StructType) -> list[Column]:
    """Extract one typed column per schema field from a string map. Missing keys yield null."""
    return [
        cast_json_value(item[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
