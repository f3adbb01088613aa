"""Strict JSON parsing and null-preserving serialization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    substring_index,
    to_json,
    xxhash64,
)

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, fields: str) -> Column:
    """Parse the given fields from a string containing exactly one JSON object; null for any other input.

    `fields` is a DDL field list. Declare fields as string or variant, which accept any JSON value. Use a variant
    only to check its `json_type`, because Spark decodes variant strings with the platform default charset.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is wrapped
    in a JSON array with its own checksum as the second element, and is accepted only if that checksum is parsed.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"_checksum":"'), checksum, lit('"}]'))
    parsed = from_json(
        wrapped, f"array<struct<{fields}, _checksum string>>", _STANDARD_JSON
    )
    validated = F.filter(
        array(parsed),
        lambda items: (size(items) == 2) & (get(items, 1)["_checksum"] == checksum),
    )
    return get(flatten(validated), 0)


def json_type(value: Column) -> Column:
    """Return a variant's type, e.g. 'OBJECT', 'ARRAY', 'STRING' or 'VOID' (JSON null); null if the value is missing."""
    return substring_index(schema_of_variant(value), "<", 1)


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct or array of structs to JSON, keeping the null fields that Spark omits by default."""
    return to_json(value, {"ignoreNullFields": "false"})
