"""JSON parsing with detection of truncated and malformed documents.

``from_json`` alone accepts trailing garbage and partially parses truncated documents. To detect both, the input is
wrapped in an array and followed by a sentinel, which parses as the second element only if the input is one complete
JSON value. The sentinel is randomly generated per process, so input data cannot spoof it.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

OBJECT = "object"
ARRAY = "array"
BLANK = "blank"
MALFORMED = "malformed"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SENTINEL_FIELD = StructField(f"end_{secrets.token_hex(12)}", BooleanType())
_SENTINEL_JSON = f'{{"{SENTINEL_FIELD.name}":true}}'


def parse_with_sentinel(text: Column, schema: DataType) -> Column:
    """Parse ``[text, sentinel]`` as an array of ``schema``. A struct schema must include ``SENTINEL_FIELD``."""
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{_SENTINEL_JSON}]")),
        ArrayType(schema),
        _STRICT_JSON_OPTIONS,
    )


def parse_json_array(text: Column) -> Column:
    """Parse a complete JSON array into strings; null if invalid. Nested objects and arrays remain JSON-encoded.

    Spark unquotes string elements, so one starting with '{' or '[' looks like nested JSON. Input that may contain such
    strings is parsed again with a space after every quote, and elements that then start with a space become null.
    """

    def parse_array(document: Column) -> Column:
        wrapped = F.concat(F.lit("["), document, F.lit(f",[{_SENTINEL_JSON}]]"))
        parsed = F.array(
            F.from_json(
                wrapped, ArrayType(ArrayType(StringType())), _STRICT_JSON_OPTIONS
            )
        )
        return F.transform(
            parsed,
            lambda pair: F.when(
                F.get(pair, 1) == F.array(F.lit(_SENTINEL_JSON)), pair[0]
            ),
        )[0]

    padded_elements = parse_array(F.replace(text, F.lit('"'), F.lit('" ')))
    strings_nulled = F.zip_with(
        parse_array(text),
        padded_elements,
        lambda x, padded: F.when(~padded.startswith(" "), x),
    )
    is_ambiguous = (
        text.contains('"{')
        | text.contains('"[')
        | text.contains('"\\u007')
        | text.contains('"\\u005')
    )
    return F.when(is_ambiguous, strings_nulled).otherwise(parse_array(text))


def starts_with_json_field(text: Column) -> Column:
    """Check whether the string starts like a non-empty JSON object."""
    return text.startswith('{"') | text.rlike(r'^\s*\{\s*"')


def json_shape(text: Column) -> Column:
    """Classify JSON as OBJECT (non-empty), ARRAY, BLANK (SQL null, JSON null or ``{}``) or MALFORMED."""
    is_complete_array = (
        F.get(parse_with_sentinel(text, StringType()), 1) == _SENTINEL_JSON
    )
    is_complete_object = F.get(
        parse_with_sentinel(text, StructType([SENTINEL_FIELD])), 1
    )[SENTINEL_FIELD.name]
    shape = (
        F.when(starts_with_json_field(text), F.when(is_complete_object, OBJECT))
        .when(text.rlike(r"^\s*\["), F.when(is_complete_array, ARRAY))
        .when(text.isNull() | text.rlike(r"^\s*(null|\{\s*\})\s*\z"), BLANK)
    )
    return F.coalesce(shape, F.lit(MALFORMED))
