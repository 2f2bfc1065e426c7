"""Strict parsing of JSON message payloads with Spark's built-in parser.

Payloads are preprocessed to work around three limitations of `from_json`:

* It ignores trailing content after the first value. The payload is therefore wrapped in an array and followed by a
  sentinel. If the sentinel is the second element, the payload was exactly one value. The array and the sentinel use
  a random key so that a payload cannot forge them.
* It accepts `+INF`, `-INF` and `+Infinity` as numbers. One letter of each is replaced with its Unicode escape, which
  is equivalent inside a string and a syntax error outside one.
* It reports type mismatches the same way as malformed JSON, and cannot distinguish "308.5" from 308.5 in a string
  field. `parse_tokens` therefore inserts a space after every double quote. This has no effect outside strings, but
  gives quoted values, and only those, a leading space. Every field can then be declared as a string, which avoids
  type mismatches while preserving the JSON type. This module calls a value parsed this way a token.
"""

import secrets
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    element_at,
    expr,
    from_json,
    lit,
    replace,
    reverse,
    startswith,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
)

from barflow.functions.columns import ColumnOrName, as_column

_STRING_MARKER = " "
_SENTINEL_KEY = f"end_{secrets.token_hex(8)}"
_ESCAPED = {"INF": r"IN\u0046", "+Inf": r"+\u0049nf"}
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "broken",
}

# Maps a token's first character to its JSON type. The parser returns unquoted NaN and infinities wrapped in quotes.
_TYPE_BY_INITIAL = {
    _STRING_MARKER: "string",
    '"': "non_finite",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_typed(payload: ColumnOrName, field_types: Mapping[str, str]) -> Column:
    """Parse a binary payload directly into Spark types. This is the fast path, but any type mismatch fails the parse."""
    return _parse(_utf8(payload), _struct_of(field_types))


def parse_tokens(payload: ColumnOrName, keys: Iterable[str] | None = None) -> Column:
    """Parse a binary payload into tokens for the given top-level keys (all keys by default)."""
    body_type = (
        "map<string, string>"
        if keys is None
        else _struct_of({_STRING_MARKER + key: "string" for key in keys})
    )
    return _parse(
        replace(_utf8(payload), lit('"'), lit(f'"{_STRING_MARKER}')), body_type
    )


def parsed_object(parsed_col: str) -> Column:
    """Extract the object from `parse_typed` or `parse_tokens` output; null unless it was one valid UTF-8 JSON object."""
    is_complete = f"{parsed_col}.broken IS NULL AND get({parsed_col}.{_SENTINEL_KEY}, 1)['{_SENTINEL_KEY}'] IS NOT NULL"
    return expr(f"if({is_complete}, get({parsed_col}.{_SENTINEL_KEY}, 0), NULL)")


def token_value(tokens_col: str, key: str, data_type: str) -> Column:
    """Extract a key's last value from a token column. 'string' accepts any value, 'double' only unquoted numbers."""
    token = expr(f"{tokens_col}.`{_STRING_MARKER}{key}`")
    if data_type == "string":
        return when(token.startswith(_STRING_MARKER), _strip_markers(token)).otherwise(
            token
        )
    return when(~token.startswith(_STRING_MARKER), token.try_cast("double"))


def json_shape(tokens_col: str) -> Column:
    """Return the keys of a token map and the first character of each value, which identifies its JSON type."""
    first_chars = f"transform(map_values({tokens_col}), token -> left(token, 1))"
    return expr(f"struct(map_keys({tokens_col}) AS keys, {first_chars} AS initials)")


def key_types(shape_col: str) -> Column:
    """Return `field_name` and `json_type` for each key in a `json_shape` column. Duplicate keys use the last value."""
    keys = col(f"{shape_col}.keys")
    first_chars = col(f"{shape_col}.initials")

    def describe_field(key: Column) -> Column:
        type_char = element_at(
            first_chars, -array_position(reverse(keys), key).cast("int")
        )
        return struct(
            _strip_markers(key).alias("field_name"),
            _token_type(type_char).alias("json_type"),
        )

    return transform(array_distinct(keys), describe_field)


def _utf8(payload: ColumnOrName) -> Column:
    return try_validate_utf8(as_column(payload).cast("string"))


def _struct_of(field_types: Mapping[str, str]) -> str:
    fields = ", ".join(
        f"`{key}`: {data_type}"
        for key, data_type in {**field_types, _SENTINEL_KEY: "string"}.items()
    )
    return f"struct<{fields}>"


def _parse(text: Column, body_type: str) -> Column:
    for literal, escaped in _ESCAPED.items():
        text = replace(text, lit(literal), lit(escaped))
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":""}}]}}')
    )
    return from_json(
        wrapped, f"{_SENTINEL_KEY} array<{body_type}>, broken string", _OPTIONS
    )


def _token_type(token: Column) -> Column:
    json_type = when(token.isNull(), "null")
    for prefix, type_name in _TYPE_BY_INITIAL.items():
        json_type = json_type.when(startswith(token, lit(prefix)), type_name)
    return json_type.otherwise("number")


def _strip_markers(text: Column) -> Column:
    return replace(substr(text, lit(2)), lit(f'"{_STRING_MARKER}'), lit('"'))
