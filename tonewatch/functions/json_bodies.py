"""Strict parsing of JSON request bodies.

By default, Spark accepts single quotes, ignores trailing content after the first value and
coerces the number 5 to the string "5". Request validation must reject all of these.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    format_string,
    from_json,
    json_object_keys,
    lit,
    octet_length,
    replace,
    substr,
    transform,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser limits nesting depth and the length of numbers, names and strings. Bodies
# shorter than this cannot hit any of those limits.
MIN_OVERSIZED_BODY_LENGTH = 1000


def is_single_json_value(body: Column) -> Column:
    """Return true if the body is exactly one strict JSON value.

    The body is embedded in an envelope as both an array element and a member value, since only
    a single complete value is valid in both positions. Parsing must then reach a trailing
    checksum, which the body cannot spoof because it is the body's own hash.
    """
    checksum = xxhash64(body)
    envelope = format_string('{"a":[%1$s],"b":%1$s,"seal":%2$s}', body, checksum)
    return body.isNotNull() & from_json(envelope, "seal bigint", STRICT_JSON_OPTIONS)[
        "seal"
    ].eqNullSafe(checksum)


def has_member(body: Column, name: str) -> Column:
    """Return true if the body is an object with this top-level member, regardless of its value."""
    return array_contains(json_object_keys(body), name).eqNullSafe(True)


def get_string_member(body: Column, name: str) -> Column:
    """Return the member's decoded value, or null if it is not a JSON string."""
    return _strip_string_marker(_get_member_with_string_markers(body, name))


def get_string_list_member(body: Column, name: str) -> Column:
    """Return the member's elements with non-strings as null, or null if it is not an array."""
    member = _get_member_with_string_markers(body, name)
    elements = from_json(when(member.startswith("["), member), "array<string>")
    return transform(elements, _strip_string_marker)


def parse_oversized_member(body: Column, name: Column, is_rejected: Column) -> Column:
    """Fall back to Python's parser for long bodies that Spark rejected; others stay in the JVM.

    If the body is a single strict JSON value, `present` indicates whether it has the member, and
    `string` and `strings` match `get_string_member` and `get_string_list_member`. Otherwise all
    three are null. The interpreter limits nesting depth to a few thousand levels.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def as_string(value: object) -> str | None:
        return (
            value.encode(errors="replace").decode() if isinstance(value, str) else None
        )

    def parse_member(text: str | None, member_name: str | None) -> tuple:
        if text is None:
            return None, None, None
        try:
            document = json.loads(
                text, parse_int=len, parse_float=len, parse_constant=reject_constant
            )
        except (ValueError, RecursionError):
            return None, None, None
        if not isinstance(document, dict) or member_name not in document:
            return False, None, None
        value = document[member_name]
        return (
            True,
            as_string(value),
            [*map(as_string, value)] if isinstance(value, list) else None,
        )

    @arrow_udf("struct<present: boolean, string: string, strings: array<string>>")
    def parse_member_udf(bodies: pa.Array, names: pa.Array) -> pa.Array:
        fields = {
            "present": pa.bool_(),
            "string": bodies.type,
            "strings": pa.list_(bodies.type),
        }
        return pa.array(
            [*map(parse_member, bodies.to_pylist(), names.to_pylist())],
            pa.struct(fields),
        )

    needs_fallback = is_rejected & (octet_length(body) >= MIN_OVERSIZED_BODY_LENGTH)
    return parse_member_udf(when(needs_fallback, body), name)


def _get_member_with_string_markers(body: Column, name: str) -> Column:
    """Return the member's last value as text, with a leading space marking only JSON strings.

    A space is inserted after every opening or closing quote. Escaped quotes are first converted
    to Unicode escapes so that they are not affected.
    """
    for old, new in ((r"\\", r"\u005c"), (r"\"", r"\u0022"), ('"', '" ')):
        body = replace(body, lit(old), lit(new))
    return from_json(body, f"` {name}` string")[f" {name}"]


def _strip_string_marker(value: Column) -> Column:
    return when(value.startswith(" "), substr(value, lit(2)))
