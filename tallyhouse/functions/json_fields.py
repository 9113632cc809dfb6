"""Strict parsing of schemaless JSON objects. Anything other than a single well-formed object parses to null.

Parsing all values as strings handles objects of any shape, but makes ``"7"`` and ``7`` indistinguishable. Every string
literal is therefore prefixed with a marker, so the first character of a parsed value identifies its type.
Decode values with :func:`json_type`, :func:`json_string` and :func:`json_strings`. The variant type would also
preserve types, but rejects objects with duplicate keys.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_MARKER = "s"
# Sentinel key. It has no marker prefix, so it cannot collide with a key in the marked input.
_END_KEY = "end"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_values(json_col: Column | str, *keys: str) -> Column:
    """Extract the given top-level keys into a struct. Keys are case-sensitive; duplicates take the last value."""
    marked_fields, output_fields = (
        ", ".join(f"`{prefix}{key}`: string" for key in keys)
        for prefix in (_MARKER, "")
    )
    return (
        _parse_object(json_col, f"struct<{marked_fields}, {_END_KEY}: string>")
        .dropFields(_END_KEY)
        .cast(f"struct<{output_fields}>")
    )


def json_members(json_col: Column | str) -> Column:
    """Return all top-level members as an array of ``(key, value)`` structs, in input order."""
    members = F.map_entries(_parse_object(json_col, "map<string,string>"))
    return F.transform(
        members, lambda member: member.withField("key", json_string(member["key"]))
    )


def json_type(value: Column) -> Column:
    """Return a value's JSON type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_MARKER), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def json_string(value: Column) -> Column:
    """Return a string value without its marker, or null for any other type."""
    return F.when(value.startswith(_MARKER), F.substr(value, F.lit(2)))


def json_strings(value: Column) -> Column:
    """Return the string elements of an array value in order, or null for any other type."""
    elements = F.when(value.startswith("["), F.from_json(value, "array<string>"))
    return F.array_compact(F.transform(elements, json_string))


def _parse_object(json_col: Column | str, schema: str) -> Column:
    marked = F.regexp_replace(json_col, _STRING_LITERAL, f'"{_MARKER}$1"')
    # The parser stops after the first value. Wrap the input in an array with a sentinel to detect trailing text.
    parsed = F.from_json(
        F.concat(F.lit("["), marked, F.lit(f',{{"{_END_KEY}":1}}]')),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(objects: Column) -> Column:
        return F.when(F.get(objects, 1)[_END_KEY].isNotNull(), F.get(objects, 0))

    # Bind the result through transform() so it can be referenced twice while the JSON is parsed only once.
    return F.get(F.transform(F.array(parsed), unwrap_if_valid), 0)
