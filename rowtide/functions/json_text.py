"""Strict JSON parsing and compact JSON serialization."""

from __future__ import annotations

import operator
import re
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    to_json,
    when,
)

from rowtide.functions.columns import compute_once

# Field names for the wrapper document, randomized per process so that input text cannot collide with them.
_OBJECTS, _END = (f"{prefix}_{uuid.uuid4().hex[:12]}" for prefix in ("objects", "end"))

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_NON_INTEGER_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?"


def parse_json_strict(text: Column, object_schema: str) -> Column:
    """Parse text as a ``struct<...>``. Return null unless it is exactly one JSON object with no type mismatches.

    On its own, ``from_json`` returns partially parsed rows and ignores content after the first value.
    Wrapping the text in an array, followed by a sentinel, detects trailing content in the same pass:
    either the JSON is malformed, or the sentinel is no longer the second and last element.
    """

    def extract_single_object(document: Column) -> Column:
        objects = document[_OBJECTS]
        is_single_object = (
            document["error"].isNull() & (size(objects) == 2) & get(objects, 1)[_END]
        )
        return when(is_single_object, objects[0].dropFields(_END))

    wrapped = concat(lit(f'{{"{_OBJECTS}":['), text, lit(f',{{"{_END}":true}}]}}'))
    schema = f"{_OBJECTS} array<{object_schema.removesuffix('>')}, {_END}: boolean>>, error string"
    return compute_once(
        from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_single_object
    )


def quote_numbers(text: Column, field_names: Iterable[str]) -> Column:
    """Quote numbers that have a decimal point or an exponent in the given JSON fields.

    For a string field, Spark would otherwise parse them as doubles, turning ``10000000.50`` into ``1.00000005E7``.
    """
    key_pattern = rf'("(?:{"|".join(map(re.escape, sorted(field_names)))})"\s*+:\s*+)'
    quoted = regexp_replace(
        text, rf"{key_pattern}({_NON_INTEGER_NUMBER_PATTERN})(?=\s*+[,}}])", '$1"$2"'
    )
    # Such numbers are rare, and checking for one first is cheaper than matching every field name.
    return when(text.rlike(r":\s*+-?\d++[.eE]"), quoted).otherwise(text)


def serialize_json(struct: Column) -> Column:
    """Serialize a struct to compact JSON, including null fields."""
    return to_json(struct, {"ignoreNullFields": "false"})


def may_contain_code(text: Column, codes: Iterable[str]) -> Column:
    """Return a cheap prefilter that is false only if the JSON contains none of the single-letter codes.

    Matches both literal letters and their Unicode escapes. Jobs that need only rare operations
    use this to skip parsing most values.
    """
    encodings = {
        form
        for code in codes
        for form in (f'"{code}"', f"\\u{ord(code):04x}", f"\\u{ord(code):04X}")
    }
    return reduce(operator.or_, map(text.contains, sorted(encodings)))
