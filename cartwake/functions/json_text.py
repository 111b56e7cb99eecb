"""Strict parsers for JSON stored in string columns.

``from_json`` alone is too lenient for stored values: it accepts single quotes and ignores trailing content after the
first value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    forall,
    from_json,
    get,
    lit,
    md5,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from cartwake.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_COUNT_MEMBER_PATTERN = rf"({_STRING_PATTERN}){_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(-?(?:0|[1-9][0-9]*+))"


def _build_container_pattern(opening: str, item: str, closing: str) -> str:
    return rf"{opening}{_WHITESPACE_PATTERN}(?:{item}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}{item}{_WHITESPACE_PATTERN})*+)?{closing}"


_COUNT_OBJECT_PATTERN = _build_container_pattern(r"\{", _COUNT_MEMBER_PATTERN, r"\}")
_COUNT_LIST_PATTERN = _build_container_pattern(
    r"\[",
    rf"\{{{_WHITESPACE_PATTERN}{_COUNT_MEMBER_PATTERN}{_WHITESPACE_PATTERN}\}}",
    r"\]",
)


def parse_json_fields(text: ColumnOrName, *field_names: str) -> Column:
    """Parse the given fields into a struct of strings, or null unless the input is exactly one valid JSON object."""
    text = as_column(text)
    # Detect trailing content: an appended sentinel is parsed as the second element only if nothing follows the object.
    sentinel = md5(text)
    elements = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    is_object = text.rlike(rf"^{_WHITESPACE_PATTERN}\{{") & (
        get(elements, 1) == sentinel
    )
    return when(
        is_object,
        from_json(
            text,
            ", ".join(f"`{name}` string" for name in field_names),
            _STRICT_JSON_OPTIONS,
        ),
    )


def parse_json_counts(text: ColumnOrName) -> Column:
    """Read ``{"3":9,"1":5}`` or ``[{"3":9},{"1":5}]`` as an array of ``(name, count)``.

    The result is null for any other text, for a count that is no 64-bit integer and for a name that comes twice.
    """
    text = as_column(text)
    is_well_formed = text.rlike(
        rf"^{_WHITESPACE_PATTERN}(?:{_COUNT_OBJECT_PATTERN}|{_COUNT_LIST_PATTERN}){_WHITESPACE_PATTERN}\z"
    )
    quoted_names = array_join(
        regexp_extract_all(text, lit(_COUNT_MEMBER_PATTERN), 1), ","
    )
    names = from_json(concat(lit("["), quoted_names, lit("]")), "array<string>")
    counts = transform(
        regexp_extract_all(text, lit(_COUNT_MEMBER_PATTERN), 2),
        lambda digits: digits.try_cast("long"),
    )
    has_valid_entries = (size(array_distinct(names)) == size(names)) & forall(
        counts, lambda count: count.isNotNull()
    )
    entries = zip_with(
        names,
        counts,
        lambda name, count: struct(name.alias("name"), count.alias("count")),
    )
    return when(is_well_formed & has_valid_entries, entries)
