"""Inspect the top-level members of a JSON object without a schema.

In a map of strings, ``"7"`` and ``7`` are indistinguishable. A marker is therefore inserted after
each string literal's opening quote, so a parsed value is a string if and only if it starts with
the marker.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    from_json,
    lit,
    map_entries,
    regexp_replace,
    substr,
    when,
)

STRING_MARKER = "~"
NUMBER_MARKER = "#"

# The closing quote is optional so that input truncated inside a string is still scanned only once.
_STRING_LITERAL = r"""(")((?:[^"\\]++|\\.)*+"?)|(')((?:[^'\\]++|\\.)*+'?)"""

# Captures the text between the previous number and the next one, then the next number itself.
_NEXT_NUMBER = (
    r"""\G((?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|[^"'0-9-]++|-(?![0-9]))*+)"""
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)


def parse_json_members(text: Column) -> Column:
    """Return the (key, value) pairs in order, including duplicate keys; null for non-objects."""
    return map_entries(from_json(text, "map<string,string>"))


def parse_marked_members(text: Column) -> Column:
    """Like :func:`parse_json_members`, but prefix keys and string values with ``STRING_MARKER``."""
    return parse_json_members(
        regexp_replace(text, _STRING_LITERAL, f"$1$3{STRING_MARKER}$2$4")
    )


def parse_literal_members(text: Column) -> Column:
    """Like :func:`parse_marked_members`, but keep numbers verbatim, prefixed by ``NUMBER_MARKER``.

    The JSON parser would otherwise round them to doubles.
    """
    marked = regexp_replace(text, _STRING_LITERAL, f"$1$3{STRING_MARKER}$2$4")
    return parse_json_members(
        regexp_replace(marked, _NEXT_NUMBER, f'$1"{NUMBER_MARKER}$2"')
    )


def unmark_string(value: Column) -> Column:
    """Strip the marker from a string value; return null for any other JSON type."""
    return when(
        value.startswith(STRING_MARKER), substr(value, lit(len(STRING_MARKER) + 1))
    )


def get_last_member_value(members_col: str, key: str, any_case: bool = False) -> Column:
    """Return the value of the last member matching ``key`` in the column ``members_col``."""
    predicate = rf"m.key RLIKE r'(?i)^\Q{key}\E\z'" if any_case else f"m.key = '{key}'"
    return expr(f"try_element_at(filter({members_col}, m -> {predicate}), -1).value")


def json_type(value: Column) -> Column:
    """Return the JSON type of a marked value, distinguishing integers from other numbers."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike("^-?[0-9]+$"), "integer")
        .otherwise("number")
    )
