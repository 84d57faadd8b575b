"""Serialise the six post columns as a JSON message. Null fields are always included."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    encode,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StringType

from postflow.schemas import MESSAGE_KEYS, POST_SCHEMA

# JSON's two-character escapes. The backslash comes first to avoid double-escaping the others.
_SHORT_ESCAPES = {
    "\\": r"\\",
    '"': r"\"",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
    "\b": r"\b",
    "\f": r"\f",
}


def compact_json() -> Column:
    """Serialise as single-line JSON with unescaped Unicode, the smallest and cheapest format."""
    return to_json(struct(*MESSAGE_KEYS), {"ignoreNullFields": "false"})


def indented_json() -> Column:
    """Serialise as indented ASCII JSON, byte-identical to ``json.dumps(post, indent=4)``."""
    members = []
    for key in MESSAGE_KEYS:
        is_string = isinstance(POST_SCHEMA[key].dataType, StringType)
        value = (
            _to_ascii_json_string(col(key)) if is_string else col(key).cast("string")
        )
        members.append(concat(lit(f'    "{key}": '), coalesce(value, lit("null"))))
    return concat(lit("{\n"), concat_ws(",\n", *members), lit("\n}"))


JSON_FORMATTERS = {"compact": compact_json, "indented": indented_json}


def _to_ascii_json_string(text: Column) -> Column:
    escaped = text
    for character, escape in _SHORT_ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(escape))
    runs = regexp_extract_all(escaped, lit("[ -~]+|[^ -~]+"), 0)
    escaped = array_join(transform(runs, _escape_run), "")
    body = when(text.rlike(r'["\\]|[^ -~]'), escaped).otherwise(text)
    return concat(lit('"'), body, lit('"'))


def _escape_run(run: Column) -> Column:
    """Escape a run as UTF-16 code units, with surrogate pairs, unless it is printable ASCII."""
    units = translate(F.hex(encode(run, "UTF-16BE")), "ABCDEF", "abcdef")
    return when(run.rlike("^[ -~]"), run).otherwise(
        regexp_replace(units, "....", r"\\u$0")
    )
