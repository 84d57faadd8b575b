r"""Render conversations for training with round-trip validation, using only built-in SQL functions.

The chat template has the following grammar, where a body is any text without a control string::

    conversation = "<s>" turn*
    turn         = "[SYS]" body "[/SYS]" | "[INST]" body "[/INST]" | "[ANS]" body "</s>"
                 | "[ROLE]" body "[SAYS]" body "[/ROLE]"

The parser removes one backslash from anything that looks like an escaped control string, so
``[\INST]`` parses as ``[INST]`` and ``[\\INST]`` as ``[\INST]``. Each turn is first rendered
unescaped, parsed and compared with its source. The escape level increases only while they differ.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    decode,
    encode,
    expr,
    flatten,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from postflow.llm.corpus import coerce_text

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(tag for pair in ROLE_DELIMITERS.values() for tag in pair),
    *CUSTOM_ROLE_DELIMITERS,
)

# Possessive quantifiers prevent backtracking, so parsing is deterministic and takes linear time.
_CONTROL = "|".join(map(re.escape, CONTROL_STRINGS))
_BODY = rf"(?:[^\[<]++|(?!{_CONTROL})[\[<])*+"
_TURN = "|".join(
    _BODY.join(map(re.escape, tags))
    for tags in (*ROLE_DELIMITERS.values(), CUSTOM_ROLE_DELIMITERS)
)
_CONVERSATION = rf"\A{BOS_TOKEN}(?:{_TURN})*+\z"
_CUSTOM_ROLE_HEADER = rf"{re.escape(CUSTOM_ROLE_DELIMITERS[0])}({_BODY}){re.escape(CUSTOM_ROLE_DELIMITERS[1])}"
_ROLE_AND_TEXT = rf"\A(?:{_CUSTOM_ROLE_HEADER}|{_CONTROL})({_BODY})"

_CONTROL_SUFFIX = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
# Level 0 escapes nothing, level 1 control strings, and level 2 also text that looks escaped.
_ESCAPE_LEVELS = (
    None,
    rf"([\[<])(?={_CONTROL_SUFFIX})",
    rf"([\[<])(?=\\*+(?:{_CONTROL_SUFFIX}))",
)
_ESCAPED = rf"([\[<])\\(?=\\*+(?:{_CONTROL_SUFFIX}))"


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Return the ``formatted`` text, ``loss_spans`` and ``n_escaped`` turn count per ``conv_id``.

    The spans (``start``, exclusive ``end``, in code points) cover exactly the assistant's texts.
    Rows are ordered by ``turn`` (nulls last), then by role and text; duplicates are kept. A null
    role or text is treated as empty, and all rows with a null id form one conversation.
    Other columns are ignored, and empty input produces no rows.

    Requires one shuffle. Each conversation must fit in a single output row;
    :func:`format_turns` has no such limit.
    """
    window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_len = F.sum(length("rendered")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    assembled_df = (
        format_turns(_select_turns(conversations).repartition("conv_id"))
        .withColumns(
            {"source": xxhash64("role", "text"), "end": running_len + len(BOS_TOKEN)}
        )
        .groupBy("conv_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(end, role, rendered, source))) AS turns"
            ),
            expr("count_if(escape_level > 0) AS n_escaped"),
        )
        .withColumn(
            "formatted", concat(lit(BOS_TOKEN), array_join("turns.rendered", ""))
        )
    )
    formatted = col("formatted")
    parsed_hashes = transform(
        parse_conversation(formatted), lambda turn: xxhash64(turn.role, turn.text)
    )
    validated = when(parsed_hashes == col("turns.source"), formatted).otherwise(
        raise_error(lit("a conversation does not read back as it was written"))
    )
    opening, closing = map(len, ROLE_DELIMITERS["assistant"])
    spans_sql = f"""transform(
        filter(turns, turn -> turn.role = 'assistant'),
        turn -> (turn.end - length(turn.rendered) + {opening} AS start, turn.end - {closing} AS end)
    ) AS loss_spans"""
    return assembled_df.select(
        "conv_id", validated.alias("formatted"), expr(spans_sql), "n_escaped"
    )


def format_turns(conversations: DataFrame) -> DataFrame:
    """Return each turn ``rendered`` at the lowest ``escape_level`` that round-trips unchanged."""
    role = col("role")
    text = col("text")
    level = col("escape_level")
    candidates = [
        _render_turn(_escape(role, pat), _escape(text, pat)) for pat in _ESCAPE_LEVELS
    ]
    valid_levels = [
        when(
            parse_conversation(concat(lit(BOS_TOKEN), candidate))
            == array(struct(role, text)),
            i,
        )
        for i, candidate in enumerate(candidates)
    ]
    rendered_cases = [
        when(level == i, candidate) for i, candidate in enumerate(candidates)
    ]
    round_trip_error = raise_error(
        lit("a turn does not read back at any level of escaping")
    )
    return (
        _select_turns(conversations)
        .withColumn("escape_level", coalesce(*valid_levels, round_trip_error))
        .withColumn("rendered", coalesce(*rendered_cases))
    )


def parse_conversation(formatted: Column) -> Column:
    """Parse a formatted conversation into (``role``, ``text``) turns; null if it is malformed."""

    def parse_turn(turn: Column) -> Column:
        name, text = (
            _unescape(regexp_extract(turn, _ROLE_AND_TEXT, group)) for group in (1, 2)
        )
        role_cases = [
            when(turn.startswith(tags[0]), role)
            for role, tags in ROLE_DELIMITERS.items()
        ]
        return struct(coalesce(*role_cases, name).alias("role"), text.alias("text"))

    turns = regexp_extract_all(formatted, lit(_TURN), 0)
    return when(formatted.rlike(_CONVERSATION), transform(turns, parse_turn))


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each span in a formatted conversation."""

    # UTF-32 is fixed-width, so a span can be located without scanning from the start. Decode it
    # with the preceding character, since a leading U+FEFF would be read as a byte order mark.
    def extract_spans(utf32: Column) -> Column:
        def extract_span(span: Column) -> Column:
            num_bytes = 4 * (span.end - span.start + 1)
            span_bytes = substring(
                utf32, (4 * span.start - 3).cast("int"), num_bytes.cast("int")
            )
            return _unescape(substr(decode(span_bytes, "UTF-32"), lit(2)))

        return transform(spans, extract_span)

    return flatten(transform(array(encode(formatted, "UTF-32")), extract_spans))


def _select_turns(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        "conv_id",
        "turn",
        coerce_text("role").alias("role"),
        coerce_text().alias("text"),
    )


def _render_turn(role: Column, text: Column) -> Column:
    role_cases = [
        when(role == name, concat(lit(opening), text, lit(closing)))
        for name, (opening, closing) in ROLE_DELIMITERS.items()
    ]
    opening, separator, closing = map(lit, CUSTOM_ROLE_DELIMITERS)
    return coalesce(*role_cases, concat(opening, role, separator, text, closing))


def _escape(text: Column, pattern: str | None) -> Column:
    return regexp_replace(text, pattern, r"$1\\") if pattern else text


def _unescape(body: Column) -> Column:
    return regexp_replace(body, _ESCAPED, "$1")
