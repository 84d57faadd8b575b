"""Detect and redact plain or obfuscated PII: email and IP addresses, card and phone numbers."""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length, struct
from pyspark.sql.pandas.types import from_arrow_type

from postflow.llm.arrays import iter_bounded_slices, lengths_to_offsets
from postflow.llm.corpus import configure_for_long_rows, select_texts, coerce_text
from postflow.llm.disguises import PII_CANDIDATE_PATTERN, deobfuscate

PII_KINDS = ("email", "ip", "card", "phone")

# Emails are matched outwards from the "@". This is equivalent to a single leftmost search, but
# takes linear time on long runs of letters. Backtracking is limited in the other patterns too.
_REVERSED_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOP_LEVEL_DOMAIN = re.compile(r"\.[A-Za-z]{2,}$")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "plain": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    plain: bool = True


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans``, sorted by start, then :data:`PII_KINDS` order.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, as code point offsets into the
    source text. ``plain`` is true if it was detected without deobfuscation. No shuffle is needed.

    Returns one row per input row, even if its id is null or duplicated. A null or empty text has no
    spans. Long texts are scanned in full, in linear time.
    Other columns are ignored, and empty input returns no rows.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = find_spans_by_row(texts)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    return select_texts(documents).select("doc_id", detect_spans("text").alias("spans"))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged into one tag. For redacted rows, ``n_chars`` (if present) is set to
    the new length. All other rows, including those with null text, are returned unchanged.
    """

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, spans in find_spans_by_row(texts).items():
            redacted[row] = redact(texts[row].as_py(), spans)
        return pa.array(redacted, pa.string())

    updated_row = col("row").withField("text", coalesce("changed", "row.text"))
    if "n_chars" in documents.columns:
        redacted_length = length("changed").cast("long")
        updated_row = updated_row.withField(
            "n_chars", coalesce(redacted_length, "row.n_chars")
        )
    return (
        configure_for_long_rows(documents)
        .select(
            struct("*").alias("row"), redact_or_null(coerce_text()).alias("changed")
        )
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def find_spans_by_row(texts: pa.Array) -> dict[int, list[Span]]:
    """Return PII spans keyed by row index.

    Spans never cross a line break, so only lines that match the candidate pattern need a full scan.
    """
    spans_by_row = defaultdict(list)
    for row_slice in iter_bounded_slices(texts):
        lines_by_row = pc.split_pattern(texts[row_slice], "\n")
        lines = lines_by_row.flatten()
        row_offsets = lines_by_row.offsets.to_numpy()
        line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
        candidates = np.flatnonzero(
            pc.match_substring_regex(lines, PII_CANDIDATE_PATTERN, ignore_case=True)
        )
        row_indices = np.searchsorted(row_offsets, candidates, "right") - 1
        char_offsets = line_starts[candidates] - line_starts[row_offsets[row_indices]]
        for line, row, offset in zip(
            lines.take(candidates).to_pylist(), row_indices, char_offsets
        ):
            for kind, start, end, plain in find_spans(line):
                spans_by_row[row_slice.start + row].append(
                    Span(kind, start + offset, end + offset, plain)
                )
    return spans_by_row


def find_spans(text: str) -> list[Span]:
    """Return the plain PII spans in a text, plus any additional spans found after deobfuscation."""
    spans = list(find_plain_spans(text))
    deobfuscated = deobfuscate(text)
    if deobfuscated.text != text:
        covered = {kind: bytearray(len(text)) for kind in PII_KINDS}
        for span in spans:
            covered[span.kind][span.start : span.end] = b"\1" * (span.end - span.start)
        for kind, start, end, _ in find_plain_spans(deobfuscated.text):
            if kind == "email" and not _TOP_LEVEL_DOMAIN.search(
                deobfuscated.text, start, end
            ):
                continue
            start, end = deobfuscated.source_span(start, end)
            if not all(covered[kind][start:end]):
                spans.append(Span(kind, start, end, plain=False))
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches per PII kind, skipping any that fail validation."""
    yield from _find_emails(text)
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(kind, *match.span())


def redact(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += text[position : span.start], f"[{span.kind.upper()}]"
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def _find_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        local_part_length = _REVERSED_LOCAL_PART.match(
            text[min_start : domain.start()][::-1]
        ).end()
        if local_part_length:
            yield Span("email", domain.start() - local_part_length, domain.end())
        min_start = domain.end() if local_part_length else domain.start()


def _is_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    """Return whether the candidate has 14 to 19 digits and passes the Luhn check."""
    digits = [int(char) for char in reversed(candidate) if char.isdigit()]
    if not 14 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 10 <= sum(map(str.isdigit, candidate)) <= 15
