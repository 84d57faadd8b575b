"""All addresses and numbers here are made up for the test."""

import hashlib
import re

import pyarrow as pa
import pytest

from postflow.llm import reports
from postflow.llm.disguises import deobfuscate
from postflow.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    find_plain_spans,
    redact_personal_data,
    find_spans_by_row,
    find_spans,
)
from tests.llm.support import (
    generate_random_strings,
    make_edge_case_documents,
    sort_rows,
    table,
)
from tests.support import physical_plan, rows, collect_tuples

CARD_NUMBER = "4111111111111111"


def digits(text):
    return [int(char) for char in re.findall("[0-9]", text)]


def is_luhn_valid(card_digits):
    weighted = (digit * (1 + i % 2) for i, digit in enumerate(reversed(card_digits)))
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(digits(text)) <= 19 and is_luhn_valid(digits(text)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}


def reference_find_pii(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_plain_spans_match_reference():
    fragments = [
        *"a@@..+-() 019é",
        "255",
        "256",
        "a.b",
        "1.2",
        "4111",
        "1111",
        "+1",
        CARD_NUMBER,
    ]
    seen_kinds = set()
    for text in generate_random_strings(20_000, fragments, 16):
        expected = reference_find_pii(text)
        assert sorted(span[:3] for span in find_plain_spans(text)) == sorted(
            expected
        ), text
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == set(PII_KINDS)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "ann [at] example [dot] com"),
        ("email", "ann(AT)example(.)co(dot)uk"),
        ("email", "ann dot lee at mail.example dot org"),
        ("email", "ann-at-example-dot-org"),
        ("email", "ann.lee7 at example.org"),
        ("email", "ann AT example.org"),
        ("email", "ann @ example . com"),
        (
            "email",
            "\N{CYRILLIC SMALL LETTER A}nn＠ex\N{GREEK SMALL LETTER ALPHA}mple．com",
        ),
        ("email", "ﬁona\N{ZERO WIDTH SPACE}@exam\N{SOFT HYPHEN}ple.com"),
        ("email", "josé.garcía@münchen.example"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot Seven"),
        ("ip", "١٩٢.٠.٢.١"),
        ("card", "four" + " one" * 15),
        ("card", "vier" + ", eins" * 15),
        ("card", "４１１１ 1111 one-one-one-one 𝟏𝟏𝟏𝟏"),
        ("phone", "plus one two zero two five five five zero one four two"),
        ("phone", "＋33 un deux trois quatre cinq six sept huit neuf"),
    ],
)
def test_obfuscated_pii_maps_to_source_offsets(kind, disguised):
    prefix = "😀 ﬂag\N{ZERO WIDTH SPACE} two three; write: "
    expected = (kind, len(prefix), len(prefix) + len(disguised), False)
    assert expected in find_spans_by_row(pa.array([f"{prefix}{disguised}; thanks"]))[0]


@pytest.mark.parametrize(
    "text",
    [
        "Visit us at example.com, or look at the dot com boom.",
        "One or two of us meet at nine. Three plus four is seven.",
        "Il a un 411111111111114 et version 1.2.3",
        "Привет, мир. Καλημέρα at home.",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert find_spans(text) == []


def test_adjacent_numbers_are_detected_separately():
    text = f"+1 (202) 555-0142 192.0.2.17 {CARD_NUMBER} {CARD_NUMBER}"
    actual = {text[span.start : span.end] for span in find_spans(text)}
    assert actual == {"+1 (202) 555-0142", "192.0.2.17", CARD_NUMBER}


def test_line_prefilter_misses_no_spans():
    fragments = [
        *"aé.\n -ＡK",
        "one",
        " two ",
        " at ",
        " dot ",
        "[at]",
        "(.)",
        " . ",
        "com",
        " AT ",
    ]
    texts = generate_random_strings(20_000, fragments, 14)
    expected = {i: spans for i, text in enumerate(texts) if (spans := find_spans(text))}
    assert len(expected) > 20 and find_spans_by_row(pa.array(texts)) == expected


def test_deobfuscated_characters_map_to_source_in_order():
    for text in generate_random_strings(
        2000, ["x", " ", "one", " dot ", "[at]", "ﬁ", "\N{ZERO WIDTH SPACE}", "２"]
    ):
        deobfuscated = deobfuscate(text)
        spans = [
            deobfuscated.source_span(i, i + 1) for i in range(len(deobfuscated.text))
        ]
        assert spans == sorted(spans) and all(
            0 <= start < end <= len(text) for start, end in spans
        )
        assert all(
            text[slice(*s)] == "x"
            for s, char in zip(spans, deobfuscated.text)
            if char == "x"
        )


@pytest.mark.parametrize(
    "unit", ["a", "9", "1 ", "a.", "@a", "+1", "one ", "-at-a", "a1_", "0."]
)
def test_scans_repetitive_input_in_linear_time(unit):
    find_spans(unit * (100_000 // len(unit)) + "@")


def test_returns_one_row_per_edge_case_document(spark):
    data = [*make_edge_case_documents(), (7, "é\n😀 " + "pad " * 600_000 + "a@b.cc")]
    actual = rows(find_personal_data(table(spark, data)))
    assert sort_rows((row["doc_id"],) for row in actual) == sort_rows(
        row[:1] for row in data
    )
    span = {"kind": "email", "start": 2_400_004, "end": 2_400_010, "plain": True}
    assert [row for row in actual if row["spans"]] == [{"doc_id": 7, "spans": [span]}]
    assert rows(find_personal_data(table(spark, []))) == []


def test_redaction_changes_only_texts_with_pii(spark):
    data = [
        (1, f"{CARD_NUMBER}@example.com or bo [at] example.org.", 0),
        (2, None, 5),
        (3, "hi", None),
    ]
    documents_df = table(spark, data, "doc_id long, text string, n_chars long")
    redacted_df = redact_personal_data(documents_df)
    assert redacted_df.dtypes == documents_df.dtypes
    expected = [(1, "[EMAIL] or [EMAIL].", 19), *data[1:]]
    assert collect_tuples(redacted_df, "doc_id", "text", "n_chars") == expected


def test_report_matches_reference(sample, corpus):
    report_df = reports.personal_data_report(sample.spark, sample.path)
    rows_by_doc_id = {row["doc_id"]: row for row in rows(report_df)}
    for document in corpus("documents"):
        spans, row = (
            reference_find_pii(document["text"]),
            rows_by_doc_id[document["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PII_KINDS
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert digits(document["text"]) or not row["spans"]
    assert "Exchange" not in physical_plan(report_df)
