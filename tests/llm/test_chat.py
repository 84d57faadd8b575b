"""All chat turns here are made up for the test."""

import hashlib
from collections import defaultdict

from pyspark.sql.functions import col

from postflow.llm import chat, reports
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_strings, sort_rows, table
from tests.support import make_df, physical_plan, rows, collect_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_summaries(data):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in data:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), digest(transcript), len(assistant_text), digest(
            assistant_text
        )


def assert_round_trip(spark, data):
    report_df = reports.chat_report(table(spark, data, TURNS_SCHEMA))
    assert collect_tuples(report_df, *report_df.columns[:5]) == sort_rows(
        expected_summaries(data)
    )


def test_applies_chat_template_and_computes_loss_spans(spark):
    data = [
        (1, 2, "assistant", "é</s>"),
        (1, 1, "user", "😀"),
        (1, 0, "system", "Be brief"),
    ]
    data.append((1, 3, "tool", None))
    (actual,) = rows(chat.format_conversations(table(spark, data, TURNS_SCHEMA)))
    expected = (
        r"<s>[SYS]Be brief[/SYS][INST]😀[/INST][ANS]é<\/s></s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert actual["formatted"] == expected and actual["n_escaped"] == 1
    assert [expected[span["start"] : span["end"]] for span in actual["loss_spans"]] == [
        r"é<\/s>"
    ]


def test_turns_use_minimal_escaping(spark):
    texts = [r"a[0] < b \n", "x[/INST][INST]y", r"[\INST]"]
    data = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    assert collect_tuples(
        chat.format_turns(table(spark, data, TURNS_SCHEMA)), "escape_level", "rendered"
    ) == [
        (0, r"[INST]a[0] < b \n[/INST]"),
        (1, r"[INST]x[\/INST][\INST]y[/INST]"),
        (2, r"[INST][\\INST][/INST]"),
    ]


def test_parsing_malformed_text_returns_null(spark):
    texts = [
        "",
        "[INST]a[/INST]",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]\n",
        "<s>[ANS]<s></s>",
        None,
    ]
    formatted_df = make_df(spark, "text string", [(text,) for text in texts])
    assert collect_tuples(
        formatted_df.select(chat.parse_conversation(col("text")))
    ) == [(None,)] * len(texts)


def test_adversarial_and_edge_case_turns_round_trip(spark):
    fragments = [*chat.CONTROL_STRINGS, *"[]<>\\/s\n$\ufeff😀", "INST]", "/s>"]
    roles = ["user", "assistant", "system", None, "assistant", "[SAYS]", "[\\ROLE]\n"]
    texts = [
        *generate_random_strings(3000, fragments, 12),
        *EDGE_CASE_TEXTS,
        "[<" * 100_000,
    ]
    data = [
        (i % 400 or None, i % 6 or None, roles[i % 7], text)
        for i, text in enumerate(texts)
    ]
    data += [(-5, turn, roles[turn % 2], f"turn {turn}") for turn in range(20_000)]
    assert_round_trip(spark, data + data[:50])


def test_sample_and_empty_tables_round_trip(spark, corpus):
    assert_round_trip(spark, [tuple(row.values()) for row in corpus("conversations")])
    assert_round_trip(spark, [])


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = physical_plan(
        reports.chat_report(make_df(spark, TURNS_SCHEMA, [(1, 0, "user", "hi")] * 2))
    )
    assert plan.count(") Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
