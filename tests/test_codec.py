"""Test payload decoding, encoding and repair against pure-Python reference implementations."""

import json
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from postflow.functions.wire import JSON_FORMATTERS
from postflow.operators.codec import DECODE_ERRORS, decode, encode
from postflow.plans.audits.topics import payload_schema_drift
from postflow.plans.ingest.feed_files import import_feed_files, import_lines
from postflow.plans.ingest.payloads import encode_wire_payloads, repair_bad_payloads
from postflow.plans.ingest.quarantine import readmit_quarantined_posts
from postflow.plans.upkeep.rebuild import rebuild_posts_from_all_sources
from postflow.schemas import MESSAGE_KEYS, POSITION_COLUMNS, POST_SCHEMA, POST_FIELDS
from tests.payloads import (
    EDGE_CASE_PAYLOADS,
    reference_decode,
    parse_first_json_value,
    read_fields,
    reference_repair,
)
from tests.support import (
    Tables,
    assert_same_rows,
    make_df,
    post,
    record,
    rows,
    collect_tuples,
    write_tables,
)

NULL_POST = dict.fromkeys(POST_FIELDS)
JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}

texts = st.none() | st.text(st.characters(codec="utf-8"))
counts = st.none() | st.integers(-(2**31), 2**31 - 1)
posts = st.tuples(texts, texts, texts, texts, counts, counts)


@pytest.fixture(scope="module")
def damaged(spark, tmp_path_factory):
    """Build tables of synthetic payloads, each with a random byte range deleted or replaced."""
    rng, records = random.Random(3), []
    valid_payload = json.dumps(
        post("p1", title='It\'s "é" \\', score=-120), ensure_ascii=False
    ).encode()
    replacements = [b"", *b'" \' \\ , : { } [ ] 0 . e - null "x": \xff \t'.split(b" ")]
    for offset in range(3_000):
        start = rng.randrange(len(valid_payload))
        end = start + rng.choice([0, 1, 2, 5, len(valid_payload)])
        records.append(
            record(
                offset,
                valid_payload[:start] + rng.choice(replacements) + valid_payload[end:],
            )
        )
    return Tables(
        spark, write_tables(tmp_path_factory.mktemp("damaged"), topic_records=records)
    )


@pytest.fixture(params=["sample", "awkward", "damaged"])
def logs(request):
    return request.getfixturevalue(request.param)


def test_edge_case_payloads_decode_to_expected_state_and_fields(spark):
    records = [
        record(offset, payload)
        for offset, (payload, _, _) in enumerate(EDGE_CASE_PAYLOADS)
    ]
    expected = [
        {"msg_offset": offset, "payload_state": state, **NULL_POST, **fields}
        for offset, (_, state, fields) in enumerate(EDGE_CASE_PAYLOADS)
    ]
    assert_same_rows(rows(decode(make_df(spark, "topic_records", records))), expected)


def test_every_record_decodes_to_one_row(logs):
    expected = [
        row | reference_decode(row["msg_value"])
        for row in logs.sql("FROM topic_records")
    ]
    assert_same_rows(rows(decode(logs.read("topic_records"))), expected)


def test_decode_rejects_unsupported_field_type(spark):
    with pytest.raises(ValueError, match="unsupported type"):
        decode(make_df(spark, "topic_records", []), StructType.fromDDL("posted date"))


@pytest.mark.parametrize("layout", JSON_FORMATTERS)
@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(posts, min_size=30, max_size=30))
def test_encode_decode_round_trip(spark, layout, values):
    sent = [dict(zip(POST_FIELDS, fields)) for fields in values]
    received = rows(
        decode(
            encode(make_df(spark, POST_SCHEMA.toDDL(), sent), lit("t"), layout=layout)
        )
    )
    assert_same_rows(received, sent)
    for message in received:
        expected_payload = {key: message[key] for key in MESSAGE_KEYS}
        assert list(json.loads(message["msg_value"]).items()) == list(
            expected_payload.items()
        )
        if layout == "indented":
            assert (
                message["msg_value"] == json.dumps(expected_payload, indent=4).encode()
            )


def test_wire_payloads_match_json_dumps(tables):
    expected = []
    for observation in tables.defined("flat_sightings"):
        payload = json.dumps({key: observation[key] for key in MESSAGE_KEYS}, indent=4)
        key_fields = {"id": observation["id"], "fetched_at": observation["fetched_at"]}
        expected.append(
            key_fields | {"payload": payload, "payload_bytes": len(payload)}
        )
    assert_same_rows(tables.run(encode_wire_payloads), expected)


def test_repair_returns_exactly_the_changed_records(logs):
    expected = [
        {name: row[name] for name in POSITION_COLUMNS}
        | reference_repair(row["msg_value"])
        for row in logs.sql("FROM topic_records")
        if reference_repair(row["msg_value"])
        != read_fields(parse_first_json_value(row["msg_value"]))
    ]
    assert_same_rows(logs.run(repair_bad_payloads), expected)


def test_repair_detects_integers_without_floating_point_rounding(spark, tmp_path):
    literals = [
        "7.0000000000000000001",
        "1e-400",
        "2147483647.00000001",
        "7.000",
        "120e-1",
        "1e2",
    ]
    records = [
        record(offset, f'{{"score": {text}}}') for offset, text in enumerate(literals)
    ]
    repaired_df = repair_bad_payloads(
        spark, write_tables(tmp_path, topic_records=records)
    )
    assert collect_tuples(repaired_df, "msg_offset", "score") == [
        (3, 7),
        (4, 12),
        (5, 100),
    ]


def test_quarantine_readmits_only_repaired_records_with_id(tables):
    expected = []
    for row in tables.sql("FROM topic_records WHERE topic = 'posts'"):
        decoded = reference_decode(row["msg_value"])
        repaired = reference_repair(row["msg_value"])
        if (state := decoded.pop("payload_state")) in DECODE_ERRORS:
            readmitted = repaired != decoded and repaired["id"] is not None
            outcome = {
                "msg_offset": row["msg_offset"],
                "fault": state,
                "readmitted": readmitted,
            }
            expected.append(outcome | (repaired if readmitted else NULL_POST))
    assert {row["readmitted"] for row in expected} == {True, False}
    assert_same_rows(tables.run(readmit_quarantined_posts), expected)


def test_schema_drift_reports_every_observed_key_and_type(logs):
    timestamps_by_group = defaultdict(list)
    for row in logs.sql("FROM topic_records"):
        if isinstance(parsed := parse_first_json_value(row["msg_value"]), dict):
            for key, value in parsed.items():
                timestamps_by_group[row["topic"], key, JSON_TYPES[type(value)]].append(
                    row["msg_timestamp"]
                )
    assert collect_tuples(payload_schema_drift(logs.spark, logs.path)) == sorted(
        (
            *group_key,
            len(timestamps),
            min(timestamps),
            max(timestamps),
            group_key[1] in POST_FIELDS,
        )
        for group_key, timestamps in timestamps_by_group.items()
    )


def reference_import(line):
    state = reference_decode(line)["payload_state"]
    parsed = parse_first_json_value(line)
    if state != "ok":
        return {"status": state, **NULL_POST}
    for field, nested_field in (("author", "name"), ("subreddit", "display_name")):
        if not isinstance(parsed.get(field), dict | None):
            return {"status": "mistyped", **NULL_POST}
        parsed[field] = (parsed.get(field) or {}).get(nested_field)
    if parsed.get("id") is None:
        return {"status": "no_id", **NULL_POST}
    return {"status": "ok", **read_fields(parsed)}


def test_import_assigns_status_to_each_non_blank_line(tables):
    lines = tables.sql("FROM feed_lines")
    expected = [
        {"file_name": row["file_name"], **reference_import(row["raw_line"])}
        for row in lines
    ]
    non_blank = [row for row in expected if row["status"] != "empty"]
    assert_same_rows(tables.run(import_feed_files), non_blank)


def test_rebuild_uses_latest_non_null_value_per_field(tables):
    exported = (
        reference_import(row["raw_line"]) for row in tables.sql("FROM feed_lines")
    )
    sources = {
        "collection": (tables.defined("stamped_documents"), "stamp"),
        "export": ([row for row in exported if row["status"] == "ok"], None),
        "feed": (tables.defined("flat_sightings"), "fetched_at"),
        "topic": (tables.defined("decoded_records"), "msg_timestamp"),
    }
    versions_by_id, removals, expected = (
        defaultdict(list),
        tables.sql("FROM removals"),
        [],
    )
    for name, (source_rows, ts_col) in sources.items():
        for row in source_rows:
            versions_by_id[row["id"]].append(
                (name, (row.get(ts_col) is not None, row.get(ts_col)), row)
            )
    removed_authors = {removal["author"] for removal in removals}
    for post_id in versions_by_id.keys() - {
        None,
        *(removal["post_id"] for removal in removals),
    }:
        source_names, sort_keys, versions = zip(*versions_by_id[post_id])
        rebuilt = {
            "sources": ",".join(dict.fromkeys(source_names)),
            "last_seen": max(sort_keys)[1],
        }
        for field in POST_FIELDS:
            non_null = [
                (key, row[field])
                for key, row in zip(sort_keys, versions)
                if row[field] is not None
            ]
            rebuilt[field] = max(non_null)[1] if non_null else None
        expected.append(
            rebuilt | ({"author": None} if rebuilt["author"] in removed_authors else {})
        )
    assert_same_rows(tables.run(rebuild_posts_from_all_sources), expected)


def test_import_splits_text_files_into_posts_and_quarantine(tmp_path, folder):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "day 1+2.jsonl").write_text(
        '{"id":"a"}\n\n<html>\n{"score":1}\n'
    )
    import_lines(folder / "landing", folder / "imported")
    assert collect_tuples((folder / "imported/table=posts").read("id string")) == [
        ("a",)
    ]
    quarantine_dir = folder / "imported/table=quarantine"
    assert collect_tuples(
        quarantine_dir.read("file_name string, status string, raw_line string")
    ) == [
        ("day 1+2.jsonl", "malformed", "<html>"),
        ("day 1+2.jsonl", "no_id", '{"score":1}'),
    ]
