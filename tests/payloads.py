"""Edge-case payloads and a pure-Python reference decoder for validating the Spark decoder.

All corrupted payloads are synthetic.
"""

import json
import re
from decimal import Decimal

from postflow.schemas import POST_FIELDS

COUNT_FIELDS = ("score", "num_comments")
_EDGE_CASE_COUNTS = (
    b'"7" "-07" "7.0" "+7" "7\\n" "" 1.5 7.0 1e2 NaN true 2147483648 [1] {}'.split()
)
_EDGE_CASE_COUNTS += b"7.0000000000000000001 1e-400 2147483647.00000001 1200e-2 -0.5E+1 0e-9 1e99".split()

# Each case is (payload, expected state, expected non-null fields).
EDGE_CASE_PAYLOADS = [
    (None, "empty", {}),
    (b"", "empty", {}),
    (b" \t\r\n", "empty", {}),
    (b"\x0c", "malformed", {}),
    (b"not json", "malformed", {}),
    (b"null", "malformed", {}),
    (b"5", "malformed", {}),
    (b'"text"', "malformed", {}),
    (b"[]", "malformed", {}),
    (b'[{"id":"x","score":"4"}]', "malformed", {}),
    (
        b'[{"id":"x1","score":4.00000000000000000001,"num_comments":2.0}]',
        "malformed",
        {},
    ),
    (b'{1:2,"score":"4"}', "malformed", {}),
    (b'[{"id":"x"},{"id":"y"}]', "malformed", {}),
    (b'["{\\"id\\":\\"x\\"}"]', "malformed", {}),
    (b'{"id":"x","score":1', "malformed", {}),
    (b'{"id":"x","score":"7","title":"cut', "malformed", {}),
    (b'{"id":"a\\q, "title":"b"}', "malformed", {}),
    (b'{"id":"raw\ttab"}', "malformed", {}),
    (b"{}", "ok", {}),
    (b'{"id":"x","zzz":1,"author":null,"_doubtful":"no"}', "ok", {"id": "x"}),
    (b'{"ID":"x","Score":1}', "ok", {}),
    (b'{"id":"x","\\u0049d":"y","TITLE" :"t","Num_Comments":3}', "ok", {"id": "x"}),
    (b'{"id":"x","id":"y"}', "ok", {"id": "y"}),
    (b'{"id":"x"}{"id":"y"}', "ok", {"id": "x"}),
    (b'{"id":"x"} it\'s junk', "ok", {"id": "x"}),
    (b"{'id':'x','title':'say \"hi\"'}", "ok", {"id": "x", "title": 'say "hi"'}),
    (b'{"id":"\xff\xfe"}', "ok", {"id": "��"}),
    (b'{"id":"","score":-2147483648}', "ok", {"id": "", "score": -2147483648}),
    (b'{"id":"x","score":"bad","score":5}', "ok", {"id": "x", "score": 5}),
    (b'{"id":"x","flair":{"text":"f"},"over_18":true,"ratio":0.5}', "ok", {"id": "x"}),
    (
        b'{"id":"x","flair":"~","over_18":"true","big":12345678901234567890123}',
        "ok",
        {"id": "x"},
    ),
    (
        b'{"id":"x","author":{"name":"ann"}}',
        "ok",
        {"id": "x", "author": '{"name":"ann"}'},
    ),
    (b'{"author":"{\\"name\\":\\"ann\\"}"}', "ok", {"author": '{"name":"ann"}'}),
    (
        b'{"id":12,"title":true,"author":{"name": 1},"subreddit":[1, 2]}',
        "ok",
        {"id": "12", "title": "true", "author": '{"name":1}', "subreddit": "[1,2]"},
    ),
    (b'{"id":"x","score":5,"score":"bad"}', "mistyped", {"id": "x"}),
    *(
        (
            b'{"score":%s,"id":"x","num_comments":2}' % value,
            "mistyped",
            {"id": "x", "num_comments": 2},
        )
        for value in _EDGE_CASE_COUNTS
    ),
]

_QUOTED_STRING_PATTERN = re.compile(
    r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'""", re.DOTALL
)


def as_text(payload):
    return (
        payload.decode(errors="replace")
        if isinstance(payload, bytes)
        else payload or ""
    )


def parse_first_json_value(payload, parse_float=float):
    """Return the first JSON value in the payload, or None if it cannot be parsed."""

    def normalize_quotes(match):
        tokens = re.findall(r"\\.|.", match[0][1:-1], re.DOTALL)
        return (
            '"'
            + "".join({"\\'": "'", '"': '\\"'}.get(token, token) for token in tokens)
            + '"'
        )

    normalized = _QUOTED_STRING_PATTERN.sub(normalize_quotes, as_text(payload)).lstrip(
        " \t\r\n"
    )
    try:
        return json.JSONDecoder(parse_float=parse_float).raw_decode(normalized)[0]
    except ValueError:
        return None


def read_fields(parsed):
    def cast_field(name, value):
        if name in COUNT_FIELDS:
            return value if type(value) is int and -(2**31) <= value < 2**31 else None
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    parsed = parsed if isinstance(parsed, dict) else {}
    return {name: cast_field(name, parsed.get(name)) for name in POST_FIELDS}


def reference_decode(payload):
    parsed = parse_first_json_value(payload)
    fields = read_fields(parsed)
    if not as_text(payload).strip(" \t\r\n"):
        state = "empty"
    elif not isinstance(parsed, dict):
        state = "malformed"
    elif any(
        parsed.get(name) is not None and fields[name] is None for name in COUNT_FIELDS
    ):
        state = "mistyped"
    else:
        state = "ok"
    return {"payload_state": state, **fields}


def parse_members_leniently(payload, parse_float):
    parsed = parse_first_json_value(payload, parse_float)
    if isinstance(parsed, list) and len(parsed) == 1:
        parsed = parsed[0]
    members = parsed.items() if isinstance(parsed, dict) else []
    return {key.lower(): value for key, value in members if key.isascii()}


def reference_repair(payload):
    parsed = parse_members_leniently(payload, float)
    parsed_exact = parse_members_leniently(payload, Decimal)
    if isinstance(parsed.get("author"), dict):
        name = parsed["author"].get("name")
        parsed["author"] = name if isinstance(name, str) else None
    for name in COUNT_FIELDS:
        value = parsed_exact.get(name)
        is_int_string = isinstance(value, str) and re.fullmatch("-?[0-9]+", value)
        if is_int_string or (
            isinstance(value, Decimal) and value == value.to_integral_value()
        ):
            parsed[name] = int(value)
    return read_fields(parsed)
