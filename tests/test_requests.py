"""Tests for request validation and serving. All bodies, including malformed ones, are synthetic."""

import json
import random
from pathlib import Path

from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows
from tonewatch.jobs import serving
from tonewatch.operators.requests import validate_requests

REQUEST_SCHEMA = "request_id bigint, endpoint string, body string"
JSON_VALUES = [
    '"a"',
    '""',
    '"5"',
    r'"\u00e9\n\ud83d\ude00"',
    '"[\\"a\\"]"',
    "5",
    "1e999",
    "true",
    "null",
    r'" \\"',
    r'"\\\""',
    '[" a", 1e999]',
    "[]",
    '["a",""]',
    '["a",1]',
    '["a",null]',
    '[["a"]]',
    '[{"a":1,"a":2}]',
    '{"a":1,"a":2}',
    '{"x":{"a":1,"a":2},"text":"in","texts":["in"]}',
    '{"texts":["in"]}',
    "NaN",
    "01",
    "'a'",
    '"\\q"',
    '"a\nb"',
    '["a",]',
]


def validate_with_stdlib(endpoint, body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return "bad_json", None
    field = "text" if endpoint == "/predict" else "texts"
    if not isinstance(payload, dict) or field not in payload:
        return "missing_field", None
    texts = [payload[field]] if field == "text" else payload[field]
    is_valid = isinstance(texts, list) and all(isinstance(text, str) for text in texts)
    return ("ok", texts) if is_valid else ("wrong_type", None)


def test_validation_matches_stdlib_json_parser(frame):
    rng = random.Random(0)
    bodies = [None, "", " ", '1,"x":2', '1],"x":[2', *JSON_VALUES]
    keys = ['"text"', '"texts"', '"Text"', '"meta"', r'"\u0074ext"']
    for _ in range(3000):
        members = [f"{rng.choice(keys)} : {rng.choice(JSON_VALUES)}" for _ in range(3)]
        body = "{" + ",".join(members[: rng.randrange(4)]) + "}"
        mutations = [
            body[:-1],
            body + "x",
            body + body,
            f"[{body}]",
            f"\n{body} ",
            body + "]",
        ]
        bodies.append(rng.choice([body] * 20 + mutations))
    calls = [
        (endpoint, body)
        for endpoint in ("/predict", "/predict_batch")
        for body in bodies
    ]

    validated_df = validate_requests(
        frame([(n, *call) for n, call in enumerate(calls)], REQUEST_SCHEMA)
    )
    actual = {
        calls[row.request_id]: (row.verdict, row.texts)
        for row in validated_df.collect()
    }
    assert actual == {call: validate_with_stdlib(*call) for call in calls}


def test_validation_accepts_large_and_deeply_nested_json(frame):
    extras = [
        '"n":' + "1" * 5001,
        '"deep":' + "[" * 1500 + "]" * 1500,
        f'"{"k" * 50_001}":1',
    ]
    members = [
        '"text":"\\u00e9"',
        '"texts":["a",""]',
        '"text":1',
        '"texts":["a",1]',
        '"text":NaN',
    ]
    bodies = [f"{{{extra},{member}}}" for extra in extras for member in members]
    calls = [
        (endpoint, body)
        for endpoint in ("/predict", "/predict_batch")
        for body in bodies
    ]
    validated_df = validate_requests(
        frame([(n, *call) for n, call in enumerate(calls)], REQUEST_SCHEMA)
    )
    assert [
        (row.verdict, row.texts) for row in validated_df.orderBy("request_id").collect()
    ] == [
        validate_with_stdlib(endpoint, body.replace("1" * 5001, "1"))
        for endpoint, body in calls
    ]


def test_endpoints_write_separate_tables_in_shared_warehouse(frame, model, warehouse):
    bodies = {"/predict": '{"text": "great"}', "/predict_batch": '{"texts": ["bad"]}'}
    calls = [
        (endpoint, body) for endpoint in bodies for body in (bodies[endpoint], "{")
    ]
    requests_df = frame([(n, *call) for n, call in enumerate(calls)], REQUEST_SCHEMA)
    for endpoint in bodies:
        serving.process_requests(requests_df, endpoint, model, warehouse)
    serving.validate(requests_df, warehouse)
    for prefix, first_id in (("single", 0), ("list", 2)):
        assert collect_sorted_rows(
            warehouse.read(f"{prefix}_responses").select("request_id")
        ) == [(first_id,)]
        stored_df = warehouse.read(f"{prefix}_requests").select(
            "request_id", "body", "verdict"
        )
        assert collect_sorted_rows(stored_df) == [
            (first_id, None, "ok"),
            (first_id + 1, "{", "bad_json"),
        ]


def read_stored_responses(warehouse, table_name):
    files = Path(warehouse.path(table_name)).glob("*/*.json")
    lines = [line for file in files for line in file.read_text().splitlines()]
    return sorted(map(json.loads, lines), key=lambda response: response["request_id"])


def result(text, preview_length):
    prediction, confidence = brute_force.score(text)
    return {
        "prediction": prediction,
        "confidence": round(confidence, 4),
        "preview": text[:preview_length],
    }


def test_duplicate_requests_produce_one_response(frame, model, warehouse):
    text = " Great lamp! " * 20
    rows = [(1, "/predict", json.dumps({"text": text}))] * 3 + [
        (2, "/predict", "{}"),
        (3, "/", ""),
    ]
    processed_df = serving.process_requests(
        frame(rows, REQUEST_SCHEMA), "/predict", model, warehouse
    )
    assert collect_sorted_rows(processed_df.select("request_id", "status_code")) == [
        (1, 200),
        (2, 422),
    ]
    responses = read_stored_responses(warehouse, "single_responses")
    assert responses == [{"request_id": 1, **result(text, 100)}]
    quarantined_df = warehouse.table("single_requests").read(["rejected"]).drop("texts")
    assert_same_rows(quarantined_df, [(2, "/predict", "{}", "missing_field")])


def test_batch_response_preserves_input_order(frame, model, warehouse):
    texts = [f"{n} {'great' if n % 3 else 'bad'} " * 20 for n in range(1200)]
    rows = [
        (n, "/predict_batch", json.dumps({"texts": t}))
        for n, t in enumerate([texts, []])
    ]
    serving.process_requests(
        frame(rows, REQUEST_SCHEMA), "/predict_batch", model, warehouse
    )
    expected = [{"text_index": n, **result(text, 80)} for n, text in enumerate(texts)]
    assert read_stored_responses(warehouse, "list_responses") == [
        {"request_id": 0, "total": 1200, "results": expected},
        {"request_id": 1, "total": 0, "results": []},
    ]
