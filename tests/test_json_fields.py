"""Tests for JSON field counts against a recursive traversal of each document. All documents are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from random import Random

from tallyfork.operators.json_fields import count_fields
from tests.support import values

PATH_SEGMENTS = {
    "a": ".a",
    "B_2": ".B_2",
    "a.b": '["a.b"]',
    "": '[""]',
    'ä"': '["ä\\""]',
    "a\n": '["a\\n"]',
}
SCALARS = [None, True, False, 0, -1.5, 1e300, "", "null", "{", "[1]"]
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def random_json_value(rng: Random, depth: int) -> object:
    value_kind = rng.randrange(3) if depth else 0
    if value_kind == 0:
        return rng.choice(SCALARS)
    members = {
        name: random_json_value(rng, depth - 1)
        for name in rng.sample(list(PATH_SEGMENTS), rng.randrange(4))
    }
    return members if value_kind == 1 else list(members.values())


def walk_json(value: object, path: str = "$") -> Iterator[tuple[str, str]]:
    yield path, JSON_TYPE_NAMES.get(type(value), "null")
    if isinstance(value, dict):
        for name, member in value.items():
            yield from walk_json(member, path + PATH_SEGMENTS[name])
    elif isinstance(value, list):
        for member in value:
            yield from walk_json(member, path + "[]")


def test_field_counts_match_recursive_traversal(spark):
    rng = Random(0)
    nested_document = json.loads('{"a": [' * 4 + "null, 7" + "]}" * 4)
    documents = [
        (rng.choice(["x", None]), random_json_value(rng, 4)) for _ in range(300)
    ] + [("x", nested_document)] * 2
    expected = Counter(
        (group_key, *field)
        for group_key, value in documents
        for field in walk_json(value)
    )
    rows = [(group_key, json.dumps(value)) for group_key, value in documents]
    field_counts = count_fields(
        spark.createDataFrame(rows, "value string, document string"), ["value"]
    ).collect()
    assert (
        len(field_counts) == len(expected)
        and {row[:3]: row.occurrences for row in field_counts} == expected
    )


def test_malformed_json_is_counted_as_invalid(spark):
    invalid_documents = [None, "", "{", "1 2", "1, 2", '{"a": 1} x', "nul"]
    counts_df = count_fields(
        spark.createDataFrame(
            [(text,) for text in invalid_documents], "document string"
        )
    )
    assert values(counts_df, *counts_df.columns) == [
        ("$", "invalid", len(invalid_documents))
    ]


def test_empty_input_returns_no_fields(spark):
    assert count_fields(spark.createDataFrame([], "document string")).collect() == []
