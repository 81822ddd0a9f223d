"""Tests for JSON Patch generation, verified by applying the patches. All documents are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime
from random import Random

from pyspark.sql import functions as F

from tallyfork.operators.json_patches import diff_documents
from tallyfork.plans.documents import publish_order_patches
from tallyfork.plans.ledger import Ledger
from tallyfork.sources.order_documents import NESTED, serialize_documents
from tests.support import LOCATION_ALIASES, order, values, write_tables

FIELD_NAMES = ["a", "A", "", "a/b", "~1", "0", 'ä"\n']
SCALARS = [None, True, False, 0, 7, -1.5, "", "7", "null", "{", "[1]"]


def random_json_value(rng: Random, depth: int) -> object:
    kind = rng.randrange(3) if depth else 0
    if kind == 0:
        return rng.choice(SCALARS)
    members = {
        name: random_json_value(rng, depth - 1)
        for name in rng.sample(FIELD_NAMES, rng.randrange(5))
    }
    return members if kind == 1 else list(members.values())


def apply_random_edits(rng: Random, value: object) -> object:
    if rng.random() < 0.15:
        return random_json_value(rng, 1)
    if isinstance(value, list):
        return [
            apply_random_edits(rng, member)
            for member in [*value, None, {}][: rng.randrange(7)]
        ]
    if isinstance(value, dict):
        members = {rng.choice(FIELD_NAMES): None, **value}
        return {
            name: apply_random_edits(rng, member)
            for name, member in members.items()
            if rng.random() < 0.8
        }
    return value


def apply_reference_patch(text: str | None, patch: list[dict]) -> str | None:
    """Apply RFC 6902 operations. The document, if present, is wrapped in a dict under the key ""."""
    wrapper = {} if text is None else {"": json.loads(text)}
    for operation in patch:
        parent, key = [wrapper], 0
        for token in operation["path"].split("/"):
            parent = parent[key]
            key = (
                int(token)
                if isinstance(parent, list)
                else token.replace("~1", "/").replace("~0", "~")
            )
        if operation["op"] != "add":
            del parent[key]
        if operation["op"] != "remove" and isinstance(parent, list):
            assert key <= len(parent)
            parent.insert(key, operation["value"])
        elif operation["op"] != "remove":
            parent[key] = operation["value"]
    # JSON has a single number type, so 30 and 30.00 must serialize identically.
    return (
        json.dumps(json.loads(json.dumps(wrapper[""]), parse_int=float), sort_keys=True)
        if wrapper
        else None
    )


def test_patch_transforms_document_into_next_version(spark):
    rng = Random(0)
    originals = [random_json_value(rng, 3) for _ in range(400)]
    pairs = [
        ('{"a": 1, "b": [2]}', '{"b":[2],"a":1}'),
        ('{"a": [1, 2, 3], "b": 1}', '{"a": [4], "b": 1}'),
        ("{", "1"),
    ]
    pairs += [
        (None, "null"),
        ("[]", None),
        (None, None),
        ("[]", json.dumps([*range(12)])),
    ]
    pairs += [
        (json.dumps(value), json.dumps(apply_random_edits(rng, value)))
        for value in originals
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    diff_df = diff_documents(
        spark.createDataFrame(rows, "path long, before string, after string"), "path"
    )
    patches = {
        doc_id: json.loads(patch)
        for doc_id, patch in diff_df.select("path", F.to_json("patch")).collect()
    }

    assert patches[1] == [
        {"op": "replace", "path": "/a/0", "value": 4},
        *[{"op": "remove", "path": "/a/1"}] * 2,
    ]
    assert patches[2] == [{"op": "add", "path": "", "value": 1}]
    for doc_id, before, after in rows[:2] + rows[3:]:
        assert apply_reference_patch(
            before, patches.get(doc_id, [])
        ) == apply_reference_patch(after, [])
        assert (doc_id in patches) == (
            apply_reference_patch(before, []) != apply_reference_patch(after, [])
        )


def test_order_patches_worked_example(spark, tmp_path):
    early = {"exported_at": datetime(2023, 7, 2)}
    late = {"exported_at": datetime(2023, 8, 2)}
    feed = [
        order("P-1: 1", "1 Taco", sub_total=9, order_status="NEW", **early),
        order(order_id="8", **early),
    ]
    feed += [order("P-1: 2", "2 Taco", sub_total=18, order_status="DELIVERED", **late)]
    patches_df = publish_order_patches(
        spark,
        write_tables(tmp_path, order_feed=feed, location_aliases=LOCATION_ALIASES),
    )
    assert values(patches_df, "step", "op", "path", "value") == [
        (1, "replace", "/gross_aov", "18"),
        (2, "replace", "/lines/0/quantity", '"2.000"'),
    ]


def test_applying_published_patches_reproduces_current_orders(spark, small_dir):
    ledger = Ledger.open(spark, small_dir)
    as_of = datetime(2023, 7, 1)
    patches = defaultdict(list)
    previous, current = (
        dict(
            serialize_documents(snapshot.basket_lines, F.lit(NESTED))
            .select("primary_key", "document")
            .collect()
        )
        for snapshot in (ledger.known_before(as_of), ledger)
    )
    for row in sorted(
        publish_order_patches(spark, small_dir, as_of=as_of).collect(),
        key=lambda row: row.step,
    ):
        patches[row.primary_key].append(
            {"op": row.op, "path": row.path, "value": json.loads(row.value or "null")}
        )
    assert previous and patches and patches.keys() <= previous.keys() | current.keys()
    for key in previous.keys() | current.keys():
        assert apply_reference_patch(
            previous.get(key), patches[key]
        ) == apply_reference_patch(current.get(key), [])
