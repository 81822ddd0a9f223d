"""Tests for JSON order documents. The partner payloads are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from tallyfork.plans.documents import (
    round_trip_documents,
    inspect_documents,
    load_documents,
    read_quarantined_documents,
)
from tallyfork.sources.order_documents import serialize_documents
from tallyfork.sources.results import Results
from tests.support import values

LINES_SCHEMA = """
    primary_key string, gross_aov decimal(18,2), line_pos int, product_plu string, product_name string,
    quantity decimal(12,3)
"""


def test_both_layouts_preserve_special_characters_and_decimal_precision(spark):
    name = ' "a\\b"\r\n\t\x00  Käse 🌮 '
    total = Decimal("9999999999999999.99")
    basket = [
        (2, "P-2", "", None),
        (1, "P-1", name, Decimal("-0.001")),
        (3, "12", None, Decimal("999999999.999")),
    ]
    rows = [(key, total, *line) for key in "12" for line in basket]
    lines_df = spark.createDataFrame(rows, LINES_SCHEMA).withColumn(
        "order_placed_date", F.lit(None).cast("date")
    )
    documents_df = serialize_documents(lines_df, F.col("primary_key").cast("int"))
    flat, nested = (
        json.loads(text, parse_float=Decimal)
        for _, text in values(documents_df, "primary_key", "document")
    )
    assert (flat["gross_aov"], flat["lines"][1]) == (
        total,
        {"product_plu": "P-2", "product_name": ""},
    )
    assert nested["lines"][2] == {
        "product": {"product_plu": "12"},
        "quantity": "999999999.999",
    }
    loaded_df = round_trip_documents(documents_df, Results(spark))
    assert values(loaded_df, *loaded_df.columns) == sorted(
        (False, int(row[0]), *row) for row in rows
    )


def test_load_ignores_unknown_fields_and_quarantines_malformed_documents(
    spark, tmp_path
):
    valid = [
        '{"primary_key": "a", "courier": {"id": 7}, "lines": [{"product_plu": "P-1", "quantity": 2, "note": [1]}]}\r',
        '{"lines": [{"quantity": null, "product": {"product_name": "Taco", "size": "L"}}], "primary_key": "b"}',
        '{"primary_key": "empty", "lines": []}',
        "  ",
    ]
    malformed = {
        '{"primary_key": "c", "lines": [{"quantity": 1}]': "invalid JSON",
        '{"primary_key": "d", "lines": [{}]} {"primary_key": "e"}': "invalid JSON",
        '{"primary_key": "f", "lines": [{}]}, 5': "invalid JSON",
        "[1, 2]": "not an order",
        '{"primary_key": "g", "lines": 3}': "not an order",
        '{"primary_key": "h", "lines": [{"quantity": 1}, {"quantity": "two"}]}': "unreadable amount",
        '{"primary_key": "i", "gross_aov": 1e30, "lines": [{}]}': "unreadable amount",
    }
    (tmp_path / "orders.jsonl").write_bytes("\n".join([*valid, *malformed]).encode())
    results = Results(spark)
    loaded_df = load_documents(str(tmp_path), results)
    assert values(loaded_df, *loaded_df.columns) == [
        (False, 1, "a", None, 1, "P-1", None, 2),
        (False, 2, "b", None, 1, None, "Taco", None),
        *[(True, *[None] * 7)] * len(malformed),
    ]
    assert (
        dict(values(read_quarantined_documents(results), "document", "problem"))
        == malformed
    )


def test_schema_drift_reports_first_and_last_file_per_field(spark, tmp_path):
    files = {
        "01.jsonl": [
            '{"primary_key": "a", "gross_aov": 1, "lines": [{"quantity": 1}, {"quantity": 2}]}',
            " ",
        ],
        "02.jsonl": [
            '{"primary_key": "b", "gross_aov": "1,50", "lines": [{"quantity": 1, "qty": 1}]}',
            "{",
        ],
        "03.jsonl": ['{"primary_key": "c", "lines": [{"qty": 3}]}'],
    }
    for name, documents in files.items():
        (tmp_path / name).write_text("\n".join(documents))
    drift_df = inspect_documents(str(tmp_path), Results(spark))
    assert values(drift_df, *drift_df.columns) == [
        ("$", "invalid", 1, "02.jsonl", "02.jsonl", "invalid JSON"),
        ("$", "object", 3, "01.jsonl", "03.jsonl", "expected"),
        ("$.gross_aov", "number", 1, "01.jsonl", "01.jsonl", "expected"),
        ("$.gross_aov", "string", 1, "02.jsonl", "02.jsonl", "new kind"),
        ("$.lines", "array", 3, "01.jsonl", "03.jsonl", "expected"),
        ("$.lines[]", "object", 4, "01.jsonl", "03.jsonl", "expected"),
        ("$.lines[].qty", "number", 2, "02.jsonl", "03.jsonl", "new field"),
        ("$.lines[].quantity", "number", 3, "01.jsonl", "02.jsonl", "expected"),
        ("$.primary_key", "string", 3, "01.jsonl", "03.jsonl", "expected"),
    ]
