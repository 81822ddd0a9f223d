"""Tests for reading CSV exports and lookup tables. The malformed records are synthetic."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path
from random import Random

import pytest
from tallyfork.plans.full_run import run_exports_to_facts
from tallyfork.schemas import INPUT_TABLES
from tallyfork.sources.exports import ORDER_EXPORTS, read_exports
from tallyfork.sources.tables import open_tables
from tallyfork.sources.uploads import materialize_uploads
from tests.support import (
    LOCATION_ALIASES,
    csv_text,
    get_final_plan,
    settings,
    values,
    write_tables,
)


def write_export_files(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = root / ORDER_EXPORTS.folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(root)


def test_missing_feed_table_falls_back_to_exports_with_file_mtime(spark, tmp_path):
    data_dir = write_export_files(
        tmp_path, {"Orders.csv": "OrderID,SubTotal\n1,2\n2,junk\n"}
    )
    modified_at = datetime(2024, 3, 10, 2, 30)
    os.utime(
        tmp_path / ORDER_EXPORTS.folder / "Orders.csv",
        (modified_at.replace(tzinfo=timezone.utc).timestamp(),) * 2,
    )
    feed_df = open_tables(spark, data_dir)["order_feed"]
    assert feed_df.dtypes == [*INPUT_TABLES["order_feed"].items()]
    assert values(feed_df, "order_id", "exported_at") == [("1", modified_at)]


@pytest.mark.parametrize("whole_file_bytes", [7, 64, 1000, 10**6])
def test_arbitrary_text_round_trips_across_split_boundaries(
    spark, tmp_path, whole_file_bytes
):
    rng = Random(5)
    notes = [
        "".join(rng.choices('ab ,,""\n\r\\ä🌮', k=rng.choice([1, 5, 20, 150])))
        for _ in range(80)
    ]
    rows = [{"order_id": f"{i:02d}", "note": note} for i, note in enumerate(notes)]
    exports_dir = write_export_files(
        tmp_path / "a b%",
        {"Orders #1?.csv": "﻿\n\n" + csv_text(["note", "order_id"], rows, "\r\n")},
    )
    parsed_df = read_exports(spark, exports_dir, ORDER_EXPORTS, whole_file_bytes)
    assert values(parsed_df, "order_id", "note", "problem") == [
        (row["order_id"], row["note"], None) for row in rows
    ]


@pytest.mark.parametrize("whole_file_bytes", [1, 2, 5, 33])
def test_split_read_matches_whole_file_read_with_malformed_quotes(
    spark, tmp_path, whole_file_bytes
):
    rng = Random(whole_file_bytes)
    headers = [
        "OrderID,Note\n",
        '\ufeff"Line\nbreak",OrderID,Note\r\n',
        " \n\nNote,OrderID\n",
    ]
    bodies = [
        "".join(rng.choices('aä ,,"""\n\n\r', k=rng.randrange(90))) for _ in range(30)
    ]
    files = {f"Orders {i}.csv": headers[i % 3] + body for i, body in enumerate(bodies)}
    exports_dir = write_export_files(
        tmp_path,
        files
        | {"Orders.csv": 'OrderID,Note\n1,12" pizza\n2,"ring\ntwice"\n3,"open\n4,x\n'},
    )
    whole_file_df, split_df = (
        read_exports(spark, exports_dir, ORDER_EXPORTS, size)
        for size in (10**6, whole_file_bytes)
    )
    columns = "file_name", "record_no", "order_id", "note", "problem", "record"
    expected = Counter(whole_file_df.select(*columns).collect())
    assert Counter(split_df.select(*columns).collect()) == expected
    assert {row.problem for row in expected} == {
        None,
        "surplus fields",
        "unclosed quote",
    }


def test_records_spanning_input_splits_are_parsed_without_python_udfs(spark, tmp_path):
    rows = [
        {"order_id": f"\ufeff{i}", "note": 'a "b"\n' * (i % 40) + "c"}
        for i in range(150)
    ]
    text = "\ufeff\ufeff" + csv_text(["Till\nnumber", "order_id", "note"], rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        parsed_df = read_exports(
            spark,
            write_export_files(tmp_path, {"Orders a+b.csv": text}),
            ORDER_EXPORTS,
            200,
        )
    expected = [
        ("Orders a+b.csv", record_no, *row.values())
        for record_no, row in enumerate(rows, 1)
    ]
    assert values(parsed_df, "file_name", "record_no", "order_id", "note") == expected
    assert "Arrow" not in get_final_plan(parsed_df)


def write_upload_tables(data_dir: Path, files: dict[str, str]) -> str:
    uploads = [
        {
            "file_id": file_id,
            "folder": ORDER_EXPORTS.folder,
            "file_name": name,
            "csv_text": text,
        }
        for file_id, (name, text) in enumerate(files.items())
    ]
    return write_tables(
        data_dir, export_files=uploads, location_aliases=LOCATION_ALIASES
    )


def test_materialize_uploads_prevents_path_traversal(spark, awkward_dir, tmp_path):
    uploads_df = open_tables(spark, awkward_dir)["export_files"]
    for _ in range(2):
        materialize_uploads(uploads_df, str(tmp_path / "exports"))
    assert [path.name for path in tmp_path.iterdir()] == ["exports"]
    assert sum(path.is_file() for path in tmp_path.rglob("*")) == uploads_df.count()
