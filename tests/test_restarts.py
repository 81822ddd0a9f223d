"""Tests that stateful jobs neither lose nor duplicate data when interrupted at any write and restarted."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pytest
from tallyfork.plans import catalog
from tallyfork.plans.facts import order_fact
from tallyfork.plans.full_run import run_exports_to_facts
from tallyfork.schemas import CATALOG, CLEAN_ORDERS, ITEM_FACT
from tallyfork.sources.results import Results
from tallyfork.streaming.orders import stream_hourly_sales
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LOCATION_ALIASES,
    assert_matches_sql_definition,
    make_catalog_entry,
    item,
    order,
    count_row_occurrences,
    values,
    write_rows,
    write_tables,
)

TABLES = generate_edge_case_tables(seed=1)
ORDERS = ["order_feed"]
ITEMS = ["item_feed"]
BOTH = ["order_feed", "item_feed"]


@pytest.fixture
def run_until(monkeypatch):
    """Return a function that runs a job and injects a failure right after it publishes the named result."""
    original_publish = Results.publish

    def run(result_name: str, job, *args, **kwargs) -> None:
        def publish_and_fail(self, name, *publish_args):
            path = original_publish(self, name, *publish_args)
            if name == result_name:
                raise RuntimeError("stopped on purpose")
            return path

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Results, "publish", publish_and_fail)
            job(*args, **kwargs)

    return run


def write_feed_batch(data_dir: Path, feeds: list[str], batch_index: int) -> None:
    """Write a quarter of each feed to the data directory, with a later modification time than earlier batches."""
    for feed in feeds:
        rows = TABLES[feed]
        path = data_dir / f"{feed}.parquet" / f"{batch_index}.parquet"
        path.parent.mkdir(exist_ok=True)
        write_rows(
            path,
            feed,
            rows[len(rows) * batch_index // 4 : len(rows) * (batch_index + 1) // 4],
        )
        os.utime(path, (path.stat().st_mtime + batch_index,) * 2)


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_on_time_sales_are_counted_regardless_of_file_arrival_order(
    spark, tmp_path, files_per_batch
):
    event_times = [
        datetime(2023, 6, 1),
        datetime(2023, 7, 1),
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59),
    ]
    (tmp_path / "order_feed.parquet").mkdir()
    for file_index, sold_at in enumerate([*event_times, event_times[0]]):
        path = tmp_path / "order_feed.parquet" / f"{file_index}.parquet"
        write_rows(
            path,
            "order_feed",
            [order(receipt_id=1, created_time_utc=sold_at, exported_at=sold_at)],
        )
        os.utime(path, (path.stat().st_mtime + file_index,) * 2)
    hourly_df = stream_hourly_sales(
        spark, str(tmp_path), files_per_batch=files_per_batch
    )
    assert values(hourly_df, "hour_start_utc", "order_count") == [
        (sold_at.replace(minute=0), 1) for sold_at in sorted(event_times)
    ]


def test_extend_catalog_is_idempotent_and_keeps_earlier_versions(spark, awkward_dir):
    results = Results(spark)
    first_df, rerun_df = (
        catalog.extend_catalog(spark, awkward_dir, results.folder) for _ in range(2)
    )
    assert (
        not first_df.filter("is_new").isEmpty() and rerun_df.filter("is_new").isEmpty()
    )
    assert count_row_occurrences(
        rerun_df.select(*CATALOG).toArrow()
    ) == count_row_occurrences(first_df.select(*CATALOG).toArrow())
    assert results.read("item_catalog", version=0).count() == len(
        TABLES["item_catalog"]
    )


def test_completed_catalog_entries_propagate_to_next_fact_run(spark, tmp_path):
    results = Results(spark)
    products = {"Taco": "P-1", "Cola": "P-2"}
    edit_metadata = {
        "edit_id": 1,
        "edited_at": datetime(2023, 7, 2),
        "is_removal": False,
    }
    tables = {
        "order_feed": [order("P-1: 1, P-2: 1", "1 Taco, 1 Cola")],
        "item_feed": [item(cents=600), item("P-2", "Cola", 400)],
        "location_aliases": LOCATION_ALIASES,
        "catalog_edits": [
            make_catalog_entry("Cola", "P-2", "Cola", "Drink", **edit_metadata)
        ],
    }

    def compute_revenue() -> list[tuple]:
        return values(
            order_fact(spark, str(tmp_path), results.folder), "food_aov", "drink_aov"
        )

    data_dir = write_tables(
        tmp_path,
        **tables,
        item_catalog=[make_catalog_entry("Retired", "P-0", "Retired")],
    )
    catalog.extend_catalog(spark, data_dir, results.folder)
    assert compute_revenue() == []
    catalog.apply_catalog_edits(spark, data_dir, results.folder)
    assert compute_revenue() == [(0, 4)]

    # A bookkeeper submits a copy that predates the edit, with one entry completed, one added and one deleted.
    manual_catalog = [
        make_catalog_entry("Taco", "P-1", "Taco"),
        make_catalog_entry("Cola", "P-2", None, None),
        make_catalog_entry("Flan", "P-3", "Flan"),
    ]
    write_tables(tmp_path, **tables, item_catalog=manual_catalog)
    assert compute_revenue() == [(6, 4)]
    extended_df = catalog.extend_catalog(spark, data_dir, results.folder)
    assert values(extended_df, "cleaned_name", "is_new") == [
        ("Cola", False),
        ("Flan", False),
        ("Taco", False),
    ]
    pending_df = results.read("item_catalog", version=1).filter("cleaned_name IS NULL")
    assert dict(values(pending_df, "product_name", "product_plu")) == products


def test_apply_catalog_edits_is_idempotent(spark, awkward_dir):
    results = Results(spark)
    for _ in range(2):
        edited_df = catalog.apply_catalog_edits(spark, awkward_dir, results.folder)
        assert_matches_sql_definition(edited_df, "apply_catalog_edits", awkward_dir)
    assert results.next_version("item_catalog") == 3
