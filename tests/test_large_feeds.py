"""Tests for shuffle and storage behavior on large feeds, simulated with small synthetic feeds."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallyfork.operators import sizing
from tallyfork.plans import catalog, closing, facts
from tallyfork.plans.ledger import Ledger
from tallyfork.reports.charges import allocate_order_charges
from tallyfork.reports.reconciliation import estimate_missing_prices
from tallyfork.schemas import ITEM_FACT
from tallyfork.sources.scratch import materialize
from tallyfork.streaming.orders import stream_order_fact
from tests.support import (
    get_final_plan,
    count_shuffled_rows,
    settings,
    values,
)


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch) -> Iterator[None]:
    monkeypatch.setattr(sizing, "_FEW_SPLITS_BYTES", 0)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


@pytest.fixture
def plans_of(monkeypatch):
    """Return a function that lists the physical plans of this test's writes to a named output."""
    writes = []

    def capture_plan(write):
        def wrapper(writer, path):
            writes.append(
                (path, writer._df._jdf.queryExecution().executedPlan().toString())
            )
            write(writer, path)

        return wrapper

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, capture_plan(getattr(DataFrameWriter, method))
        )
    return lambda name: [
        plan for path, plan in writes if re.search(f"/{name}[/-]", path)
    ]


@pytest.fixture
def many_tasks(spark, awkward_dir, monkeypatch) -> int:
    """Lower the bytes per task so the edge-case feeds need more tasks than cores, and return the task count."""
    ledger = Ledger.open(spark, awkward_dir)
    total_bytes = sum(
        sizing.stored_bytes(ledger.tables[feed]) for feed in ("order_feed", "item_feed")
    )
    monkeypatch.setattr(
        sizing,
        "_BYTES_PER_BOOKING_TASK",
        total_bytes // (spark.sparkContext.defaultParallelism + 2),
    )
    assert ledger.tasks > spark.sparkContext.defaultParallelism
    return ledger.tasks


def get_alternate_key_partition_counts(plan: str) -> set[int]:
    return {
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(primary_key_alt.*, (\d+)\), ", plan
        )
    }


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning keys of each hash shuffle in the plan."""
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\), ", plan)
    ]


def test_booking_task_count_scales_linearly_with_feed_size(spark):
    sizes = (0, 10**3 * sizing.MEBIBYTE, 10**4 * sizing.MEBIBYTE, 2**60)
    assert [
        sizing.estimate_booking_tasks(spark.range(num_rows)) for num_rows in sizes
    ] == [None, 1001, 10_001, None]


@pytest.mark.parametrize("fact", ["order_fact", "item_fact"])
def test_fact_shuffles_orders_and_prices_once_each(spark, awkward_dir, fact):
    plan = get_final_plan(getattr(Ledger.open(spark, awkward_dir), fact))
    assert plan.count("- Exchange hashpartitioning(primary_key_alt") == 2


@pytest.mark.parametrize("job", [facts.order_fact, facts.item_fact])
def test_fact_files_use_zstd_compression(spark, awkward_dir, job):
    footers = [pq.read_metadata(path) for path in job(spark, awkward_dir).inputFiles()]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_rekey_by_version_shuffles_only_orders_with_multiple_versions(spark):
    july, august = date(2023, 7, 1), date(2023, 8, 1)
    keys_df = spark.range(500).selectExpr(
        "string(id) AS primary_key_alt", f"DATE '{july}' AS known_from"
    )
    late_price_df = spark.range(1).selectExpr("'7'", f"DATE '{august}'")
    orders_df = materialize(
        keys_df.selectExpr("*", "CAST(NULL AS date) AS replaced_in"), "orders"
    )
    versions_df, _ = closing._rekey_by_version(
        orders_df, materialize(keys_df.union(late_price_df), "prices")
    )
    assert count_shuffled_rows(versions_df) < 20
    expected = {
        (f"{key} @ {july}", july, august if key == 7 else None) for key in range(500)
    }
    expected.add((f"7 @ {august}", august, None))
    assert values(versions_df, "primary_key_alt", "valid_from", "valid_to") == sorted(
        expected
    )
