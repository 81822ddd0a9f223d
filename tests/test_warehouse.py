"""Tests for bucketed tables: query plans, table replacement and cross-session access."""

from __future__ import annotations

from datetime import datetime

import pytest

from tallyfork.operators.items import match_items_to_orders
from tallyfork.operators.sizing import MEBIBYTE
from tallyfork.plans.warehouse import build_order_warehouse, warehouse_changes
from tallyfork.sources.results import Results
from tallyfork.sources.warehouse import BucketedTable, Warehouse, compute_bucket_count
from tests.support import (
    LOCATION_ALIASES,
    get_final_plan,
    item,
    order,
    values,
    write_tables,
)

DOWNSTREAM_QUERY = """
    SELECT o.primary_key, count(*) AS items
    FROM warehouse_orders o JOIN warehouse_items i ON o.primary_key = i.matched_primary_key
    GROUP BY o.primary_key
"""


@pytest.fixture(autouse=True)
def empty_catalog(spark) -> None:
    """Drop warehouse tables that other tests leave in the catalog shared by all sessions."""
    for table in (
        "warehouse_orders",
        "warehouse_items",
        "warehouse_orders_as_of",
        "warehouse_items_as_of",
    ):
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_warehouse_snapshots_are_compared_without_shuffle(spark, tmp_path):
    late = {"exported_at": datetime(2023, 8, 1)}
    orders = [
        order(order_id="1"),
        order(order_id="1", **late),
        order(order_id="2", order_status="CANCELED"),
    ]
    orders += [
        order(order_id="2", **late),
        order(order_id="3"),
        order(order_id="4", sub_total=None, **late),
    ]
    items = [
        item(order_id="1"),
        item(order_id="3"),
        item(order_id="3", cents=250, **late),
    ]
    data_dir = write_tables(
        tmp_path, order_feed=orders, item_feed=items, location_aliases=LOCATION_ALIASES
    )
    changes_df = warehouse_changes(spark, data_dir)
    assert [
        (key[:2], *fields) for key, *fields in values(changes_df, *changes_df.columns)
    ] == [
        ("#2", "changed", "Canceled", "Delivered", 10, 10, 0, 0, 0, 0),
        ("#3", "changed", "Delivered", "Delivered", 10, 10, 1, 2, 10, 12.5),
        ("#4", "added", None, "Delivered", None, None, None, 0, None, 0),
    ]
    assert (
        "Exchange" not in get_final_plan(changes_df)
        and get_final_plan(changes_df).count("Bucketed: true") == 4
    )
    assert (
        spark.table("warehouse_orders_as_of").count(),
        spark.table("warehouse_orders").count(),
    ) == (3, 4)


def test_attach_does_not_replace_unrelated_table(spark, tmp_path):
    spark.range(3).write.option("path", str(tmp_path / "theirs")).saveAsTable("numbers")
    warehouse = Warehouse(
        Results(spark), "counting", [BucketedTable("numbers", {"id": "bigint"}, "id")]
    )
    warehouse.publish([spark.range(5)], buckets=2)
    with pytest.raises(ValueError, match="isn't part of"):
        warehouse.attach()
    assert spark.table("numbers").count() == 3
    spark.sql("DROP TABLE numbers")


def test_bucket_count_scales_with_data_size():
    assert [
        compute_bucket_count(size * MEBIBYTE) for size in (0, 10**4, 10**6, 10**8)
    ] == [8, 64, 4096, 65_536]
