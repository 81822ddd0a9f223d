"""Tests for physical plan properties that must hold when only the lookup tables are small."""

from __future__ import annotations

import re

import pytest

from tallyfork.operators.sizing import broadcast_if_small, repartition_if_small
from tallyfork.plans.cleaning import order_registry
from tallyfork.plans.ledger import Ledger
from tallyfork.plans.lines import fold_size_modifiers
from tallyfork.reports.reconciliation import revenue_bridge
from tallyfork.reports.sales import daily_sales_trend
from tests.support import get_final_plan, settings, make_ledger_with_large_exclusions


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


def test_order_fact_scans_each_feed_once_with_no_shuffle_after_explode(
    spark, small_dir
):
    plan = get_final_plan(
        make_ledger_with_large_exclusions(spark, small_dir).order_fact
    )
    assert (plan.count("order_feed.parquet"), plan.count("item_feed.parquet")) == (1, 1)
    assert "Exchange" not in plan[: plan.index("posexplode")]
    assert plan[: plan.index("posexplode")].count("- Window ") == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_revenue_bridge_explodes_baskets_once(spark, small_dir):
    assert get_final_plan(revenue_bridge(spark, small_dir)).count("posexplode") == 1


def test_line_table_has_no_shuffle_after_explode(spark, small_dir):
    plan = get_final_plan(fold_size_modifiers(spark, small_dir))
    assert "Exchange" not in plan[: plan.index("posexplode")]


def test_order_snapshots_are_deduplicated_per_task_before_shuffle(spark, small_dir):
    plan = get_final_plan(Ledger.open(spark, small_dir).orders)
    assert re.search(
        r"Exchange hashpartitioning\(primary_key.*\n.*WindowGroupLimit .*, 1, Partial",
        plan,
    )


def test_only_sites_and_catalog_are_broadcast(spark, small_dir):
    assert (
        get_final_plan(
            make_ledger_with_large_exclusions(spark, small_dir).item_fact
        ).count("- BroadcastExchange")
        == 2
    )


def test_order_fact_uses_whole_stage_codegen(spark, small_dir):
    plan = get_final_plan(Ledger.open(spark, small_dir).order_fact)
    assert not re.search(
        r"- (BroadcastHashJoin|SortMergeJoin|HashAggregate|Generate|Filter)", plan
    )


@pytest.mark.parametrize("job", [order_registry, daily_sales_trend])
def test_order_header_reports_prune_basket_columns(spark, small_dir, job):
    assert "product_names" not in get_final_plan(job(spark, small_dir))


def test_lookup_over_broadcast_limit_uses_sort_merge_join(spark, small_dir):
    tables = Ledger.open(spark, small_dir).tables
    for limit_bytes, expected_join in (
        (10**6, "BroadcastHashJoin"),
        (100, "SortMergeJoin"),
    ):
        aliases_df = broadcast_if_small(tables["location_aliases"], limit_bytes)
        assert expected_join in get_final_plan(
            tables["order_feed"]
            .select("location_name")
            .join(aliases_df, "location_name")
        )


def test_large_table_is_not_repartitioned(spark):
    large_df = spark.range(10**12)
    assert repartition_if_small(large_df) is large_df
