"""Data skew tests: one order has a third of all rows, which must be distributed across tasks without data loss."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfork.operators import hot_keys
from tallyfork.operators.items import drop_excluded_items
from tallyfork.operators.line_runs import expand_runs
from tallyfork.operators.standardize import flag_excluded
from tallyfork.plans import facts
from tallyfork.plans.ledger import Ledger
from tests.support import (
    LOCATION_ALIASES,
    make_catalog_entry,
    item,
    order,
    count_shuffled_rows,
    settings,
    make_ledger_with_large_exclusions,
    write_rows,
    write_tables,
)

FILES, ROWS_PER_FILE = 16, 900
HOT_KEY = "#hot - 2023-07-01 - 00:50:00 - 10.0"


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> str:
    """Write skewed feeds split evenly between a hot order ID, null order IDs and unique order IDs."""
    data_dir = tmp_path_factory.mktemp("hot")
    for feed, make_row in (("order_feed", order), ("item_feed", item)):
        (data_dir / f"{feed}.parquet").mkdir()
        for file_index in range(FILES):
            order_ids = [
                ["hot", None, f"{file_index}.{i}"][i % 3] for i in range(ROWS_PER_FILE)
            ]
            write_rows(
                data_dir / f"{feed}.parquet" / f"{file_index}.parquet",
                feed,
                [make_row(order_id=order_id) for order_id in order_ids],
            )
    return write_tables(
        data_dir,
        location_aliases=LOCATION_ALIASES,
        item_catalog=[make_catalog_entry("Taco", "P-1", "Taco")],
        order_exclusions=[{"primary_key": "#0.2 - Cologne South - 2023-07-01"}] * 2,
    )


@pytest.fixture(autouse=True)
def like_a_large_cluster(spark, monkeypatch):
    """Simulate a large cluster: one task per file, many shuffle partitions and no automatic broadcast joins."""
    monkeypatch.setattr(hot_keys, "HOT_FROM_ROWS", 1000)
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, cluster_conf):
        yield


def compute_largest_partition_share(df: DataFrame) -> float:
    return (
        df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count") / F.sum("count"))
        .first()[0]
    )


def test_only_hot_and_null_keys_are_salted(spark, hot_dir):
    assert set(Ledger.open(spark, hot_dir).hot_keys) == {HOT_KEY, None}


def test_item_join_distributes_hot_key_across_partitions(spark, hot_dir):
    assert compute_largest_partition_share(Ledger.open(spark, hot_dir).items) < 1 / 5


def test_hot_key_prices_are_aggregated_into_one_row(spark, hot_dir):
    (price_row,) = (
        Ledger.open(spark, hot_dir)
        .prices.filter(F.col("primary_key_alt") == HOT_KEY)
        .collect()
    )
    assert price_row.copies == FILES * ROWS_PER_FILE / 3


@pytest.mark.parametrize("listed_id", ["#0.2", "#hot"])
def test_large_exclusion_joins_avoid_skew_on_hot_and_null_keys(
    spark, hot_dir, listed_id
):
    ledger = make_ledger_with_large_exclusions(spark, hot_dir)
    new_exclusion_df = spark.createDataFrame([(listed_id, "Cologne South", "00:30:00")])
    item_exclusions_df = ledger.tables["item_exclusions"].union(new_exclusion_df)
    order_exclusions_df = ledger.tables["order_exclusions"].union(
        new_exclusion_df.selectExpr("concat_ws(' - ', _1, _2, '2023-07-01')")
    )
    excluded_count = FILES * ROWS_PER_FILE // 3 if listed_id == "#hot" else 1

    flagged_df = flag_excluded(ledger.prepared_orders, order_exclusions_df)
    assert (
        compute_largest_partition_share(flagged_df.filter("is_excluded IS NOT FALSE"))
        < 1 / 5
    )
    assert (
        flagged_df.filter(
            F.col("is_excluded") & (F.col("order_id") == listed_id)
        ).count()
        == excluded_count
    )
    filtered_df = drop_excluded_items(ledger.prepared_items, item_exclusions_df)
    assert compute_largest_partition_share(filtered_df) < 1 / 5
    assert filtered_df.count() == FILES * ROWS_PER_FILE - excluded_count


def test_null_keys_are_distributed_when_other_keys_need_no_salting(spark, hot_dir):
    df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, NULL, string(id)) AS primary_key", "id"
    )
    filtered_df = make_ledger_with_large_exclusions(spark, hot_dir).without_excluded(df)
    assert (
        compute_largest_partition_share(filtered_df) < 1 / 5
        and filtered_df.count() == 9000 - 6
    )


def test_expand_runs_shuffles_only_long_runs(spark):
    runs_df = spark.range(1000).selectExpr(
        "string(id) AS primary_key_alt", "IF(id = 0, 5000L, 2L) AS copies", "1 AS line"
    )
    lines_df = expand_runs(runs_df, "line", lines_per_slice=100)
    assert (
        count_shuffled_rows(lines_df) == 50
        and compute_largest_partition_share(lines_df) < 1 / 5
    )
    assert lines_df.distinct().count() == lines_df.count() == 5000 + 2 * 999
