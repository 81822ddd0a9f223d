"""Reports on duplicate orders and orders with conflicting snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfork.functions.keys import has_pickup_time
from tallyfork.functions.ordering import nulls_last_sort_key
from tallyfork.functions.times import epoch_seconds, seconds_between
from tallyfork.operators.hot_keys import prepare_for_skew_join
from tallyfork.operators.linking import find_connected_components
from tallyfork.operators.receipts import merge_snapshots_by_receipt
from tallyfork.operators.sequencing import CHRONOLOGICAL_ORDER
from tallyfork.operators.snapshots import best_snapshot_agg, rank_snapshots
from tallyfork.plans.ledger import Ledger
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.sources.scratch import materialize
from tallyfork.sources.tables import open_tables

# Period length for resubmission detection, as a multiple of the maximum gap. About one order in six is replicated.
_GAPS_PER_PERIOD = 6


def exclusion_candidates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate orders booked under a different date or site, as candidates for the exclusion list.

    Duplicates share the same ID, pickup time and subtotal. The earliest order is treated as the original.
    """
    ledger = Ledger.open(spark, data_dir, rules)
    orders = ledger.order_columns(
        "primary_key_alt", "gross_aov", "location", *CHRONOLOGICAL_ORDER
    )
    duplicate_groups = (
        orders.filter(has_pickup_time(F.col("primary_key_alt")))
        .groupBy("primary_key_alt")
        .agg(
            F.min(nulls_last_sort_key([*CHRONOLOGICAL_ORDER, "location"])).alias(
                "original"
            ),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return (
        orders.join(prepare_for_skew_join(duplicate_groups), "primary_key_alt")
        .filter("primary_key <> original.primary_key")
        .selectExpr(
            "primary_key",
            "primary_key_alt",
            "gross_aov",
            "original.primary_key AS original_primary_key",
            "group_size",
            "datediff(order_placed_date, original.order_placed_date) AS days_after",
            "location = original.location AS same_location",
        )
    )


def snapshot_conflicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List orders whose booked status differs from their latest status, such as those cancelled after delivery."""
    ledger = Ledger.open(spark, data_dir, rules)
    conflicts = (
        rank_snapshots(ledger.prepared_orders, rules)
        .groupBy("primary_key")
        .agg(
            best_snapshot_agg("order_status", "gross_aov").alias("booked"),
            F.expr(
                "max(struct(exported_at, -status_rank AS merit, order_status)) AS latest"
            ),
            F.count_distinct("exported_at").alias("export_count"),
        )
        .filter("NOT booked.order_status <=> latest.order_status")
    )
    return ledger.without_excluded(conflicts).selectExpr(
        "primary_key",
        "booked.order_status AS kept_status",
        "latest.order_status AS latest_status",
        "latest.exported_at AS latest_exported_at",
        "export_count",
        "booked.gross_aov",
    )


def resubmitted_orders(
    spark: SparkSession, data_dir: str, within_seconds: int = 600
) -> DataFrame:
    """Find baskets that a customer resubmitted to the same site under a new receipt within `within_seconds`.

    The window is also partitioned by short time periods to avoid skew from shared guest accounts. Orders near
    the end of a period are replicated into the next one, where they only serve as predecessors.
    """
    match_keys = ["customer_id", "location_id", "product_plus"]
    feed = open_tables(spark, data_dir)["order_feed"]
    created_at = F.col("created_time_utc")
    previous_created_at = F.col("previous.created_time_utc")
    start_period, end_period = (
        F.floor(
            (epoch_seconds(created_at) + offset) / (_GAPS_PER_PERIOD * within_seconds)
        )
        for offset in (0, within_seconds)
    )
    period_window = Window.partitionBy(*match_keys, "period").orderBy(
        created_at, "receipt_id"
    )
    return (
        merge_snapshots_by_receipt(
            feed, [*match_keys, "created_time_utc"], ["sub_total"]
        )
        .select(
            "*",
            F.posexplode(F.sequence(start_period, end_period)).alias(
                "periods_ahead", "period"
            ),
        )
        .withColumn(
            "previous", F.lag(F.struct(created_at, "receipt_id")).over(period_window)
        )
        .filter(
            (F.col("periods_ahead") == 0)
            & (
                created_at - previous_created_at
                <= F.make_dt_interval(secs=F.lit(within_seconds))
            )
        )
        .select(
            "receipt_id",
            F.col("previous.receipt_id").alias("previous_receipt_id"),
            "customer_id",
            "location_id",
            seconds_between(previous_created_at, created_at).alias("gap_seconds"),
            "sub_total",
        )
    )


def link_order_identities(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group the keys that refer to the same order, linking snapshots whose date, site or pickup time changed."""
    ledger = Ledger.open(spark, data_dir, rules)
    alternate_key = F.col("primary_key_alt")
    keyed_orders = ledger.prepared_orders.filter(
        "order_id IS NOT NULL AND location IS NOT NULL"
    )
    key_pairs = keyed_orders.select(
        "primary_key",
        F.when(has_pickup_time(alternate_key), alternate_key).alias("pickup"),
    ).distinct()
    key_pairs = materialize(ledger.without_excluded(key_pairs), "order-keys")
    non_root_members = find_connected_components(key_pairs, "primary_key", "pickup")
    component_sizes = prepare_for_skew_join(
        non_root_members.groupBy("leader").agg((F.count("*") + 1).alias("group_size"))
    )
    linked_keys = non_root_members.join(component_sizes, "leader").unionByName(
        component_sizes.withColumn("primary_key", F.col("leader"))
    )
    return (
        key_pairs.select("primary_key")
        .distinct()
        .join(linked_keys, "primary_key", "left")
        .selectExpr(
            "primary_key", "coalesce(leader, primary_key) AS group_key", "group_size"
        )
        .fillna({"group_size": 1})
    )
