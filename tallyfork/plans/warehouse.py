"""Jobs that publish the clean orders and items as warehouse tables for downstream teams to query."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.functions import keys
from tallyfork.operators.items import match_items_to_orders
from tallyfork.operators.key_filters import cannot_match, may_match
from tallyfork.operators.sizing import stored_bytes
from tallyfork.operators.snapshots import select_best_snapshots
from tallyfork.parallel import together
from tallyfork.plans.aliases import with_adopted_aliases
from tallyfork.plans.ledger import Ledger
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import CLEAN_ITEMS, CLEAN_ORDERS
from tallyfork.sources.results import Results
from tallyfork.sources.scratch import materialize
from tallyfork.sources.warehouse import BucketedTable, Warehouse, compute_bucket_count

WAREHOUSE_TABLES = (
    BucketedTable("warehouse_orders", CLEAN_ORDERS, "primary_key"),
    BucketedTable("warehouse_items", CLEAN_ITEMS, "matched_primary_key"),
)
_ORDER_COLUMNS = "primary_key location order_placed_date order_status delivery_type payment_type gross_aov".split()
_ITEM_COLUMNS = (
    "product_plu product_name item_price item_quantity total_item_cost".split()
)
_FEED_TABLES = ("order_feed", "item_feed")
_METRIC_COLUMNS = ("order_status", "gross_aov", "item_rows", "item_cost")


def build_order_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    buckets: int | None = None,
) -> DataFrame:
    """Write the warehouse_orders and warehouse_items tables and return the orders left-joined to their items.

    Both tables are bucketed by order key, so joins and aggregations on it need no shuffle. They replace the tables of
    any previous run in the session's current database. The bucket count is estimated from the feed size by default.
    """
    store = Results(spark, output_dir)
    ledger = with_adopted_aliases(Ledger.open(spark, data_dir, rules), store)
    warehouse = order_warehouse(store)
    orders, items = _write_warehouse(
        ledger, warehouse, buckets or _estimate_bucket_count(ledger)
    )
    return orders.join(
        items.hint("merge"), orders.primary_key == items.matched_primary_key, "left"
    ).select(
        *(orders[name] for name in _ORDER_COLUMNS),
        items.matched_primary_key.isNotNull().alias("has_item"),
        *(items[name] for name in _ITEM_COLUMNS),
    )


def warehouse_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    buckets: int | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the current warehouse and a version built from exports before `as_of`, and return the orders that differ.

    Shows downstream teams which orders have since been 'added', 'removed' or 'changed' (in status, subtotal, item row
    count or item cost). Both versions use the current lookup tables. `as_of` defaults to the start of the month of the
    latest order export, in UTC. The point-in-time tables, warehouse_orders_as_of and warehouse_items_as_of, are
    bucketed like the current ones, so all four are aggregated and joined without a shuffle.
    """
    store = Results(spark, output_dir)
    ledger = with_adopted_aliases(Ledger.open(spark, data_dir, rules), store)
    previous = Warehouse(
        store,
        "order_warehouse_as_of",
        [replace(t, name=f"{t.name}_as_of") for t in WAREHOUSE_TABLES],
    )
    current = order_warehouse(store)
    _write_current_and_previous(
        ledger,
        ledger.is_known_before(as_of),
        current,
        previous,
        buckets or _estimate_bucket_count(ledger),
    )
    previous_tables = previous.attach()
    current_tables = current.attach()
    joined = _compute_order_metrics(*previous_tables, "before").join(
        _compute_order_metrics(*current_tables, "after").hint("merge"),
        "primary_key",
        "full",
    )
    return joined.filter("before IS DISTINCT FROM after").selectExpr(
        "primary_key",
        "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS change",
        *(
            f"{side}.{name} AS {name}_{side}"
            for name in _METRIC_COLUMNS
            for side in ("before", "after")
        ),
    )


def order_warehouse(store: Results) -> Warehouse:
    """Return the warehouse for an output folder. Call its `attach` method to register the tables in another session."""
    return Warehouse(store, "order_warehouse", WAREHOUSE_TABLES)


def _estimate_bucket_count(ledger: Ledger) -> int:
    return compute_bucket_count(
        sum(stored_bytes(ledger.tables[feed]) for feed in _FEED_TABLES)
    )


def _write_warehouse(
    ledger: Ledger, warehouse: Warehouse, buckets: int
) -> list[DataFrame]:
    orders = materialize(ledger.orders, "orders")
    warehouse.publish(
        [orders, match_items_to_orders(ledger.item_rows, orders, ledger.hot_keys)],
        buckets,
    )
    return warehouse.attach()


def _write_current_and_previous(
    ledger: Ledger,
    is_before_cutoff: Column,
    current: Warehouse,
    previous: Warehouse,
    buckets: int,
) -> None:
    """Write both warehouse versions. Most rows are shared, so they are cleaned, joined and shuffled only once."""
    orders = _current_and_previous_orders(ledger, is_before_cutoff)
    matched = match_items_to_orders(
        ledger.item_rows, orders.hint("merge"), ledger.hot_keys, "was_there", "is_there"
    )
    items = matched.withColumn(
        "was_there", F.col("was_there") & is_before_cutoff.eqNullSafe(True)
    )
    product_ref = keys.product_ref(
        F.col("product_plu"), F.col("product_name"), ledger.rules
    )
    item_key = keys.item_key(F.col("primary_key_alt"), product_ref)
    current.publish_with(previous, [orders, items], buckets, primary_key_item=item_key)


def _current_and_previous_orders(ledger: Ledger, is_before_cutoff: Column) -> DataFrame:
    """Return the booked snapshots, flagged with was_there (previous version) and is_there (current version).

    Later snapshots only need to be ranked against those that were booked before the cutoff.
    """
    feed = ledger.tables["order_feed"]
    split_ledgers = (
        ledger.with_tables(order_feed=feed.filter(predicate))
        for predicate in (
            is_before_cutoff,
            ~is_before_cutoff | is_before_cutoff.isNull(),
        )
    )
    previous_orders, updates = together(
        feed.sparkSession,
        *(
            partial(materialize, split_ledger.orders, "orders")
            for split_ledger in split_ledgers
        ),
    )
    unchanged, merge_candidates = (
        key_filter(previous_orders, updates, ["primary_key"])
        for key_filter in (cannot_match, may_match)
    )
    best_snapshots = select_best_snapshots(
        merge_candidates.unionByName(updates), ledger.rules
    )
    return (
        unchanged.selectExpr("*", "true AS was_there", "true AS is_there")
        .unionByName(
            merge_candidates.selectExpr("*", "true AS was_there", "false AS is_there")
        )
        .unionByName(
            best_snapshots.selectExpr("*", "false AS was_there", "true AS is_there")
        )
    )


def _compute_order_metrics(orders: DataFrame, items: DataFrame, name: str) -> DataFrame:
    totals = items.groupBy("matched_primary_key").agg(
        F.expr("count(*) AS n"), F.expr("sum(total_item_cost) AS cost")
    )
    item_metrics_sql = (
        "zeroifnull(n) AS item_rows, double(zeroifnull(cost)) AS item_cost"
    )
    joined = orders.join(
        totals.hint("merge"), F.expr("primary_key = matched_primary_key"), "left"
    )
    return joined.selectExpr(
        "primary_key", f"struct(order_status, gross_aov, {item_metrics_sql}) AS {name}"
    )
