"""Streaming jobs over the item feed. Each call processes all available data and returns the updated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfork.functions.labels import status_label
from tallyfork.functions.times import hours_interval, local_date
from tallyfork.operators import audits
from tallyfork.operators.items import SNAPSHOT_KEY, add_products
from tallyfork.operators.modifiers import is_modifier
from tallyfork.operators.sizing import broadcast_if_small
from tallyfork.operators.standardize import (
    select_booking_columns,
    is_marked_duplicate,
    raw_alternate_key,
)
from tallyfork.plans.catalog import open_ledger
from tallyfork.plans.ledger import Ledger
from tallyfork.plans.stored_books import table_of_orders, with_pickup_date
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import TIMESTAMP, TOTALS_AUDIT, ColumnTypes
from tallyfork.sources.incremental import IncrementalTable
from tallyfork.sources.results import Results
from tallyfork.sources.scratch import materialize
from tallyfork.sources.tables import open_tables
from tallyfork.streaming.batches import FILES_PER_BATCH, catch_up, store_batches

_SNAPSHOT_COLUMNS: ColumnTypes = {
    "primary_key_alt": "string",
    "order_status": "string",
    "pickup_date": "date",
}
_EXPORT_EVENT_COLUMNS: ColumnTypes = {
    **_SNAPSHOT_COLUMNS,
    "is_order": "boolean",
    "exported_at": TIMESTAMP,
    "row_count": "bigint",
    "order_exported_at": TIMESTAMP,
}
_RAW_SNAPSHOT_COLUMNS = (
    "order_id",
    "pickup_time_utc",
    "sub_total",
    "order_status",
    "exported_at",
)


def stream_audit_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update live_totals_audit, the orders whose item totals don't match their subtotal.

    Only orders booked at the time of the first run are audited. A running total is stored for every
    order, since one that reconciles today can fail if its rows are exported again months later.
    """
    tables = open_tables(spark, data_dir)
    results = Results(spark, output_dir)
    ledger = Ledger(tables, rules)
    orders_table = IncrementalTable(
        results, "audited_snapshots", _SNAPSHOT_COLUMNS, clustered_by="pickup_date"
    )
    totals_table = table_of_orders(
        results, "live_item_totals", audits.ITEM_TOTALS_COLUMNS
    )
    audit_table = IncrementalTable(
        results,
        "live_totals_audit",
        {**TOTALS_AUDIT, "item_rows": "bigint"},
        ["primary_key"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = materialize(
            with_pickup_date(ledger.with_tables(item_feed=batch_df).item_totals),
            "item-totals",
        )
        matching_orders_df = orders_table.rows_for(
            batch_totals_df, version=0, on=["primary_key_alt"]
        )
        totals_table.merge(
            batch_id,
            audits.totals_by_order(batch_totals_df, matching_orders_df),
            audits.combine_totals,
        )
        audited_df = audits.check_totals(totals_table.rows_written(batch_id))
        audit_table.write(
            batch_id,
            audited_df.filter(F.col("aov_check") != audits.OK),
            replacing=audited_df,
        )

    if orders_table.version < 0:
        orders_table.write(0, with_pickup_date(ledger.order_keys))
    catch_up(
        select_booking_columns(tables.stream("item_feed", files_per_batch)),
        results,
        audit_table.name,
        process_batch,
    )
    return audit_table.read()


def stream_match_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
    within_hours: int = 72,
) -> DataFrame:
    """Pair each item export with the earliest matching order snapshot exported within `within_hours` of it.

    Unmatched items are flagged as orphans immediately and cleared when their order arrives. A stream-stream
    outer join would delay them for the whole time window and join duplicates many-to-many. Instead,
    duplicates are pre-aggregated into counts, which are stored in snapshot_sightings.
    """
    tables = open_tables(spark, data_dir)
    results = Results(spark, output_dir)
    events_table = IncrementalTable(
        results,
        "snapshot_sightings",
        _EXPORT_EVENT_COLUMNS,
        SNAPSHOT_KEY,
        "pickup_date",
    )

    def match_orders(df: DataFrame) -> DataFrame:
        return _match_orders_within_window(df, within_hours)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(batch_df.columns).agg(
            F.count("*").alias("row_count")
        )
        events_table.merge(
            batch_id, match_orders(_with_snapshot_key(counts_df, rules)), match_orders
        )

    orders_df, items_df = (
        tables.stream(feed, files_per_batch)
        .filter(F.col("order_id").isNotNull() & ~is_marked_duplicate(rules))
        .select(*_RAW_SNAPSHOT_COLUMNS, F.lit(feed == "order_feed").alias("is_order"))
        for feed in ("order_feed", "item_feed")
    )
    catch_up(orders_df.union(items_df), results, events_table.name, process_batch)
    return (
        events_table.read()
        .filter("NOT is_order")
        .selectExpr(
            *SNAPSHOT_KEY,
            "exported_at",
            "row_count AS item_rows",
            "order_exported_at",
            "order_exported_at IS NULL AS is_orphan",
        )
    )


def stream_new_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert products missing from the catalog into new_products as soon as they are sold.

    Standalone sizes and free modifiers are never cataloged, so they are ignored. The streaming state
    is one small row per new product.
    """
    tables = open_tables(spark, data_dir)
    results = Results(spark, output_dir)
    known_products_df = _get_catalog_products(
        open_ledger(data_dir, results, rules).tables["item_catalog"], rules
    )
    product_key = ["product_plu", "product_name"]
    is_free_modifier = is_modifier(rules) & F.expr("coalesce(item_price, 0) = 0")
    new_products_df = (
        add_products(tables.stream("item_feed", files_per_batch), rules)
        .join(broadcast_if_small(known_products_df), product_key, "left")
        .filter(
            ~F.coalesce(
                "is_known", F.col("product_name").isin(*rules.sizes) | is_free_modifier
            )
        )
        .groupBy(*product_key)
        .agg(
            F.count("*").alias("row_count"),
            F.min("exported_at").alias("first_seen_at"),
            F.max("exported_at").alias("last_seen_at"),
        )
    )
    new_products_table = IncrementalTable(
        results, "new_products", dict(new_products_df.dtypes), product_key
    )
    store_batches(new_products_df, new_products_table)
    return new_products_table.read()


def _with_snapshot_key(df: DataFrame, rules: Rules) -> DataFrame:
    return df.withColumns(
        {
            "primary_key_alt": raw_alternate_key(rules),
            "order_status": status_label(F.col("order_status"), rules),
            "pickup_date": local_date(F.col("pickup_time_utc"), rules.time_zone),
        }
    )


def _match_orders_within_window(events_df: DataFrame, within_hours: int) -> DataFrame:
    """Match each item export to the earliest order export in its time window, sorting items by window start.

    Duplicate events are already aggregated into counts, so one shuffle serves both the sum and the window function.
    """
    exported_at = F.col("exported_at")
    is_order = F.col("is_order")
    tolerance = hours_interval(within_hours)
    sort_key = F.when(is_order, exported_at).otherwise(exported_at - tolerance)
    next_order_at = F.min(F.when(is_order, exported_at)).over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy(sort_key.desc())
    )
    return (
        events_df.repartition(*SNAPSHOT_KEY)
        .groupBy(*_SNAPSHOT_COLUMNS, is_order, exported_at)
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn(
            "order_exported_at",
            F.when(next_order_at <= exported_at + tolerance, next_order_at),
        )
    )


def _get_catalog_products(item_catalog: DataFrame, rules: Rules) -> DataFrame:
    """Return the code and name of each catalog entry that has a cleaned_name, with and without its size suffix."""
    name = F.col("product_name")
    suffixes = (f" [{size}]" for size in rules.sizes)
    base_names = (
        F.when(name.endswith(suffix), F.left(name, F.length(name) - len(suffix)))
        for suffix in suffixes
    )
    return (
        item_catalog.filter("cleaned_name IS NOT NULL")
        .select(
            "product_plu", F.explode(F.array(name, *base_names)).alias("product_name")
        )
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
