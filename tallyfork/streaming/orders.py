"""Streaming jobs over the order feed. Each call processes the available data and returns the updated table."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.functions.labels import is_lost_status, status_code, status_code_of
from tallyfork.functions.money import sum_where
from tallyfork.functions.ordering import struct_field_paths
from tallyfork.functions.times import (
    truncate_to_hour,
    hours_interval,
    timestamp_ntz_literal,
)
from tallyfork.operators.snapshots import best_snapshot_agg, rank_snapshots
from tallyfork.operators.standardize import select_booking_columns
from tallyfork.parallel import together
from tallyfork.plans.catalog import open_ledger
from tallyfork.plans.ledger import Ledger
from tallyfork.plans.stored_books import StoredBooks, table_of_orders
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import (
    CLEAN_ORDERS,
    MONEY,
    TIMESTAMP,
    UNMAPPED_ORDERS,
    ColumnTypes,
    cast_to_doubles,
)
from tallyfork.sources.incremental import AppendedTable, IncrementalTable
from tallyfork.sources.results import Results
from tallyfork.sources.scratch import materialize
from tallyfork.sources.tables import open_tables
from tallyfork.streaming.batches import FILES_PER_BATCH, catch_up

_SALE_COLUMNS: ColumnTypes = {
    "receipt_id": "bigint",
    "location_id": "string",
    "created_time_utc": TIMESTAMP,
    "sub_total": MONEY,
}
_HOURLY_SALES_KEYS = ("location_id", "hour_start_utc")
_HOURLY_SALES_COLUMNS: ColumnTypes = {
    "location_id": "string",
    "hour_start_utc": TIMESTAMP,
    "sold_on": "date",
    "order_count": "bigint",
    "revenue": "decimal(38,2)",
}
# POS terminals assign increasing receipt IDs, so a batch touches only a few blocks of consecutive IDs.
_RECEIPT_BLOCK_SQL = "pmod(receipt_id DIV 1000000, 32768)"
_RECEIPT_KEY_COLUMNS: ColumnTypes = {"receipt_id": "bigint", "receipt_block": "bigint"}
_RECEIPT_STATE_COLUMNS: ColumnTypes = {
    **_RECEIPT_KEY_COLUMNS,
    "first_seen_at": TIMESTAMP,
    "closed_at": TIMESTAMP,
}
_DEADLINE_COLUMNS: ColumnTypes = {
    **_RECEIPT_KEY_COLUMNS,
    "deadline_at": TIMESTAMP,
    "deadline_on": "date",
}


def stream_clean_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each order's highest-ranked snapshot into live_clean_orders, however late it arrives.

    No watermark could bound that delay, so the stored table serves as the state, and each batch reads only
    the affected dates. Rows with unknown locations are appended to live_unmapped_orders.
    """
    tables = open_tables(spark, data_dir)
    results = Results(spark, output_dir)
    audit_columns = {"snapshot_count": "bigint", "last_exported_at": TIMESTAMP}
    orders_table = table_of_orders(
        results, "live_clean_orders", {**CLEAN_ORDERS, **audit_columns}
    )
    unmapped_table = AppendedTable(results, "live_unmapped_orders", UNMAPPED_ORDERS)

    def merge_snapshots(snapshots: DataFrame) -> DataFrame:
        value_columns = [name for name in CLEAN_ORDERS if name != "primary_key"]
        return (
            rank_snapshots(snapshots, rules)
            .groupBy("primary_key")
            .agg(
                best_snapshot_agg(*value_columns).alias("best"),
                F.sum("snapshot_count").alias("snapshot_count"),
                F.max("last_exported_at").alias("last_exported_at"),
            )
            .selectExpr(
                "primary_key",
                *struct_field_paths("best", value_columns),
                *audit_columns,
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger = Ledger(tables, rules).with_tables(order_feed=batch_df)
        new_snapshots = ledger.prepared_orders.selectExpr(
            "*", "1L AS snapshot_count", "exported_at AS last_exported_at"
        )
        together(
            spark,
            partial(
                orders_table.merge,
                batch_id,
                ledger.without_excluded(merge_snapshots(new_snapshots)),
                merge_snapshots,
            ),
            partial(unmapped_table.write, batch_id, ledger.unmapped_snapshots),
        )

    stream = select_booking_columns(
        tables.stream("order_feed", files_per_batch), "exported_at"
    )
    catch_up(stream, results, orders_table.name, process_batch)
    return orders_table.read()


def stream_order_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update live_order_fact as order snapshots and item prices arrive independently.

    Both feeds run through one query, so there is a single writer and a single checkpoint. Each batch
    reprices only the orders that share an alternate key with one of its rows. Changes to the catalog
    and other lookup tables are applied to all historical orders at the start of each call.
    """
    tables = open_tables(spark, data_dir)
    results = Results(spark, output_dir)
    ledger = open_ledger(data_dir, results, rules)
    books = StoredBooks(results, "live", rules)
    streams = {
        feed: select_booking_columns(tables.stream(feed, files_per_batch)).withColumn(
            "feed", F.lit(feed)
        )
        for feed in ("order_feed", "item_feed")
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feeds = {
            feed: batch_df.filter(F.col("feed") == feed).select(stream.columns)
            for feed, stream in streams.items()
        }
        books.take_in(f"feeds-{batch_id}", ledger.with_tables(**feeds))

    books.follow_lookups(ledger)
    combined_stream = streams["order_feed"].unionByName(
        streams["item_feed"], allowMissingColumns=True
    )
    catch_up(combined_stream, results, books.facts.name, process_batch)
    return books.facts.read()


def stream_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
    late_after_hours: int = 168,
) -> DataFrame:
    """Aggregate completed sales by location and hour into live_hourly_sales, counting each sale once.

    Rows exported more than late_after_hours after order creation go to late_sales instead. Lateness does not depend
    on arrival time, so there is no watermark: each batch is deduplicated against counted_sales.
    """
    results = Results(spark, output_dir)
    sales_table = IncrementalTable(
        results,
        "counted_sales",
        {**_SALE_COLUMNS, "sold_on": "date"},
        list(_SALE_COLUMNS),
        "sold_on",
    )
    hourly_table = IncrementalTable(
        results,
        "live_hourly_sales",
        _HOURLY_SALES_COLUMNS,
        _HOURLY_SALES_KEYS,
        "sold_on",
    )
    late_table = AppendedTable(
        results, "late_sales", {**_SALE_COLUMNS, "exported_at": TIMESTAMP}
    )
    is_late = F.col("exported_at") > F.col("created_time_utc") + hours_interval(
        late_after_hours
    )

    def aggregate_sales(sales: DataFrame) -> DataFrame:
        aggregations = F.sum("order_count").alias("order_count"), sum_where(
            "revenue"
        ).alias("revenue")
        return sales.groupBy(*_HOURLY_SALES_KEYS, "sold_on").agg(*aggregations)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_time_sales = batch_df.filter(~is_late).selectExpr(
            *_SALE_COLUMNS, "date(created_time_utc) AS sold_on"
        )
        new_sales = materialize(on_time_sales.distinct(), "arrived-sales")
        if batch_id > 0:
            new_sales = materialize(
                new_sales.subtract(sales_table.rows_for(new_sales, batch_id - 1)),
                "new-sales",
            )
        per_sale_columns = {
            "hour_start_utc": truncate_to_hour(new_sales.created_time_utc),
            "order_count": F.lit(1),
            "revenue": new_sales.sub_total,
        }
        together(
            spark,
            partial(sales_table.write, batch_id, new_sales),
            partial(
                hourly_table.merge,
                batch_id,
                aggregate_sales(new_sales.withColumns(per_sale_columns)),
                aggregate_sales,
            ),
            partial(late_table.write, batch_id, batch_df.filter(is_late)),
        )

    completed_orders = (
        open_tables(spark, data_dir)
        .stream("order_feed", files_per_batch)
        .filter(
            "receipt_id IS NOT NULL AND location_id IS NOT NULL AND created_time_utc IS NOT NULL"
        )
        .filter(
            status_code(F.col("order_status")).isin(
                *map(status_code_of, rules.completed_statuses)
            )
        )
        .select(*late_table.columns)
    )
    catch_up(completed_orders, results, hourly_table.name, process_batch)
    return hourly_table.read().selectExpr(
        *_HOURLY_SALES_KEYS, "order_count", *cast_to_doubles("revenue")
    )


def stream_stalled_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
    patience_hours: int = 48,
) -> DataFrame:
    """Write one alert to stalled_orders for each order that has no final status within patience_hours.

    Deadlines are checked against the latest export time, so a paused feed triggers no alerts. If the order closes
    later, its alert is retained and closed_at is set. Closed orders are persisted because an open snapshot may
    arrive months late and must not be treated as a new order. Open orders are also stored clustered by
    deadline, so each batch reads only the receipts that it updates or whose deadlines expire.
    """
    results = Results(spark, output_dir)
    receipts_table = IncrementalTable(
        results,
        "seen_receipts",
        _RECEIPT_STATE_COLUMNS,
        ["receipt_id"],
        "receipt_block",
    )
    deadlines_table = IncrementalTable(
        results, "receipt_deadlines", _DEADLINE_COLUMNS, clustered_by="deadline_on"
    )
    alerts_table = IncrementalTable(
        results,
        "stalled_orders",
        {**_RECEIPT_STATE_COLUMNS, "deadline_at": TIMESTAMP},
        ["receipt_id"],
    )
    export_times_table = IncrementalTable(
        results, "latest_exports", {"exported_at": TIMESTAMP}
    )
    first_seen = F.col("first_seen_at")
    deadline = F.col("deadline_at")
    misses_deadline = F.expr("closed_at IS NULL OR closed_at > deadline_at")

    def get_latest_export_time(batch_id: int) -> datetime:
        return (
            export_times_table.read(batch_id).agg(F.max("exported_at")).first()[0]
            or datetime.min
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_receipts, _ = together(
            spark,
            partial(
                materialize,
                _aggregate_earliest_times(batch_df.filter("receipt_id IS NOT NULL")),
                "arrived-receipts",
            ),
            partial(
                export_times_table.write,
                batch_id,
                batch_df.agg(F.max("first_seen_at").alias("exported_at")),
            ),
        )
        _, previous_time, current_time = together(
            spark,
            partial(
                receipts_table.merge,
                batch_id,
                batch_receipts,
                _aggregate_earliest_times,
            ),
            partial(get_latest_export_time, batch_id - 1),
            partial(get_latest_export_time, batch_id),
        )
        was_due = deadline < timestamp_ntz_literal(previous_time)
        is_due = deadline < timestamp_ntz_literal(current_time)
        newly_due = deadlines_table.rows_between(
            previous_time.date(), current_time.date(), batch_id - 1
        ).filter(is_due & ~was_due)
        affected_receipts = receipts_table.rows_for(
            batch_receipts.select(*_RECEIPT_KEY_COLUMNS).union(
                newly_due.select(*_RECEIPT_KEY_COLUMNS)
            ),
            batch_id,
        )
        candidates = materialize(affected_receipts, "judged-receipts").withColumn(
            "deadline_at", first_seen + hours_interval(patience_hours)
        )
        pending_receipts = candidates.filter(misses_deadline & ~is_due).withColumn(
            "deadline_on", deadline.cast("date")
        )
        together(
            spark,
            partial(deadlines_table.write, batch_id, pending_receipts),
            partial(
                alerts_table.write,
                batch_id,
                candidates.filter(misses_deadline & is_due),
                replacing=candidates.filter(was_due),
            ),
        )

    status = F.col("order_status")
    final_codes = map(
        status_code_of, (*rules.completed_statuses, rules.duplicate_status)
    )
    is_final = status_code(status).isin(*final_codes) | is_lost_status(status, rules)
    feed = open_tables(spark, data_dir).stream("order_feed", files_per_batch)
    receipt_events = feed.select(
        "receipt_id",
        F.expr(_RECEIPT_BLOCK_SQL).alias("receipt_block"),
        F.col("exported_at").alias("first_seen_at"),
        F.when(is_final, F.col("exported_at")).alias("closed_at"),
    )
    catch_up(receipt_events, results, alerts_table.name, process_batch)
    return alerts_table.read().select(
        "receipt_id", "first_seen_at", "deadline_at", "closed_at"
    )


def _aggregate_earliest_times(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("receipt_id", "receipt_block").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.min("closed_at").alias("closed_at"),
    )
