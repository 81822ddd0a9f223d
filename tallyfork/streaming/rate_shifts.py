"""Alerts on sustained shifts in a location's daily order count."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.functions.times import hours_interval, ntz_to_timestamp, local_date
from tallyfork.parallel import together
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import TIMESTAMP, ColumnTypes, to_ddl, empty_dataframe
from tallyfork.sources.incremental import AppendedTable, IncrementalTable
from tallyfork.sources.results import Results
from tallyfork.sources.scratch import materialize
from tallyfork.sources.tables import open_tables
from tallyfork.streaming.batches import FILES_PER_BATCH, catch_up, stored_state
from tallyfork.streaming.shift_detector import (
    SHIFT_STATUS_COLUMNS,
    ShiftRule,
    ShiftDetector,
)

_ALERTS_TABLE = "order_rate_shifts"
_SITE_DAY_COLUMNS: ColumnTypes = {"location_id": "string", "day": "date"}
_RECEIPT_COLUMNS: ColumnTypes = {**_SITE_DAY_COLUMNS, "receipt_id": "bigint"}
_DAILY_ORDER_COLUMNS: ColumnTypes = {**_SITE_DAY_COLUMNS, "order_count": "bigint"}
_SHIFT_COLUMNS: ColumnTypes = {
    "location_id": "string",
    "shift_date": "date",
    "direction": "string",
    "score": "double",
    "baseline_rate": "double",
    "order_count": "bigint",
}
_DETECTOR_SETTINGS = {
    # Timers require the RocksDB state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The detector's input is pre-aggregated by location and day, so a few partitions suffice at any order volume.
    "spark.sql.shuffle.partitions": "4",
}


def stream_order_rate_shifts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
    late_after_days: int = 7,
    rule: ShiftRule = ShiftRule(),
) -> DataFrame:
    """Write an alert to order_rate_shifts whenever a location's daily order count shifts up or down.

    Rows exported more than late_after_days after order creation are not counted, and a day is evaluated once the latest
    export is that far past its end. One query computes a distributed count of distinct receipts per day. A second feeds
    those counts to a stateful processor keyed by location, whose timers also cover locations that stop sending data.
    """
    results = Results(spark, output_dir)
    updates_table = AppendedTable(
        results,
        "daily_order_updates",
        {**_DAILY_ORDER_COLUMNS, "exported_at": TIMESTAMP},
    )
    alerts_table = IncrementalTable(
        results, _ALERTS_TABLE, _SHIFT_COLUMNS, key=["location_id"]
    )

    created_at = F.col("created_time_utc")
    is_on_time = F.col("exported_at") <= created_at + hours_interval(
        24 * late_after_days
    )
    day = F.when(is_on_time, local_date(created_at, rules.time_zone)).alias("day")
    feed = open_tables(spark, data_dir).stream("order_feed", files_per_batch)
    _count_daily_orders(
        feed.select("location_id", day, "receipt_id", "exported_at"), updates_table
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        shift_updates = materialize(batch_df, "shifts")
        alerts_table.write(
            batch_id,
            shift_updates.filter("shift_date IS NOT NULL"),
            replacing=shift_updates,
        )

    if updates_table.name in results:
        # Drop the event-time column after it advances the watermark so that Spark discards no counts as late.
        counts = (
            results.stream_every_version(updates_table.name, updates_table.columns)
            .withColumn(
                "clock",
                F.coalesce(
                    ntz_to_timestamp(F.col("exported_at")),
                    F.timestamp_seconds(F.lit(0)),
                ),
            )
            .withWatermark("clock", "0 seconds")
            .select(*_DAILY_ORDER_COLUMNS)
        )
        detector = ShiftDetector(
            rule, rules.time_zone, settling_days=late_after_days + 1
        )
        shifts = counts.groupBy("location_id").transformWithState(
            detector, to_ddl(_SHIFT_COLUMNS), "Update", "EventTime"
        )
        catch_up(
            shifts,
            results,
            alerts_table.name,
            write_alerts,
            "update",
            _DETECTOR_SETTINGS,
        )
    return alerts_table.read()


def stream_order_rate_watchlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
    late_after_days: int = 7,
    rule: ShiftRule = ShiftRule(),
) -> DataFrame:
    """Update the alerts, then write each location's current scores and alert threshold to order_rate_watchlist.

    Scores are read from the state store of stream_order_rate_shifts, whose checkpoint this job shares, so orders are
    not recounted. A location's metrics are null during its baseline period, which restarts after each alert.
    """
    results = Results(spark, output_dir)
    stream_order_rate_shifts(
        spark, data_dir, results.folder, rules, files_per_batch, late_after_days, rule
    )
    if _ALERTS_TABLE in results:
        statuses = stored_state(results, _ALERTS_TABLE, "standing").select(
            "key.*", "value.*"
        )
    else:
        statuses = empty_dataframe(
            spark, {"location_id": "string", **SHIFT_STATUS_COLUMNS}
        )
    return results.save("order_rate_watchlist", statuses)


def _count_daily_orders(
    receipt_events: DataFrame, updates_table: AppendedTable
) -> None:
    """Append each batch's updated daily order counts to `updates_table`, plus one row with its latest export time."""
    results = updates_table.results
    receipts_table = IncrementalTable(
        results, "counted_receipts", _RECEIPT_COLUMNS, list(_RECEIPT_COLUMNS), "day"
    )
    daily_table = IncrementalTable(
        results,
        "live_daily_orders",
        _DAILY_ORDER_COLUMNS,
        list(_SITE_DAY_COLUMNS),
        "day",
    )

    def sum_order_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*_SITE_DAY_COLUMNS).agg(
            F.sum("order_count").alias("order_count")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_receipts = materialize(
            batch_df.select(*_RECEIPT_COLUMNS).dropna().distinct(), "arrived-receipts"
        )
        if batch_id > 0:
            new_receipts = materialize(
                new_receipts.subtract(
                    receipts_table.rows_for(new_receipts, batch_id - 1)
                ),
                "new-receipts",
            )
        together(
            results.spark,
            partial(receipts_table.write, batch_id, new_receipts),
            partial(
                daily_table.merge,
                batch_id,
                sum_order_counts(new_receipts.withColumn("order_count", F.lit(1))),
                sum_order_counts,
            ),
        )
        latest_export = batch_df.agg(F.max("exported_at").alias("exported_at"))
        updates_table.write(
            batch_id,
            daily_table.rows_written(batch_id).unionByName(
                latest_export, allowMissingColumns=True
            ),
        )

    catch_up(receipt_events, results, daily_table.name, process_batch)
