"""Streaming sessionization of each guest's orders into visits."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.functions.money import sum_where
from tallyfork.functions.times import (
    from_epoch_micros,
    hours_interval,
    ntz_to_timestamp,
    timestamp_ntz_literal,
)
from tallyfork.parallel import together
from tallyfork.schemas import MONEY, TIMESTAMP, ColumnTypes, conform_to_schema
from tallyfork.sources.incremental import AppendedTable, IncrementalTable
from tallyfork.sources.results import Results
from tallyfork.sources.scratch import materialize
from tallyfork.sources.tables import open_tables
from tallyfork.streaming.batches import FILES_PER_BATCH, catch_up, stored_state

_ORDER_COLUMNS: ColumnTypes = {
    "customer_id": "bigint",
    "receipt_id": "bigint",
    "created_time_utc": TIMESTAMP,
}
_INPUT_COLUMNS: ColumnTypes = {
    **_ORDER_COLUMNS,
    "sub_total": MONEY,
    "exported_at": TIMESTAMP,
}
_ORDER_COUNT_COLUMNS: ColumnTypes = {
    **_ORDER_COLUMNS,
    "created_on": "date",
    "sub_total": MONEY,
    "row_count": "bigint",
}
_SPAN_COLUMNS: ColumnTypes = {
    "customer_id": "bigint",
    "first_order_utc": TIMESTAMP,
    "last_order_utc": TIMESTAMP,
}
_VISIT_COLUMNS: ColumnTypes = {
    **_SPAN_COLUMNS,
    "row_count": "bigint",
    "order_count": "bigint",
    "spend": "double",
}
# Merge sessions within each partition before the shuffle to reduce skew from guests with very many rows.
_SESSION_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def stream_guest_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    gap_minutes: int = 30,
    late_after_hours: int = 168,
) -> DataFrame:
    """Sessionize each guest's orders with an inactivity gap of gap_minutes and return all open and closed visits.

    Open visits are session windows in Spark's state store, where a later row can merge two of them. They move to
    closed_visits once no on-time row could extend them. Rows exported more than late_after_hours after order creation
    go to late_visit_rows instead. If a file arrives after newer exports, the affected guests' visits are recomputed
    from the stored rows, so every row is either late or in exactly one visit. Do not change gap_minutes or
    late_after_hours for an existing output directory.
    """
    results = Results(spark, output_dir)
    gap = timedelta(minutes=gap_minutes)
    orders_table = IncrementalTable(
        results, "visit_rows", _ORDER_COUNT_COLUMNS, clustered_by="created_on"
    )
    closed_visits_table = AppendedTable(results, "closed_visits", _VISIT_COLUMNS)
    late_table = AppendedTable(results, "late_visit_rows", _INPUT_COLUMNS)
    reopened_guests_table = AppendedTable(
        results, "reopened_guests", {"customer_id": "bigint"}
    )
    export_times_table = IncrementalTable(
        results, "visit_clock", {"exported_at": TIMESTAMP}
    )
    deadline = F.col("created_time_utc") + hours_interval(late_after_hours)
    is_late = F.col("exported_at") > deadline

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders_and_visits = materialize(batch_df, "rows-and-visits")
        on_time_orders, (latest_export_time,) = (
            orders_and_visits.filter(~is_late),
            export_times_table.read(batch_id - 1).agg(F.max("exported_at")).first(),
        )
        out_of_order_rows = on_time_orders.filter(
            deadline < timestamp_ntz_literal(latest_export_time)
            if latest_export_time
            else F.lit(False)
        )
        together(
            spark,
            partial(orders_table.write, batch_id, _count_duplicates(on_time_orders)),
            partial(late_table.write, batch_id, orders_and_visits.filter(is_late)),
            partial(
                reopened_guests_table.write,
                batch_id,
                out_of_order_rows.select("customer_id").distinct(),
            ),
            partial(
                export_times_table.write,
                batch_id,
                orders_and_visits.agg(F.max("exported_at").alias("exported_at")),
            ),
        )
        closed_visits_table.write(
            batch_id,
            _with_visit_metrics(
                orders_and_visits.filter("first_order_utc IS NOT NULL"),
                orders_table,
                batch_id,
            ),
        )

    # Spark uses the minimum of the two watermarks. The export-time watermark stops a future-dated order from closing
    # visits early, and the extra minute keeps them open for a row exported exactly at its deadline.
    watermark_delay = f"{late_after_hours} hours 1 minute"
    orders = (
        open_tables(spark, data_dir)
        .stream("order_feed", files_per_batch)
        .select(*_INPUT_COLUMNS)
        .dropna(subset=[*_ORDER_COLUMNS])
    )
    watermarked_orders = orders.withColumn(
        "exported", ntz_to_timestamp(F.col("exported_at"))
    ).withWatermark("exported", watermark_delay)
    spans = _compute_visit_spans(
        _with_event_time(orders.filter(~is_late)).withWatermark(
            "created", watermark_delay
        ),
        gap,
    )
    combined_stream = spans.unionByName(
        watermarked_orders.drop("exported"), allowMissingColumns=True
    )
    catch_up(
        combined_stream,
        results,
        closed_visits_table.name,
        process_batch,
        settings=_SESSION_SETTINGS,
    )

    open_spans = materialize(
        stored_state(results, closed_visits_table.name)
        .select("value.*")
        .select(_build_span_columns(gap)),
        "open-visits",
    )
    visits = closed_visits_table.read().union(
        _with_visit_metrics(open_spans, orders_table, orders_table.version)
    )
    if (reopened_guests := reopened_guests_table.read()).isEmpty():
        return visits
    recomputed_spans = _compute_visit_spans(
        _with_event_time(
            orders_table.read().join(reopened_guests, "customer_id", "left_semi")
        ),
        gap,
    )
    recomputed_visits = _with_visit_metrics(
        materialize(recomputed_spans, "reopened-visits"),
        orders_table,
        orders_table.version,
    )
    return visits.join(reopened_guests, "customer_id", "left_anti").union(
        recomputed_visits
    )


def _with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("created", ntz_to_timestamp(F.col("created_time_utc")))


def _compute_visit_spans(df: DataFrame, gap: timedelta) -> DataFrame:
    sessions = df.groupBy(
        "customer_id", F.session_window("created", f"{gap.total_seconds()} seconds")
    )
    return sessions.count().filter("count > 0").select(_build_span_columns(gap))


def _build_span_columns(gap: timedelta) -> list[Column]:
    """Build the visit span columns from a session window, which ends one gap after its last order."""
    start, end = (
        F.unix_micros(f"session_window.{bound}") for bound in ("start", "end")
    )
    last_order_time = from_epoch_micros(end - gap // timedelta(microseconds=1))
    return [
        F.col("customer_id"),
        from_epoch_micros(start).alias("first_order_utc"),
        last_order_time.alias("last_order_utc"),
    ]


def _count_duplicates(df: DataFrame) -> DataFrame:
    orders = df.groupBy(*_ORDER_COLUMNS).agg(
        F.max("sub_total").alias("sub_total"), F.count("*").alias("row_count")
    )
    return orders.withColumn("created_on", F.col("created_time_utc").cast("date"))


def _with_visit_metrics(
    spans: DataFrame, orders_table: IncrementalTable, version: int
) -> DataFrame:
    """Aggregate the stored orders for each visit. Tracking receipts in the state store would make it grow without bound."""
    join_keys = ["customer_id", "created_on"]
    visit_days = spans.selectExpr(
        *_SPAN_COLUMNS,
        "explode(sequence(date(first_order_utc), date(last_order_utc))) AS created_on",
    )
    visits = (
        orders_table.rows_for(visit_days, version, on=join_keys)
        .join(visit_days, join_keys)
        .filter("created_time_utc BETWEEN first_order_utc AND last_order_utc")
        .groupBy(*_SPAN_COLUMNS, "receipt_id")
        .agg(F.sum("row_count").alias("rows"), F.max("sub_total").alias("sub_total"))
        .groupBy(*_SPAN_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("order_count"),
            sum_where("sub_total").alias("spend"),
        )
    )
    return conform_to_schema(visits, _VISIT_COLUMNS)
