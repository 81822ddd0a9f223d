"""Feed health reports covering schema drift, column quality, missing days and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfork.functions.money import sum_where
from tallyfork.functions.text import is_blank
from tallyfork.functions.times import (
    SECONDS_PER_HOUR,
    local_date,
    truncate_to_month,
    seconds_between,
)
from tallyfork.operators.sizing import repartition_if_small
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.sources.exports import EXPORT_FEEDS
from tallyfork.sources.records import extract_header_line
from tallyfork.sources.scratch import materialize
from tallyfork.sources.tables import open_tables

PROFILED_COLUMNS = (
    "order_id",
    "created_time_utc",
    "pickup_time_utc",
    "location_name",
    "channel",
    "order_status",
    "sub_total",
    "brands",
    "product_plus",
    "product_names",
)


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct header layouts in each feed's files and how each differs from the most common one."""
    feed_name = F.coalesce(
        *(F.when(feed.is_own_upload(), feed.name) for feed in EXPORT_FEEDS)
    )
    layouts = (
        open_tables(spark, data_dir)["export_files"]
        .filter(feed_name.isNotNull())
        .groupBy(
            feed_name.alias("feed"),
            extract_header_line(F.col("csv_text")).alias("header"),
        )
        .agg(
            F.count("*").alias("file_count"),
            F.min("uploaded_at").alias("first_uploaded_at"),
            F.max("uploaded_at").alias("last_uploaded_at"),
        )
    )
    layouts = materialize(layouts, "layouts").filter("header <> ''")
    baseline_headers = layouts.groupBy("feed").agg(
        F.expr("min_by(header, struct(-file_count, header)) AS usual_header")
    )
    columns, baseline_columns = (
        F.split(header, ",") for header in ("header", "usual_header")
    )
    return layouts.join(baseline_headers, "feed").select(
        *layouts.columns,
        F.array_join(
            F.sort_array(F.array_except(baseline_columns, columns)), ","
        ).alias("missing_columns"),
        F.array_join(
            F.sort_array(F.array_except(columns, baseline_columns)), ","
        ).alias("added_columns"),
        (
            F.array_intersect(columns, baseline_columns)
            != F.array_intersect(baseline_columns, columns)
        ).alias("is_reordered"),
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank and distinct values in both feeds' shared columns by export month."""
    df = repartition_if_small(
        _union_feeds(spark, data_dir, *PROFILED_COLUMNS, "exported_at")
    )
    group_keys = ["feed", "export_month"]
    value = F.col("value")
    return (
        df.withColumn(
            "export_month", truncate_to_month(F.col("exported_at").cast("date"))
        )
        .selectExpr(
            *group_keys, *(f"string({name}) AS {name}" for name in PROFILED_COLUMNS)
        )
        .unpivot(group_keys, None, "column_name", "value")
        .groupBy(*group_keys, "column_name", value)
        .count()
        .groupBy(*group_keys, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where("count", where=value.isNull()).alias("null_count"),
            sum_where("count", where=is_blank(value)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
        )
    )


def feed_gap_days(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find date ranges where a site is missing from a feed, and count how many of those days the other feed covers."""
    site_window = Window.partitionBy("location_id").orderBy("day")
    site_feed_window = Window.partitionBy("location_id", "feed").orderBy("day")
    return (
        _union_feeds(spark, data_dir, "location_id", "created_time_utc")
        .filter("location_id IS NOT NULL AND created_time_utc IS NOT NULL")
        .select(
            "feed",
            "location_id",
            local_date(F.col("created_time_utc"), rules.time_zone).alias("day"),
        )
        .distinct()
        .withColumn("trading_day_no", F.dense_rank().over(site_window))
        .withColumn(
            "resumed", F.lead(F.struct("day", "trading_day_no")).over(site_feed_window)
        )
        .selectExpr(
            "feed",
            "location_id",
            "day + 1 AS gap_start",
            "resumed.day - 1 AS gap_end",
            "datediff(resumed.day, day) - 1 AS gap_days",
            "bigint(resumed.trading_day_no - trading_day_no - 1) AS other_feed_days",
        )
        .filter("gap_days > 0")
    )


def export_lateness(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    closing_day: int = 3,
) -> DataFrame:
    """Measure the lag in hours from order creation to export, and count rows that arrive after month-end close.

    Percentiles are exact and are computed from a histogram of whole hours to avoid sorting individual rows.
    """
    created_at = F.col("created_time_utc")
    exported_at = F.col("exported_at")
    order_month = truncate_to_month(local_date(created_at, rules.time_zone))
    is_after_close = (
        local_date(exported_at, rules.time_zone) > F.last_day(order_month) + closing_day
    )
    lag_hours = F.floor(seconds_between(created_at, exported_at) / SECONDS_PER_HOUR)
    month_window = Window.partitionBy("feed", "order_month")
    return (
        _union_feeds(spark, data_dir, "created_time_utc", "exported_at")
        .filter(created_at.isNotNull())
        .groupBy("feed", order_month.alias("order_month"), lag_hours.alias("hours"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_after_close).alias("late_rows"),
        )
        .withColumn(
            "rows_by_then", F.sum("row_count").over(month_window.orderBy("hours"))
        )
        .withColumn("all_rows", F.sum("row_count").over(month_window))
        .groupBy("feed", "order_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.expr(
                    f"min(IF(100 * rows_by_then >= {percentile} * all_rows, hours, NULL)) AS p{percentile}_hours"
                )
                for percentile in (50, 95, 99)
            ),
            F.max("hours").alias("max_hours"),
            F.sum("late_rows").alias("after_close_rows"),
        )
    )


def _union_feeds(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    orders = tables["order_feed"].selectExpr("'orders' AS feed", *columns)
    return orders.union(tables["item_feed"].selectExpr("'items' AS feed", *columns))
