"""Reports on revenue, sales channels, customers and kitchen load.

Window functions here run over rows pre-aggregated by day, month or timestamp, so partition size
depends on the time range rather than the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfork.functions.money import combined_tips, safe_divide, sum_where
from tallyfork.functions.times import local_date, truncate_to_month, order_month
from tallyfork.operators.receipts import merge_snapshots_by_receipt
from tallyfork.operators.running_totals import add_running_totals
from tallyfork.operators.snapshots import filter_completed_sales, drop_test_orders
from tallyfork.plans.catalog import open_reporting_ledger
from tallyfork.plans.ledger import Ledger
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import cast_to_doubles
from tallyfork.sources.scratch import materialize
from tallyfork.sources.tables import open_tables

# Scales a median absolute deviation to the standard deviation of normally distributed values.
_MAD_SCALE_FACTOR = 1.4826
_SALE_COLUMNS = ("order_status", "is_test_order", "order_placed_date", "gross_aov")


def revenue_rollup(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Roll up completed revenue by month, site and brand (detail_level 3), with subtotals and a grand total (0)."""
    dimensions = ["order_month", "location", "brand"]
    amount_columns = [
        "gross_aov",
        *rules.revenue_columns,
        "promotions_on_items",
        "delivery_fee",
        "tips",
    ]
    sum_exprs = [sum_where(name).alias(name) for name in amount_columns]
    return (
        filter_completed_sales(
            open_reporting_ledger(spark, catalog_dir, data_dir, rules).order_fact, rules
        )
        .groupBy(order_month(), "location", "brand")
        .agg(
            F.count("*").alias("order_count"),
            F.count("gross_aov").alias("valued_orders"),
            *sum_exprs,
        )
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("detail_level"),
            F.sum("order_count").alias("order_count"),
            safe_divide(F.sum("gross_aov"), F.sum("valued_orders")).alias(
                "average_order_value"
            ),
            *sum_exprs,
        )
        .selectExpr(
            "detail_level",
            *dimensions,
            "order_count",
            *cast_to_doubles(*amount_columns),
            "average_order_value",
        )
    )


def daily_sales_trend(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a gap-filled daily sales series per site with rolling 7-day, month-to-date and week-over-week metrics."""
    order_date = F.col("order_placed_date")
    revenue = F.col("revenue")
    next_order_date = F.lead(order_date).over(
        Window.partitionBy("location").orderBy(order_date)
    )
    site_window = Window.partitionBy("location").orderBy("sales_date")
    month_to_date_window = Window.partitionBy(
        "location", truncate_to_month("sales_date")
    ).orderBy("sales_date")
    prior_week_revenue = F.lag(revenue, 7).over(site_window)
    return (
        _aggregate_daily_sales(Ledger.open(spark, data_dir, rules))
        .withColumn("quiet_until", F.coalesce(next_order_date - 1, order_date))
        .withColumn(
            "quiet_days",
            F.explode(F.sequence(F.lit(0), F.datediff("quiet_until", order_date))),
        )
        .selectExpr(
            "location",
            "order_placed_date + quiet_days AS sales_date",
            "IF(quiet_days = 0, order_count, 0) AS order_count",
            "IF(quiet_days = 0, revenue, 0) AS revenue",
        )
        .withColumns(
            {
                "revenue": revenue.cast("double"),
                "revenue_7d": F.sum(revenue)
                .over(site_window.rowsBetween(-6, 0))
                .cast("double"),
                "month_to_date": F.sum(revenue)
                .over(month_to_date_window)
                .cast("double"),
                "week_change": safe_divide(
                    revenue - prior_week_revenue, prior_week_revenue
                ),
            }
        )
    )


def daily_revenue_anomalies(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    weeks: int = 8,
    threshold: float = 3.5,
) -> DataFrame:
    """Flag days on which a site's revenue is an outlier compared with the same weekday in previous weeks.

    Scores use the median and median absolute deviation (MAD), so an earlier outlier doesn't mask a later one.
    A day is scored only if the site had sales on that weekday in at least half of the lookback weeks.
    """
    epoch_day = F.unix_date("order_placed_date")
    baseline_window = (
        Window.partitionBy("location", F.pmod(epoch_day, 7))
        .orderBy(epoch_day)
        .rangeBetween(-7 * weeks, -7)
    )
    median_revenue = F.col("typical_revenue")
    mad = F.col("spread")
    return (
        _aggregate_daily_sales(Ledger.open(spark, data_dir, rules))
        .withColumn("baseline", F.collect_list("revenue").over(baseline_window))
        .withColumn(
            "typical_revenue",
            F.when(2 * F.size("baseline") >= weeks, _array_median(F.col("baseline"))),
        )
        .withColumn(
            "spread",
            _array_median(
                F.transform("baseline", lambda revenue: F.abs(revenue - median_revenue))
            ),
        )
        .withColumn(
            "score",
            safe_divide(F.col("revenue") - median_revenue, mad * _MAD_SCALE_FACTOR),
        )
        .selectExpr(
            "location",
            "order_placed_date",
            *cast_to_doubles("revenue"),
            "size(baseline) AS baseline_days",
            *cast_to_doubles("typical_revenue", "spread"),
            "score",
            f"(abs(score) > {threshold}) IS TRUE AS is_anomaly",
        )
    )


def channel_economics(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize revenue share, promotions, delivery fees and tipping per sales channel and month."""
    orders = Ledger.open(spark, data_dir, rules).order_columns(
        *_SALE_COLUMNS,
        "channel",
        "promotions_on_items",
        "delivery_fee",
        "rx_tip",
        "driver_tip",
    )
    revenue = F.col("revenue")
    tips = combined_tips(rules.missing_tip_is_zero)
    return (
        filter_completed_sales(orders, rules)
        .groupBy(order_month(), "channel")
        .agg(
            F.count("*").alias("order_count"),
            sum_where("gross_aov").alias("revenue"),
            sum_where("promotions_on_items").alias("promotions"),
            sum_where("delivery_fee").alias("delivery_fees"),
            safe_divide(F.count_if(tips > 0), F.count(tips)).alias("tipped_share"),
        )
        .withColumns(
            {
                "promotion_rate": safe_divide(F.col("promotions"), revenue),
                "revenue_share": safe_divide(
                    revenue, F.sum(revenue).over(Window.partitionBy("order_month"))
                ),
            }
        )
        .selectExpr(
            "order_month",
            "channel",
            "order_count",
            *cast_to_doubles(
                "revenue",
                "promotions",
                "delivery_fees",
                "promotion_rate",
                "revenue_share",
                "tipped_share",
            ),
        )
    )


def status_mix(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count completed, cancelled, failed and open orders per site, brand and month, and sum the lost revenue."""
    orders = Ledger.open(spark, data_dir, rules).order_columns(
        *_SALE_COLUMNS, "loc_with_brand"
    )
    status = F.col("order_status")
    is_completed = status.isin(*rules.completed_statuses)
    is_lost = status.isin(*rules.cancelled_statuses, *rules.failed_statuses)
    return (
        drop_test_orders(orders)
        .groupBy("loc_with_brand", order_month())
        .agg(
            F.count_if(is_completed).alias("completed_orders"),
            F.count_if(status.isin(*rules.cancelled_statuses)).alias(
                "cancelled_orders"
            ),
            F.count_if(status.isin(*rules.failed_statuses)).alias("failed_orders"),
            F.count_if(status.isNull()).alias("unknown_orders"),
            F.count_if(~is_completed & ~is_lost).alias("open_orders"),
            sum_where("gross_aov", where=is_lost).cast("double").alias("lost_value"),
            safe_divide(F.count_if(is_lost), F.count("*")).alias("lost_share"),
        )
    )


def customer_cohorts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first-order month."""
    feed = open_tables(spark, data_dir)["order_feed"]
    month = truncate_to_month(local_date(F.col("created_time_utc"), rules.time_zone))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        merge_snapshots_by_receipt(
            feed, ["customer_id", "created_time_utc"], ["sub_total"]
        )
        .groupBy("customer_id", month.alias("order_month"))
        .agg(F.count("*").alias("orders"), F.sum("sub_total").alias("spend"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("order_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("orders").alias("order_count"),
            sum_where("spend").cast("double").alias("revenue"),
        )
        .withColumn("retention", F.col("active_customers") / cohort_size)
    )


def kitchen_peak_load(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the peak number of orders concurrently in preparation per kitchen and day.

    The load is a running sum of start (+1) and pickup (-1) events, which avoids a self-join.
    """
    feed = open_tables(spark, data_dir)["order_feed"]
    prep_start_sql = (
        "pickup_time_utc - make_dt_interval(0, 0, preparation_time_in_minutes)"
    )
    events = (
        merge_snapshots_by_receipt(
            feed, ["location_id", "pickup_time_utc", "preparation_time_in_minutes"]
        )
        .filter("preparation_time_in_minutes > 0")
        .selectExpr(
            "location_id",
            f"stack(2, {prep_start_sql}, 1, pickup_time_utc, -1) AS (moment, change)",
        )
        .groupBy("location_id", "moment")
        .agg(F.sum("change").alias("change"), F.expr("count_if(change > 0) AS starts"))
        .withColumn("kitchen_date", local_date(F.col("moment"), rules.time_zone))
    )
    loads = add_running_totals(
        materialize(events, "kitchen-moments"),
        ["kitchen_date"],
        ["moment"],
        ["location_id"],
        load=F.col("change"),
    )
    return (
        loads.filter("starts > 0")
        .groupBy("location_id", "kitchen_date")
        .agg(
            F.sum("starts").alias("order_count"),
            F.max("load").alias("peak_load"),
            F.expr("min_by(moment, struct(-load, moment)) AS peak_at_utc"),
        )
    )


def _aggregate_daily_sales(ledger: Ledger) -> DataFrame:
    return (
        filter_completed_sales(
            ledger.order_columns(*_SALE_COLUMNS, "location"), ledger.rules
        )
        .groupBy("location", "order_placed_date")
        .agg(F.count("*").alias("order_count"), sum_where("gross_aov").alias("revenue"))
    )


def _array_median(values: Column) -> Column:
    """Return the exact median of a small array of decimals."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower = F.get(sorted_values, F.shiftright(size - 1, 1))
    upper = F.get(sorted_values, F.shiftright(size, 1))
    return (lower + upper) * F.expr("0.5")
