"""Forecast daily orders per site."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.functions.money import safe_divide, sum_where
from tallyfork.functions.times import local_date
from tallyfork.operators.receipts import merge_snapshots_by_receipt
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.sources.scratch import materialize
from tallyfork.sources.tables import open_tables

LAST_TRAINING_DAY = date(2023, 12, 3)
# Lookback window for chain-wide volume, and half-life of the exponential decay used for site shares.
_LEVEL_DAYS = 28
_SHARE_HALF_LIFE_DAYS = 120


def forecast_daily_orders(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    last_training_day: date = LAST_TRAINING_DAY,
    days_ahead: int = 28,
) -> DataFrame:
    """Forecast daily orders per site, alongside actuals and the site's daily average as a baseline.

    Daily counts for a single site are small and noisy, so the forecast is top-down: recent chain-wide
    weekly volume, times the weekday's share of the week, times the site's share of the chain.
    """
    feed = open_tables(spark, data_dir)["order_feed"]
    order_date = local_date(F.col("created_time_utc"), rules.time_zone)
    grouped = merge_snapshots_by_receipt(
        feed, ["location_id", "created_time_utc"]
    ).groupBy("location_id", order_date.alias("day"))
    daily_orders = materialize(
        grouped.agg(F.count("*").alias("orders")), "daily-orders"
    )

    age_days = F.datediff(F.lit(last_training_day), "day")
    history = daily_orders.filter(age_days >= 0).withColumn(
        "weight", F.col("orders") * F.pow(0.5, age_days / _SHARE_HALF_LIFE_DAYS)
    )
    totals = history.agg(
        F.coalesce(F.max(age_days) + 1, F.lit(1)).alias("days"),
        sum_where("orders", where=age_days < _LEVEL_DAYS).alias("recent_orders"),
        sum_where("weight").alias("weight"),
        F.array(
            *(
                sum_where("orders", where=F.weekday("day") == weekday)
                for weekday in range(7)
            )
        ).alias("by_weekday"),
    ).first()
    weekly_orders = 7 * totals.recent_orders / min(totals.days, _LEVEL_DAYS)
    # Add-one smoothing prevents a short history from giving any weekday a zero share.
    weekday_forecasts = [
        weekly_orders * (orders + 1) / (sum(totals.by_weekday) + 7)
        for orders in totals.by_weekday
    ]

    forecast_dates = F.lit(
        [last_training_day + timedelta(days=offset + 1) for offset in range(days_ahead)]
    )
    return (
        history.groupBy("location_id")
        .agg(
            F.sum("orders").alias("past_orders"),
            safe_divide(F.sum("weight"), F.lit(totals.weight)).alias("share"),
        )
        .withColumn("day", F.explode(forecast_dates))
        .join(daily_orders, ["location_id", "day"], "left")
        .select(
            "location_id",
            F.col("day").alias("forecast_date"),
            F.zeroifnull("orders").alias("actual_orders"),
            (F.col("past_orders") / totals.days).alias("baseline_orders"),
            F.zeroifnull(
                F.col("share") * F.get(F.lit(weekday_forecasts), F.weekday("day"))
            ).alias("forecast_orders"),
        )
    )
