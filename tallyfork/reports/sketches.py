"""Approximate reports built on fixed-size sketches, for metrics that need a full shuffle to compute exactly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfork.functions.times import local_date, truncate_to_month, order_month
from tallyfork.operators.sizing import spread
from tallyfork.plans.ledger import Ledger
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.sources.results import Results
from tallyfork.sources.tables import open_tables

# 2**14 buckets give a standard error of 0.8 percent, using at most 16 KB per sketch.
_GUEST_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# This many counters keep the count error below the tolerance, as a fraction of the month's rows.
_MAX_TRACKED_PRODUCTS = 4096
_COUNT_ERROR_TOLERANCE = 0.001


def approx_distinct_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate distinct customers per site and month, with subtotals and a grand total.

    One HyperLogLog sketch per site and month is saved to guest_sketches. Totals merge these sketches, so
    a customer seen in several sites or months is counted once and the feed is scanned only once.
    """
    sketches = (
        _load_guest_rows(spark, data_dir)
        .groupBy("location_id", _order_month_column(rules))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("customer_id", _GUEST_SKETCH_BITS).alias("guests"),
        )
    )
    return (
        Results(spark, output_dir)
        .save("guest_sketches", sketches)
        .cube("location_id", "order_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("guests")).alias("approx_customers"),
        )
    )


def approx_guest_overlap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    sketch_bits: int = 16,
) -> DataFrame:
    """Estimate guest set intersection, difference and union sizes for each pair of sites and each pair of months.

    A single scan of the feed saves one theta sketch per site and one per month to guest_set_sketches, from which all
    pairs are computed. A sketch retains at most 2**(sketch_bits + 1) hashes and is exact for up to half as many
    guests. Beyond that, a count of t guests out of a union of u has a standard error of sqrt(t * u / 2**sketch_bits).
    """
    sketches = (
        _load_guest_rows(spark, data_dir)
        .withColumn(
            "month",
            F.substring(_order_month_column(rules).cast("string"), 1, len("yyyy-MM")),
        )
        .selectExpr(
            "customer_id",
            "stack(2, 'location', location_id, 'month', month) AS (dimension, group)",
        )
        .groupBy("dimension", "group")
        .agg(F.theta_sketch_agg("customer_id", sketch_bits).alias("guests"))
    )
    return compare_guest_sets(
        Results(spark, output_dir).save("guest_set_sketches", sketches), sketch_bits
    )


def compare_guest_sets(sketches: DataFrame, sketch_bits: int) -> DataFrame:
    """Compare guest_set_sketches pairwise per dimension. Keys are paired and repartitioned before joining sketches."""
    sketches_a, sketches_b = (
        sketches.selectExpr("dimension", f"group AS group_{side}", f"guests AS {side}")
        for side in "ab"
    )
    pairs = (
        sketches_a.drop("a")
        .join(sketches_b.drop("b"), "dimension")
        .filter("group_a < group_b")
    )
    set_exprs = {
        "shared_guests": F.theta_intersection("a", "b"),
        "only_a_guests": F.theta_difference("a", "b"),
        "only_b_guests": F.theta_difference("b", "a"),
        "either_guests": F.theta_union("a", "b", sketch_bits),
    }
    estimates = (
        F.theta_sketch_estimate(sketch).alias(name)
        for name, sketch in set_exprs.items()
    )
    paired_sketches = (
        spread(pairs, "dimension", "group_a")
        .join(sketches_a, ["dimension", "group_a"])
        .join(sketches_b, ["dimension", "group_b"])
    )
    return paired_sketches.select("dimension", "group_a", "group_b", *estimates)


def approx_guest_turnover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    sketch_bits: int = 16,
) -> DataFrame:
    """Estimate new, retained, reactivated and churned guests per site and month.

    Active guests are new to the site, retained from the previous month, or reactivated after a longer gap. Churned
    guests ordered in the previous month but not in this one. Each site has a row for every active month and the month
    after it, up to the latest month across all sites. Estimates use one theta sketch per site and month, saved to
    monthly_guest_sketches, which avoids a shuffle by customer. See approx_guest_overlap for the standard error.
    """
    sketches = (
        _load_guest_rows(spark, data_dir)
        .groupBy("location_id", _order_month_column(rules))
        .agg(F.theta_sketch_agg("customer_id", sketch_bits).alias("guests"))
    )
    saved_sketches = Results(spark, output_dir).save("monthly_guest_sketches", sketches)
    (latest_month,) = saved_sketches.agg(F.max("order_month")).first()
    stack_months_sql = (
        "stack(2, order_month, guests, NULL, add_months(order_month, 1), NULL, guests)"
    )
    monthly_sketches = (
        saved_sketches.selectExpr(
            "location_id", f"{stack_months_sql} AS (order_month, now, before)"
        )
        .filter(F.col("order_month") <= F.lit(latest_month))
        .groupBy("location_id", "order_month")
        .agg(
            *(
                F.theta_union_agg(name, sketch_bits).alias(name)
                for name in ("now", "before")
            )
        )
    )
    cumulative_window = Window.partitionBy("location_id").orderBy("order_month")
    set_exprs = {
        "guests": F.col("now"),
        "new_guests": F.theta_difference("now", "ever"),
        "retained_guests": F.theta_intersection("now", "before"),
        "returned_guests": F.theta_difference(
            F.theta_intersection("now", "ever"), "before"
        ),
        "lost_guests": F.theta_difference("before", "now"),
    }
    estimates = (
        F.theta_sketch_estimate(sketch).alias(name)
        for name, sketch in set_exprs.items()
    )
    with_history = monthly_sketches.withColumn(
        "ever", F.theta_union_agg("before", sketch_bits).over(cumulative_window)
    )
    return with_history.select("location_id", "order_month", *estimates)


def approx_order_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per channel and month."""
    quantiles = F.percentile_approx("gross_aov", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        Ledger.open(spark, data_dir, rules)
        .order_columns("channel", "order_placed_date", "gross_aov")
        .filter("order_placed_date IS NOT NULL AND gross_aov IS NOT NULL")
        .groupBy("channel", order_month())
        .agg(F.count("*").alias("order_count"), quantiles.alias("found"))
        .selectExpr(
            "channel",
            "order_month",
            "order_count",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )


def approx_top_products(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    least_share: float = 0.01,
) -> DataFrame:
    """Estimate each month's most frequent product codes in the raw item feed.

    Every code with least_share or more of the month's rows is returned. Codes just below it may also be included.
    """
    share_threshold = least_share - _COUNT_ERROR_TOLERANCE
    top_k_sql = f"approx_top_k(product_plus, {math.ceil(1 / share_threshold)}, {_MAX_TRACKED_PRODUCTS}) AS top"
    return (
        open_tables(spark, data_dir)["item_feed"]
        .filter(
            F.col("created_time_utc").isNotNull()
            & F.col("product_plus").startswith(rules.product_prefix)
        )
        .groupBy(_order_month_column(rules))
        .agg(F.expr(top_k_sql), F.count("*").alias("month_rows"))
        .selectExpr(
            "order_month", "inline(top) AS (product_plus, approx_rows)", "month_rows"
        )
        .filter(F.col("approx_rows") >= share_threshold * F.col("month_rows"))
    )


def _load_guest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir)["order_feed"]
    return feed.filter(
        "customer_id IS NOT NULL AND location_id IS NOT NULL AND created_time_utc IS NOT NULL"
    )


def _order_month_column(rules: Rules) -> Column:
    return truncate_to_month(
        local_date(F.col("created_time_utc"), rules.time_zone)
    ).alias("order_month")
