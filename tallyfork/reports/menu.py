"""Reports on product sales, market basket analysis and price history."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfork.functions.labels import has_code_prefix
from tallyfork.functions.money import safe_divide
from tallyfork.functions.times import local_date, order_month
from tallyfork.operators.itemsets import find_frequent_itemsets
from tallyfork.operators.modifiers import is_modifier
from tallyfork.operators.pricing import get_modal_prices
from tallyfork.operators.snapshots import filter_completed_sales
from tallyfork.plans.catalog import open_reporting_ledger
from tallyfork.plans.ledger import Ledger
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import cast_to_doubles
from tallyfork.sources.scratch import materialize
from tallyfork.sources.tables import open_tables


def top_dishes(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    places: int = 10,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Rank the top products by revenue per site and month. Each window partition is bounded by the catalog size."""
    sold_items = filter_completed_sales(
        open_reporting_ledger(spark, catalog_dir, data_dir, rules).item_fact, rules
    )
    site_month_window = Window.partitionBy("location", "order_month")
    return (
        sold_items.filter(F.col("product_plu") != rules.balancing_code)
        .groupBy("location", order_month(), "product_name")
        .agg(
            F.sum("total_item_cost").alias("revenue"),
            F.sum("item_quantity").alias("quantity"),
            F.count_distinct("primary_key_alt", "primary_key").alias("order_count"),
        )
        .withColumns(
            {
                "sales_rank": F.row_number().over(
                    site_month_window.orderBy(F.desc("revenue"), "product_name")
                ),
                "revenue_share": safe_divide(
                    F.col("revenue"), F.sum("revenue").over(site_month_window)
                ),
            }
        )
        .filter(F.col("sales_rank") <= places)
        .selectExpr(
            "location",
            "order_month",
            "sales_rank",
            "product_name",
            *cast_to_doubles("revenue", "quantity"),
            "order_count",
            "revenue_share",
        )
    )


def modifier_attach_rates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of a product's lines that have each modifier (size, extra or omission)."""
    lines = Ledger.open(spark, data_dir, rules).basket_lines
    product_line = F.when(~is_modifier(rules), F.struct("line_pos", "product_plu"))
    forward_fill_window = (
        Window.partitionBy("primary_key")
        .orderBy("line_pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    modifier_counts = (
        lines.withColumn(
            "parent", F.last(product_line, ignorenulls=True).over(forward_fill_window)
        )
        .filter(is_modifier(rules) & F.col("product_name").isNotNull())
        .selectExpr("primary_key", "parent.*", "product_name AS modifier_name")
        .filter(F.col("product_plu") != rules.missing_code)
        .groupBy("product_plu", "modifier_name")
        .agg(F.count_distinct("primary_key", "line_pos").alias("attached_lines"))
    )
    product_counts = lines.groupBy("product_plu").agg(
        F.count("*").alias("product_lines")
    )
    return modifier_counts.join(product_counts, "product_plu").withColumn(
        "attach_rate", F.expr("attached_lines / product_lines")
    )


def product_pairs(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    least_baskets: int = 3,
) -> DataFrame:
    """Find pairs of products that are ordered together, with their lift and the confidence in each direction."""
    baskets, total_baskets = _build_baskets(Ledger.open(spark, data_dir, rules))
    product_counts = (
        baskets.select(F.explode("codes").alias("code")).groupBy("code").count()
    )
    return (
        baskets.selectExpr("codes", "posexplode(codes) AS (place, plu_a)")
        .selectExpr("plu_a", "explode(slice(codes, place + 2, size(codes))) AS plu_b")
        .groupBy("plu_a", "plu_b")
        .agg(F.count("*").alias("basket_count"))
        .filter(F.col("basket_count") >= least_baskets)
        .join(product_counts.toDF("plu_a", "baskets_a"), "plu_a")
        .join(product_counts.toDF("plu_b", "baskets_b"), "plu_b")
        .selectExpr(
            "plu_a",
            "plu_b",
            "basket_count",
            "basket_count / baskets_a AS confidence_a",
            "basket_count / baskets_b AS confidence_b",
            f"double(basket_count) * {total_baskets} / (double(baskets_a) * baskets_b) AS lift",
        )
    )


def frequent_baskets(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    least_baskets: int = 5,
    least_support: Fraction = Fraction(1, 1000),
    largest_size: int = 4,
) -> DataFrame:
    """Find all frequent itemsets of up to largest_size products, as candidates for meal deals."""
    baskets, total_baskets = _build_baskets(Ledger.open(spark, data_dir, rules))
    itemsets_by_size = find_frequent_itemsets(
        baskets,
        "codes",
        max(least_baskets, math.ceil(total_baskets * least_support)),
        largest_size,
    )
    return reduce(DataFrame.unionByName, itemsets_by_size).selectExpr(
        "array_join(items, ', ') AS product_set",
        "size(items) AS set_size",
        "basket_count",
        f"try_divide(basket_count, {total_baskets}) AS support",
    )


def price_periods(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconstruct the price history per site and product from the modal price on each day with sales."""
    product_keys = ["location_id", "product_plus"]
    items = (
        open_tables(spark, data_dir)["item_feed"]
        .filter(has_code_prefix(F.col("product_plus"), rules))
        .withColumn("day", local_date(F.col("created_time_utc"), rules.time_zone))
    )
    product_window = Window.partitionBy(*product_keys).orderBy("day")
    return (
        get_modal_prices(items, [*product_keys, "day"], F.lit(1))
        .withColumn("price_before", F.lag("item_price").over(product_window))
        .withColumn(
            "period_no",
            F.expr("count_if(item_price <> price_before)").over(product_window),
        )
        .groupBy(*product_keys, "period_no")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.min("item_price").alias("price_cents"),
            F.count("*").alias("selling_days"),
            F.min_by("price_before", "day").alias("previous_price_cents"),
        )
        .drop("period_no")
    )


def _build_baskets(ledger: Ledger) -> tuple[DataFrame, int]:
    """Return one basket of sorted, distinct product `codes` per order, and the total basket count."""
    product_lines = ledger.basket_lines.filter(
        F.col("product_plu").startswith(ledger.rules.product_prefix)
    )
    codes = F.sort_array(F.collect_set("product_plu")).alias("codes")
    baskets = materialize(product_lines.groupBy("primary_key").agg(codes), "baskets")
    return baskets, baskets.count()
