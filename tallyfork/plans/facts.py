"""Jobs that build the fact tables from the feeds and publish them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.functions.money import sum_where
from tallyfork.operators.facts import ORDER_KEYS, add_order_header
from tallyfork.operators.line_runs import weighted_by_copies
from tallyfork.operators.sequencing import CHRONOLOGICAL_ORDER
from tallyfork.plans.catalog import open_ledger, open_reporting_ledger
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import (
    ITEM_FACT,
    cast_to_doubles,
    conform_to_schema,
    order_fact_columns,
)
from tallyfork.sources.csv_files import sort_for_write, with_row_position
from tallyfork.sources.results import Results

ITEM_FACT_SORT_ORDER = (
    *CHRONOLOGICAL_ORDER,
    "product_plu",
    "product_name",
    "price",
    "rev_share",
    "dish_type",
    "item_brand",
)


def item_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write item_fact: one row per order and cataloged product, with the order header columns."""
    results = Results(spark, output_dir)
    fact_df = open_ledger(data_dir, results, rules).item_fact
    return results.save(
        "item_fact", conform_to_schema(fact_df, ITEM_FACT), compression="zstd"
    )


def order_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write order_fact: one row per order, with its food, dessert and drink revenue and a human-readable basket."""
    results = Results(spark, output_dir)
    fact_df = open_ledger(data_dir, results, rules).order_fact
    return results.save(
        "order_fact",
        conform_to_schema(fact_df, order_fact_columns(rules.revenue_columns)),
        compression="zstd",
    )


def corrected_order_fact(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Build the order fact without the rules that understate or overstate revenue, to measure their impact.

    Item exclusions are applied, unknown statuses keep their prices, lines are matched to prices one-to-one,
    unmapped products are kept under their original name, and a missing tip is treated as 0.
    """
    corrected_rules = replace(
        rules,
        apply_item_exclusions=True,
        keep_unknown_status=True,
        price_by_occurrence=True,
        keep_unmapped_products=True,
        missing_tip_is_zero=True,
    )
    ledger = open_reporting_ledger(spark, catalog_dir, data_dir, corrected_rules)
    return conform_to_schema(
        ledger.order_fact, order_fact_columns(rules.revenue_columns)
    )


def order_revenue_keep_unmapped(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Break down each order's revenue by class, including balancing lines, unmapped products and other classes."""
    ledger = open_reporting_ledger(spark, catalog_dir, data_dir, rules)
    target_column = F.when(
        F.col("product_plu") == rules.balancing_code, "balancing_aov"
    ).when(F.col("product_name").isNull(), "unmapped_aov")
    for column, revenue_class in rules.revenue_columns.items():
        target_column = target_column.when(F.col("rev_share") == revenue_class, column)
    revenue_columns = [
        *rules.revenue_columns,
        "other_aov",
        "unmapped_aov",
        "balancing_aov",
    ]
    revenue_by_order = (
        ledger.cataloged.withColumns(
            {
                "goes_to": target_column.otherwise("other_aov"),
                "revenue": weighted_by_copies("total_item_cost"),
            }
        )
        .groupBy(*ORDER_KEYS)
        .agg(
            *(
                sum_where("revenue", where=F.col("goes_to") == column).alias(column)
                for column in revenue_columns
            )
        )
    )
    with_header = add_order_header(
        revenue_by_order, ledger.books.orders, replace(rules, missing_tip_is_zero=True)
    )
    return with_header.selectExpr(
        "primary_key", *cast_to_doubles("gross_aov", *revenue_columns, "tips")
    )


def publish_order_fact_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the order fact to order_fact_csv in chronological order, and read it back with row positions."""
    results = Results(spark, output_dir)
    fact_df = order_fact(spark, data_dir, results.folder, rules)
    return with_row_position(
        results.save_csv("order_fact_csv", sort_for_write(fact_df, CHRONOLOGICAL_ORDER))
    )


def publish_item_fact_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the item fact to item_fact_csv in chronological order, and read it back with row positions."""
    results = Results(spark, output_dir)
    fact_df = item_fact(spark, data_dir, results.folder, rules)
    return with_row_position(
        results.save_csv("item_fact_csv", sort_for_write(fact_df, ITEM_FACT_SORT_ORDER))
    )
