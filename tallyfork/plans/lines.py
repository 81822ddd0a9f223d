"""Jobs that explode baskets into lines, then price, balance, fold and classify them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfork import schemas
from tallyfork.operators.balancing import compute_residuals
from tallyfork.operators.baskets import filter_reporting_period, explode_baskets
from tallyfork.operators.numbering import number_chronologically
from tallyfork.operators.pricing import price_by_occurrence
from tallyfork.plans.catalog import open_ledger
from tallyfork.plans.ledger import Ledger, repartition_by_alternate_key
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import conform_to_schema
from tallyfork.sources.results import Results


def basket_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Explode each booked order's two basket strings into keyed lines and save them as basket_lines."""
    lines = Ledger.open(spark, data_dir, rules).basket_lines
    return Results(spark, output_dir).save(
        "basket_lines", conform_to_schema(lines, schemas.BASKET_LINES)
    )


def priced_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Price the reporting period's lines from the item feed, number them and save them as priced_lines."""
    ledger = Ledger.open(spark, data_dir, rules)
    return Results(spark, output_dir).save(
        "priced_lines", ledger.lines(ledger.books.priced, schemas.PRICED_LINES)
    )


def price_lines_by_occurrence(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match lines to prices one-to-one, so that repeated products and duplicate exports don't inflate quantities."""
    ledger = Ledger.open(spark, data_dir, rules)
    lines = explode_baskets(
        repartition_by_alternate_key(filter_reporting_period(ledger.orders, rules)),
        rules,
    )
    return price_by_occurrence(
        lines, repartition_by_alternate_key(ledger.prices)
    ).selectExpr(
        "primary_key",
        "line_pos",
        "product_plu",
        "product_name",
        "double(quantity) AS quantity",
        "is_matched",
        *schemas.cast_to_doubles("item_price", "item_quantity", "total_item_cost"),
    )


def number_order_runs(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each priced line a global row position and order number, in chronological order."""
    return number_chronologically(Ledger.open(spark, data_dir, rules).books.priced)


def order_residuals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the orders whose priced lines don't sum to the subtotal, with the residual to be balanced."""
    return compute_residuals(
        Ledger.open(spark, data_dir, rules).books.priced
    ).selectExpr(
        "primary_key_alt",
        "primary_key",
        *schemas.cast_to_doubles("gross_aov", "total_item_cost", "price_difference"),
    )


def balanced_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add a balancing line where priced lines don't sum to the subtotal and save the result as balanced_lines."""
    ledger = Ledger.open(spark, data_dir, rules)
    store = Results(spark, output_dir)
    return store.save(
        "balanced_lines", ledger.lines(ledger.books.balanced, schemas.BALANCED_LINES)
    )


def fold_size_modifiers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge each size line into the preceding product and drop free modifiers."""
    ledger = Ledger.open(spark, data_dir, rules)
    return ledger.lines(ledger.books.folded, schemas.FOLDED_LINES)


def cataloged_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Enrich the folded lines with their clean name, class, dish type and brand and save them as cataloged_lines."""
    store = Results(spark, output_dir)
    ledger = open_ledger(data_dir, store, rules)
    return store.save(
        "cataloged_lines", ledger.lines(ledger.cataloged, schemas.CATALOGED_LINES)
    )
