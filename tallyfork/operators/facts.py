"""Build the item-level and order-level facts from catalog-enriched lines.

Every aggregation and join here includes the alternate key. An order has only one, so results are the same
as with the primary key alone, but lines already partitioned by the alternate key avoid another shuffle.
If lines are partitioned by another column that is determined by the order, pass it in `extra_keys`.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.functions.money import combined_tips, sum_where
from tallyfork.operators.line_runs import weighted_by_copies
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import CLEAN_ORDERS

ORDER_KEYS = ("primary_key_alt", "primary_key")
_HEADER_COLUMNS = tuple(
    name for name in CLEAN_ORDERS if name not in ("product_plu", "product_name")
)
PRODUCT_COLUMNS = (
    "product_plu",
    "product_name",
    "price",
    "rev_share",
    "dish_type",
    "item_brand",
)
SUMMED_COLUMNS = ("item_price", "item_quantity", "total_item_cost")


def aggregate_order_products(
    enriched_lines: DataFrame, rules: Rules = DEFAULT_RULES, *extra_keys: str
) -> DataFrame:
    """Aggregate to one row per order and catalog product. Unmapped lines are dropped unless the rules keep them."""
    if rules.keep_unmapped_products:
        named_lines = enriched_lines.withColumn(
            "product_name", F.coalesce("product_name", "source_name", "product_plu")
        )
    else:
        named_lines = enriched_lines.filter(F.col("product_name").isNotNull())
    return named_lines.groupBy(*ORDER_KEYS, *extra_keys, *PRODUCT_COLUMNS).agg(
        *(sum_where(weighted_by_copies(name)).alias(name) for name in SUMMED_COLUMNS)
    )


def aggregate_orders(products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate to one row per order, with revenue by class and the basket as two human-readable lists.

    Any order header columns already in `products` are preserved.
    """
    header_columns = [
        name for name in products.columns if name in (*_HEADER_COLUMNS, "tips")
    ]
    labelled = products.selectExpr(
        "*",
        "concat(product_plu, ': Qty ', bigint(item_quantity)) AS code_label",
        "concat(product_name, ': Qty ', bigint(item_quantity), ': Price ', bround(total_item_cost, 2)) AS name_label",
    )
    return labelled.groupBy(*header_columns).agg(
        *(
            sum_where(
                "total_item_cost", where=F.col("rev_share") == revenue_class
            ).alias(column)
            for column, revenue_class in rules.revenue_columns.items()
        ),
        _concat_sorted_labels("code_label").alias("product_plu"),
        _concat_sorted_labels("name_label").alias("product_name"),
    )


def add_order_header(
    df: DataFrame, orders: DataFrame, rules: Rules = DEFAULT_RULES, *extra_keys: str
) -> DataFrame:
    """Join the clean order's header columns and tips, so lines don't have to carry them through earlier stages."""
    header = orders.selectExpr(*_HEADER_COLUMNS, *extra_keys).withColumn(
        "tips", combined_tips(rules.missing_tip_is_zero)
    )
    return df.join(header.hint("merge"), [*ORDER_KEYS, *extra_keys])


def to_exact_decimal(column: str) -> Column:
    """Cast a stored double back to its original decimal (price times quantity) to keep sums exact."""
    return F.col(column).cast("decimal(30,5)")


def classified_revenue(struct_column: str, rules: Rules) -> Column:
    """Sum revenue across all reported classes for the order fact row held in `struct_column`."""
    return reduce(
        add,
        (
            to_exact_decimal(f"{struct_column}.{column}")
            for column in rules.revenue_columns
        ),
    )


def _concat_sorted_labels(label_column: str) -> Column:
    """Aggregate an order's labels into a string, sorted by code, name and label. Basket size bounds the list."""
    entries = F.sort_array(
        F.collect_list(F.struct("product_plu", "product_name", label_column))
    )
    return F.array_join(entries.getField(label_column), "; ")
