"""Allocation of order-level promotions, delivery fees and tips to products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.operators.allocation import allocate_by_largest_remainder
from tallyfork.operators.facts import ORDER_KEYS, to_exact_decimal
from tallyfork.plans.catalog import open_reporting_ledger
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import cast_to_doubles

_PRODUCT_KEY = ("product_plu", "product_name")
_CHARGE_BY_SHARE_COLUMN = {
    "promotion_share": "promotions_on_items",
    "fee_share": "delivery_fee",
    "tips_share": "tips",
}
# Prices have two decimal places and quantities have three, so this factor scales any revenue to an integer.
_REVENUE_SCALE = 10**5


def allocate_order_charges(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Allocate each order's promotions, delivery fee and tips to its products in proportion to revenue.

    Shares are whole cents and sum exactly to the order's amounts. net_revenue is a product's revenue after promotions.
    """
    products = (
        open_reporting_ledger(spark, catalog_dir, data_dir, rules)
        .item_fact.groupBy(
            *ORDER_KEYS, *_PRODUCT_KEY, *_CHARGE_BY_SHARE_COLUMN.values()
        )
        .agg(F.sum("total_item_cost").alias("revenue"))
    )
    allocated = allocate_by_largest_remainder(
        products,
        ORDER_KEYS,
        to_exact_decimal("revenue") * _REVENUE_SCALE,
        _PRODUCT_KEY,
        **_CHARGE_BY_SHARE_COLUMN,
    )
    net_revenue_expr = "double(revenue + zeroifnull(promotion_share)) AS net_revenue"
    return allocated.selectExpr(
        "primary_key",
        *_PRODUCT_KEY,
        *cast_to_doubles("revenue"),
        *_CHARGE_BY_SHARE_COLUMN,
        net_revenue_expr,
    )
