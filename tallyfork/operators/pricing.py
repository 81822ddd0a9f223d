"""Join item feed prices to basket lines. Results are run-length encoded (see operators.line_runs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfork.operators.items import SNAPSHOT_KEY, count_matching_orders
from tallyfork.operators.joins import join_null_safe

PRICE_COLUMNS = (*SNAPSHOT_KEY, "product_ref", "item_price", "item_quantity")


def count_prices(
    items: DataFrame, *extra_cols: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Reduce prepared item rows to the pricing columns, counting duplicates in `copies`. See `sum_price_copies`."""
    return sum_price_copies(
        items.filter("order_id IS NOT NULL").withColumn("copies", F.expr("1L")),
        *extra_cols,
        only=only,
    )


def sum_price_copies(
    prices: DataFrame, *extra_cols: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Merge duplicate price rows by summing `copies`, for all alternate keys or just those in `only`.

    Pricing yields the same lines either way. Merging needs a shuffle, which keeps a hot order's duplicates from
    overloading one task but barely reduces the row count of other orders.
    """
    projected = prices.select(*PRICE_COLUMNS, *extra_cols, "copies")
    if only is None:
        return projected.groupBy(*PRICE_COLUMNS, *extra_cols).agg(
            F.sum("copies").alias("copies")
        )
    if not only:
        return projected
    is_selected = F.col("primary_key_alt").isin(*only)
    return projected.filter(~is_selected).unionByName(
        sum_price_copies(projected.filter(is_selected), *extra_cols)
    )


def match_prices_to_orders(prices: DataFrame, orders: DataFrame) -> DataFrame:
    """Keep the prices of booked snapshots, multiplying `copies` by the number of matching orders."""
    matched = count_matching_orders(prices.hint("merge"), orders)
    return matched.withColumn("copies", F.expr("copies * matching_orders")).drop(
        "matching_orders", "order_status"
    )


def price_by_key(lines: DataFrame, order_prices: DataFrame) -> DataFrame:
    """Join each line to every item row with the same item key. Unmatched lines appear once, priced at 0.

    The fan-out follows the accounting convention: m lines and n item rows produce m * n lines, and the
    balancing line offsets the excess amount.
    """
    return _add_line_totals(
        lines.join(order_prices, ["primary_key_alt", "product_ref"], "left")
    )


def price_by_occurrence(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Match an order's k-th line of a product to its k-th cheapest item row, avoiding join fan-out."""
    occurrence_window = Window.partitionBy(
        "primary_key_alt", "product_ref", "primary_key"
    ).orderBy("line_pos")
    price_window = (
        Window.partitionBy("primary_key_alt", "product_ref", "order_status")
        .orderBy(F.asc_nulls_last("item_price"), F.asc_nulls_last("item_quantity"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = join_null_safe(
        lines.withColumn("occurrence", F.row_number().over(occurrence_window)),
        prices.withColumn("rows_through", F.sum("copies").over(price_window)),
        ["primary_key_alt", "product_ref"],
        ["order_status"],
        "left",
        where=F.expr(
            "occurrence > rows_through - copies AND occurrence <= rows_through"
        ),
    )
    single_line_runs = matched.withColumns(
        {"is_matched": F.expr("rows_through IS NOT NULL"), "copies": F.lit(1)}
    )
    return _add_line_totals(single_line_runs.drop("occurrence", "rows_through"))


def get_modal_prices(
    prices: DataFrame, keys: Sequence[str], frequency: Column
) -> DataFrame:
    """Return the most frequent item_price for each combination of non-null keys, taking the lowest on ties."""
    return (
        prices.groupBy(*keys, "item_price")
        .agg(F.sum(frequency).alias("times"))
        .dropna()
        .groupBy(*keys)
        .agg(F.expr("min_by(item_price, struct(-times, item_price)) AS item_price"))
    )


def _add_line_totals(lines: DataFrame) -> DataFrame:
    """Add total_item_cost and fill nulls. The total uses the basket quantity, not the item feed's item_quantity."""
    return lines.withColumns(
        {
            "total_item_cost": F.expr("coalesce(item_price * quantity, 0)"),
            "item_price": F.expr("coalesce(item_price, 0)"),
            "item_quantity": F.expr("coalesce(item_quantity, 0)"),
            "copies": F.expr("coalesce(copies, 1L)"),
        }
    )
