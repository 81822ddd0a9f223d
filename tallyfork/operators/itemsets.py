"""Frequent itemset mining with exact support counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.operators.sizing import broadcast_if_small
from tallyfork.sources.scratch import materialize

# Maximum number of frequent items to inline as literals in a query plan.
_MOST_LISTED_ITEMS = 10_000


def find_frequent_itemsets(
    baskets: DataFrame, items_column: str, min_support: int, max_size: int
) -> list[DataFrame]:
    """For each size from 1, return the sorted `items` found in at least `min_support` baskets, with basket_count.

    `baskets` is read twice, and `items_column` must hold each basket's distinct items in ascending order.
    Only frequent itemsets are extended, one item at a time, so a basket's subsets are never fully enumerated.
    Infrequent items are pruned first and identical baskets collapse into one weighted row. A large basket is
    spread across tasks, one frequent prefix and its suffix at a time, and counts are partially aggregated before
    the shuffle. MLlib's FPGrowth has no itemset size limit, so a few identical catering orders would overwhelm it.
    """
    levels = [
        materialize(
            _filter_by_min_support(
                _singleton_itemsets(baskets, F.col(items_column)), min_support
            ),
            "frequent-items",
        )
    ]
    frequent_items = [row["items"][0] for row in levels[0].take(_MOST_LISTED_ITEMS + 1)]
    if len(frequent_items) <= _MOST_LISTED_ITEMS:
        frontier = _singleton_itemsets(
            baskets, F.filter(items_column, lambda item: item.isin(frequent_items))
        )
    else:
        frontier = _singleton_itemsets(baskets, F.col(items_column)).join(
            broadcast_if_small(levels[0]), "items", "left_semi"
        )
    for size in range(2, max_size + 1):
        prefixes = (
            frontier.filter("size(rest) > 0")
            .groupBy("items", "rest")
            .agg(F.sum("baskets").alias("baskets"))
        )
        if size == max_size:
            levels.append(
                _filter_by_min_support(_extend_itemsets(prefixes), min_support)
            )
        else:
            candidates = _extend_itemsets(materialize(prefixes, "growing-sets"))
            levels.append(
                materialize(
                    _filter_by_min_support(candidates, min_support), "frequent-sets"
                )
            )
            frontier = candidates.join(
                broadcast_if_small(levels[-1]), "items", "left_semi"
            )
    return levels


def _singleton_itemsets(baskets: DataFrame, items: Column) -> DataFrame:
    basket_items = baskets.select(items.alias("rest"))
    return _extend_itemsets(
        basket_items.selectExpr("slice(rest, 1, 0) AS items", "rest", "1L AS baskets")
    )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    return prefixes.selectExpr("*", "posexplode(rest) AS (place, item)").selectExpr(
        "concat(items, array(item)) AS items",
        "slice(rest, place + 2, size(rest)) AS rest",
        "baskets",
    )


def _filter_by_min_support(candidates: DataFrame, min_support: int) -> DataFrame:
    support_counts = candidates.groupBy("items").agg(
        F.sum("baskets").alias("basket_count")
    )
    return support_counts.filter(F.col("basket_count") >= min_support)
