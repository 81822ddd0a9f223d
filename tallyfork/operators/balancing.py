"""Balance each order's priced lines against its subtotal."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.operators.line_runs import weighted_by_copies
from tallyfork.operators.sequencing import CHRONOLOGICAL_ORDER
from tallyfork.rules import DEFAULT_RULES, Rules


def add_balancing_lines(
    sequenced_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Append a balancing line for each alternate key whose lines don't sum to its subtotal.

    The line is generated from the key's last run, which holds the running total, and is assigned to
    the earliest order that shares the key. A null subtotal produces a line with a null amount.
    line_no defines the output order and puts the balancing line last, regardless of basket size.
    """
    balancing_flag = F.expr(
        "explode(IF(is_last AND NOT residual <=> 0, array(false, true), array(false)))"
    )
    return (
        sequenced_lines.withColumn(
            "residual",
            F.expr("IF(is_last, gross_aov - bround(running_total, 2), NULL)"),
        )
        .withColumn("is_balancing", balancing_flag)
        .withColumns(_balancing_line_columns(rules))
        .drop(
            "residual",
            "running_total",
            "is_last",
            *(f"first_{name}" for name in CHRONOLOGICAL_ORDER),
        )
    )


def compute_residuals(priced_lines: DataFrame) -> DataFrame:
    """Return one row per alternate key that needs a balancing line, with its residual amount."""
    return (
        priced_lines.groupBy("primary_key_alt", "gross_aov")
        .agg(
            F.min_by("primary_key", F.struct(*CHRONOLOGICAL_ORDER)).alias(
                "primary_key"
            ),
            F.bround(F.sum(weighted_by_copies("total_item_cost")), 2).alias(
                "total_item_cost"
            ),
        )
        .filter("NOT gross_aov <=> total_item_cost")
        .withColumn("price_difference", F.expr("gross_aov - total_item_cost"))
    )


@cache
def _balancing_line_columns(rules: Rules) -> dict[str, Column]:
    is_balancing = F.col("is_balancing")
    residual = F.col("residual").cast("decimal(30,2)")
    balancing_line = {
        **{name: F.col(f"first_{name}") for name in CHRONOLOGICAL_ORDER},
        "item_index": F.lit(rules.balancing_index),
        "product_plu": F.lit(rules.balancing_code),
        "product_name": F.lit(rules.balancing_name),
        "item_price": residual,
        "item_quantity": F.lit(1),
        "total_item_cost": residual,
        "copies": F.lit(1),
    }
    return {
        "line_no": F.expr("item_index + IF(is_balancing, copies, 0)"),
        **{
            name: F.when(is_balancing, value).otherwise(F.col(name))
            for name, value in balancing_line.items()
        },
    }
