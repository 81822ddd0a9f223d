"""Merge size lines into the preceding product line and drop zero-priced modifiers."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.operators.sequencing import LOOKAHEAD_COLUMNS
from tallyfork.rules import DEFAULT_RULES, Rules


def fold_sizes_into_products(
    balanced_runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge each size line into its product and sum their prices, e.g. 'Taco', 'Large' becomes 'Taco [Large]'.

    Logically, sizes are folded one at a time, and each size's standalone lines are dropped after its step.
    A size line is therefore kept only if it has absorbed a size itself by then, i.e. the next line is the
    same size or an earlier one in `rules.sizes`. This rule lets all steps run in a single pass.
    """
    return (
        _split_off_last_lines(balanced_runs)
        .filter(_is_kept_after_folding(rules))
        .withColumns(_size_folding_columns(rules))
    )


def drop_free_modifiers(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Remove zero-priced modifiers, such as 'no onions'."""
    return lines.filter(~_is_free_modifier(rules))


def fold_sizes_with_lineage(
    balanced_runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fold sizes without dropping any lines.

    `stays` flags the lines kept by both size folding and free modifier removal; `cost_before` is the original amount.
    """
    lines = _split_off_last_lines(balanced_runs)
    with_lineage = lines.withColumns(
        {
            "stays": _is_kept_after_folding(rules),
            "cost_before": F.col("total_item_cost"),
        }
    )
    folded = with_lineage.withColumns(_size_folding_columns(rules))
    return folded.withColumn("stays", F.col("stays") & ~_is_free_modifier(rules))


def is_modifier(rules: Rules) -> Column:
    """Return a predicate for lines that modify the preceding product: a size, an extra or an omission."""
    return F.col("product_plu").startswith(rules.modifier_prefix)


def _is_free_modifier(rules: Rules) -> Column:
    return is_modifier(rules) & F.expr("item_price <=> 0")


def _split_off_last_lines(runs: DataFrame) -> DataFrame:
    """Split off each run's last line, which looks ahead to the next run. The others look ahead to their own copy."""
    split_runs = runs.withColumn(
        "ends_run", F.expr("explode(IF(copies > 1, array(false, true), array(true)))")
    )
    return split_runs.withColumns(
        {
            "line_no": F.expr("IF(ends_run, line_no + copies - 1, line_no)"),
            "copies": F.expr("IF(ends_run, 1, copies - 1)"),
            **{
                f"next_{name}": F.expr(f"IF(ends_run, next_{name}, {name})")
                for name in LOOKAHEAD_COLUMNS
            },
        }
    )


@cache
def _is_kept_after_folding(rules: Rules) -> Column:
    size_order = F.lit(list(rules.sizes))
    size_rank, next_size_rank = (
        F.array_position(size_order, F.col(name))
        for name in ("product_name", "next_product_name")
    )
    return (F.coalesce(size_rank, F.lit(0)) == 0) | next_size_rank.between(1, size_rank)


@cache
def _size_folding_columns(rules: Rules) -> dict[str, Column]:
    next_is_size = F.col("next_product_name").isin(*rules.sizes)
    fold_exprs = {
        "product_name": "concat(product_name, ' [', next_product_name, ']')",
        "item_price": "item_price + next_item_price",
        "total_item_cost": "total_item_cost + next_total_item_cost",
    }
    return {
        name: F.when(next_is_size, F.expr(expr)).otherwise(F.col(name))
        for name, expr in fold_exprs.items()
    }
