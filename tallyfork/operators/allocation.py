"""Allocate monetary amounts across rows so that the shares sum exactly to the total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfork.schemas import MONEY


def allocate_by_largest_remainder(
    df: DataFrame,
    group_by: Sequence[str],
    weight: Column,
    tie_breakers: Sequence[str],
    **shares: str,
) -> DataFrame:
    """Allocate each group's amounts across its rows using the largest remainder method.

    `shares` maps each output column to the amount to allocate. Weights must be integers. Negative weights count as 0,
    and a group with no positive weight is split equally. Shares are truncated to whole cents, and leftover cents go
    to the largest remainders, with ties ordered by `tie_breakers`. A null amount gives null shares.
    Requires one shuffle, or none if the input is already partitioned by group.
    """
    window = Window.partitionBy(*group_by)
    clamped_weight = F.greatest(weight.cast("decimal(28,0)"), F.lit(0))
    weighted_df = df.withColumn(
        "_weight",
        F.when(F.max(clamped_weight).over(window) > 0, clamped_weight).otherwise(1),
    )
    allocated_df = weighted_df.withColumn("_weights", F.sum("_weight").over(window))
    for share_col, amount in shares.items():
        cents = f"CAST(abs({amount}) * 100 AS decimal(18,0))"
        base_cents, remainder = (
            F.expr(f"({cents} * _weight) {operator} _weights")
            for operator in ("DIV", "%")
        )
        remainder_rank = F.row_number().over(
            window.orderBy(remainder.desc(), *tie_breakers)
        )
        gets_extra_cent = remainder_rank <= F.expr(cents) - F.sum(base_cents).over(
            window
        )
        signed_share = (base_cents + gets_extra_cent.cast("int")) * F.expr(
            f"IF({amount} < 0, -0.01, 0.01)"
        )
        allocated_df = allocated_df.withColumn(share_col, signed_share.cast(MONEY))
    return allocated_df.drop("_weight", "_weights")
