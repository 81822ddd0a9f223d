"""Null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    nullable_keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on same-named columns, keeping the left side's key columns. `nullable_keys` use null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in (*keys, *nullable_keys)}
    condition = F.expr(
        " AND ".join(
            f"`{name}` {'<=>' if name in nullable_keys else '='} `{alias}`"
            for name, alias in right_aliases.items()
        )
    )
    if where is not None:
        condition &= where
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
