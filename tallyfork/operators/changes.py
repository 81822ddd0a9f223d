"""Detect changes between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Full outer join two snapshots, each unique on `key`, returning their rows as the structs `old` and `new`.

    change_kind is 'inserted', 'deleted', 'updated' or 'unchanged'. Value comparison is null-safe.
    """
    row_struct_sql = f"struct({', '.join(after.columns)})"
    change_kind_sql = """
        CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
             WHEN old = new THEN 'unchanged' ELSE 'updated' END
    """
    return (
        before.selectExpr(key, f"{row_struct_sql} AS old")
        .join(after.selectExpr(key, f"{row_struct_sql} AS new"), key, "full")
        .withColumn("change_kind", F.expr(change_kind_sql))
    )


def union_with_presence_flags(
    before: DataFrame,
    after: DataFrame,
    columns: Sequence[str],
    partition_key: str | None = None,
) -> DataFrame:
    """Return the distinct rows of two snapshots, with was_there and is_there flags.

    If `partition_key` is given, rows are repartitioned by it alone, so grouping by it later avoids another shuffle.
    """
    combined = before.selectExpr(*columns, "true AS is_old").unionByName(
        after.selectExpr(*columns, "false AS is_old")
    )
    return (
        (combined.repartition(partition_key) if partition_key else combined)
        .groupBy(*columns)
        .agg(
            F.expr("bool_or(is_old) AS was_there"),
            F.expr("bool_or(NOT is_old) AS is_there"),
        )
    )
