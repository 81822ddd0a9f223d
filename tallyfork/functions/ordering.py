"""Helpers for selecting one row per group with an aggregate, so duplicates are combined map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_sort_key(columns: Iterable[str]) -> Column:
    """Build a struct that sorts by the columns in the given order, with nulls last.

    Its minimum over a group is the group's first row, whose columns are accessible as struct fields.
    """
    fields = ", ".join(
        f"`{name}` IS NULL AS `{name}_is_null`, `{name}`" for name in columns
    )
    return F.expr(f"struct({fields})")


def struct_field_paths(struct_name: str, columns: Iterable[str]) -> list[str]:
    """Return the dotted paths that select the given struct fields as top-level columns."""
    return [f"{struct_name}.{name}" for name in columns]
