"""Diff two versions of JSON documents and return the changes as JSON Patch (RFC 6902).

Both versions are traversed together as VARIANT values, one nesting level at a time, descending only where they differ.
The traversal needs no schema and no shuffle; only the resulting operations are shuffled, to group them into patches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfork.operators.json_fields import parse_json_strict
from tallyfork.sources.scratch import materialize

_IS_CONTAINER_SQL = "op IN ('{', '[')"
# A pair of objects or arrays is expanded further, so it is tagged with its opening bracket instead of an operation.
_PATCH_OP_SQL = """
    CASE WHEN before IS NULL THEN 'add'
         WHEN after IS NULL THEN 'remove'
         WHEN left(before, 1) = left(after, 1) AND left(after, 1) IN ('{', '[') THEN left(after, 1)
         ELSE 'replace'
    END
"""
# Trailing elements are all removed at the same index (the new array length), as each removal shifts the rest left.
_MEMBERS_SQL = """
    IF(op = '{',
       transform(
           array_sort(array_union(map_keys(before_fields), map_keys(after_fields))),
           name -> struct(
               replace(replace(name, '~', '~0'), '/', '~1') AS step,
               to_json(before_fields[name]) AS before,
               to_json(after_fields[name]) AS after)),
       transform(
           arrays_zip(before_elements, after_elements),
           (both, index) -> struct(
               string(least(index, size(after_elements))) AS step,
               to_json(both.before_elements) AS before,
               to_json(both.after_elements) AS after)))
"""


def diff_documents(versions: DataFrame, key_col: str) -> DataFrame:
    """Return the `patch` from `before` to `after` for each key whose JSON documents differ.

    A patch is an array of `op`, `path` and VARIANT `value` structs, to be applied in order. Arrays are compared by
    index. Whitespace, field order and trailing zeros in decimals are ignored. Null or invalid JSON is treated as a
    missing document, so the other version is added or removed in full at the root path "". Values of `key_col` must
    be unique.
    """
    normalized_json = (
        F.to_json(parse_json_strict(F.col(side))).alias(side)
        for side in ("before", "after")
    )
    root_cols = (
        F.col(key_col).alias("key"),
        F.expr("array()::array<int> AS place"),
        F.lit("").alias("path"),
    )
    nodes = versions.select(*root_cols, F.inline(F.array(F.struct(*normalized_json))))
    level_diffs = []
    while True:
        changed_nodes = nodes.filter("before IS DISTINCT FROM after").withColumn(
            "op", F.expr(_PATCH_OP_SQL)
        )
        level_diffs.append(materialize(changed_nodes, "json-differences"))
        if (containers := level_diffs[-1].filter(_IS_CONTAINER_SQL)).isEmpty():
            break
        nodes = _explode_members(containers)
    sorted_ops_sql = "sort_array(collect_list(struct(place, op, path, after)))"
    patch_sql = f"transform({sorted_ops_sql}, one -> struct(one.op AS op, one.path AS path, parse_json(one.after) AS value))"
    operations = reduce(DataFrame.union, level_diffs).filter(f"NOT {_IS_CONTAINER_SQL}")
    return operations.groupBy(F.col("key").alias(key_col)).agg(
        F.expr(patch_sql).alias("patch")
    )


def _explode_members(containers: DataFrame) -> DataFrame:
    parse_exprs = (
        f"IF(op = '{bracket}', parse_json({side})::{data_type}, NULL) AS {side}_{suffix}"
        for side in ("before", "after")
        for bracket, data_type, suffix in (
            ("{", "map<string, variant>", "fields"),
            ("[", "array<variant>", "elements"),
        )
    )
    return (
        containers.selectExpr("key", "place", "path", "op", *parse_exprs)
        .selectExpr(
            "key", "place", "path", f"posexplode({_MEMBERS_SQL}) AS (number, member)"
        )
        .withColumns(
            {
                "place": F.array_append("place", F.col("number")),
                "path": F.expr("path || '/' || member.step"),
            }
        )
        .select("key", "place", "path", "member.before", "member.after")
    )
