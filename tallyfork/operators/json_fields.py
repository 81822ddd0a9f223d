"""Profile the fields of JSON documents without supplying a schema or inferring one on the driver.

Documents are parsed as VARIANT values and exploded one nesting level at a time. Counts are partially aggregated by
path before the shuffle, so a field common to all documents is shuffled once per task and no document is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.sources.scratch import materialize

ROOT, INVALID = "$", "invalid"
# Each level is computed from the last checkpoint, so shallow documents are never stored and deep ones aren't reread.
_LEVELS_PER_CHECKPOINT = 6
_JSON_TYPE_SQL = f"""
    CASE coalesce(left(to_json(value), 1), '')
        WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN '' THEN '{INVALID}' ELSE 'number'
    END
"""
_PATH_SEGMENT_SQL = r"""
    CASE WHEN key IS NULL THEN '[]'
         WHEN key RLIKE '^[A-Za-z_][A-Za-z0-9_]*\\z' THEN '.' || key
         ELSE '[' || to_json(key::variant) || ']'
    END
"""


def parse_json_strict(text: Column) -> Column:
    """Parse `text` as a VARIANT, returning null unless it is exactly one JSON value."""

    def extract_single_value(parsed_array: Column) -> Column:
        value, sentinel, extra = (
            F.try_variant_get(parsed_array, f"$[{index}]", "variant")
            for index in range(3)
        )
        return F.when(sentinel.isNotNull() & extra.isNull(), value)

    # The parser stops after the first value, so wrap the text in an array with a sentinel to reject trailing content.
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n,0]")))
    return F.transform(F.array(wrapped), extract_single_value)[0]


def count_fields(documents: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Count the `occurrences` of each JSON `path` and `kind` in the `document` column, grouped by `group_keys`.

    Paths look like `$.lines[].quantity`, use bracket notation such as `$["a.b"]` for non-identifier names, and have
    no depth limit. `kind` is the JSON type: object, array, string, number, boolean or null. A null or malformed
    document is counted at `$` with the kind 'invalid'.
    """
    group = F.struct(F.lit(0).alias("_all"), *group_keys).alias("group")
    nodes = documents.select(
        group,
        F.lit(ROOT).alias("path"),
        parse_json_strict(F.col("document")).alias("value"),
    )
    is_container = F.col("kind").isin("object", "array")
    levels = []
    for depth in count(1):
        type_counts = nodes.groupBy(
            "group", "path", F.expr(_JSON_TYPE_SQL).alias("kind")
        ).agg(F.count("*").alias("occurrences"))
        levels.append(materialize(type_counts, "json-fields"))
        if levels[-1].filter(is_container).isEmpty():
            break
        children = nodes.sparkSession.tvf.variant_explode(F.col("parent").outer())
        exploded = nodes.withColumnRenamed("value", "parent").lateralJoin(children)
        nodes = exploded.selectExpr(
            "group", f"path || {_PATH_SEGMENT_SQL} AS path", "value"
        )
        if depth % _LEVELS_PER_CHECKPOINT == 0:
            nodes = materialize(nodes, "json-values")
    group_columns = (F.col("group")[name].alias(name) for name in group_keys)
    return reduce(DataFrame.union, levels).select(
        *group_columns, "path", "kind", "occurrences"
    )
