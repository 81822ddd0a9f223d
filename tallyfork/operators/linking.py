"""Connected components of records linked directly or transitively by shared values.

Uses the alternating star contraction algorithm from Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Each iteration at least halves every path and needs only min aggregations and
equi-joins, so neither a long path nor a very large component ends up in a single task. Both sides of
every join grow with the input, so neither is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfork.operators.hot_keys import prepare_for_skew_join
from tallyfork.sources.scratch import materialize


def find_connected_components(
    memberships: DataFrame, member: str, link: str
) -> DataFrame:
    """Map each `member` to its `leader`, the smallest member of its component. Leaders get no row of their own.

    Members that share a non-null `link` are connected. `memberships` is scanned twice.
    """
    links = memberships.select(
        F.col(member).alias("node"), F.col(link).alias("link")
    ).filter("link IS NOT NULL")
    node_bounds = links.groupBy("link").agg(
        F.min("node").alias("parent"), F.max("node").alias("last")
    )
    shared_links = prepare_for_skew_join(node_bounds.filter("parent < last")).hint(
        "merge"
    )
    edges = (
        links.join(shared_links, "link")
        .filter("parent < node")
        .select("node", "parent")
    )
    while True:
        edges = materialize(edges.distinct(), "links")
        if _is_star_forest(edges):
            return edges.select(
                F.col("node").alias(member), F.col("parent").alias("leader")
            )
        edges = _merge_parents(_skip_to_grandparents(edges))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("parent").alias("least_parent"))
    ).hint("merge")


def _skip_to_grandparents(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").selectExpr(
        "node", "coalesce(least_parent, parent) AS parent"
    )


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach its other parents to that one."""
    return edges.join(_get_min_parents(edges), "node").selectExpr(
        "IF(parent = least_parent, node, parent) AS node", "least_parent AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (vertex, is_child)"
    )
    vertices = endpoints.groupBy("vertex").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS is_loose")
    )
    return vertices.filter("is_loose").isEmpty()
