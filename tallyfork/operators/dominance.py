"""Skyline and Pareto dominance queries that avoid an all-pairs comparison.

A row dominates another if it is greater or equal in every measure and strictly greater in at least one. Keys and
measures must be non-null. Duplicate rows are first reduced to one point, and points are bucketed into a quantile
grid. A point is compared with a cell's points only when the cell's bounding corners don't determine the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.operators.joins import join_null_safe
from tallyfork.sources.scratch import materialize

# Maximum number of grid cells for a group's skyline search, and for the broadcast used in dominance counting.
_SKYLINE_CELLS = 4096
_COUNTING_CELLS = 65_536


def compute_skyline(
    df: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct keys and measures of rows not dominated by any row with the same `keys`.

    One pivot is chosen per cell, and the non-dominated pivots prune most points. Only the rest are compared pairwise.
    """
    distinct_points = df.select(
        F.struct(F.lit(0), *keys).alias("group"), F.struct(*measures).alias("point")
    ).distinct()
    points = _assign_grid_cells(distinct_points, measures, _SKYLINE_CELLS)
    lower_corner = _cell_corner(F.min, measures).alias("low")

    def drop_dominated(
        targets: DataFrame, dominators: DataFrame, *join_keys: str
    ) -> DataFrame:
        return join_null_safe(
            targets,
            dominators,
            join_keys,
            [],
            "left_anti",
            where=_dominates("rival", "point", measures),
        )

    def replicate_to_cells(cells: DataFrame, dominators: DataFrame) -> DataFrame:
        pairs = dominators.selectExpr("group", "point AS rival").join(cells, "group")
        return pairs.filter(_dominates("rival", "low", measures)).select(
            "group", "cell", "rival"
        )

    cells = materialize(
        points.groupBy("group", "cell").agg(
            lower_corner, F.max("point").alias("point")
        ),
        "skyline-cells",
    )
    pivots = drop_dominated(cells, cells.selectExpr("group", "point AS rival"), "group")
    candidates = materialize(
        drop_dominated(points, replicate_to_cells(cells, pivots), "group", "cell"),
        "skyline-candidates",
    )
    skyline = drop_dominated(
        candidates,
        replicate_to_cells(
            candidates.groupBy("group", "cell").agg(lower_corner), candidates
        ),
        "group",
        "cell",
    )
    return skyline.select(*(F.col("group")[key].alias(key) for key in keys), "point.*")


def compute_skyline_tiers(
    df: DataFrame, measures: Sequence[str], num_tiers: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the first `num_tiers` skylines, each computed after removing the earlier ones, with a 1-based `tier`.

    A point's tier is the length of the longest dominance chain that ends at it.
    """
    if num_tiers < 1:
        raise ValueError("There has to be at least one tier.")
    remaining = df.select(*keys, *measures)
    skylines = []
    for tier in range(1, num_tiers + 1):
        skyline = materialize(
            compute_skyline(remaining, measures, keys), "skyline-tier"
        )
        skylines.append(skyline.withColumn("tier", F.lit(tier)))
        if tier < num_tiers:
            remaining = materialize(
                remaining.distinct().join(skyline, skyline.columns, "left_anti"),
                "lower-points",
            )
    return reduce(DataFrame.union, skylines)


def count_dominated(
    probes: DataFrame, df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Count the rows of `df` that each distinct probe dominates, as `outranked`. Probes with none are omitted.

    A fully dominated cell contributes its total count. Only partially dominated cells are compared point by point.
    """
    points = _assign_grid_cells(
        df.groupBy(F.struct(*measures).alias("point")).count(),
        measures,
        _COUNTING_CELLS,
    )
    corners = _cell_corner(F.min, measures).alias("low"), _cell_corner(
        F.max, measures
    ).alias("high")
    cells = points.groupBy("cell").agg(*corners, F.sum("count").alias("count"))
    distinct_probes = probes.select(F.struct(*measures).alias("probe")).distinct()
    probe_cells = distinct_probes.join(
        F.broadcast(cells), _dominates("probe", "low", measures)
    )
    is_fully_dominated = _dominates("probe", "high", measures)
    boundary_points = (
        probe_cells.filter(~is_fully_dominated)
        .select("probe", "cell")
        .join(points, "cell")
    )
    return (
        probe_cells.filter(is_fully_dominated)
        .select("probe", "count")
        .union(
            boundary_points.filter(_dominates("probe", "point", measures)).select(
                "probe", "count"
            )
        )
        .groupBy("probe")
        .agg(F.sum("count").alias("outranked"))
        .select("probe.*", "outranked")
    )


def _assign_grid_cells(
    points: DataFrame, measures: Sequence[str], max_cells: int
) -> DataFrame:
    """Materialize the points and add their grid `cell`. Cell size trades cell count against boundary cell points."""
    materialized = materialize(points, "points")
    num_bins = max(
        int(
            min(
                materialized.count() ** (1 / (len(measures) + 1)),
                max_cells ** (1 / len(measures)),
            )
        ),
        2,
    )
    quantiles = [i / num_bins for i in range(1, num_bins)]
    values = [F.col("point")[name].cast("double") for name in measures]
    cell = F.lit(0)
    for value, splits in zip(
        values,
        materialized.agg(
            *(F.percentile_approx(value, quantiles) for value in values)
        ).first(),
    ):
        cell = cell * num_bins + F.size(
            F.filter(F.lit(splits or [0.0]), lambda split: split < value)
        )
    return materialized.withColumn("cell", cell)


def _cell_corner(
    agg_func: Callable[[Column], Column], measures: Sequence[str]
) -> Column:
    return F.struct(*(agg_func(F.col("point")[name]).alias(name) for name in measures))


def _dominates(left: str, right: str, measures: Sequence[str]) -> Column:
    ge_conditions, gt_conditions = (
        [f"{left}.{name} {op} {right}.{name}" for name in measures]
        for op in (">=", ">")
    )
    return F.expr(f"{' AND '.join(ge_conditions)} AND ({' OR '.join(gt_conditions)})")
