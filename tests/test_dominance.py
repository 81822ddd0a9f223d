"""Tests for the grid-based Pareto dominance operators against brute-force pairwise comparison."""

from __future__ import annotations

from operator import ge

import numpy as np
import pyarrow as pa
import pytest

from tallyfork.operators.dominance import (
    count_dominated,
    compute_skyline,
    compute_skyline_tiers,
)
from tallyfork.reports.service import worst_served_orders
from tests.support import order, count_shuffled_rows, values, write_tables

MEASURES = ["x", "y", "z"]


@pytest.mark.parametrize("shape", ["many ties", "opposed"])
def test_skyline_and_dominance_counts_match_brute_force(spark, shape):
    rng = np.random.default_rng(0)
    points = rng.integers(-4, 5 if shape == "many ties" else 200, (2500, 3))
    sites = rng.integers(0, 3, 2500)
    if shape == "opposed":
        points[:, 2] = points[:, 2] % 20 - points[:, 0] - points[:, 1]
    dominates = (points[:, None] >= points).all(axis=2) & (
        points[:, None] > points
    ).any(axis=2)
    is_dominated = (dominates & (sites[:, None] == sites)).any(axis=0)
    df = spark.createDataFrame(pa.table([sites, *points.T], ["site", *MEASURES]))

    def get_distinct_rows(*columns: np.ndarray) -> list[tuple]:
        return sorted(set(map(tuple, np.column_stack(columns).tolist())))

    skyline_df = compute_skyline(df, MEASURES, ["site"])
    assert values(skyline_df, "site", *MEASURES) == get_distinct_rows(
        sites[~is_dominated], points[~is_dominated]
    )
    counts = dominates.sum(axis=1)
    counts_df = count_dominated(df, df, MEASURES)
    assert values(counts_df, *MEASURES, "outranked") == get_distinct_rows(
        points[counts > 0], counts[counts > 0]
    )


def test_skyline_tier_equals_longest_dominance_chain_length(spark):
    rows = np.random.default_rng(1).integers(0, [2, 15, 15, 15], (800, 4))
    tiers = {}
    for point in sorted(set(map(tuple, rows.tolist())), reverse=True):
        dominator_tiers = (
            tier
            for other, tier in tiers.items()
            if other[0] == point[0] and all(map(ge, other, point))
        )
        tiers[point] = 1 + max(dominator_tiers, default=0)
    tiers_df = compute_skyline_tiers(
        spark.createDataFrame(pa.table([*rows.T], ["site", *MEASURES])),
        MEASURES,
        3,
        ["site"],
    )
    assert values(tiers_df, *tiers_df.columns) == sorted(
        (*point, tier) for point, tier in tiers.items() if tier <= 3
    )


def test_skyline_pruning_limits_shuffled_rows(spark):
    df = spark.range(200_000).selectExpr(
        *(f"hash(id, '{name}') AS {name}" for name in MEASURES)
    )
    assert count_shuffled_rows(compute_skyline(df, MEASURES)) < 5000


def test_worst_served_orders_match_hand_computed_results(spark, tmp_path):
    deliveries = [
        ("a", 3, 60, 20),
        ("a", 3, 60, 20),
        ("a", 3, 59, 20),
        ("a", -1, 61, 0),
        ("b", 3, 60, "20.01"),
    ]
    deliveries += [("b", 9, 181, 99), ("b", None, 90, 99), ("c", 0, 1, 0)]
    feed = [
        order(
            receipt_id=i,
            location_id=site,
            delivery_cost=fee,
            delivery_time_in_minutes=minutes,
            sub_total=sub_total,
        )
        for i, (site, fee, minutes, sub_total) in enumerate(deliveries)
    ]
    worst_served_df = worst_served_orders(
        spark, write_tables(tmp_path, order_feed=feed * 2)
    )
    assert values(
        worst_served_df, "receipt_id", "is_chain_wide", "outranked_orders"
    ) == [
        (0, False, 2),
        (1, False, 2),
        (3, True, 0),
        (4, True, 4),
        (7, False, 0),
    ]
