"""Tests for the interval operators against brute-force results, and for the reports that use them."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest

from tallyfork.operators.intervals import (
    join_overlapping,
    measure_overlap,
    find_high_load_periods,
    subtract_periods,
)
from tallyfork.reports.service import (
    deliveries_during_rushes,
    delivery_kitchen_overlap,
    idle_kitchen_stretches,
)
from tests.support import (
    get_final_plan,
    order,
    count_shuffled_rows,
    values,
    write_tables,
)

PERIOD_SCHEMA = "id long, site string, begins long, ends long"


def random_periods(seed: int, count: int, lengths: list[int]) -> list[tuple]:
    rng = Random(seed)
    starts = (rng.randrange(-300, 300) for _ in range(count))
    return [
        (i, rng.choice("aab"), start, start + rng.choice(lengths))
        for i, start in enumerate(starts)
    ]


def test_sweep_line_overlap_matches_brute_force(spark):
    rows, periods = random_periods(1, 150, [1, 2, 10, 90, 1000]), random_periods(
        2, 120, [1, 1, 3, 10, 25]
    )
    rows, periods, expected = rows + rows[:5], periods + periods[:5], []
    for row_id, site, begins, ends in rows:
        overlaps = [
            range(max(begins, start), min(ends, end))
            for _, period_site, start, end in periods
            if period_site == site
        ]
        expected.append(
            (
                row_id,
                sum(map(bool, overlaps)),
                sum(map(len, overlaps)),
                len(set().union(*overlaps)),
            )
        )
    overlap_df = measure_overlap(
        spark.createDataFrame(rows, PERIOD_SCHEMA),
        spark.createDataFrame(periods, PERIOD_SCHEMA),
        ["site"],
        7,
    )
    assert values(overlap_df, "id", "overlapping", "shared", "cover") == sorted(
        expected
    )
    assert "Broadcast" not in get_final_plan(overlap_df)


def test_sweep_line_avoids_join_explosion_when_all_periods_overlap(spark):
    count = 200_000
    periods_df = spark.range(count).selectExpr(
        "id", "'a' AS site", "id % 1000 AS begins", "1000000000000000000L AS ends"
    )
    overlap_row = (
        measure_overlap(periods_df, periods_df, ["site"], 100)
        .filter("id = 999")
        .first()
    )
    assert overlap_row[4:] == (count, count * (10**18 - 999), 10**18 - 999)


def test_high_load_periods_match_brute_force(spark):
    periods = random_periods(3, 200, [1, 2, 10, 20])
    expected = []
    for site in "ab":
        load = {
            t: sum(
                period_site == site and start <= t < end
                for _, period_site, start, end in periods
            )
            for t in range(-300, 330)
        }
        high_load_periods = [
            list(timestamps)
            for is_high, timestamps in groupby(load, lambda t: load[t] >= 3)
            if is_high
        ]
        expected += [
            (site, timestamps[0], timestamps[-1] + 1)
            for timestamps in high_load_periods
        ]
    high_load_df = find_high_load_periods(
        spark.createDataFrame(periods, PERIOD_SCHEMA), ["site"], 3, 16
    )
    assert values(high_load_df, "site", "begins", "ends") == expected


@pytest.mark.parametrize("bin_length", [1, 10, 10**6])
def test_binned_range_join_returns_each_overlapping_pair_once(spark, bin_length):
    left, right = (
        random_periods(seed, 120, [1, 1, 10, 11, 16, 17, 160, 161, 10**15])
        for seed in (4, 5)
    )
    left += left[:5]
    pairs = (
        (a[0], b[0], min(a[3], b[3]) - max(a[2], b[2]))
        for a in left
        for b in right
        if a[1] == b[1]
    )
    joined_df = join_overlapping(
        *(spark.createDataFrame(side, PERIOD_SCHEMA) for side in (left, right)),
        ["site"],
        bin_length,
    )
    actual = [(row.left.id, row.right.id, row.shared) for row in joined_df.collect()]
    assert sorted(actual) == sorted(pair for pair in pairs if pair[2] > 0)
    assert "Broadcast" not in get_final_plan(joined_df) and count_shuffled_rows(
        joined_df
    ) < 8 * len(left + right)


def test_subtraction_returns_uncovered_periods(spark):
    rows, periods = random_periods(6, 150, [1, 2, 10, 90, 1000]), random_periods(
        7, 120, [1, 1, 3, 10, 25]
    )
    rows += [
        *rows[:5],
        (-1, "no periods", 3, 9),
        (-2, "covered", 3, 9),
        (-3, "touched", 3, 9),
    ]
    periods += [
        (0, "covered", 0, 5),
        (0, "covered", 5, 20),
        (0, "touched", 1, 3),
        (0, "touched", 9, 10),
    ]
    periods += [(0, "no rows", 0, 9)]
    covered = {
        (site, t) for _, site, begins, ends in periods for t in range(begins, ends)
    }
    expected = []
    for row_id, site, begins, ends in rows:
        segments = groupby(range(begins, ends), lambda t: (site, t) in covered)
        gaps = [
            list(timestamps) for is_covered, timestamps in segments if not is_covered
        ]
        expected += [
            (row_id, site, timestamps[0], timestamps[-1] + 1) for timestamps in gaps
        ]
    gaps_df = subtract_periods(
        spark.createDataFrame(rows, PERIOD_SCHEMA),
        spark.createDataFrame(periods, PERIOD_SCHEMA),
        ["site"],
        8,
    )
    assert values(gaps_df, *gaps_df.columns) == sorted(expected)


def test_subtraction_avoids_join_explosion_when_many_periods_overlap(spark):
    count = 100_000
    df = spark.range(count).selectExpr(
        "id", "'a' AS site", "0L AS begins", "100L AS ends"
    )
    periods_df = spark.range(count).selectExpr(
        "'a' AS site", "10 + id % 7 AS begins", "50 + id % 11 AS ends"
    )
    gap_counts_df = (
        subtract_periods(df, periods_df, ["site"], 100)
        .groupBy("begins", "ends")
        .count()
    )
    assert count_shuffled_rows(gap_counts_df) < 2 * count
    assert sorted(gap_counts_df.collect()) == [(0, 10, count), (60, 100, count)]


def test_interval_reports_match_hand_computed_results(spark, tmp_path):
    start = datetime(2023, 3, 12, 2)

    def make_order(
        receipt_id: int,
        pickup_minute: float,
        prep_minutes: int | None,
        delivery_minutes: int | None,
        site: str = "a",
    ) -> dict:
        durations = {
            "preparation_time_in_minutes": prep_minutes,
            "delivery_time_in_minutes": delivery_minutes,
        }
        pickup_time = start + timedelta(minutes=pickup_minute)
        return order(
            receipt_id=receipt_id,
            location_id=site,
            pickup_time_utc=pickup_time,
            **durations,
        )

    # Order 1 is out for delivery from minute 0 to 30. Order 4 is adjacent but does not overlap, and order 5 lasts 4,000 years.
    feed = [
        make_order(1, 0, 10, 30),
        make_order(1, 0, None, 20),
        make_order(2, 10, 20, None),
        make_order(3, 15.5, 10, -1),
        make_order(4, 40, 10, 0),
    ]
    feed += [make_order(5, 0, 2**31 - 1, 2**31 - 1, "b"), make_order(6, 60, 5, 1, "b")]
    data_dir = write_tables(tmp_path, order_feed=feed)
    overlap_df = delivery_kitchen_overlap(spark, data_dir)
    assert values(overlap_df, *overlap_df.columns) == [
        (1, "a", 30, 2, 20, 15.5),
        (5, "b", 2**31 - 1, 1, 5, 5),
        (6, "b", 1, 0, 0, 0),
    ]
    rush_deliveries = deliveries_during_rushes(spark, data_dir).collect()
    assert rush_deliveries == [
        ("a", start + timedelta(minutes=5.5), start + timedelta(minutes=10), 1, 4.5)
    ]
    assert values(
        idle_kitchen_stretches(spark, data_dir),
        "receipt_id",
        "idle_from_utc",
        "idle_minutes",
    ) == [
        (1, start + timedelta(minutes=15.5), 14.5),
        (5, start, 55),
        (5, start + timedelta(hours=1), 2**31 - 61),
        (6, start + timedelta(hours=1), 1),
    ]
