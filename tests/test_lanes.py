"""Tests for assigning intervals to lanes, compared with a sequential priority queue implementation."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from heapq import heapreplace
from random import Random

from tallyfork.operators.lanes import assign_lanes
from tallyfork.reports.service import courier_rosters
from tests.support import order, settings, values, write_tables

PERIOD_SCHEMA = "id long, site string, begins long, ends long"
MANY_PARTITIONS_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assign_lanes_sequentially(periods: list[tuple], num_lanes: int = 1) -> list[tuple]:
    """Assign each period to the earliest free lane, restarting with one more lane if none is free."""
    heap = [(-float("inf"), lane, lane) for lane in range(1, num_lanes + 1)]
    assignments = []
    for period_id, _, start, end in sorted(
        periods, key=lambda period: (period[2], period[0])
    ):
        free_at, prev_id, lane = heapreplace(heap, (end, period_id, heap[0][2]))
        if free_at > start:
            return assign_lanes_sequentially(periods, num_lanes + 1)
        assignments.append(
            (
                period_id,
                lane,
                num_lanes,
                *(
                    (prev_id, free_at)
                    if len(assignments) >= num_lanes
                    else (None, None)
                ),
            )
        )
    return assignments


def test_assign_lanes_matches_sequential_reference(spark):
    rng = Random(0)
    starts = [
        (rng.choice(["a", "a", "b", None]), rng.randrange(-30, 30)) for _ in range(300)
    ]
    spans = [
        (site, start, start + rng.choice([1, 2, 10, 25])) for site, start in starts
    ]
    spans += [("all at once", 0, 5)] * 150 + [
        ("end to end", start, start + 1) for start in range(13)
    ]
    periods = [
        (period_id, *span)
        for period_id, span in enumerate(rng.sample(spans, len(spans)))
    ]
    by_site = (
        [period for period in periods if period[1] == site]
        for site in {span[0] for span in spans}
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        actual = assign_lanes(
            spark.createDataFrame(periods, PERIOD_SCHEMA), ["site"], "id"
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        row for group in by_site for row in assign_lanes_sequentially(group)
    )


def test_courier_rosters_worked_example(spark, tmp_path):
    def make_delivery(
        receipt_id: int, offset_minutes: int, duration_minutes: int | None
    ) -> dict:
        pickup_time = datetime(2023, 7, 1, 21) + timedelta(minutes=offset_minutes)
        return order(
            receipt_id=receipt_id,
            location_id="a",
            pickup_time_utc=pickup_time,
            delivery_time_in_minutes=duration_minutes,
        )

    # Courier 2 returns first, exactly at order 3's pickup. Order 5 leaves at local midnight; 6 and 7 aren't delivered.
    feed = [
        make_delivery(1, 0, 15),
        make_delivery(2, 5, 5),
        make_delivery(3, 15, 30),
        make_delivery(4, 42, 20),
        make_delivery(5, 60, 10),
    ]
    roster_df = courier_rosters(
        spark,
        write_tables(
            tmp_path,
            order_feed=feed * 2 + [make_delivery(6, 0, 0), make_delivery(7, 0, None)],
        ),
    )
    july_1 = date(2023, 7, 1)
    july_2 = date(2023, 7, 2)
    columns = (
        "receipt_id",
        "roster_date",
        "courier",
        "couriers",
        "previous_receipt_id",
        "waited_minutes",
    )
    assert values(roster_df, *columns) == [
        (1, july_1, 1, 2, None, None),
        (2, july_1, 2, 2, None, None),
        (3, july_1, 2, 2, 2, 0),
        (4, july_1, 1, 2, 1, 12),
        (5, july_2, 1, 1, None, None),
    ]
