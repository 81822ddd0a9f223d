"""Tests for streaming jobs backed by Spark's state store, using example feeds that arrive one file at a time."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from tallyfork.sources.results import Results
from tallyfork.streaming.rate_shifts import (
    stream_order_rate_shifts,
    stream_order_rate_watchlist,
)
from tallyfork.streaming.shift_detector import Shift, ShiftRule
from tallyfork.streaming.visits import stream_guest_visits
from tests.support import Record, order, values, write_rows

NOON = datetime(2023, 2, 15, 12)


def append_feed_file(data_dir: Path, rows: list[Record]) -> str:
    feed_dir = data_dir / "order_feed.parquet"
    feed_dir.mkdir(exist_ok=True)
    write_rows(
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet", "order_feed", rows
    )
    return str(data_dir)


def make_delayed_order(
    receipt_id: int | None,
    created_at: datetime,
    delay: timedelta = timedelta(),
    **overrides,
) -> Record:
    return order(
        receipt_id=receipt_id,
        created_time_utc=created_at,
        exported_at=created_at + delay,
        **overrides,
    )


def test_shift_requires_score_above_threshold_and_resets_baseline():
    # The baseline mean is 4, so each day adds its excess over 5 to the score, and the threshold is 13.
    daily_counts = dict(enumerate([4] * 28 + [18, 6] + [100] * 28 + [0, 0, 0], 1))
    assert ShiftRule().shifts(daily_counts, 29) == []
    assert ShiftRule().shifts(daily_counts, 61) == [
        Shift(date.fromordinal(30), "up", 14, 4, 6),
        Shift(date.fromordinal(61), "down", 225, 100, 0),
    ]


def test_timers_evaluate_inactive_site_and_rows_at_lateness_limit_revise_alert(
    spark, tmp_path
):
    results = Results(spark)

    def process_batch(rows: list[Record]) -> list[tuple]:
        return [
            *map(
                tuple,
                stream_order_rate_shifts(
                    spark, append_feed_file(tmp_path, rows), results.folder
                ).collect(),
            )
        ]

    # Four orders a day through 14 March. Each zero-order day then adds 3, exceeding the threshold of 13 on 19 March.
    baseline_orders = [
        make_delayed_order(i, NOON + timedelta(days=i // 4)) for i in range(4 * 28)
    ]
    alert_time = datetime(2023, 3, 26, 22)
    assert (
        process_batch(
            baseline_orders * 2
            + [make_delayed_order(None, alert_time - timedelta(microseconds=1))]
        )
        == []
    )
    assert process_batch([make_delayed_order(None, alert_time)]) == [
        ("site-1", date(2023, 3, 19), "down", 15, 4, 0)
    ]
    # Daylight saving time started that week, so orders from 19 March are still within the allowed lateness.
    late_orders = [
        make_delayed_order(i, datetime(2023, 3, 19, 22, 30), timedelta(hours=168))
        for i in (500, 501)
    ]
    assert process_batch(late_orders) == []
    assert process_batch(
        [*late_orders, make_delayed_order(None, datetime(2023, 6, 1))]
    ) == [("site-1", date(2023, 3, 20), "down", 16, 4, 0)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_watchlist_tracks_site_scores_until_alert(spark, tmp_path):
    results = Results(spark)

    def process_batch(rows: list[Record]) -> list[tuple]:
        watchlist_df = stream_order_rate_watchlist(
            spark, append_feed_file(tmp_path, rows), results.folder
        )
        return values(watchlist_df, *watchlist_df.columns)

    # Four orders a day through 14 March, and then none. The other site opens on that day.
    baseline_orders = [
        make_delayed_order(i, NOON + timedelta(days=i // 4)) for i in range(4 * 28)
    ]
    new_site_order = make_delayed_order(
        500, datetime(2023, 3, 14, 12), location_id="site-2"
    )
    null_metrics = [None] * 4
    assert process_batch(
        [
            *baseline_orders,
            new_site_order,
            make_delayed_order(None, datetime(2023, 3, 25, 12)),
        ]
    ) == [
        ("site-1", date(2023, 3, 17), 4, 0, 9, 13),
        ("site-2", date(2023, 3, 17), *null_metrics),
    ]
    post_alert_rows = process_batch(
        [make_delayed_order(None, datetime(2023, 3, 27, 12))]
    )
    assert post_alert_rows == [
        (site, date(2023, 3, 19), *null_metrics) for site in ("site-1", "site-2")
    ]
