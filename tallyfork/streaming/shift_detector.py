"""Two-sided CUSUM change-point detection on daily counts, with a stateful processor for streaming."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import date, datetime, time
from fractions import Fraction
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

# Spark first initializes the processor in a driver-side worker, which doesn't receive the files shipped to executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Shift(NamedTuple):
    """A day on which the upper or lower CUSUM score exceeded the threshold."""

    shift_date: date
    direction: str
    score: float
    baseline_rate: float
    order_count: int


class ShiftStatus(NamedTuple):
    """A location's baseline, CUSUM scores and alert threshold. All fields are None during the baseline period."""

    baseline_rate: float | None = None
    up_score: float | None = None
    down_score: float | None = None
    alert_limit: float | None = None


SHIFT_STATUS_COLUMNS = {
    "judged_through": "date",
    **dict.fromkeys(ShiftStatus._fields, "double"),
}


@dataclass(frozen=True)
class ShiftRule:
    """Two-sided CUSUM that accumulates daily deviations beyond `slack` from the mean of the first `baseline_days`.

    `slack` is a fraction of the mean. A score above `limit_means * mean + limit_orders` signals a shift and starts a
    new baseline period.
    """

    baseline_days: int = 28
    slack: Fraction = Fraction(1, 4)
    limit_means: int = 2
    limit_orders: int = 5

    def shifts(self, counts: Mapping[int, int], last_day: int) -> list[Shift]:
        """Return shifts from the earliest day in `counts` through `last_day`. Days are ordinals; missing days count as 0."""
        return self.scan(counts, last_day)[0]

    def scan(
        self, counts: Mapping[int, int], last_day: int
    ) -> tuple[list[Shift], ShiftStatus]:
        """Return the detected shifts and the CUSUM status at the end of `last_day`."""
        shifts, baseline = [], []
        for day in range(min(counts, default=last_day + 1), last_day + 1):
            count = counts.get(day, 0)
            if len(baseline) < self.baseline_days:
                baseline.append(count)
                mean = Fraction(sum(baseline), self.baseline_days)
                up = 0
                down = 0
                threshold = self.limit_means * mean + self.limit_orders
                continue
            up = max(0, up + count - (1 + self.slack) * mean)
            down = max(0, down + (1 - self.slack) * mean - count)
            if (score := max(up, down)) > threshold:
                direction = "up" if score == up else "down"
                shifts.append(
                    Shift(
                        date.fromordinal(day),
                        direction,
                        float(score),
                        float(mean),
                        count,
                    )
                )
                baseline = []
        has_baseline = len(baseline) == self.baseline_days
        return shifts, (
            ShiftStatus(*map(float, (mean, up, down, threshold)))
            if has_baseline
            else ShiftStatus()
        )


@dataclass
class ShiftDetector(StatefulProcessor):
    """Detects shifts per location from each `day`'s running `order_count`, using the watermark as the current time.

    A day is evaluated `settling_days` local dates later. A timer fires at each local midnight, so locations that stop
    sending data are evaluated too. The state holds one count per day with orders. Since counts only increase, rows
    may be duplicated or out of order, and a row for an already evaluated day revises the shifts. Whenever a
    location's shifts change, all are re-emitted, preceded by a row with null shift fields that retracts earlier output.
    The state variable `standing` exposes the current scores and threshold to state store readers.
    """

    rule: ShiftRule
    time_zone: str
    settling_days: int

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._history = handle.getValueState(
            "history", "days array<int>, counts array<bigint>, judged_through int"
        )
        self._standing = handle.getValueState(
            "standing", ", ".join(map(" ".join, SHIFT_STATUS_COLUMNS.items()))
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        count_updates = [
            (row.day.toordinal(), row.order_count) for row in rows if row.day
        ]
        return iter(
            self._judge(key, count_updates, timerValues) if count_updates else ()
        )

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        return iter(self._judge(key, [], timerValues))

    def close(self) -> None:
        """No resources to release."""

    def _judge(
        self,
        key: tuple,
        count_updates: list[tuple[int, int]],
        timer_values: TimerValues,
    ) -> list[Row]:
        days, totals, last_evaluated_day = self._history.get() or ([], [], 0)
        counts = dict(zip(days, totals))
        previous_shifts = self.rule.shifts(counts, last_evaluated_day)
        for day, count in count_updates:
            counts[day] = max(count, counts.get(day, 0))

        watermark_ms = timer_values.getCurrentWatermarkInMs()
        zone = ZoneInfo(self.time_zone)
        today = datetime.fromtimestamp(watermark_ms // 1000, zone).toordinal()
        next_midnight = int(
            datetime.combine(date.fromordinal(today + 1), time.min, zone).timestamp()
        )
        self._history.update(
            (list(counts), list(counts.values()), today - self.settling_days)
        )
        if today - self.settling_days != last_evaluated_day:
            self._handle.registerTimer(1000 * next_midnight)

        shifts, status = self.rule.scan(counts, today - self.settling_days)
        self._standing.update((date.fromordinal(today - self.settling_days), *status))
        retraction = Shift(*[None] * len(Shift._fields))
        return (
            []
            if shifts == previous_shifts
            else [Row(location_id=key[0], **s._asdict()) for s in (retraction, *shifts)]
        )
