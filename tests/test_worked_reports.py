"""Test each report against hand-computed results on small datasets covering ties, nulls and boundary values."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyfork.jobs import JOBS
from tallyfork.sources.results import Results
from tests.support import (
    LOCATION_ALIASES,
    Record,
    make_catalog_entry,
    item,
    order,
    values,
    write_tables,
)

Case = tuple[dict[str, list[Record]], list[tuple]]
CASES: dict[str, Callable[[], Case]] = {}

SITE = "Cologne South"
JULY = date(2023, 7, 1)
AUGUST = date(2023, 8, 1)
SEPTEMBER = date(2023, 9, 1)
LOOKUP_TABLES = {
    "location_aliases": [
        *LOCATION_ALIASES,
        {"location_name": "Bonn", "cleaned_name": "Bonn"},
    ],
    "item_catalog": [make_catalog_entry("Taco", "P-1", "Taco")],
}


def case(build: Callable[[], Case]) -> Callable[[], Case]:
    """Register a function that builds the input tables and expected rows for the job of the same name."""
    CASES[build.__name__] = build
    return build


def noon_on(day: int, month: int = 7, **offset: float) -> datetime:
    return datetime(2023, month, day, 12) + timedelta(**offset)


def key(order_id: str, day: int = 1, site: str = SITE) -> str:
    return f"#{order_id} - {site} - 2023-07-{day:02d}"


def make_item_key(code: str) -> str:
    return f"#7 - 2023-07-01 - 00:50:00 - 10.0 {code}"


def make_catalog_edit(
    edit_id: int, edited_at: datetime, cleaned_name: str | None, rev_share: str = "Food"
) -> Record:
    """Build an edit to the Taco catalog entry. A cleaned name of None marks a removal."""
    return make_catalog_entry(
        "Taco",
        "P-1",
        cleaned_name,
        rev_share,
        edit_id=edit_id,
        edited_at=edited_at,
        is_removal=cleaned_name is None,
    )


def baskets(*basket_specs: str) -> list[Record]:
    """Build one order per string, with one line item per digit (e.g. "12" gives P-1 and P-2)."""
    return [
        order(
            ", ".join(f"P-{digit}: 1" for digit in digits),
            ", ".join(["1 Dish"] * len(digits)),
            order_id=str(index),
        )
        for index, digits in enumerate(basket_specs)
    ]


@case
def catalog_history() -> Case:
    noop_edit = make_catalog_edit(1, noon_on(1), "Taco")
    superseded_edit = make_catalog_edit(2, noon_on(2), "Lost")
    rename_edit = make_catalog_edit(3, noon_on(2), "Taco II")
    edits = [
        noop_edit,
        superseded_edit,
        rename_edit,
        rename_edit,
        make_catalog_edit(9, noon_on(3), None),
        make_catalog_edit(8, noon_on(4), None),
        make_catalog_edit(4, noon_on(5), "Back"),
    ]
    periods = [
        (1, None, noon_on(2), "Taco"),
        (2, noon_on(2), noon_on(3), "Taco II"),
        (3, noon_on(5), None, "Back"),
    ]
    return {"catalog_edits": edits}, [
        ("Taco", "P-1", *period, None, "Food", None, None) for period in periods
    ]


@case
def run_catalog_cycle() -> Case:
    insert_edit = make_catalog_entry(
        "Cola",
        "P-2",
        "Cola",
        "Drink",
        edit_id=2,
        edited_at=noon_on(2),
        is_removal=False,
    )
    tables = {
        "order_feed": [order("P-1: 1, P-2: 1", "1 Taco, 1 Cola")],
        "item_feed": [item(cents=600), item("P-2", "Cola", 400)],
        "catalog_edits": [make_catalog_edit(1, noon_on(2), None), insert_edit],
    }
    return tables, [
        (
            "Taco",
            "P-1",
            "filled",
            "filled",
            "absent",
            "pending",
            None,
            None,
            None,
            None,
            None,
            6,
            0,
        ),
        (
            "Cola",
            "P-2",
            "absent",
            "pending",
            "filled",
            "filled",
            "Cola",
            None,
            "Drink",
            None,
            None,
            0,
            4,
        ),
    ]


@case
def close_monthly_books() -> Case:
    on_deadline = datetime(2023, 8, 3, 21, 59)
    after_deadline = datetime(2023, 8, 3, 22)
    future_dated_fields = {"order_id": "ahead", "created_time_utc": noon_on(1, 9)}
    orders = [
        order(order_id="in time", exported_at=on_deadline),
        order(order_id="late prices"),
        order(order_id="corrected", order_status="AUTO_FINALIZED"),
        order(order_id="corrected", sub_total=7, exported_at=noon_on(10, 9)),
        order(**future_dated_fields),
    ]
    items = [
        item(order_id="in time"),
        item(order_id="late prices", exported_at=after_deadline),
        item(order_id="corrected", order_status="AUTO_FINALIZED"),
        item(order_id="corrected", sub_total=7, cents=700),
        item(**future_dated_fields),
    ]
    return {"order_feed": orders, "item_feed": items}, [
        (JULY, JULY, SITE, False, 3, 30, 20, 0, 0),
        (AUGUST, JULY, SITE, True, 0, 0, 10, 0, 0),
        (SEPTEMBER, JULY, SITE, True, 0, -3, -3, 0, 0),
        (SEPTEMBER, SEPTEMBER, SITE, False, 1, 10, 10, 0, 0),
    ]


@case
def order_row_accounting() -> Case:
    orders = [
        *[order()] * 2,
        order(order_status="NEW", sub_total=3),
        order(order_id="bad", order_status="DUPLICATE", sub_total=1),
        order(order_id="bad", sub_total=2),
        order(order_id=None, location_name="?", sub_total=None),
        order(location_name="?", created_time_utc=None),
    ]
    return {
        "order_feed": orders,
        "order_exclusions": [{"primary_key": key("bad")}] * 2,
    }, [
        (JULY, "kept", 1, 10),
        (JULY, "superseded", 2, 13),
        (JULY, "duplicate_status", 1, 1),
        (JULY, "excluded", 1, 2),
        (JULY, "missing_id", 1, 0),
        (None, "unmapped_location", 1, 10),
    ]


@case
def revenue_bridge() -> Case:
    codes = "M-1: 1, P-1: 1, M-2: 1, P-2: 1, P-3: 1"
    names = "1 Regular, 1 Taco, 1 Large, 1 Bag, 1 Novelty"
    prices = {"M-1": 50, "P-1": 400, "M-2": 100, "P-2": 25, "P-3": 200}
    pre_cutoff_order = order(
        created_time_utc=datetime(2022, 12, 31, 22, 59), order_id="9"
    )
    tables = {
        "order_feed": [
            order(codes, names),
            order(names=" ", order_id="8"),
            pre_cutoff_order,
        ],
        "item_feed": [item(code, cents=cents) for code, cents in prices.items()],
        "item_catalog": [
            make_catalog_entry("Taco [Large]", "P-1", "Taco"),
            make_catalog_entry("Bag", "P-2", "Bag", "Other"),
        ],
    }
    return tables, [(JULY, 20, 10, 7.75, 10, 9.5, 5.25, 5, 15)]


@case
def audit_scorecard() -> Case:
    orders = [
        order(order_id=order_id) for order_id in ("fine", "twice", "short", "unpriced")
    ] + [order(created_time_utc=None)]
    items = [
        item(order_id=order_id) for order_id in ("fine", "twice", "twice", "stray")
    ] + [item(order_id="short", cents=700)]
    return {"order_feed": orders, "item_feed": items}, [
        (SITE, JULY, 4, 1, 1, 1, 1, 13, 0.25),
        (SITE, None, 1, 0, 0, 0, 1, 0, 0),
    ]


@case
def reconcile_basket_lines() -> Case:
    basket = order("P-1: 1, P-2: 2, P-3: 1, P-4: x", "1 A, 2 B, 1 C, 1 D")
    items = [
        item("P-1"),
        item("P-2", quantity=1),
        item("P-3"),
        item("P-3", quantity=None),
        item("P-5"),
    ]
    return {"order_feed": [basket], "item_feed": items}, [
        (key("7"), make_item_key("P-2"), 1, 1, 2, 1, "quantity_differs"),
        (key("7"), make_item_key("P-3"), 1, 2, 1, 1, "row_count_differs"),
        (key("7"), make_item_key("P-4"), 1, 0, 0, 0, "no_item_row"),
        (key("7"), make_item_key("P-5"), 0, 1, 0, 1, "no_basket_line"),
    ]


@case
def price_fanout_report() -> Case:
    items = [
        item(cents=100),
        item(cents=100),
        item(cents=250),
        item(cents=None),
        item("P-2"),
    ]
    orders = [order("P-1: 2, P-1: 1, P-2: 1", "2 Taco, 1 Taco, 1 Cola")]
    return {"order_feed": orders, "item_feed": items}, [
        (make_item_key("P-1"), 2, 4, 6, 2, 13.5)
    ]


@case
def estimate_missing_prices() -> Case:
    def make_order_fields(day: int) -> Record:
        return {"order_id": str(day), "created_time_utc": noon_on(day)}

    prices_by_day = {2: [100], 4: [300, 200, None, None], 6: [None], 8: [900]}
    orders = [
        order("P-1: 2", **make_order_fields(1)),
        order("P-1: 2", **make_order_fields(4) | {"order_id": "same day"}),
        order("P-1: x", **make_order_fields(7)),
    ]
    tables = {
        "order_feed": [
            *orders,
            order("?: 1", **make_order_fields(9)),
            *(order(**make_order_fields(day)) for day in prices_by_day),
        ],
        "item_feed": [
            item(cents=cents, **make_order_fields(day))
            for day, prices in prices_by_day.items()
            for cents in prices
        ],
    }
    return tables, [
        (key("1"), 1, SITE, "P-1", None, None, None),
        (key("same day", 4), 1, SITE, "P-1", date(2023, 7, 4), 2, 4),
        (key("7", 7), 1, SITE, "P-1", date(2023, 7, 4), 2, None),
    ]


@case
def exclusion_candidates() -> Case:
    duplicate_orders = [
        order(created_time_utc=noon_on(3), location_name="Bonn"),
        order(created_time_utc=None),
    ]
    null_pickup_orders = [
        order(order_id="8", pickup_time_utc=None, created_time_utc=noon_on(day))
        for day in (1, 2)
    ]
    common_values = make_item_key("").strip(), 10, key("7"), 3
    return {"order_feed": [order(), *duplicate_orders, *null_pickup_orders]}, [
        (key("7", 3, "Bonn"), *common_values, 2, False),
        (f"#7 - {SITE} - NaT", *common_values, None, True),
    ]


@case
def snapshot_conflicts() -> Case:
    status_updates = {
        "1": ["FAILED", "CANCELED"],
        "2": ["CANCELED", "DELIVERED"],
        "3": ["UNHEARD_OF"],
    }
    orders = [
        order(order_id=order_id, order_status=status, exported_at=noon_on(5))
        for order_id in status_updates
        for status in status_updates[order_id]
    ]
    orders += [order(order_id=order_id) for order_id in [*status_updates, "1"]] + [
        order(order_id="4", order_status=None)
    ]
    return {"order_feed": orders}, [
        (key("1"), "Delivered", "Canceled", noon_on(5), 2, 10),
        (key("3"), "Delivered", None, noon_on(5), 2, 10),
    ]


@case
def resubmitted_orders() -> Case:
    offsets_by_receipt = {1: -300, 2: 300, 3: 300, 4: 900.5, 5: 902.4}
    orders = [
        order(
            receipt_id=receipt_id,
            customer_id=1,
            created_time_utc=noon_on(1, seconds=offset),
        )
        for receipt_id, offset in offsets_by_receipt.items()
    ]
    unrelated_orders = [
        orders[0] | {"receipt_id": 6, "customer_id": None},
        orders[0] | {"receipt_id": 7, "product_plus": "P-2"},
    ]
    expected_gaps = {2: 600, 3: 0, 5: 1}
    return {"order_feed": orders * 2 + unrelated_orders}, [
        (receipt_id, receipt_id - 1, 1, "site-1", gap, 10)
        for receipt_id, gap in expected_gaps.items()
    ]


@case
def link_order_identities() -> Case:
    pickups = [
        (1, noon_on(1)),
        (2, noon_on(1)),
        (2, noon_on(2)),
        (3, noon_on(2)),
        (3, None),
        (4, None),
    ]
    orders = [
        order(created_time_utc=noon_on(day), pickup_time_utc=pickup)
        for day, pickup in pickups
    ]
    return {"order_feed": orders}, [
        *((key("7", day), key("7"), 3) for day in (1, 2, 3)),
        (key("7", 4), key("7", 4), 1),
    ]


@case
def unmapped_product_backlog() -> Case:
    prices = {"P-2": 200, "P-3": 400, "P-4": 100, "P-1": 100}
    tables = {
        "order_feed": [
            order(
                "P-2: 1, P-2: 1, P-3: 1, P-4: 1, P-1: 1",
                "1 A, 1 A, 1 B, nameless, 1 Taco",
            )
        ],
        "item_feed": [item(code, cents=cents) for code, cents in prices.items()],
        "item_catalog": [
            *LOOKUP_TABLES["item_catalog"],
            make_catalog_entry(None, "P-4", None),
        ],
    }
    return tables, [
        ("A", "P-2", 2, 1, 4, JULY, JULY, False, 1),
        ("B", "P-3", 1, 1, 4, JULY, JULY, False, 1),
        (None, "P-4", 1, 1, 1, JULY, JULY, True, 3),
    ]


@case
def suggest_catalog_matches() -> Case:
    tables = {
        "order_feed": [
            order(
                "P-2: 1, P-3: 1, P-4: 1, P-5: 1",
                "1 ABCDE, 1 abcde, 1 abcxy, 1 ab",
                sub_total=0,
            )
        ],
        "item_catalog": [
            make_catalog_entry("abcdy", "P-9", "Y"),
            make_catalog_entry("abcdz", "P-2", "Z"),
            make_catalog_entry("abcxy", "P-9", None),
        ],
    }
    unmatched_rows = [
        ("abcxy", "P-4", None, None, None),
        ("ab", "P-5", None, None, None),
    ]
    return tables, [
        ("ABCDE", "P-2", "abcdz", "Z", 0.5),
        ("abcde", "P-3", "abcdy", "Y", 0.5),
        *unmatched_rows,
    ]


@case
def suggest_location_aliases() -> Case:
    names = ["Köln Süd", " BONN\xa0", "BONN", "Bonn1234", "Bonn12345", "Bolx S", None]
    return {"order_feed": [order(location_name=name) for name in names]}, [
        ("BONN", 2, "Bonn", "Bonn", 0),
        ("Bonn1234", 1, "Bonn", "Bonn", 4),
        ("Bonn12345", 1, None, None, None),
        ("Bolx S", 1, "Bonn", "Bonn", 4),
    ]


@case
def comma_phrase_candidates() -> Case:
    names_by_order = {
        "1": "1 Rauch Dip, 40ml, -2.5 Dip, 40ml scharf",
        "2": "Dip, 40ml, 3",
    }
    return {
        "order_feed": [
            order(names=names, order_id=order_id)
            for order_id, names in names_by_order.items()
        ]
    }, [
        ("Dip, 40ml", 3, 2, key("1")),
        ("40ml, 3", 1, 1, key("2")),
    ]


@case
def restate_revenue_classes() -> Case:
    headers = [
        {"order_id": str(day), "created_time_utc": noon_on(day)}
        for day in (1, 2, 3, 4, 6)
    ]
    edits = [
        make_catalog_edit(1, datetime(2023, 7, 2), "Taco", "food"),
        make_catalog_edit(2, noon_on(3), None),
        make_catalog_edit(3, noon_on(5), "Taco", "Drink"),
    ]
    tables = {
        "order_feed": [order(**header) for header in headers],
        "item_feed": [item(**header) for header in headers],
    }
    reclassifications = [("Food", 1), ("Other", 2), ("Unmapped", 1), ("Drink", 1)]
    return {**tables, "catalog_edits": edits}, [
        (JULY, original_class, "Drink", line_count, 10 * line_count)
        for original_class, line_count in reclassifications
    ]


@case
def product_families() -> Case:
    pairs = [
        ("P-3", "Taco"),
        ("P-3", "Taco"),
        ("P-2", "TACO"),
        ("P-2", "Wrap"),
        ("P-9", "Cola"),
    ]
    return {
        "item_feed": [item(*pair) for pair in [*pairs, ("?", "Cola"), ("P-1", "")]]
    }, [
        ("P-3", "Taco", 2, "P-2", 2, 4),
        ("P-2", "TACO", 1, "P-2", 2, 4),
        ("P-2", "Wrap", 1, "P-2", 2, 4),
        ("P-9", "Cola", 1, "P-9", 1, 1),
    ]


@case
def export_header_drift() -> Case:
    files = [
        {
            "file_id": file_id,
            "folder": "Order Details",
            "file_name": "Orders.csv",
            "uploaded_at": noon_on(file_id),
            "csv_text": text,
        }
        for file_id, text in enumerate(
            ["\ufeff\r\nA,B,C\r\n1", "A,B,C", "C,Z,A,Y\n", "C,Z,A,Y\n", "A,C\n", "\n"],
            1,
        )
    ]
    return {"export_files": files}, [
        ("orders", "A,B,C", 2, noon_on(1), noon_on(2), "", "", False),
        ("orders", "C,Z,A,Y", 2, noon_on(3), noon_on(4), "B", "Y,Z", True),
        ("orders", "A,C", 1, noon_on(5), noon_on(5), "B", "", False),
    ]


@case
def feed_column_profile() -> Case:
    orders = [
        order(channel=channel, exported_at=noon_on(31, hours=11))
        for channel in (None, "", "\xa0", "a", "A", "A")
    ]
    constant_columns = "order_id created_time_utc pickup_time_utc location_name order_status sub_total brands product_plus"
    expected = [
        ("orders", JULY, column, 6, 0, 0, 1)
        for column in [*constant_columns.split(), "product_names"]
    ]
    return {"order_feed": orders}, [*expected, ("orders", JULY, "channel", 6, 1, 2, 4)]


@case
def feed_gap_days() -> Case:
    orders = [
        order(),
        order(created_time_utc=noon_on(2)),
        order(created_time_utc=datetime(2023, 7, 5, 22)),
    ]
    items = [item(created_time_utc=noon_on(day)) for day in (3, 3, 5)] + [
        item(created_time_utc=noon_on(9), location_id=None)
    ]
    return {"order_feed": orders, "item_feed": items}, [
        ("orders", "site-1", date(2023, 7, 3), date(2023, 7, 5), 3, 2),
        ("items", "site-1", date(2023, 7, 4), date(2023, 7, 4), 1, 0),
    ]


@case
def export_lateness() -> Case:
    lag_hours = [-0.5] * 10 + [1] * 8 + [81.99, 82]
    items = [
        item(created_time_utc=noon_on(31), exported_at=noon_on(31, hours=lag))
        for lag in lag_hours
    ]
    return {"item_feed": [*items, item(created_time_utc=None)]}, [
        ("items", JULY, 20, -1, 81, 82, 82, 1)
    ]


@case
def revenue_rollup() -> Case:
    headers = [
        {"order_id": "1"},
        {"order_id": "2", "brands": "Other", "sub_total": None},
        {"order_status": "CANCELED"},
    ]
    orders = [
        order(**header, tip=1, driver_tip=2 if index else None)
        for index, header in enumerate(headers)
    ]
    expected_totals = (2, 10, 20, 0, 0, 0, 0, 3, 10)
    return {
        "order_feed": orders,
        "item_feed": [item(**header) for header in headers],
    }, [
        (3, JULY, SITE, "Beast", 1, 10, 10, 0, 0, 0, 0, 0, 10),
        (3, JULY, SITE, "House", 1, 0, 10, 0, 0, 0, 0, 3, None),
        (2, JULY, SITE, None, *expected_totals),
        (1, JULY, None, None, *expected_totals),
        (0, None, None, None, *expected_totals),
    ]


@case
def daily_revenue_anomalies() -> Case:
    revenue_by_week = {0: 10, 1: 12, 2: 14, 3: 20, 8: 30, 10: None}
    orders = [
        order(created_time_utc=noon_on(1, weeks=week), sub_total=amount)
        for week, amount in revenue_by_week.items()
    ]
    dates_by_week = {week: noon_on(1, weeks=week).date() for week in revenue_by_week}
    baseline_counts = {0: 0, 1: 1, 2: 2, 3: 3, 10: 3}
    unscored_rows = [
        (
            SITE,
            dates_by_week[week],
            revenue_by_week[week] or 0,
            count,
            None,
            None,
            None,
            False,
        )
        for week, count in baseline_counts.items()
    ]
    return {"order_feed": orders}, [
        *unscored_rows,
        (SITE, dates_by_week[8], 30, 4, 13, 2, 17 / (1.4826 * 2), True),
    ]


@case
def channel_economics() -> Case:
    orders = [
        order(order_id="1", discount_total=-3, tip=1, driver_tip=0),
        order(order_id="2", delivery_cost=2, tip=0, driver_tip=0),
        order(order_id="3", tip=5),
        order(order_id="4", channel=None, sub_total=0),
        order(order_id="5", is_test_order=True),
    ]
    return {"order_feed": orders}, [
        (JULY, "Lieferando", 3, 30, -3, 2, -0.1, 1, 0.5),
        (JULY, None, 1, 0, 0, 0, None, 0, None),
    ]


@case
def status_mix() -> Case:
    statuses = [
        "AUTO_FINALIZED",
        "DELIVERY_CANCELLED",
        "FAILED_CANCEL",
        "UNHEARD_OF",
        "NEW",
    ]
    orders = [order(order_id=status, order_status=status) for status in statuses]
    orders += [
        order(is_test_order=True),
        order(order_status="CANCEL", created_time_utc=None, sub_total=None),
    ]
    label = f"{SITE} - Beast"
    return {"order_feed": orders}, [
        (label, JULY, 1, 1, 1, 1, 1, 20, 0.4),
        (label, None, 0, 1, 0, 0, 0, 0, 1),
    ]


@case
def customer_cohorts() -> Case:
    purchases = [
        (1, noon_on(1)),
        (1, noon_on(2)),
        (2, noon_on(3)),
        (1, datetime(2023, 8, 31, 22)),
        (None, noon_on(1, 8)),
    ]
    orders = [
        order(
            receipt_id=receipt_id, customer_id=customer_id, created_time_utc=created_at
        )
        for receipt_id, (customer_id, created_at) in enumerate(purchases)
    ]
    duplicate_receipt_row = order(
        receipt_id=0, customer_id=None, created_time_utc=None, sub_total=15
    )
    return {"order_feed": [*orders, duplicate_receipt_row]}, [
        (JULY, 0, 2, 3, 35, 1),
        (JULY, 2, 1, 1, 10, 0.5),
    ]


@case
def kitchen_peak_load() -> Case:
    def make_timestamp(offset_minutes: int) -> datetime:
        """Return the UTC timestamp at the given offset from 00:00 local time on 2 July."""
        return datetime(2023, 7, 1, 22) + timedelta(minutes=offset_minutes)

    prep_intervals = [(-30, -10), (-10, 20), (0, 10), (10, 15), (12, 12)]
    orders = [
        order(
            receipt_id=receipt_id,
            pickup_time_utc=make_timestamp(end),
            preparation_time_in_minutes=end - start,
        )
        for receipt_id, (start, end) in enumerate(prep_intervals)
    ]
    return {"order_feed": orders * 2}, [
        ("site-1", JULY, 2, 1, make_timestamp(-30)),
        ("site-1", date(2023, 7, 2), 2, 2, make_timestamp(0)),
    ]


@case
def modifier_attach_rates() -> Case:
    codes = "M-1: 1, P-1: 1, M-1: 1, M-2: 1, M-1: 1, P-1: 1, M-3: 1, ?: 1, M-1: 1"
    names = "1 Dip, 1 Taco, 1 Dip, 1 Large, 1 Dip, 1 Taco, nameless, 1 Other, 1 Dip"
    return {"order_feed": [order(codes, names)]}, [
        ("P-1", "Dip", 1, 2, 0.5),
        ("P-1", "Large", 1, 2, 0.5),
    ]


@case
def product_pairs() -> Case:
    orders = [*baskets("21", "1123", "123", "1", "4"), order("M-1: 1")]
    return {"order_feed": orders}, [("P-1", "P-2", 3, 0.75, 1, 1.25)]


@case
def frequent_baskets() -> Case:
    orders = baskets("123", "123", "3211", "123", "12", "3", "4", "4", "4", "4")
    return {"order_feed": orders}, [
        *((f"P-{digit}", 1, 5, 0.5) for digit in "123"),
        ("P-1, P-2", 2, 5, 0.5),
    ]


@case
def price_periods() -> Case:
    prices_by_day = {1: [200, 100], 5: [100, None, None], 6: [300, 300, 100], 7: [100]}
    items = [
        item(cents=cents, created_time_utc=noon_on(day))
        for day, prices in prices_by_day.items()
        for cents in prices
    ]
    periods = [(1, 5, 100, 2, None), (6, 6, 300, 1, 100), (7, 7, 100, 1, 300)]
    return {"item_feed": [*items, item("p-1")]}, [
        ("site-1", "P-1", date(2023, 7, first_day), date(2023, 7, last_day), *rest)
        for first_day, last_day, *rest in periods
    ]


def count_rounded_rows(rows: list[tuple]) -> Counter:
    return Counter(
        tuple(round(float(v), 9) if isinstance(v, float | Decimal) else v for v in row)
        for row in rows
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a future for each selected job's rows. Jobs run concurrently because a single job leaves most cores idle."""

    def run_job(name: str, data_dir: str) -> list[tuple]:
        return JOBS[name](spark, data_dir).collect()

    selected_tests = (
        test for test in request.session.items if "outcomes" in test.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in selected_tests]
    data_dirs = {
        name: write_tables(
            tmp_path_factory.mktemp(name), **LOOKUP_TABLES | CASES[name]()[0]
        )
        for name in job_names
    }
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_job, name, data_dir)
        for name, data_dir in data_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(outcomes, name):
    assert count_rounded_rows(outcomes[name].result()) == count_rounded_rows(
        CASES[name]()[1]
    )


def test_dropped_order_rows_are_stored_with_their_reason(spark, tmp_path):
    result_store = Results(spark)
    JOBS["order_row_accounting"](
        spark,
        write_tables(tmp_path, **LOOKUP_TABLES | order_row_accounting()[0]),
        result_store.folder,
    )
    assert values(
        result_store.read("dropped_order_rows"),
        "fate",
        "order_id",
        "location_name",
        "gross_aov",
    ) == [
        ("duplicate_status", "#bad", "Köln Süd", 1),
        ("excluded", "#bad", "Köln Süd", 2),
        ("missing_id", None, "?", None),
        ("unmapped_location", "#7", "?", 10),
    ]


def test_stored_customer_hll_sketches_can_be_merged(spark, tmp_path):
    customers_by_location = {
        "a": range(0, 30),
        "b": range(20, 60),
        "c": range(100, 200),
    }
    result_store = Results(spark)
    orders = [
        order(location_id=location_id, customer_id=customer_id)
        for location_id in customers_by_location
        for customer_id in customers_by_location[location_id]
    ]
    JOBS["approx_distinct_customers"](
        spark, write_tables(tmp_path, order_feed=orders), result_store.folder
    )
    sketches_df = result_store.read("guest_sketches")
    assert values(sketches_df, "location_id", "order_month") == [
        (location_id, JULY) for location_id in customers_by_location
    ]
    assert (
        sketches_df.filter("location_id < 'c'")
        .selectExpr("hll_sketch_estimate(hll_union_agg(guests))")
        .first()[0]
        == 60
    )
