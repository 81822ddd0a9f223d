"""Generators for small edge-case tables with malformed values and frequent key collisions.

All data is synthetic, including the corrupted IDs and the mis-encoded text.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tallyfork.sources.exports import ITEM_EXPORTS, ORDER_EXPORTS, ExportFeed
from tests.support import Record, csv_text, make_catalog_entry

_ORDER_IDS = [
    "1",
    "2",
    "3",
    "007",
    "123E3",
    "1.23E+05",
    "1.00E+01",
    "AE+B",
    "1E+2E+3",
    "E+7",
    "1.2e+05",
    "",
    " 9 ",
    None,
]
_TIMES = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 26, 0, 59, 59, 999999),
    datetime(2023, 3, 26, 1),
    datetime(2023, 10, 29, 0, 30),
    datetime(2023, 10, 29, 1, 30),
    datetime(2022, 12, 31, 22, 59, 59),
    datetime(2022, 12, 31, 23),
    datetime(2023, 5, 31, 21, 55),
    datetime(2023, 5, 31, 22, 5),
    datetime(2023, 5, 31, 22, 15, 0, 1),
    datetime(2023, 12, 5, 12),
    *(datetime(2023, 7, 3, 12) + timedelta(weeks=week) for week in range(10)),
    None,
]
_SITES = ["Köln Süd"] * 6 + ["\tKoln Sud\xa0", "Beast Hall", "Old Mill"]
_SITES += ["KÖLN SÜD", "Kln Sd", "Mi", "Nowhere 🌮", "", None]
_ALIASES = [
    ("Koln Sud", "Cologne South"),
    ("Koln Sud", "Cologne Süd"),
    ("Koln Sud", None),
    ("Beast Hall", ' The "Beast", Hall € '),
    ("Old Mill", "Mill"),
    ("Old Mill", "Mill"),
    ("Mühle ", "Mill"),
    ("M1", "Mill"),
    ("Two\r\nLines\\", "Mill\rWest"),
    ("Nowhere 🌮", None),
    (None, "Nameless"),
    (None, None),
]
_STATUSES = ["DELIVERED"] * 8 + [
    "delivered",
    "Auto Finalized",
    "ACCEPTED",
    "CANCELED",
    "FAILED_CANCEL",
    "MANUAL_RETRY",
]
_STATUSES += [
    "DUPLICATE",
    "duplicate",
    "RE-ROUTED",
    "on_hold 2nd",
    "ÜBER_FÄLLIG",
    "",
    None,
]
_PRODUCTS = [
    *[("P-1", "Taco"), ("P-2", "Cola 0,5l"), ("P-3", "KÃ¤se Wrap"), ("P-4", "Flan")]
    * 3,
    *[("M-1", "Regular"), ("M-2", "Large")] * 3,
    ("P-3", "Käse Wrap"),
    ("P-5", "TACO"),
    ("P-5", "Tacos"),
    ("P-6 ", "plant based Bowl\xa0"),
    ("P-7", "Wings Hot Hot Hot 🌶"),
    ("P-8", "Smoke Dip, 40ml"),
    ("P-9", "Mayo, 50ml"),
    ("P-10", "Large"),
    ("M-3", "No Onion"),
    ("Missing", "Fork"),
    ("x-1", "Napkin"),
    ("", "P-1"),
    ("P-11", ""),
]
_QUANTITIES = ["1"] * 6 + ["2", "0.5", "0.3335", "0", "-1", "1,5", "x", ""]
_CENTS = ["800", "800", "150", "150", "0", "1", "100.5", "101.5", "-250", None]
_TEXTS = [
    "TakeAway Com",
    "TakeAway Com Plus",
    "takeaway com",
    ' a "b", c\\ ',
    "one\ntwo\r\nthree",
    "NA?",
    "",
    None,
]
_AMOUNTS = ["0", "0.1", "1.5", "-2", None]
_EDIT_TIMES = [
    datetime(2023, 3, 26),
    datetime(2023, 6, 1, 0, 0, 1),
    datetime(2023, 7, 17),
    datetime(2023, 11, 5),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate all input tables deterministically from `seed`."""
    rng = Random(seed)
    orders, items = _generate_feeds(rng, 260)
    exported_orders, exported_items = _generate_feeds(rng, 60)
    exported_orders += [
        {**row, "order_status": rng.choice(_STATUSES)} for row in rng.sample(orders, 60)
    ]
    exported_items += rng.sample(items, 60)
    files = [
        *_generate_export_files(rng, ORDER_EXPORTS, exported_orders),
        *_generate_export_files(rng, ITEM_EXPORTS, exported_items),
    ]
    edits = [
        {
            **_generate_catalog_entry(rng),
            "edit_id": edit_id,
            "edited_at": rng.choice(_EDIT_TIMES),
            "is_removal": edit_id % 4 == 0,
        }
        for edit_id in range(70)
    ]
    return {
        "order_feed": orders,
        "item_feed": items,
        "export_files": [
            {
                **file,
                "file_id": file_id,
                "uploaded_at": datetime(2024, 1, 1 + file_id % 9),
            }
            for file_id, file in enumerate(files)
        ],
        "location_aliases": [
            {"location_name": raw_name, "cleaned_name": cleaned_name}
            for raw_name, cleaned_name in _ALIASES
        ],
        "location_moves": [
            {
                "from_name": "Mill",
                "to_name": "Cologne South",
                "through_date": date(2023, 5, 31),
            },
            {
                "from_name": "Cologne South",
                "to_name": "Harbour",
                "through_date": date(2023, 1, 1),
            },
        ],
        "item_catalog": [
            *(_generate_catalog_entry(rng) for _ in range(90)),
            make_catalog_entry("Balancing Item", "x-xx-xxxx-x", "Balancing Item"),
            make_catalog_entry(None, None, None, None),
        ],
        "catalog_edits": edits + edits[:9],
        "order_exclusions": [
            {"primary_key": f"#2 - Cologne South - {day}"}
            for day in ("2023-10-29", "NaT", "NaT", "?")
        ],
        "item_exclusions": [
            {
                "order_id": "#1",
                "location_name": "Cologne South",
                "order_placed_time": "14:00:00",
            }
        ]
        * 2,
    }


def _generate_feeds(rng: Random, order_count: int) -> tuple[list[Record], list[Record]]:
    """Generate order and item feeds. Each order has one or more snapshots, with one field resampled per snapshot."""
    orders, items = [], []
    for _ in range(order_count):
        line_count = rng.choice([0, 1, 1, 3, 6, 12])
        lines = [
            (*rng.choice(_PRODUCTS), rng.choice(_QUANTITIES)) for _ in range(line_count)
        ]
        snapshot = _generate_snapshot(rng, lines)
        for _ in range(rng.choice([1, 1, 2, 4])):
            changed_field = rng.choice(
                [
                    "order_status",
                    "created_time_utc",
                    "pickup_time_utc",
                    rng.choice([*snapshot]),
                ]
            )
            snapshot = {
                **snapshot,
                changed_field: _generate_snapshot(rng, lines[::-1])[changed_field],
            }
            orders += [_with_export_time(rng, snapshot)] * rng.choice([1, 1, 1, 3])
            for code, name, _ in lines * rng.choice([0, 1, 1, 2]):
                price_fields = {
                    "item_price": rng.choice(_CENTS),
                    "item_quantities": rng.choice([1, 1, 2, "0.5", None]),
                }
                line = {
                    **snapshot,
                    **price_fields,
                    "product_plus": code or None,
                    "product_names": name or None,
                }
                items += [_with_export_time(rng, line)] * rng.choice([1, 1, 1, 1, 3])
    return rng.sample(orders, len(orders)), rng.sample(items, len(items))


def _generate_snapshot(rng: Random, lines: list[tuple[str, str, str]]) -> Record:
    return {
        "order_id": rng.choice(_ORDER_IDS),
        "created_time_utc": rng.choice(_TIMES),
        "pickup_time_utc": rng.choice(
            [*_TIMES, datetime(1969, 12, 31, 23, 59, 59, 500000)]
        ),
        "location_name": rng.choice(_SITES),
        "location_id": rng.choice(["a", "a", "a", "b", None]),
        "order_status": rng.choice(_STATUSES),
        "sub_total": rng.choice(["8", "8", "9.5", "12.34", "100", *_AMOUNTS]),
        "brands": rng.choice(["BEAST", "Other,Beast", "Other", "", None]),
        "product_plus": ", ".join(
            f"{code}: {quantity}" if quantity else code for code, _, quantity in lines
        ),
        "product_names": (
            ", ".join(f"{quantity} {name}" for _, name, quantity in lines)
            or rng.choice([None, " ", "🌮 🌮"])
        ),
        "is_test_order": rng.choice([False, False, None, True]),
        "receipt_id": rng.choice(
            [None, *(rng.randrange(-(10**7), 10**8) for _ in range(9))]
        ),
        "customer_id": rng.choice([1, 1, 1, 1, 2, rng.randrange(50), None]),
        "preparation_time_in_minutes": rng.choice([10, 10, 20, 60, 20000, 0, -1, None]),
        "delivery_time_in_minutes": rng.choice([1, 30, 45, 180, 1440, -1, None]),
        **{
            name: rng.choice(_TEXTS)
            for name in ("channel", "order_type", "payment", "note")
        },
        **{
            name: rng.choice(_AMOUNTS)
            for name in ("delivery_cost", "discount_total", "tip", "driver_tip")
        },
    }


def _with_export_time(rng: Random, row: Record) -> Record:
    delay = timedelta(hours=rng.choice([1, 1, 1, 49, 73, 74, 168, 169, 900, -300]))
    return {
        **row,
        "exported_at": (row["created_time_utc"] or datetime(2023, 6, 1)) + delay,
    }


def _generate_catalog_entry(rng: Random) -> Record:
    code, name = rng.choice([*_PRODUCTS, ("P-2", "Cola 0.5l"), ("P-3", "Cheese Wrap")])
    return make_catalog_entry(
        rng.choice([name, name, name, f"{name} [Large]", f"{name} [Regular]", None]),
        rng.choice([code] * 9 + [None]),
        rng.choice([name, name, name.upper(), "Dish; of the day", None]),
        rng.choice(["Food", "Food", "Dessert", "Drink", "Other", "food", None]),
        price=rng.choice([Decimal("8.00"), Decimal("10.00"), None]),
        dish_type=rng.choice(["Main", "Main", None]),
    )


def _generate_export_files(
    rng: Random, feed: ExportFeed, rows: list[Record]
) -> list[Record]:
    """Generate CSV exports in six layouts with unusual names, plus files without records and files outside the feed."""
    csv_texts = []
    for index in range(6):
        columns = [*feed.columns]
        if index:
            columns = rng.sample([*columns, "TillVersion"], len(columns) - index % 3)
        malformed_rows = [
            {**rows[0], rng.choice(columns): bad_value}
            for bad_value in ("NA", "#N/A", "1,5", "asap", "2.345", "None")
        ]
        line_end = "\r\n" if index % 2 else "\n"
        text = csv_text(columns, rows[index::6] + malformed_rows, line_end)
        csv_texts.append(
            "﻿" * (index % 2)
            + line_end * (index % 3)
            + text
            + f"{line_end}NA\n{',' * len(columns)}"
        )
    part = feed.name_part
    file_names = [
        f"{stem}.csv"
        for stem in (
            part,
            part,
            f"_{part} [1]*",
            f".{part} 50%+ä",
            f"{part} 12:30",
            f"a/{part}",
        )
    ]
    extra_files = {
        f"{part} empty.csv": "",
        f"{part} head.csv": csv_text([*feed.columns], []),
        f"{part}.CSV": csv_texts[0],
    }
    return [
        *(
            {"folder": feed.folder, "file_name": name, "csv_text": text}
            for name, text in zip(file_names, csv_texts)
        ),
        *(
            {"folder": feed.folder, "file_name": name, "csv_text": text}
            for name, text in extra_files.items()
        ),
        *(
            {"folder": folder, "file_name": f"{part}.csv", "csv_text": csv_texts[0]}
            for folder in (
                f"{feed.folder}/Archive",
                f"{feed.folder}/year=2023",
                f"./{feed.folder}",
                "..",
                "",
            )
        ),
    ]
