"""Tests for building fact tables from baskets, using orders small enough to verify by hand."""

from __future__ import annotations

import csv
from datetime import date, datetime

import pytest

from tallyfork.plans import facts, lines
from tallyfork.rules import Rules
from tests.support import (
    LOCATION_ALIASES,
    make_catalog_entry,
    item,
    order,
    values,
    write_tables,
)

BALANCING_ENTRY = make_catalog_entry("Balancing Item", "x-xx-xxxx-x", "Balancing Item")


@pytest.fixture
def books_of(tmp_path):
    def write_inputs(orders, items, catalog=(), **extra_tables) -> str:
        feeds = {"order_feed": orders, "item_feed": items, "item_catalog": catalog}
        return write_tables(
            tmp_path, location_aliases=LOCATION_ALIASES, **feeds, **extra_tables
        )

    return write_inputs


def test_builds_item_and_order_facts_for_single_order(spark, books_of):
    header = {"order_id": "1.23E+05", "sub_total": "24.5"}
    basket = (
        "P-1: 2, M-1: 2, M-2: 1, P-2: 1",
        "2 Käse Taco, 2 Large, 1 No Onion, 1 Cola 0,5l",
    )
    charges = {
        "tip": 1,
        "driver_tip": "0.5",
        "delivery_cost": "2.9",
        "is_test_order": False,
        "payment": "CASH",
    }
    priced_lines = [
        ("P-1", "Käse Taco", 800, 2),
        ("M-1", "Large", 150, 2),
        ("M-2", "No Onion", 0, 1),
        ("P-2", "Cola", 350, 1),
    ]
    data_dir = books_of(
        [
            order(*basket, **header, **charges, order_status=status)
            for status in ("ACCEPTED", "DELIVERED")
        ],
        [item(*line, **header) for line in priced_lines],
        [
            make_catalog_entry("Cheese Taco [Large]", "P-1", "Taco L"),
            make_catalog_entry("Cola 0.5l", "P-2", "Cola", "Drink"),
            BALANCING_ENTRY,
        ],
    )

    item_fact_df = facts.item_fact(spark, data_dir)
    assert values(
        item_fact_df, "product_name", "item_price", "item_quantity", "total_item_cost"
    ) == [
        ("Balancing Item", 2, 1, 2),
        ("Cola", 3.5, 1, 3.5),
        ("Taco L", 9.5, 2, 19),
    ]
    (order_row,) = facts.order_fact(spark, data_dir).collect()
    assert order_row.asDict() == {
        "primary_key": "#123E3 - Cologne South - 2023-07-01",
        "primary_key_alt": "#123E3 - 2023-07-01 - 00:50:00 - 24.5",
        "location": "Cologne South",
        "loc_with_brand": "Cologne South - Beast",
        "brand": "Beast",
        "order_id": "#123E3",
        "order_placed_date": date(2023, 7, 1),
        "order_placed_time": "00:30:00",
        "channel": "Lieferando",
        "order_status": "Delivered",
        "delivery_type": None,
        "gross_aov": 24.5,
        "food_aov": 21,
        "dessert_aov": 0,
        "drink_aov": 3.5,
        "promotions_on_items": None,
        "delivery_fee": 2.9,
        "tips": 1.5,
        "is_test_order": False,
        "payment_type": "CASH",
        "product_plu": "P-1: Qty 2; P-2: Qty 1; x-xx-xxxx-x: Qty 1",
        "product_name": "Taco L: Qty 2: Price 19.00; Cola: Qty 1: Price 3.50; Balancing Item: Qty 1: Price 2.00",
    }


def test_embedded_comma_shifts_names_and_extra_names_are_dropped(spark, books_of):
    lines_df = lines.basket_lines(
        spark, books_of([order("P-1: 1, P-2: 1", "1 Fish, Chips, 1 Tea")], [])
    )
    assert values(lines_df, "line_pos", "product_plu", "product_name") == [
        (1, "P-1", "Fish"),
        (2, "P-2", None),
    ]


def test_duplicate_products_fan_out_unless_priced_by_occurrence(spark, books_of):
    data_dir = books_of(
        [order("P-1: 1, P-1: 1", "1 Taco, 1 Taco")], [item(cents=500)] * 2
    )
    by_key_rows = values(
        lines.balanced_lines(spark, data_dir), "line_no", "total_item_cost"
    )
    by_occurrence_df = lines.balanced_lines(
        spark, data_dir, rules=Rules(price_by_occurrence=True)
    )
    assert by_key_rows == [(1, 5), (2, 5), (3, 5), (4, 5), (5, -10)]
    assert values(by_occurrence_df, "line_no", "total_item_cost") == [(1, 5), (2, 5)]


def test_balancing_line_is_last_in_large_basket(spark, books_of):
    large_basket = order(", ".join(["P-1: 1"] * 501), ", ".join(["1 Taco"] * 501))
    balanced_df = lines.balanced_lines(spark, books_of([large_basket], []))
    assert values(
        balanced_df.filter("is_balancing"), "line_no", "item_index", "total_item_cost"
    ) == [(502, 500, 10)]


@pytest.mark.parametrize(
    ("names", "folded"),
    [
        (["Taco", "Regular", "Large"], [("Taco [Regular]", 9)]),
        (["Taco", "Large", "Regular"], [("Large [Regular]", 3), ("Taco [Large]", 10)]),
        (["Large", "Taco"], [("Taco", 8)]),
    ],
)
def test_size_modifiers_merge_into_previous_line(spark, books_of, names, folded):
    price_cents = {"Taco": 800, "Regular": 100, "Large": 200}
    basket = order(
        ", ".join(f"P-{name}: 1" for name in names),
        ", ".join(f"1 {name}" for name in names),
    )
    items = [item(f"P-{name}", name, price_cents[name]) for name in names]
    result_df = lines.fold_size_modifiers(spark, books_of([basket], items))
    assert (
        values(
            result_df.filter("product_plu LIKE 'P%'"), "product_name", "total_item_cost"
        )
        == folded
    )


def test_corrected_order_fact_neither_drops_nor_inflates_amounts(spark, books_of):
    on_hold = {"order_status": "ON_HOLD"}
    data_dir = books_of(
        [order("P-1: 1, P-2: 1", "1 Taco, 1 Novelty", tip=2, **on_hold)],
        [
            *[item(cents=600, **on_hold)] * 2,
            item("P-2", "Novelty", 400, **on_hold),
            item(cents=1, created_time_utc=datetime(2023, 6, 30, 18, 5), **on_hold),
        ],
        [make_catalog_entry("Taco", "P-1", "Taco")],
        item_exclusions=[
            {
                "order_id": "#7",
                "location_name": "Cologne South",
                "order_placed_time": "20:05:00",
            }
        ],
    )
    columns = ("order_status", "food_aov", "tips", "product_name")
    assert values(facts.order_fact(spark, data_dir), *columns) == [
        (None, 0, None, "Taco: Qty 0: Price 0.00")
    ]
    assert values(facts.corrected_order_fact(spark, data_dir), *columns) == [
        ("On Hold", 6, 2, "Taco: Qty 1: Price 6.00; Novelty: Qty 1: Price 4.00")
    ]


def test_custom_rules_override_revenue_classes_and_time_zone(spark, books_of):
    rules = Rules.from_settings(
        {"time_zone": "UTC", "revenue_classes": ["Snack"], "sizes": ["XL"]}
    )
    catalog = [make_catalog_entry("Taco [XL]", "P-1", "Taco", "Snack")]
    data_dir = books_of([order("P-1: 1, M-1: 1", "1 Taco, 1 XL")], [item()], catalog)
    fact_df = facts.order_fact(spark, data_dir, rules=rules)
    assert values(fact_df, "order_placed_date", "snack_aov") == [
        (date(2023, 6, 30), 10)
    ]
