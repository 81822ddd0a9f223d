"""Tests for cleaning IDs, timestamps, labels and product text, and for deduplicating order snapshots.

The malformed IDs and mis-encoded names are synthetic test data.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from random import Random
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from tallyfork.functions import keys, labels, money, text, times
from tallyfork.plans import cleaning
from tallyfork.plans.ledger import Ledger
from tallyfork.rules import DEFAULT_RULES
from tallyfork.schemas import CLEAN_ORDERS, ORPHAN_ITEMS, TOTALS_AUDIT
from tallyfork.sources.results import Results
from tests.support import LOCATION_ALIASES, item, order, values, write_tables


def assert_maps(spark, transform, expected: dict, dtype: str = "string") -> None:
    df = spark.createDataFrame([(value,) for value in expected], f"given {dtype}")
    assert dict(df.select("given", transform(F.col("given"))).collect()) == expected


def test_only_ids_in_scientific_notation_are_repaired(spark):
    unchanged = ["AE+B", "1E+2E+3", "1.23e+05", "007", "1E+", "1E+5\n", None]
    repaired = {"1.23E+05": "123E3", "1.2E+05": "12E3", "1.00E+01": "100E-1"}
    assert_maps(
        spark,
        keys.repair_order_id,
        {**repaired, **{order_id: order_id for order_id in unchanged}},
    )


def test_alternate_key_strips_one_trailing_zero_from_subtotal(spark):
    formatted_amounts = {
        Decimal(12): "12.0",
        Decimal("24.5"): "24.5",
        Decimal("-12.34"): "-12.34",
        Decimal(0): "0.0",
        None: "nan",
    }
    expected = {
        amount: f"#1 - NaT - NaT - {suffix}"
        for amount, suffix in formatted_amounts.items()
    }
    null_pickup = F.lit(None).cast("timestamp_ntz")
    assert_maps(
        spark,
        lambda amount: keys.alternate_key(F.lit("#1"), null_pickup, amount),
        expected,
        "decimal(18,2)",
    )


def test_local_time_handles_both_dst_transitions(spark):
    boundaries = [
        datetime(2023, 3, 12, 2),
        datetime(2023, 3, 26, 1),
        datetime(2023, 10, 29, 1),
        datetime(1970, 1, 1),
    ]
    timestamps = [
        boundary + timedelta(seconds=offset)
        for boundary in boundaries
        for offset in (-1800, -0.5, 0, 1800.9)
    ]
    berlin_times = {
        utc: utc.replace(tzinfo=timezone.utc).astimezone(ZoneInfo("Europe/Berlin"))
        for utc in timestamps
    }
    expected = {
        utc: local.replace(tzinfo=None, microsecond=0)
        for utc, local in berlin_times.items()
    }
    assert_maps(
        spark,
        lambda utc: times.to_local_time(utc, "Europe/Berlin"),
        expected,
        "timestamp_ntz",
    )


def test_encoding_repair_matches_byte_level_round_trip(spark):
    rng = Random(3)
    alphabet = "a ,Ã¤â\x82¬ð\x9f\x8c®ï¿½äí\xa0\x80€🌮"
    samples = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]
    sample_bytes = {
        sample: bytes(code for code in map(ord, sample) if code < 256)
        for sample in samples
    }
    expected = {
        sample: str(raw, "utf-8", "replace").replace("�", "")
        for sample, raw in sample_bytes.items()
    }
    assert_maps(spark, text.repair_encoding, expected)


def test_product_names_are_repaired_before_replacements_are_applied(spark):
    expected = {
        "Stück": "Stack",
        "Käse": "Cheese",
        "KÃ¤se": "Käse",
        "\xa0a€b ": "ab",
        "Wing Hot Hot Hot": "WingHot",
        None: "",
    }
    assert_maps(spark, lambda raw: labels.product_names(raw, DEFAULT_RULES), expected)


def test_status_labels_are_title_cased(spark):
    expected = {
        "AUTO_FINALIZED": "Auto Finalized",
        "RE-ROUTED": "Re-Routed",
        "2nd  try": "2Nd  Try",
        "": "",
        None: None,
    }
    assert_maps(spark, lambda raw: labels.status_label(raw, DEFAULT_RULES), expected)


def test_half_cents_round_to_even(spark):
    rounded = {"100.5": "1.00", "101.5": "1.02", "-100.51": "-1.01"}
    expected = {Decimal(cents): Decimal(units) for cents, units in rounded.items()}
    assert_maps(spark, money.cents_to_units, expected, "decimal(18,2)")


def test_brand_uses_first_listed_brand_and_falls_back_to_location(spark, tmp_path):
    orders = [
        order(order_id="1", brands="Other,Beast", location_name="Hall"),
        order(order_id="2", brands="BEAST"),
        order(order_id="3", brands=None, location_name="Hall"),
        order(order_id="4", brands=None),
    ]
    aliases = [
        *LOCATION_ALIASES,
        {"location_name": "Hall", "cleaned_name": "Beast Hall"},
    ]
    registry_df = cleaning.order_registry(
        spark, write_tables(tmp_path, order_feed=orders, location_aliases=aliases)
    )
    assert [brand for _, brand in values(registry_df, "primary_key", "brand")] == [
        "House",
        "Beast",
        "Beast",
        "House",
    ]


def test_location_move_end_date_is_inclusive_in_local_time(spark, tmp_path):
    created_times = [datetime(2023, 9, 30, 21, 59), datetime(2023, 9, 30, 22), None]
    data_dir = write_tables(
        tmp_path,
        order_feed=[order(created_time_utc=timestamp) for timestamp in created_times],
        location_aliases=LOCATION_ALIASES,
        location_moves=[
            {
                "from_name": "Cologne South",
                "to_name": "Harbour",
                "through_date": date(2023, 9, 30),
            }
        ],
    )
    assert values(
        cleaning.resolve_locations(spark, data_dir), "order_placed_date", "location"
    ) == [
        (None, "Cologne South"),
        (date(2023, 9, 30), "Harbour"),
        (date(2023, 10, 1), "Cologne South"),
    ]


def test_clean_orders_keeps_highest_priority_status_and_quarantines_unmapped_locations(
    spark, tmp_path
):
    orders = [
        order(order_id="1", order_status="ON_HOLD"),
        order(order_id="1", order_status="FAILED"),
        order(order_id="2", order_status="ON_HOLD"),
        order(order_id="3", location_name="Atlantis"),
        order(order_id="4", order_status="DUPLICATE"),
        order(order_id=None, location_name="Atlantis"),
    ]
    data_dir = write_tables(
        tmp_path, order_feed=orders, location_aliases=LOCATION_ALIASES
    )
    store = Results(spark)
    cleaned_df = cleaning.clean_orders(spark, data_dir, store.folder)
    assert values(cleaned_df, "order_id", "order_status") == [
        ("#1", "Failed"),
        ("#2", None),
    ]
    assert values(store.read("unmapped_orders"), "order_id", "location_name") == [
        ("#3", "Atlantis")
    ]
    assert values(store.read("order_registry"), "primary_key") == values(
        cleaned_df, "primary_key"
    )

    with_unknown_status_df = cleaning.clean_orders(
        spark, data_dir, rules=replace(DEFAULT_RULES, keep_unknown_status=True)
    )
    assert values(with_unknown_status_df, "order_id", "order_status") == [
        ("#1", "Failed"),
        ("#2", "On Hold"),
    ]


def test_column_pruning_does_not_change_selected_snapshot(spark, awkward_dir):
    ledger = Ledger.open(spark, awkward_dir)
    full_rows = ledger.orders.collect()
    for name in [*CLEAN_ORDERS][1::2]:
        assert dict(ledger.order_columns(name).collect()) == {
            row.primary_key: row[name] for row in full_rows
        }


def test_totals_audit_distinguishes_duplicate_exports_from_price_discrepancies(
    spark, tmp_path
):
    cents_and_subtotal = dict(
        a=(1000, 10), b=(2000, 10), c=(0, 10), d=(30, "0.1"), e=(500, 0), f=(500, None)
    )
    data_dir = write_tables(
        tmp_path,
        order_feed=[
            order(order_id=order_id, sub_total=total)
            for order_id, (_, total) in cents_and_subtotal.items()
        ],
        item_feed=[
            item(order_id=order_id, cents=cents, sub_total=total)
            for order_id, (cents, total) in cents_and_subtotal.items()
        ],
        location_aliases=LOCATION_ALIASES,
    )
    store = Results(spark)
    for _ in range(2):
        assert cleaning.audit_order_totals(spark, data_dir, store.folder).count() == 6

    def read_reported_ids(report_name: str) -> str:
        return "".join(
            key[1]
            for (key,) in values(
                store.read_csv(report_name, TOTALS_AUDIT), "primary_key"
            )
        )

    assert (
        read_reported_ids("multiple_entries"),
        read_reported_ids("price_discrepancies"),
    ) == ("bcd", "ef")


def test_items_from_superseded_snapshot_are_reported_as_orphans(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        order_feed=[order(), order(order_status="ACCEPTED")],
        item_feed=[
            item(),
            item(order_status="ACCEPTED"),
            item(order_status="ACCEPTED"),
            item(order_id=None),
        ],
        location_aliases=LOCATION_ALIASES,
    )
    store = Results(spark)
    cleaning.audit_orphan_items(spark, data_dir, store.folder)
    report_df = store.read_csv("missing_records", ORPHAN_ITEMS)
    assert values(report_df, "order_id", "order_status") == [
        (None, "Delivered"),
        ("#7", "Accepted"),
    ]
