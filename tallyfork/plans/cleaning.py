"""Jobs that standardize the order and item feeds, deduplicate order snapshots and audit item prices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.functions import labels
from tallyfork.operators import audits
from tallyfork.operators.items import drop_excluded_items
from tallyfork.operators.locations import add_location
from tallyfork.operators.sizing import repartition_if_small
from tallyfork.operators.snapshots import REGISTRY_COLUMNS
from tallyfork.operators.standardize import add_order_keys
from tallyfork.parallel import together
from tallyfork.plans.ledger import Ledger
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import CLEAN_ITEMS, CLEAN_ORDERS, TOTALS_AUDIT, conform_to_schema
from tallyfork.sources.results import Results
from tallyfork.sources.tables import open_tables


def resolve_locations(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the site that each raw location name resolves to on each date, with row counts."""
    ledger = Ledger.open(spark, data_dir, rules)
    return (
        add_location(ledger.tables["order_feed"], ledger.sites, rules)
        .groupBy("location_name", "order_placed_date", "alias_name", "location")
        .agg(F.count("*").alias("row_count"))
    )


def build_order_keys(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive the repaired ID, local date and time, site, and primary and alternate keys for each order row."""
    ledger = Ledger.open(spark, data_dir, rules)
    keyed_orders = add_order_keys(
        repartition_if_small(ledger.tables["order_feed"]), ledger.sites, rules
    )
    return keyed_orders.select(
        "raw_order_id",
        "order_id",
        "location",
        "order_placed_date",
        "order_placed_time",
        "primary_key",
        "primary_key_alt",
    )


def clean_product_text(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each product in the item feed before and after encoding repair and phrase replacement."""
    return (
        open_tables(spark, data_dir)["item_feed"]
        .groupBy("product_plus", "product_names")
        .agg(F.count("*").alias("row_count"))
        .select(
            "product_plus",
            "product_names",
            labels.product_codes(F.col("product_plus")).alias("product_plu"),
            labels.product_names(F.col("product_names"), rules).alias("product_name"),
            "row_count",
        )
    )


def standardize_order_feed(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Standardize order snapshots, dropping those flagged as duplicates or manually excluded."""
    return conform_to_schema(
        Ledger.open(spark, data_dir, rules).snapshots, CLEAN_ORDERS
    )


def clean_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Deduplicate orders, keeping the snapshot with the highest-priority status.

    Writes clean_orders, order_registry (their keys) and unmapped_orders (rows that have an ID
    but no known site). Rows without an ID can never be matched and are dropped.
    """
    ledger = Ledger.open(spark, data_dir, rules)
    results = Results(spark, output_dir)
    orders, _ = together(
        spark,
        partial(
            results.save, "clean_orders", conform_to_schema(ledger.orders, CLEAN_ORDERS)
        ),
        partial(results.save, "unmapped_orders", ledger.unmapped_snapshots),
    )
    results.save("order_registry", orders.select(*REGISTRY_COLUMNS))
    return orders


def order_registry(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each deduplicated order's keys, site, brand, status and subtotal, without reading its basket."""
    return Ledger.open(spark, data_dir, rules).order_columns(*REGISTRY_COLUMNS)


def unmapped_orders(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the order rows that are excluded until an alias maps their location name to a site."""
    return Ledger.open(spark, data_dir, rules).unmapped_snapshots


def clean_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write clean_items: the standardized item rows that match a clean order, with prices in currency units."""
    items = Ledger.open(spark, data_dir, rules).items
    return Results(spark, output_dir).save(
        "clean_items", conform_to_schema(items, CLEAN_ITEMS)
    )


def exclude_item_rows(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the clean items that remain after applying the manually maintained item exclusions."""
    ledger = Ledger.open(spark, data_dir, rules)
    return drop_excluded_items(ledger.items, ledger.tables["item_exclusions"]).select(
        "primary_key",
        "order_id",
        "location",
        "order_placed_date",
        "order_placed_time",
        "product_plu",
        "product_name",
        "item_price",
        "item_quantity",
        "matched_primary_key",
    )


def audit_order_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile each order's item prices against its subtotal.

    Writes all findings to totals_audit, plus the multiple_entries and price_discrepancies CSV reports.
    """
    ledger = Ledger.open(spark, data_dir, rules)
    results = Results(spark, output_dir)
    checked_totals = audits.check_totals(
        audits.totals_by_order(ledger.item_totals, ledger.order_keys)
    )
    audit = results.save(
        "totals_audit", conform_to_schema(checked_totals, TOTALS_AUDIT)
    )
    together(
        spark,
        *(
            partial(results.save_csv, name, df)
            for name, df in audits.build_totals_reports(audit).items()
        ),
    )
    return audit


def audit_orphan_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write item rows with no matching clean order to orphan_items and the missing_records CSV report."""
    ledger = Ledger.open(spark, data_dir, rules)
    results = Results(spark, output_dir)
    orphans = results.save(
        "orphan_items",
        audits.find_orphan_items(ledger.item_rows, ledger.order_keys, ledger.hot_keys),
    )
    results.save_csv("missing_records", orphans)
    return orphans
