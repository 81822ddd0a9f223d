"""Month-end close, computed for each month from the exports available by its deadline.

Rebuilding the facts for every close would scan the feeds once per month. Instead, each alternate key is
processed once for every close in which its data changed. For most keys, that is a single close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfork.functions.money import sum_where
from tallyfork.functions.ordering import struct_field_paths
from tallyfork.functions.times import local_date, truncate_to_month, order_month
from tallyfork.operators import facts
from tallyfork.operators.key_filters import cannot_match, may_match
from tallyfork.operators.pricing import count_prices
from tallyfork.operators.snapshots import (
    best_snapshot_agg,
    filter_completed_sales,
    rank_snapshots,
)
from tallyfork.plans.catalog import open_ledger
from tallyfork.plans.ledger import Books
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import CLEAN_ORDERS, cast_to_doubles
from tallyfork.sources.results import Results
from tallyfork.sources.scratch import materialize


def close_monthly_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    deadline_day: int = 3,
) -> DataFrame:
    """Write monthly_postings: the change in completed sales at each close, by site and order month.

    A month's close includes rows exported by `deadline_day` of the next month, in local time. Late-arriving changes
    to a closed month are posted as adjustments in the close they arrive in. Each run overwrites all postings.
    A closed month's postings are reproducible as long as the lookup tables are unchanged.
    """
    results = Results(spark, output_dir)
    ledger = open_ledger(data_dir, results, rules)
    known_from = truncate_to_month(
        local_date(F.col("exported_at"), rules.time_zone) - deadline_day
    )
    orders = _booking_periods(
        ledger.prepared_orders.withColumn("known_from", known_from), rules
    )
    items = ledger.prepared_items.withColumn("known_from", known_from)
    prices = count_prices(
        items, "primary_key", "known_from", only=ledger.keys_with_copies
    )
    orders, prices = _rekey_by_version(
        materialize(ledger.without_excluded(orders), "booking-periods"),
        materialize(
            ledger.without_excluded(prices).drop("primary_key"), "known-prices"
        ),
    )

    books = Books.from_prices(orders, prices, rules, ledger.tasks)
    products = facts.aggregate_order_products(
        books.cataloged(ledger.tables["item_catalog"]), rules
    )
    sales = filter_completed_sales(books.orders, rules).join(
        facts.aggregate_orders(products, rules), list(facts.ORDER_KEYS)
    )
    postings = _build_postings(sales, ["gross_aov", *rules.revenue_columns])
    return results.save(
        "monthly_postings", postings, partition_by=["closing_month"]
    ).select(postings.columns)


def _booking_periods(snapshots: DataFrame, rules: Rules) -> DataFrame:
    """Return each snapshot that ranked first for its order at some close, valid from `known_from` to `replaced_in`."""
    value_columns = [name for name in CLEAN_ORDERS if name != "primary_key"]
    order_window = Window.partitionBy("primary_key").orderBy("known_from")
    return (
        rank_snapshots(snapshots, rules)
        .groupBy("primary_key", "known_from")
        .agg(best_snapshot_agg(*value_columns).alias("best"))
        .withColumn(
            "best_before",
            F.min("best").over(order_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter("best_before IS NULL OR best < best_before")
        .withColumn("replaced_in", F.lead("known_from").over(order_window))
        .select(
            "primary_key",
            *struct_field_paths("best", value_columns),
            "known_from",
            "replaced_in",
        )
    )


def _rekey_by_version(
    orders: DataFrame, prices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign a distinct key to each version of an alternate key: its known state from one close until another.

    Only keys with multiple versions are materialized and joined. The rows of any other key already form its only version.
    """
    change_events = orders.selectExpr(
        "primary_key_alt",
        "explode(array_compact(array(known_from, replaced_in))) AS known_from",
    )
    versions = materialize(
        change_events.union(prices.select(change_events.columns))
        .groupBy("primary_key_alt")
        .agg(F.sort_array(F.collect_set("known_from")).alias("closes"))
        .filter("size(closes) > 1")
        .selectExpr("*", "posexplode(closes) AS (place, valid_from)")
        .selectExpr(
            "primary_key_alt", "valid_from", "get(closes, place + 1) AS valid_to"
        ),
        "editions",
    )

    def expand_to_versions(df: DataFrame) -> DataFrame:
        join_candidates, single_version = (
            key_filter(df, versions, ["primary_key_alt"])
            for key_filter in (may_match, cannot_match)
        )
        versioned_df = (
            join_candidates.join(versions.hint("merge"), "primary_key_alt", "left")
            .unionByName(single_version, allowMissingColumns=True)
            .withColumn("valid_from", F.coalesce("valid_from", "known_from"))
            .filter("known_from <= valid_from")
        )
        return versioned_df.withColumn(
            "primary_key_alt", F.concat_ws(" @ ", "primary_key_alt", "valid_from")
        )

    return expand_to_versions(orders).filter(
        "replaced_in IS NULL OR valid_from < replaced_in"
    ), expand_to_versions(prices)


def _build_postings(sales: DataFrame, amount_columns: list[str]) -> DataFrame:
    """Post each version at `valid_from` and reverse it at `valid_to`, in both cases no earlier than its order month."""
    change_columns = [f"{name}_change" for name in amount_columns]
    return (
        sales.select(
            order_month(),
            "location",
            *amount_columns,
            F.expr("stack(2, valid_from, 1, valid_to, -1) AS (at, sign)"),
        )
        .filter("at IS NOT NULL")
        .groupBy(
            F.greatest("at", "order_month").alias("closing_month"),
            "order_month",
            "location",
        )
        .agg(
            F.sum("sign").alias("order_count_change"),
            *(
                sum_where(F.col(name) * F.col("sign")).alias(alias)
                for name, alias in zip(amount_columns, change_columns)
            ),
        )
        .filter(
            " OR ".join(
                f"{column} <> 0" for column in ("order_count_change", *change_columns)
            )
        )
        .selectExpr(
            "closing_month",
            "order_month",
            "location",
            "order_month < closing_month AS is_adjustment",
            "order_count_change",
            *cast_to_doubles(*change_columns),
        )
    )
