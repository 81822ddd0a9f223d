"""The pipeline stages between the raw feeds and the fact tables, as lazy DataFrames."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.functions.times import timestamp_ntz_literal
from tallyfork.operators import (
    audits,
    balancing,
    baskets,
    catalog,
    facts,
    items,
    modifiers,
    pricing,
)
from tallyfork.operators.hot_keys import MAX_HOT_KEYS, detect_hot_keys
from tallyfork.operators.line_runs import expand_runs
from tallyfork.operators.locations import build_site_lookup
from tallyfork.operators.sequencing import sequence_lines
from tallyfork.operators.sizing import (
    estimate_booking_tasks,
    is_small,
    repartition_if_small,
)
from tallyfork.operators.snapshots import find_unmapped_snapshots, select_best_snapshots
from tallyfork.operators.standardize import (
    drop_excluded,
    is_marked_duplicate,
    raw_alternate_key,
    standardize,
)
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import CLEAN_ORDERS, ColumnTypes, conform_to_schema
from tallyfork.sources.tables import open_tables


def repartition_by_alternate_key(
    df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by primary_key_alt so later joins, windows and aggregations that include it need no shuffle."""
    return (
        df.repartition(num_partitions, "primary_key_alt")
        if num_partitions
        else df.repartition("primary_key_alt")
    )


def force_exchange_reuse(partitioned_df: DataFrame) -> DataFrame:
    """Make all consumers of the direct output of `repartition_by_alternate_key` reuse the same shuffle exchange.

    Spark would otherwise push each consumer's projections and filters below the exchange and shuffle once per
    consumer. `inline` blocks both pushdowns and, as used here, leaves every row unchanged.
    """
    non_key_columns = [
        name for name in partitioned_df.columns if name != "primary_key_alt"
    ]
    return partitioned_df.select(
        "primary_key_alt", F.inline(F.array(F.struct(*non_key_columns)))
    ).select(partitioned_df.columns)


def build_line_table(
    runs: DataFrame, schema: ColumnTypes, may_be_long: bool = True
) -> DataFrame:
    """Expand run-length encoded lines to one row per line in the given storage schema. See `expand_runs`."""
    index_columns = [name for name in ("line_no", "item_index") if name in schema]
    return expand_runs(
        conform_to_schema(runs, {**schema, "copies": "bigint"}),
        *index_columns,
        may_be_long=may_be_long,
    )


def item_fact_from_folded_lines(
    folded: DataFrame,
    orders: DataFrame,
    item_catalog: DataFrame,
    rules: Rules,
    *partition_columns: str,
) -> DataFrame:
    """Build the item fact from stored folded lines and their orders.

    Pass `partition_columns` if both inputs are already co-partitioned, to avoid repartitioning them.
    """
    if not partition_columns:
        folded = repartition_by_alternate_key(folded)
        orders = repartition_by_alternate_key(orders)
    products = facts.aggregate_order_products(
        catalog.enrich_with_catalog(folded, item_catalog), rules, *partition_columns
    )
    return facts.add_order_header(products, orders, rules, *partition_columns)


class Books:
    """Balances, folds and classifies the priced lines of clean orders.

    Amounts are exact decimals and lines are run-length encoded.
    """

    def __init__(
        self, orders: DataFrame, priced: DataFrame, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.orders = orders
        self.priced = priced
        self.rules = rules

    @classmethod
    def from_prices(
        cls,
        orders: DataFrame,
        prices: DataFrame,
        rules: Rules = DEFAULT_RULES,
        num_partitions: int | None = None,
        for_facts: bool = False,
    ) -> Books:
        """Price the baskets in the reporting period.

        Baskets are repartitioned before they are exploded, so individual lines are never shuffled.
        Set `for_facts` when building fact tables, so that the order headers they need reuse the same shuffle.
        """
        orders = repartition_by_alternate_key(orders, num_partitions)
        prices = repartition_by_alternate_key(prices, num_partitions)
        if for_facts:
            orders = force_exchange_reuse(orders)
        lines = baskets.explode_baskets(
            baskets.filter_reporting_period(orders, rules), rules
        )
        if rules.price_by_occurrence:
            priced = pricing.price_by_occurrence(lines, prices)
        else:
            priced = pricing.price_by_key(
                lines, pricing.match_prices_to_orders(prices, orders)
            )
        return cls(orders, sequence_lines(priced), rules)

    @classmethod
    def from_balanced(
        cls, orders: DataFrame, balanced: DataFrame, rules: Rules = DEFAULT_RULES
    ) -> Books:
        """Resume the pipeline from stored balanced lines, which include the priced lines."""
        books = cls(orders, balanced.filter("NOT is_balancing"), rules)
        books.balanced = balanced
        return books

    @cached_property
    def balanced(self) -> DataFrame:
        """The priced lines plus the balancing lines."""
        return balancing.add_balancing_lines(self.priced, self.rules)

    @cached_property
    def folded(self) -> DataFrame:
        """The balanced lines with sizes merged into their products and free modifiers dropped."""
        return modifiers.drop_free_modifiers(
            modifiers.fold_sizes_into_products(self.balanced, self.rules), self.rules
        )

    def cataloged(self, item_catalog: DataFrame) -> DataFrame:
        """Return the folded lines enriched with catalog attributes."""
        return catalog.enrich_with_catalog(self.folded, item_catalog)

    def item_fact(self, item_catalog: DataFrame) -> DataFrame:
        """Build the item fact, with one row per order and cataloged product."""
        products = facts.aggregate_order_products(
            self.cataloged(item_catalog), self.rules
        )
        return facts.add_order_header(products, self.orders, self.rules)

    def order_fact(self, item_catalog: DataFrame) -> DataFrame:
        """Build the order fact, with one row per order that has a cataloged product."""
        products = facts.aggregate_order_products(
            self.cataloged(item_catalog), self.rules
        )
        return facts.add_order_header(
            facts.aggregate_orders(products, self.rules), self.orders, self.rules
        )


class Ledger:
    """Cleans the order and item feeds using their lookup tables. `tables` maps input table names to DataFrames."""

    def __init__(
        self, tables: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES
    ) -> None:
        self.tables = tables
        self.rules = rules

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ) -> Ledger:
        """Create a ledger from the tables in `data_dir`."""
        return cls(open_tables(spark, data_dir), rules)

    def with_tables(self, **overrides: DataFrame) -> Ledger:
        """Return a new ledger with only the given tables replaced, for example by an incremental batch."""
        return Ledger(ChainMap(overrides, self.tables), self.rules)

    def known_before(
        self, as_of: datetime | None, feeds: Sequence[str] = ("order_feed", "item_feed")
    ) -> Ledger:
        """Return a ledger with `feeds` filtered to rows exported before `as_of` (UTC).

        If `as_of` is None, the cutoff is the start of the month of the latest order export.
        """
        is_before_cutoff = self.is_known_before(as_of)
        return self.with_tables(
            **{feed: self.tables[feed].filter(is_before_cutoff) for feed in feeds}
        )

    def is_known_before(self, as_of: datetime | None) -> Column:
        """Return the predicate that `known_before` uses to filter feed rows."""
        if as_of is None:
            (latest_export,) = (
                self.tables["order_feed"].agg(F.max("exported_at")).first()
            )
            as_of = (
                datetime(latest_export.year, latest_export.month, 1)
                if latest_export
                else datetime.max
            )
        return F.col("exported_at") < timestamp_ntz_literal(as_of)

    @cached_property
    def sites(self) -> DataFrame:
        """The lookup table from site aliases to canonical site names."""
        return build_site_lookup(
            self.tables["location_aliases"], self.tables["location_moves"]
        )

    @cached_property
    def prepared_orders(self) -> DataFrame:
        """The standardized order feed without rows marked as duplicates. Still contains excluded orders."""
        return self._standardized("order_feed")

    @cached_property
    def snapshots(self) -> DataFrame:
        """The order rows that are neither marked as duplicates nor excluded."""
        return drop_excluded(self.prepared_orders, self.tables["order_exclusions"])

    @cached_property
    def unmapped_snapshots(self) -> DataFrame:
        """The order rows that can't be booked until an alias is added for their site name."""
        return find_unmapped_snapshots(self.prepared_orders)

    @cached_property
    def orders(self) -> DataFrame:
        """The booked (highest-ranked) snapshot of each order."""
        return self.order_columns(*CLEAN_ORDERS)

    def order_columns(self, *columns: str) -> DataFrame:
        """Return primary_key and `columns` for the booked orders. Cheaper than selecting them from `orders`."""
        return self.without_excluded(
            select_best_snapshots(self.prepared_orders, self.rules, columns)
        )

    @cached_property
    def order_keys(self) -> DataFrame:
        """The join keys for item rows: the primary key, alternate key and status of each booked order."""
        return self.order_columns(*items.SNAPSHOT_KEY)

    @cached_property
    def basket_lines(self) -> DataFrame:
        """The basket lines of all booked orders, regardless of the reporting period."""
        return baskets.explode_baskets(self.orders, self.rules)

    @cached_property
    def prepared_items(self) -> DataFrame:
        """The standardized, keyed item feed without rows marked as duplicates. Still contains excluded orders.

        Jobs that aggregate it apply `without_excluded` afterwards, when there are far fewer rows.
        """
        df = items.prepare_items(self._standardized("item_feed"), self.rules)
        return (
            items.drop_excluded_items(df, self.tables["item_exclusions"])
            if self.rules.apply_item_exclusions
            else df
        )

    @cached_property
    def item_rows(self) -> DataFrame:
        """The prepared item rows after exclusions, whether or not they match a booked order."""
        return drop_excluded(self.prepared_items, self.tables["order_exclusions"])

    @cached_property
    def hot_keys(self) -> list[str]:
        """The few skewed alternate keys whose item rows must be spread across partitions in joins."""
        return detect_hot_keys(self.tables["item_feed"], raw_alternate_key(self.rules))

    @cached_property
    def keys_with_copies(self) -> list[str] | None:
        """The alternate keys whose duplicate prices must be pre-aggregated before they are shuffled to one task.

        None means all keys: either the feed is too small to be worth sampling, or the hot keys reach `MAX_HOT_KEYS`.
        """
        if is_small(self.tables["item_feed"]) or len(self.hot_keys) == MAX_HOT_KEYS:
            return None
        return [key for key in self.hot_keys if key is not None]

    @cached_property
    def items(self) -> DataFrame:
        """The item rows of booked orders."""
        return items.match_items_to_orders(
            self.item_rows, self.order_keys, self.hot_keys
        )

    @cached_property
    def item_totals(self) -> DataFrame:
        """The item totals per order and snapshot."""
        return self.without_excluded(audits.totals_by_snapshot(self.prepared_items))

    @cached_property
    def prices(self) -> DataFrame:
        """The prices from the item rows. Orders with many duplicate prices have them aggregated into counts."""
        price_counts = pricing.count_prices(
            self.prepared_items, "primary_key", only=self.keys_with_copies
        )
        return self.without_excluded(price_counts).drop("primary_key")

    @cached_property
    def tasks(self) -> int | None:
        """The number of shuffle partitions used for both feeds during pricing. See `estimate_booking_tasks`."""
        return estimate_booking_tasks(
            self.tables["order_feed"], self.tables["item_feed"]
        )

    @cached_property
    def books(self) -> Books:
        """The pipeline stages from pricing to the fact tables."""
        return Books.from_prices(self.orders, self.prices, self.rules, self.tasks)

    @cached_property
    def cataloged(self) -> DataFrame:
        """The folded lines enriched from item_catalog."""
        return self.books.cataloged(self.tables["item_catalog"])

    @cached_property
    def item_fact(self) -> DataFrame:
        """The item fact built using item_catalog, with exact decimal amounts."""
        return self._books_for_facts.item_fact(self.tables["item_catalog"])

    @cached_property
    def order_fact(self) -> DataFrame:
        """The order fact built using item_catalog, with exact decimal amounts."""
        return self._books_for_facts.order_fact(self.tables["item_catalog"])

    def lines(self, runs: DataFrame, schema: ColumnTypes) -> DataFrame:
        """Apply `build_line_table` to one of this ledger's stages. Only hot keys can have long runs."""
        return build_line_table(runs, schema, may_be_long=any(self.hot_keys))

    def without_excluded(self, df: DataFrame) -> DataFrame:
        """Drop rows whose primary_key is in order_exclusions. Expects input reduced to a few rows per order."""
        return drop_excluded(df, self.tables["order_exclusions"], keys_repeat=False)

    @cached_property
    def _books_for_facts(self) -> Books:
        return Books.from_prices(
            self.orders, self.prices, self.rules, self.tasks, for_facts=True
        )

    def _standardized(self, feed: str) -> DataFrame:
        df = repartition_if_small(self.tables[feed]).filter(
            ~is_marked_duplicate(self.rules)
        )
        return standardize(df, self.sites, self.rules)
