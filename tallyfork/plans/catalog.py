"""Jobs that publish new versions of the product catalog.

Each output folder has one catalog, item_catalog, initialized from the data folder's catalog. Every job that writes
to that output folder starts from the latest version and merges in any changes made in the data folder since.
Read-only jobs take the output folder as `catalog_dir`.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.functions.money import sum_where
from tallyfork.operators import catalog
from tallyfork.operators.facts import ORDER_KEYS, SUMMED_COLUMNS
from tallyfork.operators.line_runs import weighted_by_copies
from tallyfork.parallel import together
from tallyfork.plans.aliases import with_adopted_aliases
from tallyfork.plans.ledger import Books, Ledger, item_fact_from_folded_lines
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import (
    CATALOG,
    CATALOG_ATTRIBUTES,
    CATALOG_KEY,
    ITEM_FACT,
    conform_to_schema,
)
from tallyfork.sources.results import Results
from tallyfork.sources.scratch import materialize
from tallyfork.sources.tables import open_tables


def extend_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish a new item_catalog version with a blank entry for each sold product missing from the catalog."""
    results = Results(spark, output_dir)
    current_catalog = sync_catalog(data_dir, results)
    enriched_lines = with_adopted_aliases(
        Ledger.open(spark, data_dir, rules), results
    ).books.cataloged(current_catalog)
    return results.save(
        "item_catalog", catalog.add_pending_entries(current_catalog, enriched_lines)
    )


def apply_catalog_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a new item_catalog version with each product's latest insert, update or delete applied."""
    results = Results(spark, output_dir)
    edits = open_tables(spark, data_dir)["catalog_edits"]
    return results.save(
        "item_catalog", catalog.edited_catalog(sync_catalog(data_dir, results), edits)
    )


def run_catalog_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the item fact and add unknown products as pending, both before and after applying the catalog edits.

    Returns each product's state (absent, pending or filled) in the four catalog versions involved, its final
    attributes, and the revenue it contributed to the first and second item fact.
    The lines don't depend on the catalog, so they are priced and aggregated by product once for both passes.
    """
    results = Results(spark, output_dir)
    ledger = with_adopted_aliases(Ledger.open(spark, data_dir, rules), results)
    orders = materialize(ledger.orders, "orders")
    folded_lines = Books.from_prices(orders, ledger.prices, rules, ledger.tasks).folded
    lines = materialize(
        folded_lines.select(*ORDER_KEYS, *CATALOG_KEY, *SUMMED_COLUMNS, "copies"),
        "lines",
    )
    revenue = F.sum(weighted_by_copies("total_item_cost")).alias("revenue")
    sales = materialize(lines.groupBy(*CATALOG_KEY).agg(revenue), "product-sales")

    def publish_fact_and_catalog() -> list[DataFrame]:
        current = sync_catalog(data_dir, results)
        with_pending = catalog.add_pending_entries(
            current, catalog.enrich_with_catalog(sales, current)
        )
        _, extended = together(
            spark,
            partial(
                results.save,
                "item_fact",
                conform_to_schema(
                    item_fact_from_folded_lines(lines, orders, current, rules),
                    ITEM_FACT,
                ),
            ),
            partial(results.save, "item_catalog", with_pending),
        )
        return [current, extended]

    versions = publish_fact_and_catalog()
    apply_catalog_edits(spark, data_dir, results.folder)
    return _product_states_by_version(versions + publish_fact_and_catalog(), sales)


def catalog_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write catalog_history: every version of each product's entry with its validity period (SCD Type 2)."""
    tables = open_tables(spark, data_dir)
    history = catalog.build_catalog_history(
        tables["item_catalog"], tables["catalog_edits"]
    )
    return Results(spark, output_dir).save("catalog_history", history)


def sync_catalog(data_dir: str, results: Results) -> DataFrame:
    """Publish any changes from the data folder's catalog, then return the latest catalog, pinned to that version."""
    source_catalog = open_tables(results.spark, data_dir)["item_catalog"]
    if "item_catalog" not in results:
        results.save("item_catalog", source_catalog)
    elif not (
        changes := _diff_against_initial_catalog(source_catalog, results)
    ).isEmpty():
        results.save(
            "item_catalog",
            catalog.apply_catalog_changes(
                results.read("item_catalog", CATALOG), changes
            ),
        )
        # If the job fails between these writes, a retry reapplies the same changes, which is idempotent.
        results.save("delivered_catalog", source_catalog)
    return results.read("item_catalog", CATALOG)


def open_ledger(data_dir: str, results: Results, rules: Rules) -> Ledger:
    """Open a ledger with the adopted aliases and the catalog `sync_catalog` would return, without publishing."""
    ledger = with_adopted_aliases(Ledger.open(results.spark, data_dir, rules), results)
    if "item_catalog" not in results:
        return ledger
    changes = _diff_against_initial_catalog(ledger.tables["item_catalog"], results)
    merged_catalog = catalog.apply_catalog_changes(
        results.read("item_catalog", CATALOG), changes
    )
    return ledger.with_tables(item_catalog=materialize(merged_catalog, "catalog"))


def open_reporting_ledger(
    spark: SparkSession, catalog_dir: str | None, data_dir: str, rules: Rules
) -> Ledger:
    """Open a ledger consistent with the facts in output folder `catalog_dir`, or with the data folder if None."""
    if catalog_dir is None:
        return Ledger.open(spark, data_dir, rules)
    return open_ledger(data_dir, Results(spark, catalog_dir), rules)


def _diff_against_initial_catalog(
    source_catalog: DataFrame, results: Results
) -> DataFrame:
    if "delivered_catalog" in results:
        return catalog.diff_catalogs(
            results.read("delivered_catalog", CATALOG), source_catalog
        )
    return catalog.diff_catalogs(
        results.read("item_catalog", CATALOG, version=0), source_catalog
    )


def _product_states_by_version(
    versions: list[DataFrame], sales: DataFrame
) -> DataFrame:
    def entry_at(version: int) -> Column:
        return F.max(F.when(F.col("version") == version, F.struct(*CATALOG_ATTRIBUTES)))

    def state_at(version: int) -> Column:
        is_filled = entry_at(version)["cleaned_name"].isNotNull()
        return (
            F.when(is_filled, "filled")
            .when(entry_at(version).isNotNull(), "pending")
            .otherwise("absent")
        )

    def revenue_at(version: int) -> Column:
        return (
            F.when(state_at(version) == "filled", sum_where("revenue"))
            .otherwise(0)
            .cast("double")
        )

    versioned_dfs = [
        catalog.deduplicate_catalog(df).withColumn("version", F.lit(n))
        for n, df in enumerate(versions, 1)
    ]
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            [*versioned_dfs, sales],
        )
        .groupBy(*CATALOG_KEY)
        .agg(
            *(state_at(version).alias(f"state_{version}") for version in (1, 2, 3, 4)),
            *(entry_at(4)[name].alias(name) for name in CATALOG_ATTRIBUTES),
            revenue_at(1).alias("first_revenue"),
            revenue_at(3).alias("second_revenue"),
        )
    )
