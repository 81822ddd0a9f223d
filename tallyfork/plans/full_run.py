"""End-to-end pipeline that builds the facts, audits and next catalog version from the CSV exports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork import schemas
from tallyfork.functions.money import sum_where
from tallyfork.operators import audits
from tallyfork.operators.baskets import explode_baskets
from tallyfork.operators.catalog import (
    deduplicate_catalog,
    enrich_with_catalog,
    add_pending_entries,
)
from tallyfork.operators.facts import to_exact_decimal, aggregate_orders
from tallyfork.operators.items import match_items_to_orders
from tallyfork.operators.pricing import count_prices
from tallyfork.operators.sequencing import CHRONOLOGICAL_ORDER
from tallyfork.parallel import together
from tallyfork.plans.aliases import with_adopted_aliases
from tallyfork.plans.catalog import sync_catalog
from tallyfork.plans.facts import ITEM_FACT_SORT_ORDER
from tallyfork.plans.ledger import (
    Books,
    Ledger,
    item_fact_from_folded_lines,
    build_line_table,
)
from tallyfork.plans.loading import (
    export_folders,
    has_archive,
    read_raw_table,
    store_raw_table,
)
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import conform_to_schema
from tallyfork.sources.csv_files import csv_writer, sort_for_write
from tallyfork.sources.exports import ITEM_EXPORTS, ORDER_EXPORTS, ExportFeed
from tallyfork.sources.lookups import lookup_csv_writer
from tallyfork.sources.results import Results

# Maps each output in the run summary to the column summed for its control total.
CONTROL_TOTAL_COLUMNS = {
    "clean_orders": "gross_aov",
    "clean_items": "total_item_cost",
    "audit_orphan_items": "total_item_cost",
    "multiple_entries": "price_difference",
    "price_discrepancies": "price_difference",
    "basket_lines": "quantity",
    "priced_lines": "total_item_cost",
    "balanced_lines": "total_item_cost",
    "cataloged_lines": "total_item_cost",
    "item_fact": "total_item_cost",
    "order_fact": "gross_aov",
    "extend_catalog": "price",
}
_ITEM_ROW_COLUMNS = (
    *(name for name in schemas.CLEAN_ITEMS if name != "matched_primary_key"),
    "product_ref",
)


def run_exports_to_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full pipeline from the export folders, and return each output's row count and control total.

    A run writes to `run-<number>` and is complete once its run_summary is published. Rerunning after an
    interruption skips completed outputs; rerunning after a completed run starts a new one on the current
    exports. The facts use starting_catalog, a snapshot of the published catalog taken when the run first
    read it. New products are added to the next catalog version, which is also written to item_catalog_csv
    for the bookkeepers to fill in.
    """
    results = Results(spark, output_dir)
    return finish_run(start_or_resume_run(data_dir, results, rules), results)


def start_or_resume_run(data_dir: str, results: Results, rules: Rules) -> Run:
    """Resume the output folder's incomplete run, or start a new one, and write any missing outputs."""
    spark = results.spark
    run = Run(
        Results(
            spark, f"{results.folder}/run-{results.next_version('run_summary'):06d}"
        )
    )
    exports_dir = run.exports_folder(data_dir)
    ledger = with_adopted_aliases(Ledger.open(spark, data_dir, rules), results)
    _, hot_keys, _ = run.together(
        partial(_write_clean_orders, run, ledger, exports_dir),
        partial(_write_clean_items, run, ledger, exports_dir),
        lambda: run.table("starting_catalog", sync_catalog(data_dir, results)),
    )
    run.together(
        partial(_write_audits, run, hot_keys),
        partial(_write_book_stages, run, results, rules),
    )
    return run


def finish_run(run: Run, results: Results) -> DataFrame:
    """Publish the run summary, which marks the run as complete."""
    return results.save("run_summary", _build_run_summary(run))


class Run:
    """The checkpointed outputs of one run. Each is written unless already complete, then read back."""

    def __init__(self, results: Results) -> None:
        self.results = results
        self.together = partial(together, results.spark)
        self._stored: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._stored[name]

    def exports_folder(self, data_dir: str) -> str:
        """Return the run's exports folder. An archive is restored only once, so a restart reads the same files."""
        if not has_archive(data_dir, self.results.spark):
            return data_dir
        if "exports" not in self.results:
            self.results.publish_files(
                "exports", partial(export_folders, data_dir, self.results.spark)
            )
        return self.results.path("exports")

    def raw_table(self, exports_dir: str, feed: ExportFeed) -> DataFrame:
        """Return a feed's parseable records, ingesting the exports first if needed."""
        if f"raw_{feed.name}" in self.results:
            return read_raw_table(feed, self.results)
        return store_raw_table(exports_dir, feed, self.results)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as a Parquet table unless it already exists, and return the stored table."""
        is_complete = name in self.results
        self._stored[name] = (
            self.results.read(name, dict(df.dtypes))
            if is_complete
            else self.results.save(name, df)
        )
        return self[name]

    def report(self, name: str, df: DataFrame) -> None:
        """Write `df` as a CSV report unless it already exists."""
        if name not in self.results:
            self.results.publish(name, csv_writer(df))
        self._stored[name] = self.results.read_csv(name, dict(df.dtypes))


def _write_clean_orders(run: Run, lookups: Ledger, exports_dir: str) -> None:
    ledger = lookups.with_tables(order_feed=run.raw_table(exports_dir, ORDER_EXPORTS))
    run.together(
        partial(
            run.table,
            "clean_orders",
            conform_to_schema(ledger.orders, schemas.CLEAN_ORDERS),
        ),
        partial(run.table, "unmapped_orders", ledger.unmapped_snapshots),
    )


def _write_clean_items(run: Run, lookups: Ledger, exports_dir: str) -> list[str]:
    """Write the item rows and return their hot keys."""
    ledger = lookups.with_tables(item_feed=run.raw_table(exports_dir, ITEM_EXPORTS))
    write_item_rows = partial(
        run.table, "item_rows", ledger.item_rows.selectExpr(*_ITEM_ROW_COLUMNS)
    )
    return run.together(lambda: ledger.hot_keys, write_item_rows)[0]


def _write_audits(run: Run, hot_keys: list[str]) -> None:
    orders = run["clean_orders"]
    items = run["item_rows"]

    def audit_totals() -> None:
        checked_totals = audits.check_totals(
            audits.totals_by_order(audits.totals_by_snapshot(items), orders)
        )
        reports = audits.build_totals_reports(
            run.table(
                "totals_audit", conform_to_schema(checked_totals, schemas.TOTALS_AUDIT)
            )
        )
        run.together(*(partial(run.report, name, df) for name, df in reports.items()))

    run.together(
        audit_totals,
        partial(
            run.table,
            "clean_items",
            conform_to_schema(
                match_items_to_orders(items, orders, hot_keys), schemas.CLEAN_ITEMS
            ),
        ),
        partial(
            run.report,
            "audit_orphan_items",
            audits.find_orphan_items(items, orders, hot_keys),
        ),
    )


def _write_book_stages(run: Run, published: Results, rules: Rules) -> None:
    """Write the line stages, facts and catalog, materializing the balanced and folded lines once for reuse."""
    orders = run["clean_orders"]
    catalog = run["starting_catalog"]
    balanced_lines = run.table(
        "balanced_runs",
        Books.from_prices(orders, count_prices(run["item_rows"]), rules).balanced,
    )
    books = Books.from_balanced(orders, balanced_lines, rules)

    def write_enriched_outputs() -> None:
        folded_lines = run.table(
            "folded_runs", books.folded.select(*schemas.FOLDED_LINES, "copies")
        )
        enriched_lines = enrich_with_catalog(folded_lines, catalog)
        run.together(
            partial(
                _write_facts,
                run,
                item_fact_from_folded_lines(folded_lines, orders, catalog, rules),
                rules,
            ),
            partial(
                _publish_catalog,
                run,
                published,
                add_pending_entries(catalog, enriched_lines),
            ),
            partial(
                run.table,
                "cataloged_lines",
                build_line_table(enriched_lines, schemas.CATALOGED_LINES),
            ),
        )

    run.together(
        write_enriched_outputs,
        partial(
            run.table,
            "basket_lines",
            conform_to_schema(explode_baskets(orders, rules), schemas.BASKET_LINES),
        ),
        partial(
            run.table,
            "priced_lines",
            build_line_table(books.priced, schemas.PRICED_LINES),
        ),
        partial(
            run.table,
            "balanced_lines",
            build_line_table(balanced_lines, schemas.BALANCED_LINES),
        ),
    )


def _write_facts(run: Run, exact_item_fact: DataFrame, rules: Rules) -> None:
    products = run.table("product_sums", exact_item_fact)
    order_fact = conform_to_schema(
        aggregate_orders(products, rules),
        schemas.order_fact_columns(rules.revenue_columns),
    )

    def write_fact(name: str, fact_df: DataFrame, sort_columns: Sequence[str]) -> None:
        run.report(
            f"{name}_csv", sort_for_write(run.table(name, fact_df), sort_columns)
        )

    run.together(
        partial(write_fact, "order_fact", order_fact, CHRONOLOGICAL_ORDER),
        partial(
            write_fact,
            "item_fact",
            conform_to_schema(products, schemas.ITEM_FACT),
            ITEM_FACT_SORT_ORDER,
        ),
    )


def _publish_catalog(run: Run, published: Results, extended: DataFrame) -> None:
    """Merge new products into the latest catalog, which may have been edited while the run was interrupted."""
    new_products = (
        run.table("extend_catalog", extended).filter("is_new").select(*schemas.CATALOG)
    )
    if "item_catalog_csv" not in run.results:
        merged_catalog = deduplicate_catalog(
            published.read("item_catalog", schemas.CATALOG).unionByName(new_products)
        )
        sorted_catalog = sort_for_write(
            published.save("item_catalog", merged_catalog), list(schemas.CATALOG_KEY)
        )
        run.results.publish(
            "item_catalog_csv", lookup_csv_writer(sorted_catalog, "item_catalog")
        )


def _build_run_summary(run: Run) -> DataFrame:
    """Compute row counts and control totals, aggregating each output separately so empty ones still get a row."""
    totals = (
        run[name].agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            sum_where(to_exact_decimal(column)).cast("double").alias("control_total"),
        )
        for name, column in CONTROL_TOTAL_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, totals)
