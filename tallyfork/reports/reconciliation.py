"""Reports that reconcile row counts and amounts between the source feeds and the fact tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfork.functions.labels import status_rank
from tallyfork.functions.money import zero_if_null, sum_where
from tallyfork.functions.times import order_month
from tallyfork.operators import audits
from tallyfork.operators.baskets import (
    has_basket,
    filter_reporting_period,
    explode_baskets,
)
from tallyfork.operators.catalog import enrich_with_catalog
from tallyfork.operators.hot_keys import prepare_for_skew_join
from tallyfork.operators.items import SNAPSHOT_KEY, join_on_snapshot
from tallyfork.operators.line_runs import weighted_by_copies
from tallyfork.operators.modifiers import fold_sizes_with_lineage
from tallyfork.operators.pricing import (
    count_prices,
    match_prices_to_orders,
    get_modal_prices,
)
from tallyfork.operators.sizing import repartition_if_small
from tallyfork.operators.snapshots import best_snapshot_agg
from tallyfork.operators.standardize import (
    flag_excluded,
    is_marked_duplicate,
    standardize,
)
from tallyfork.plans.catalog import open_reporting_ledger
from tallyfork.plans.ledger import Ledger, repartition_by_alternate_key
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import CLEAN_ORDERS, MONEY, cast_to_doubles
from tallyfork.sources.results import Results
from tallyfork.sources.scratch import materialize

_ITEM_KEY = ["primary_key_alt", "product_ref"]
_ITEM_KEY_SQL = "concat(primary_key_alt, ' ', product_ref) AS primary_key_item"


def order_row_accounting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count raw order rows and sum their subtotals by month and outcome: kept, superseded or a drop reason.

    Dropped rows are saved to dropped_order_rows, with the reason in the `fate` column.
    """
    ledger = Ledger.open(spark, data_dir, rules)
    standardized = standardize(
        repartition_if_small(ledger.tables["order_feed"]), ledger.sites, rules
    )
    drop_reason = (
        F.when(is_marked_duplicate(rules), "duplicate_status")
        .when(F.col("is_excluded"), "excluded")
        .when(F.col("order_id").isNull(), "missing_id")
        .when(F.col("location").isNull(), "unmapped_location")
    )
    flagged_rows = flag_excluded(
        standardized, ledger.tables["order_exclusions"]
    ).withColumn("fate", drop_reason)
    dropped_rows = flagged_rows.filter("fate IS NOT NULL").selectExpr(
        "fate", "location_name", *CLEAN_ORDERS, "exported_at"
    )
    Results(spark, output_dir).save("dropped_order_rows", dropped_rows)

    # Deduplication keeps one row per valid order; the order's other rows count as superseded.
    unpivot_outcomes_sql = """
        stack(2, coalesce(fate, 'kept'), IF(fate IS NULL, 1L, all_rows), IF(fate IS NULL, booked_money, all_money),
                 'superseded', IF(fate IS NULL, all_rows - 1, 0L), CAST(all_money - booked_money AS decimal(28,2)))
        AS (fate, row_count, sub_total)
    """
    return (
        flagged_rows.withColumn(
            "status_rank", status_rank(F.col("order_status"), rules)
        )
        .groupBy("primary_key", order_month(), "fate")
        .agg(
            F.count("*").alias("all_rows"),
            sum_where("gross_aov").alias("all_money"),
            zero_if_null(best_snapshot_agg("gross_aov")["gross_aov"]).alias(
                "booked_money"
            ),
        )
        .selectExpr("order_month", unpivot_outcomes_sql)
        .filter("row_count > 0")
        .groupBy("order_month", "fate")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("sub_total").cast("double").alias("sub_total"),
        )
    )


def revenue_bridge(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Sum monthly revenue after each pipeline stage, from order subtotals to classified revenue."""
    ledger = open_reporting_ledger(spark, catalog_dir, data_dir, rules)
    lines = enrich_with_catalog(
        fold_sizes_with_lineage(ledger.books.balanced, rules),
        ledger.tables["item_catalog"],
    )
    cost_before_folding = weighted_by_copies("cost_before")
    revenue = F.when(F.col("stays"), weighted_by_copies("total_item_cost"))
    is_mapped = F.col("product_name").isNotNull() | F.lit(rules.keep_unmapped_products)
    stages = [
        filter_reporting_period(ledger.orders, rules).select(
            order_month(),
            F.col("gross_aov").alias("subtotals"),
            F.when(~has_basket(), F.col("gross_aov")).alias("blank_baskets"),
        ),
        lines.select(
            order_month(),
            F.when(~F.col("is_balancing"), cost_before_folding).alias("priced"),
            cost_before_folding.alias("balanced"),
            revenue.alias("folded"),
            F.when(is_mapped, revenue).alias("mapped"),
            F.when(
                is_mapped & F.col("rev_share").isin(*rules.revenue_classes), revenue
            ).alias("classified"),
        ),
    ]
    amounts = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stages)
    amount_columns = amounts.columns[1:]
    return (
        amounts.groupBy("order_month")
        .agg(*(sum_where(name).alias(name) for name in amount_columns))
        .selectExpr(
            "order_month",
            *cast_to_doubles(*amount_columns),
            "double(subtotals - classified) AS leakage",
        )
    )


def audit_scorecard(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize how many orders reconcile with the item feed per site and month."""
    finding = F.col("aov_check")
    return (
        _orders_with_audit_findings(Ledger.open(spark, data_dir, rules))
        .groupBy("location", order_month())
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(finding == audits.OK).alias("ok_orders"),
            F.count_if(finding == audits.MULTIPLE_ENTRIES).alias(
                "multiple_entry_orders"
            ),
            F.count_if(finding == audits.PRICE_DISCREPANCIES).alias(
                "discrepant_orders"
            ),
            F.count_if(finding.isNull()).alias("unaudited_orders"),
            sum_where(F.abs("price_difference"))
            .cast("double")
            .alias("absolute_difference"),
        )
        .withColumn("ok_share", F.expr("ok_orders / order_count"))
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    per_stratum: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample orders that failed the audit for manual review, stratified by site and finding, with sample weights.

    Orders are ranked by a seeded hash of their key, so sampling is reproducible and uniform within each stratum.
    Each task keeps only its local top rows, so a large stratum is never shuffled in full to a single partition.
    """
    stratum_keys = ["location", "aov_check"]
    flagged_orders = _orders_with_audit_findings(
        Ledger.open(spark, data_dir, rules)
    ).filter(F.col("aov_check") != audits.OK)
    population = materialize(
        flagged_orders.select("primary_key", *stratum_keys, "price_difference"),
        "suspect-orders",
    )
    sampling_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), "primary_key"), "primary_key"
    )
    return (
        population.withColumn("draw", F.row_number().over(sampling_window))
        .filter(F.col("draw") <= per_stratum)
        .join(
            population.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_size")),
            stratum_keys,
        )
        .selectExpr(
            "primary_key",
            *stratum_keys,
            f"CAST(price_difference AS {MONEY}) AS price_difference",
            "stratum_size",
            f"stratum_size / least(stratum_size, {per_stratum}) AS sample_weight",
        )
    )


def reconcile_basket_lines(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare basket lines with item feed rows per order and product, and return the mismatches."""
    ledger = Ledger.open(spark, data_dir, rules)
    orders = repartition_by_alternate_key(ledger.orders)
    join_keys = [*_ITEM_KEY, "primary_key"]
    basket_totals = (
        explode_baskets(orders, rules)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("basket_rows"),
            F.sum("quantity").alias("basket_quantity"),
        )
        .filter("product_ref IS NOT NULL")
    )
    item_feed_totals = (
        join_on_snapshot(
            repartition_by_alternate_key(ledger.prices),
            orders.select(*SNAPSHOT_KEY, "primary_key"),
        )
        .groupBy(*join_keys)
        .agg(
            F.sum("copies").alias("item_rows"),
            F.sum(weighted_by_copies("item_quantity")).alias("item_quantity"),
        )
    )
    finding_sql = """
        CASE WHEN item_rows = 0 THEN 'no_item_row'
             WHEN basket_rows = 0 THEN 'no_basket_line'
             WHEN basket_rows <> item_rows THEN 'row_count_differs'
             WHEN basket_quantity <> item_quantity THEN 'quantity_differs' END AS finding
    """
    count_columns = ("basket_rows", "item_rows")
    quantity_columns = ("basket_quantity", "item_quantity")
    return (
        basket_totals.join(item_feed_totals, join_keys, "full")
        .withColumns(
            {name: zero_if_null(name) for name in (*count_columns, *quantity_columns)}
        )
        .selectExpr(
            "primary_key",
            _ITEM_KEY_SQL,
            *count_columns,
            *cast_to_doubles(*quantity_columns),
            finding_sql,
        )
        .filter("finding IS NOT NULL")
    )


def price_fanout_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the item keys that fan out in the pricing join. Both sides are pre-aggregated to avoid fan-out here."""
    ledger = Ledger.open(spark, data_dir, rules)
    orders = repartition_by_alternate_key(ledger.orders)
    line_totals = (
        explode_baskets(filter_reporting_period(orders, rules), rules)
        .groupBy(*_ITEM_KEY)
        .agg(F.count("*").alias("line_count"), sum_where("quantity").alias("quantity"))
    )
    duplicate_items = (
        match_prices_to_orders(repartition_by_alternate_key(ledger.prices), orders)
        .groupBy(*_ITEM_KEY)
        .agg(
            F.sum("copies").alias("item_rows"),
            F.count_distinct("item_price").alias("distinct_prices"),
            sum_where(weighted_by_copies("item_price")).alias("price_sum"),
        )
        .filter("item_rows > 1")
    )
    return line_totals.join(duplicate_items, _ITEM_KEY).selectExpr(
        _ITEM_KEY_SQL,
        "line_count",
        "item_rows",
        "line_count * (item_rows - 1) AS surplus_rows",
        "distinct_prices",
        "double(quantity * price_sum) AS priced_total",
    )


def estimate_missing_prices(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Impute missing line prices from the latest daily modal price per site and product, as of the order date.

    The as-of lookup runs over daily aggregates, so window size depends on the number of days, not on sales volume.
    """
    ledger = Ledger.open(spark, data_dir, rules)
    product_day_keys = ["location", "product_plu", "order_placed_date"]
    orders = materialize(
        ledger.order_columns(*SNAPSHOT_KEY, *product_day_keys, "product_name"), "orders"
    )
    price_counts = count_prices(
        ledger.prepared_items,
        "primary_key",
        *product_day_keys,
        only=ledger.keys_with_copies,
    )
    price_counts = ledger.without_excluded(price_counts).drop("primary_key")
    orders, price_counts = (
        repartition_by_alternate_key(df, ledger.tasks) for df in (orders, price_counts)
    )
    charged_prices = materialize(
        match_prices_to_orders(price_counts, orders), "charged-prices"
    )
    lines = explode_baskets(filter_reporting_period(orders, rules), rules).filter(
        F.col("product_plu") != rules.missing_code
    )
    unpriced_lines = lines.join(
        repartition_by_alternate_key(charged_prices, ledger.tasks).hint("merge"),
        _ITEM_KEY,
        "left_anti",
    )
    unpriced_lines = materialize(
        unpriced_lines.select("primary_key", "line_pos", "quantity", *product_day_keys),
        "unpriced-lines",
    )

    daily_prices = get_modal_prices(
        charged_prices, product_day_keys, F.col("copies")
    ).select(
        *product_day_keys,
        F.expr(
            "struct(order_placed_date AS price_date, item_price AS estimated_price) AS evidence"
        ),
    )
    as_of_window = Window.partitionBy("location", "product_plu").orderBy(
        "order_placed_date"
    )
    estimates = (
        daily_prices.unionByName(
            unpriced_lines.select(*product_day_keys).distinct(),
            allowMissingColumns=True,
        )
        .withColumn("latest", F.max("evidence").over(as_of_window))
        .filter("evidence IS NULL")
    )
    return unpriced_lines.join(
        prepare_for_skew_join(estimates), product_day_keys
    ).selectExpr(
        "primary_key",
        "line_pos",
        "location",
        "product_plu",
        "latest.*",
        "double(latest.estimated_price * quantity) AS estimated_total",
    )


def _orders_with_audit_findings(ledger: Ledger) -> DataFrame:
    """Return every ledger order with its site, date and totals audit finding, if any."""
    orders = ledger.order_columns(*SNAPSHOT_KEY, "location", "order_placed_date")
    findings = audits.check_totals(audits.totals_by_order(ledger.item_totals, orders))
    return orders.join(
        findings.select("primary_key", "aov_check", "price_difference"),
        "primary_key",
        "left",
    )
