"""Reports written in pure Spark SQL using the functions from `sql_functions`."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from tallyfork.plans.ledger import Ledger
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.sql_functions import STAGES, register_functions

PRODUCT_DEMAND_SQL = """
    WITH trading_days AS (
        SELECT location, weekday, count(DISTINCT order_placed_date) AS trading_days
        FROM clean_orders(), LATERAL weekly_slot(order_placed_date, order_placed_time)
        WHERE is_sale(order_status, is_test_order, order_placed_date)
        GROUP BY ALL),
    demand AS (
        SELECT location, weekday, order_hour, product_plu,
               count(DISTINCT primary_key) AS order_count, double(zeroifnull(sum(quantity))) AS quantity
        FROM basket_lines(), LATERAL weekly_slot(order_placed_date, order_placed_time)
        WHERE is_sale(order_status, is_test_order, order_placed_date) AND has_code(product_plu)
        GROUP BY ALL)
    SELECT *, quantity / trading_days AS mean_quantity
    FROM demand JOIN trading_days USING (location, weekday)
"""
# Functions are shared across a session and bound when a query is analyzed, so registration and analysis must be atomic.
_SESSION_LOCK = threading.Lock()


def sql_product_demand(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute demand by site, product, weekday and hour using plain SQL.

    mean_quantity is the average quantity the site sells in that hour across trading days with that weekday.
    The library's SQL functions remain registered in the session afterwards.
    """
    return run_sql(spark, Ledger.open(spark, data_dir, rules), PRODUCT_DEMAND_SQL)


def run_sql(spark: SparkSession, ledger: Ledger, query: str) -> DataFrame:
    """Run a query that uses the library's SQL functions. Input tables are only needed for the stages it references."""
    with _SESSION_LOCK:
        register_functions(
            spark, ledger, [name for name in STAGES if name in query.lower()]
        )
        return spark.sql(query)
