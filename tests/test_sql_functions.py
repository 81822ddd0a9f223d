"""Tests for the registered SQL functions, called from a SQL-only session."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyfork.cli import main
from tallyfork.plans.ledger import Ledger
from tallyfork.reports.analysts import PRODUCT_DEMAND_SQL, run_sql, sql_product_demand
from tallyfork.rules import Rules
from tallyfork.sources.results import Results
from tallyfork.sql_functions import register_functions
from tests.support import (
    LOCATION_ALIASES,
    DEFAULT_ORDER_HEADER,
    get_final_plan,
    order,
    count_row_occurrences,
    write_tables,
)


@pytest.fixture(scope="module")
def analyst(spark, awkward_dir) -> SparkSession:
    session = spark.newSession()
    register_functions(session, Ledger.open(session, awkward_dir))
    return session


def test_table_function_filters_by_date_range(analyst):
    query = "SELECT DISTINCT order_placed_date FROM clean_orders(DATE '2023-01-01', last_day => DATE '2023-03-12')"
    assert sorted(analyst.sql(query).collect()) == [
        (date(2023, 1, 1),),
        (date(2023, 3, 12),),
    ]


def test_lateral_unpack_basket_matches_basket_lines(analyst):
    columns = (
        "primary_key, line.line_pos, line.product_plu, line.product_name, line.quantity"
    )
    lateral_query = f"SELECT {columns} FROM clean_orders() o, LATERAL unpack_basket(o.product_plu, o.product_name) line"
    expected_df = analyst.sql(f"SELECT {columns} FROM basket_lines() line")
    assert count_row_occurrences(
        analyst.sql(lateral_query).toArrow()
    ) == count_row_occurrences(expected_df.toArrow())


def test_exploding_basket_array_matches_basket_lines_without_shuffle(analyst):
    def explode_baskets(table: str) -> DataFrame:
        baskets_query = f"SELECT primary_key, basket_array(product_plu, product_name) AS lines FROM {table}"
        return analyst.sql(f"SELECT primary_key, inline(lines) FROM ({baskets_query})")

    expected_df = analyst.sql(
        "SELECT primary_key, line_pos, product_plu, product_name, quantity FROM basket_lines()"
    )
    assert count_row_occurrences(
        explode_baskets("clean_orders()").toArrow()
    ) == count_row_occurrences(expected_df.toArrow())
    subquery = "(SELECT id AS primary_key, 'P-1: ' || id AS product_plu, id || ' Taco' AS product_name FROM range(3))"
    assert "Exchange" not in get_final_plan(explode_baskets(subquery))


def test_scalar_functions_match_job_cleaning_logic(analyst):
    # Synthetic values that reproduce the data quality issues found in exports.
    cases = {
        "repaired_order_id('1.23E+05')": "#123E3",
        "status_label('re-routed_TWICE')": "Re-Routed Twice",
        "alias_spelling('\\tKöln Süd\xa0')": "Koln Sud",
        "clean_product_codes(NULL)": "",
        "clean_product_names('1 Käse, 1 KÃ¤se, 2 Cola 0,5l ')": "1 Cheese, 1 Käse, 2 Cola 0.5l",
        "business_date(TIMESTAMP_NTZ '2023-06-30 22:30:00')": date(2023, 7, 1),
        "cents_to_units(100.5)": Decimal("1.00"),
    }
    assert list(analyst.sql(f"SELECT {', '.join(cases)}").first()) == list(
        cases.values()
    )


def test_product_demand_plan_has_no_python_udfs_or_nested_loop_joins(analyst):
    plan = get_final_plan(analyst.sql(PRODUCT_DEMAND_SQL))
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_sql_functions_use_configured_rules(spark):
    ledger = Ledger({}, Rules(phrase_rewrites=(("chef's", "house\\"),)))
    assert (
        run_sql(
            spark.newSession(), ledger, "SELECT clean_product_names('chef\\'s')"
        ).first()[0]
        == "house\\"
    )


def test_cli_runs_query_file(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, order_feed=[order()], location_aliases=LOCATION_ALIASES
    )
    results = Results(spark)
    (tmp_path / "tacos.sql").write_text(
        "SELECT location, product_name FROM basket_lines();\n"
    )
    main(
        [
            "sql",
            str(tmp_path / "tacos.sql"),
            "--data",
            data_dir,
            "--output",
            results.folder,
        ]
    )
    assert results.read("queries/tacos").collect() == [("Cologne South", "Taco")]


def test_product_demand_worked_example(spark, tmp_path):
    next_week = {
        "created_time_utc": DEFAULT_ORDER_HEADER["created_time_utc"].replace(
            month=7, day=8, hour=10
        )
    }
    feed = [order("P-1: 2, P-1: 0.5, ?: 1", "2 Taco, 1 Taco, 1 Fork")] * 2 + [
        order("P-1: x", order_id="8")
    ]
    feed += [order(None, None, **next_week), order(order_id="9", is_test_order=True)]
    demand_df = sql_product_demand(
        spark,
        write_tables(tmp_path, order_feed=feed, location_aliases=LOCATION_ALIASES),
    )
    assert demand_df.collect() == [("Cologne South", 6, 0, "P-1", 2, 2.5, 2, 1.25)]
