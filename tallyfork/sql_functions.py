"""SQL interface to the library: pipeline stages as table functions and cleaning rules as scalar functions.

    SELECT location, count(*) FROM clean_orders(first_day => DATE '2024-01-01') GROUP BY location
    SELECT line.* FROM my_baskets, LATERAL unpack_basket(codes, names) AS line
    SELECT status_label(order_status), repaired_order_id(order_id) FROM my_export

All are SQL UDFs generated from the same expressions and plans that the jobs use. Spark optimizes them together with
the calling query, they need no Python worker, and they can't drift from the jobs. Use DESCRIBE FUNCTION EXTENDED for
details on each one.

Spark plans a lateral call as a join back to the outer table. On large tables, avoid the shuffle like this instead:

    SELECT id, inline(lines) FROM (SELECT id, basket_array(codes, names) AS lines FROM my_baskets)
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork import schemas
from tallyfork.functions import keys, labels, money, times
from tallyfork.operators import baskets
from tallyfork.operators.snapshots import is_completed_sale
from tallyfork.plans.ledger import Ledger
from tallyfork.rules import Rules
from tallyfork.schemas import (
    MONEY,
    TIMESTAMP,
    ColumnTypes,
    conform_to_schema,
    to_ddl,
    empty_dataframe,
)

_ORDER_LINE_COLUMNS: ColumnTypes = {**schemas.CLEAN_ORDERS, **schemas.BASKET_LINES}
_WEEKLY_SLOT_SQL = """
    RETURNS TABLE (weekday INT, order_hour INT) COMMENT 'The weekday, from 1 for Monday, and the hour of an order'
    RETURN SELECT weekday(day) + 1, int(left(time_of_day, 2))
"""

# Maps each stage name to its description and a function that builds its DataFrame from a ledger.
STAGES: dict[str, tuple[str, Callable[[Ledger], DataFrame]]] = {
    "clean_orders": (
        "The booked snapshot of each order",
        lambda ledger: conform_to_schema(ledger.orders, schemas.CLEAN_ORDERS),
    ),
    "basket_lines": (
        "Each basket line with the columns of its order",
        lambda ledger: conform_to_schema(ledger.basket_lines, _ORDER_LINE_COLUMNS),
    ),
    "clean_items": (
        "The item rows of booked orders",
        lambda ledger: conform_to_schema(ledger.items, schemas.CLEAN_ITEMS),
    ),
    "item_fact": (
        "One row per order and product",
        lambda ledger: conform_to_schema(ledger.item_fact, schemas.ITEM_FACT),
    ),
    "order_fact": (
        "One row per order with its revenue by class",
        lambda ledger: conform_to_schema(
            ledger.order_fact, schemas.order_fact_columns(ledger.rules.revenue_columns)
        ),
    ),
}


def register_functions(
    spark: SparkSession, ledger: Ledger, stages: Collection[str] = tuple(STAGES)
) -> None:
    """Register temporary SQL functions over a ledger's tables and rules, replacing any existing definitions.

    Stage functions take an optional `first_day` and `last_day`. Passing either excludes orders with a null date.
    """
    for name, (comment, parameters, build_expression) in _build_scalar_functions(
        ledger.rules
    ).items():
        (body,) = _expressions_to_sql(
            spark, parameters, [build_expression(*map(F.col, parameters))]
        )
        _create_temp_function(
            spark, name, to_ddl(parameters), f"COMMENT '{comment}' RETURN {body}"
        )
    _define_unpack_basket(spark, ledger.rules)
    _create_temp_function(
        spark, "weekly_slot", "day DATE, time_of_day STRING", _WEEKLY_SLOT_SQL
    )
    for name in stages:
        comment, build_stage = STAGES[name]
        build_stage(ledger).createOrReplaceTempView(f"tallyfork_{name}")
        query = f"""
            SELECT * FROM tallyfork_{name}
            WHERE (first_day IS NULL OR order_placed_date >= first_day)
                AND (last_day IS NULL OR order_placed_date <= last_day)
        """
        date_range_parameters = (
            "first_day DATE DEFAULT NULL, last_day DATE DEFAULT NULL"
        )
        _create_temp_function(
            spark,
            name,
            date_range_parameters,
            f"RETURNS TABLE COMMENT '{comment}' RETURN {query}",
        )


def _build_scalar_functions(
    rules: Rules,
) -> dict[str, tuple[str, ColumnTypes, Callable[..., Column]]]:
    string_parameter = {"raw": "string"}
    return {
        "repaired_order_id": (
            "An exported order id as the books have it",
            string_parameter,
            keys.order_id,
        ),
        "status_label": (
            "An exported status as the books spell it",
            string_parameter,
            partial(labels.status_label, rules=rules),
        ),
        "alias_spelling": (
            "A site as the alias list knows it",
            string_parameter,
            partial(labels.folded_location, rules=rules),
        ),
        "clean_product_codes": (
            "Exported product codes, stripped and repaired",
            string_parameter,
            labels.product_codes,
        ),
        "clean_product_names": (
            "Exported product names, repaired and rewritten",
            string_parameter,
            partial(labels.product_names, rules=rules),
        ),
        "business_date": (
            "The local date of a UTC time",
            {"utc": TIMESTAMP},
            partial(times.local_date, zone=rules.time_zone),
        ),
        "has_code": (
            "Whether a line has a product code",
            {"code": "string"},
            lambda code: code != rules.missing_code,
        ),
        "is_sale": (
            "Whether a clean order is completed, dated and no test",
            {
                "order_status": "string",
                "is_test_order": "boolean",
                "order_placed_date": "date",
            },
            lambda *_: is_completed_sale(rules),
        ),
        "cents_to_units": (
            "A price in cents in whole currency units",
            {"cents": MONEY},
            money.cents_to_units,
        ),
    }


def _define_unpack_basket(spark: SparkSession, rules: Rules) -> None:
    parameters: ColumnTypes = {"product_plu": "string", "product_name": "string"}
    line_columns = baskets.line_values(rules)
    column_exprs = _expressions_to_sql(
        spark,
        {"offset": "int", "piece": "struct<code: string, name: string>"},
        line_columns.values(),
    )
    (has_basket,) = _expressions_to_sql(spark, parameters, [baskets.has_basket()])
    codes_sql, names_sql = (
        f"split({name}, '{baskets.LINE_SEPARATOR}')" for name in parameters
    )
    pairs_sql = f"arrays_zip({codes_sql}, {names_sql})::array<struct<code: string, name: string>>"
    is_paired = "piece.code IS NOT NULL AND piece.name IS NOT NULL"
    query = f"""
        SELECT {", ".join(f"{expr} AS line_{index}" for index, expr in enumerate(column_exprs))}
        FROM posexplode({pairs_sql}) AS (offset, piece)
        WHERE {has_basket} AND {is_paired}
    """
    line_ddl = to_ddl({name: schemas.BASKET_LINES[name] for name in line_columns})
    comment = "The lines of a basket, given its cleaned codes and names"
    _create_temp_function(
        spark,
        "unpack_basket",
        to_ddl(parameters),
        f"RETURNS TABLE ({line_ddl}) COMMENT '{comment}' RETURN {query}",
    )
    line_sql = (
        f"IF({is_paired}, struct({', '.join(column_exprs)})::struct<{line_ddl}>, NULL)"
    )
    line_array_sql = f"IF({has_basket}, array_compact(transform({pairs_sql}, (piece, offset) -> {line_sql})), array())"
    _create_temp_function(
        spark,
        "basket_array",
        to_ddl(parameters),
        f"COMMENT '{comment}, as an array' RETURN {line_array_sql}",
    )


def _create_temp_function(
    spark: SparkSession, name: str, parameters: str, definition: str
) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) {definition}")


def _expressions_to_sql(
    spark: SparkSession, input_schema: ColumnTypes, expressions: Iterable[Column]
) -> list[str]:
    """Resolve expressions against `input_schema` and return the SQL that Spark generates for each."""
    projected_df = empty_dataframe(spark, input_schema).select(
        *(expression.alias("result") for expression in expressions)
    )
    resolved = projected_df._jdf.queryExecution().analyzed().expressions()
    return [resolved.apply(index).child().sql() for index in range(resolved.size())]
