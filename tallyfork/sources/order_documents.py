"""Serialize and parse JSON order documents in the two layouts that partners use.

    1: {"primary_key": "…", "gross_aov": 9.50, "lines": [{"product_plu": "P-1", "product_name": "…", "quantity": 2}]}
    2: the same, but a line is {"product": {"product_plu": "P-1", "product_name": "…"}, "quantity": "2"}

Null fields are omitted. Documents are read as VARIANT values, so each is parsed once regardless of layout, new
fields don't break parsing, and decimals are never converted through a float.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.operators.json_fields import INVALID, count_fields, parse_json_strict
from tallyfork.schemas import MONEY, QUANTITY, ColumnTypes

FLAT, NESTED = 1, 2
DOCUMENT_LINES: ColumnTypes = {
    "layout": "int",
    "primary_key": "string",
    "gross_aov": MONEY,
    "line_pos": "int",
    "product_plu": "string",
    "product_name": "string",
    "quantity": QUANTITY,
}
_PRODUCT_COLUMNS = ("product_plu", "product_name")
# Expected JSON types for each field path, across both layouts.
_JSON_TYPES_BY_PATH = {
    "$": ["object"],
    "$.primary_key": ["string"],
    "$.gross_aov": ["number"],
    "$.lines": ["array"],
    "$.lines[]": ["object"],
    "$.lines[].quantity": ["number", "string"],
    "$.lines[].product": ["object"],
    **{
        f"{parent}.{name}": ["string"]
        for parent in ("$.lines[]", "$.lines[].product")
        for name in _PRODUCT_COLUMNS
    },
}


def serialize_documents(lines_df: DataFrame, layout: Column) -> DataFrame:
    """Serialize basket lines to one row per order: `primary_key`, `order_placed_date`, `gross_aov` and `document`.

    `layout` may reference the first three columns. Each `collect_list` group holds only one basket's lines.
    """

    def build_document(line_structs: Column) -> Column:
        return F.to_json(
            F.struct("primary_key", "gross_aov", line_structs.alias("lines")),
            {"ignoreNullFields": "true"},
        )

    def to_flat_line(line: Column) -> Column:
        return line.dropFields("line_pos")

    def to_nested_line(line: Column) -> Column:
        product = line.dropFields("line_pos", "quantity").alias("product")
        return F.struct(product, line.quantity.cast("string").alias("quantity"))

    basket = F.sort_array(
        F.collect_list(F.struct("line_pos", *_PRODUCT_COLUMNS, "quantity"))
    ).alias("basket")
    flat_json, nested_json = (
        build_document(F.transform("basket", format_line))
        for format_line in (to_flat_line, to_nested_line)
    )
    orders_df = lines_df.groupBy("primary_key", "order_placed_date", "gross_aov").agg(
        basket
    )
    return orders_df.withColumn(
        "document", F.when(layout == NESTED, nested_json).otherwise(flat_json)
    ).drop("basket")


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse each `document` into one DOCUMENT_LINES row per order line, inferring the layout from its content.

    An invalid document yields a single row with only `problem` and the raw `document`; both are null for valid rows.
    `problem` is 'invalid JSON', 'not an order' (missing primary key or lines array) or 'unreadable amount'.
    """
    document = F.col("document")
    order = F.col("order")
    line = F.col("line")
    parsed_df = documents_df.select(
        document, F.explode(F.array(parse_json_strict(document))).alias("order")
    )
    orders_df = parsed_df.select(
        document,
        order.isNotNull().alias("is_json"),
        _get_variant_field(order, "$.primary_key", "string").alias("primary_key"),
        _get_variant_field(order, "$.gross_aov", MONEY).alias("gross_aov"),
        _has_type_mismatch(order, "$.gross_aov", MONEY).alias("has_bad_total"),
        _get_variant_field(order, "$.lines", "array<variant>").alias("lines"),
    )
    has_bad_quantity = F.exists(
        "lines", lambda entry: _has_type_mismatch(entry, "$.quantity", QUANTITY)
    )
    rejection_reason = (
        F.when(~F.col("is_json"), "invalid JSON")
        .when(F.expr("primary_key IS NULL OR lines IS NULL"), "not an order")
        .when(F.col("has_bad_total") | has_bad_quantity, "unreadable amount")
    )
    is_nested = F.exists("lines", lambda entry: _has_variant_field(entry, "$.product"))
    is_valid = F.col("problem").isNull()
    validated_df = orders_df.withColumns(
        {
            "problem": rejection_reason,
            "layout": F.when(is_nested, NESTED).otherwise(FLAT),
        }
    )
    projected_df = validated_df.select(
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("layout", "primary_key", "gross_aov", "lines")
        ),
        "problem",
        F.when(~is_valid, document).alias("document"),
    )
    line_columns = {
        "line_pos": F.col("offset") + 1,
        **{
            name: F.coalesce(
                *(
                    _get_variant_field(line, f"{parent}.{name}", "string")
                    for parent in ("$.product", "$")
                )
            )
            for name in _PRODUCT_COLUMNS
        },
        "quantity": _get_variant_field(line, "$.quantity", QUANTITY),
    }
    lines_df = projected_df.select(
        "*", F.posexplode_outer("lines").alias("offset", "line")
    )
    return (
        lines_df.filter(~is_valid | F.col("offset").isNotNull())
        .withColumns(line_columns)
        .select(*DOCUMENT_LINES, "problem", "document")
    )


def describe_drift(documents_df: DataFrame, tracking_column: str) -> DataFrame:
    """Report schema drift: count `occurrences` of each JSON `path` and type (`kind`) and compare with the layouts.

    The loader ignores unknown fields, so a renamed field would only show up as nulls. Here its `finding` is
    'new field'; the other findings are 'expected', 'new kind' and 'invalid JSON'. `first_seen` and `last_seen` are
    the minimum and maximum of `tracking_column`, such as a date or file name column.
    """
    path, json_type = F.col("path"), F.col("kind")
    expected_types = F.create_map(
        *(F.lit(part) for entry in _JSON_TYPES_BY_PATH.items() for part in entry)
    )[path]
    finding = (
        F.when(json_type == INVALID, "invalid JSON")
        .when(expected_types.isNull(), "new field")
        .when(F.array_contains(expected_types, json_type), "expected")
        .otherwise("new kind")
    )
    seen_range_aggs = F.min(tracking_column).alias("first_seen"), F.max(
        tracking_column
    ).alias("last_seen")
    grouped_fields = count_fields(documents_df, [tracking_column]).groupBy(
        "path", "kind"
    )
    return grouped_fields.agg(
        F.sum("occurrences").alias("occurrences"), *seen_range_aggs
    ).withColumn("finding", finding)


def _get_variant_field(variant: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(variant, path, dtype)


def _has_variant_field(variant: Column, path: str) -> Column:
    return _get_variant_field(variant, path, "variant").isNotNull()


def _has_type_mismatch(variant: Column, path: str, dtype: str) -> Column:
    return (
        _get_variant_field(variant, path, dtype).isNull()
        & _get_variant_field(variant, path, "string").isNotNull()
    )
