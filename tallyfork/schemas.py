"""Schemas of the input and output tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

ColumnTypes = dict[str, str]

MONEY = "decimal(18,2)"
QUANTITY = "decimal(12,3)"
TIMESTAMP = "timestamp_ntz"

_FEED_COMMON: ColumnTypes = {
    "order_id": "string",
    "created_time_utc": TIMESTAMP,
    "pickup_time_utc": TIMESTAMP,
    "location_name": "string",
    "location_id": "string",
    "channel": "string",
    "order_status": "string",
    "sub_total": MONEY,
    "brands": "string",
    "product_plus": "string",
    "product_names": "string",
}

ORDER_EXPORT: ColumnTypes = {
    **_FEED_COMMON,
    "order_type": "string",
    "payment": "string",
    "delivery_cost": MONEY,
    "discount_total": MONEY,
    "tip": MONEY,
    "driver_tip": MONEY,
    "is_test_order": "boolean",
    "receipt_id": "bigint",
    "customer_id": "bigint",
    "scheduled_time_utc": TIMESTAMP,
    "preparation_time_in_minutes": "int",
    "delivery_time_in_minutes": "int",
    "service_charge": MONEY,
    "payment_amount": MONEY,
    "voucher": "string",
    "note": "string",
    "failure_message": "string",
}

ITEM_EXPORT: ColumnTypes = {
    **_FEED_COMMON,
    "item_price": MONEY,
    "item_quantities": QUANTITY,
}

LOCATION_ALIASES: ColumnTypes = {"location_name": "string", "cleaned_name": "string"}

CATALOG_KEY: ColumnTypes = {"product_name": "string", "product_plu": "string"}
CATALOG_ATTRIBUTES: ColumnTypes = {
    "cleaned_name": "string",
    "price": MONEY,
    "rev_share": "string",
    "dish_type": "string",
    "item_brand": "string",
}
CATALOG: ColumnTypes = {**CATALOG_KEY, **CATALOG_ATTRIBUTES}

INPUT_TABLES: dict[str, ColumnTypes] = {
    "order_feed": {**ORDER_EXPORT, "exported_at": TIMESTAMP},
    "item_feed": {**ITEM_EXPORT, "exported_at": TIMESTAMP},
    "export_files": {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "uploaded_at": TIMESTAMP,
        "csv_text": "string",
    },
    "location_aliases": LOCATION_ALIASES,
    "location_moves": {
        "from_name": "string",
        "to_name": "string",
        "through_date": "date",
    },
    "item_catalog": CATALOG,
    "catalog_edits": {
        "edit_id": "bigint",
        "edited_at": TIMESTAMP,
        "is_removal": "boolean",
        **CATALOG,
    },
    "order_exclusions": {"primary_key": "string"},
    "item_exclusions": {
        "order_id": "string",
        "location_name": "string",
        "order_placed_time": "string",
    },
}

# Maps each feed column to its header in the CSV exports.
CSV_HEADERS = {
    "order_id": "OrderID",
    "created_time_utc": "CreatedTimeUTC",
    "pickup_time_utc": "PickupTimeUTC",
    "location_name": "Location",
    "location_id": "LocationID",
    "channel": "Channel",
    "order_status": "Status",
    "sub_total": "SubTotal",
    "brands": "Brands",
    "product_plus": "ProductPLUs",
    "product_names": "ProductNames",
    "order_type": "Type",
    "payment": "Payment",
    "delivery_cost": "DeliveryCost",
    "discount_total": "DiscountTotal",
    "tip": "Tip",
    "driver_tip": "DriverTip",
    "is_test_order": "IsTestOrder",
    "receipt_id": "ReceiptID",
    "customer_id": "CustomerAuthenticatedUserId",
    "scheduled_time_utc": "ScheduledTimeUTC",
    "preparation_time_in_minutes": "PreparationTimeInMinutes",
    "delivery_time_in_minutes": "DeliveryTimeInMinutes",
    "service_charge": "ServiceCharge",
    "payment_amount": "PaymentAmount",
    "voucher": "Voucher",
    "note": "Note",
    "failure_message": "FailureMessage",
    "item_price": "ItemPrice",
    "item_quantities": "ItemQuantities",
}

ORDER_IDENTITY: ColumnTypes = {
    "primary_key": "string",
    "primary_key_alt": "string",
    "location": "string",
    "loc_with_brand": "string",
    "brand": "string",
    "order_id": "string",
    "order_placed_date": "date",
    "order_placed_time": "string",
    "channel": "string",
    "order_status": "string",
}

CLEAN_ORDERS: ColumnTypes = {
    **ORDER_IDENTITY,
    "delivery_type": "string",
    "gross_aov": MONEY,
    "promotions_on_items": MONEY,
    "delivery_fee": MONEY,
    "rx_tip": MONEY,
    "driver_tip": MONEY,
    "is_test_order": "boolean",
    "payment_type": "string",
    "product_plu": "string",
    "product_name": "string",
}

UNMAPPED_ORDERS: ColumnTypes = {
    "location_name": "string",
    **{
        name: dtype
        for name, dtype in CLEAN_ORDERS.items()
        if name not in ("primary_key", "location", "loc_with_brand")
    },
}

CLEAN_ITEMS: ColumnTypes = {
    **ORDER_IDENTITY,
    "gross_aov": MONEY,
    "product_plu": "string",
    "product_name": "string",
    "item_price": MONEY,
    "item_quantity": QUANTITY,
    "total_item_cost": MONEY,
    "primary_key_item": "string",
    "matched_primary_key": "string",
}

ORPHAN_ITEMS: ColumnTypes = {
    **ORDER_IDENTITY,
    "gross_aov": MONEY,
    "total_item_cost": MONEY,
    "primary_key_item": "string",
}

TOTALS_AUDIT: ColumnTypes = {
    "primary_key": "string",
    "total_item_cost": MONEY,
    "gross_aov": MONEY,
    "price_difference": MONEY,
    "aov_check": "string",
}

_LINE_KEYS: ColumnTypes = {
    "primary_key": "string",
    "primary_key_alt": "string",
    "order_placed_date": "date",
}
_PRODUCT: ColumnTypes = {"product_plu": "string", "product_name": "string"}
_LINE_AMOUNTS: ColumnTypes = {
    "item_price": "double",
    "item_quantity": "double",
    "total_item_cost": "double",
}
_CATALOG_DETAILS: ColumnTypes = {
    "price": MONEY,
    "rev_share": "string",
    "dish_type": "string",
    "item_brand": "string",
}

BASKET_LINES: ColumnTypes = {
    **_LINE_KEYS,
    "order_placed_time": "string",
    "gross_aov": MONEY,
    "line_pos": "int",
    **_PRODUCT,
    "quantity": QUANTITY,
    "primary_key_item": "string",
}

PRICED_LINES: ColumnTypes = {
    **_LINE_KEYS,
    "order_placed_time": "string",
    "gross_aov": "double",
    "item_index": "bigint",
    "line_pos": "int",
    **_PRODUCT,
    "quantity": "double",
    **_LINE_AMOUNTS,
}

BALANCED_LINES: ColumnTypes = {
    **_LINE_KEYS,
    "order_placed_time": "string",
    "gross_aov": "double",
    "line_no": "bigint",
    "item_index": "bigint",
    "is_balancing": "boolean",
    **_PRODUCT,
    **_LINE_AMOUNTS,
}

FOLDED_LINES: ColumnTypes = {
    **_LINE_KEYS,
    "line_no": "bigint",
    **_PRODUCT,
    **_LINE_AMOUNTS,
}

CATALOGED_LINES: ColumnTypes = {
    **_LINE_KEYS,
    "line_no": "bigint",
    "product_plu": "string",
    "source_name": "string",
    "product_name": "string",
    **_LINE_AMOUNTS,
    **_CATALOG_DETAILS,
}

_FACT_HEADER: ColumnTypes = {
    **ORDER_IDENTITY,
    "delivery_type": "string",
    "gross_aov": "double",
}
_FACT_CHARGES: ColumnTypes = {
    "promotions_on_items": "double",
    "delivery_fee": "double",
    "tips": "double",
    "is_test_order": "boolean",
    "payment_type": "string",
}

ITEM_FACT: ColumnTypes = {
    **_FACT_HEADER,
    **_FACT_CHARGES,
    **_PRODUCT,
    **_LINE_AMOUNTS,
    **_CATALOG_DETAILS,
}


def order_fact_columns(revenue_columns: Iterable[str]) -> ColumnTypes:
    """Return the order fact schema, with one revenue column per configured class."""
    return {
        **_FACT_HEADER,
        **dict.fromkeys(revenue_columns, "double"),
        **_FACT_CHARGES,
        **_PRODUCT,
    }


def to_ddl(columns: ColumnTypes) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def cast_to_doubles(*names: str) -> list[str]:
    """Return SQL expressions that cast the given columns to double, keeping their names."""
    return [f"double(`{name}`) AS `{name}`" for name in names]


def empty_dataframe(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items())
        )
        .limit(0)
    )


def conform_to_schema(df: DataFrame, columns: ColumnTypes) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to their declared types.

    Monetary amounts stay exact decimals in all calculations and are cast to double only on output.
    """
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items())
    )
