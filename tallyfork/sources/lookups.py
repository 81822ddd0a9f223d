"""Read and write the lookup tables that bookkeepers maintain in spreadsheets and save as Latin-1 CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyfork.functions.text import NON_LATIN_1_PATTERN
from tallyfork.schemas import INPUT_TABLES, conform_to_schema
from tallyfork.sources.csv_files import csv_reader, csv_writer
from tallyfork.sources.folders import literal_path

LOOKUP_ENCODING = "ISO-8859-1"

# Column-to-header mapping for each lookup file. Unlisted columns use the column name as their header.
LOOKUP_HEADERS: dict[str, dict[str, str]] = {
    "location_aliases": {"location_name": "Location", "cleaned_name": "Cleaned Name"},
    "item_catalog": {
        "product_name": "ProductName",
        "product_plu": "ProductPLU",
        "cleaned_name": "CleanedName",
        "price": "Price",
        "rev_share": "RevShare",
        "dish_type": "DishType",
        "item_brand": "ItemBrand",
    },
    "location_moves": {},
    "order_exclusions": {},
    "item_exclusions": {},
}


def read_lookup_csv(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a lookup table with its declared schema. Columns are matched by header, and extra ones are ignored.

    A missing column or malformed value fails the job, since guessing would silently drop revenue.
    """
    raw_df = csv_reader(spark, LOOKUP_ENCODING).load(literal_path(path))
    header_to_column = {
        header: column for column, header in LOOKUP_HEADERS[table_name].items()
    }
    return conform_to_schema(
        raw_df.withColumnsRenamed(header_to_column), INPUT_TABLES[table_name]
    )


def lookup_csv_writer(df: DataFrame, table_name: str) -> DataFrameWriter:
    """Return a CSV writer compatible with `read_lookup_csv`. Non-Latin-1 characters are replaced with '?'."""
    columns = INPUT_TABLES[table_name]
    sanitized_columns = {
        column: F.regexp_replace(column, NON_LATIN_1_PATTERN, "?")
        for column in columns
        if columns[column] == "string"
    }
    output_df = (
        df.select(*columns)
        .withColumns(sanitized_columns)
        .withColumnsRenamed(LOOKUP_HEADERS[table_name])
    )
    return csv_writer(output_df, LOOKUP_ENCODING)
