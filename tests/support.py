"""Test helpers for building input tables from Python rows and comparing results."""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyfork.definitions import build_query
from tallyfork.operators.sizing import BROADCAST_LIMIT_BYTES
from tallyfork.plans.ledger import Ledger
from tallyfork.schemas import CSV_HEADERS, INPUT_TABLES, MONEY, QUANTITY, TIMESTAMP

Record = dict[str, Any]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    TIMESTAMP: pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
    QUANTITY: pa.decimal128(12, 3),
}

# Synthetic order defaults that tests override. The order is placed shortly after midnight on 1 July, local time.
DEFAULT_ORDER_HEADER: Record = {
    "order_id": "7",
    "created_time_utc": datetime(2023, 6, 30, 22, 30),
    "pickup_time_utc": datetime(2023, 6, 30, 22, 50),
    "location_name": "Köln Süd",
    "location_id": "site-1",
    "channel": "TakeAway Com",
    "order_status": "DELIVERED",
    "sub_total": "10",
    "brands": "Beast Tacos,Other",
    "exported_at": datetime(2023, 7, 1, 4),
}
LOCATION_ALIASES = [{"location_name": "Koln Sud", "cleaned_name": "Cologne South"}]


def order(
    codes: str | None = "P-1: 1", names: str | None = "1 Taco", **values: Any
) -> Record:
    """Build an order feed row."""
    return {
        **DEFAULT_ORDER_HEADER,
        "product_plus": codes,
        "product_names": names,
        **values,
    }


def item(
    code: str | None = "P-1",
    name: str | None = "Taco",
    cents: Any = 1000,
    quantity: Any = 1,
    **values: Any,
) -> Record:
    """Build an item feed row."""
    return order(code, name, item_price=cents, item_quantities=quantity, **values)


def make_catalog_entry(
    name: str | None,
    code: str | None,
    cleaned_name: str | None,
    rev_share: str | None = "Food",
    **values: Any,
) -> Record:
    """Build an item catalog row."""
    return {
        "product_name": name,
        "product_plu": code,
        "cleaned_name": cleaned_name,
        "rev_share": rev_share,
        **values,
    }


def write_tables(folder: Path, **tables: Sequence[Record]) -> str:
    """Write the input tables to a data directory. Omitted tables are empty and omitted fields are null."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        if not (folder / f"{name}.parquet").is_dir():
            write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, table_name: str, rows: Sequence[Record]) -> None:
    """Write rows of an input table to a single Parquet file."""
    arrays = {}
    for name, dtype in INPUT_TABLES[table_name].items():
        values = [row.get(name) for row in rows]
        if dtype in (MONEY, QUANTITY):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        arrays[name] = pa.array(values, _ARROW_TYPES[dtype])
    pq.write_table(pa.table(arrays), path)


def csv_text(
    columns: Sequence[str], rows: Iterable[Record], line_terminator: str = "\n"
) -> str:
    """Serialize feed rows as a CSV export with the given columns."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(CSV_HEADERS.get(name, name) for name in columns)
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, temporary: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in temporary}
    try:
        for name, value in temporary.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def make_ledger_with_large_exclusions(spark: SparkSession, data_dir: str) -> Ledger:
    """Build a ledger with both exclusion tables padded so their sources are too large to broadcast.

    The original exclusion rows are preserved.
    """
    ledger = Ledger.open(spark, data_dir)
    padding_df = spark.range(BROADCAST_LIMIT_BYTES).filter("id < 9")
    exclusions = {
        name: ledger.tables[name] for name in ("order_exclusions", "item_exclusions")
    }
    return ledger.with_tables(
        **{
            name: df.union(padding_df.selectExpr(*["string(id)"] * len(df.columns)))
            for name, df in exclusions.items()
        }
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over the tables in a data directory and any supplied Arrow tables."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES.keys() - tables.keys():
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql_definition(
    result_df: DataFrame, name: str, data_dir: str
) -> None:
    """Assert that the columns, types and rows match the named SQL definition, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, build_query(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_counts = count_row_occurrences(actual)
    expected_counts = count_row_occurrences(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


def count_row_occurrences(table: pa.Table) -> Counter:
    """Count the occurrences of each row, rounding doubles to 12 significant digits."""
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
