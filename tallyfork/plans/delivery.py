"""Export the outputs of a full run as CSV files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.operators.sequencing import CHRONOLOGICAL_ORDER
from tallyfork.plans.full_run import (
    CONTROL_TOTAL_COLUMNS,
    Run,
    finish_run,
    start_or_resume_run,
)
from tallyfork.plans.ledger import Books
from tallyfork.plans.loading import read_raw_table
from tallyfork.plans.stage_files import sorted_stages
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.sources.csv_files import (
    csv_writer,
    sort_for_write,
    read_csv_files,
    with_row_position,
)
from tallyfork.sources.exports import EXPORT_FEEDS
from tallyfork.sources.results import Results, write_files

_AMOUNT_COLUMNS = {
    "raw_orders": "sub_total",
    "raw_items": "item_price",
    **CONTROL_TOTAL_COLUMNS,
}


def deliver_run_as_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full pipeline and export its raw tables, stages, audits, facts and updated catalog as CSV with headers.

    The fourteen outputs are subfolders of a single run_delivery version, so they replace the previous delivery
    atomically. They are derived from the run's stored tables to avoid repeating the pricing step. Stages and facts are
    sorted chronologically. Returns the records read back from the files, with row_position set for sorted outputs.
    """
    results = Results(spark, output_dir)
    run = start_or_resume_run(data_dir, results, rules)
    sorted_tables = _sorted_outputs(run, rules)
    raw_tables = {
        f"raw_{feed.name}": read_raw_table(feed, run.results) for feed in EXPORT_FEEDS
    }
    outputs = (
        raw_tables | {name: run[name] for name in CONTROL_TOTAL_COLUMNS} | sorted_tables
    )

    def write_outputs(folder: str) -> None:
        run.together(
            *(
                partial(
                    write_files, spark, csv_writer(outputs[name]), f"{folder}/{name}"
                )
                for name in outputs
            )
        )

    def read_output(name: str) -> DataFrame:
        records = read_csv_files(
            spark, f"{results.path('run_delivery')}/{name}", dict(outputs[name].dtypes)
        )
        if name in sorted_tables:
            listing_columns = (
                "primary_key",
                "product_plu",
                "product_name",
                _AMOUNT_COLUMNS[name],
            )
            records = with_row_position(
                records.select(
                    *(column for column in records.columns if column in listing_columns)
                )
            )
        return _to_output_listing(name, records)

    results.publish_files("run_delivery", write_outputs)
    finish_run(run, results)
    return reduce(DataFrame.union, map(read_output, outputs))


def _sorted_outputs(run: Run, rules: Rules) -> dict[str, DataFrame]:
    books = Books.from_balanced(run["clean_orders"], run["balanced_runs"], rules)
    books.folded = run["folded_runs"]
    facts = {
        name: sort_for_write(
            run[name],
            [
                *CHRONOLOGICAL_ORDER,
                "product_plu",
                "product_name",
                _AMOUNT_COLUMNS[name],
            ],
        )
        for name in ("item_fact", "order_fact")
    }
    return sorted_stages(books, run["clean_items"], run["starting_catalog"]) | facts


def _to_output_listing(name: str, records: DataFrame) -> DataFrame:
    def column_or_null(data_type: str, column: str, *fallbacks: str) -> Column:
        existing_columns = [
            candidate
            for candidate in (column, *fallbacks)
            if candidate in records.columns
        ]
        return F.coalesce(*existing_columns, F.lit(None)).cast(data_type).alias(column)

    return records.select(
        F.lit(name).alias("output_name"),
        column_or_null("bigint", "row_position"),
        column_or_null("string", "primary_key"),
        column_or_null("string", "product_plu", "product_plus"),
        column_or_null("string", "product_name", "product_names"),
        column_or_null("double", "amount", _AMOUNT_COLUMNS[name]),
    )
