"""Read and write fixed-schema CSV files with headers, using options that round-trip arbitrary text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F

from tallyfork.operators.sizing import estimate_sort_tasks
from tallyfork.schemas import ColumnTypes, to_ddl
from tallyfork.sources.folders import literal_path
from tallyfork.workers import distribute_package

# Keeps files within the spreadsheet row limit and bounds how much one task reads back.
ROWS_PER_FILE = 1_000_000


def csv_writer(df: DataFrame, encoding: str = "UTF-8") -> DataFrameWriter:
    """Return a CSV writer that doubles quotes, preserves whitespace and leaves nulls and empty strings blank."""
    return df.write.format("csv").options(
        header=True,
        encoding=encoding,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    )


def csv_reader(spark: SparkSession, encoding: str = "UTF-8") -> DataFrameReader:
    """Return a CSV reader that supports multiline quoted fields and reads only empty fields as null.

    Without `charToEscapeQuoteEscaping`, the parser defaults it to NUL and drops NULs inside quoted fields.
    """
    quote_options = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
    return spark.read.format("csv").options(
        header=True, encoding=encoding, multiLine=True, **quote_options
    )


def read_csv_files(spark: SparkSession, folder: str, columns: ColumnTypes) -> DataFrame:
    """Read a folder of CSV files with the given schema, failing on any schema mismatch."""
    reader = (
        csv_reader(spark)
        .schema(to_ddl(columns))
        .options(mode="FAILFAST", enforceSchema=False)
    )
    return reader.load(literal_path(folder))


def sort_for_write(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort globally by `order`, nulls last, so that output files read in name order yield sorted rows.

    Ties are broken by source partition ID so that heavily duplicated rows don't skew a single task.
    """
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    sort_keys = [*map(F.asc_nulls_last, order), "_origin"]
    if num_partitions := estimate_sort_tasks(df):
        return (
            tagged_df.repartitionByRange(num_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("_origin")
        )
    return tagged_df.orderBy(*sort_keys).drop("_origin")


def with_row_position(records: DataFrame) -> DataFrame:
    """Add a 1-based `row_position` to records read directly by `csv_reader`, across files in name order.

    Each file is read sequentially by one task and offset by the row count of earlier files, so records aren't shuffled.
    All columns pass through `mapInArrow`, so select only the required ones first.
    """
    distribute_package(records.sparkSession)
    tagged_df = records.select("*", F.col("_metadata.file_name").alias("_file"))
    first_position = F.sum("count").over(Window.orderBy("_file")) - F.col("count") + 1
    offsets_df = (
        tagged_df.groupBy("_file")
        .count()
        .select("_file", first_position.alias("row_position"))
    )
    joined_df = tagged_df.join(F.broadcast(offsets_df), "_file", "left").select(
        "row_position", *records.columns
    )
    return joined_df.mapInArrow(_assign_row_positions, joined_df.schema)


def _assign_row_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace the file's start position in `row_position` with each record's own sequential position."""
    file_start = next_position = 0
    for batch in batches:
        positions = batch["row_position"].to_numpy().copy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(positions, prepend=0)), len(positions)]
        ):
            if positions[start] != file_start:
                file_start = next_position = positions[start]
            positions[start:end] = next_position + np.arange(end - start)
            next_position = next_position + end - start
        yield pa.record_batch(
            [pa.array(positions), *batch.columns[1:]], schema=batch.schema
        )
