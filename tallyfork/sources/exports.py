"""Discover and read the platform's CSV exports in batch or streaming mode."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.functions.times import from_epoch_seconds
from tallyfork.operators.sizing import MEBIBYTE
from tallyfork.schemas import (
    ITEM_EXPORT,
    ORDER_EXPORT,
    TIMESTAMP,
    ColumnTypes,
    to_ddl,
    empty_dataframe,
)
from tallyfork.sources.folders import (
    any_path_matches,
    exists,
    file_stream_reader,
    literal_path,
)
from tallyfork.sources.large_files import read_chunks_with_header
from tallyfork.sources.records import DIAGNOSTIC_COLUMNS, parse_records
from tallyfork.sources.uploads import with_original_file_name

# Files up to this size are read whole by one task. Larger files are split into chunks of this size.
MAX_WHOLE_FILE_BYTES = 8 * MEBIBYTE
REJECTED_RECORDS: ColumnTypes = {
    "file_name": "string",
    "problem": "string",
    "record": "string",
}

_FILE_LISTING_SCHEMA: ColumnTypes = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


@dataclass(frozen=True)
class ExportFeed:
    """Landing folder, file naming convention and schema of one export feed."""

    name: str
    folder: str
    name_part: str
    columns: ColumnTypes

    @property
    def raw_columns(self) -> ColumnTypes:
        """The schema of the feed's raw table."""
        return {"file_name": "string", **self.columns}

    @property
    def stored_columns(self) -> ColumnTypes:
        """The schema persisted for each loaded record, whether valid or rejected."""
        lineage_columns = {
            "file_id": "bigint",
            "exported_at": TIMESTAMP,
            "record_no": "bigint",
        }
        return {
            **lineage_columns,
            **self.raw_columns,
            **DIAGNOSTIC_COLUMNS,
            "outcome": "string",
        }

    @property
    def file_pattern(self) -> str:
        """The case-sensitive glob pattern for the feed's file names."""
        return f"*{self.name_part}*.csv"

    def is_own_upload(self) -> Column:
        """Return a predicate matching the `export_files` rows that belong to this feed."""
        file_name = F.col("file_name")
        return (
            (F.col("folder") == self.folder)
            & file_name.contains(self.name_part)
            & file_name.endswith(".csv")
        )


ORDER_EXPORTS = ExportFeed("orders", "Order Details", "Orders", ORDER_EXPORT)
ITEM_EXPORTS = ExportFeed(
    "items", "Order Level Pricing", "Order Level Pricing", ITEM_EXPORT
)
EXPORT_FEEDS = (ORDER_EXPORTS, ITEM_EXPORTS)


def read_exports(
    spark: SparkSession,
    exports_dir: str,
    feed: ExportFeed,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read and parse a feed's files (see `parse_records`). Subfolders aren't searched."""
    if not exists(spark, exports_dir):
        raise FileNotFoundError(f"There is no folder of exports at {exports_dir}")
    files_df = _list_files(spark, f"{exports_dir}/{feed.folder}", feed.file_pattern)
    return parse_files(
        _add_file_text(files_df, max_whole_file_bytes),
        exports_dir,
        feed,
        max_whole_file_bytes,
    )


def read_as_feed(spark: SparkSession, exports_dir: str, feed: ExportFeed) -> DataFrame:
    """Read the valid records from a feed's files, using the feed table's schema."""
    return filter_valid_records(read_exports(spark, exports_dir, feed)).select(
        *feed.columns, "exported_at"
    )


def stream_export_files(
    spark: SparkSession, exports_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream files from both feeds' landing folders, emitting each file once, tagged with its `feed`."""

    def stream_feed_files(feed: ExportFeed) -> DataFrame:
        pattern = f"{literal_path(f'{exports_dir}/{feed.folder}')}/{feed.file_pattern}"
        reader = file_stream_reader(spark, files_per_batch).option(
            "pathGlobFilter", feed.file_pattern
        )
        files_df = reader.load(pattern, "binaryFile", to_ddl(_FILE_LISTING_SCHEMA))
        return _add_file_text(files_df, MAX_WHOLE_FILE_BYTES).withColumn(
            "feed", F.lit(feed.name)
        )

    return stream_feed_files(ORDER_EXPORTS).unionByName(stream_feed_files(ITEM_EXPORTS))


def parse_files(
    files_df: DataFrame,
    exports_dir: str,
    feed: ExportFeed,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Parse the given feed files into records, using each file's modification time as `exported_at`."""
    is_large = F.col("length") > max_whole_file_bytes
    text_df = files_df.filter(~is_large).selectExpr(
        "path", "modified", "0L AS records_before", "text"
    )
    # Safe to collect: the driver has already listed these paths, as it does for any scan.
    if large_paths := [
        path for (path,) in files_df.filter(is_large).select("path").collect()
    ]:
        text_df = text_df.unionByName(
            read_chunks_with_header(
                files_df.sparkSession, large_paths, max_whole_file_bytes
            )
        )
    exports_df = with_original_file_name(text_df, exports_dir).withColumn(
        "exported_at", from_epoch_seconds(F.col("modified"))
    )
    return parse_records(exports_df, feed.columns)


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records, without the diagnostic columns."""
    return parsed_df.filter("problem IS NULL").drop(*DIAGNOSTIC_COLUMNS)


def filter_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that failed to parse, with their raw text."""
    return parsed_df.filter("problem IS NOT NULL").select(*REJECTED_RECORDS)


def _list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List files in a single folder scan, or by glob if a subfolder like year=2023 would trigger partition discovery."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    if exists(spark, folder) and not any_path_matches(spark, folder, "*=*/*"):
        return reader.load(literal_path(folder))
    if any_path_matches(spark, folder, pattern):
        return reader.load(f"{literal_path(folder)}/{pattern}")
    return empty_dataframe(spark, _FILE_LISTING_SCHEMA)


def _add_file_text(files_df: DataFrame, max_whole_file_bytes: int) -> DataFrame:
    """Add `text` for small files. The length filter is pushed down, so the scan doesn't open large files."""
    metadata_exprs = ("path", "length", "unix_seconds(modificationTime) AS modified")
    small_df = files_df.filter(F.col("length") <= max_whole_file_bytes).selectExpr(
        *metadata_exprs, "string(content) AS text"
    )
    large_df = files_df.filter(F.col("length") > max_whole_file_bytes).selectExpr(
        *metadata_exprs
    )
    return small_df.unionByName(large_df, allowMissingColumns=True)
