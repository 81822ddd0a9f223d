"""Read input tables from a data folder."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyfork.schemas import INPUT_TABLES, to_ddl, empty_dataframe
from tallyfork.session import apply_job_defaults
from tallyfork.sources.exports import ITEM_EXPORTS, ORDER_EXPORTS, read_as_feed
from tallyfork.sources.folders import exists, file_stream_reader, literal_path
from tallyfork.sources.lookups import LOOKUP_HEADERS, read_lookup_csv

# Override and exclusion tables, which a restaurant chain may not have.
OPTIONAL_TABLES = (
    "location_moves",
    "order_exclusions",
    "item_exclusions",
    "catalog_edits",
)
_EXPORTS_BY_FEED = {"order_feed": ORDER_EXPORTS, "item_feed": ITEM_EXPORTS}


class InputTables(Mapping[str, DataFrame]):
    """A lazy mapping from name to input table. A table needs to exist only if it is accessed."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        """Read <name>.parquet, which may be a single file or a folder.

        If it is missing, manually maintained lookups fall back to <name>.csv and feeds to their export folder.
        """
        columns = INPUT_TABLES[name]
        path = f"{self._data_dir}/{name}"
        if not exists(self._spark, f"{path}.parquet"):
            if name in LOOKUP_HEADERS and exists(self._spark, f"{path}.csv"):
                return read_lookup_csv(self._spark, f"{path}.csv", name)
            if name in _EXPORTS_BY_FEED and exists(
                self._spark, f"{self._data_dir}/{_EXPORTS_BY_FEED[name].folder}"
            ):
                return read_as_feed(self._spark, self._data_dir, _EXPORTS_BY_FEED[name])
            if name in OPTIONAL_TABLES:
                return empty_dataframe(self._spark, columns)
        return self._spark.read.schema(to_ddl(columns)).parquet(
            literal_path(f"{path}.parquet")
        )

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_TABLES)

    def __len__(self) -> int:
        return len(INPUT_TABLES)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a Parquet table's files, oldest first. Without a limit, each micro-batch reads all new files."""
        reader = file_stream_reader(self._spark, files_per_batch).schema(
            to_ddl(INPUT_TABLES[name])
        )
        # The streaming file source accepts a single file only if the path is a glob pattern.
        return reader.parquet(f"{literal_path(self._data_dir)}/{{{name}.parquet}}")


def open_tables(spark: SparkSession, data_dir: str) -> InputTables:
    """Apply the job defaults to the session and return the input tables in `data_dir`."""
    return InputTables(apply_job_defaults(spark), data_dir)
