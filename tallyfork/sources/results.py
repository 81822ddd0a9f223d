"""Versioned result storage. A result is replaced by publishing a new version; nothing is ever deleted.

Each version is a folder `<result>/v<number>-<attempt>`, committed by writing its _SUCCESS marker.
Readers see the complete previous version until the next one is committed, and partial output from
an interrupted job is ignored. Only one job may write a given result at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyfork.schemas import ColumnTypes, to_ddl
from tallyfork.sources.csv_files import csv_writer, read_csv_files
from tallyfork.sources.folders import (
    any_path_matches,
    file_stream_reader,
    literal_path,
    glob_paths,
    rename,
    scratch_folder,
    write_file,
)

_LOG = logging.getLogger(__name__)
_VERSION_ATTEMPT_PATTERN = re.compile(r"/v([0-9]+)-([0-9]+)(?:/[^/]+)?$")
# Spark's part file names contain a task number (at least five digits) and a per-task counter (at least three).
_FILE_NUMBER_PATTERN = re.compile(r"(?<=^part-)[0-9]+|(?<=-c)[0-9]+(?=[.])")
_OVERFLOW_PART_FILE_GLOB = (
    "part-{[0-9][0-9][0-9][0-9][0-9][0-9]*,*-????????????-c[0-9][0-9][0-9][0-9]*}"
)


class Results:
    """A store of named, versioned results in an output folder. Defaults to a new shared scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or scratch_folder(spark, "results")

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Publish `df` as the next version of a Parquet table, using any writer options, and read it back."""
        path = self.publish(
            name,
            df.write.format("parquet").options(**options).partitionBy(*partition_by),
        )
        return self.spark.read.schema(df.schema).parquet(literal_path(path))

    def save_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Publish `df` as the next version of a CSV report with a header row, and read it back."""
        self.publish(name, csv_writer(df))
        return self.read_csv(name, dict(df.dtypes))

    def publish(
        self, name: str, writer: DataFrameWriter, version: int | None = None
    ) -> str:
        """Save the writer's output to a new folder, as the next version by default, and return its path."""
        path = self._next_attempt(
            name, self.next_version(name) if version is None else version
        )
        write_files(self.spark, writer, path)
        _LOG.info("Published %s", path)
        return path

    def publish_files(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Publish the next version of a result by calling `write_fn` with the target folder."""
        path = self._next_attempt(name, self.next_version(name))
        write_fn(path)
        write_file(self.spark, f"{path}/_SUCCESS", b"")

    def read(
        self, name: str, columns: ColumnTypes | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a version of a Parquet table, defaulting to the latest."""
        reader = self.spark.read.schema(to_ddl(columns)) if columns else self.spark.read
        return reader.parquet(literal_path(self.path(name, version)))

    def read_every_version(
        self, name: str, columns: ColumnTypes, min_version: int = 0
    ) -> DataFrame:
        """Read the union of all versions of a Parquet table, starting at `min_version`."""
        latest_attempts = dict(
            sorted(
                attempt
                for attempt in self._attempts(name, "v*/_SUCCESS")
                if attempt[0] >= min_version
            )
        )
        paths = [
            literal_path(self._folder_of(name, *version))
            for version in latest_attempts.items()
        ]
        return self.spark.read.schema(to_ddl(columns)).parquet(*paths)

    def stream_every_version(self, name: str, columns: ColumnTypes) -> DataFrame:
        """Stream the versions of a Parquet table as they appear. A retried version emits its rows again."""
        reader = file_stream_reader(self.spark, None).schema(to_ddl(columns))
        return reader.parquet(f"{literal_path(self.folder)}/{name}/v*")

    def read_csv(self, name: str, columns: ColumnTypes) -> DataFrame:
        """Read the latest version of a CSV report, failing if a file doesn't match the schema."""
        return read_csv_files(self.spark, self.path(name), columns)

    def paths_holding(self, name: str, entry_name: str) -> list[str]:
        """Return the committed version folders that contain the given file or subfolder, oldest first."""
        matching_attempts = set(self._attempts(name, f"v*/{entry_name}")).intersection(
            self._attempts(name, "v*/_SUCCESS")
        )
        return [
            self._folder_of(name, *attempt) for attempt in sorted(matching_attempts)
        ]

    def path(self, name: str, version: int | None = None) -> str:
        """Return the folder of a version's last committed attempt, defaulting to the latest version."""
        committed_attempts = self._attempts(
            name, "v*/_SUCCESS" if version is None else f"v{version:06d}-*/_SUCCESS"
        )
        if not committed_attempts:
            version_label = "any version" if version is None else f"version {version}"
            raise FileNotFoundError(
                f"{self.folder} doesn't hold {version_label} of {name}"
            )
        return self._folder_of(name, *max(committed_attempts))

    def next_version(self, name: str) -> int:
        """Return a result's next version number, or 0 if it has no committed version."""
        return max(
            (version + 1 for version, _ in self._attempts(name, "v*/_SUCCESS")),
            default=0,
        )

    def __contains__(self, name: str) -> bool:
        return self.next_version(name) > 0

    def _next_attempt(self, name: str, version: int) -> str:
        _, last_attempt = max(
            self._attempts(name, f"v{version:06d}-*"), default=(version, -1)
        )
        return self._folder_of(name, version, last_attempt + 1)

    def _attempts(self, name: str, pattern: str) -> list[tuple[int, int]]:
        paths = glob_paths(self.spark, f"{self.folder}/{name}", pattern)
        return [
            (int(match[1]), int(match[2]))
            for match in map(_VERSION_ATTEMPT_PATTERN.search, paths)
            if match
        ]

    def _folder_of(self, name: str, version: int, attempt: int) -> str:
        return f"{self.folder}/{name}/v{version:06d}-{attempt}"


def write_files(spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
    """Save the writer's output to a new folder and commit it, with file names that sort in write order.

    File 1000 would sort before 101, so if any number overflows its width, all are zero-padded to the same width.
    """
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).save(
        folder
    )
    if any_path_matches(spark, folder, _OVERFLOW_PART_FILE_GLOB):
        for path in glob_paths(spark, folder, "part-*"):
            parent, _, name = path.rpartition("/")
            rename(
                spark,
                path,
                f"{parent}/{_FILE_NUMBER_PATTERN.sub(lambda match: match[0].zfill(10), name)}",
            )
    write_file(spark, f"{folder}/_SUCCESS", b"")
