"""Spark catalog tables with matching bucketing and sort order, so they can be joined without a shuffle.

Their files form a single result version, so all tables are updated together and earlier versions stay readable.
The tables are external, so replacing one deletes no files.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyfork.operators.sizing import MEBIBYTE
from tallyfork.parallel import together
from tallyfork.schemas import ColumnTypes, conform_to_schema, to_ddl
from tallyfork.sources.folders import (
    exists,
    make_folder,
    glob_paths,
    rename,
    write_file,
)
from tallyfork.sources.results import Results

_BYTES_PER_BUCKET = 256 * MEBIBYTE
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 65_536
# An empty marker file next to the tables records the bucket count in its name.
_BUCKET_MARKER_PREFIX = "buckets-"
_OWNER_PROPERTY = "tallyfork.warehouse"
_CATALOG_LOCK = threading.Lock()


@dataclass(frozen=True)
class BucketedTable:
    """A table's catalog name, its schema, and the key it is bucketed and sorted by."""

    name: str
    columns: ColumnTypes
    key: str


@dataclass(frozen=True)
class Warehouse:
    """A group of tables with the same bucket count, stored as the result `name`."""

    results: Results
    name: str
    tables: Sequence[BucketedTable]

    def publish(self, table_dfs: Sequence[DataFrame], buckets: int) -> None:
        """Publish one DataFrame per table as the next version."""

        def write_tables(folder: str) -> None:
            spark = self.results.spark
            root = _write_bucket_marker(spark, folder, buckets)
            together(
                spark,
                *(
                    partial(_write_bucketed_table, *args, root, buckets)
                    for args in zip(self.tables, table_dfs)
                ),
            )

        self.results.publish_files(self.name, write_tables)

    def publish_with(
        self,
        previous: Warehouse,
        table_dfs: Sequence[DataFrame],
        buckets: int,
        **derived_columns: Column,
    ) -> None:
        """Publish the next version of these tables and of a previous snapshot, whose tables differ only in name.

        is_there flags rows in the current snapshot and was_there rows in the previous one. Rows in both are
        shuffled only once, and `derived_columns` are computed from the other columns after the shuffle.
        """
        spark = self.results.spark
        state_expr = F.expr(
            "explode(IF(was_there, IF(is_there, array(0, 1), array(1)), array(0)))"
        )

        def write_snapshots(
            roots: list[str], rows: DataFrame, *tables: BucketedTable
        ) -> None:
            table = tables[0]
            staging_path = f"{roots[0]}/{tables[0].name}_states"
            rebalanced_df = rows.filter("is_there OR was_there").hint(
                "rebalance", buckets, table.key
            )
            enriched_df = rebalanced_df.withColumns(
                {
                    name: value
                    for name, value in derived_columns.items()
                    if name in table.columns
                }
            )
            snapshots_df = conform_to_schema(
                enriched_df.withColumn("state", state_expr),
                {**table.columns, "state": "int"},
            )
            _save_as_external_table(
                spark,
                snapshots_df.write.partitionBy("state"),
                table,
                staging_path,
                buckets,
            )
            for state, (root, target_table) in enumerate(zip(roots, tables)):
                if exists(spark, f"{staging_path}/state={state}"):
                    rename(
                        spark,
                        f"{staging_path}/state={state}",
                        f"{root}/{target_table.name}",
                    )
                else:
                    make_folder(spark, f"{root}/{target_table.name}")

        def write_tables(*folders: str) -> None:
            roots = [_write_bucket_marker(spark, folder, buckets) for folder in folders]
            together(
                spark,
                *(
                    partial(write_snapshots, roots, *args)
                    for args in zip(table_dfs, self.tables, previous.tables)
                ),
            )

        self.results.publish_files(
            self.name,
            lambda folder: previous.results.publish_files(
                previous.name, partial(write_tables, folder)
            ),
        )

    def attach(self) -> list[DataFrame]:
        """Register the latest version of the tables in the catalog and return them.

        Sessions without a persistent metastore must call this before querying. An existing table with the same
        name is never replaced unless this warehouse owns it.
        """
        spark = self.results.spark
        (marker_path,) = glob_paths(
            spark, self.results.path(self.name), f"{_BUCKET_MARKER_PREFIX}*"
        )
        root, _, buckets = marker_path.rpartition(f"/{_BUCKET_MARKER_PREFIX}")
        with _CATALOG_LOCK:
            for table in self.tables:
                if spark.catalog.tableExists(table.name) and not self._owns(table):
                    raise ValueError(
                        f"The catalog already has a table {table.name} that isn't part of {self.name}."
                    )
            for table in self.tables:
                location = f"{root}/{table.name}".replace("\\", "\\\\").replace(
                    "'", "\\'"
                )
                spark.sql(f"DROP TABLE IF EXISTS {table.name}")
                spark.sql(f"""
                    CREATE TABLE {table.name} ({to_ddl(table.columns)}) USING parquet
                    CLUSTERED BY ({table.key}) SORTED BY ({table.key}) INTO {buckets} BUCKETS
                    LOCATION '{location}' TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{self.name}')
                """)
            return [spark.table(table.name) for table in self.tables]

    def _owns(self, table: BucketedTable) -> bool:
        return (_OWNER_PROPERTY, self.name) in self.results.spark.sql(
            f"SHOW TBLPROPERTIES {table.name}"
        ).collect()


def compute_bucket_count(stored_bytes: int) -> int:
    """Return a power-of-two bucket count that gives each join task a reasonable share of `stored_bytes`."""
    return min(
        max(1 << (stored_bytes // _BYTES_PER_BUCKET).bit_length(), _FEWEST_BUCKETS),
        _MOST_BUCKETS,
    )


def _write_bucket_marker(spark: SparkSession, folder: str, buckets: int) -> str:
    """Write the bucket count marker to a version folder and return the folder's full path."""
    return write_file(
        spark, f"{folder}/{_BUCKET_MARKER_PREFIX}{buckets}", b""
    ).rpartition("/")[0]


def _write_bucketed_table(
    table: BucketedTable, rows: DataFrame, root: str, buckets: int
) -> None:
    """Write one file per bucket, unless adaptive query execution splits a bucket skewed by a hot key."""
    rebalanced_df = conform_to_schema(rows, table.columns).hint(
        "rebalance", buckets, table.key
    )
    _save_as_external_table(
        rows.sparkSession, rebalanced_df.write, table, f"{root}/{table.name}", buckets
    )


def _save_as_external_table(
    spark: SparkSession,
    writer: DataFrameWriter,
    table: BucketedTable,
    path: str,
    buckets: int,
) -> None:
    """Write via a staging table, since bucketing requires one. It is external, so dropping it keeps the files."""
    staging_table = f"{table.name}_{uuid.uuid4().hex}"
    bucketed_writer = (
        writer.format("parquet").bucketBy(buckets, table.key).sortBy(table.key)
    )
    bucketed_writer.options(path=path, compression="zstd").saveAsTable(staging_table)
    spark.sql(f"DROP TABLE {staging_table}")
