"""Intermediate results in scratch storage shared by all executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyfork.sources.folders import literal_path, working_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage, where it survives executor loss. See `working_folder`."""
    path = f"{working_folder(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each write finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
