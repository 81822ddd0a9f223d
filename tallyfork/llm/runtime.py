"""Spark session setup and materialization helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyfork.sources.folders import literal_path, working_folder, working_step
from tallyfork.workers import distribute_package

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Bounds worker memory, since each worker holds several batch-sized arrays.
_BATCH_BYTES = "4m"


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on Python workers, and cap the Arrow batch size unless it is already set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    distribute_package(spark)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` to Parquet, and immediately free its intermediate tables' scratch space."""
    path = f"{working_folder(spark, 'result')}/rows"
    with working_step(spark):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(literal_path(path))
