"""Run independent Spark actions concurrently, so that small jobs can use the cores that large ones leave idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently and return their results in order. All finish before the first failure is raised."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, _inherit_job_group(spark, action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _inherit_job_group(
    spark: SparkSession, action: Callable[[], Any]
) -> Callable[[], Any]:
    return inheritable_thread_target(spark)(action)
