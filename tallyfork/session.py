"""SparkSession setup and performance tuning defaults. None of these settings affect results."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Runtime settings, which can be applied to an existing session.
JOB_DEFAULTS = {
    # Let tables partitioned by the order key join on that key plus a product without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Split skewed join keys across tasks, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Exports are many small files. The default 4 MB open cost would start a task for every 32 files.
    "spark.sql.files.openCostInBytes": "512k",
    # The JVM won't JIT-compile methods above this size, which would leave a whole stage interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let jobs and micro-batches reuse the generated code for their shared cleaning stages.
    "spark.sql.codegen.useIdInClassName": "false",
}
# File listing uses one task per core. By default, Spark starts one per export file, several times per batch.
_MIN_LISTING_TASKS = 16

# Only for sessions this library creates: these must be set at startup or would affect the caller's own queries.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Using JVM case mappings saves each executor several seconds of building ICU tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # One fact build overflows the default codegen cache, and artifact isolation compiles each class twice.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing each column's Python call site adds several JVM round trips.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_job_defaults(spark: SparkSession) -> SparkSession:
    """Apply the job defaults without overriding explicitly configured settings."""
    listing_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    defaults = {
        **JOB_DEFAULTS,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tallyfork").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_job_defaults(builder.getOrCreate())
