"""Jobs that reprocess quarantined export records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.parallel import together
from tallyfork.plans.loading import export_folders, store_raw_table
from tallyfork.sources.exports import EXPORT_FEEDS, ExportFeed
from tallyfork.sources.records import EXTRA_FIELDS_ERROR, parse_records, prepend_header
from tallyfork.sources.results import Results

_DISPLAY_COLUMNS = ("order_id", "created_time_utc", "pickup_time_utc", "sub_total")


def replay_quarantined_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both export folders and recover records quarantined only for their number or timestamp format.

    The replay accepts decimal commas and timestamps such as 31.01.2024 18:40 (UTC) or 2024-01-31T18:40:00+01:00.
    Recovered records are added to the raw tables; the rest stay in quarantine with their failure reason.
    Returns the outcome of each record rejected by the initial load, identified by file and record number.
    """
    store = Results(spark, output_dir)
    exports_dir = export_folders(data_dir, spark)

    def load_and_replay(feed: ExportFeed) -> DataFrame:
        store_raw_table(exports_dir, feed, store)
        return replay_quarantine(feed, store)

    orders, items = together(
        spark, *(partial(load_and_replay, feed) for feed in EXPORT_FEEDS)
    )
    return orders.union(items)


def replay_quarantine(feed: ExportFeed, store: Results) -> DataFrame:
    """Publish a new version of a raw table with recoverable records moved to the outcome=recovered partition.

    The replay is idempotent: it reads no export files, and each record is in exactly one partition of every version.
    """
    raw = store.read(f"raw_{feed.name}", feed.stored_columns)
    quarantined = raw.filter("outcome = 'quarantined'").withColumns(
        {
            "records_before": F.col("record_no") - 1,
            "text": prepend_header(F.col("header"), F.col("record")),
        }
    )
    reparsed = parse_records(quarantined, feed.columns, other_formats=True)
    classified = reparsed.withColumn(
        "outcome", F.expr("IF(problem IS NULL, 'recovered', 'quarantined')")
    )
    updated = raw.filter("outcome <> 'quarantined'").unionByName(classified)
    outcome_expr = f"nvl2(problem, IF(problem = '{EXTRA_FIELDS_ERROR}', 'surplus_fields', 'unreadable'), 'recovered')"
    return (
        store.save(f"raw_{feed.name}", updated, partition_by=["outcome"])
        .filter("outcome <> 'loaded'")
        .selectExpr(
            f"'{feed.name}' AS feed",
            "file_id",
            "file_name",
            "record_no",
            f"{outcome_expr} AS outcome",
            f"IF({outcome_expr} = 'unreadable', array_join(sort_array(bad_columns), ','), NULL) AS bad_columns",
            *(
                f"IF(problem IS NULL, {name}, NULL) AS {name}"
                for name in _DISPLAY_COLUMNS
            ),
        )
    )
