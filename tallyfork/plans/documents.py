"""Jobs that export orders to partners as JSON documents and ingest partner documents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.operators.json_patches import diff_documents
from tallyfork.plans.ledger import Ledger
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.sources.folders import literal_path
from tallyfork.sources.order_documents import (
    DOCUMENT_LINES,
    FLAT,
    NESTED,
    describe_drift,
    parse_documents,
    serialize_documents,
)
from tallyfork.sources.results import Results

_ORDER_PATCH_SCHEMA = "struct<primary_key: string, patch: array<struct<op: string, path: string, value: variant>>>"


def publish_order_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    layout: int = NESTED,
) -> DataFrame:
    """Publish each order and its basket as one JSON line in order_documents, and return the lines read back."""
    if layout not in (FLAT, NESTED):
        raise ValueError(f"There is no layout {layout}.")
    documents = serialize_documents(
        Ledger.open(spark, data_dir, rules).basket_lines, F.lit(layout)
    )
    return round_trip_documents(documents, Results(spark, output_dir))


def publish_order_patches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    layout: int = NESTED,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish changes to the order documents since `as_of`, and return the patch operations read back.

    A partner with the documents built from exports before `as_of` needs only order_patches to catch up. It contains
    one JSON line per changed order, with its primary_key and a JSON Patch. New and deleted orders are added or removed
    at the root path "". Both states use the current lookup tables. `as_of` defaults to the start of the month of the
    latest order export, in UTC.
    """
    if layout not in (FLAT, NESTED):
        raise ValueError(f"There is no layout {layout}.")
    ledger = Ledger.open(spark, data_dir, rules)
    before_df, after_df = (
        serialize_documents(state.basket_lines, F.lit(layout)).select(
            "primary_key", F.col("document").alias(side)
        )
        for side, state in (
            ("before", ledger.known_before(as_of, ["order_feed"])),
            ("after", ledger),
        )
    )
    patches = diff_documents(
        before_df.join(after_df, "primary_key", "full"), "primary_key"
    )
    json_lines = patches.select(
        F.to_json(F.struct("primary_key", "patch"), {"ignoreNullFields": "true"})
    )
    folder = Results(spark, output_dir).publish(
        "order_patches", json_lines.write.format("text")
    )
    stored_patches = _read_json_lines(spark, folder).selectExpr(
        f"parse_json(document)::{_ORDER_PATCH_SCHEMA} AS sent"
    )
    operations = stored_patches.selectExpr("sent.primary_key", "posexplode(sent.patch)")
    return operations.selectExpr(
        "primary_key",
        "pos + 1 AS step",
        "col.op",
        "col.path",
        "to_json(col.value) AS value",
    )


def round_trip_documents(documents: DataFrame, results: Results) -> DataFrame:
    """Write each `document` as a line of UTF-8 text to order_documents, then load the files back."""
    folder = results.publish(
        "order_documents", documents.select("document").write.format("text")
    )
    return load_documents(folder, results)


def load_documents(folder: str, results: Results) -> DataFrame:
    """Load a folder of JSON Lines files in any mix of layouts into document_lines, and return its rows.

    Both partitions are written in one pass. The is_quarantined=true partition holds malformed documents and their errors.
    """
    lines = parse_documents(_read_json_lines(results.spark, folder))
    flagged_lines = lines.withColumn("is_quarantined", F.col("problem").isNotNull())
    stored_lines = results.save(
        "document_lines", flagged_lines, partition_by=["is_quarantined"]
    )
    return stored_lines.select("is_quarantined", *DOCUMENT_LINES)


def read_quarantined_documents(results: Results) -> DataFrame:
    """Return the `problem` and `document` columns for each document quarantined by the latest load."""
    stored_lines = results.read(
        "document_lines",
        {"problem": "string", "document": "string", "is_quarantined": "boolean"},
    )
    return stored_lines.filter("is_quarantined").drop("is_quarantined")


def inspect_documents(folder: str, results: Results) -> DataFrame:
    """Write document_drift: the fields found in a JSON Lines folder, with the first and last file containing each."""
    return results.save(
        "document_drift",
        describe_drift(_read_json_lines(results.spark, folder), "file_name"),
    )


def _read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.text(literal_path(folder), lineSep="\n")
    return lines.selectExpr("value AS document", "_metadata.file_name").filter(
        F.col("document").rlike(r"\S")
    )
