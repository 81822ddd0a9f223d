"""Deduplicate, query, extend and edit the manually maintained product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfork.functions.ordering import struct_field_paths, nulls_last_sort_key
from tallyfork.operators.changes import union_with_presence_flags
from tallyfork.operators.joins import join_null_safe
from tallyfork.operators.sizing import broadcast_if_small
from tallyfork.schemas import CATALOG, CATALOG_ATTRIBUTES, CATALOG_KEY


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Keep the minimum entry per name and code. Nulls sort last, so populated entries take priority over pending."""
    return (
        catalog.groupBy(*CATALOG_KEY)
        .agg(F.min(nulls_last_sort_key(CATALOG_ATTRIBUTES)).alias("entry"))
        .select(*CATALOG_KEY, *struct_field_paths("entry", CATALOG_ATTRIBUTES))
    )


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Return deduplicated entries, flagging those that are pending or conflict with a populated duplicate."""
    entry = nulls_last_sort_key(CATALOG_ATTRIBUTES)
    return (
        catalog.groupBy(*CATALOG_KEY)
        .agg(
            F.min(entry).alias("entry"),
            F.max(F.when(F.col("cleaned_name").isNotNull(), entry)).alias(
                "last_filled"
            ),
            F.count("*").alias("entry_count"),
        )
        .select(
            *CATALOG_KEY,
            *struct_field_paths("entry", CATALOG_ATTRIBUTES),
            "entry_count",
            F.col("last_filled").isNull().alias("is_pending"),
            F.coalesce(F.col("last_filled") != F.col("entry"), F.lit(False)).alias(
                "is_conflicting"
            ),
        )
    )


def enrich_with_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join catalog attributes onto lines. product_name becomes the cleaned name, or null if unmapped.

    The original name is kept as source_name, and is_listed indicates whether the line has a catalog entry.
    """
    entries = broadcast_if_small(
        deduplicate_catalog(catalog).withColumn("is_listed", F.lit(True))
    )
    return (
        join_null_safe(lines, entries, ["product_plu"], ["product_name"], "left")
        .withColumnsRenamed(
            {"product_name": "source_name", "cleaned_name": "product_name"}
        )
        .withColumn("is_listed", F.col("is_listed").isNotNull())
    )


def find_unlisted_products(enriched_lines: DataFrame) -> DataFrame:
    """Return the distinct names and codes that were sold but have no catalog entry, populated or pending."""
    return (
        enriched_lines.filter(~F.col("is_listed"))
        .selectExpr("source_name AS product_name", "product_plu")
        .distinct()
    )


def add_pending_entries(catalog: DataFrame, enriched_lines: DataFrame) -> DataFrame:
    """Append a blank entry, flagged is_new, for each unlisted product. These must be filled in manually."""
    existing = deduplicate_catalog(catalog).withColumn("is_new", F.lit(False))
    return existing.unionByName(
        find_unlisted_products(enriched_lines).withColumn("is_new", F.lit(True)),
        allowMissingColumns=True,
    )


def diff_catalogs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the entries present in only one of two catalogs, flagged was_there or is_there."""
    return union_with_presence_flags(
        deduplicate_catalog(before), deduplicate_catalog(after), CATALOG
    ).filter("was_there <> is_there")


def apply_catalog_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the `diff_catalogs` output from another copy of the catalog into this one. Other entries are unchanged.

    A blank entry that is new in that copy came from an earlier version, so it doesn't overwrite one populated since.
    """
    overridden_keys = changes.filter("was_there OR cleaned_name IS NOT NULL").select(
        *CATALOG_KEY
    )
    unchanged = join_null_safe(
        catalog, overridden_keys, [], list(CATALOG_KEY), "left_anti"
    )
    return deduplicate_catalog(
        unchanged.unionByName(changes.filter("is_there").select(*CATALOG))
    )


def get_latest_edits(edits: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest edit per product, or per product and `extra_keys` if given."""
    edit_columns = [
        name
        for name in ("edited_at", "edit_id", "is_removal", *CATALOG_ATTRIBUTES)
        if name not in extra_keys
    ]
    latest = edits.groupBy(*CATALOG_KEY, *extra_keys).agg(
        F.max(F.struct(*edit_columns)).alias("edit")
    )
    return latest.select(*CATALOG_KEY, *extra_keys, "edit.*")


def edited_catalog(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply all edits to the catalog, recording last_edit_id for each edited entry."""
    latest = get_latest_edits(
        _to_baseline_edits(catalog).unionByName(edits, allowMissingColumns=True)
    )
    return latest.filter(~F.col("is_removal")).select(
        *CATALOG, F.col("edit_id").alias("last_edit_id")
    )


def build_catalog_history(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per product version. Open-ended validity bounds are null."""
    events = _to_baseline_edits(catalog).unionByName(
        get_latest_edits(edits, "edited_at"), allowMissingColumns=True
    )
    edit_window = Window.partitionBy(*CATALOG_KEY).orderBy(
        F.asc_nulls_first("edited_at")
    )
    entry = F.when(~F.col("is_removal"), F.struct(*CATALOG_ATTRIBUTES))
    return (
        events.withColumn(
            "changes_entry", ~entry.eqNullSafe(F.lag(entry).over(edit_window))
        )
        .filter("changes_entry")
        .withColumn("valid_to", F.lead("edited_at").over(edit_window))
        .filter(~F.col("is_removal"))
        .select(
            *CATALOG_KEY,
            F.row_number().over(edit_window).alias("version_no"),
            F.col("edited_at").alias("valid_from"),
            "valid_to",
            *CATALOG_ATTRIBUTES,
        )
    )


def _to_baseline_edits(catalog: DataFrame) -> DataFrame:
    """Convert the initial entries to edits with no timestamp, which sort before all real edits."""
    return deduplicate_catalog(catalog).withColumn("is_removal", F.lit(False))
