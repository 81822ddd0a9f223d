"""Tests that stored fact tables match a full rebuild as the catalog and other lookup tables change."""

from __future__ import annotations

from datetime import date, datetime

from tallyfork.plans.aliases import adopt_aliases
from tallyfork.plans.catalog import apply_catalog_edits
from tallyfork.plans.facts import item_fact, order_fact
from tallyfork.sources.results import Results
from tallyfork.streaming.orders import stream_order_fact
from tests.support import (
    LOCATION_ALIASES,
    make_catalog_entry,
    item,
    order,
    values,
    write_tables,
)

BASE_EDIT = {"edit_id": 1, "edited_at": datetime(2023, 7, 2), "is_removal": False}
TWO_SALES_TABLES = {
    "order_feed": [order(), order("P-2: 1", "1 Flan", order_id="8")],
    "item_feed": [item(), item("P-2", "Flan", order_id="8")],
    "location_aliases": LOCATION_ALIASES,
    "item_catalog": [
        make_catalog_entry("Taco", "P-1", "Taco"),
        make_catalog_entry("Taco", "P-1", "Tacos"),
        make_catalog_entry("Flan", "P-2", "Flan"),
    ],
    "catalog_edits": [
        make_catalog_entry("Flan", "P-2", "Flan", "Dessert", **BASE_EDIT)
    ],
}


def test_manual_alias_takes_precedence_over_adopted_alias(spark, tmp_path):
    tables = TWO_SALES_TABLES | {"order_feed": [order(), order(location_name="Kln Sd")]}
    store = Results(spark)
    adopted_aliases = [("Kln Sd", "Harbour"), ("Koln Sud", "Alley"), ("Unknown", None)]
    adopt_aliases(
        spark.createDataFrame(
            adopted_aliases, "location_name string, cleaned_name string"
        ),
        store,
    )
    fact_df = order_fact(spark, write_tables(tmp_path, **tables), store.folder)
    assert values(fact_df, "location") == [("Cologne South",), ("Harbour",)]
