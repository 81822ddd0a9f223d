"""Tests for CSV delivery, quarantine replay and charge allocation against hand-computed results.

The malformed records are synthetic.
"""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path
from tallyfork.plans.delivery import deliver_run_as_csv
from tallyfork.plans.facts import publish_item_fact_csv
from tallyfork.plans.lines import order_residuals
from tallyfork.plans.quarantine import replay_quarantined_records
from tallyfork.reports.charges import allocate_order_charges
from tallyfork.schemas import ITEM_FACT, TOTALS_AUDIT
from tallyfork.sources import csv_files
from tallyfork.sources.exports import ITEM_EXPORTS, ORDER_EXPORTS, ExportFeed
from tallyfork.sources.results import Results
from tests.support import (
    LOCATION_ALIASES,
    Record,
    csv_text,
    make_catalog_entry,
    item,
    order,
    count_shuffled_rows,
    settings,
    values,
    write_tables,
)

EARLIER_ORDER_FIELDS = {
    "order_id": "9",
    "created_time_utc": datetime(2023, 6, 30, 22, 10),
}
ORDERS = [order("P-1: 1, P-2: 1", "1 Taco, 1 Cola"), order(**EARLIER_ORDER_FIELDS)]
ITEMS = [item(cents=600), item("P-2", "Cola", 300), item(**EARLIER_ORDER_FIELDS)]
CATALOG_ENTRIES = [
    make_catalog_entry("Taco", "P-1", "Taco"),
    make_catalog_entry("Cola", "P-2", ' "Cola", '),
]
LOOKUP_TABLES = {"location_aliases": LOCATION_ALIASES, "item_catalog": CATALOG_ENTRIES}


def make_upload(file_id: int, feed: ExportFeed, csv_text: str) -> Record:
    return {
        "file_id": file_id,
        "folder": feed.folder,
        "file_name": f"{feed.name_part}.csv",
        "csv_text": csv_text,
    }


def test_file_names_sort_in_row_order_beyond_1000_files_per_task(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 1)
    store = Results(spark)
    store.publish("numbers", csv_files.csv_writer(spark.range(1015, numPartitions=1)))
    part_files = sorted(Path(store.path("numbers")).glob("part-*"))
    assert [int(file.read_text().split()[1]) for file in part_files] == list(
        range(1015)
    )


def test_run_delivery_writes_14_outputs_with_headers(spark, tmp_path):
    exports = (1, ORDER_EXPORTS, ORDERS), (2, ITEM_EXPORTS, ITEMS)
    uploads = [
        make_upload(file_id, feed, csv_text([*feed.columns], rows))
        for file_id, feed, rows in exports
    ]
    store = Results(spark)
    delivered_df = deliver_run_as_csv(
        spark,
        write_tables(tmp_path, export_files=uploads, **LOOKUP_TABLES),
        store.folder,
    )
    item_fact = values(
        delivered_df.filter("output_name = 'item_fact'"),
        "row_position",
        "product_name",
        "amount",
    )
    assert item_fact == [(1, "Taco", 10), (2, "Taco", 6), (3, ' "Cola", ', 3)]

    headers = {
        output_dir.name: {
            tuple(next(csv.reader(file.read_text().splitlines())))
            for file in output_dir.glob("part-*")
        }
        for output_dir in Path(store.path("run_delivery")).glob("[a-z]*")
    }
    assert len(headers) == 14 and all(
        len(distinct_headers) == 1 for distinct_headers in headers.values()
    )
    assert (headers["item_fact"], headers["multiple_entries"]) == (
        {tuple(ITEM_FACT)},
        {tuple(TOTALS_AUDIT)},
    )
    assert headers["raw_orders"] == {tuple(ORDER_EXPORTS.raw_columns)}


def test_charges_are_allocated_to_the_cent(spark, tmp_path):
    basket = {"codes": "P-1: 1, P-2: 1, P-3: 1", "names": "1 A, 1 B, 1 C"}
    charges = {
        "discount_total": "-1",
        "delivery_cost": "0.02",
        "tip": "1",
        "driver_tip": None,
    }
    prices = {"7": (100, 100, 100), "8": (100, 500, -200), "9": (0, 0, -100)}
    data_dir = write_tables(
        tmp_path,
        order_feed=[
            order(**basket, **charges, order_id=order_id) for order_id in prices
        ],
        item_feed=[
            item(f"P-{n}", "", price, order_id=order_id)
            for order_id in prices
            for n, price in enumerate(prices[order_id], 1)
        ],
        location_aliases=LOCATION_ALIASES,
        item_catalog=[
            make_catalog_entry(name, f"P-{n}", name) for n, name in enumerate("ABC", 1)
        ],
    )
    allocations = (
        allocate_order_charges(spark, data_dir)
        .orderBy("primary_key", "product_plu")
        .collect()
    )
    assert [int(100 * row.promotion_share) for row in allocations] == [
        -34,
        -33,
        -33,
        -17,
        -83,
        0,
        -34,
        -33,
        -33,
    ]
    assert [int(100 * row.fee_share) for row in allocations] == [
        1,
        1,
        0,
        0,
        2,
        0,
        1,
        1,
        0,
    ]
    assert {row.tips_share for row in allocations} == {None} and allocations[
        0
    ].net_revenue == 0.66


def test_row_positions_span_files_and_batches_without_shuffling_records(
    spark, monkeypatch
):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 70)
    df = Results(spark).save_csv("numbers", spark.range(1000, numPartitions=2))
    few_tasks_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "33",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, few_tasks_conf):
        numbered_df = csv_files.with_row_position(df)
        assert count_shuffled_rows(numbered_df) <= 2 * len(df.inputFiles())
        assert sorted(numbered_df.collect()) == [(i + 1, i) for i in range(1000)]
