"""CLI tests, including an end-to-end run on a directory that contains only CSV files."""

from __future__ import annotations

from datetime import datetime

import pytest

from tallyfork.cli import main
from tallyfork.jobs import JOBS
from tallyfork.schemas import BASKET_LINES, CATALOG, CATALOGED_LINES
from tallyfork.sources.csv_files import with_row_position
from tallyfork.sources.exports import ITEM_EXPORTS, ORDER_EXPORTS
from tallyfork.sources.lookups import read_lookup_csv
from tallyfork.sources.results import Results
from tests.support import (
    LOCATION_ALIASES,
    assert_matches_sql_definition,
    csv_text,
    make_catalog_entry,
    item,
    order,
    values,
    write_tables,
)


def test_full_run_requires_only_csv_files(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    rows_by_feed = {
        "orders": [order("P-1: 1, P-2: 1", "1 Taco, 1 Novelty")],
        "items": [item(cents=600), item("P-2", "Novelty", 400)],
    }
    for feed in (ORDER_EXPORTS, ITEM_EXPORTS):
        (data_dir / feed.folder).mkdir(parents=True)
        (data_dir / feed.folder / f"{feed.name_part}.csv").write_text(
            csv_text([*feed.columns], rows_by_feed[feed.name]), "utf-8"
        )
    (data_dir / "location_aliases.csv").write_text(
        "Location,Cleaned Name\nKoln Sud,Köln\n", "latin-1"
    )
    catalog_csv = "ProductName,ProductPLU,CleanedName,Price,RevShare,DishType,ItemBrand\nTaco,P-1,Jalapeño Taco,6,Food,,\n"
    (data_dir / "item_catalog.csv").write_text(catalog_csv, "latin-1")
    (tmp_path / "rules.toml").write_text(
        'keyword_brand = "Cantina"\nreporting_start = 2023-07-01\n'
    )

    argv = [
        "run_exports_to_facts",
        f"--data={data_dir}",
        f"--output={output_dir}",
        f"--rules={tmp_path / 'rules.toml'}",
    ]
    main(argv)

    run_store = Results(spark, str(output_dir / "run-000000"))
    assert values(run_store.read("order_fact"), "loc_with_brand", "product_name") == [
        ("Köln - Cantina", "Jalapeño Taco: Qty 1: Price 6.00")
    ]
    exported_catalog_df = read_lookup_csv(
        spark, run_store.path("item_catalog_csv"), "item_catalog"
    )
    assert exported_catalog_df.columns == [*CATALOG]
    assert values(exported_catalog_df, "product_name", "cleaned_name") == [
        ("Novelty", None),
        ("Taco", "Jalapeño Taco"),
    ]

    (data_dir / "item_catalog.csv").write_text(
        f"{catalog_csv}Novelty,P-2,Horchata,4,Drink,,\n", "latin-1"
    )
    main(argv)
    assert values(
        Results(spark, str(output_dir / "run-000001")).read("order_fact"),
        "food_aov",
        "drink_aov",
    ) == [(6, 4)]
    published_store = Results(spark, str(output_dir))
    assert values(published_store.read("item_catalog"), "cleaned_name") == [
        ("Horchata",),
        ("Jalapeño Taco",),
    ]
    assert values(published_store.read("item_catalog", version=1), "cleaned_name") == [
        (None,),
        ("Jalapeño Taco",),
    ]


def test_report_accepts_job_options_and_is_saved_under_job_name(
    spark, small_dir, tmp_path
):
    main(
        ["top_dishes", "--data", small_dir, "--output", str(tmp_path), "--places", "2"]
    )
    report_df = Results(spark, str(tmp_path)).read("top_dishes")
    assert values(report_df.select("sales_rank").distinct(), "sales_rank") == [
        (1,),
        (2,),
    ]


@pytest.fixture(scope="module")
def edited_books(spark, tmp_path_factory) -> tuple[str, str, str]:
    """Return an input directory, an output directory with an added catalog entry, and an input directory with that entry."""
    taco = make_catalog_entry("Taco", "P-1", "Taco")
    cola = make_catalog_entry("Taco Cola", "P-2", "Cola", "Drink")
    base_tables = {
        "order_feed": [order("P-1: 1, P-2: 1", "1 Taco, 1 Taco Cola")],
        "item_feed": [item(cents=600), item("P-2", "Taco Cola", 400)],
        "location_aliases": LOCATION_ALIASES,
        "catalog_edits": [
            {
                **cola,
                "edit_id": 1,
                "edited_at": datetime(2023, 7, 2),
                "is_removal": False,
            }
        ],
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("data"), **base_tables, item_catalog=[taco]
    )
    output_dir = str(tmp_path_factory.mktemp("output"))
    main(["apply_catalog_edits", "--data", data_dir, "--output", output_dir])
    return (
        data_dir,
        output_dir,
        write_tables(
            tmp_path_factory.mktemp("edited"), **base_tables, item_catalog=[taco, cola]
        ),
    )


def test_revenue_class_model_trains_on_published_catalog(spark, edited_books):
    data_dir, output_dir, _ = edited_books
    predictions_df = JOBS["predict_revenue_class"](
        spark, data_dir, catalog_dir=output_dir
    )
    assert values(predictions_df, "product_name", "known_class") == [
        ("Taco", "Food"),
        ("Taco Cola", "Drink"),
    ]


def test_jobs_preserve_case_mapping_config_of_caller_session(spark, awkward_dir):
    caller_session = spark.newSession()
    caller_session.conf.unset("spark.sql.icu.caseMappings.enabled")
    assert_matches_sql_definition(
        JOBS["standardize_order_feed"](caller_session, awkward_dir),
        "standardize_order_feed",
        awkward_dir,
    )
    assert caller_session.conf.get("spark.sql.icu.caseMappings.enabled") == "true"


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_rejects_unknown_config_key(tmp_path, capsys):
    (tmp_path / "rules.toml").write_text('timezone = "UTC"\n')
    with pytest.raises(SystemExit):
        main(
            [
                "order_fact",
                "--data",
                "in",
                "--output",
                "out",
                "--rules",
                str(tmp_path / "rules.toml"),
            ]
        )
    assert "timezone" in capsys.readouterr().err
