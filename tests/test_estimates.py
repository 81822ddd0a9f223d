"""Tests for sketches, sampling and models: exact columns are checked against SQL, accuracy on held-out rows."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tallyfork.definitions import has_sql_definition, build_query
from tallyfork.jobs import JOBS
from tallyfork.models.demand import forecast_daily_orders
from tallyfork.models.labelling import impute_brand_from_basket, predict_revenue_class
from tallyfork.models.outcomes import predict_delivery_minutes, predict_order_failure
from tallyfork.models.segments import segment_customers
from tallyfork.reports import sketches
from tallyfork.reports.reconciliation import audit_sample
from tallyfork.sources.results import Results
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_catalog_entry,
    order,
    run_sql,
    count_row_occurrences,
    values,
    write_tables,
)

LOCAL_MONTH_SQL = "date_trunc('month', timezone('Europe/Berlin', timezone('UTC', created_time_utc)))::DATE"
RECEIPTS_SUBQUERY = f"({build_query('receipts')})"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def join_with_ground_truth(
    result_df, data_dir: str, sql: str, keys: list[str]
) -> pd.DataFrame:
    """Join the result to a reference query on all shared columns, asserting a one-to-one match."""
    actual_pdf = result_df.toArrow().to_pandas()
    expected_pdf = run_sql(data_dir, sql).to_pandas()
    joined_pdf = actual_pdf.merge(expected_pdf)
    assert (
        len(joined_pdf)
        == len(actual_pdf)
        == len(expected_pdf)
        == len(actual_pdf.drop_duplicates(keys))
        > 0
    )
    return joined_pdf


@pytest.mark.parametrize(
    "name", [name for name in JOBS if not has_sql_definition(name)]
)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_approx_distinct_customers_is_within_tolerance_at_every_cube_level(
    spark, data_dir
):
    sql = f"""
        SELECT location_id, order_month, count(*) AS row_count, count(DISTINCT customer_id) AS guests
        FROM (SELECT *, {LOCAL_MONTH_SQL} AS order_month FROM order_feed)
        WHERE customer_id IS NOT NULL AND location_id IS NOT NULL AND order_month IS NOT NULL
        GROUP BY CUBE (location_id, order_month)
    """
    estimates_df = sketches.approx_distinct_customers(spark, data_dir)
    joined_pdf = join_with_ground_truth(
        estimates_df, data_dir, sql, ["location_id", "order_month"]
    )
    assert (
        (joined_pdf.approx_customers - joined_pdf.guests).abs()
        <= np.maximum(2, 0.05 * joined_pdf.guests)
    ).all()


def test_approx_top_products_includes_frequent_codes_and_excludes_rare_codes(
    spark, data_dir
):
    sql = f"""
        SELECT {LOCAL_MONTH_SQL} AS order_month, product_plus, count(*) AS true_rows,
               (sum(count(*)) OVER (PARTITION BY order_month))::BIGINT AS month_rows
        FROM item_feed WHERE created_time_utc IS NOT NULL AND product_plus LIKE 'P%' GROUP BY 1, 2
    """
    joined_pdf = (
        sketches.approx_top_products(spark, data_dir)
        .toPandas()
        .merge(run_sql(data_dir, sql).to_pandas(), how="outer")
    )
    included_pdf = joined_pdf[joined_pdf.approx_rows.notna()]
    excluded_pdf = joined_pdf[joined_pdf.approx_rows.isna()]
    assert (excluded_pdf.true_rows < 0.01 * excluded_pdf.month_rows).all()
    assert (included_pdf.true_rows >= 0.008 * included_pdf.month_rows).all()
    assert (
        (included_pdf.approx_rows - included_pdf.true_rows).abs()
        <= 0.002 * included_pdf.month_rows
    ).all()


def test_sample_depends_on_the_seed_but_not_on_row_order(spark, awkward_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path,
        **{
            name: rows[::-1] for name, rows in generate_edge_case_tables(seed=1).items()
        },
    )
    sampled_keys = values(audit_sample(spark, awkward_dir), "primary_key")
    assert values(audit_sample(spark, reversed_dir), "primary_key") == sampled_keys
    assert (
        values(audit_sample(spark, awkward_dir, seed=1), "primary_key") != sampled_keys
    )


def test_revenue_class_model_meets_balanced_accuracy_threshold(spark, medium_dir):
    sql = """
        SELECT product_name, min(rev_share) FILTER (rev_share IN ('Food', 'Dessert', 'Drink')) AS known_class,
               IF(known_class IS NULL, 'unlabelled', IF(length(product_name) % 5 = 0, 'test', 'train')) AS data_split
        FROM item_catalog WHERE product_name IS NOT NULL GROUP BY product_name
    """
    products_pdf = join_with_ground_truth(
        predict_revenue_class(spark, medium_dir), medium_dir, sql, ["product_name"]
    )
    test_pdf = products_pdf[products_pdf.data_split == "test"]
    assert products_pdf.confidence.between(0, 1).all()
    assert (test_pdf.predicted_class == test_pdf.known_class).groupby(
        test_pdf.known_class
    ).mean().mean() >= 0.85


def test_revenue_class_model_ignores_case_and_held_out_labels(spark, tmp_path):
    labels = {
        "Beef Taco": "Food",
        "Taco": "Food",
        "Lime Soda": "Drink",
        "Soda": "Drink",
    }
    labels |= {"Tacos": "Dessert", "TACOS": None}
    data_dir = write_tables(
        tmp_path,
        item_catalog=[
            make_catalog_entry(name, "P-1", name, label)
            for name, label in labels.items()
        ],
    )
    unseen_df = predict_revenue_class(spark, data_dir).where("data_split <> 'train'")
    upper_case_prediction, mixed_case_prediction = values(
        unseen_df, "predicted_class", "confidence"
    )
    assert upper_case_prediction == mixed_case_prediction
    assert mixed_case_prediction[0] == "Food"


def test_brand_imputation_meets_accuracy_threshold(spark, medium_dir):
    sql = f"""
        SELECT receipt_id,
               CASE WHEN split_part(brands, ',', 1) ILIKE '%beast%' THEN 'Beast'
                    WHEN brands IS NOT NULL THEN 'House' END
                   AS known_brand,
               IF(brands IS NULL, 'unlabelled', IF(created_time_utc < '2023-11-01', 'train', 'test')) AS data_split
        FROM {RECEIPTS_SUBQUERY} WHERE created_time_utc IS NOT NULL AND product_plus IS NOT NULL
    """
    orders_pdf = join_with_ground_truth(
        impute_brand_from_basket(spark, medium_dir), medium_dir, sql, ["receipt_id"]
    )
    test_pdf = orders_pdf[orders_pdf.data_split == "test"]
    assert orders_pdf.beast_probability.between(0, 1).all()
    assert (
        (orders_pdf.beast_probability >= 0.5) == (orders_pdf.predicted_brand == "Beast")
    ).all()
    assert (test_pdf.predicted_brand == test_pdf.known_brand).mean() >= 0.9


def test_delivery_time_model_beats_training_mean_baseline(spark, medium_dir):
    sql = f"""
        SELECT receipt_id, delivery_time_in_minutes AS actual_minutes,
               avg(actual_minutes) FILTER (created_time_utc < '2023-11-01') OVER () AS training_mean
        FROM {RECEIPTS_SUBQUERY} WHERE actual_minutes BETWEEN 1 AND 180 QUALIFY created_time_utc >= '2023-11-01'
    """
    orders_pdf = join_with_ground_truth(
        predict_delivery_minutes(spark, medium_dir), medium_dir, sql, ["receipt_id"]
    )
    model_mae = (orders_pdf.predicted_minutes - orders_pdf.actual_minutes).abs().mean()
    baseline_mae = (orders_pdf.training_mean - orders_pdf.actual_minutes).abs().mean()
    assert (orders_pdf.predicted_minutes > 0).all()
    assert model_mae <= 0.65 * baseline_mae


def test_failure_model_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    sql = """
        SELECT receipt_id, coalesce(bool_or(regexp_matches(order_status, '(?i)cancel|failed')), false) AS is_lost
        FROM order_feed WHERE receipt_id IS NOT NULL GROUP BY receipt_id HAVING max(created_time_utc) >= '2023-11-01'
    """
    orders_pdf = join_with_ground_truth(
        predict_order_failure(spark, medium_dir), medium_dir, sql, ["receipt_id"]
    )
    num_positive = orders_pdf.is_lost.sum()
    num_negative = (~orders_pdf.is_lost).sum()
    auc = (
        orders_pdf.risk.rank()[orders_pdf.is_lost].sum()
        - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)
    assert auc >= 0.66
    assert abs(orders_pdf.risk.mean() - orders_pdf.is_lost.mean()) <= 0.03


def test_forecast_beats_daily_average_baseline(spark, large_dir):
    sql = f"""
        WITH orders AS (SELECT * FROM {RECEIPTS_SUBQUERY} WHERE location_id IS NOT NULL AND local_date IS NOT NULL)
        SELECT location_id, DATE '2023-12-04' + ahead::INTEGER AS forecast_date,
               count(*) FILTER (local_date = DATE '2023-12-04' + ahead::INTEGER) AS actual_orders,
               count(*) FILTER (local_date <= '2023-12-03') / (SELECT DATE '2023-12-04' - min(local_date) FROM orders)
                   AS baseline_orders
        FROM orders, range(28) days(ahead) GROUP BY location_id, ahead HAVING baseline_orders > 0
    """
    forecast_pdf = join_with_ground_truth(
        forecast_daily_orders(spark, large_dir),
        large_dir,
        sql,
        ["location_id", "forecast_date"],
    )
    model_sse = ((forecast_pdf.forecast_orders - forecast_pdf.actual_orders) ** 2).sum()
    baseline_sse = (
        (forecast_pdf.baseline_orders - forecast_pdf.actual_orders) ** 2
    ).sum()
    assert (forecast_pdf.forecast_orders >= 0).all()
    assert model_sse <= 0.8 * baseline_sse


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_customer_segments_have_low_within_cluster_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT customer_id, count(*) AS order_count, sum(sub_total)::DOUBLE AS spend,
               max(max(created_time_utc)::DATE) OVER () - max(created_time_utc)::DATE AS recency_days
        FROM {RECEIPTS_SUBQUERY} WHERE customer_id IS NOT NULL AND created_time_utc IS NOT NULL AND sub_total > 0 GROUP BY 1
    """
    customers_pdf = join_with_ground_truth(
        segment_customers(spark, data_dir), data_dir, sql, ["customer_id"]
    )
    features = np.column_stack(
        [
            np.log(customers_pdf.order_count),
            np.log(customers_pdf.spend),
            customers_pdf.recency_days,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers_pdf.segment) == set(range(5))
    centroids = np.array(
        [
            features[customers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(customers_pdf)), customers_pdf.segment].sum()
        <= 0.33 * (features**2).sum()
    )


PREDICTION_CASES = [
    (impute_brand_from_basket, "receipt_id", "beast_probability"),
    (predict_delivery_minutes, "receipt_id", "predicted_minutes"),
    (predict_order_failure, "receipt_id", "risk"),
]


def make_receipts(day: date, first_id: int, **outcome) -> list[dict]:
    created_at = datetime(day.year, day.month, day.day, 12)
    return [
        order(receipt_id=first_id + i, created_time_utc=created_at, **outcome)
        for i in range(3)
    ]


@pytest.mark.parametrize(
    ("job", "key", "prediction"),
    [*PREDICTION_CASES, (forecast_daily_orders, "forecast_date", "forecast_orders")],
)
def test_held_out_outcomes_do_not_leak_into_predictions(
    spark, tmp_path, job, key, prediction
):
    success = {"delivery_time_in_minutes": 20}
    failure = {
        "delivery_time_in_minutes": 90,
        "order_status": "FAILED",
        "brands": "Other",
    }
    history = [
        *make_receipts(date(2023, 10, 9), 0, **success),
        *make_receipts(date(2023, 10, 20), 10, **failure, channel="Web"),
    ]
    history += make_receipts(date(2023, 11, 30), 20, **success)
    baseline_dir = write_tables(
        tmp_path / "one",
        order_feed=history + make_receipts(date(2023, 12, 5), 30, **success),
    )
    modified_dir = write_tables(
        tmp_path / "other",
        order_feed=history
        + make_receipts(date(2023, 12, 5), 30, **failure)
        + make_receipts(date(2023, 12, 6), 40, **failure),
    )
    expected, actual = (
        dict(values(job(spark, input_dir), key, prediction))
        for input_dir in (baseline_dir, modified_dir)
    )
    assert {row_key: actual[row_key] for row_key in expected} == pytest.approx(expected)


@pytest.mark.parametrize(
    ("job", "key", "prediction"),
    [*PREDICTION_CASES, (segment_customers, "customer_id", "segment")],
)
def test_models_handle_edge_cases_and_empty_training_set(
    spark, awkward_dir, tmp_path, job, key, prediction
):
    new_orders = make_receipts(
        date(2023, 12, 5), 0, delivery_time_in_minutes=20, customer_id=1
    )
    no_history_dir = write_tables(tmp_path, order_feed=new_orders)
    for input_dir in (awkward_dir, no_history_dir):
        predictions_pdf = job(spark, input_dir).toPandas()
        assert predictions_pdf[key].is_unique and len(predictions_pdf) > 0
        assert np.isfinite(predictions_pdf[prediction]).all()


def test_all_edge_case_product_names_are_classified(spark, awkward_dir):
    sql = (
        "SELECT DISTINCT product_name FROM item_catalog WHERE product_name IS NOT NULL"
    )
    products_pdf = join_with_ground_truth(
        predict_revenue_class(spark, awkward_dir), awkward_dir, sql, ["product_name"]
    )
    assert products_pdf.predicted_class.isin(["Food", "Dessert", "Drink"]).all()
    assert products_pdf.confidence.between(1 / 3, 1).all()


def test_forecast_covers_full_horizon_for_locations_with_sparse_history(
    spark, awkward_dir
):
    forecast_pdf = forecast_daily_orders(spark, awkward_dir).toPandas()
    assert forecast_pdf.groupby("location_id").forecast_date.nunique().to_dict() == {
        "a": 28,
        "b": 28,
    }
    assert (
        np.isfinite(forecast_pdf.forecast_orders) & (forecast_pdf.forecast_orders >= 0)
    ).all()


def test_guest_overlap_is_exact_below_sketch_capacity(spark, small_dir):
    exact_sql = f"""
        WITH groups AS (
            SELECT unnest(['location', 'month']) AS dimension,
                   unnest([location_id, strftime({LOCAL_MONTH_SQL}, '%Y-%m')]) AS name,
                   customer_id
            FROM order_feed WHERE customer_id IS NOT NULL AND location_id IS NOT NULL AND created_time_utc IS NOT NULL),
        guests AS (SELECT dimension, name, list(DISTINCT customer_id) AS ids FROM groups GROUP BY ALL)
        SELECT dimension, a.name AS group_a, b.name AS group_b, len(list_intersect(a.ids, b.ids)) AS shared,
               len(a.ids) - shared, len(b.ids) - shared, len(a.ids) + len(b.ids) - shared
        FROM guests a JOIN guests b USING (dimension) WHERE a.name < b.name
    """
    assert count_row_occurrences(
        sketches.approx_guest_overlap(spark, small_dir).toArrow()
    ) == count_row_occurrences(run_sql(small_dir, exact_sql))


def test_guest_overlap_error_and_sketch_size_are_bounded(spark, tmp_path):
    customers_by_site = {
        "a": range(600_000),
        "b": range(400_000, 900_000),
        "c": range(899_000, 901_000),
        "d": range(-3, 0),
    }
    for site, ids in customers_by_site.items():
        timestamp_expr = "TIMESTAMP_NTZ '2023-05-05' AS created_time_utc"
        df = spark.range(ids.start, ids.stop).selectExpr(
            "id AS customer_id", f"'{site}' AS location_id", timestamp_expr
        )
        df.write.mode("append").parquet(str(tmp_path / "order_feed.parquet"))
    store = Results(spark)
    estimates = sketches.approx_guest_overlap(
        spark, str(tmp_path), store.folder
    ).collect()
    assert len(estimates) == 6
    for _, site_a, site_b, *estimated_counts in estimates:
        a = set(customers_by_site[site_a])
        b = set(customers_by_site[site_b])
        true_counts = [*map(len, (a & b, a - b, b - a, a | b))]
        assert all(
            abs(e - t) <= 2 + 0.05 * (t * true_counts[-1]) ** 0.5
            for e, t in zip(estimated_counts, true_counts)
        )
    assert (
        max(len(row.guests) for row in store.read("guest_set_sketches").collect())
        < 1_100_000
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_guest_turnover_is_exact_below_sketch_capacity(request, spark, folder):
    exact_sql = f"""
        WITH came AS (
            SELECT DISTINCT location_id, customer_id, {LOCAL_MONTH_SQL}::DATE AS month
            FROM order_feed WHERE customer_id IS NOT NULL AND location_id IS NOT NULL AND created_time_utc IS NOT NULL),
        twice AS (
            SELECT *, min(month) OVER (PARTITION BY location_id, customer_id) AS first_month
            FROM (SELECT *, unnest([month, (month + INTERVAL 1 MONTH)::DATE]) AS order_month FROM came)),
        guests AS (
            SELECT location_id, order_month, customer_id, first_month = order_month AS is_new,
                   bool_or(month = order_month) AS came_now, bool_or(month < order_month) AS came_before
            FROM twice WHERE order_month <= (SELECT max(month) FROM came) GROUP BY ALL)
        SELECT location_id, order_month, count_if(came_now), count_if(is_new), count_if(came_now AND came_before),
               count_if(NOT came_before AND NOT is_new), count_if(NOT came_now)
        FROM guests GROUP BY ALL
    """
    data_dir = request.getfixturevalue(folder)
    assert count_row_occurrences(
        sketches.approx_guest_turnover(spark, data_dir).toArrow()
    ) == count_row_occurrences(run_sql(data_dir, exact_sql))


def test_guest_turnover_error_is_bounded_with_small_sketches(spark, tmp_path):
    customers_by_month = {
        1: range(60_000),
        2: range(40_000, 90_000),
        4: range(80_000, 120_000),
    }
    for month, ids in customers_by_month.items():
        timestamp_expr = f"TIMESTAMP_NTZ '2023-0{month}-05' AS created_time_utc"
        df = spark.range(ids.start, ids.stop).selectExpr(
            "id AS customer_id", "'a' AS location_id", timestamp_expr
        )
        df.write.mode("append").parquet(str(tmp_path / "order_feed.parquet"))
    expected_in_thousands = [
        (60, 60, 0, 0, 0),
        (50, 30, 20, 0, 40),
        (0, 0, 0, 0, 50),
        (40, 30, 0, 10, 0),
    ]
    estimates = sorted(
        sketches.approx_guest_turnover(spark, str(tmp_path), sketch_bits=12).collect()
    )
    for row, true_counts in zip(estimates, expected_in_thousands, strict=True):
        assert all(
            abs(e / 1000 - t) <= 4 * (t * 120 / 2**12) ** 0.5
            for e, t in zip(row[2:], true_counts)
        )
