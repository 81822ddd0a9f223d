"""Predict order outcomes from features available at order time.

Both models train on orders before a cutoff date and return predictions and actuals for the later orders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.functions.labels import is_lost_status
from tallyfork.functions.times import to_local_time, timestamp_ntz_literal
from tallyfork.models import learning
from tallyfork.models.learning import HOLDOUT_START
from tallyfork.operators.baskets import LINE_SEPARATOR
from tallyfork.operators.receipts import merge_snapshots_by_receipt
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.sources.scratch import materialize
from tallyfork.sources.tables import open_tables

# Delivery times outside this range are placeholders, not measurements.
PLAUSIBLE_MINUTES = (1, 180)
_ORDER_TIME_COLUMNS = ("location_id", "channel", "sub_total", "product_plus")


def predict_delivery_minutes(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    held_out_from: datetime = HOLDOUT_START,
) -> DataFrame:
    """Predict delivery time in minutes by linear regression on site, channel, hour, weekday and order size."""
    feed = open_tables(spark, data_dir)["order_feed"].withColumnRenamed(
        "delivery_time_in_minutes", "actual_minutes"
    )
    orders = merge_snapshots_by_receipt(
        feed, ["created_time_utc", "actual_minutes"], _ORDER_TIME_COLUMNS
    )
    delivered = orders.filter(F.col("actual_minutes").between(*PLAUSIBLE_MINUTES))
    features_df = _materialize_model_input(
        delivered, "actual_minutes", _order_context_features(rules), held_out_from
    )
    train_df = features_df.filter("is_training")
    test_df = features_df.filter("NOT is_training")

    min_minutes, max_minutes = (F.lit(float(minutes)) for minutes in PLAUSIBLE_MINUTES)
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", (min_minutes + max_minutes) / 2)
    else:
        regression = LinearRegression(
            labelCol="actual_minutes", regParam=0.05, maxIter=30, tol=1e-4
        )
        predictions = regression.fit(train_df).transform(test_df)
    clamped_minutes = F.least(F.greatest("prediction", min_minutes), max_minutes)
    return predictions.select(
        "receipt_id", "actual_minutes", clamped_minutes.alias("predicted_minutes")
    )


def predict_order_failure(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    held_out_from: datetime = HOLDOUT_START,
) -> DataFrame:
    """Score the risk that an order will be cancelled or fail, as a calibrated probability."""
    is_lost = F.coalesce(is_lost_status(F.col("order_status"), rules), F.lit(False))
    feed = open_tables(spark, data_dir)["order_feed"].withColumn("is_lost", is_lost)
    orders = merge_snapshots_by_receipt(
        feed,
        ["created_time_utc", "is_lost"],
        [*_ORDER_TIME_COLUMNS, "payment", "order_type"],
    )
    features = {
        **_order_context_features(rules),
        "payment": F.col("payment"),
        "order_type": F.col("order_type"),
    }
    features_df = _materialize_model_input(orders, "is_lost", features, held_out_from)
    label = F.when(F.col("is_training"), F.col("is_lost"))
    scored_df = learning.with_probabilities(
        features_df, label, learning.logistic_regression
    )
    return scored_df.filter("NOT is_training").select(
        "receipt_id", "is_lost", learning.class_probability(True).alias("risk")
    )


def _order_context_features(rules: Rules) -> dict[str, Column]:
    """Build order-time features. Value and line count are log-scaled so large catering orders don't dominate."""
    local_time = to_local_time(F.col("created_time_utc"), rules.time_zone)
    return {
        "site": F.col("location_id"),
        "channel": F.col("channel"),
        "hour": F.hour(local_time).cast("string"),
        "weekday": F.weekday(local_time.cast("date")).cast("string"),
        "value": F.log1p(F.abs(F.coalesce("sub_total", F.lit(0)))),
        "lines": F.log(F.array_size(F.split("product_plus", LINE_SEPARATOR))),
    }


def _materialize_model_input(
    orders: DataFrame,
    outcome: str,
    features: dict[str, Column],
    held_out_from: datetime,
) -> DataFrame:
    """Materialize only the columns the model needs, since training scans them repeatedly, and add `features`."""
    is_training = (
        F.col("created_time_utc") < timestamp_ntz_literal(held_out_from)
    ).alias("is_training")
    inputs = orders.select(
        "receipt_id",
        outcome,
        is_training,
        *(value.alias(name) for name, value in features.items()),
    )
    return learning.with_column_features(
        materialize(inputs, "model-inputs"), list(features)
    )
