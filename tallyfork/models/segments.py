"""Customer segmentation based on order history."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.operators.receipts import merge_snapshots_by_receipt
from tallyfork.parallel import together
from tallyfork.sources.scratch import materialize
from tallyfork.sources.tables import open_tables


def segment_customers(
    spark: SparkSession, data_dir: str, segments: int = 5, starts: int = 3
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM).

    The three features are standardized and clustered with k-means. Since k-means can converge to a poor
    local optimum, it runs with several seeds and the model with the lowest training cost is kept.
    """
    feed = open_tables(spark, data_dir)["order_feed"]
    customers = (
        merge_snapshots_by_receipt(
            feed, ["customer_id", "created_time_utc", "sub_total"]
        )
        .filter("sub_total > 0")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("sub_total").cast("double").alias("spend"),
            F.unix_date(F.max("created_time_utc").cast("date")).alias("last_day"),
        )
    )
    customers = materialize(customers, "guests")
    features = [F.log("order_count"), F.log("spend"), -F.col("last_day").cast("double")]
    stats = customers.agg(
        F.max("last_day").alias("last_day"),
        F.array(*map(F.avg, features)).alias("means"),
        F.array(*map(F.stddev_pop, features)).alias("deviations"),
    ).first()

    if any(stats.deviations):
        standardized = (
            (feature - mean) / stddev
            for feature, mean, stddev in zip(features, stats.means, stats.deviations)
            if stddev
        )
        features_df = customers.withColumn(
            "features", array_to_vector(F.array(*standardized))
        )
        estimators = (
            KMeans(k=segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment")
            for seed in range(starts)
        )
        models = together(
            spark, *(partial(k_means.fit, features_df) for k_means in estimators)
        )
        segmented = min(models, key=lambda model: model.summary.trainingCost).transform(
            features_df
        )
    else:
        segmented = customers.withColumn("segment", F.lit(0))
    recency = F.lit(stats.last_day).cast("int") - F.col("last_day")
    return segmented.select(
        "customer_id", "order_count", "spend", recency.alias("recency_days"), "segment"
    )
