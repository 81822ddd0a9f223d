"""Impute missing labels: product revenue class and order brand."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.functions.labels import brand_label, first_brand
from tallyfork.functions.times import timestamp_ntz_literal
from tallyfork.models.learning import (
    HOLDOUT_START,
    logistic_regression,
    class_probability,
    with_probabilities,
    with_token_features,
    tokenize_words,
)
from tallyfork.operators.receipts import merge_snapshots_by_receipt
from tallyfork.operators.similarity import trigrams
from tallyfork.plans.catalog import open_reporting_ledger
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.sources.scratch import materialize
from tallyfork.sources.tables import open_tables

# Matches the product code at the start of each line item in a serialized basket.
_BASKET_CODE_PATTERN = r"(?:\A|, )([^:,]+)"


def predict_revenue_class(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Predict a revenue class for every product name in the catalog, training on the labelled entries.

    Trigram features generalize to mistyped and mis-encoded names. Class weights are balanced because nearly
    all entries are food. Names whose length is a multiple of five are held out for evaluation.
    """
    name = F.col("product_name")
    known_class = F.col("known_class")
    products = (
        open_reporting_ledger(spark, catalog_dir, data_dir, rules)
        .tables["item_catalog"]
        .filter(name.isNotNull())
        .groupBy(name)
        .agg(
            F.min(
                F.when(
                    F.col("rev_share").isin(*rules.revenue_classes), F.col("rev_share")
                )
            ).alias("known_class")
        )
        .withColumn("data_split", _data_split(known_class, F.length(name) % 5 == 0))
    )
    features_df = with_token_features(
        products, F.concat(tokenize_words(name), trigrams(name))
    )
    scored_df = with_probabilities(
        features_df, _training_label(known_class), logistic_regression, balanced=True
    )
    class_scores = (
        F.struct(
            class_probability(revenue_class).alias("confidence"),
            F.lit(revenue_class).alias("predicted_class"),
        )
        for revenue_class in rules.revenue_classes
    )
    return scored_df.withColumn("best", F.array_max(F.array(*class_scores))).select(
        *products.columns, "best.predicted_class", "best.confidence"
    )


def impute_brand_from_basket(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    held_out_from: datetime = HOLDOUT_START,
) -> DataFrame:
    """Predict an order's brand from the product codes and words in its basket.

    This is more accurate than inferring it from the site name. Naive Bayes trains in a single pass over the orders.
    """
    feed = open_tables(spark, data_dir)["order_feed"]
    brands = F.col("brands")
    known_brand = F.col("known_brand")
    orders = (
        merge_snapshots_by_receipt(
            feed, ["created_time_utc", "product_plus"], ["product_names", "brands"]
        )
        .withColumn(
            "known_brand",
            F.when(brands.isNotNull(), brand_label(first_brand(brands), rules)),
        )
        .withColumn(
            "data_split",
            _data_split(
                known_brand,
                F.col("created_time_utc") >= timestamp_ntz_literal(held_out_from),
            ),
        )
        .drop("brands", "created_time_utc")
    )
    tokens = F.concat(
        F.regexp_extract_all("product_plus", F.lit(_BASKET_CODE_PATTERN)),
        tokenize_words(F.col("product_names")),
    )
    features_df = with_token_features(materialize(orders, "baskets"), tokens)
    probability = class_probability(rules.keyword_brand)
    return with_probabilities(
        features_df, _training_label(known_brand), lambda _: NaiveBayes(smoothing=0.1)
    ).select(
        "receipt_id",
        known_brand,
        "data_split",
        F.when(probability >= 0.5, rules.keyword_brand)
        .otherwise(rules.default_brand)
        .alias("predicted_brand"),
        probability.alias(f"{rules.keyword_brand.lower()}_probability"),
    )


def _data_split(label: Column, is_held_out: Column) -> Column:
    return (
        F.when(label.isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def _training_label(label: Column) -> Column:
    return F.when(F.col("data_split") == "train", label)
