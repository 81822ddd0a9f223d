"""MLlib helpers that produce a prediction for every row, even with little training data."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feature hashing keeps the model size fixed regardless of the number of sites, channels or words.
NUM_HASHED_FEATURES = 1 << 15
# By default, orders at or after this UTC time are held out from training.
HOLDOUT_START = datetime(2023, 11, 1)
# Equivalent to a zero-mean Gaussian prior on the weights with a standard deviation of about 0.4.
_REGULARIZATION_STRENGTH = 6.0


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphabetic tokens. Null gives an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )


def with_token_features(df: DataFrame, tokens: Column) -> DataFrame:
    """Add a `features` vector of hashed binary token indicators."""
    hasher = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    return hasher.transform(df.withColumn("tokens", tokens)).drop("tokens")


def with_column_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """Hash numeric and categorical columns into `features`. Null or unseen values don't contribute to predictions."""
    return FeatureHasher(
        inputCols=columns, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(df)


def logistic_regression(training_rows: int) -> LogisticRegression:
    """Build a classifier that regularizes rare features equally at any data size.

    `regParam` is a per-row penalty, so it is divided by the number of training rows.
    """
    return LogisticRegression(
        regParam=_REGULARIZATION_STRENGTH / training_rows,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )


def with_probabilities(
    df: DataFrame,
    label: Column,
    classifier_factory: Callable[[int], Estimator],
    balanced: bool = False,
) -> DataFrame:
    """Train on the labelled rows and add `probabilities`, a map from each observed class to its probability.

    `classifier_factory` receives the number of training rows. If `balanced`, all classes get equal total weight
    in training. The label must have low cardinality, since the model has one set of coefficients per class.
    """
    train_df = df.withColumn("class", label).filter("class IS NOT NULL")
    class_counts = dict(sorted(train_df.groupBy("class").count().collect()))
    if len(class_counts) < 2:
        constant_map = F.create_map(
            *(
                F.lit(item)
                for class_label in class_counts
                for item in (class_label, 1.0)
            )
        )
        return df.withColumn(
            "probabilities",
            constant_map.cast(f"map<{dict(train_df.dtypes)['class']},double>"),
        )
    classes = F.lit(list(class_counts))
    row_count = sum(class_counts.values())
    class_index = F.array_position(classes, F.col("class")).cast("int") - 1
    weights = F.lit(
        [
            row_count / len(class_counts) / count if balanced else 1.0
            for count in class_counts.values()
        ]
    )
    examples = train_df.select(
        "features",
        class_index.alias("label"),
        F.get(weights, class_index).alias("weight"),
    )
    model = classifier_factory(row_count).setWeightCol("weight").fit(examples)
    probabilities = F.map_from_arrays(classes, vector_to_array(F.col("probability")))
    return model.transform(df).select(*df.columns, probabilities.alias("probabilities"))


def class_probability(class_label: object) -> Column:
    """Return a class's probability from the output of `with_probabilities`, or 0 if it was unseen in training."""
    return F.coalesce(F.try_element_at("probabilities", F.lit(class_label)), F.lit(0.0))
