"""Tests for versioned results and tables updated by key."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyfork.operators.key_filters import may_match
from tallyfork.parallel import together
from tallyfork.sources.folders import exists, scratch_folder, working_step
from tallyfork.sources.results import Results
from tallyfork.sources.scratch import materialize
from tests.support import count_shuffled_rows, values

COLUMNS = {"name": "string", "day": "date", "amount": "int"}


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_failed_write_keeps_previous_version_current(spark):
    results = Results(spark)
    results.save("numbers", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        results.save(
            "numbers",
            spark.range(80).filter(
                F.assert_true(F.col("id") < 79, "disk full").isNull()
            ),
        )
    assert results.read("numbers").count() == 3

    results.save("numbers", spark.range(5))
    assert (
        results.read("numbers", version=0).count(),
        results.read("numbers").count(),
    ) == (3, 5)


def test_missing_result_error_includes_result_name(spark):
    with pytest.raises(FileNotFoundError, match="numbers"):
        Results(spark).read("numbers")


def test_working_step_cleans_up_only_its_own_materialized_files(spark):
    outside_df = materialize(spark.range(1), "outside")
    with working_step(spark):
        (inside_df,) = together(spark, partial(materialize, spark.range(1), "inside"))
        files = inside_df.inputFiles()
        assert all(exists(spark, file) for file in files)
    assert not any(exists(spark, file) for file in files)
    assert outside_df.count() == materialize(spark.range(1), "afterwards").count() == 1


def test_csv_round_trip_preserves_special_characters(spark):
    rng = Random(3)
    texts = [
        '"\0',
        *(
            "".join(rng.choices('a ,"\0\\#\n\r\t\ufeff', k=rng.randint(1, 6)))
            for _ in range(3000)
        ),
    ]
    df = spark.createDataFrame(
        [(text, text) for text in texts], "first string, last string"
    )
    assert Counter(Results(spark).save_csv("texts", df).collect()) == Counter(
        df.collect()
    )


def test_large_key_filter_has_bounded_shuffle_and_no_false_negatives(spark):
    keys_df = spark.range(200_000, numPartitions=1)
    filtered_df = may_match(spark.range(199_000, 201_000), keys_df, ["id"])
    assert count_shuffled_rows(filtered_df) <= 2**17
    ids = {row.id for row in filtered_df.collect()}
    assert ids >= set(range(199_000, 200_000)) and len(ids) < 1010
