"""Salting helpers for joining rows to their group's aggregates when group sizes are skewed.

Every row gets a salt, and each aggregate row records which salts occur in its group. Replicating it for only those
salts spreads a large group over many tasks at no cost to small groups, so hot keys need not be known in advance.
Adaptive query execution can still split any partition that remains too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.operators.hot_keys import prepare_for_skew_join

_NUM_SALTS = 64


def salt_for_id(id_col: str) -> Column:
    """Return the `salt` column. It depends only on the id, so a retried task sends each row to the same partition."""
    return F.pmod(F.hash(id_col), F.lit(_NUM_SALTS)).alias("salt")


def salt_bitmask_agg() -> Column:
    """Return the `salts` aggregate, a bitmask of the salts present in the group."""
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def explode_salts(aggregates_df: DataFrame) -> DataFrame:
    """Replicate each aggregate row once per salt in its group, replacing `salts` with `salt`."""
    salted_df = aggregates_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return prepare_for_skew_join(
        salted_df.filter("getbit(salts, salt) = 1").drop("salts")
    )
