"""Interval operations on two large sets of periods, without broadcasting either.

A period is a half-open numeric interval [`begins`, `ends`) with `begins` < `ends`, so adjacent periods don't
overlap. Only periods with equal `keys` are compared, and keys and bounds must be non-null. The cost of processing
a period does not grow with its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.operators.running_totals import add_running_totals
from tallyfork.sources.scratch import materialize

# Ratio between the bin widths of consecutive levels.
_BIN_GROWTH_FACTOR = 16
_MAX_LONG = 2**63 - 1


def measure_overlap(
    df: DataFrame, periods: DataFrame, keys: Sequence[str], slice_length: int
) -> DataFrame:
    """Add each row's count of `overlapping` periods, total overlap length (`shared`) and covered length (`cover`).

    Avoids a pairwise join: a sweep line computes running totals at every endpoint, and a row's metrics are the
    totals at its end minus those at its start. Each task sorts the distinct endpoints of one key and slice.
    """
    loads = _compute_running_load(periods, keys, slice_length, also_at=df)
    moment = F.col("moment").cast("decimal(19,0)")
    load = F.col("load")
    cumulative = add_running_totals(
        loads,
        ["slice"],
        ["moment"],
        keys,
        changed_at=F.col("change") * moment,
        switched_at=_threshold_crossing(1) * moment,
    )
    totals = F.struct(
        F.expr("begun_through - begun AS begun_before"),
        F.expr("begun_through - load AS ended_through"),
        (load * moment - F.col("changed_at")).alias("shared"),
        ((load > 0).cast("int") * moment - F.col("switched_at")).alias("cover"),
    )
    profile = materialize(
        cumulative.select(*keys, "moment", totals.alias("totals")), "overlap-profile"
    )
    joined = df
    for endpoint in ("begins", "ends"):
        joined = joined.join(
            profile.toDF(*keys, endpoint, f"_{endpoint}").hint("merge"),
            [*keys, endpoint],
        )
    return joined.selectExpr(
        *df.columns,
        "_ends.begun_before - _begins.ended_through AS overlapping",
        "_ends.shared - _begins.shared AS shared",
        "_ends.cover - _begins.cover AS cover",
    )


def find_high_load_periods(
    periods: DataFrame, keys: Sequence[str], min_load: int, slice_length: int
) -> DataFrame:
    """Return the maximal intervals with at least `min_load` concurrent periods. Results for a key never overlap."""
    if min_load < 1:
        raise ValueError("A spell needs at least one running period.")
    return _periods_between_crossings(
        periods, keys, _threshold_crossing(min_load), slice_length
    )


def subtract_periods(
    df: DataFrame, periods: DataFrame, keys: Sequence[str], bin_length: int
) -> DataFrame:
    """Subtract `periods` from each row, returning one row per maximal uncovered subinterval, with its bounds.

    Fully covered rows are dropped, and rows with no overlap are unchanged. Rows are joined only to the gaps between
    periods, so fan-out doesn't depend on how many periods overlap each other. See `join_overlapping`.
    """
    # Sentinel periods just outside each key's range bound its first and last gaps.
    key_bounds = (
        df.groupBy(*keys)
        .agg(F.min("begins").alias("begins"), F.max("ends").alias("ends"))
        .dropna()
    )
    sentinels = key_bounds.selectExpr(
        *keys, "stack(2, begins - 1, begins, ends, ends + 1)"
    )
    padded_periods = periods.select(*keys, "begins", "ends").union(sentinels)
    gaps = materialize(
        _periods_between_crossings(
            padded_periods, keys, -_threshold_crossing(1), bin_length
        ),
        "gaps",
    )
    clipped_bounds = {
        "begins": F.greatest("left.begins", "right.begins"),
        "ends": F.least("left.ends", "right.ends"),
    }
    gap_overlaps = join_overlapping(df, gaps, keys, bin_length)
    return gap_overlaps.select(
        [
            clipped_bounds.get(name, F.col("left")[name]).alias(name)
            for name in df.columns
        ]
    )


def join_overlapping(
    left: DataFrame, right: DataFrame, keys: Sequence[str], bin_length: int
) -> DataFrame:
    """Return each pair of overlapping rows as the structs `left` and `right`, with their overlap length `shared`.

    This is an equi-join on hierarchical time bins; `bin_length` should be about the typical period length. A longer
    period is assigned to a coarser level, where it spans at most two bins and is the `host`, and the other side's
    shorter periods are replicated to probe that level. A pair is emitted only in the bin where its overlap starts,
    so no deduplication is needed. Both sides are read twice.
    """
    widths = [bin_length]
    while widths[-1] <= _MAX_LONG // _BIN_GROWTH_FACTOR:
        widths.append(widths[-1] * _BIN_GROWTH_FACTOR)
    bin_level = sum(
        (F.expr("ends - begins") > width).cast("int") for width in widths[:-1]
    )

    def assign_bins(
        df: DataFrame,
        side: str,
        other_df: DataFrame,
        other_side: str,
        min_probe_level: Column,
    ) -> DataFrame:
        other_levels = [
            level for (level,) in other_df.select(bin_level).distinct().collect()
        ]
        probe_roles = (
            F.when(min_probe_level <= level, _bin_role_struct(other_side, F.lit(level)))
            for level in other_levels
        )
        roles = F.array_compact(
            F.array(_bin_role_struct(side, bin_level), *probe_roles)
        )
        width = F.lit(widths).cast("array<bigint>")[F.col("level")]
        first_bin, last_bin = (
            F.call_function("div", endpoint, width)
            for endpoint in (F.col("begins"), F.col("ends") - 1)
        )
        replicated = df.select(
            *keys, "begins", "ends", F.struct("*").alias(side), F.inline(roles)
        )
        return replicated.select(
            *keys,
            "host",
            width.alias("width"),
            F.explode(F.sequence(first_bin, last_bin)).alias("bin"),
            side,
        )

    # Break ties between periods on the same level by using the left side as `host`.
    left_binned = assign_bins(left, "left", right, "right", bin_level + 1)
    right_binned = assign_bins(right, "right", left, "left", bin_level)
    start = "greatest(left.begins, right.begins)"
    end = "least(left.ends, right.ends)"
    return (
        left_binned.join(right_binned.hint("merge"), [*keys, "host", "width", "bin"])
        .filter(f"{start} < {end} AND {start} DIV width = bin")
        .selectExpr(*keys, "left", "right", f"{end} - {start} AS shared")
    )


def _bin_role_struct(host_side: str, level: Column) -> Column:
    return F.struct(F.lit(host_side).alias("host"), level.alias("level"))


def _periods_between_crossings(
    periods: DataFrame, keys: Sequence[str], crossing: Column, slice_length: int
) -> DataFrame:
    """Return the periods that start where `crossing` is 1 and end where it is next -1."""
    crossings = (
        _compute_running_load(periods, keys, slice_length)
        .withColumn("crossing", crossing)
        .filter("crossing <> 0")
    )
    numbered = add_running_totals(
        crossings, ["slice"], ["moment"], keys, spell=F.expr("int(crossing > 0)")
    )
    bounds = F.min("moment").alias("begins"), F.max("moment").alias("ends")
    return (
        numbered.groupBy(*keys, "spell")
        .agg(*bounds)
        .filter("begins < ends")
        .drop("spell")
    )


def _compute_running_load(
    periods: DataFrame,
    keys: Sequence[str],
    slice_length: int,
    also_at: DataFrame | None = None,
) -> DataFrame:
    """Compute the `change` in the number of active periods at each endpoint, and the resulting `load`."""
    events = periods.selectExpr(
        *keys, "stack(2, begins, 1, ends, -1) AS (moment, change)"
    )
    if also_at is not None:
        events = events.union(also_at.selectExpr(*keys, "stack(2, begins, 0, ends, 0)"))
    deltas = (
        events.groupBy(*keys, "moment")
        .agg(F.sum("change").alias("change"), F.expr("count_if(change > 0) AS begun"))
        .withColumn("slice", F.expr(f"moment DIV {slice_length}"))
    )
    loads = add_running_totals(
        deltas,
        ["slice"],
        ["moment"],
        keys,
        load=F.col("change"),
        begun_through=F.col("begun"),
    )
    return materialize(loads, "loads")


def _threshold_crossing(threshold: int) -> Column:
    """Return 1 where the load rises to `threshold` or above, -1 where it falls below, and 0 otherwise."""
    return F.expr(f"int(load >= {threshold}) - int(load - change >= {threshold})")
