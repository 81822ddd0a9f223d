"""Map per-token values, such as loss masks or log-probabilities, from one tokenizer to another.

Both functions take rows with the `alignment` column from `align_tokens` and an array with one value per token of
`side` ("a" or "b"). They use row-level expressions that are linear in text length. The result is null if the array
is null or its length differs from that side's token count. All rows are preserved, including duplicates, and empty
input gives empty output. Other columns pass through; an existing `output_col` is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OTHER_SIDE = {"a": "b", "b": "a"}


def sum_by_group(
    aligned_df: DataFrame, values_col: str, side: str, output_col: str
) -> DataFrame:
    """Add an array with the sum of the values in each alignment group, ignoring nulls.

    Groups cover the same bytes on both sides, which makes the log-probabilities of two models comparable.
    """

    def sum_values(token_indices: Column) -> Column:
        return F.aggregate(
            token_indices,
            F.lit(0.0),
            lambda acc, i: acc + F.zeroifnull(F.col(values_col)[i]),
        )

    sums = _aggregate_ranges(F.col(f"alignment.group_ends_{side}"), sum_values)
    return aligned_df.withColumn(
        output_col, F.when(_matches_token_count(values_col, side), sums)
    )


def project_token_values(
    aligned_df: DataFrame, values_col: str, side: str, output_col: str
) -> DataFrame:
    """Project values onto the other side's tokens, taking the maximum over each token's linked source tokens.

    A projected mask therefore covers every token with a masked byte. Nulls are ignored unless all values are null.
    """
    source_links, target_links = (
        F.col(f"alignment.links_{name}") for name in (side, _OTHER_SIDE[side])
    )

    def max_linked_value(link_indices: Column) -> Column:
        return F.array_max(
            F.transform(link_indices, lambda i: F.col(values_col)[source_links[i]])
        )

    # Each token's links are contiguous.
    ends = F.transform(
        target_links,
        lambda token, i: F.when(~token.eqNullSafe(F.get(target_links, i + 1)), i + 1),
    )
    ends_df = aligned_df.withColumn(
        "alignment", F.col("alignment").withField("link_ends", F.array_compact(ends))
    )
    projected = F.when(
        _matches_token_count(values_col, side),
        _aggregate_ranges(F.col("alignment.link_ends"), max_linked_value),
    )
    return ends_df.withColumn(output_col, projected).withColumn(
        "alignment", F.col("alignment").dropFields("link_ends")
    )


def _aggregate_ranges(ends: Column, agg_func: Callable[[Column], Column]) -> Column:
    """Apply `agg_func` to the indices in each range [previous end, end). The first range starts at 0."""
    return F.transform(
        ends,
        lambda end, i: agg_func(F.sequence(F.zeroifnull(F.get(ends, i - 1)), end - 1)),
    )


def _matches_token_count(values_col: str, side: str) -> Column:
    return F.size(values_col) == F.size(f"alignment.ids_{side}")
