"""Tests for the optimized operators against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyfork.operators.itemsets import find_frequent_itemsets
from tallyfork.operators.linking import find_connected_components
from tallyfork.operators.running_totals import add_running_totals
from tests.support import values


def random_words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return sorted(
        {"".join(rng.choices("aaAb🌮", k=rng.randrange(16))) for _ in range(count)}
    )


def make_words_df(spark, column_name: str, words: list[str]):
    return spark.createDataFrame([(word,) for word in words], f"{column_name} string")


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    return min(
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
        edit_distance(one[1:], other[1:]) + (one[0] != other[0]),
    )


def test_long_shuffled_chain_and_large_star_each_form_one_component(spark):
    nodes = Random(5).sample(range(900), 900)
    chain, star = nodes[:400], nodes[400:898]
    links = [
        (node, f"link {index}")
        for index, pair in enumerate(pairwise(chain))
        for node in pair
    ]
    links += [(node, "hub") for node in star] + [(node, None) for node in nodes]
    components_df = find_connected_components(
        spark.createDataFrame(links, "member int, link string"), "member", "link"
    )
    expected = {
        node: min(component)
        for component in (chain, star)
        for node in component
        if node != min(component)
    }
    assert dict(components_df.collect()) == expected


@pytest.mark.parametrize("most_listed_items", [100, 2])
def test_frequent_itemsets_match_brute_force_counts(
    spark, monkeypatch, most_listed_items
):
    monkeypatch.setattr(
        "tallyfork.operators.itemsets._MOST_LISTED_ITEMS", most_listed_items
    )
    rng = Random(6)
    baskets = [
        sorted(set(rng.choices("aaaabbbccddefghijklmnop", k=rng.randrange(1, 9))))
        for _ in range(200)
    ]
    baskets += [[], ["a", "a rare one", "b"]] * 2
    counts = Counter(
        subset
        for basket in baskets
        for size in (1, 2, 3, 4)
        for subset in combinations(basket, size)
    )
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in baskets], "letters array<string>"
    )
    levels = find_frequent_itemsets(baskets_df, "letters", 3, 4)
    actual = {
        tuple(row["items"]): row.basket_count
        for level_df in levels
        for row in level_df.collect()
    }
    assert actual == {subset: count for subset, count in counts.items() if count >= 3}


def test_running_totals_accumulate_across_slices(spark):
    df = spark.range(100).selectExpr(
        "id", "id % 2 AS side", "id DIV 9 AS slice", "id * id % 7 - 3 AS amount"
    )
    totals_df = add_running_totals(
        df, ["slice"], ["id"], ["side"], total=F.col("amount")
    )
    expected = [
        total
        for side in (0, 1)
        for total in accumulate(row_id**2 % 7 - 3 for row_id in range(side, 100, 2))
    ]
    assert [
        total for _, _, total in values(totals_df, "side", "id", "total")
    ] == expected
