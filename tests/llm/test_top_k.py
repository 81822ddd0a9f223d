"""Tests for top-k inner product search against brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfork.llm import jobs
from tallyfork.llm.top_k import ImpactIndex, count_blocks, top_k_by_inner_product
from tests.llm.support import assert_matches_sql, with_clashing_columns, write_corpus


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def compute_brute_force_top_k(
    matrix: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    scores = [
        (vec_id, int(row @ matrix[query_id]))
        for vec_id, row in enumerate(matrix)
        if vec_id != query_id
    ]
    return sorted(scores, key=lambda candidate: (-candidate[1], candidate[0]))[:k]


def test_job_matches_reference_sql(spark, large_dir):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, large_dir),
        jobs.NEAREST_EMBEDDINGS_SQL,
        large_dir,
        "embeddings",
    )


def test_job_handles_invalid_and_variable_length_vectors(spark, tmp_path):
    embeddings = {
        0: [0.5, -0.001],
        1: None,
        2: [1, None],
        3: [math.nan, 1],
        4: [-math.inf, 1],
        5: [0.25],
        6: [],
        50: None,
    }
    embeddings |= {7: [0.5, -0.001, 3], 100: [0, 0]}
    table = pa.table(
        {
            "vec_id": list(embeddings),
            "embedding": pa.array(embeddings.values(), pa.list_(pa.float32())),
        }
    )
    result_df = jobs.nearest_embeddings(
        spark, data_dir := write_corpus(tmp_path, embeddings=table)
    )
    assert sorted(row[1:] for row in result_df.collect() if row.query_id == 0) == [
        (1, 7, 128 * 128 + 1),
        (2, 5, 128 * 64),
        (3, 6, 0),
        (4, 100, 0),
    ]
    assert_matches_sql(result_df, jobs.NEAREST_EMBEDDINGS_SQL, data_dir, "embeddings")


def test_sharding_and_blocking_preserve_results_with_many_ties(spark):
    matrix = np.random.default_rng(0).integers(-3, 4, (300, 4))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    result_df = top_k_by_inner_product(
        vectors_df.filter("vec_id < 20"), vectors_df, k=4, shard_size=70, block_size=6
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (query_id, rank, *neighbor)
        for query_id in range(20)
        for rank, neighbor in enumerate(
            compute_brute_force_top_k(matrix, query_id, 4), 1
        )
    ]


@pytest.mark.parametrize(
    ("queries", "cores_per_shard", "blocks"),
    [(1_000_000, 0, 62), (10_000, 4, 4), (100, 4000, 1), (0, 0, 1)],
    ids=["busy cluster", "idle cores", "few queries", "no queries"],
)
def test_block_count_avoids_unnecessary_candidate_replication(
    queries, cores_per_shard, blocks
):
    assert count_blocks(queries, 16_384, cores_per_shard) == blocks


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 200),
    st.integers(1, 12),
    st.sampled_from([1, 70, 999, 10**7]),
)
def test_index_search_matches_brute_force(seed, num_vectors, dim, max_value):
    rng, k = np.random.default_rng(seed), 1 + seed % 6
    matrix = rng.integers(-max_value, max_value + 1, (num_vectors, dim)) * (
        rng.random((num_vectors, dim)) < rng.random()
    )
    ids, scores = ImpactIndex(np.arange(num_vectors), matrix).search(
        matrix[0], k, own_id=0
    )
    assert list(zip(ids, scores)) == compute_brute_force_top_k(matrix, 0, k)


def test_index_search_terminates_early_when_few_components_dominate():
    matrix = (np.random.default_rng(0).standard_normal((5000, 32)) ** 3 * 20).astype(
        np.int64
    )
    index = ImpactIndex(np.arange(5000), matrix)
    assert list(
        zip(*index.search(matrix[0], 5, own_id=0))
    ) == compute_brute_force_top_k(matrix, 0, 5)
    assert 0 < index.postings_read < np.count_nonzero(matrix) / 3


def test_handles_duplicate_ids_null_ids_and_empty_tables(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [2]), (1, [2]), (2, [3]), (2, [9]), (None, [5])]
    )
    empty_df = make_vectors_df(spark, [])
    assert sorted(
        map(tuple, top_k_by_inner_product(vectors_df, vectors_df, k=5).collect())
    ) == [(1, 1, 2, 6), (2, 1, 1, 6)]
    assert top_k_by_inner_product(vectors_df, empty_df, k=5).collect() == []
    assert top_k_by_inner_product(empty_df, vectors_df, k=5).collect() == []


def test_ranking_is_exact_for_extreme_component_values(spark):
    matrix = np.random.default_rng(0).integers(-80, 80, (60, 6)).astype(object)
    matrix[0, 0], matrix[1:9, 1], matrix[9], matrix[10] = (
        256 * 10**6,
        range(2**40, 2**40 + 8),
        2**63 - 1,
        -(2**63),
    )
    for num_outliers, shard_size in ((1, 16_384), (11, 20)):
        vectors = np.concatenate([matrix[:num_outliers], matrix[11:]])
        vectors_df = make_vectors_df(spark, [*enumerate(vectors.tolist())])
        assert sorted(
            map(
                tuple,
                top_k_by_inner_product(vectors_df, vectors_df, 5, shard_size).collect(),
            )
        ) == [
            (query_id, rank, vec_id, min(max(score, -(2**63)), 2**63 - 1))
            for query_id in range(len(vectors))
            for rank, (vec_id, score) in enumerate(
                compute_brute_force_top_k(vectors, query_id, 5), 1
            )
        ]
