"""Exact top-k search by inner product over integer vectors, with an impact-ordered index.

Vectors are hash-partitioned into shards and queries into blocks, and a task searches one shard for one block.
The index has one posting list per dimension and sign, sorted by descending quantised magnitude. A query accumulates
the segments of those lists score-at-a-time, largest contribution first (Anh and Moffat, 2006). It terminates early
once bounds on the unread postings and the rounding error leave few top-k candidates, then rescores those
exactly.
"""

from __future__ import annotations

import math
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfork.llm.runtime import prepare_workers
from tallyfork.operators.sizing import spread
from tallyfork.sources.scratch import materialize

IMPACT_LEVELS = 64
# Each pass divides the contribution cutoff for reading segments by this factor.
_PASS_RATIO = 4
# Keep reading postings until the remaining candidates are at most this fraction of the shard.
_RESCORED_SHARE = 1 / 16
# Minimum number of queries needed to amortize rebuilding a shard's index.
_QUERIES_PER_INDEX = 512
# A search can't overflow int64 if the query's score bound is below this limit.
_INT64_SCORE_LIMIT = 2.0**60
_INT64_INFO = np.iinfo(np.int64)
_FULL_SCORE_BYTES = 20
_RESULT_TYPE = pa.struct(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "whole_score": pa.binary(),
    }
)


def quantise(vector_col: str, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = F.forall(vector_col, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_size: int = 16_384,
    block_size: int = 16_384,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and the integer array `vector`; other columns are ignored. Ties go to the smaller ID,
    and a query never matches its own ID. Shorter vectors are zero-padded. Rows with a null ID, vector or component
    are dropped, and rows are deduplicated by ID, keeping the minimum vector. Empty input gives no rows.
    Ranks are exact for components of any magnitude; reported scores are clamped to the int64 range. `shard_size`
    and `block_size` bound task memory and don't affect the results.
    """
    prepare_workers(queries.sparkSession)
    queries, candidates = (
        materialize(_deduplicate_vectors(vectors), "vectors")
        for vectors in (queries, candidates)
    )
    num_shards = candidates.count() // shard_size + 1
    num_blocks = count_blocks(
        queries.count(),
        block_size,
        queries.sparkSession.sparkContext.defaultParallelism // num_shards,
    )

    def partition_and_replicate(
        vectors: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = vectors.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return spread(replicated, "shard", "block").groupBy("shard", "block")

    cogrouped = partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).cogroup(
        partition_and_replicate(candidates, "shard", num_shards, "block", num_blocks)
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), F.desc("whole_score"), "vec_id"
    )
    matches = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score long, whole_score binary"
    )
    ranked = matches.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def count_blocks(num_queries: int, block_size: int, cores_per_shard: int) -> int:
    """Return the number of query blocks.

    Each block replicates all candidates, so blocks beyond what `block_size` requires are only added to use idle cores.
    """
    return max(
        num_queries // block_size + 1,
        min(num_queries // _QUERIES_PER_INDEX + 1, cores_per_shard),
    )


class ImpactIndex:
    """Impact-ordered inverted index for one shard, with one segment of postings per dimension, sign and level.

    Vectors and queries must have the same type: either int64 or arbitrary-precision Python ints.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions]
        step = -(-int(np.abs(values).max(initial=1)) // IMPACT_LEVELS)
        # Level 0 holds the largest components. A level's impact is within `_rounding` of every component in it.
        self._largest = step * np.arange(IMPACT_LEVELS, -1, -1).astype(vectors.dtype)
        self._rounding = step // 2
        levels = IMPACT_LEVELS - 1 - ((np.abs(values) - 1) // step).astype(np.int64)
        segments = (2 * dimensions + (values < 0)) * (IMPACT_LEVELS + 1) + levels
        order = np.argsort(segments, kind="stable")
        self._rows = rows[order]
        self._impacts = (np.sign(values) * (self._largest[levels] - self._rounding))[
            order
        ]
        all_segments = np.arange(2 * vectors.shape[1] * (IMPACT_LEVELS + 1))
        self._starts = np.searchsorted(segments[order], all_segments).reshape(
            -1, IMPACT_LEVELS + 1
        )
        self.postings_read = 0

    def search(
        self, query: np.ndarray, k: int, own_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top `k` vectors, excluding `own_id`."""
        candidates = self._possible_members(
            query, k, np.flatnonzero(self._ids != own_id)
        )
        scores = self._vectors[candidates] @ query
        top_k = np.lexsort((self._ids[candidates], -scores))[:k]
        return self._ids[candidates[top_k]], scores[top_k]

    def _possible_members(
        self, query: np.ndarray, k: int, candidates: np.ndarray
    ) -> np.ndarray:
        posting_lists = np.flatnonzero(query.repeat(2))
        weights = query[posting_lists // 2]
        # Upper bound on each segment's contribution. Only lists matching the query's sign can increase a score.
        upper_bounds = np.abs(weights)[:, None] * self._largest
        increases_score = (weights < 0) == (posting_lists % 2 == 1)
        rounding_bound = self._rounding * np.abs(query).sum()

        partial_scores = np.zeros(len(self._ids), query.dtype)
        cursors = self._starts[posting_lists, 0]
        cutoff = int(upper_bounds.max(initial=0))
        while cutoff > 0 and len(candidates) > max(k, _RESCORED_SHARE * len(self._ids)):
            cutoff //= _PASS_RATIO
            levels = (upper_bounds > cutoff).sum(axis=1)
            stops = self._starts[posting_lists, levels]
            self._accumulate(partial_scores, weights, cursors, stops)
            cursors = stops
            unread_bound = upper_bounds[np.arange(len(posting_lists)), levels][
                increases_score
            ].sum()
            # Exact scores of the current top k give a lower bound on the k-th best. Prune candidates that can't reach it.
            candidate_scores = partial_scores[candidates]
            threshold = (
                self._vectors[candidates[np.argpartition(candidate_scores, -k)[-k:]]]
                @ query
            ).min()
            candidates = candidates[
                candidate_scores + (unread_bound + rounding_bound) >= threshold
            ]
        return candidates

    def _accumulate(
        self,
        scores: np.ndarray,
        weights: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        for weight, start, stop in zip(
            weights.tolist(), starts.tolist(), stops.tolist()
        ):
            if start < stop:
                np.add.at(
                    scores, self._rows[start:stop], weight * self._impacts[start:stop]
                )
                self.postings_read += stop - start


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    vector_arrays = [table["vector"].combine_chunks() for table in (block, shard)]
    width = max(
        vectors.value_lengths().to_numpy().max(initial=0) for vectors in vector_arrays
    )
    queries, vectors = map(partial(_to_matrix, width), vector_arrays)
    max_magnitude = np.abs(vectors.astype(float)).max(initial=0) + IMPACT_LEVELS
    fits_int64 = (
        np.abs(queries.astype(float)).sum(axis=1) + 1
    ) * max_magnitude < _INT64_SCORE_LIMIT
    dtypes = (np.int64 if fits else object for fits in fits_int64)
    get_index = cache(
        lambda dtype: ImpactIndex(
            shard["vec_id"].to_numpy(), vectors.astype(dtype, copy=False)
        )
    )
    matches = [
        (query_id, vec_id, *_encode_sortable_score(int(score)))
        for query_id, query, dtype in zip(block["vec_id"].to_pylist(), queries, dtypes)
        for vec_id, score in zip(
            *get_index(dtype).search(query.astype(dtype), k, query_id)
        )
    ]
    return pa.Table.from_struct_array(pa.array(matches, _RESULT_TYPE))


def _encode_sortable_score(score: int) -> tuple[int, bytes | None]:
    """Return the score clamped to int64, plus an order-preserving byte encoding if it is at or beyond the limits."""
    clamped = min(max(score, _INT64_INFO.min), _INT64_INFO.max)
    biased = score + 256**_FULL_SCORE_BYTES // 2
    return clamped, (
        None
        if _INT64_INFO.min < score < _INT64_INFO.max
        else biased.to_bytes(_FULL_SCORE_BYTES)
    )


def _to_matrix(width: int, vectors: pa.ListArray) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
