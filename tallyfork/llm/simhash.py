"""Detect near-duplicate documents by the Hamming distance between their 64-bit SimHash fingerprints.

Links are found by multi-index hashing (Norouzi, Punjani and Fleet, 2012). Two fingerprints at distance d are within
d / 2 in at least one of their two 32-bit segments, so each segment is indexed separately and each entry probes a
small Hamming ball around its value. Candidates are verified on all 64 bits, and there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyfork.llm.corpus import lookup_documents, select_id_and_text
from tallyfork.llm.runtime import prepare_workers
from tallyfork.llm.salting import explode_salts, salt_for_id, salt_bitmask_agg
from tallyfork.operators.hot_keys import prepare_for_skew_join
from tallyfork.operators.linking import find_connected_components
from tallyfork.sources.scratch import materialize

HASH_SEED = 42
_SEGMENT_BITS = 32
_SHINGLES_PER_CHUNK = 1 << 16
_MAX_BUFFERED_LINKS = 1 << 19


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` (a signed long) and `component_id` (the lowest linked id).

    Fingerprints are linked if they differ in at most `max_distance` bits, and links are transitive. Null and blank
    texts have fingerprint 0 and are linked like any other; long texts are not truncated. Duplicate rows each get a
    result. Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return link_fingerprints(
        select_id_and_text(docs).withColumn(
            "fingerprint", compute_fingerprints("text")
        ),
        max_distance,
    )


def link_fingerprints(
    df: DataFrame, max_distance: int, block_size: int = 512
) -> DataFrame:
    """Find the connected components of rows that already have a non-null `doc_id` and `fingerprint`.

    Index entries are verified in blocks of about `block_size`, which bounds task memory without affecting results.
    """
    prepare_workers(df.sparkSession)
    fingerprints_df = materialize(
        df.select("doc_id", "fingerprint", salt_for_id("doc_id")), "fingerprints"
    )
    # Deduplicate by fingerprint so that exact duplicates are searched only once.
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), salt_bitmask_agg()
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")

    clusters_df = materialize(
        _cluster_fingerprints(distinct_df, max_distance, block_size),
        "close-fingerprints",
    )
    # Use sort-merge joins: these tables grow with the corpus and take many times their stored size when broadcast.
    roots_df = find_connected_components(
        clusters_df.join(distinct_df.hint("merge"), "fingerprint"),
        member="first_id",
        link="cluster",
    )
    components_df = distinct_df.join(roots_df.hint("merge"), "first_id", "left").select(
        "fingerprint", "salts", F.coalesce("leader", "first_id").alias("component_id")
    )
    labelled_df = fingerprints_df.join(
        explode_salts(components_df).hint("merge"), ["fingerprint", "salt"]
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component: the document with the lowest id, with all its columns."""
    components_df = find_near_duplicates(docs, shingle_words, max_distance)
    return lookup_documents(
        docs, components_df.filter("doc_id = component_id").select("doc_id").distinct()
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in over half of its shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words`
    words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _cluster_fingerprints(
    distinct_df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return (`fingerprint`, `cluster`) rows that preserve the graph's connectivity without listing every link."""
    # If every segment exceeded its radius, the total distance would exceed max_distance.
    radii = [
        radius for radius in (max_distance // 2, (max_distance - 1) // 2) if radius >= 0
    ]
    blocks_df = _build_segment_blocks(distinct_df, len(radii), block_size)
    # Meet in the middle: each side covers half the radius, so two small Hamming balls replace one large one. The
    # smaller value is the probe and flips the highest differing bit, so it only needs points at or above its value.
    probes_df = _explode_hamming_ball(
        blocks_df, [(radius + 1) // 2 for radius in radii]
    ).filter("point >= value")
    entries_df = _explode_hamming_ball(blocks_df, [radius // 2 for radius in radii])
    join_condition = f"""
        probe.point = entry.point
        AND (probe.value < entry.value
             OR probe.value = entry.value AND probe.point = probe.value AND probe.block <= entry.block)
        AND exists(probe.members, a -> exists(entry.members, b -> a != b AND bit_count(a ^ b) <= {max_distance}))
    """
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast the Hamming balls.
    matches_df = probes_df.alias("probe").join(
        entries_df.hint("merge").alias("entry"), F.expr(join_condition)
    )
    return matches_df.selectExpr(
        "probe.members AS probes", "entry.members AS entries"
    ).mapInArrow(
        partial(_verify_candidates, max_distance), "fingerprint long, cluster long"
    )


def _build_segment_blocks(
    distinct_df: DataFrame, num_segments: int, block_size: int
) -> DataFrame:
    """Group fingerprints into blocks by `value`, which holds a segment's bits prefixed with the segment index."""
    segment_values = [
        F.shiftrightunsigned("fingerprint", _SEGMENT_BITS * segment).bitwiseAND(
            (1 << _SEGMENT_BITS) - 1
        )
        + (segment << _SEGMENT_BITS)
        for segment in range(num_segments)
    ]
    postings_df = distinct_df.select(
        "fingerprint", F.explode(F.array(*segment_values)).alias("value")
    )
    hot_keys_df = (
        postings_df.groupBy("value")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1)))
    return (
        postings_df.join(prepare_for_skew_join(hot_keys_df), "value", "left")
        .groupBy("value", block_id.alias("block"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _explode_hamming_ball(blocks_df: DataFrame, radii: Sequence[int]) -> DataFrame:
    """Replicate each block for every `point` within its segment's Hamming radius."""
    segment_masks = F.array(
        *(
            F.expr(
                f"array({', '.join(f'{mask}L' for mask in _bit_flip_masks(radius))})"
            )
            for radius in radii
        )
    )
    flip_mask = F.explode(
        F.get(segment_masks, F.shiftright("value", _SEGMENT_BITS).cast("int"))
    )
    return blocks_df.withColumn("flip", flip_mask).selectExpr(
        "value ^ flip AS point", "value", "block", "members"
    )


def _bit_flip_masks(radius: int) -> list[int]:
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(_SEGMENT_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances between matched blocks, reducing the links to clusters whenever the buffer fills."""
    links, num_links = [], 0
    for batch in batches:
        for probes, entries in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        ):
            distances = np.bitwise_count((probes[:, None] ^ entries).view(np.uint64))
            probe_indices, entry_indices = np.nonzero(
                (distances > 0) & (distances <= max_distance)
            )
            links.append(np.stack([probes[probe_indices], entries[entry_indices]]))
            num_links += len(probe_indices)
            if num_links >= _MAX_BUFFERED_LINKS:
                yield _connected_components(np.hstack(links))
                links, num_links = [], 0
    if links:
        yield _connected_components(np.hstack(links))


def _connected_components(links: np.ndarray) -> pa.RecordBatch:
    """Label each linked fingerprint with the smallest one in its component, using hooking and pointer jumping."""
    fingerprints, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(fingerprints))
    while np.any(endpoints[0] != endpoints[1]):
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(roots[roots] != roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.record_batch(
        {"fingerprint": fingerprints, "cluster": fingerprints[roots]}
    )
