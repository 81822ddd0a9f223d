"""Tests for SimHash connected components against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyfork.llm import jobs, simhash
from tallyfork.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tallyfork.operators import linking
from tallyfork.sources.scratch import materialize
from tests.llm.support import make_documents_df, generate_text, read_corpus_texts
from tests.support import get_final_plan


def compute_reference_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_brute_force_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def test_job_matches_brute_force(spark, corpus_dir):
    fingerprints = {
        doc_id: compute_reference_fingerprint(text)
        for doc_id, text in read_corpus_texts(corpus_dir).items()
    }
    components = compute_brute_force_components(fingerprints, 4)
    expected = sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert (
        sorted(map(tuple, jobs.near_duplicates(spark, corpus_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("max_distance", [0, 4, 7])
def test_linking_handles_every_split_of_differing_bits_across_segments(
    spark, max_distance
):
    rng, fingerprints = random.Random(max_distance), []
    for distance in range(max_distance + 2):
        for num_low_bits in [*range(distance + 1)] * 6:
            bits = rng.sample(range(32), num_low_bits) + rng.sample(
                range(32, 64), distance - num_low_bits
            )
            fingerprints += [
                value := rng.getrandbits(64),
                value ^ sum(1 << bit for bit in bits),
            ]
    # Add a chain with distant endpoints, and a skewed bucket that shares one segment and needs multiple blocks.
    fingerprints += [(1 << length) - 1 for length in range(0, 65, 4)]
    fingerprints += [rng.getrandbits(20) << 44 | 0x5EED5EED for _ in range(60)]
    rng.shuffle(fingerprints)

    rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    result_df = link_fingerprints(
        spark.createDataFrame(rows, "doc_id long, fingerprint long"),
        max_distance,
        block_size=8,
    )
    expected = compute_brute_force_components(
        dict(enumerate(fingerprints)), max_distance
    )
    assert {row.doc_id: row.component_id for row in result_df.collect()} == expected


def test_handles_nulls_duplicates_and_large_near_duplicate_cluster(spark):
    original = generate_text(1, 3000)
    near_duplicates = [
        (doc_id, f"{original.upper()}\n{doc_id}") for doc_id in range(10, 200)
    ]
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, " "),
            (3, "twice"),
            (3, "twice"),
            (None, original),
            *near_duplicates,
        ],
    )
    components = sorted(
        (row.doc_id, row.component_id)
        for row in find_near_duplicates(docs_df).collect()
    )
    assert components == [
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        *((doc_id, 10) for doc_id, _ in near_duplicates),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [1, 3, 10]


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.fixture(scope="module")
def broadcast_keys(spark) -> set[str]:
    """Return the first join key of each broadcast join executed while dropping near-duplicates."""
    plans = []

    def capture_plan_and_materialize(df, name):
        plans.append(get_final_plan(df))
        return materialize(df, name)

    docs_df = materialize(
        make_documents_df(
            spark,
            [(doc_id, f"{generate_text(1, 300)} {doc_id}") for doc_id in range(20)],
        ),
        "documents",
    )
    with pytest.MonkeyPatch.context() as patch:
        for module in (simhash, linking):
            patch.setattr(module, "materialize", capture_plan_and_materialize)
        plans.append(get_final_plan(drop_near_duplicates(docs_df)))
    return set(re.findall(r"BroadcastHashJoin \[(\w+)", "".join(plans)))


def test_neither_hamming_balls_nor_documents_are_broadcast(broadcast_keys):
    assert not broadcast_keys & {"point", "doc_id"}


def test_connected_components_broadcast_only_skewed_values(broadcast_keys):
    assert broadcast_keys <= {"value"}
