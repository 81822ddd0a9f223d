"""Tests for repeated passage detection: injected passages, recall against a brute-force 50-gram search, and chaining."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Container
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfork.llm import jobs
from tallyfork.llm.alignment import (
    align_chain,
    find_passages_along_chain,
    split_into_passages,
)
from tallyfork.llm.chaining import GAP_COST, compute_chain_scores, find_collinear_chains
from tallyfork.llm.minimizers import (
    hash_words,
    find_minimizers,
    number_seed_occurrences,
)
from tallyfork.llm.packs import PACK_SCHEMA, RecordPacker, records_from_columns
from tallyfork.llm.passages import (
    PassageRules,
    find_repeated_passages,
    remove_repeated_passages,
    build_seed_generators,
)
from tallyfork.llm.runtime import prepare_workers
from tallyfork.llm.seed_join import SEED_DTYPE, SeedJoin
from tests.llm.support import make_documents_df, generate_text, read_corpus_texts

PASSAGE_WORDS = generate_text(1, 120).split()


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def pad_with_random_text(seed: int, words: list[str], before: int = 30) -> str:
    return f"{generate_text(seed, before)} {' '.join(words)} {generate_text(seed + 5000, 30)}"


def replace_words(words: list[str], positions: Container[int]) -> list[str]:
    return [
        f"new{index}" if index in positions else word
        for index, word in enumerate(words)
    ]


def assert_passages_complete_and_valid(
    passages: list, texts: dict[int, str], min_words: int
) -> None:
    """Assert that each reported passage is similar to its source and that all verbatim repeats are covered."""
    words = {doc_id: text.encode().lower().split() for doc_id, text in texts.items()}
    covered = defaultdict(set)
    for row in passages:
        covered[row.doc_id].update(range(row.start_word, row.end_word))
        passage = words[row.doc_id][row.start_word : row.end_word]
        source = words[row.source_doc_id][row.source_start_word : row.source_end_word]
        assert (
            row.source_doc_id < row.doc_id
            and len(passage) >= min_words
            and row.identity >= 0.8
        )
        assert passage == source or row.identity < 1
        assert len(passage) > 300 or edit_distance(passage, source) <= len(passage) / 4

    first_seen = {}
    for doc_id in sorted(words):
        for start in range(len(words[doc_id]) - min_words + 1):
            if (
                first_seen.setdefault(
                    hash(tuple(words[doc_id][start : start + min_words])), doc_id
                )
                < doc_id
            ):
                assert covered[doc_id].issuperset(range(start, start + min_words))


def test_job_covers_all_verbatim_repeats_and_reports_only_similar_passages(
    spark, medium_dir
):
    passages = jobs.repeated_passages(spark, medium_dir).collect()
    texts = read_corpus_texts(medium_dir)
    assert_passages_complete_and_valid(passages, texts, min_words=50)
    assert all(
        row.identity == 1
        for row in passages
        if texts[row.doc_id] == texts[row.source_doc_id]
    )


def test_finds_all_verbatim_passages_when_all_seeds_are_frequent(spark):
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(rng.choices("ab", [1, 1 + doc_id % 9], k=doc_id % 50))
        for doc_id in range(400)
    }
    rules = PassageRules(min_words=15, seed_words=3, seed_window=4)
    assert_passages_complete_and_valid(
        find_repeated_passages(make_documents_df(spark, texts), rules).collect(),
        texts,
        min_words=15,
    )


def test_finds_injected_passages(spark):
    edited = [
        *PASSAGE_WORDS[:25],
        "replaced",
        *PASSAGE_WORDS[26:50],
        "two",
        "more",
        *PASSAGE_WORDS[50:80],
        *PASSAGE_WORDS[83:],
    ]
    rewritten = [
        word if index % 22 < 14 else f"new{index}"
        for index, word in enumerate(PASSAGE_WORDS)
    ]
    texts = {
        1: pad_with_random_text(10, PASSAGE_WORDS),
        2: pad_with_random_text(20, [word.upper() for word in PASSAGE_WORDS[:50]]),
        3: pad_with_random_text(30, PASSAGE_WORDS[:49]),
        4: pad_with_random_text(40, edited),
        5: pad_with_random_text(50, rewritten),
        6: pad_with_random_text(60, PASSAGE_WORDS[60:] + PASSAGE_WORDS[:60]),
        7: pad_with_random_text(70, PASSAGE_WORDS, before=60_000),
        8: "la " * 500,
        9: "la " * 500,
    }
    passages_df = find_repeated_passages(make_documents_df(spark, texts)).drop(
        "start_char", "end_char"
    )
    assert sorted(map(tuple, passages_df.collect())) == [
        (2, 1, 30, 80, 30, 80, 1.0),
        (4, 1, 30, 149, 30, 150, 116 / 122),
        (6, 1, 30, 90, 90, 150, 1.0),
        (6, 1, 90, 150, 30, 90, 1.0),
        (7, 1, 60_000, 60_120, 30, 150, 1.0),
        (9, 8, 0, 500, 0, 500, 1.0),
    ]


def test_finds_verbatim_passages_despite_earlier_partial_copies(spark):
    excerpts = {
        start: pad_with_random_text(100 + start, PASSAGE_WORDS[start : start + 49])
        for start in range(72)
    }
    passage_texts = {
        500: pad_with_random_text(10, PASSAGE_WORDS),
        501: pad_with_random_text(20, PASSAGE_WORDS),
        502: pad_with_random_text(30, PASSAGE_WORDS[7:57]),
    }
    # The first run of the repeated word is too short, and is in the same document as the first run that is long enough.
    word_runs = {
        600: pad_with_random_text(40, ["la"] * 40 + ["and"] + ["la"] * 52),
        601: pad_with_random_text(50, ["la"] * 51),
    }
    passages = find_repeated_passages(
        make_documents_df(spark, excerpts | passage_texts | word_runs)
    ).collect()
    assert sorted(row[:4] for row in passages) == [
        (501, 500, 30, 150),
        (502, 500, 30, 80),
        (601, 600, 30, 81),
    ]


def test_finds_all_densely_edited_passages(spark):
    # Synthetic passages with deliberate edits. The last pattern has only one unedited run longer than 3 words.
    evenly_spaced_edits = [
        (n_words, range(step - 1, n_words - 3, step))
        for n_words in (59, 100)
        for step in (5, 6, 7, 8, 10)
    ]
    texts, expected = {}, []
    for index, (length, edit_positions) in enumerate(
        [*evenly_spaced_edits, (53, range(3, 40, 4))] * 20
    ):
        source_id = 10_000 + 2 * index
        words = generate_text(20_000 + index, length).split()
        texts[source_id] = pad_with_random_text(source_id, words)
        texts[source_id + 1] = pad_with_random_text(
            source_id + 1, replace_words(words, edit_positions)
        )
        expected.append(
            (
                source_id + 1,
                source_id,
                *(30, 30 + length) * 2,
                (length - len(edit_positions)) / length,
            )
        )
    assert (
        sorted(
            row[:7]
            for row in find_repeated_passages(make_documents_df(spark, texts)).collect()
        )
        == expected
    )


@pytest.mark.parametrize("exact_copies", [0, 8192])
def test_finds_edited_passages_despite_earlier_partial_copies(spark, exact_copies):
    # Synthetic excerpts and edited copies. Duplicating the span around the edit in document 502 makes its seeds hot keys.
    excerpts = {
        start: pad_with_random_text(100 + start, PASSAGE_WORDS[start : start + 49])
        for start in range(72)
    }
    excerpts |= {
        -1 - copy_index: " ".join(PASSAGE_WORDS[35:46])
        for copy_index in range(exact_copies)
    }
    edited = replace_words(PASSAGE_WORDS, [40, 80])
    passage_texts = {
        500: pad_with_random_text(10, PASSAGE_WORDS),
        501: pad_with_random_text(20, edited),
        502: pad_with_random_text(30, PASSAGE_WORDS[:40] + PASSAGE_WORDS[41:80]),
    }
    passages = find_repeated_passages(
        make_documents_df(spark, excerpts | passage_texts)
    ).collect()
    assert sorted(row[:7] for row in passages) == [
        (501, 500, 30, 150, 30, 150, 118 / 120),
        (502, 500, 30, 109, 30, 110, 79 / 80),
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int, edit_types: str
) -> list[str]:
    """Replace, delete or insert words at random positions, excluding the first and last."""
    edits = {
        position: rng.choice(edit_types)
        for position in rng.sample(range(1, len(words) - 1), n_edits)
    }
    segments = (
        {"r": ["new"], "d": [], "i": ["new", word]}.get(edits.get(index), [word])
        for index, word in enumerate(words)
    )
    return [word for segment in segments for word in segment]


def has_similar_passage(words: list[str], source: list[str]) -> bool:
    """Search alignments from every matching word pair. A match scores 1 and an edit -4, so 0.8 identity scores 0."""
    is_equal = np.array(words)[:, None] == np.array(source)
    gap_costs = 4 * np.arange(len(source))
    for start in range(len(words) - 49):
        row = np.where(is_equal[start], 1, -999)
        for end in range(start + 1, len(words)):
            row = np.maximum.accumulate(row + gap_costs) - gap_costs
            diagonal = np.append(-999, row[:-1]) + np.where(is_equal[end], 1, -4)
            if end - start >= 49 and (diagonal[is_equal[end]] >= 0).any():
                return True
            row = np.maximum(diagonal, row - 4)
    return False


def test_finds_short_passages_regardless_of_edit_positions(spark):
    # Synthetic passages with deliberate edits: 100 per combination of length, edit rate and edit types.
    rng = random.Random(2)
    texts = {}
    case_by_pair = {}
    for index, case in enumerate(
        [*product((50, 55, 60, 80), (5, 10, 15, 20), ("r", "rdi"))] * 100
    ):
        source_id = 10_000 + 2 * index
        words = generate_text(900_000 + index, case[0]).split()
        texts[source_id] = pad_with_random_text(
            3 * source_id,
            apply_random_edits(rng, words, case[0] * case[1] // 100, case[2]),
        )
        texts[source_id + 1], case_by_pair[source_id + 1, source_id] = (
            pad_with_random_text(3 * source_id + 3, words),
            case,
        )
    matched_pairs = {
        row[:2]
        for row in find_repeated_passages(make_documents_df(spark, texts)).collect()
    }
    assert [
        case_by_pair[pair] for pair in case_by_pair.keys() - matched_pairs
    ] == [] and matched_pairs <= case_by_pair.keys()


def test_aligner_agrees_with_exhaustive_search():
    rng, outcomes = random.Random(3), []
    for _ in range(400):
        words = rng.choices(PASSAGE_WORDS, k=rng.randint(48, 62))
        middle, n_edits = len(words) // 2, rng.randint(4, 7)
        head, tail = (
            apply_random_edits(rng, part, n_edits, "rdi")
            for part in (words[:middle], words[middle + 2 :])
        )
        source = head + words[middle : middle + 2] + tail
        passages, _ = find_passages_along_chain(
            words, source, [(middle, len(head))], 50, 0.8
        )
        outcomes.append((bool(passages), has_similar_passage(words, source)))
    assert (True, False) not in outcomes and outcomes.count((False, False)) > 100
    assert outcomes.count((False, True)) <= outcomes.count((True, True)) / 100


def test_match_count_scales_linearly_with_documents_sharing_a_template(spark):
    prepare_workers(spark)
    seed_join, counts = SeedJoin(text_bytes=0), []
    for n_copies in (100, 400):
        texts = {
            n: pad_with_random_text(
                n + 9, [*PASSAGE_WORDS[:24], f"no{n}", *PASSAGE_WORDS[25:48]]
            )
            for n in range(n_copies)
        }
        packs_df = seed_join.match(
            make_documents_df(spark, texts).select("doc_id", "text"),
            build_seed_generators(PassageRules()),
        )
        matches = np.concatenate(
            [*seed_join.matches.unpack(packs_df.toArrow().to_batches())]
        )
        template_matches = matches[
            (matches["words"] == 4) & np.isin(matches["position"], range(30, 75))
        ]
        assert set(template_matches["source_doc_id"]) == {0}
        counts.append((len(template_matches), len(matches)))
    # The smaller group is joined in packs, and the larger is handled as a hot key. The template has 41 k-mers.
    assert [template_count for template_count, _ in counts] == [
        41 * 99,
        41 * 399,
    ] and counts[1][1] < 4.2 * counts[0][1]


def test_multi_stage_shuffle_groups_records_by_bucket(spark):
    prepare_workers(spark)
    packer = RecordPacker(SEED_DTYPE, bits=7, bits_per_shuffle=3)
    keys = np.random.default_rng(0).integers(0, 2**64, 5000, "u8")
    initial_packs = pa.Table.from_batches(
        packer.pack([records_from_columns(SEED_DTYPE, key=keys)])
    )
    packs = (
        packer.by_bucket(spark.createDataFrame(initial_packs, PACK_SCHEMA))
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    unpacked = [
        (packs["bucket"][index].as_py(), *packer.unpack([packs[index : index + 1]]))
        for index in range(len(packs))
    ]
    assert len(initial_packs) == 8 and all(
        set(records["key"] >> np.uint64(57)) == {bucket} for bucket, records in unpacked
    )
    assert sorted(key for _, records in unpacked for key in records["key"]) == sorted(
        keys
    )


def test_gap_bridging_depends_only_on_identity_threshold(spark):
    # Synthetic 90-word passages, with unrelated words inserted in the middle of either the copy or the source.
    texts, expected = {}, []
    for gap in (11, 22, 23):
        for source_id, n_inserted, n_deleted in (
            (10 * gap, gap, 0),
            (10 * gap + 2, 0, gap),
        ):
            words = generate_text(1000 + source_id, 90).split()
            for doc_id, n_extra in (
                (source_id, n_deleted),
                (source_id + 1, n_inserted),
            ):
                texts[doc_id] = pad_with_random_text(
                    doc_id,
                    words[:45]
                    + generate_text(2000 + doc_id, n_extra).split()
                    + words[45:],
                )
            if gap < 23:
                expected.append(
                    (
                        source_id + 1,
                        source_id,
                        30,
                        120 + n_inserted,
                        30,
                        120 + n_deleted,
                        90 / (90 + gap),
                    )
                )
    assert (
        sorted(
            row[:7]
            for row in find_repeated_passages(make_documents_df(spark, texts)).collect()
        )
        == expected
    )


def test_removal_keeps_first_occurrence_and_preserves_all_rows(spark):
    passage = "\n".join(PASSAGE_WORDS)
    rows = [
        (doc_id, f"é{doc_id}\u00a0🌮 {passage}\tend{doc_id}")
        for doc_id in range(10, 310)
    ]
    edge_case_rows = [(1, None), (2, ""), (None, passage), (10, "same id"), (11, "é")]
    docs_df = make_documents_df(spark, [*rows, rows[0], rows[1], *edge_case_rows])
    cleaned_df = remove_repeated_passages(docs_df)
    stripped_rows = [
        (doc_id, text.replace(passage, "")) for doc_id, text in [*rows[1:], rows[1]]
    ]
    expected = [rows[0], rows[0], *stripped_rows, *edge_case_rows]
    assert cleaned_df.columns == docs_df.columns
    assert sorted((row[:2] for row in cleaned_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(st.sets(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=30))
def test_chain_scores_match_quadratic_recurrence(points):
    matches = sorted((25 * x, 25 * y) for x, y in points)
    expected = []
    for x, y in matches:
        gains = [
            s - GAP_COST * (x - a + y - b)
            for (a, b), s in zip(matches, expected)
            if a < x and b < y
        ]
        expected.append(1 + max([0, *gains]))
    assert [score for score, _ in compute_chain_scores(matches)] == pytest.approx(
        expected
    )
    assert (
        sorted(match for chain in find_collinear_chains(matches) for match in chain)
        == matches
    )


@settings(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=30),
    st.text("abc", min_size=1, max_size=30),
    st.data(),
)
def test_alignment_identity_is_bounded_by_edit_distance(words, source, data):
    match = data.draw(
        st.tuples(st.integers(0, len(words) - 1), st.integers(0, len(source) - 1))
    )
    blocks = align_chain(words, source, [match])
    assert all(
        words[x : x + length] == source[y : y + length] for x, y, length in blocks
    )
    for start, end, source_start, source_end, identity in split_into_passages(
        blocks, 3, 0.8
    ):
        distance = edit_distance(words[start:end], source[source_start:source_end])
        assert distance <= (1 / identity - 1) * (end - start) + 1e-9


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "A", "é", "abcdefgh", " ", "\x0b", "\xa0"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in text.encode().lower().split()
    ]
    hashes, text_indices = hash_words(pa.array(texts))
    assert text_indices.tolist() == [text_index for text_index, _ in words]
    assert (
        len(set(hashes))
        == len({word for _, word in words})
        == len({(w, h) for (_, w), h in zip(words, hashes)})
    )


def test_minimizers_cover_every_window_without_crossing_text_boundaries():
    starts, _ = find_minimizers(
        *hash_words(pa.array([generate_text(1, 13), generate_text(2, 200)])),
        k=5,
        window=10,
    )
    assert 13 <= starts.min() and starts.max() <= 213 - 5
    assert all(
        set(starts) & set(range(window_start, window_start + 10))
        for window_start in range(13, 200)
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.sampled_from([0, 1, 2**32, 2**63, 2**64 - 1])),
        max_size=40,
    )
)
def test_numbers_seed_occurrences_per_text_when_high_hash_bits_collide(seeds):
    seeds.sort(key=lambda seed: seed[0])
    text_indices = np.array([seed[0] for seed in seeds], int)
    hashes = np.array([seed[1] for seed in seeds], np.uint64)
    occurrence_indices = number_seed_occurrences(
        hashes, text_indices, np.arange(len(seeds)), stride=1
    )
    assert occurrence_indices.tolist() == [
        seeds[:index].count(seed) for index, seed in enumerate(seeds)
    ]


def test_packing_preserves_record_order_within_each_pack():
    packer = RecordPacker(SEED_DTYPE, bits=4)
    keys = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    (packs,) = packer.pack(
        [records_from_columns(SEED_DTYPE, key=keys, position=np.arange(len(keys)))]
    )
    positions = packer.records_of(packs["records"].to_pylist())["position"].tolist()
    assert positions == sorted(
        range(len(keys)), key=lambda index: int(keys[index]) >> 60
    )
