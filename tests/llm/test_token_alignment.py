"""Tests for token alignment and link counts.

The reference implementation encodes each full text with both tokenizer libraries and aligns the tokens byte by byte.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyfork.llm import bpe, jobs
from tallyfork.llm.link_counts import count_linked_pairs, score_links
from tallyfork.llm.token_alignment import Aligner, align_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    read_corpus_texts,
    write_corpus,
)
from tests.support import count_shuffled_rows

PAIRS_SCHEMA = "doc_id long, linked_pairs array<struct<id_a: int, id_b: int, links: int>>, pair string, documents string"


@pytest.fixture(scope="module")
def plain_alignment(byte_tokenizer, piece_library) -> Callable[[str | None], dict]:
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    token_bytes_a = bpe.load_token_bytes(byte_tokenizer)
    tokenizer.encode_special_tokens = True

    def get_token_bytes_b(id_: int) -> bytes:
        piece = piece_library.id_to_piece(id_)
        return (
            bytes.fromhex(piece[3:5])
            if piece_library.is_byte(id_)
            else piece.replace("▁", " ").encode()
        )

    def align(text: str | None) -> dict:
        ids_a, ids_b = tokenizer.encode(
            f" {text}", add_special_tokens=False
        ).ids, piece_library.encode(text or "")
        tokenizations = [token_bytes_a[id_] for id_ in ids_a], [
            get_token_bytes_b(id_) for id_ in ids_b
        ]
        if not text or any(
            b"".join(tokens) != f" {text}".encode() for tokens in tokenizations
        ):
            ids_a, ids_b, tokenizations = [], [], ([], [])
        byte_to_token = (
            [index for index, token in enumerate(tokens) for _ in token]
            for tokens in tokenizations
        )
        links = sorted(set(zip(*byte_to_token)))
        adjacent_links = pairwise([*links, (len(ids_a), len(ids_b))])
        group_ends = [
            (a, b) for previous, (a, b) in adjacent_links if previous == (a - 1, b - 1)
        ]
        pair_counts = Counter((ids_a[a], ids_b[b]) for a, b in links)
        alignment = {
            "ids_a": ids_a,
            "ids_b": ids_b,
            "group_ends_a": [a for a, _ in group_ends],
            "group_ends_b": [b for _, b in group_ends],
            "links_a": [a for a, _ in links],
            "links_b": [b for _, b in links],
            "linked_pairs": [
                {"id_a": a, "id_b": b, "links": count}
                for (a, b), count in sorted(pair_counts.items())
            ],
        }
        return alignment | {"groups": format_alignment_groups(alignment)}

    return align


@pytest.fixture(scope="module")
def aligner(byte_tokenizer, piece_model) -> Aligner:
    return Aligner.of(byte_tokenizer, piece_model)


def format_alignment_groups(alignment: dict) -> str:
    def format_side(side: str) -> list[str]:
        ids = alignment[f"ids_{side}"]
        bounds = pairwise([0, *alignment[f"group_ends_{side}"]])
        return [",".join(map(str, ids[start:end])) for start, end in bounds]

    return ";".join(map("|".join, zip(format_side("a"), format_side("b"))))


def test_job_matches_reference_counts(spark, corpus_dir, plain_alignment):
    alignments = {
        doc_id: plain_alignment(text)
        for doc_id, text in sorted(read_corpus_texts(corpus_dir).items())
    }
    pairs = {
        doc_id: [tuple(pair.values()) for pair in alignment["linked_pairs"]]
        for doc_id, alignment in alignments.items()
    }
    counts = Counter(pair[:2] for doc_pairs in pairs.values() for pair in doc_pairs)
    max_counts = defaultdict(int)
    for (id_a, _), count in counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    result_df = jobs.tokenizer_agreement(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert sorted(map(tuple, result_df.collect())) == [
        (
            doc_id,
            *(
                len(alignment[name])
                for name in ("ids_a", "ids_b", "group_ends_a", "links_a")
            ),
            sum(
                links for a, b, links in pairs[doc_id] if counts[a, b] == max_counts[a]
            ),
            sum(links * counts[a, b] for a, b, links in pairs[doc_id]),
            (
                hashlib.sha256(format_alignment_groups(alignment).encode()).hexdigest()
                if alignment["ids_a"]
                else ""
            ),
        )
        for doc_id, alignment in alignments.items()
    ]


def test_handles_edge_cases_duplicates_and_column_name_collisions(
    spark, byte_tokenizer, piece_model, plain_alignment
):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "🌮 twice")] * 2]
    docs_df = make_documents_df(spark, rows).withColumnRenamed("block", "alignment")
    aligned_df = align_tokens(docs_df, byte_tokenizer, piece_model)
    actual = aligned_df.collect()
    assert aligned_df.columns == docs_df.columns and len(actual) == len(rows)
    assert all(
        row.alignment.asDict(recursive=True) == plain_alignment(row.text)
        for row in actual
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.one_of(st.none(), st.text(), st.text("ab ,.'s\n\r\t1é ▁🌮", max_size=30)),
        max_size=4,
    )
)
def test_batch_alignment_matches_full_text_reference(aligner, plain_alignment, texts):
    assert aligner.align_texts(pa.array(texts, pa.string())).to_pylist() == [
        *map(plain_alignment, texts)
    ]


@pytest.mark.parametrize("broadcast_pairs", [0, 2, 100])
def test_tied_pairs_are_all_marked_best_and_scores_are_independent_of_broadcast_limit(
    spark, broadcast_pairs
):
    pairs_by_doc = {
        1: [(7, 1, 3), (7, 2, 1), (7, 3, 2)],
        2: [(7, 1, 1), (8, 1, 1)],
        None: [(7, 2, 5)],
        3: [],
        4: None,
    }
    aligned_df = spark.createDataFrame(
        [(*row, "extra", "extra") for row in pairs_by_doc.items()], PAIRS_SCHEMA
    )
    counts_df = count_linked_pairs(aligned_df)
    assert sorted(map(tuple, counts_df.collect())) == [
        (7, 1, 2, True),
        (7, 2, 2, True),
        (7, 3, 1, False),
        (8, 1, 1, True),
    ]
    assert sorted(
        map(tuple, score_links(aligned_df, counts_df, broadcast_pairs).collect())
    ) == [(1, 4, 10), (2, 2, 3)]


def test_pairs_common_to_all_documents_are_not_shuffled(spark):
    pairs_expr = "transform(sequence(0, 99), n -> struct(n AS id_a, n AS id_b, 1 AS links)) AS linked_pairs"
    aligned_df = spark.range(0, 2000, numPartitions=4).selectExpr(
        "id AS doc_id", pairs_expr
    )
    assert count_shuffled_rows(count_linked_pairs(aligned_df)) <= 500
    assert (
        count_shuffled_rows(score_links(aligned_df, count_linked_pairs(aligned_df)))
        <= 2 * 2000 + 100
    )


def test_empty_table(spark, tmp_path):
    assert (
        jobs.tokenizer_agreement(
            spark, write_corpus(tmp_path, documents=make_document_table([]))
        ).collect()
        == []
    )
