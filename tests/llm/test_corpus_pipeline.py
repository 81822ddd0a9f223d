"""Integration tests for the pipeline stages, using sample documents with injected duplicates and junk text."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyfork.llm.jobs import TRAINING_MIXTURE
from tallyfork.llm.mixing import sample_mixture
from tallyfork.llm.simhash import fingerprint
from tallyfork.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    write_corpus,
)
from tests.support import values


def test_each_stage_processes_previous_stage_output(spark, small_dir, byte_library):
    sample = [
        tuple(row.values())
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ]
    original_id, original_text, *_ = max(sample, key=lambda row: len(row[1]))
    # Synthetic rows: a text without letters, an exact duplicate, a near duplicate, edge cases and a repeated row.
    junk = (1001, "12 34 !?")
    exact_dup = (1002, original_text.replace(" ", "", 1))
    near_dup = (1003, f"{original_text} appended")
    assert (
        fingerprint(near_dup[1].encode(), 4) ^ fingerprint(original_text.encode(), 4)
    ).bit_count() <= 4
    docs_df = make_documents_df(
        spark,
        [
            *sample,
            junk,
            exact_dup,
            near_dup,
            sample[0],
            (None, "no id"),
            *enumerate(EDGE_CASE_TEXTS, 2000),
        ],
    )

    input_dtypes = docs_df.dtypes
    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        texts = {row.doc_id: row.text for row in docs_df.collect()}
        if name == "mix_sources":
            sampled_df = sample_mixture(docs_df, TRAINING_MIXTURE)
        docs_df = materialize(stage(spark, docs_df, small_dir), name)
        id_counts_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))
    lang_filtered, exact_deduped, near_deduped, mixed, encoded = id_counts_by_stage

    assert 1001 not in lang_filtered and all(
        row[0] in lang_filtered for row in [*sample, exact_dup, near_dup]
    )
    assert (
        exact_deduped < lang_filtered
        and 1002 not in exact_deduped
        and 1003 in exact_deduped
        and max(exact_deduped.values()) == 1
    )
    assert (
        near_deduped < exact_deduped
        and 1003 not in near_deduped
        and original_id in near_deduped
    )
    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 2
    assert encoded == mixed and values(docs_df, "epoch", "draw", "doc_id") == values(
        sampled_df, "epoch", "draw", "doc_id"
    )
    for row in docs_df.collect():
        assert (
            row.decodes_to_text
            and row.token_ids == byte_library.encode(texts[row.doc_id]).ids
        )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("exact_dedup", [3, 4]),
        ("simhash_near_dedup", [1, 4]),
        ("mix_sources", [4]),
        ("bpe_encode", [1, 2, 3, 4, 4]),
    ],
)
def test_downstream_stages_handle_null_empty_and_duplicate_texts(
    spark, small_dir, name, kept
):
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, " "),
            *[(4, "five words in two rows", "en", "src1")] * 2,
        ],
    )
    assert values(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_dir), "doc_id"
    ) == [*zip(kept)]


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents=make_document_table([]))
        ).collect()
        == []
    )
