"""Tests for language identification: network gradients, held-out accuracy and unclassifiable texts."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyfork.llm import jobs
from tallyfork.llm.byte_network import ByteNetwork
from tallyfork.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import make_documents_df, generate_text, write_corpus
from tests.support import values

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcdefg", "bb": "nopqrst", "cc": "äöüßéñ"}
LABELLED_DOCUMENTS = [
    (seed, generate_text(seed, 80, letters), lang)
    for lang, letters in ALPHABETS.items()
    for seed in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "dd"), (2, "123", "ee"), (3, "text", None)]
    return train_language_model(
        make_documents_df(spark, LABELLED_DOCUMENTS + invalid_rows), steps=100
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    held_out_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    }
    predictions = sorted(jobs.document_languages(spark, medium_dir).collect())
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.held_out} == set(held_out_labels)
    assert (
        np.mean(
            [
                row.lang_pred == held_out_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )

    masked_docs = [
        doc
        | {"source": None}
        | ({"lang": "xx"} if doc["doc_id"] in held_out_labels else {})
        for doc in docs
    ]
    data_dir = write_corpus(tmp_path, documents=pa.Table.from_pylist(masked_docs))
    assert sorted(jobs.document_languages(spark, data_dir).collect()) == predictions


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.3, shape) for shape in [(256, 8), (40, 6), 6, (6, 3), 3])
    )
    windows = rng.integers(0, 6, (4, 12), np.uint8)
    labels = np.array([0, 1, 2, 1])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(4), labels]).mean()

    for weights, gradient in zip(
        vars(network).values(), vars(network.gradients(windows, labels)).values()
    ):
        perturbation = rng.normal(0, 1e-4, weights.shape)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=0.03
        )
        weights -= perturbation


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    mostly_bb_text = f"{generate_text(1, 20_000, ALPHABETS['aa'])} {generate_text(2, 60_000, ALPHABETS['bb'])}"
    docs_df = make_documents_df(
        spark,
        [
            (1, mostly_bb_text, "cc"),
            (2, None),
            (3, ""),
            (4, "12 + 3 🌮"),
            *[(None, "äß")] * 2,
        ],
    )
    predictions_df = identify_languages(docs_df, model)
    rows = predictions_df.orderBy("doc_id").collect()
    assert (
        model.languages == list(ALPHABETS) and predictions_df.columns == docs_df.columns
    )
    assert [row.lang_pred for row in rows] == ["cc", "cc", "bb", "und", "und", "und"]
    assert [row.score for row in rows[2:]] == [pytest.approx(0.75, abs=0.02), 0, 0, 0]


def test_filter_drops_low_confidence_texts_and_fills_missing_labels(spark, model):
    monolingual_text = generate_text(1, 50, ALPHABETS["aa"])
    mixed_text = " ".join(
        generate_text(1, 300, letters) for letters in ALPHABETS.values()
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, monolingual_text, None),
            (2, monolingual_text, "given"),
            (3, mixed_text, "aa"),
            (4, "42", "aa"),
            (5, None),
        ],
    )
    filtered_df = filter_by_language_score(docs_df, model, min_score=0.6)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id", "lang", "score") == [
        (1, "aa", "extra"),
        (2, "given", "extra"),
    ]


def test_sampling_includes_rare_language_despite_class_imbalance(spark):
    rows = [
        (seed, generate_text(seed, 5, ALPHABETS["aa"]), "aa") for seed in range(3000)
    ] + [LABELLED_DOCUMENTS[-1]]
    assert train_language_model(
        make_documents_df(spark, rows), sampled_documents=20, steps=1
    ).languages == ["aa", "cc"]


def test_empty_tables(spark, model):
    empty_df = make_documents_df(spark, [])
    assert identify_languages(empty_df, model).collect() == []
    untrained_predictions_df = identify_languages(
        make_documents_df(spark, {1: "text"}), train_language_model(empty_df)
    )
    assert tuple(untrained_predictions_df.select("lang_pred", "score").first()) == (
        "und",
        0,
    )


def test_forward_pass_matches_naive_convolution():
    rng = np.random.default_rng(1)
    weights = [
        rng.normal(0, 0.3, shape).astype(np.float32)
        for shape in ((256, 8), (40, 6), 6, (6, 3), 3)
    ]
    embeddings, filters, filter_biases, class_weights, class_biases = weights
    windows = rng.integers(0, 256, (4, 20), np.uint8)
    for window, probabilities in zip(
        windows, ByteNetwork(*weights).probabilities(windows)
    ):
        max_pooled = [
            max(
                embeddings[window[offset : offset + 5]].ravel() @ kernel
                for offset in range(16)
            )
            for kernel in filters.T
        ]
        exp_logits = np.exp(
            np.maximum(max_pooled + filter_biases, 0) @ class_weights + class_biases
        )
        assert probabilities == pytest.approx(exp_logits / exp_logits.sum(), rel=1e-4)


def test_ties_resolve_to_first_language(spark):
    zero_network = ByteNetwork(
        *(np.zeros(shape, np.float32) for shape in ((256, 8), (40, 6), 6, (6, 2), 2))
    )
    predictions_df = identify_languages(
        make_documents_df(spark, {1: "any text"}),
        LanguageModel(languages=["aa", "bb"], network=zero_network),
    )
    assert values(predictions_df, "lang_pred", "score") == [("aa", 0.5)]
