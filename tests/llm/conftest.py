"""Shared tokenizer and corpus fixtures for the LLM tests."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyfork.llm.jobs import BYTE_TOKENIZER, PIECE_TOKENIZER
from tallyfork.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    make_document_table,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def byte_library(byte_tokenizer: str) -> Tokenizer:
    return Tokenizer.from_file(byte_tokenizer)


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path(PIECE_TOKENIZER)


@pytest.fixture(scope="session")
def piece_library(piece_model: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="session")
def corpus_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus of the sample documents, adding edge-case texts and one very long text with negative IDs."""
    sample_docs = pq.read_table(f"{small_dir}/documents.parquet").cast(DOCUMENT_SCHEMA)
    edge_case_docs = make_document_table(
        {
            -index: text
            for index, text in enumerate(
                [*EDGE_CASE_TEXTS, generate_text(0, 100_000)], 1
            )
        }
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=pa.concat_tables([sample_docs, edge_case_docs]),
    )
