"""End-to-end CLI tests that read a corpus directory and check the stored results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tallyfork.llm.cli import COMMANDS, main
from tallyfork.llm.token_files import read_token_files
from tallyfork.sources.results import Results
from tests.llm.support import make_document_table, write_corpus
from tests.support import values


def test_rerun_publishes_new_version(spark, tmp_path):
    store = Results(spark, str(tmp_path / "output"))
    for texts in ({1: "a b", 2: "ab"}, {1: "a b", 2: "c"}):
        data_dir = write_corpus(tmp_path, documents=make_document_table(texts))
        main(["exact_duplicates", "--data", data_dir, "--output", store.folder])
    assert values(store.read("exact_duplicates", version=0), "doc_id", "keep_id") == [
        (1, 1),
        (2, 1),
    ]
    assert values(store.read("exact_duplicates"), "doc_id", "keep_id") == [
        (1, 1),
        (2, 2),
    ]


def test_writes_token_files_to_requested_directory(
    spark, tmp_path, monkeypatch, byte_tokenizer
):
    monkeypatch.delenv("TOKENIZER_DIR")
    data_dir = write_corpus(
        tmp_path, documents=make_document_table({1: "one two", 2: None})
    )
    tokens_dir = str(tmp_path / "tokens")
    options = ["--files", tokens_dir, "--tokenizers", os.path.dirname(byte_tokenizer)]
    main(
        [
            "token_shards",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "output"),
            *options,
        ]
    )
    assert values(
        read_token_files(spark, tokens_dir), "doc_id", "start", "n_tokens"
    ) == [(1, 0, 3), (2, 3, 1)]


def test_chat_windows_have_one_loss_span_per_assistant_turn(spark, small_dir, tmp_path):
    main(["chat_windows", "--data", small_dir, "--output", str(tmp_path)])
    windows = Results(spark, str(tmp_path)).read("chat_windows").collect()
    roles = pq.read_table(f"{small_dir}/conversations.parquet")["role"].to_pylist()
    assert sum(len(window.loss_spans) for window in windows) == roles.count("assistant")


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in COMMANDS} <= set(capsys.readouterr().out.split())
