"""Tests for token file round trips, selective reads and corruption handling."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tallyfork.llm import jobs
from tallyfork.llm.token_files import (
    CorruptTokenFileError,
    TokenFile,
    read_token_files,
    write_frames,
    write_token_files,
)
from tests.llm.support import make_documents_df, generate_text, read_corpus_texts
from tests.support import settings

MANY_FILES_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def encode_token_bytes(tokenizer, text: str, end_id: int = 0) -> bytes:
    return np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id], "<u4"
    ).tobytes()


def make_three_document_file() -> bytearray:
    file = pa.BufferOutputStream()
    write_frames(
        file,
        [(doc_id, np.arange(doc_id, dtype="<u4").tobytes()) for doc_id in (3, 5, 8)],
    )
    return bytearray(file.getvalue().to_pybytes())


def test_job_round_trip_matches_reference_tokenizer(
    spark, corpus_dir, byte_library, tmp_path
):
    expected, expected_stream = [], b""
    for doc_id, text in sorted(read_corpus_texts(corpus_dir).items()):
        packed_ids = encode_token_bytes(byte_library, text)
        expected.append(
            (
                doc_id,
                len(expected_stream) // 4,
                len(packed_ids) // 4,
                zlib.crc32(packed_ids),
            )
        )
        expected_stream += packed_ids
    with settings(spark, MANY_FILES_CONF):
        assert (
            sorted(
                map(
                    tuple, jobs.token_shards(spark, corpus_dir, str(tmp_path)).collect()
                )
            )
            == expected
        )

    files = sorted((tmp_path / "shards").iterdir())
    decompressor = zstandard.ZstdDecompressor()
    readers = (
        decompressor.stream_reader(path.read_bytes(), read_across_frames=True)
        for path in files
    )
    assert (
        len(files) > 1
        and b"".join(reader.read() for reader in readers) == expected_stream
    )


def test_files_roll_over_at_size_limit(spark, byte_tokenizer, byte_library, tmp_path):
    texts = {
        doc_id: generate_text(doc_id, 3000 if doc_id == 7 else 30)
        for doc_id in range(120)
    }
    write_token_files(
        make_documents_df(spark, texts),
        str(tmp_path),
        byte_tokenizer,
        end_id=0,
        file_bytes=2000,
    )
    files = [
        TokenFile(pa.BufferReader(path.read_bytes()))
        for path in sorted((tmp_path / "shards").iterdir())
    ]
    assert [doc_id for file in files for doc_id in file.doc_ids] == [
        *texts
    ] and 10 < len(files) < 60
    assert [
        file.doc_ids.tolist() for file in files if 4 * file.token_bounds[-1] > 2000
    ] == [[7]]

    expected = [encode_token_bytes(byte_library, text) for text in texts.values()]
    actual = read_token_files(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.packed_ids for row in actual] == expected
    assert [4 * row.start for row in actual] == np.cumsum([0, *map(len, expected)])[
        :-1
    ].tolist()


def test_reads_only_requested_documents(spark, byte_tokenizer, byte_library, tmp_path):
    output_dir = tmp_path / "a [folder]"
    texts = {doc_id: generate_text(doc_id, 30) for doc_id in range(20)}
    write_token_files(
        make_documents_df(spark, texts), str(output_dir), byte_tokenizer, end_id=50256
    )
    # Simulate a corrupt first document and a partial file left by a failed task.
    first_file = min((output_dir / "shards").iterdir())
    first_file.write_bytes(b"\x00" * 20 + first_file.read_bytes()[20:])
    (output_dir / "shards" / "tokens-000000-unfinished.zst").write_bytes(b"\x28\xb5")

    actual = read_token_files(spark, str(output_dir), doc_ids={1, 2, 17, 99}).collect()
    expected = {
        doc_id: encode_token_bytes(byte_library, texts[doc_id], 50256)
        for doc_id in (1, 2, 17)
    }
    assert {row.doc_id: row.packed_ids for row in actual} == expected
    with pytest.raises(Exception, match="Document 0 can't be unpacked"):
        read_token_files(spark, str(output_dir)).collect()


def test_corruption_at_any_byte_is_detected_or_harmless():
    original = make_three_document_file()
    expected = [3, 5, 8], list(TokenFile(pa.BufferReader(original)).unpack(0, 2))
    for offset in range(len(original)):
        # Simulate corruption with a single bit flip.
        corrupted = original.copy()
        corrupted[offset] ^= 1
        try:
            file = TokenFile(pa.BufferReader(corrupted))
            assert (file.doc_ids.tolist(), list(file.unpack(0, 2))) == expected
        except CorruptTokenFileError:
            pass


@pytest.mark.parametrize("length", [0, 5, -1])
def test_rejects_truncated_file(length):
    with pytest.raises(CorruptTokenFileError):
        TokenFile(pa.BufferReader(make_three_document_file()[:length]))


def test_handles_nulls_and_duplicate_ids(spark, byte_tokenizer, byte_library, tmp_path):
    rows = [(2, "b"), (2, "a"), (2, "a"), (1, None), (None, "no id")]
    write_token_files(
        make_documents_df(spark, rows), str(tmp_path), byte_tokenizer, end_id=0
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.start, row.packed_ids) for row in actual] == [
        (doc_id, start, encode_token_bytes(byte_library, text))
        for doc_id, start, text in [(1, 0, ""), (2, 1, "a"), (2, 3, "a"), (2, 5, "b")]
    ]


def test_empty_table_round_trips_and_overwrite_is_rejected(
    spark, byte_tokenizer, tmp_path
):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), byte_tokenizer, end_id=0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, {1: "late"}),
            str(tmp_path),
            byte_tokenizer,
            end_id=0,
        )
    assert list((tmp_path / "shards").iterdir()) == []
