"""Tests comparing the codec with the SentencePiece library, and the prefix table with naive BPE merging."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tallyfork.llm import jobs, pieces, prefix_table
from tallyfork.llm.piece_model import BYTE, CONTROL, USER_DEFINED, read_piece_model
from tallyfork.llm.prefix_table import PrefixEncoder
from tallyfork.llm.tokenizer_files import NO_LEADING_SPACE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    read_corpus_texts,
)


@pytest.fixture(scope="module")
def codec(piece_model: str) -> pieces.PieceCodec:
    return pieces.PieceCodec(read_piece_model(piece_model))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_job_matches_sentencepiece(spark, corpus_dir, piece_library):
    result_df = jobs.piece_round_trip(spark, corpus_dir)
    encoded = {
        doc_id: piece_library.encode(text)
        for doc_id, text in read_corpus_texts(corpus_dir).items()
    }
    assert sorted(map(tuple, result_df.collect())) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(piece_library.decode(ids)),
        )
        for doc_id, ids in sorted(encoded.items())
    ]
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_round_trip_preserves_rows_and_columns(spark, piece_model, piece_library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, "twice"), (0, "twice"), (None, "no id")]
    docs_df = make_documents_df(spark, rows)
    round_trip_df = pieces.decode(pieces.encode(docs_df, piece_model), piece_model)
    assert round_trip_df.columns == docs_df.columns
    result_rows = round_trip_df.collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert row.token_ids == piece_library.encode(row.text or "")
        assert (row.decoded, row.block) == (
            piece_library.decode(row.token_ids),
            "extra",
        )


def test_decode_skips_null_and_out_of_range_ids(spark, piece_model, piece_library):
    first_id, second_id = piece_library.encode("one two")
    token_ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, first_id, 10**6, second_id],)],
        "token_ids array<long>",
    )
    assert [
        row.decoded for row in pieces.decode(token_ids_df, piece_model).collect()
    ] == ["", "", "one two"]


def test_empty_table(spark, piece_model):
    assert (
        pieces.encode_and_decode(make_documents_df(spark, []), piece_model).collect()
        == []
    )


def test_encode_matches_sentencepiece_on_concatenated_random_pieces(
    codec, piece_library, monkeypatch
):
    monkeypatch.setattr(prefix_table, "_REMEMBERED_PAIRS", 50_000)
    rng = random.Random(0)
    fragments = [
        piece_library.id_to_piece(id_) for id_ in range(piece_library.vocab_size())
    ]
    fragments += [fragment.lstrip("▁") for fragment in fragments[:6000]] + [
        " " * width for width in range(70)
    ] * 20
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(6000)]
    assert codec.encode(pa.array(texts)).to_pylist() == piece_library.encode(texts)


@settings(deadline=None, database=None)
@given(st.lists(st.text(), max_size=5))
def test_encode_matches_sentencepiece_on_arbitrary_text(codec, piece_library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        *map(piece_library.encode, texts)
    ]


def test_decode_matches_sentencepiece_on_random_ids(codec, piece_library):
    rng = random.Random(1)
    ids = [
        0,
        1,
        2,
        *piece_library.encode("  a é🌮\n b"),
        *(3 + byte for byte in b" \xe2\x96\x81\xc3\xa9\xff"),
    ]
    id_sequences = [rng.choices(ids, k=rng.randrange(7)) for _ in range(20_000)]
    assert codec.decode(pa.array(id_sequences, pa.list_(pa.int32()))).to_pylist() == [
        *map(piece_library.decode, id_sequences)
    ]


def test_encode_uses_linear_memory_on_text_without_whitespace(codec):
    codec.encode(pa.array(["warm up"]))
    text = "ab" * 100_000
    tracemalloc.start()
    ids = codec.encode(pa.array([text]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert codec.decode(ids).to_pylist() == [text] and peak_bytes < 30 * len(text)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), max_size=25
    ),
    st.text("ab?"),
)
def test_prefix_encoder_matches_naive_bpe_for_arbitrary_scores_and_ties(scores, text):
    vocabulary = ["a", "b", *scores]
    encoder = PrefixEncoder(
        {piece: (id_, scores.get(piece, 0)) for id_, piece in enumerate(vocabulary)},
        [99] * 256,
    )
    symbols = list(text)
    while merge_candidates := [
        (-scores[a + b], index)
        for index, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        _, index = min(merge_candidates)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    assert encoder.encode(text) == [
        99 if symbol == "?" else vocabulary.index(symbol) for symbol in symbols
    ]


def test_supports_model_without_dummy_prefix(piece_model, tmp_path):
    (path := tmp_path / "plain.model").write_bytes(
        Path(piece_model).read_bytes() + NO_LEADING_SPACE
    )
    no_prefix_codec = pieces.PieceCodec(read_piece_model(str(path)))
    texts = ["one two", " one", ""]
    ids = no_prefix_codec.encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert no_prefix_codec.decode(ids).to_pylist() == texts


@pytest.mark.parametrize(
    ("adds_space", "squeezes_spaces", "falls_back", "defined"),
    [
        (True, True, True, []),
        (False, True, False, []),
        (True, False, True, ["<turn>", "<turn", "n>x", "\n", "▁▁", "a▁b", "e"]),
        (True, True, False, ["<turn>", "▁a", "🌮"]),
    ],
)
def test_codec_matches_sentencepiece_with_custom_settings(
    piece_model, tmp_path, adds_space, squeezes_spaces, falls_back, defined
):
    model = ModelProto.FromString(Path(piece_model).read_bytes())
    (
        model.normalizer_spec.add_dummy_prefix,
        model.normalizer_spec.remove_extra_whitespaces,
    ) = (adds_space, squeezes_spaces)
    model.trainer_spec.byte_fallback = falls_back
    for text in sorted(set(defined) - {piece.piece for piece in model.pieces}):
        model.pieces.add(piece=text)
    for piece in model.pieces:
        if piece.piece in defined:
            piece.type = USER_DEFINED
        elif piece.type == BYTE and not falls_back:
            piece.type = CONTROL
    (path := tmp_path / "altered.model").write_bytes(model.SerializeToString())
    custom_codec = pieces.PieceCodec(read_piece_model(str(path)))
    reference = SentencePieceProcessor(model_file=str(path))

    rng = random.Random(2)
    fragments = [
        *"   ▁\n\tabx>🌮\U00010000\U00010001",
        "the",
        "here",
        "<turn",
        "<turn>",
        "<s>",
        "<unk>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(5000)]
    texts += filter(None, EDGE_CASE_TEXTS)
    assert custom_codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)
    ids = [
        0,
        1,
        2,
        3 + ord(" "),
        *map(reference.piece_to_id, ["▁", "▁", "▁▁", "▁a", "a", *defined]),
    ]
    id_sequences = [rng.choices(ids, k=rng.randrange(7)) for _ in range(5000)]
    assert custom_codec.decode(
        pa.array(id_sequences, pa.list_(pa.int32()))
    ).to_pylist() == [*map(reference.decode, id_sequences)]
    assert custom_codec.encode(pa.array([None, ""])).to_pylist() == [[], []]


def test_rejects_unsupported_model_type(piece_model, tmp_path):
    # Append the serialized protobuf for `trainer_spec { model_type: UNIGRAM }`.
    (path := tmp_path / "unigram.model").write_bytes(
        Path(piece_model).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="merge type"):
        read_piece_model(str(path))
