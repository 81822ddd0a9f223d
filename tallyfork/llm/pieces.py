"""SentencePiece encoding and decoding for BPE models. Both work row by row, without a shuffle."""

from __future__ import annotations

import re
from functools import cached_property, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfork.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
    read_piece_model,
)
from tallyfork.llm.prefix_table import PrefixEncoder
from tallyfork.llm.pretokens import CachedEncoder, lengths_to_offsets, text_bytes
from tallyfork.llm.runtime import prepare_workers

# The surrogateescape error handler maps each invalid UTF-8 byte to one of these code points.
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model_path: str, text_col: str = "text", output_col: str = "token_ids") -> DataFrame:
    """Add a column of token ids that matches the sentencepiece library's output, without BOS and EOS ids.

    All rows are preserved, including duplicates, and empty input produces empty output. A null or empty text has no
    ids. Texts are never truncated, and memory use is proportional to text length. Merges with equal scores are applied
    leftmost first. Other columns pass through; an existing `output_col` is overwritten.

    User-defined pieces are extracted first, by leftmost-longest match. Without byte fallback, each run of
    out-of-vocabulary characters becomes a single unknown id.
    """
    codec = _broadcast_codec(docs, model_path)

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return codec.value.encode(texts)

    return docs.withColumn(output_col, encode_udf(text_col))


def decode(df: DataFrame, model_path: str, ids_col: str = "token_ids", output_col: str = "decoded") -> DataFrame:
    """Add a column with the text decoded from each list of ids, matching the sentencepiece library's output.

    A `SPACE_MARK` in the original text decodes to a space, and a null list decodes to an empty string. Control, null
    and out-of-vocabulary ids produce no text, and each invalid UTF-8 byte becomes U+FFFD. Rows and other columns pass
    through as in `encode`.
    """
    codec = _broadcast_codec(df, model_path)

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return codec.value.decode(id_lists)

    return df.withColumn(output_col, decode_udf(F.coalesce(ids_col, F.array()).cast("array<int>")))


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `token_ids` as `encode` does and `decoded` as `decode` does, using a single Python worker for both."""
    codec = _broadcast_codec(docs, model_path)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.value.decode(ids)], ["ids", "decoded"])

    result_df = docs.withColumn("token_ids", round_trip_udf("text"))
    return result_df.withColumns({"token_ids": F.col("token_ids.ids"), "decoded": F.col("token_ids.decoded")})


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        self._adds_space, self._squeezes_spaces = model.adds_space, model.squeezes_spaces
        bpe_vocab = {piece.text: (id_, piece.score) for id_, piece in enumerate(model.pieces) if piece.kind == NORMAL}
        self._defined = {piece.text: id_ for id_, piece in enumerate(model.pieces) if piece.kind == USER_DEFINED}
        if self._defined:
            # Pieces that contain a user-defined piece are unreachable.
            bpe_vocab = {text: entry for text, entry in bpe_vocab.items() if not self._defined_piece.search(text)}
        id_to_byte = {id_: int(piece.text[1:-1], 16) for id_, piece in enumerate(model.pieces) if piece.kind == BYTE}
        self._unknown_id = None if id_to_byte else [piece.kind for piece in model.pieces].index(UNKNOWN)
        self._table = PrefixEncoder(bpe_vocab, sorted(id_to_byte, key=id_to_byte.get) or [self._unknown_id] * 256)

        # A byte pair must not be split if it occurs inside a piece or inside a multi-byte character.
        self._holds_together = np.zeros((256, 256), bool)
        self._holds_together[:, 0x80:0xC0] = True
        content, offsets = text_bytes(pa.array([*bpe_vocab, *self._defined]))
        inner_positions = np.setdiff1d(np.arange(len(content)), offsets)
        self._holds_together[content[inner_positions - 1], content[inner_positions]] = True

        special_surfaces = {UNKNOWN: model.unknown_surface, CONTROL: b""}
        surfaces = [
            bytes([id_to_byte[id_]]) if piece.kind == BYTE else special_surfaces.get(piece.kind, piece.text.encode())
            for id_, piece in enumerate(model.pieces)
        ]
        # Append a sentinel control piece for all out-of-vocabulary ids.
        self._spellings = pa.array([*surfaces, b""], pa.large_binary())
        self._kinds = np.array([*(piece.kind for piece in model.pieces), CONTROL], np.int8)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split the texts at byte pairs that no piece can span, and encode each segment independently."""
        content, offsets = text_bytes(self._spaced(texts))
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = ~self._holds_together.take(content[:-1].astype(np.uint16) << 8 | content[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        ids = self._cache.encode_pretokens(pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers))
        ids_by_text = pa.ListArray.from_arrays(ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values)
        return ids_by_text if self._unknown_id is None else _collapse_repeated_id(ids_by_text, self._unknown_id)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list and strip the added prefix space. Segments between control ids are decoded separately."""
        oov_id = len(self._spellings) - 1
        ids = id_lists.values.fill_null(oov_id).to_numpy().view(np.uint32).clip(max=oov_id)
        (content, starts), kinds = text_bytes(self._spellings.take(ids)), self._kinds[ids]
        control_positions, offsets = np.flatnonzero(kinds == CONTROL), id_lists.offsets.to_numpy()
        control_offsets = np.searchsorted(control_positions, offsets).tolist()

        def decode_row(row: int) -> str:
            row_controls = control_positions[control_offsets[row] : control_offsets[row + 1]].tolist()
            segments = zip([offsets[row], *(pos + 1 for pos in row_controls)], [*row_controls, offsets[row + 1]])
            text = "".join(_decode_utf8(content[starts[first] : starts[end]].tobytes()) for first, end in segments)
            return text[self._spaces_to_drop(ids[offsets[row] : offsets[row + 1]]) :]

        return pa.array(map(decode_row, range(len(id_lists))), pa.string())

    def _spaced(self, texts: pa.Array) -> pa.Array:
        """Normalize spaces. Only literal spaces are collapsed, but a trailing `SPACE_MARK` is trimmed like a space."""
        if self._squeezes_spaces:
            texts = pc.replace_substring_regex(pc.ascii_trim(texts, " "), "  +", " ")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._adds_space:
            texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " "))
        return pc.ascii_rtrim(texts, " ") if self._squeezes_spaces else texts

    def _spaces_to_drop(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip from the decoded text.

        If the model adds a prefix space, one is stripped from the first piece. If it collapses spaces, one is
        stripped from each piece until a piece produces output.
        """
        num_spaces, max_pieces = 0, len(ids) if self._squeezes_spaces else int(self._adds_space)
        for id_ in islice((id_ for id_ in ids if self._kinds[id_] != CONTROL), max_pieces):
            surface = self._spellings[int(id_)].as_py() if self._kinds[id_] in (NORMAL, USER_DEFINED) else b""
            num_spaces += surface.startswith(b" ")
            if surface != b" ":
                break
        return num_spaces

    def _encode_around_defined(self, text: str) -> list[int]:
        parts = self._defined_piece.split(text)
        ids = self._table.encode(parts[0])
        for user_piece, following_text in zip(parts[1::2], parts[2::2]):
            ids += self._defined[user_piece], *self._table.encode(following_text)
        return ids

    @cached_property
    def _defined_piece(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, sorted(self._defined, key=len, reverse=True)))})")

    @cached_property
    def _cache(self) -> CachedEncoder:
        return CachedEncoder(partial(map, self._encode_around_defined if self._defined else self._table.encode))


def _collapse_repeated_id(id_lists: pa.ListArray, id_: int) -> pa.ListArray:
    """Collapse consecutive occurrences of `id_` within each list into one."""
    ids, offsets = id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != id_) | (ids[:-1] != id_)
    keep_mask[offsets] = True
    return pa.ListArray.from_arrays(lengths_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]])


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", content.decode(errors="surrogateescape"))


def _broadcast_codec(df: DataFrame, model_path: str) -> Broadcast[PieceCodec]:
    prepare_workers(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(PieceCodec(read_piece_model(model_path)))
