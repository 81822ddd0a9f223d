"""Parse SentencePiece model files, which are serialized as protocol buffers."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tallyfork.llm.tokenizer_files import read_tokenizer_file

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Piece types and field numbers from the published SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
_BPE_MODEL_TYPE = 2
_VARINT = 0
_DELIMITED = 2
_FIXED_SIZES = {1: 8, 5: 4}


class Piece(NamedTuple):
    """A vocabulary entry. In `text`, each `SPACE_MARK` is replaced with a plain space."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A model's pieces indexed by id, its whitespace settings, and the surface form of the unknown piece.

    `adds_space` prepends a space to each text. `squeezes_spaces` removes leading, trailing and repeated spaces.
    """

    pieces: list[Piece]
    adds_space: bool
    squeezes_spaces: bool
    unknown_surface: bytes


def read_piece_model(path: str) -> PieceModel:
    """Load a BPE model that normalizes only spaces. Raise `ValueError` for unsupported models."""
    fields = list(_fields(read_tokenizer_file(path)))
    trainer, normalizer, denormalizer = (
        dict(
            _fields(b"".join(value for number, value in fields if number == spec_field))
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    pieces = [
        _parse_piece(dict(_fields(value)))
        for number, value in fields
        if number == _PIECE
    ]
    num_byte_pieces = sum(piece.kind == BYTE for piece in pieces)
    error_conditions = {
        "isn't of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has the wrong number of byte pieces": num_byte_pieces
        != (256 if trainer.get(_BYTE_FALLBACK) else 0),
        "rewrites characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "leaves spaces unmarked": not normalizer.get(_MARKS_SPACES, True),
        "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "has pieces that are switched off": any(
            piece.kind == UNUSED for piece in pieces
        ),
    }
    if errors := [error for error, applies in error_conditions.items() if applies]:
        raise ValueError(f"{path} {' and '.join(errors)}.")
    surface = trainer.get(_UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode())
    adds_space, squeezes_spaces = (
        bool(normalizer.get(field, True))
        for field in (_LEADING_SPACE, _SQUEEZES_SPACES)
    )
    return PieceModel(pieces, adds_space, squeezes_spaces, surface)


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace(SPACE_MARK, " "),
        score,
        fields.get(_KIND, NORMAL),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == _DELIMITED
                else (_FIXED_SIZES[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
