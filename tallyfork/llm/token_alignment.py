"""Aligning the tokens that a byte-level BPE tokenizer (A) and a SentencePiece model (B) make of the same text.

Distilling one model into another, or moving a model to a new vocabulary, needs to know which tokens stand for the
same bytes. The offsets at which a token of each side ends cut both rows of ids into groups, and within a group the
tokens whose bytes overlap are linked. Neither tokenizer looks beyond a pre-token, so a worker aligns each distinct
pre-token once and strings the results together. Nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyfork.llm import bpe
from tallyfork.llm.batches import iter_batch_slices
from tallyfork.llm.piece_model import BYTE, NORMAL, USER_DEFINED, read_piece_model
from tallyfork.llm.pretokens import CachedEncoder, lengths_to_offsets, pretokenize
from tallyfork.llm.runtime import prepare_workers
from tallyfork.llm.tokenizer_files import NO_LEADING_SPACE, read_tokenizer_file

# A link is noted as its two ids and the sum of the things that begin with it.
BEGINS_A, BEGINS_B, BEGINS_GROUP = 1, 2, 4
_ROUND_TRIP_FAILED = [0, 0, 0]
_PRETOKEN_CACHE_SIZE = 300_000
_ALIGNMENT_TYPE = """
    struct<ids_a: array<int>, ids_b: array<int>, group_ends_a: array<int>, group_ends_b: array<int>,
           links_a: array<int>, links_b: array<int>, linked_pairs: array<struct<id_a: int, id_b: int, links: int>>,
           groups: string>
"""
_ALIGNMENT_FIELDS = (
    "ids_a",
    "ids_b",
    "group_ends_a",
    "group_ends_b",
    "links_a",
    "links_b",
    "linked_pairs",
    "groups",
)


def align_tokens(
    docs: DataFrame, byte_tokenizer_path: str, piece_model_path: str, text: str = "text"
) -> DataFrame:
    """Add the struct `alignment` for each whole text with a space before it. Special strings are plain text.

    It has the tokens of both sides, `ids_a` and `ids_b`. Group n ends before token number `group_ends_a[n]` of A
    and `group_ends_b[n]` of B, and link n joins token number `links_a[n]` with `links_b[n]`, all counted from 0.
    `linked_pairs` lists the distinct pairs of linked ids in ascending order, each with its number of `links`.
    `groups` writes the ids of all groups out, as in `a1,a2|b1;a3|b2,b3`.

    All of these are empty for a null or empty text, and for one that a side doesn't spell back byte for byte,
    as B doesn't a text with its space mark. A text of any length is aligned in full. Every row stays, repeated ones
    too, and an empty table stays empty. Other columns pass through; one named `alignment` is replaced.
    """
    prepare_workers(docs.sparkSession)
    aligner = docs.sparkSession.sparkContext.broadcast(
        Aligner.of(byte_tokenizer_path, piece_model_path)
    )

    @F.arrow_udf(_ALIGNMENT_TYPE)
    def alignment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                aligner.value.align_texts(texts[part])
                for part in iter_batch_slices(texts)
            )

    return docs.withColumn("alignment", alignment(text))


def link_tokens(
    ids_a: Sequence[int],
    ends_a: Sequence[int],
    ids_b: Sequence[int],
    ends_b: Sequence[int],
) -> list[int]:
    """The links between two rows of tokens over the same bytes, given where each ends, as three numbers each."""
    stop_a = dict(zip(ends_a, count(1)))
    stop_b = dict(zip(ends_b, count(1)))
    links, a, b = [], 0, 0
    for end in sorted(stop_a.keys() & stop_b.keys()):
        links += ids_a[a], ids_b[b], BEGINS_A + BEGINS_B + BEGINS_GROUP
        # No two tokens end together inside a group, so each further link has exactly one new token.
        for _ in range(stop_a[end] - a + stop_b[end] - b - 2):
            if ends_a[a] < ends_b[b]:
                a += 1
                links += ids_a[a], ids_b[b], BEGINS_A
            else:
                b += 1
                links += ids_a[a], ids_b[b], BEGINS_B
        a, b = stop_a[end], stop_b[end]
    return links


@dataclass
class Aligner:
    """Both tokenizers' files, and the bytes of each of their ids."""

    file_a: bytes
    file_b: bytes
    bytes_a: list[bytes]
    bytes_b: list[bytes]

    @classmethod
    def of(cls, byte_tokenizer_path: str, piece_model_path: str) -> Aligner:
        model = read_piece_model(piece_model_path)
        if model.squeezes_spaces:
            raise ValueError(
                f"{piece_model_path} drops spaces, so its pieces don't cover a text's bytes."
            )
        pieces = model.pieces
        spelled = pa.array(
            [piece.text for piece in pieces if piece.kind in (NORMAL, USER_DEFINED)]
        )
        if len(pretokenize(spelled)[0]) > len(spelled):
            raise ValueError(f"{piece_model_path} has pieces that reach across words.")
        return cls(
            read_tokenizer_file(byte_tokenizer_path),
            read_tokenizer_file(piece_model_path),
            bpe.load_token_bytes(byte_tokenizer_path),
            [
                (
                    bytes([int(piece.text[1:-1], 16)])
                    if piece.kind == BYTE
                    else piece.text.encode()
                )
                for piece in pieces
            ],
        )

    def align_texts(self, texts: pa.Array) -> pa.StructArray:
        """The `alignment` of each text of a batch."""
        spaced = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        noted = self._cache.encode_texts(spaced)
        links = noted.flatten().to_numpy().reshape(-1, 3)
        owners = np.arange(len(texts)).repeat(noted.value_lengths().to_numpy() // 3)
        if not links[:, 2].all():
            is_sound = ~np.isin(owners, owners[links[:, 2] == 0])
            links, owners = links[is_sound], owners[is_sound]
        id_a, id_b, begins = np.ascontiguousarray(links.T)
        bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
        closing = np.flatnonzero(np.roll(begins, -1) & BEGINS_GROUP)

        def side(
            ids: np.ndarray, is_new: np.ndarray
        ) -> tuple[pa.Array, pa.Array, pa.Array]:
            tokens_through = lengths_to_offsets(is_new)
            numbers = (tokens_through[1:] - 1 - tokens_through[bounds][owners]).astype(
                np.int32
            )
            return (
                pa.ListArray.from_arrays(tokens_through[bounds], ids[is_new]),
                pa.ListArray.from_arrays(
                    np.searchsorted(closing, bounds), numbers[closing] + 1
                ),
                pa.ListArray.from_arrays(bounds, numbers),
            )

        a = side(id_a, begins & BEGINS_A > 0)
        b = side(id_b, begins & BEGINS_B > 0)
        groups = pc.binary_join_element_wise(
            _format_groups(*a[:2]), _format_groups(*b[:2]), "|"
        )
        written = pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(closing, bounds), groups), ";"
        )
        pairs = self._distinct_pairs(id_a, id_b, owners, len(texts))
        return pa.StructArray.from_arrays(
            [*(column for both in zip(a, b) for column in both), pairs, written],
            _ALIGNMENT_FIELDS,
        )

    def _distinct_pairs(
        self, id_a: np.ndarray, id_b: np.ndarray, owners: np.ndarray, texts: int
    ) -> pa.Array:
        bits_a = len(self.bytes_a).bit_length()
        bits_b = len(self.bytes_b).bit_length()
        keys, links = np.unique(
            (owners << bits_a | id_a) << bits_b | id_b, return_counts=True
        )
        columns = keys >> bits_b & (1 << bits_a) - 1, keys & (1 << bits_b) - 1, links
        pairs = pa.StructArray.from_arrays(
            [column.astype(np.int32) for column in columns], ["id_a", "id_b", "links"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(keys, np.arange(texts + 1) << bits_a + bits_b), pairs
        )

    @cached_property
    def _cache(self) -> CachedEncoder:
        # A task has one core, and the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.file_a)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        model = SentencePieceProcessor(model_proto=self.file_b + NO_LEADING_SPACE)

        def align_new(pretokens: list[str]) -> Iterator[list[int]]:
            ids_a = (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    pretokens, add_special_tokens=False
                )
            )
            return map(
                self._align, pretokens, ids_a, model.encode(pretokens, num_threads=1)
            )

        return CachedEncoder(align_new, _PRETOKEN_CACHE_SIZE)

    def _align(self, pretoken: str, ids_a: list[int], ids_b: list[int]) -> list[int]:
        tokens_a = [self.bytes_a[id_] for id_ in ids_a]
        tokens_b = [self.bytes_b[id_] for id_ in ids_b]
        if not b"".join(tokens_a) == b"".join(tokens_b) == pretoken.encode():
            return _ROUND_TRIP_FAILED
        return link_tokens(
            ids_a,
            [*accumulate(map(len, tokens_a))],
            ids_b,
            [*accumulate(map(len, tokens_b))],
        )


def _format_groups(ids: pa.ListArray, ends: pa.ListArray) -> pa.Array:
    tokens_before = lengths_to_offsets(ids.value_lengths().to_numpy())[:-1].repeat(
        ends.value_lengths().to_numpy()
    )
    bounds = np.append(0, ends.flatten().to_numpy() + tokens_before)
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds, ids.flatten().cast(pa.string())), ","
    )
