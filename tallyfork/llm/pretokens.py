"""Split batches of text into pre-tokens: short segments that a tokenizer encodes independently.

Most pre-tokens recur, so each task encodes a distinct pre-token once and caches the result.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa

PRETOKEN_CACHE_SIZE = 400_000
_MAX_CACHED_PRETOKEN_BYTES = 48

_SPACE, _LINE_FEED, _COMMA, _FULL_STOP = b" \n,."
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the offsets that delimit them. Nulls are treated as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, content = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all pre-tokens and each text's offsets into it.

    Texts are split before a run of whitespace, after a lone line feed, and between a word and a comma or period.
    """
    content, offsets = text_bytes(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets] = True

    whitespace_positions = np.flatnonzero((content == _SPACE) | (content == _LINE_FEED))
    whitespace_positions = whitespace_positions[
        ~_may_follow_whitespace(content, whitespace_positions)
    ]
    is_boundary[whitespace_positions] = True
    line_starts = whitespace_positions[content[whitespace_positions] == _LINE_FEED] + 1
    is_boundary[
        line_starts[~_may_start_whitespace(content.take(line_starts, mode="clip"))]
    ] = True
    punctuation_positions = np.flatnonzero(
        (content == _COMMA) | (content == _FULL_STOP)
    )
    is_boundary[
        punctuation_positions[
            _IS_ALPHANUMERIC[content.take(punctuation_positions - 1, mode="clip")]
        ]
    ] = True

    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ), np.searchsorted(boundaries, offsets)


def _may_start_whitespace(byte: np.ndarray) -> np.ndarray:
    """Flag bytes that may start whitespace. Non-ASCII UTF-8 whitespace starts with C2 (2 bytes) or E1-E3 (3 bytes)."""
    return (byte <= _SPACE) | (byte == 0xC2) | ((byte >= 0xE1) & (byte <= 0xE3))


def _may_follow_whitespace(content: np.ndarray, positions: np.ndarray) -> np.ndarray:
    last, second_last, third_last = (
        content.take(positions - lookback, mode="clip") for lookback in (1, 2, 3)
    )
    maybe_multibyte_space = (last >= 0x80) & (
        (second_last == 0xC2) | ((third_last >= 0xE1) & (third_last <= 0xE3))
    )
    return (last <= _SPACE) | maybe_multibyte_space


class CachedEncoder:
    """Batch encoder with a per-worker pre-token cache. Only cache misses are passed to `encode_fn`.

    The cache holds at most `capacity` entries between batches. Long pre-tokens are never cached.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], Iterable[list[int]]],
        capacity: int = PRETOKEN_CACHE_SIZE,
    ):
        self._encode_new = encode_fn
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        pretokens, offsets = pretokenize(texts)
        ids = self.encode_pretokens(pretokens)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def encode_pretokens(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids for each pre-token."""
        dict_encoded = pretokens.dictionary_encode()
        packed = self._packed_ids(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        offsets = lengths_to_offsets(
            np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        ).take(dict_encoded.indices)

    def _packed_ids(self, pretokens: list[bytes]) -> list[bytes]:
        packed = list(map(self._known.get, pretokens))
        misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            misses,
            self._encode_new(
                [pretokens[index].decode(errors="replace") for index in misses]
            ),
        ):
            packed[index] = array("i", ids).tobytes()
            if len(pretokens[index]) <= _MAX_CACHED_PRETOKEN_BYTES:
                self._known[pretokens[index]] = packed[index]
        if len(self._known) > self._capacity:
            # Evict the newest entries, since frequent pre-tokens tend to be cached early.
            self._known = dict(islice(self._known.items(), self._capacity * 3 // 4))
        return packed
