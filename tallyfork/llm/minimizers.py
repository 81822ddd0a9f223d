"""Select minimizer seeds from the word k-mers of a batch of texts, so that identical passages get the same seeds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfork.llm.pretokens import text_bytes

# Fibonacci hashing constant: 2**64 divided by the golden ratio, an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in an array of bytes or code points, splitting on ASCII whitespace."""
    in_word = np.zeros(len(codes) + 2, bool)
    in_word[1:-1] = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat arrays of each word's hash and the index of its text. ASCII letters are lowercased first."""
    content, bounds = text_bytes(
        pc.binary_replace_slice(pc.ascii_lower(texts), 0, 0, " ")
    )
    starts, ends = word_bounds(content)
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))

    def read_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return uint64_view[start] << (8 * (start + 8 - end).clip(min=0)).view(np.uint64)

    # Words are hashed in 8-byte blocks, and most fit in a single block.
    hashes = mix_bits(read_block(starts, ends))
    extra_blocks = (ends - starts - 1) // 8
    word_ids = np.arange(len(starts)).repeat(extra_blocks)
    offsets = 8 * (np.cumsum(extra_blocks)[word_ids] - np.arange(len(word_ids)))
    np.add.at(
        hashes,
        word_ids,
        mix_bits(
            combine_hashes(
                read_block(starts[word_ids] + offsets, ends[word_ids]),
                offsets.view(np.uint64),
            )
        ),
    )
    return hashes, np.arange(len(texts)).repeat(
        np.diff(np.searchsorted(starts, bounds))
    )


def hash_kmers(word_hashes: np.ndarray, k: int) -> np.ndarray:
    """Return the polynomial hash of every k consecutive words, built recursively from prefix and suffix hashes."""
    if k == 1:
        return word_hashes * _HASH_MULTIPLIER
    prefix_len = k - 1 if k % 2 else k // 2
    prefixes = hash_kmers(word_hashes, prefix_len)
    suffixes = (hash_kmers(word_hashes, 1) if k % 2 else prefixes)[prefix_len:]
    return (
        prefixes[: len(suffixes)]
        * np.uint64(pow(int(_HASH_MULTIPLIER), k - prefix_len, 1 << 64))
        + suffixes
    )


def sliding_window_argmin(kmers: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the minimum of every `window` consecutive k-mers, taking the first on ties."""
    # Store the index in the low 32 bits so the minimum key carries its position. Double the width up to `window`.
    min_keys = kmers & ~_LOW_32_BITS_MASK | np.arange(len(kmers), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step
    return (min_keys & _LOW_32_BITS_MASK).view(np.int64)


def find_minimizers(
    word_hashes: np.ndarray, text_ids: np.ndarray, k: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word offset and hash of each k-mer that is the minimum of `window` consecutive k-mers in a text."""
    kmers = hash_kmers(word_hashes, k)
    min_indices = sliding_window_argmin(kmers, window)
    starts = min_indices[text_ids[: len(min_indices)] == text_ids[k + window - 2 :]]
    starts = starts[np.diff(starts, prepend=-1) > 0]
    return starts, kmers[starts]


def number_seed_occurrences(
    hashes: np.ndarray, text_ids: np.ndarray, positions: np.ndarray, stride: int
) -> np.ndarray:
    """Number the occurrences of each seed hash within its text from 0, marking redundant seeds with -1 instead.

    In a run of one repeated word or phrase, every repeat is a minimizer. Keeping one seed per `stride` words, plus
    the last, is enough to represent the run.
    """
    candidates = _find_duplicate_candidates(
        hashes + text_ids.astype(np.uint64) * _HASH_MULTIPLIER
    )
    order = candidates[np.argsort(hashes[candidates], kind="stable")]
    is_first = (np.diff(hashes[order], prepend=hashes[:1]) != 0) | (
        np.diff(text_ids[order], prepend=-1) != 0
    )
    is_run_start = is_first | (np.diff(positions[order], prepend=0) >= stride)
    keep_mask = (
        is_run_start
        | np.roll(is_run_start, -1)
        | (np.diff(positions[order] // stride, prepend=0) != 0)
    )
    indices = np.arange(np.count_nonzero(keep_mask))
    occurrence_numbers = np.zeros(len(hashes), np.int64)
    occurrence_numbers[order] = -1
    occurrence_numbers[order[keep_mask]] = indices - np.maximum.accumulate(
        indices * is_first[keep_mask]
    )
    return occurrence_numbers


def _find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes whose high 32 bits aren't unique. Uses sort, which is much faster than argsort."""
    sorted_keys = np.sort(
        hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    )
    pair_starts = np.flatnonzero(
        (sorted_keys[1:] ^ sorted_keys[:-1]) <= _LOW_32_BITS_MASK
    )
    is_candidate = np.zeros(len(hashes), bool)
    is_candidate[
        (sorted_keys[np.append(pair_starts, pair_starts + 1)] & _LOW_32_BITS_MASK).view(
            np.int64
        )
    ] = True
    return np.flatnonzero(is_candidate)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix_bits(first) + second


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each value. The mapping is bijective, so it introduces no collisions."""
    values = (values ^ values >> np.uint64(32)) * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(29)
