"""Byte-level BPE encoding and decoding. Both are row-wise transformations and need no shuffle."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tallyfork.llm.pretokens import CachedEncoder, pretokenize
from tallyfork.llm.runtime import prepare_workers
from tallyfork.llm.tokenizer_files import read_tokenizer_file

# Vocabularies map printable Latin-1 bytes to themselves, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_TOMBSTONE = -1
# At this many symbols or more, the linked list and queue use typed arrays, which are slower but a tenth of the size.
_COMPACT_THRESHOLD = 4096
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids, matching the output of the tokenizers library without added special tokens.

    All rows are preserved, including duplicates, and empty input gives empty output. Null or empty text gives an
    empty array, and long text is never truncated. Other columns pass through; an existing `output_col` is replaced.
    """
    prepare_workers(docs.sparkSession)
    merger = docs.sparkSession.sparkContext.broadcast(
        _BpeMerger.of(_read_byte_level_bpe(tokenizer_path))
    )

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return merger.value.encoder.encode_texts(texts)

    return docs.withColumn(output_col, encode_udf(text_col))


def decode(
    df: DataFrame,
    tokenizer_path: str,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each token id array, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes become
    U+FFFD. Rows, other columns and empty input are handled as in `encode`.
    """
    prepare_workers(df.sparkSession)
    token_bytes = df.sparkSession.sparkContext.broadcast(
        _spellings(_read_byte_level_bpe(tokenizer_path))
    )

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_token_lists(token_bytes.value, id_lists)

    return df.withColumn(
        output_col, decode_udf(F.coalesce(ids_col, F.array()).cast("array<int>"))
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `token_ids` as in `encode` and `decoded` as in `decode`, using one Python worker for both."""
    codec = _broadcast_codec(docs, tokenizer_path)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode_and_decode_udf(texts: pa.Array) -> pa.Array:
        merger, token_bytes = codec.value
        ids = merger.encoder.encode_texts(texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_token_lists(token_bytes, ids)], ["ids", "decoded"]
        )

    encoded = docs.withColumn("token_ids", encode_and_decode_udf("text"))
    return encoded.withColumns(
        {"token_ids": F.col("token_ids.ids"), "decoded": F.col("token_ids.decoded")}
    )


def encode_and_verify(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `token_ids` as in `encode`, and `decodes_to_text`: whether the text round-trips, treating null as "".

    Existing columns with those names are replaced, and empty input gives empty output. This uses one Python worker
    per task, whereas chaining `encode` and `decode` uses two.
    """
    codec = _broadcast_codec(docs, tokenizer_path)

    @F.arrow_udf("struct<ids: array<int>, is_intact: boolean>")
    def encode_and_verify_udf(texts: pa.Array) -> pa.Array:
        merger, token_bytes = codec.value
        ids = merger.encoder.encode_texts(texts)
        is_intact = pc.equal(_decode_token_lists(token_bytes, ids), texts.fill_null(""))
        return pa.StructArray.from_arrays([ids, is_intact], ["ids", "is_intact"])

    encoded = docs.withColumn("token_ids", encode_and_verify_udf("text"))
    return encoded.withColumns(
        {
            "token_ids": F.col("token_ids.ids"),
            "decodes_to_text": F.col("token_ids.is_intact"),
        }
    )


def load_token_bytes(tokenizer_path: str) -> list[bytes]:
    """Return the bytes of each token, indexed by token id."""
    return _spellings(_read_byte_level_bpe(tokenizer_path)).to_pylist()


class RankQueue:
    """A bucketed priority queue of `rank * length + position` entries that stores most of them in four bytes.

    Positions are appended to one array per rank, which is sorted lazily when that rank is reached. Entries pushed
    after their rank was reached, which can happen with unusual vocabularies, go into a separate heap.
    """

    def __init__(self, length: int) -> None:
        self._length = length
        self._size = 0
        self._rank = -1
        self._waiting: dict[int, array] = {}
        self._later_ranks: list[int] = []
        self._latecomers: list[int] = []
        self._descending = array("i")

    def __len__(self) -> int:
        return self._size

    def push(self, entry: int) -> None:
        rank, position = divmod(entry, self._length)
        self._size += 1
        if rank <= self._rank:
            heappush(self._latecomers, entry)
        elif rank in self._waiting:
            self._waiting[rank].append(position)
        else:
            self._waiting[rank] = array("i", [position])
            heappush(self._later_ranks, rank)

    def pop(self) -> int:
        if not self._descending and not self._latecomers:
            self._rank = heappop(self._later_ranks)
            self._descending = self._waiting.pop(self._rank)
            np.frombuffer(self._descending, np.intc)[::-1].sort()
        self._size -= 1
        rank_offset = self._rank * self._length
        if self._latecomers and (
            not self._descending
            or self._latecomers[0] < rank_offset + self._descending[-1]
        ):
            return heappop(self._latecomers)
        return rank_offset + self._descending.pop()


class MergeTable:
    """BPE merge rules for a vocabulary of `size` symbols, given as (left, right, result) tuples in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int) -> None:
        self._results = [result for _, _, result in merges]
        self._ranks: list[dict[int, int]] = [{} for _ in range(size + 1)]
        for rank, (left, right, _) in enumerate(merges):
            self._ranks[left][right] = rank

    def apply(self, symbols: list[int]) -> list[int]:
        """Merge adjacent symbols, lowest rank first, breaking ties by leftmost position.

        Symbols form a doubly linked list, and candidate merges are queued by `rank * length + position`.
        A merge invalidates the entries of its neighbours, and these stale entries are skipped when popped.
        Runs in O(n log n) for n symbols.
        """
        # The sentinel never merges. It follows the last symbol and, at index -1, precedes the first.
        symbols, ranks, length = [*symbols, _TOMBSTONE], self._ranks, len(symbols) + 1
        if length < _COMPACT_THRESHOLD:
            make_links = list
            queue = []
            push = heappush
            pop = heappop
        else:
            make_links = partial(array, "i")
            queue = RankQueue(length)
            push = RankQueue.push
            pop = RankQueue.pop
        prev_links = make_links(range(-1, length))
        next_links = make_links(range(1, length + 1))
        for left in range(length - 2):
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None:
                push(queue, rank * length + left)
        while queue:
            rank, left = divmod(pop(queue), length)
            right = next_links[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            merged = self._results[rank]
            symbols[left], symbols[right] = merged, _TOMBSTONE
            next_links[left], prev_links[next_pos] = next_pos, left
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                push(queue, rank * length + prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                push(queue, rank * length + left)
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


@dataclass
class _BpeMerger:
    id_of_byte: list[int]
    merges: MergeTable
    id_of_special: dict[str, int]

    @classmethod
    def of(cls, tokenizer: dict) -> _BpeMerger:
        vocab = tokenizer["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        )
        return cls(
            [vocab[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)],
            MergeTable(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ],
                max(vocab.values()) + 1,
            ),
            {token["content"]: token["id"] for token in tokenizer["added_tokens"]},
        )

    @cached_property
    def encoder(self) -> CachedEncoder:
        special_tokens = sorted(self.id_of_special, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        # Delegate all but simple Latin words to the library, since its Unicode version defines what counts as a letter.
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        byte_to_id = self.id_of_byte

        def encode_pretoken(pretoken: str) -> list[int]:
            if _LATIN_WORD.fullmatch(pretoken) and not special_pattern.search(pretoken):
                return self.merges.apply(
                    [byte_to_id[byte] for byte in pretoken.encode()]
                )
            ids = []
            for part in special_pattern.split(pretoken):
                if part in self.id_of_special:
                    ids.append(self.id_of_special[part])
                    continue
                for word, _ in pre_tokenizer.pre_tokenize_str(part):
                    ids += self.merges.apply(
                        [byte_to_id[_CHAR_TO_BYTE[char]] for char in word]
                    )
            return ids

        return CachedEncoder(partial(map, encode_pretoken))


def _broadcast_codec(
    docs: DataFrame, tokenizer_path: str
) -> Broadcast[tuple[_BpeMerger, pa.Array]]:
    prepare_workers(docs.sparkSession)
    tokenizer = _read_byte_level_bpe(tokenizer_path)
    return docs.sparkSession.sparkContext.broadcast(
        (_BpeMerger.of(tokenizer), _spellings(tokenizer))
    )


def _spellings(tokenizer: dict) -> pa.Array:
    """Return the bytes of each token, indexed by id, with a trailing empty entry for unknown ids."""
    id_to_bytes = {
        id_: bytes(map(_CHAR_TO_BYTE.get, token))
        for token, id_ in tokenizer["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]
    }
    return pa.array(
        [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)], pa.binary()
    )


def _decode_token_lists(token_bytes: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    ids = (
        id_lists.values.fill_null(unknown_id)
        .to_numpy()
        .view("uint32")
        .clip(max=unknown_id)
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(id_lists.offsets, token_bytes.take(ids)), b""
    )
    return pa.array(
        [content.decode(errors="replace") for content in joined.to_pylist()],
        pa.string(),
    )


def _read_byte_level_bpe(path: str) -> dict:
    tokenizer = json.loads(read_tokenizer_file(path))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        len(
            pretokenize(
                pa.array([token["content"] for token in added_tokens], pa.string())
            )[0]
        )
        > len(added_tokens),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return tokenizer
