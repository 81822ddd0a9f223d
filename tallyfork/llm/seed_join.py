"""Join each seed to its first occurrence in the corpus, producing at most one match per seed.

Most seeds occur once and are shuffled to their bucket in packs. A hot key (a seed found in many texts) would skew
its bucket, so only a marker is sent there. Each task packs that key's occurrences separately, Spark's partial
aggregation finds the first occurrence across those packs, and a salted join attaches it to each pack. Both paths
produce the same matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfork.llm.minimizers import mix_bits
from tallyfork.llm.packs import (
    PACK_SCHEMA,
    RecordPacker,
    coalesce_chunks,
    records_from_columns,
)
from tallyfork.llm.runtime import materialize_and_clean_up
from tallyfork.llm.salting import explode_salts, salt_for_id, salt_bitmask_agg
from tallyfork.sources.scratch import materialize

# `words` is the seed's length in words. If `echoes` is set and the seed occurs in several documents,
# the first of them also gets a self-match.
_SEED_BASE_FIELDS = [
    ("key", "<u8"),
    ("doc_id", "<i8"),
    ("position", "<i4"),
    ("words", "<i4"),
    ("echoes", "?"),
]
SEED_DTYPE = np.dtype([*_SEED_BASE_FIELDS, ("is_crowded", "?")])
MATCH_DTYPE = np.dtype(
    [*_SEED_BASE_FIELDS, ("source_doc_id", "<i8"), ("source_position", "<i4")]
)
_HOT_KEY_SCHEMA = (
    f"{PACK_SCHEMA}, first_holder long, first_position int, last_holder long"
)
_HOT_KEY_PACKER = RecordPacker(SEED_DTYPE, bits=64, bits_per_shuffle=64)

_TEXT_BYTES_PER_BUCKET = 1 << 22
_MIN_BUCKET_BITS = 10
_SHORT_KEY_BITS = 32
# A key is hot if it occurs more than this many times in one chunk of seeds.
_HOT_KEY_THRESHOLD = 64

SeedGenerator = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]


class SeedJoin:
    """Seed self-join for one corpus. The `matches` packer puts all of a document's matches in the same bucket."""

    def __init__(self, text_bytes: int) -> None:
        bucket_bits = max(
            (text_bytes // _TEXT_BYTES_PER_BUCKET).bit_length(), _MIN_BUCKET_BITS
        )
        self._seeds = RecordPacker(SEED_DTYPE, bucket_bits)
        self.matches = RecordPacker(MATCH_DTYPE, bucket_bits)

    def match(
        self,
        df: DataFrame,
        generators: Sequence[SeedGenerator],
        short_keys: bool = False,
    ) -> DataFrame:
        """Return the matches among each generator's seeds. Generators run sequentially to reuse disk space.

        `short_keys` compares the seeds in a bucket on only 32 bits, so about one in ten thousand gets a false match.
        """
        key_bits = self._seeds.bits + _SHORT_KEY_BITS if short_keys else 64

        def join_seeds(generate_seeds: SeedGenerator) -> DataFrame:
            schema = f"{PACK_SCHEMA}, is_crowd boolean"
            seeds_df = materialize(
                df.mapInArrow(partial(self._deal, generate_seeds, key_bits), schema),
                "seeds",
            )
            buckets_df = self._seeds.by_bucket(
                seeds_df.filter("NOT is_crowd").drop("is_crowd")
            )
            return buckets_df.mapInArrow(self._settle, schema).union(
                seeds_df.filter("is_crowd")
            )

        packs_df = reduce(
            DataFrame.union,
            (
                materialize_and_clean_up(
                    df.sparkSession, partial(join_seeds, generator)
                )
                for generator in generators
            ),
        )
        return (
            packs_df.filter("NOT is_crowd")
            .drop("is_crowd")
            .union(self._match_crowds(packs_df.filter("is_crowd")))
        )

    def _match_crowds(self, packs_df: DataFrame) -> DataFrame:
        hot_packs_df = materialize(
            packs_df.mapInArrow(_with_first_and_last_docs, _HOT_KEY_SCHEMA), "crowds"
        )
        salted_df = hot_packs_df.select("*", salt_for_id("first_holder"))
        first_occurrences_df = salted_df.groupBy("bucket").agg(
            F.min(F.struct("first_holder", "first_position")).alias("first"),
            F.max("last_holder").alias("last_holder"),
            salt_bitmask_agg(),
        )
        joined_df = salted_df.select("bucket", "salt", "records").join(
            explode_salts(first_occurrences_df), ["bucket", "salt"]
        )
        return joined_df.select("records", "first.*", "last_holder").mapInArrow(
            self._settle_crowds, PACK_SCHEMA
        )

    def _deal(
        self,
        generate_seeds: SeedGenerator,
        key_bits: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Pack seeds by bucket. A hot key gets one marker in its bucket, and its occurrences bypass the shuffle."""
        for seeds in coalesce_chunks(generate_seeds(batches)):
            seeds["key"] = keys = _keep_high_bits(mix_bits(seeds["key"]), key_bits)
            sorted_keys = np.sort(keys)
            hot_keys = np.unique(
                sorted_keys[_HOT_KEY_THRESHOLD:][
                    sorted_keys[_HOT_KEY_THRESHOLD:]
                    == sorted_keys[:-_HOT_KEY_THRESHOLD]
                ]
            )
            is_hot = (
                np.append(hot_keys, np.uint64(1))[np.searchsorted(hot_keys, keys)]
                == keys
            )
            markers = records_from_columns(SEED_DTYPE, key=hot_keys, is_crowded=True)
            yield from _with_hot_key_flag(
                self._seeds.pack([seeds.compress(~is_hot), markers]), False
            )
            yield from _with_hot_key_flag(
                _HOT_KEY_PACKER.pack([seeds.compress(is_hot)]), True
            )

    def _settle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seeds in self._seeds.unpack(batches):
            order = np.argsort(seeds["key"])
            is_group_start = np.append(
                np.diff(seeds["key"][order], prepend=~seeds["key"][order[:1]]) != 0,
                True,
            )
            is_duplicate = ~(is_group_start[:-1] & is_group_start[1:])
            seeds, is_group_start = (
                seeds.take(order[is_duplicate]),
                is_group_start[:-1][is_duplicate],
            )
            group_starts, group_ids = (
                np.flatnonzero(is_group_start),
                np.cumsum(is_group_start) - 1,
            )
            is_hot = np.maximum.reduceat(seeds["is_crowded"], group_starts)[group_ids]
            group_stats = (
                column[group_ids[~is_hot]]
                for column in _find_first_and_last_docs(seeds, group_starts, group_ids)
            )
            yield from _with_hot_key_flag(
                self.matches.pack(
                    [self._matches_of(seeds.compress(~is_hot), *group_stats)]
                ),
                False,
            )
            yield from _with_hot_key_flag(
                _HOT_KEY_PACKER.pack([seeds.compress(is_hot & ~seeds["is_crowded"])]),
                True,
            )

    def _settle_crowds(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def match_batch(batch: pa.RecordBatch) -> np.ndarray:
            seeds, _, pack_indices = _unpack_seeds(batch["records"])
            return self._matches_of(
                seeds,
                *(column.to_numpy()[pack_indices] for column in batch.columns[1:]),
            )

        return self.matches.pack(map(match_batch, batches))

    def _matches_of(
        self,
        seeds: np.ndarray,
        source_doc_ids: np.ndarray,
        source_positions: np.ndarray,
        last_doc_ids: np.ndarray,
    ) -> np.ndarray:
        is_match = (
            np.where(seeds["echoes"], last_doc_ids, seeds["doc_id"]) > source_doc_ids
        )
        columns = {name: seeds[name] for name, _ in _SEED_BASE_FIELDS[1:]} | {
            "source_doc_id": source_doc_ids,
            "source_position": source_positions,
        }
        matched = {name: values[is_match] for name, values in columns.items()}
        return records_from_columns(
            MATCH_DTYPE,
            key=_keep_high_bits(
                mix_bits(matched["doc_id"].view(np.uint64)), self.matches.bits
            ),
            **matched,
        )


def _find_first_and_last_docs(
    seeds: np.ndarray, group_starts: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each seed group's lowest document id, first position in that document, and highest document id."""
    first_doc_ids, last_doc_ids = (
        ufunc.reduceat(seeds["doc_id"], group_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    first_doc_positions = np.where(
        seeds["doc_id"] == first_doc_ids[group_ids],
        seeds["position"],
        np.iinfo(np.int32).max,
    )
    return (
        first_doc_ids,
        np.minimum.reduceat(first_doc_positions, group_starts),
        last_doc_ids,
    )


def _unpack_seeds(hot_packs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unpacked seeds, each pack's start offset, and each seed's pack index."""
    packs = hot_packs.to_pylist()
    sizes = np.array([len(pack) // SEED_DTYPE.itemsize for pack in packs])
    return (
        _HOT_KEY_PACKER.records_of(packs),
        np.cumsum(sizes) - sizes,
        np.arange(len(packs)).repeat(sizes),
    )


def _with_first_and_last_docs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pack_stats = dict(
            zip(
                ("first_holder", "first_position", "last_holder"),
                _find_first_and_last_docs(*_unpack_seeds(batch["records"])),
            )
        )
        yield pa.record_batch(
            {"bucket": batch["bucket"], "records": batch["records"], **pack_stats}
        )


def _keep_high_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    shift = np.uint64(max(64 - bits, 1))
    return hashes >> shift << shift


def _with_hot_key_flag(
    packs: Iterable[pa.RecordBatch], is_hot: bool
) -> Iterator[pa.RecordBatch]:
    return (
        batch.append_column("is_crowd", pa.repeat(is_hot, len(batch)))
        for batch in packs
    )
