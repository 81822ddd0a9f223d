"""Shuffling records of a few bytes in packs, where a row for each would cost several times their size.

Records are numpy rows with a 64-bit `key`, whose leading bits are their bucket. One shuffle deals a task's records
into at most 4,096 packs. More buckets take further shuffles, so that packs stay full however large the data is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACK_SCHEMA = "bucket long, records binary"
_BITS_PER_SHUFFLE = 12
_RECORDS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class RecordPacker:
    """Packs of one kind of record, for 2**bits buckets."""

    record: np.dtype
    bits: int
    bits_per_shuffle: int = _BITS_PER_SHUFFLE

    def pack(
        self, chunks: Iterable[np.ndarray], bits: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Rows of PACK_COLUMNS, by so many leading bits or else by those of the first shuffle."""
        shift = np.uint64(64 - min(bits or self.bits_per_shuffle, self.bits))
        for records in coalesce_chunks(chunks):
            buckets = (records["key"] >> shift).view(np.int64)
            # Numbers of 16 bits are sorted by counting. That keeps a text's records together, so they compress better.
            order = (
                np.argsort(buckets.astype(np.uint16), kind="stable")
                if shift >= 48
                else np.argsort(buckets)
            )
            firsts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
            # A pack has all its records' first bytes, then the second, and so on, which compresses far better.
            content = (
                records.view(np.uint8).reshape(len(records), -1).take(order, axis=0)
            )
            bounds = pairwise([*firsts.tolist(), len(order)])
            packs = [
                np.ascontiguousarray(content[first:end].T).tobytes()
                for first, end in bounds
            ]
            yield pa.record_batch(
                {
                    "bucket": buckets[order[firsts]],
                    "records": pa.array(packs, pa.binary()),
                }
            )

    def unpack(
        self, batches: Iterator[pa.RecordBatch], whole_buckets: bool = True
    ) -> Iterator[np.ndarray]:
        """The records of some packs, many at a time. Neighbouring packs of a bucket stay together if asked."""
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["records"].to_pylist())
        )
        groups = (
            (packs for _, packs in groupby(rows, itemgetter(0)))
            if whole_buckets
            else zip(rows)
        )
        return coalesce_chunks(
            self.records_of(pack for _, pack in packs) for packs in groups
        )

    def records_of(self, packs: Iterable[bytes]) -> np.ndarray:
        """The records of one pack or more, in their order."""
        planes = [
            np.frombuffer(pack, np.uint8).reshape(self.record.itemsize, -1)
            for pack in packs
        ]
        return np.concatenate(planes, axis=1).T.ravel().view(self.record)

    def by_bucket(self, packs: DataFrame) -> DataFrame:
        """Bring the packs of each bucket together."""
        for bits in range(
            2 * self.bits_per_shuffle,
            self.bits + self.bits_per_shuffle,
            self.bits_per_shuffle,
        ):
            coarse = packs.hint("rebalance", "bucket").sortWithinPartitions("bucket")
            packs = coarse.mapInArrow(partial(self._repack, bits), PACK_SCHEMA)
        return packs.repartition("bucket").sortWithinPartitions("bucket")

    def _repack(
        self, bits: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return self.pack(self.unpack(batches, whole_buckets=False), bits)


def records_from_columns(record: np.dtype, **columns: np.ndarray | int) -> np.ndarray:
    """Records with the given columns, of which the first sets their number. Other fields are 0."""
    records = np.zeros(len(next(iter(columns.values()))), record)
    for name, values in columns.items():
        records[name] = values
    return records


def coalesce_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Chunks of records, put together until they are enough to fill packs."""
    waiting, count = [], 0
    for chunk in chunks:
        waiting.append(chunk.view(np.uint8))
        count += len(chunk)
        if count >= _RECORDS_PER_CHUNK:
            yield np.concatenate(waiting).view(chunk.dtype)
            waiting, count = [], 0
    if count:
        yield np.concatenate(waiting).view(chunk.dtype)
