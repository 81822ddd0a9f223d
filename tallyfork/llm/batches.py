"""Adapters between Arrow batches and row tuples, for tasks that process a sorted partition in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfork.llm.runtime import prepare_workers

_ROWS_PER_BATCH = 512
_BYTES_PER_SLICE = 1 << 19


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `func`, which takes row tuples and yields tuples matching the DDL `schema`."""

    def process_rows(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        return func(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )

    return map_arrow_batches(df, process_rows, schema)


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `func`, which takes Arrow batches and yields tuples matching the DDL `schema`."""
    prepare_workers(df.sparkSession)
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(func(batches))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(process_batches, schema)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about `_BYTES_PER_SLICE` bytes, keeping each text whole.

    This limits memory use for operations whose intermediate arrays are many times larger than the text.
    """
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_starts = np.flatnonzero(
        np.diff(
            (np.cumsum(byte_lengths) - byte_lengths) // _BYTES_PER_SLICE, prepend=-1
        )
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*slice_starts, len(texts)]))
