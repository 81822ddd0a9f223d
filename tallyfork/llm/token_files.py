"""Read and write token ID files with random access to individual documents.

Files use the Zstandard seekable format, so any zstd tool can decompress them to a raw stream of token IDs:

    one frame per document    its token IDs, as little-endian unsigned 32-bit integers
    a skippable frame         the doc_id of each frame, as little-endian 64-bit integers
    the seek table            each frame's compressed size, decompressed size and checksum

Files are stored under `shards` and listed in order in the Parquet table `manifest`. Each task attempt writes
its own files, and the manifest only lists those from attempts that Spark commits, so a lost executor can't
corrupt the output. Executors access the files through PyArrow filesystems.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfork.llm.corpus import select_id_and_text
from tallyfork.llm.pretokens import lengths_to_offsets
from tallyfork.llm.runtime import prepare_workers
from tallyfork.llm.tokenizer_files import open_tokenizer
from tallyfork.operators.sizing import spread
from tallyfork.sources.folders import (
    exists,
    literal_path,
    make_folder,
    resolve_executor_filesystem,
)

# Magic numbers and layouts of the seekable format. Doc IDs use another of zstd's 16 skippable frame magic numbers.
_DOC_IDS_MAGIC, _SEEK_TABLE_MAGIC, _SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER, _SEEK_ENTRY, _FOOTER = (
    struct.Struct("<II"),
    struct.Struct("<III"),
    struct.Struct("<IBI"),
)
_ID_BYTES = 4
_BYTES_PER_READ = 4 * 1024 * 1024
_FILE_SCHEMA = (
    "shard long, part long, file string, first_id long, last_id long, n_tokens long"
)
MAX_FILE_BYTES = 256 * 1024 * 1024


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Tokenize each document, append `end_id`, and write the token IDs to a new directory in ascending `doc_id` order.

    `file_bytes` caps each file's decompressed size regardless of the partition count, which bounds the seek table
    and the work per reader. Documents are never split: one that exceeds the cap gets its own file.

    Null or empty text is stored as just `end_id`, and a long text still takes a single frame. Rows with duplicate
    IDs are all written, ordered by text. Rows with a null ID are dropped and other columns are ignored.
    Empty input produces an empty manifest. Raises FileExistsError if the directory already has a manifest.
    """
    spark = docs.sparkSession
    if exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files.")
    prepare_workers(spark)
    tokenizer = spark.sparkContext.broadcast(open_tokenizer(tokenizer_path))
    shards_uri = make_folder(spark, f"{output_dir}/shards")
    end_bytes = struct.pack("<I", end_id)

    def encode_documents(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
        ids = tokenizer.value.encoder.encode_texts(
            tokenizer.value.prepared(batch["text"])
        )
        values = ids.values.to_numpy().astype("<u4")
        for doc_id, (start, stop) in zip(
            batch["doc_id"].to_pylist(), pairwise(ids.offsets.to_pylist())
        ):
            yield doc_id, values[start:stop].tobytes() + end_bytes

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = chain.from_iterable(map(encode_documents, batches))
        for part, file_documents in _split_into_files(documents, file_bytes):
            shard = TaskContext.get().partitionId()
            name = f"tokens-{shard:06d}-{part:06d}-{uuid.uuid4().hex}.zst"
            file_system, path = resolve_executor_filesystem(shards_uri)
            with file_system.open_output_stream(
                f"{path}/{name}", compression=None, buffer_size=1 << 20
            ) as file:
                summary = write_frames(file, file_documents)
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "part": part, "file": name, **summary}]
            )

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = sorted_docs.mapInArrow(write_shards, _FILE_SCHEMA)
    preceding_window = Window.orderBy("shard", "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offset = F.coalesce(F.sum("n_tokens").over(preceding_window), F.lit(0))
    shards.withColumn("start", start_offset).write.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all stored documents or, if `doc_ids` is given, only the frames of those documents.

    Columns: `doc_id`; `start`, the document's token offset across all files; `n_tokens`; and `packed_ids`, the
    token IDs as little-endian unsigned 32-bit integers. Reading corrupt data raises CorruptTokenFileError.
    """
    prepare_workers(spark)
    manifest = spark.read.parquet(literal_path(f"{input_dir}/manifest"))
    requested_ids = None if doc_ids is None else np.fromiter(doc_ids, np.int64)
    return spread(manifest).mapInArrow(
        partial(_read_shards, make_folder(spark, f"{input_dir}/shards"), requested_ids),
        "doc_id long, start long, n_tokens long, packed_ids binary",
    )


def write_frames(
    file: pa.NativeFile, documents: Iterable[tuple[int, bytes]]
) -> dict[str, int]:
    """Write one or more documents to a file and return its first doc ID, last doc ID and token count."""
    compressor = zstandard.ZstdCompressor(level=1)
    seek_entries = bytearray()
    doc_ids = []
    total_bytes = 0
    for doc_id, packed_ids in documents:
        frame = compressor.compress(packed_ids)
        file.write(frame)
        seek_entries += _SEEK_ENTRY.pack(
            len(frame), len(packed_ids), _checksum(packed_ids)
        )
        doc_ids.append(doc_id)
        total_bytes += len(packed_ids)
    doc_id_bytes = np.array(doc_ids, "<i8").tobytes()
    id_frame = _skippable_frame(
        _DOC_IDS_MAGIC, doc_id_bytes + struct.pack("<I", _checksum(doc_id_bytes))
    )
    seek_entries += _SEEK_ENTRY.pack(len(id_frame), 0, _checksum(b""))
    footer = _FOOTER.pack(len(doc_ids) + 1, _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
    file.write(id_frame + _skippable_frame(_SEEK_TABLE_MAGIC, seek_entries + footer))
    return {
        "first_id": doc_ids[0],
        "last_id": doc_ids[-1],
        "n_tokens": total_bytes // _ID_BYTES,
    }


class TokenFile:
    """Token file reader. Frame i holds document `doc_ids[i]`, at token offset `token_bounds[i]` within the file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        table_end = file.size() - _FOOTER.size
        num_frames, _, magic = _FOOTER.unpack(self._read(table_end, file.size()))
        if magic != _SEEKABLE_MAGIC:
            raise CorruptTokenFileError("The file doesn't end in a seek table.")
        seek_table = self._read(table_end - num_frames * _SEEK_ENTRY.size, table_end)
        frame_sizes, raw_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._frame_bounds = lengths_to_offsets(frame_sizes)
        self.token_bounds = lengths_to_offsets(raw_sizes[:-1]) // _ID_BYTES
        id_frame = self._read(
            self._frame_bounds[-2] + _SKIPPABLE_HEADER.size, self._frame_bounds[-1]
        )
        if struct.pack("<I", _checksum(id_frame[:-4])) != id_frame[-4:]:
            raise CorruptTokenFileError(
                "The list of documents differs from its checksum."
            )
        self.doc_ids = np.frombuffer(id_frame[:-4], "<i8")

    def unpack(self, first: int, last: int) -> Iterator[bytes]:
        """Fetch frames `first` through `last` in one read and yield their decompressed, checksum-verified contents."""
        bounds = self._frame_bounds[first : last + 2]
        decompressor = zstandard.ZstdDecompressor()
        compressed = memoryview(self._read(bounds[0], bounds[-1]))
        for frame, (start, stop) in enumerate(
            pairwise((bounds - bounds[0]).tolist()), first
        ):
            try:
                packed_ids = decompressor.decompress(compressed[start:stop])
            except zstandard.ZstdError as error:
                raise CorruptTokenFileError(
                    f"Document {self.doc_ids[frame]} can't be unpacked."
                ) from error
            if _checksum(packed_ids) != self._checksums[frame]:
                raise CorruptTokenFileError(
                    f"Document {self.doc_ids[frame]} differs from its checksum."
                )
            yield packed_ids

    def _read(self, start: int, stop: int) -> bytes:
        if not 0 <= start <= stop <= self._file.size():
            raise CorruptTokenFileError("The seek table points outside the file.")
        return self._file.read_at(int(stop - start), int(start))


def _split_into_files(
    documents: Iterable[tuple[int, bytes]], file_bytes: int
) -> Iterator[tuple[int, Iterator]]:
    """Group documents by file index, rolling over to a new file when the next document doesn't fit."""
    file_index = current_bytes = 0

    def assign_file_index(document: tuple[int, bytes]) -> int:
        nonlocal file_index, current_bytes
        if current_bytes and current_bytes + len(document[1]) > file_bytes:
            file_index, current_bytes = file_index + 1, 0
        current_bytes += len(document[1])
        return file_index

    return groupby(documents, assign_file_index)


def _read_shards(
    uri: str, wanted: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_executor_filesystem(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        if wanted is not None and not np.any(
            (shard["first_id"] <= wanted) & (wanted <= shard["last_id"])
        ):
            continue
        with file_system.open_input_file(f"{path}/{shard['file']}") as input_file:
            file = TokenFile(input_file)
            frames = (
                np.arange(len(file.doc_ids))
                if wanted is None
                else np.flatnonzero(np.isin(file.doc_ids, wanted))
            )
            for run in _group_adjacent_frames(
                frames, file.token_bounds[frames] * _ID_BYTES
            ):
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids[run],
                        "start": shard["start"] + file.token_bounds[run],
                        "n_tokens": file.token_bounds[run + 1] - file.token_bounds[run],
                        "packed_ids": pa.array(
                            file.unpack(run[0], run[-1]), pa.binary()
                        ),
                    }
                )


def _group_adjacent_frames(
    frames: np.ndarray, byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Group adjacent frames into reads of up to roughly _BYTES_PER_READ decompressed bytes."""
    breaks = np.flatnonzero(
        (np.diff(frames) > 1) | (np.diff(byte_offsets // _BYTES_PER_READ) > 0)
    )
    return np.split(frames, breaks + 1) if len(frames) else []


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
