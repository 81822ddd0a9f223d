"""Restore the export folders from export_files, the table that archives uploads."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyfork.operators.sizing import broadcast_if_small
from tallyfork.sources.folders import (
    exists,
    literal_path,
    make_folder,
    resolve_executor_filesystem,
)
from tallyfork.workers import distribute_package

# Restored files are named '<file_id>=<percent-encoded name>', because uploaded names may collide,
# contain characters the file system rejects, or start with a prefix that Spark treats as hidden.
_STORED_NAME_PATTERN = r"\A(-?[0-9]+)=(.*)\z"
# File systems limit names to 255 bytes. Long names are stored in _LONG_NAMES_DIR, in sidecar files named by file_id.
_MAX_FILE_NAME_LENGTH = 200
_LONG_NAMES_DIR = "long.names"


def materialize_uploads(
    export_files_df: DataFrame, exports_dir: str, keywords: Sequence[str] = ()
) -> None:
    """Write each upload to its folder as a UTF-8 file, on the executors. Existing files are skipped.

    Shortened names keep the .csv extension and any `keywords` used to select files.
    """
    distribute_package(export_files_df.sparkSession)
    root_uri = make_folder(export_files_df.sparkSession, exports_dir)
    uploads_df = export_files_df.select("file_id", "folder", "file_name", "csv_text")
    uploads_df.foreachPartition(partial(_write_uploads, root_uri, keywords))


def with_original_file_name(files_df: DataFrame, exports_dir: str) -> DataFrame:
    """Add the original file_name for each `path`, and the file_id for files restored from uploads."""
    stored_name = F.substring_index("path", "/", -1)
    file_id, encoded_name = (
        F.regexp_extract(stored_name, _STORED_NAME_PATTERN, group) for group in (1, 2)
    )
    decoded_name = F.coalesce(
        F.when(file_id != "", F.try_url_decode(encoded_name)), stored_name
    )
    files_with_id_df = files_df.withColumn("file_id", file_id.try_cast("bigint"))
    if not exists(files_df.sparkSession, f"{exports_dir}/{_LONG_NAMES_DIR}"):
        return files_with_id_df.withColumn("file_name", decoded_name)
    sidecars_df = files_df.sparkSession.read.format("binaryFile").load(
        literal_path(f"{exports_dir}/{_LONG_NAMES_DIR}")
    )
    long_names_df = sidecars_df.selectExpr(
        "bigint(substring_index(path, '/', -1)) AS file_id",
        "string(content) AS long_name",
    )
    joined_df = files_with_id_df.join(
        broadcast_if_small(long_names_df), "file_id", "left"
    )
    return joined_df.select(
        *files_with_id_df.columns,
        F.coalesce("long_name", decoded_name).alias("file_name"),
    )


def _write_uploads(
    root_uri: str, keywords: Sequence[str], uploads: Iterator[Row]
) -> None:
    file_system, root = resolve_executor_filesystem(root_uri)
    for file_id, folder, name, text in uploads:
        stored_name = quote(name, safe=" ()")
        if len(stored_name) > _MAX_FILE_NAME_LENGTH:
            _write_atomically_if_absent(
                file_system, f"{root}/{_LONG_NAMES_DIR}", str(file_id), name
            )
            stored_name = " ".join(
                keyword for keyword in keywords if keyword in name
            ) + ".csv" * name.endswith(".csv")
        stored_folder = "/".join([root, *map(_escape_path_segment, folder.split("/"))])
        _write_atomically_if_absent(
            file_system, stored_folder, f"{file_id}={stored_name}", text
        )


def _escape_path_segment(step: str) -> str:
    """Escape a path segment, including dots and empty segments, to prevent path traversal and name collisions."""
    escaped = quote(step, safe=" ").replace(".", "%2E") or "%"
    return (
        escaped
        if len(escaped) <= _MAX_FILE_NAME_LENGTH
        else hashlib.sha256(step.encode()).hexdigest()
    )


def _write_atomically_if_absent(
    file_system: fs.FileSystem, folder: str, name: str, text: str
) -> None:
    """Create a missing file by renaming a temp file, so readers and retried tasks never see a partial write."""
    if file_system.get_file_info(f"{folder}/{name}").type == fs.FileType.NotFound:
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        file_system.create_dir(folder)
        with file_system.open_output_stream(temp_path) as file:
            file.write(text.encode())
        file_system.move(temp_path, f"{folder}/{name}")
