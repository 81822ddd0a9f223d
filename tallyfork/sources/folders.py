"""Helpers for Spark's configured file system and for scratch folders shared by executors."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache

from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_STEP_FOLDER: ContextVar[str | None] = ContextVar("step_folder", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint folder."""
    return (
        f"{_get_shared_folder(spark).rstrip('/')}/tallyfork/{prefix}-{uuid.uuid4().hex}"
    )


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder that is deleted recursively when the application exits."""
    folder = scratch_folder(spark, prefix)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def working_step(spark: SparkSession) -> Iterator[None]:
    """Scope `working_folder` paths to one step, such as a micro-batch, and delete them on exit."""
    folder = scratch_folder(spark, "step")
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    token = _STEP_FOLDER.set(folder)
    try:
        yield
    finally:
        _STEP_FOLDER.reset(token)
        file_system.delete(path, True)


def working_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path scoped to the active `working_step`, or to the application if there is none."""
    step_folder = _STEP_FOLDER.get()
    return (
        f"{step_folder}/{prefix}-{uuid.uuid4().hex}"
        if step_folder
        else temporary_folder(spark, prefix)
    )


def literal_path(location: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted full paths under a folder that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob(spark, folder, pattern)
    )


def any_path_matches(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under a folder matches a glob pattern."""
    return len(_glob(spark, folder, pattern)) > 0


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder if it doesn't exist and return its URI."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toUri().toASCIIString()


def resolve_executor_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for Python workers, which have no JVM access."""
    return fs.FileSystem.from_uri(re.sub("^s3a://", "s3://", uri))


def write_file(spark: SparkSession, location: str, content: bytes) -> str:
    """Write a small file and return its fully qualified path. The file must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as file:
        file.write(content)
    return file_system.makeQualified(path).toString()


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file. The destination must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.rename(path, _resolve_hadoop_path(spark, new_location)[1]):
        raise OSError(f"{location} couldn't be renamed to {new_location}")


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that picks up every new file regardless of its age.

    By default, Spark skips files dated over a week before the newest one, which can happen with copied files.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _glob(spark: SparkSession, folder: str, pattern: str):
    file_system, path = _resolve_hadoop_path(spark, f"{literal_path(folder)}/{pattern}")
    return file_system.globStatus(path) or []


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.match(r"local(-cluster)?(\[|$)", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return _get_local_fallback_folder()


@cache
def _get_local_fallback_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tallyfork-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
