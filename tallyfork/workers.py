"""Distribution of this package to Spark's Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallyfork.sources.folders import temporary_folder, write_file

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors unless it was already added, e.g. via spark-submit --py-files."""
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(f"/{_ARCHIVE_NAME}") for path in sc.listFiles
        ):
            sc.addPyFile(
                write_file(
                    spark,
                    f"{temporary_folder(spark, 'library')}/{_ARCHIVE_NAME}",
                    _build_package_archive(),
                )
            )


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
