"""Distribute this package to executors and give their Python workers access to shared storage."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

from plumewatch.storage.files import FileSystem
from plumewatch.storage.scratch import get_checkpoint_folder

_ARCHIVE = "plumewatch-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the session's Python workers, even if it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # If the package is not a directory, it came from an archive spark-submit already distributed.
    if not package_dir.is_dir() or any(
        path.endswith(_ARCHIVE) for path in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    checkpoint_dir = get_checkpoint_folder(spark)
    fs = FileSystem(spark, checkpoint_dir)
    path = fs.qualify(f"{fs.create_temporary_folder(checkpoint_dir)}/{_ARCHIVE}")
    fs.create_bytes(path, zip_buffer.getvalue())
    sc.addPyFile(path)


def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified path on a shared mount, HDFS, S3 or GCS."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )
