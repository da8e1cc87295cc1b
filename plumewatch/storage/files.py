"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import re
from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path)


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, in the form Spark uses to report input files."""
    return FileSystem(spark, path).qualify(path)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the absolute path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """List the entry names in a folder, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        ]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def create_temporary_folder(
        self, parent: str, cleanup: ExitStack | None = None
    ) -> str:
        """Create a uniquely named folder, deleted by ``cleanup`` if given, otherwise at exit."""
        folder = f"{parent.rstrip('/')}/plumewatch-{uuid4().hex}"
        hadoop_path = self._path(folder)
        if not self._fs.mkdirs(hadoop_path):
            raise OSError(f"could not create {folder}")
        if cleanup is None:
            self._fs.deleteOnExit(hadoop_path)
        else:
            cleanup.callback(self._fs.delete, hadoop_path, True)
        return folder
