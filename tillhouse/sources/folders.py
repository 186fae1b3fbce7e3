"""File system helpers that work on any storage Spark is configured for."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# By default, Spark's file streams silently skip files over a week older than the newest file.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}

SCHEME_AND_HOST_PATTERN = r"^[^:]+:(?://[^/]*)?"

_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length long, content binary"
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def uri_to_path(uri_col: str) -> Column:
    """Extract the URL-decoded path from a column of file URIs."""
    path = F.regexp_replace(uri_col, SCHEME_AND_HOST_PATTERN, "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_file_stream(
    spark: SparkSession, pattern: str, options: Mapping[str, Any]
) -> DataFrame:
    """Stream files recursively under a glob. Files are only opened if `content` is selected."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_DDL)
    return reader.load(pattern, recursiveFileLookup=True, **options)


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified = self._hadoop_path(str(path))
        self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified)
        self.path: str = self._path.toString()

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make(self) -> None:
        self._fs.mkdirs(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        entries = self._fs.globStatus(self._child(pattern)) or ()
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in entries
        ]

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def rename(self, old_name: str, new_name: str) -> None:
        """Atomically rename a subdirectory, failing if the target already exists."""
        self._fs.mkdirs(self._child(new_name).getParent())
        target_exists = self.has(new_name)
        if not target_exists and not self._fs.rename(
            self._child(old_name), self._child(new_name)
        ):
            raise OSError(f"could not rename {self.path}/{old_name} to {new_name}")
        # If a concurrent writer created the target after the check, Hadoop moves the source into it.
        if target_exists or self.has(f"{new_name}/{old_name}"):
            raise FileExistsError(f"{self.path}/{new_name}")

    def make_temporary(self, name: str) -> Folder:
        """Create a new subdirectory that is deleted when the application exits."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return Folder(self._spark, f"{self.path}/{name}")
