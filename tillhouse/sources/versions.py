"""Atomic commits of data together with the writer's progress.

Spark cannot update a Parquet table atomically, so each write goes to a hidden staging directory,
gets a small commit metadata file, and is renamed to the next version number::

    bronze/pos/v0000001/007/rows/part-....parquet
    bronze/pos/v0000001/007/note.json

Like Spark's streaming checkpoints, this needs a file system with atomic renames. Versions are
grouped into directories of 1,000, so finding the latest ones never requires a full listing.
"""

import json
import logging
import re
import time
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.folders import Folder, escape_glob

_log = logging.getLogger(__name__)

STAGING_PREFIX = "_draft-"
_COMMIT_METADATA_FILE = "note.json"

# A writer's progress, as JSON values by key. A property persists until it is overwritten.
CommitProperties = Mapping[str, Any] | None


class VersionedTable:
    """A directory of Parquet commits, with consecutive version numbers starting at 1."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = schema

    def latest_version(self) -> int:
        def is_missing(version: int) -> bool:
            return not self.folder.has(version_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def note(self, version: int) -> dict[str, Any]:
        if version == 0:
            return {"marks": {}}
        return json.loads(
            self.folder.read_text(f"{version_name(version)}/{_COMMIT_METADATA_FILE}")
        )

    def notes_from(self, version: int) -> str:
        """Return a glob for commit metadata files from `version` on, plus up to 999 older ones."""
        digits = version_name(version)[1:-4]
        later_patterns = (
            f"{digits[:index]}[{int(digit) + 1}-9]*"
            for index, digit in enumerate(digits)
            if digit != "9"
        )
        return f"{escape_glob(self.path)}/v{{{','.join([digits, *later_patterns])}}}/*/{_COMMIT_METADATA_FILE}"

    def new_draft(self, version: int) -> str:
        return f"{STAGING_PREFIX}{version_name(version).replace('/', '-')}-{uuid.uuid4().hex}"

    def publish(self, staging_dir: str, version: int, **metadata: Any) -> None:
        """Commit a staged write. Fails with no effect if another writer committed `version`."""
        metadata["published_at"] = time.time()
        self.folder.write_text(
            f"{staging_dir}/{_COMMIT_METADATA_FILE}", json.dumps(metadata)
        )
        self.folder.rename(staging_dir, version_name(version))
        _log.info("published %s/%s", self.path, version_name(version))

    def read_paths(self, paths: Iterable[str], schema: StructType) -> DataFrame:
        if patterns := [escape_glob(path) for path in paths]:
            return self.spark.read.schema(schema).parquet(*patterns)
        return self.spark.range(0).select().to(schema)


def version_name(version: int) -> str:
    return f"v{version // 1000:07d}/{version % 1000:03d}"


def version_in(path: str) -> int:
    """Parse the version from the path of a commit directory, staging directory or metadata file."""
    return int("".join(re.findall(r"v(\d{7})[/-](\d{3})", path)[-1]))
