"""Runtime helpers for scratch storage, intermediate results and concurrent jobs."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

_ARCHIVE_NAME = "tillhouse-modules.zip"
_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_SHIPPING_LOCK = threading.Lock()

# Maps (session, config key) to (reference count, value before the first override).
_CONF_OVERRIDES: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_CONF_OVERRIDES_LOCK = threading.Lock()


def scratch_path(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    root = Folder(spark, _shared_root(spark))
    return root.make_temporary(f"tillhouse-{uuid.uuid4().hex}").path


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, wherever the driver loaded it from."""
    package = Path(__file__).parent
    with _SHIPPING_LOCK:
        # If the package is not a directory, it came from --py-files and executors already have it.
        if spark.sparkContext in _SHIPPED_CONTEXTS or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        folder = Folder(spark, scratch_path(spark))
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back.

    This avoids recomputation, truncates lineage, survives executor loss, and gives Spark size
    statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = f"{scratch_path(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work.

    Compressed files hold many rows in few splits. A scan with enough splits is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def switched_on(spark: SparkSession, name: str, value: str = "true") -> Iterator[None]:
    """Override a session config value, restoring it when the last overlapping context exits."""
    key = (spark, name)
    with _CONF_OVERRIDES_LOCK:
        ref_count, original_value = _CONF_OVERRIDES.get(key, (0, spark.conf.get(name)))
        _CONF_OVERRIDES[key] = ref_count + 1, original_value
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            ref_count, original_value = _CONF_OVERRIDES.pop(key)
            if ref_count > 1:
                _CONF_OVERRIDES[key] = ref_count - 1, original_value
            else:
                spark.conf.set(name, original_value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` concurrently on a few independent items so that the jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
