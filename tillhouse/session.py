"""SparkSession setup for the CLI. Every job can also run on a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillhouse.functions.documents import ALLOW_DUPLICATE_KEYS_CONF

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    # AQE uses runtime statistics to split skewed join partitions and detect small join sides.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join if no build-side partition exceeds this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Limit coalescing so that a small mart with many dates is still written in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Micro-batches repeatedly plan the same few hundred stages, so let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, `spark-submit` supplies it."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
