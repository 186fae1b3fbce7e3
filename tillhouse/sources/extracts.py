"""Readers for Bronze tables and change feeds exported as plain Parquet.

An extract directory contains `<feed>_raw.parquet` and `<feed>_changes.parquet` for the `pos`, `iot`
and `erp` feeds. Each is a single file or a directory of files, and is treated as read-only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.schemas import CHANGE_COLUMNS, REPAIRS, Feed


def bronze_path(extract_dir: str, feed: Feed) -> str:
    return f"{extract_dir}/{feed.name}_raw.parquet"


def read_bronze(spark: SparkSession, extract_dir: str, feed: Feed) -> DataFrame:
    """Read the full history of raw rows loaded for a feed."""
    return spark.read.schema(feed.bronze).parquet(bronze_path(extract_dir, feed))


def read_changes(spark: SparkSession, extract_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's CDC row images. An update is a DELETE and an INSERT with `is_update` set."""
    schema = StructType([*CHANGE_COLUMNS, *feed.bronze])
    return spark.read.schema(schema).parquet(
        f"{extract_dir}/{feed.name}_changes.parquet"
    )


def read_repairs(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the manual corrections submitted for quarantined records."""
    return spark.read.schema(REPAIRS).parquet(
        f"{extract_dir}/quarantine_repairs.parquet"
    )
