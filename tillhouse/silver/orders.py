"""Silver purchase orders: each order as first ingested, updated with its latest delivery state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import batch_number
from tillhouse.operators.joins import join_per_key
from tillhouse.operators.merge import Delete, Update, merge
from tillhouse.schemas import OPEN_STATUSES, ORDER_VERSION
from tillhouse.silver.changes import is_plain_delete, is_plain_insert

# The only fields that a later version can update on an existing order.
DELIVERY_FIELDS = ("order_status", "quantity_received", "actual_delivery", "is_late")

_UPDATE_COLUMNS = (*DELIVERY_FIELDS, "processing_time")


def normalised_status() -> Column:
    """Return the order status, trimmed and lower-cased."""
    return F.lower(F.trim("order_status"))


def is_open() -> Column:
    return normalised_status().isin(*OPEN_STATUSES)


def with_version(bronze: DataFrame) -> DataFrame:
    """Add a `version` struct that sorts an order's rows from oldest to newest."""
    return bronze.withColumn("version", F.struct(*ORDER_VERSION.names))


def settle_orders(versions: DataFrame) -> DataFrame:
    """Keep each order's first batch of rows, updated with its latest version from a later batch.

    Updated rows store the `version` that updated them. Merging the result with more versions is
    therefore equivalent to processing all versions at once, regardless of arrival order.
    """
    return _apply_updates(versions, batch_number("latest.version.load_time"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order, which is enough to update an existing order."""
    latest = F.max_by(F.struct("*"), "version").alias("latest")
    return versions.groupBy("order_id").agg(latest).select("latest.*")


def revise_orders(stored: DataFrame) -> DataFrame:
    """Apply later versions found in the stored rows, leaving other orders unchanged."""
    return _apply_updates(stored, F.col("last_batch"))


def _apply_updates(versions: DataFrame, last_batch: Column) -> DataFrame:
    columns = ("version", *_UPDATE_COLUMNS)
    updates = (
        versions.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
            F.max(F.struct(*columns)).alias("latest"),
        )
        .filter(last_batch > F.col("first_batch"))
    )
    has_update = F.isnotnull("first_batch")
    new_values = {
        name: F.when(has_update, F.col(f"latest.{name}")).otherwise(F.col(name))
        for name in columns
    }
    return (
        join_per_key(versions, updates, ["order_id"])
        .filter(~has_update | (F.col("batch_no") == F.col("first_batch")))
        .withColumns(new_values)
        .select(versions.columns)
    )


def apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge CDC rows. An existing order's latest change deletes it or sets its delivery fields."""
    return merge(
        orders,
        changes,
        keys=["order_id"],
        matched=[Delete(when=is_plain_delete()), Update(_UPDATE_COLUMNS)],
        insert_when=is_plain_insert(),
        latest_by=["change_id", "version"],
    )
