"""Audits of how the Silver merges handle their source rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.numbers import total
from tillhouse.functions.periods import batch_number, batch_start
from tillhouse.operators.joins import join_per_key
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.runtime import materialize
from tillhouse.schemas import POS_FIELDS, Feed
from tillhouse.silver.changes import (
    is_new_image,
    is_old_image,
    is_plain_delete,
    is_plain_insert,
)
from tillhouse.silver.merges import build_merge_source
from tillhouse.silver.orders import DELIVERY_FIELDS


def audit_key_uniqueness(silver: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of merge key uniqueness, including the duplicate row count."""
    return silver.agg(
        F.count("*").alias("total_rows"),
        F.count(key).alias("id_count"),
        F.count_distinct(key).alias("distinct_ids"),
    ).withColumn("surplus_rows", F.col("id_count") - F.col("distinct_ids"))


def build_batch_log(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Report rows read, inserted and matched per scheduled batch, and the resulting Silver size."""
    key_counts = build_merge_source(feed, bronze).groupBy(feed.key, "batch_no").count()
    is_inserted = F.isnull(feed.key) | _is_first_batch(feed.key)
    batches = (
        key_counts.withColumn("inserted", F.when(is_inserted, F.col("count")))
        .groupBy("batch_no")
        .agg(
            F.sum("count").alias("source_rows"),
            total("inserted").alias("rows_inserted"),
        )
    )
    # An unpartitioned window is safe: there are at most 720 batches a day, regardless of volume.
    silver_rows = F.sum("rows_inserted").over(Window.orderBy("batch_no"))
    return batches.select(
        batch_start("batch_no").alias("batch_start"),
        "source_rows",
        "rows_inserted",
        (F.col("source_rows") - F.col("rows_inserted")).alias("rows_matched"),
        silver_rows.alias("silver_rows"),
    )


def find_order_conflicts(bronze: DataFrame) -> DataFrame:
    """Find orders repeated within a batch: duplicate inserts if new, else ambiguous updates."""
    kind = F.when(_is_first_batch("order_id"), "duplicate_insert").otherwise(
        "ambiguous_update"
    )
    return (
        bronze.filter(all_not_null("order_id"))
        .groupBy("order_id", batch_number("load_time").alias("batch_no"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*DELIVERY_FIELDS)).alias("variants"),
        )
        .withColumns({"batch_start": batch_start("batch_no"), "conflict_kind": kind})
        .filter(F.col("row_count") > 1)
        .select("order_id", "batch_start", "row_count", "variants", "conflict_kind")
    )


def find_ignored_sales(bronze: DataFrame) -> DataFrame:
    """Find Bronze sales that the Silver merge ignores, and classify each by `loss_kind`.

    A `copy` duplicates a retained row, a `correction` differs from the retained rows for its
    product, and a `new_line` has a product that is missing from the retained transaction.
    """
    first_batch = batch_number("kept_load_ts")
    redelivered = materialize(
        bronze.filter(all_not_null("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.min("load_ts").alias("kept_load_ts"),
            F.max("load_ts").alias("last_load_ts"),
        )
        .filter(batch_number("last_load_ts") > first_batch)
    )
    candidates, _ = split_by_bloom_filter(bronze, redelivered, "transaction_id")
    flagged_sales = materialize(
        join_per_key(candidates, redelivered, ["transaction_id"], "inner").withColumn(
            "is_kept", batch_number("load_ts") == first_batch
        )
    )

    def with_match_flag(
        ignored: DataFrame, join_keys: list[str], flag_column: str
    ) -> DataFrame:
        retained = (
            flagged_sales.filter("is_kept")
            .select(*join_keys, F.lit(True).alias(flag_column))
            .distinct()
        )
        return join_per_key(ignored, retained, join_keys)

    loss_kind = (
        F.when(F.col("same_row"), "copy")
        .when(F.col("same_product"), "correction")
        .otherwise("new_line")
    )
    return (
        flagged_sales.filter("NOT is_kept")
        .transform(with_match_flag, POS_FIELDS.names, "same_row")
        .transform(with_match_flag, ["transaction_id", "product_sku"], "same_product")
        .select(
            "transaction_id",
            "product_sku",
            "quantity",
            "total_amount",
            "source_file",
            "load_ts",
            "kept_load_ts",
            loss_kind.alias("loss_kind"),
        )
    )


def preview_sale_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Dry-run CDC records against Silver sales, returning each outcome and affected row count."""
    key = "transaction_id"
    is_update_or_delete = is_new_image() | is_plain_delete()
    latest_change_id = F.max(F.when(is_update_or_delete, F.col("change_id"))).alias(
        "deciding_id"
    )
    latest_changes = (
        changes.filter(all_not_null(key)).groupBy(key).agg(latest_change_id)
    )
    matches = sales.groupBy(key).count().join(latest_changes, key)

    is_matched = F.isnotnull("count")
    is_latest = F.col("change_id") == F.col("deciding_id")
    is_inserted = is_plain_insert() & ~is_matched
    outcome = (
        F.when(is_inserted, "inserted")
        .when(is_latest & is_new_image(), "updated")
        .when(is_latest, "deleted")
        .when(is_update_or_delete & is_matched, "superseded")
        .when(is_update_or_delete, "no_target")
        .when(is_plain_insert(), "already_known")
        .when(is_old_image(), "old_image")
        .otherwise("unknown_action")
    )
    return join_per_key(changes, matches, [key]).select(
        "change_id",
        key,
        "change_action",
        "is_update",
        outcome.alias("outcome"),
        F.when(is_latest, F.col("count"))
        .otherwise(is_inserted.cast("bigint"))
        .alias("rows_affected"),
    )


def _is_first_batch(key: str) -> Column:
    """Flag the first batch of each key.

    Expects one row per key and batch, so the number of batches bounds each window partition.
    """
    return F.col("batch_no") == F.min("batch_no").over(Window.partitionBy(key))
