"""Checks that files are loaded into Bronze completely, exactly once and on time."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.numbers import total
from tillhouse.functions.periods import day_of
from tillhouse.marts.dimensions import conformed_store_id
from tillhouse.schemas import Feed


def build_till_load_report(
    files: DataFrame, bronze: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Report loaded and quarantined row counts, loaded amount and date range per POS file."""
    loaded = bronze.groupBy("source_file").agg(
        F.count("*").alias("rows_loaded"),
        F.sum("total_amount").alias("amount_loaded"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    quarantined = quarantine.groupBy("source_file").agg(
        F.count("*").alias("rows_quarantined")
    )
    count_columns = ["rows_loaded", "rows_quarantined"]
    return (
        files.join(loaded, "source_file", "left")
        .join(quarantined, "source_file", "left")
        .fillna(0, count_columns)
        .select(
            "source_file", *count_columns, "amount_loaded", "first_date", "last_date"
        )
    )


def build_backfill_report(
    pending_files: DataFrame,
    history_before: DataFrame,
    bronze_before: DataFrame,
    added_rows: DataFrame,
) -> DataFrame:
    """Report whether each pending file was loaded or skipped, and its new and total Bronze rows."""
    known_files = history_before.select(
        "source_file", F.lit(True).alias("was_known")
    ).distinct()
    old, new = (df.select("source_file") for df in (bronze_before, added_rows))
    counts = (
        old.unionByName(new.withColumn("is_new", F.lit(True)), allowMissingColumns=True)
        .groupBy("source_file")
        .agg(F.count("is_new").alias("rows_added"), F.count("*").alias("bronze_rows"))
    )
    outcome = F.when(F.col("was_known"), "skipped").otherwise("loaded").alias("outcome")
    return (
        pending_files.join(known_files, "source_file", "left")
        .join(counts, "source_file", "left")
        .select("source_file", outcome, "rows_added", "bronze_rows")
        .fillna(0)
    )


def audit_landing_files(
    listing: DataFrame, bronze: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Reconcile the file listing with Bronze, assigning a `status` to every file in either."""
    load_times = (
        df.select("source_file", F.col(feed.load_time).alias("loaded_at"))
        for feed, df in bronze.items()
    )
    loaded = (
        reduce(DataFrame.union, load_times)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_distinct("loaded_at").alias("loads"),
            F.max("loaded_at").alias("last_loaded"),
        )
    )
    status = (
        F.when(F.col("bronze_rows") == 0, "not_loaded")
        .when(F.isnull("modified_at"), "gone")
        .when(F.col("modified_at") > F.col("last_loaded"), "overwritten")
        .when(F.col("loads") > 1, "reloaded")
        .otherwise("loaded")
    )
    files = listing.join(loaded, "source_file", "full").fillna(
        0, ["bronze_rows", "loads"]
    )
    return files.withColumn("status", status)


def measure_lateness(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Measure arrival delay per load date, which shows how far back each load affects the marts.

    Rows normally load the day after their event date, so only a longer delay counts as late.
    """
    load_date = day_of(feed.load_time)
    delay_days = F.datediff(load_date, day_of(feed.business_time))
    delay_counts = bronze.groupBy(
        load_date.alias("load_date"), delay_days.alias("delay")
    ).count()

    delay, row_count = F.col("delay"), F.col("count")
    dated_count = F.sum(F.when(delay.isNotNull(), row_count))
    day_window = Window.partitionBy("load_date")
    reaches_p99 = (
        dated_count.over(day_window.orderBy(delay)) * 100
        >= dated_count.over(day_window) * 99
    )
    return (
        delay_counts.withColumn("covers_99", reaches_p99)
        .groupBy("load_date")
        .agg(
            F.sum(row_count).alias("loaded_rows"),
            total(F.when(delay.isNull(), row_count)).alias("undated_rows"),
            total(F.when(delay > 1, row_count)).alias("late_rows"),
            F.count(delay).alias("dates_touched"),
            F.max(delay).alias("max_delay_days"),
            F.min(F.when(F.col("covers_99"), delay)).alias("p99_delay_days"),
        )
    )


def store_feed_gaps(bronze: DataFrame) -> DataFrame:
    """Find date ranges with no Bronze sales for stores that have earlier sales.

    No other check detects a file that never arrived. `expected_rows`, the store's daily mean times
    the gap length, helps distinguish missing data from low activity. `is_ongoing` marks gaps that
    extend to the chain's latest sales date. Sales dated after their load date indicate a clock
    error and are excluded.
    """
    valid_sales = bronze.filter(
        all_not_null("store_id") & (F.col("transaction_date") <= day_of("load_ts"))
    )
    store_window = Window.partitionBy("store_id")
    latest_sale_date = valid_sales.agg(F.max("transaction_date")).scalar()
    return (
        valid_sales.groupBy(
            conformed_store_id(), F.col("transaction_date").alias("day")
        )
        .count()
        .withColumn("next_day", F.lead("day").over(store_window.orderBy("day")))
        .withColumn("daily_rows", F.avg("count").over(store_window))
        .withColumn(
            "last_missing", F.coalesce(F.date_sub("next_day", 1), latest_sale_date)
        )
        .withColumn("missing_days", F.datediff("last_missing", "day"))
        .filter(F.col("missing_days") > 0)
        .select(
            "store_id",
            F.date_add("day", 1).alias("first_missing"),
            "last_missing",
            "missing_days",
            (F.col("missing_days") * F.col("daily_rows")).alias("expected_rows"),
            F.isnull("next_day").alias("is_ongoing"),
        )
    )
