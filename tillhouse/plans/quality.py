"""Jobs that run data quality checks across the warehouse layers."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import bronze, union_feed_results, silver
from tillhouse.quality import loads, marts, merges, payloads, rules
from tillhouse.schemas import ERP, FEEDS, IOT, POS
from tillhouse.sources.extracts import read_changes
from tillhouse.sources.landing import open_landing


def landing_load_audit(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Find landing files that are not loaded, loaded twice, overwritten or missing."""
    listing_df = open_landing(spark, landing_dir or data_dir).listing()
    return loads.audit_landing_files(
        listing_df, {feed: bronze(spark, data_dir, feed) for feed in FEEDS}
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ingestion lag of sales and sensor events, by load date."""
    return union_feed_results(
        {
            feed: loads.measure_lateness(feed, bronze(spark, data_dir, feed))
            for feed in (POS, IOT)
        }
    )


def store_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates missing from each store's sales feed."""
    return loads.store_feed_gaps(bronze(spark, data_dir, POS))


def pos_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Bronze sales that fail each validation rule."""
    return rules.validate_sales(bronze(spark, data_dir, POS))


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Bronze sensor events and readings that fail each validation rule."""
    return rules.validate_events(bronze(spark, data_dir, IOT))


def erp_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Bronze order versions that fail each validation rule."""
    return rules.validate_orders(bronze(spark, data_dir, ERP))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in the sensor documents, and when each was first and last seen."""
    return payloads.profile_payload_fields(bronze(spark, data_dir, IOT))


def transaction_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether transaction ids are unique in Silver sales."""
    return merges.audit_key_uniqueness(silver(spark, data_dir, POS), POS.key)


def merge_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit log of the scheduled merge batches for every feed."""
    return union_feed_results(
        {
            feed: merges.build_batch_log(feed, bronze(spark, data_dir, feed))
            for feed in FEEDS
        }
    )


def erp_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that appear more than once in the same merge batch."""
    return merges.find_order_conflicts(bronze(spark, data_dir, ERP))


def pos_ignored_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Bronze sales that the merge ignores, distinguishing duplicates from data loss."""
    return merges.find_ignored_sales(bronze(spark, data_dir, POS))


def pos_change_preview(
    spark: SparkSession, data_dir: str, changes_dir: str | None = None
) -> DataFrame:
    """Preview the effect of each row in the sales change feed without applying it."""
    changes_df = read_changes(spark, changes_dir or data_dir, POS)
    return merges.preview_sale_changes(silver(spark, data_dir, POS), changes_df)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the amounts charged at the POS with the computed line totals."""
    return marts.reconcile_revenue(silver(spark, data_dir, POS))


def margin_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stores and categories that the margin mart drops or duplicates."""
    return marts.check_margin_coverage(
        silver(spark, data_dir, POS), silver(spark, data_dir, ERP)
    )
