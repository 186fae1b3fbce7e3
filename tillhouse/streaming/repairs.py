"""Load corrected versions of quarantined records into Bronze, exactly once per record.

Repairs are validated by the load's own parser. Accepted repairs are first stored with their rows,
in a single commit that marks their records as resolved. Bronze and the load history then each
append the commits they are missing. A failure at any step loses no data, and the quarantine is
never modified.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.documents import ALLOW_DUPLICATE_KEYS_CONF
from tillhouse.functions.numbers import total
from tillhouse.runtime import materialize, switched_on
from tillhouse.schemas import ERP, MONEY_COLUMNS, POS, Feed
from tillhouse.sources import records
from tillhouse.sources.appended import AppendTable
from tillhouse.sources.table import Table
from tillhouse.streaming.loads import FEED_LOADS
from tillhouse.warehouse import Warehouse

_RECORD_KEY_COLUMNS = ["source_file", "record_no"]
_CONSUMED_REPAIR_VERSION_KEY = "repair_writes"


def get_resolved_records_table(warehouse: Warehouse, feed: Feed) -> AppendTable:
    """Return the table of Bronze rows from accepted repairs.

    A repair that yields no rows is stored as a placeholder row without `is_row` set.
    """
    repair_fields = StructType.fromDDL(
        "record_no bigint, repair_id bigint, is_row boolean"
    )
    return warehouse.append_table(
        "repairs", feed.name, StructType([*feed.bronze, *repair_fields])
    )


def replay_repairs(warehouse: Warehouse, feed: Feed, repairs: DataFrame) -> DataFrame:
    """Load each unresolved record's first valid repair, and report on every quarantined record.

    Repairs without content, or for records that are not in quarantine, are ignored. The feed's load
    must not run concurrently.
    """
    quarantined = (
        warehouse.quarantine(feed.name).read().select(*_RECORD_KEY_COLUMNS, "reason")
    )
    resolved = get_resolved_records_table(warehouse, feed)
    unresolved = quarantined.join(resolved.read(), _RECORD_KEY_COLUMNS, "left_anti")
    has_content = F.isnotnull("order_record" if feed == ERP else "record_text")
    candidates = repairs.filter((F.col("feed") == feed.name) & has_content)
    with switched_on(warehouse.spark, ALLOW_DUPLICATE_KEYS_CONF):
        attempts = materialize(
            _parse_repairs(
                feed, candidates.join(unresolved, _RECORD_KEY_COLUMNS, "left_semi")
            )
        )

    valid_repairs = attempts.filter(~records.is_rejected())
    if not valid_repairs.isEmpty():
        first_repair_ids = valid_repairs.groupBy(_RECORD_KEY_COLUMNS).agg(
            F.min("repair_id").alias("repair_id")
        )
        metadata_columns = {
            "is_row": records.is_accepted(),
            feed.load_time: F.localtimestamp(),
        }
        resolved.append(
            valid_repairs.join(first_repair_ids, "repair_id", "left_semi").withColumns(
                metadata_columns
            )
        )
    _append_pending_repairs(
        warehouse.bronze(feed.name), resolved, lambda df: df.filter("is_row")
    )
    _append_pending_repairs(
        warehouse.load_history(feed.name),
        resolved,
        lambda df: _build_load_history(feed, df),
    )
    return _build_repair_report(
        feed, quarantined, resolved.read(), attempts.filter(records.is_rejected())
    )


def _parse_repairs(feed: Feed, repairs: DataFrame) -> DataFrame:
    """Parse each repair into records, treating it as a file named after its repair ID."""
    text = F.col("record_text")
    if feed == ERP:
        content_columns = [F.col("record_no").alias("row_no"), "order_record.*"]
    elif feed == POS:
        # A regular load would skip a blank line and split multiline text. Here both are rejected
        # as having too few fields.
        line = F.when(text.rlike(r"[\r\n]") | (F.trim(text) == ""), ",").otherwise(text)
        content_columns = [F.lit(0).alias("record_no"), line.alias("line")]
    else:
        content_columns = [text.alias("file_text")]
    file_name = F.col("repair_id").cast("string").alias("source_file")
    files = repairs.select(
        file_name, F.col("repaired_at").alias("landed_at"), *content_columns
    )
    parsed = FEED_LOADS[feed].parse(files)
    with_repair_id = parsed.withColumn("repair_id", F.col("source_file").cast("long"))
    return with_repair_id.drop(*_RECORD_KEY_COLUMNS).join(
        repairs.select("repair_id", *_RECORD_KEY_COLUMNS), "repair_id"
    )


def _append_pending_repairs(
    target: Table | AppendTable,
    resolved: AppendTable,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    snapshot = target.snapshot()
    latest_version = resolved.latest_version()
    consumed_version = snapshot.marks.get(_CONSUMED_REPAIR_VERSION_KEY, 0)
    if consumed_version < latest_version:
        snapshot.commit(
            transform(resolved.read_writes(consumed_version, latest_version)),
            marks={_CONSUMED_REPAIR_VERSION_KEY: latest_version},
        )


def _build_load_history(feed: Feed, resolved: DataFrame) -> DataFrame:
    return resolved.groupBy("source_file").agg(
        *(F.max(feed.load_time).alias(name) for name in ("landed_at", "loaded_at")),
        F.count_if("is_row").alias("rows_loaded"),
        F.lit(0).alias("rows_quarantined"),
    )


def _build_repair_report(
    feed: Feed, quarantined: DataFrame, resolved: DataFrame, failed_attempts: DataFrame
) -> DataFrame:
    loaded = resolved.groupBy(_RECORD_KEY_COLUMNS).agg(
        F.min("repair_id").alias("loaded_id"),
        F.count_if("is_row").alias("rows_added"),
        total(MONEY_COLUMNS.get(feed, F.lit(0.0))).alias("amount_added"),
    )
    latest_failures = failed_attempts.groupBy(_RECORD_KEY_COLUMNS).agg(
        F.max(F.struct("repair_id", "outcome")).alias("last")
    )
    is_loaded = F.isnotnull("loaded_id")
    outcome = (
        F.when(is_loaded, "loaded")
        .when(F.isnull("last"), "unrepaired")
        .otherwise("rejected")
    )
    return (
        quarantined.join(loaded, _RECORD_KEY_COLUMNS, "left")
        .join(latest_failures, _RECORD_KEY_COLUMNS, "left")
        .fillna(0, ["rows_added"])
        .select(
            "source_file",
            F.col("record_no").cast("int"),
            outcome.alias("outcome"),
            F.coalesce("loaded_id", "last.repair_id").alias("repair_id"),
            F.when(~is_loaded, F.coalesce("last.outcome", "reason")).alias("reason"),
            "rows_added",
            F.coalesce("amount_added", F.lit(0.0)).alias("amount_added"),
        )
    )
