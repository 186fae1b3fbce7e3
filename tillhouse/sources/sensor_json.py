"""Parse sensor JSON files into one record per document.

A file that is not a single valid JSON value produces one rejected record, numbered 0. It is never
partially loaded, because the sender will redeliver the whole file. A valid file whose nesting depth
or document size exceeds the variant type's limits is rejected as `beyond_limits`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.documents import (
    is_single_json_value,
    parse_documents,
    quote_huge_numbers,
    get_variant_string,
)
from tillhouse.functions.parsing import to_wall_clock
from tillhouse.sources import records

_TEXT_FIELDS = ("event_id", "event_type", "store_id", "store_name", "device_id")

# Prefix for oversized numbers encoded as strings. These Unicode noncharacters are reserved for
# internal use, so they should not appear in the input.
_NUMBER_SENTINEL = "\ufdd0\ufdd1"


def parse_files(files: DataFrame, number_mark: str = "") -> DataFrame:
    """Parse files into records, with each full document in the variant column `raw_col`.

    Duplicate keys require `documents.ALLOW_DUPLICATE_KEYS_CONF` on the session, as set by load jobs.
    """
    text = F.col("file_text")
    prepared_df = files.withColumn("prepared", quote_huge_numbers(text, number_mark))
    parsed_df = prepared_df.withColumn("documents", parse_documents(F.col("prepared")))
    reason = F.when(is_single_json_value(text), records.BEYOND_LIMITS).otherwise(
        records.BAD_JSON
    )
    outcome = (
        F.when(F.isnull("documents"), reason)
        .when(F.size("documents") == 0, records.SKIPPED)
        .otherwise(records.ACCEPTED)
    )
    documents_df = records.with_outcome(parsed_df, outcome, text).select(
        "source_file",
        "landed_at",
        "outcome",
        "raw_record",
        F.posexplode_outer("documents").alias("index", "raw_col"),
    )
    numbered_df = documents_df.withColumn(
        "record_no", F.coalesce(F.col("index") + 1, F.lit(0))
    )
    # Rebalance to spread a large file's documents across downstream tasks.
    return numbered_df.drop("index").hint("rebalance")


def parse_events(files: DataFrame) -> DataFrame:
    """Parse files into typed event columns, keeping each document as JSON text in `raw_payload`."""
    sentinel = F.lit(_NUMBER_SENTINEL)
    columns = {
        name: F.replace(get_variant_string("raw_col", f"$.{name}"), sentinel)
        for name in _TEXT_FIELDS
    }
    columns["events_ts"] = to_wall_clock(get_variant_string("raw_col", "$.timestamp"))
    columns["raw_payload"] = F.regexp_replace(
        F.to_json("raw_col"), f'"{_NUMBER_SENTINEL}(.*?)"', "$1"
    )
    return parse_files(files, _NUMBER_SENTINEL).withColumns(columns).drop("raw_col")
