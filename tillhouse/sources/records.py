"""Validation outcomes and helpers shared by the three format parsers.

Each parser converts landed content into records with `source_file`, `landed_at`, `record_no`,
`outcome`, `raw_record` (set only when rejected) and the typed fields. Every file produces at least
one record, so files without data still appear in the load history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"
SKIPPED = "skipped"

# All other outcomes are reasons for quarantining a record.
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
BAD_JSON = "bad_json"
TOO_LONG = "too_long"
BAD_FILE = "bad_file"
BEYOND_LIMITS = "beyond_limits"

# Optional column on landed rows. When it is non-null, the row is a placeholder for an unreadable
# file.
CORRUPTION_COLUMN = "damage"


def is_accepted() -> Column:
    return F.col("outcome") == ACCEPTED


def is_rejected() -> Column:
    return ~F.col("outcome").isin(ACCEPTED, SKIPPED)


def with_outcome(df: DataFrame, outcome: Column, raw_record: Column) -> DataFrame:
    """Add the `outcome` column, and populate `raw_record` for rejected records only."""
    if CORRUPTION_COLUMN in df.columns:
        outcome = F.when(F.isnotnull(CORRUPTION_COLUMN), BAD_FILE).otherwise(outcome)
        raw_record = F.coalesce(CORRUPTION_COLUMN, raw_record)
    validated_df = df.withColumn("outcome", outcome)
    return validated_df.withColumn("raw_record", F.when(is_rejected(), raw_record))
