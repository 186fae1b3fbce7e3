"""Parse POS CSV lines into typed records.

Spark's CSV reader supports only one null token, accepts `2025-1-1` as a date and does not report
line numbers for malformed records, so lines are split and cast with column expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType

from tillhouse.functions import parsing
from tillhouse.functions.logic import any_of
from tillhouse.schemas import POS_FIELDS
from tillhouse.sources import records

# Field values treated as null (case-sensitive).
NULL_TOKENS = ("NULL", "null", "", "N/A")

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_WITH_DELIMITER_PATTERN = rf"( *+{_QUOTED_FIELD_PATTERN} *+|[^,]*+),"

_CONVERTERS_BY_TYPE = {
    DateType(): parsing.to_date,
    IntegerType(): parsing.to_integer,
    DoubleType(): parsing.to_number,
}
_CONVERTERS_BY_COLUMN = {"transaction_time": parsing.to_time_of_day} | {
    field.name: _CONVERTERS_BY_TYPE[field.dataType]
    for field in POS_FIELDS
    if field.dataType in _CONVERTERS_BY_TYPE
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line by field position, marking header and blank lines as skipped."""
    line = F.col("line")
    # Normalising with `transform` keeps the generated code small enough for the JVM to compile.
    fields = F.transform(_split_fields(line), _normalize_field)
    # Rebalance so that a large file is not parsed by a single task.
    split_df = lines.hint("rebalance").withColumn("fields", fields)
    raw_cols = {
        name: F.get("fields", index) for index, name in enumerate(POS_FIELDS.names)
    }
    typed_cols = {
        name: convert(raw_cols[name]) for name, convert in _CONVERTERS_BY_COLUMN.items()
    }

    cast_failed = any_of(
        F.isnull(name) & raw_cols[name].isNotNull() for name in typed_cols
    )
    outcome = (
        F.when((F.col("record_no") == 1) | (F.trim(line) == ""), records.SKIPPED)
        .when(F.size("fields") != len(POS_FIELDS), records.FIELD_COUNT)
        .when(cast_failed, records.BAD_VALUE)
        .otherwise(records.ACCEPTED)
    )
    return records.with_outcome(
        split_df.withColumns(raw_cols | typed_cols), outcome, line
    ).select(
        "source_file",
        "landed_at",
        "record_no",
        "outcome",
        "raw_record",
        *POS_FIELDS.names,
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Most lines have no quotes and skip the slow regex."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_WITH_DELIMITER_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    field = F.trim(field)
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
        field
    )


def _normalize_field(field: Column) -> Column:
    trimmed = F.trim(field)
    return F.when(~trimmed.isin(*NULL_TOKENS), trimmed)
