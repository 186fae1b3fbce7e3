"""Parse purchase order exports. Fields are matched by name, and unknown fields are dropped."""

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.functions import parsing
from tillhouse.functions.logic import any_of
from tillhouse.functions.numbers import round_to_integer
from tillhouse.runtime import ship_package
from tillhouse.schemas import ORDER_FIELDS, ORDER_TEXT_LIMITS
from tillhouse.sources import records

_CONVERTERS_BY_TYPE = {
    TimestampNTZType(): parsing.to_timestamp,
    DateType(): parsing.to_date,
    IntegerType(): lambda col: round_to_integer(col.try_cast("double")),
    DoubleType(): lambda col: col.try_cast("double"),
    BooleanType(): lambda col: col.try_cast("boolean"),
}

# Set when `order_date` was a native timestamp in the source file, so may have fractional seconds.
_WAS_TIMESTAMP = "was_timestamp"

_UNPACKED_ARROW_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "landed_at": pa.timestamp("us"),
        "row_no": pa.int32(),
        records.CORRUPTION_COLUMN: pa.string(),
        _WAS_TIMESTAMP: pa.bool_(),
        **dict.fromkeys(ORDER_FIELDS.names, pa.string()),
    }
)


def unpack_files(files_df: DataFrame) -> DataFrame:
    """Decode the Parquet bytes in `content` into records, losslessly casting fields to strings.

    Spark's reader requires consistent column types across files and fails on corrupt files, so each
    file is read with its own schema instead. A file that cannot be read in full produces a single
    row containing the error.
    """
    ship_package(files_df.sparkSession)
    return files_df.mapInArrow(
        _unpack_batches,
        from_arrow_schema(_UNPACKED_ARROW_SCHEMA, prefer_timestamp_ntz=True),
    )


def parse_orders(exports: DataFrame) -> DataFrame:
    """Parse each exported row. Invalid or overlong values reject the row; nothing is truncated."""
    typed_cols = {
        field.name: _CONVERTERS_BY_TYPE[field.dataType](F.col(field.name))
        for field in ORDER_FIELDS
        if field.dataType in _CONVERTERS_BY_TYPE
    }
    if _WAS_TIMESTAMP in exports.columns:
        native_ts = F.when(
            F.col(_WAS_TIMESTAMP), F.col("order_date").try_cast("timestamp_ntz")
        )
        typed_cols["order_date"] = native_ts.otherwise(typed_cols["order_date"])
    typed_df = exports.withColumns(
        {"exported": F.struct(*ORDER_FIELDS.names), **typed_cols}
    )

    is_too_long = any_of(
        F.length(name) > limit for name, limit in ORDER_TEXT_LIMITS.items()
    )
    cast_failed = any_of(
        F.isnull(name) & F.isnotnull(f"exported.{name}") for name in typed_cols
    )
    outcome = (
        F.when(is_too_long, records.TOO_LONG)
        .when(cast_failed, records.BAD_VALUE)
        .otherwise(records.ACCEPTED)
    )
    validated_df = records.with_outcome(typed_df, outcome, F.to_json("exported"))
    return validated_df.withColumn("record_no", F.col("row_no")).drop("exported")


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = batch.select(["source_file", "landed_at", "content"])
        for source_file, landed_at, content in zip(*files.columns, strict=True):
            row_no = 0
            try:
                # Validate the entire file first, so that a corrupt file never yields partial data.
                deque(_read_parquet_as_text(content.as_buffer()), maxlen=0)
                chunks, row_no = _read_parquet_as_text(content.as_buffer()), 1
            except (
                pa.ArrowInvalid,
                pa.ArrowNotImplementedError,
                OSError,
                UnicodeError,
            ) as error:
                chunks = [(1, {records.CORRUPTION_COLUMN: pa.array([repr(error)])})]
            for num_rows, arrays in chunks:
                arrays |= {
                    "source_file": pa.repeat(source_file, num_rows),
                    "landed_at": pa.repeat(landed_at, num_rows),
                    "row_no": pa.array(range(row_no, row_no + num_rows), pa.int32()),
                }
                row_no += num_rows
                columns = [
                    arrays.get(field.name, pa.nulls(num_rows, field.type))
                    for field in _UNPACKED_ARROW_SCHEMA
                ]
                yield pa.record_batch(columns, schema=_UNPACKED_ARROW_SCHEMA)


def _read_parquet_as_text(
    content: pa.Buffer,
) -> Iterator[tuple[int, dict[str, pa.Array]]]:
    """Yield each batch's row count and the order fields present in the file, cast to strings."""
    file = pq.ParquetFile(pa.BufferReader(content), coerce_int96_timestamp_unit="us")
    known_cols = [
        name for name in file.schema_arrow.names if name.lower() in ORDER_FIELDS.names
    ]
    for batch in file.iter_batches(columns=known_cols, use_threads=False):
        arrays = {}
        for name, values in zip(
            map(str.lower, batch.schema.names), batch.columns, strict=True
        ):
            if pa.types.is_timestamp(values.type) or pa.types.is_date(values.type):
                # Timezone-aware timestamps are read as UTC, regardless of the session time zone.
                values = values.cast(pa.timestamp("us"), safe=False)
                if ORDER_FIELDS[name].dataType == DateType():
                    values = values.cast(pa.date32())
                elif name == "order_date":
                    arrays[_WAS_TIMESTAMP] = values.is_valid()
            arrays[name] = values.cast(pa.string())
        yield batch.num_rows, arrays
