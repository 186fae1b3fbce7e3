"""DataFrame helpers that make operators robust to edge-case rows and column name collisions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sequences import Sequences
from tillhouse.runtime import materialize, switched_on

# Words are delimited by ASCII whitespace, matching the behavior of `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Names of the columns produced by `doc_join_key_columns`.
DOC_JOIN_KEYS = ["key_id", "key_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def doc_join_key_columns() -> list[Column]:
    """Return the key for joining results back to documents. Rows with equal keys have equal text.

    The hash distinguishes texts with a duplicate or null ID; the ID spreads duplicate texts across
    partitions.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    text_hash = F.xxhash64(text_or_empty(), F.isnull("doc_id"))
    return [doc_id.alias(DOC_JOIN_KEYS[0]), text_hash.alias(DOC_JOIN_KEYS[1])]


def with_lookup_column(
    docs: DataFrame, name: str, lookup_df: DataFrame, value: Column
) -> DataFrame:
    """Left join `lookup_df` and add its `value` as column `name`, or null if there is no match.

    `lookup_df` must be unique on `DOC_JOIN_KEYS`.
    """
    lookup_col = unique_column_name(docs, f"{name}_found")
    right_df = lookup_df.select(
        F.struct(*DOC_JOIN_KEYS, value.alias("value")).alias(lookup_col)
    )
    # Null-safe equality gives each side its own shuffle, so skewed partitions can be split.
    conditions = [
        col.eqNullSafe(F.col(lookup_col)[key])
        for col, key in zip(doc_join_key_columns(), DOC_JOIN_KEYS, strict=True)
    ]
    return (
        docs.join(right_df, conditions, "left")
        .withColumn(name, F.col(lookup_col)["value"])
        .drop(lookup_col)
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of an expensive struct expression as a top-level column."""
    temp_col = unique_column_name(df, "record")
    # A generator forces a single evaluation. Spark would otherwise recompute it in later filters.
    struct_df = df.withColumn(temp_col, F.explode_outer(F.array(struct_expr)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def nested_lit(value: object, data_type: str) -> Column:
    """Encode a nested value as a single literal, regardless of its number of elements."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def count_below(sorted_array: Column, bound: Column) -> Column:
    """Count the elements less than `bound` in an ascending array, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < bound, candidate).otherwise(
            count
        )

    top_bit = F.log2(F.size(sorted_array) + 0.5).cast("int")
    return F.aggregate(
        F.sequence(F.greatest(top_bit, F.lit(0)), F.lit(0)), F.lit(0), search_step
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up its upstream shuffle files."""
    with switched_on(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def numbered(
    df: DataFrame, name: str, group_key: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Add a zero-based row number per group. Groups and ties of any size are spread across tasks.

    `df` is computed once and materialized. Only the key columns are sorted.
    """
    row_id_col = unique_column_name(df, "row_id")
    row_num_col = unique_column_name(df, "number")
    df = stored(df.withColumn(row_id_col, F.monotonically_increasing_id()))
    sort_cols = [f"order_{i}" for i in range(len(order_by))]
    keys_df = df.select(
        group_key.alias("group"), *map(Column.alias, order_by, sort_cols), row_id_col
    )
    row_nums_df = Sequences(["group"], [*sort_cols, row_id_col]).numbered(
        keys_df, row_num_col
    )
    numbered_df = df.join(
        stored(row_nums_df.select(row_id_col, row_num_col)), row_id_col
    )
    return numbered_df.withColumn(name, F.col(row_num_col) - 1).drop(
        row_id_col, row_num_col
    )
