"""Change detection between two snapshots of a table with a date column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import day_of
from tillhouse.sources.table import Day, Snapshot

GROUP_DAY_COLUMN = "_group_day"
GROUP_COLUMNS = [GROUP_DAY_COLUMN, "_group_hash"]


def collect_distinct_days(df: DataFrame, date_col: str) -> set[Day]:
    """Collect the distinct days in `df`. The result is bounded by the date range, not the row count."""
    return {
        day for (day,) in df.select(F.unix_date(day_of(date_col))).distinct().collect()
    }


def with_group_columns(
    snapshot: Snapshot, df: DataFrame, grouped_by: Sequence[str]
) -> DataFrame:
    """Add `GROUP_COLUMNS`: each row's day and a hash of the `grouped_by` SQL expressions.

    A hash collision only causes the colliding groups to be reported as changed together.
    """
    values = (
        day_of(snapshot.table.dated_by),
        F.xxhash64(F.lit(0), *map(F.expr, grouped_by)),
    )
    return df.withColumns(dict(zip(GROUP_COLUMNS, values, strict=True)))


def changed_groups(
    old: Snapshot, new: Snapshot, grouped_by: Sequence[str] = ()
) -> DataFrame:
    """Return the `GROUP_COLUMNS` of each group with an inserted, deleted or updated row.

    Only folders added or dropped between the snapshots are read. Most rows in a rewritten folder
    are unchanged, so groups are compared by a sum of row hashes, which keeps the shuffle minimal.
    """
    added = new.folders_not_in(old)
    dropped = old.folders_not_in(new)
    if not dropped:
        return (
            with_group_columns(new, new.stored_rows(added), grouped_by)
            .select(GROUP_COLUMNS)
            .distinct()
        )
    hashed = _with_signed_hash(new.stored_rows(dropped), -1).union(
        _with_signed_hash(new.stored_rows(added), 1)
    )
    return (
        with_group_columns(new, hashed, grouped_by)
        .groupBy(GROUP_COLUMNS)
        .agg(F.sum("signed_hash").alias("difference"))
        .filter(F.col("difference") != 0)
        .select(GROUP_COLUMNS)
    )


def _with_signed_hash(df: DataFrame, sign: int) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return df.withColumn("signed_hash", row_hash.cast("decimal(20,0)") * sign)
