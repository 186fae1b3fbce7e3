"""Row types in a change data capture (CDC) feed.

An update arrives as two rows with `is_update` set: a DELETE with the old image, then an INSERT with
the new image.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT = "INSERT"
DELETE = "DELETE"


def is_plain_insert() -> Column:
    return (F.col("change_action") == INSERT) & ~F.col("is_update")


def is_plain_delete() -> Column:
    return (F.col("change_action") == DELETE) & ~F.col("is_update")


def is_new_image() -> Column:
    return (F.col("change_action") == INSERT) & F.col("is_update")


def is_old_image() -> Column:
    return (F.col("change_action") == DELETE) & F.col("is_update")


def as_inserts(df: DataFrame) -> DataFrame:
    """Convert the rows of an append-only table to CDC insert records."""
    return df.withColumns({"change_action": F.lit(INSERT), "is_update": F.lit(False)})
