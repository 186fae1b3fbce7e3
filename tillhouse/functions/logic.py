"""Helpers for combining predicates across columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return all_of(F.isnotnull(column) for column in columns)
