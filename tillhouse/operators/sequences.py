"""Distributed window calculations for sequences too large for one task.

A standard window sends all rows of a key, or of the whole table, to a single task. Here the rows
are range-partitioned into evenly sized slices instead. Windows run within each slice, and the value
carried across each slice boundary is computed from per-slice aggregates and joined back.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators.joins import join_per_key
from tillhouse.runtime import materialize


@dataclass(frozen=True, eq=False)
class Sequences:
    """Row sequences grouped by `keys` (one global sequence if empty), sorted by a unique `order`."""

    keys: Sequence[str]
    order: Sequence[Column | str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add the `slice` column required by the other methods.

        Range boundaries are sampled, so the result is materialized to keep them stable across reads.
        """
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned_df.withColumn("slice", F.spark_partition_id()))

    def with_running_totals(self, sliced_df: DataFrame, **values: Column) -> DataFrame:
        """Add an inclusive running total for each named value. Values must be non-null."""
        window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        aggs = {f"_carried_{name}": F.sum(value) for name, value in values.items()}
        totals = {
            name: null_to_zero(f"_carried_{name}") + F.sum(value).over(window)
            for name, value in values.items()
        }
        return (
            self._with_carried(sliced_df, aggs, F.sum).withColumns(totals).drop(*aggs)
        )

    def with_previous(
        self, sliced_df: DataFrame, name: str, value: Column
    ) -> DataFrame:
        """Add the lag of a non-null `value` (null for the first row). `order` must be ascending."""
        aggs = {"_carried": F.max_by(value, F.struct(*self.order))}
        previous = F.coalesce(
            F.lag(value).over(self._within_slice()), F.col("_carried")
        )
        carried_df = self._with_carried(sliced_df, aggs, F.last)
        return carried_df.withColumn(name, previous).drop("_carried")

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each sequence."""
        return self.with_running_totals(self.slice(df), **{name: F.lit(1)}).drop(
            "slice"
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("slice", *self.keys).orderBy(*self.order)

    def _with_carried(
        self,
        sliced_df: DataFrame,
        aggs: dict[str, Column],
        combine: Callable[[str], Column],
    ) -> DataFrame:
        """Add each per-slice aggregate, combined over the preceding slices of the row's sequence."""
        slice_keys = ["slice", *self.keys]
        slice_window = Window.partitionBy(*self.keys).orderBy("slice")
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        carried_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(*(agg.alias(name) for name, agg in aggs.items()))
            .withColumns({name: combine(name).over(preceding_window) for name in aggs})
            .dropna(how="all", subset=list(aggs))
        )
        # Broadcasts at most one row per slice: only its first sequence can start in an earlier one.
        return join_per_key(sliced_df, F.broadcast(carried_df), slice_keys)


def compute_rank_counts(
    df: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute descending rank counts for each distinct non-null `value_col` within `keys`.

    `above` counts rows with a greater value, `at_least` counts rows with a greater or equal value,
    and `cumulative` sums the value over the latter. Ties are pre-aggregated to handle any number.
    """
    value_counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("ties"))
    descending = Sequences(keys, [F.desc(value_col)])
    totals_df = descending.with_running_totals(
        descending.slice(value_counts_df),
        at_least=F.col("ties"),
        cumulative=F.col(value_col) * F.col("ties"),
    )
    count_above = (F.col("at_least") - F.col("ties")).alias("above")
    return totals_df.select(*keys, value_col, count_above, "at_least", "cumulative")
