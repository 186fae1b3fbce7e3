"""Export and publish marts as sorted reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.marts.mart import Mart
from tillhouse.operators.sequences import Sequences
from tillhouse.warehouse import Warehouse

_MART_VERSION_KEY = "mart_version"


def sort_for_report(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Sort by `sort_columns`, nulls last, and add the row number as `position`.

    The sort columns must uniquely identify each row. Once written, the order is preserved as long
    as the output files are read in filename order.
    """
    sequences = Sequences(
        keys=(), order=[F.asc_nulls_last(name) for name in sort_columns]
    )
    return (
        sequences.numbered(df, "position")
        .select("position", *df.columns)
        .orderBy("position")
    )


def export_in_report_order(
    df: DataFrame, sort_columns: Sequence[str], path: str
) -> DataFrame:
    """Sort with `sort_for_report`, write Parquet to a new directory and return the exported data."""
    sorted_df = sort_for_report(df, sort_columns)
    sorted_df.write.parquet(path)
    return df.sparkSession.read.schema(sorted_df.schema).parquet(path)


def publish_report(warehouse: Warehouse, mart: Mart) -> None:
    """Publish a sorted copy of the stored mart under `reports`, unless it is already up to date."""
    mart_snapshot = mart.table(warehouse).snapshot()
    report_snapshot = warehouse.table("reports", mart.name).snapshot()
    if report_snapshot.marks.get(_MART_VERSION_KEY) != mart_snapshot.version:
        sorted_df = sort_for_report(mart_snapshot.read(), mart.report_order)
        report_snapshot.replace(sorted_df, {_MART_VERSION_KEY: mart_snapshot.version})
