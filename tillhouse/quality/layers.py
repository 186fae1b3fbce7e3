"""Control totals that must reconcile across the stored layers after a run."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import is_finite, total
from tillhouse.functions.periods import day_of
from tillhouse.marts.daily_sales import DAILY_SALES
from tillhouse.marts.gross_margin import GROSS_MARGIN
from tillhouse.marts.sensor_pivot import SENSOR_PIVOT
from tillhouse.schemas import ERP, FEEDS, IOT, MONEY_COLUMNS, POS, Feed
from tillhouse.silver.merges import build_silver_view
from tillhouse.warehouse import BRONZE_SCHEMAS, Warehouse

# Maps a control name to two single-value DataFrames: (expected from upstream, stored).
Controls = dict[str, tuple[DataFrame, DataFrame]]

# The primary metric column by table name. It is summed only in the layers that have it.
_PRIMARY_METRICS = {
    POS.name: "total_amount",
    IOT.name: "sensor_value",
    ERP.name: "quantity_received",
    DAILY_SALES.name: "total_revenue_generated",
    GROSS_MARGIN.name: "total_cost_generated",
    SENSOR_PIVOT.name: "avg_power",
}

# Floating-point sums are order-dependent. Allow half a cent, plus a relative error for large sums.
_ABSOLUTE_TOLERANCE = 0.005
_RELATIVE_TOLERANCE = 1e-13


def reconcile_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row per control with its `expected` and `stored` totals and a `balanced` flag.

    Silver is compared with the result of applying the scheduled merges to Bronze, so merge lag,
    change feeds and manual merges all show up as differences. Each mart is compared with the
    current Silver data. Monetary sums exclude non-finite amounts.
    """
    controls = _build_mart_controls(warehouse)
    for table in BRONZE_SCHEMAS:
        controls |= _build_load_controls(warehouse, table)
    for feed in FEEDS:
        controls |= _build_merge_controls(warehouse, feed)
    control_dfs = (
        df.toDF("value").withColumns(
            {"control": F.lit(name), "is_stored": F.lit(is_stored)}
        )
        for name, (expected, stored) in controls.items()
        for df, is_stored in ((expected, False), (stored, True))
    )
    value = F.col("value")
    is_stored = F.col("is_stored")
    tolerance = _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * F.abs("expected")
    return (
        reduce(DataFrame.union, control_dfs)
        .groupBy("control")
        .agg(
            total(F.when(~is_stored, value)).alias("expected"),
            total(F.when(is_stored, value)).alias("stored"),
        )
        .withColumn("balanced", F.abs(F.col("expected") - F.col("stored")) <= tolerance)
    )


def compute_table_growth(
    before: Mapping[tuple[str, str], DataFrame],
    after: Mapping[tuple[str, str], DataFrame],
) -> DataFrame:
    """Return each table's row counts before and after a run, and its final primary metric total."""

    def summarize_table(layer: str, name: str, df: DataFrame, phase: str) -> DataFrame:
        include_metric = phase == "after" and _PRIMARY_METRICS[name] in df.columns
        metric = (F.col(_PRIMARY_METRICS[name]) if include_metric else F.lit(0)).cast(
            "double"
        )
        return df.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias(f"rows_{phase}"),
            F.sum(F.when(is_finite(metric), metric)).alias("total_after"),
        )

    snapshots = {"before": before, "after": after}
    summaries = (
        summarize_table(*key, df, phase)
        for phase in snapshots
        for key, df in snapshots[phase].items()
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)
        .groupBy("layer", "table_name")
        .agg(
            *(
                total(name).alias(name)
                for name in ("rows_before", "rows_after", "total_after")
            )
        )
    )


def _build_load_controls(warehouse: Warehouse, table: str) -> Controls:
    history = warehouse.load_history(table).read()
    bronze = warehouse.bronze(table).read()
    quarantine = warehouse.quarantine(table).read()
    return {
        f"bronze_{table}_rows": (_sum(history, "rows_loaded"), _count(bronze)),
        f"quarantine_{table}_rows": (
            _sum(history, "rows_quarantined"),
            _count(quarantine),
        ),
    }


def _build_merge_controls(warehouse: Warehouse, feed: Feed) -> Controls:
    silver_dfs = (
        build_silver_view(feed, warehouse.bronze(feed.name).read()),
        warehouse.silver(feed).read(),
    )
    sum_columns = {"amount": MONEY_COLUMNS[feed]} if feed in MONEY_COLUMNS else {}
    return _build_equality_controls(f"silver_{feed.name}", *silver_dfs, sum_columns)


def _build_mart_controls(warehouse: Warehouse) -> Controls:
    sales = warehouse.silver(POS).read()
    readings = warehouse.silver(IOT).read()
    daily_sales = DAILY_SALES.read(warehouse)
    revenue_column = "total_revenue_generated"
    store_days = readings.select(
        day_of("events_ts"), "store_id", "store_name"
    ).distinct()
    controls = {
        "daily_sales_units": (
            _sum(sales, "quantity"),
            _sum(daily_sales, "total_units_sold"),
        ),
        "daily_sales_ids": (
            _count(sales, POS.key),
            _sum(daily_sales, "total_transaction_done"),
        ),
        "daily_sales_revenue": (
            _sum(sales, "total_amount"),
            _sum(daily_sales, revenue_column),
        ),
        "sensor_pivot_rows": (_count(store_days), _count(SENSOR_PIVOT.read(warehouse))),
    }
    # A warehouse run only in watch mode maintains the live margin instead of this mart.
    if GROSS_MARGIN.table(warehouse).snapshot().version:
        expected = GROSS_MARGIN.build(sales, warehouse.silver(ERP).read())
        sum_columns = {"revenue": revenue_column, "cost": "total_cost_generated"}
        controls |= _build_equality_controls(
            "gross_margin", expected, GROSS_MARGIN.read(warehouse), sum_columns
        )
    return controls


def _build_equality_controls(
    name: str, expected: DataFrame, stored: DataFrame, sum_columns: dict[str, str]
) -> Controls:
    """Build row count and column sum controls for two tables that should be identical."""
    return {f"{name}_rows": (_count(expected), _count(stored))} | {
        f"{name}_{label}": (_sum(expected, column), _sum(stored, column))
        for label, column in sum_columns.items()
    }


def _count(df: DataFrame, column: str = "*") -> DataFrame:
    return df.agg(F.count(column))


def _sum(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.sum(F.when(is_finite(F.col(column).cast("double")), F.col(column))))
