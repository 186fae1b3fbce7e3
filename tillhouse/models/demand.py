"""Forecast daily unit sales per store and category.

Individual store-category series are too sparse and noisy to show a pattern, so each provides only
its baseline level. Weekly seasonality and recent trend are estimated per category across all stores,
as one factor per weekday.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.numbers import null_to_zero, total
from tillhouse.operators.joins import join_per_key
from tillhouse.runtime import materialize

RECENT_WEEKS = 8

# Pseudocount added to both actual and expected units, which shrinks the factors of low-volume
# categories towards 1.
PRIOR_UNITS = 100

_SERIES_KEYS = ["store_id", "category"]


def demand_forecast(sales: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast the last `horizon_days` days from earlier data, returning predictions and actuals."""
    daily_units = materialize(
        sales.filter(all_not_null(*_SERIES_KEYS, "transaction_date"))
        .groupBy(*_SERIES_KEYS, F.col("transaction_date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    date_range = daily_units.agg(F.min("day"), F.max("day")).first()
    first_day, last_day = (F.lit(day).cast("date") for day in date_range)
    forecast_start = F.date_sub(last_day, horizon_days - 1)
    history = daily_units.filter(F.col("day") < forecast_start)
    history_days = F.greatest(F.datediff(forecast_start, first_day), F.lit(1))

    # Limit the recent period to whole weeks so that every weekday occurs equally often.
    num_weeks = F.least(F.floor(history_days / 7), F.lit(RECENT_WEEKS))
    is_recent = F.datediff(forecast_start, "day") <= 7 * num_weeks
    weekday = F.weekday("day")
    expected_units = F.sum("units") / history_days * num_weeks
    factors = [
        (
            total(F.when(is_recent & (weekday == weekday_index), F.col("units")))
            + PRIOR_UNITS
        )
        / (expected_units + PRIOR_UNITS)
        for weekday_index in range(7)
    ]
    seasonality = history.groupBy("category").agg(F.array(*factors).alias("factors"))
    levels = history.groupBy(*_SERIES_KEYS).agg(
        (F.sum("units") / history_days).alias("level")
    )
    return (
        join_per_key(levels, seasonality, ["category"])
        .withColumn("day", F.explode(F.sequence(forecast_start, last_day)))
        .join(
            daily_units.filter(F.col("day") >= forecast_start),
            [*_SERIES_KEYS, "day"],
            "left",
        )
        .select(
            *_SERIES_KEYS,
            F.col("day").alias("forecast_date"),
            null_to_zero("units").alias("actual_units"),
            (F.col("level") * F.col("factors")[weekday]).alias("predicted_units"),
        )
    )
