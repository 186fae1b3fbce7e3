"""Anomaly detection for sensor events that deviate from their device's baseline.

For each device and sensor, the model fits a baseline level plus time-of-day and weekday effects,
and uses them to compute a z-score for each value. It also finds each sensor's most correlated
neighbour, so it detects values that are plausible individually but anomalous in combination. An
event's z-scores are combined into a chi-squared distance.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.numbers import null_to_zero, total
from tillhouse.functions.periods import period_number
from tillhouse.operators.joins import join_per_key
from tillhouse.runtime import materialize

PARTS_OF_DAY = 8

# Number of pseudo-observations that shrink effects and correlations towards zero.
PRIOR_VALUES = 3

# Minimum number of inliers for a reliable baseline. Sensors with fewer are not scored.
MIN_VALUES = 12

# Values with a larger absolute z-score are excluded from correlation estimates.
_MAX_INLIER_Z_SCORE = 4.0

# Number of levels for each seasonal factor.
_SEASONAL_FACTORS = {"part_of_day": PARTS_OF_DAY, "weekday": 7}

_EVENT_KEYS = ["device_id", "events_ts", "event_id"]
_SERIES_KEYS = ["device_id", "sensor"]
_SENSOR_PAIR_KEYS = [*_SERIES_KEYS, "neighbour"]


@dataclass(frozen=True)
class SensorFaultModel:
    """The fitted model, as two DataFrames that can be stored and used to score later events.

    `series` holds the baseline level, seasonal effects and standard deviation per device and
    sensor. `links` holds each sensor's most correlated `neighbour`, chosen from the sensors that
    sort before it by name, so that each pair is linked once and there are no circular dependencies.
    """

    series: DataFrame
    links: DataFrame


def detect_faults(readings: DataFrame) -> DataFrame:
    """Fit a model on Silver readings, excluding outliers, and score the same readings with it."""
    values = materialize(extract_event_values(readings))
    return score_events(values, fit_fault_model(values))


def extract_event_values(readings: DataFrame) -> DataFrame:
    """Build the model input: the mean `value` per event and lowercased sensor name."""
    part_of_day = (
        period_number(F.col("events_ts"), 86_400 // PARTS_OF_DAY) % PARTS_OF_DAY
    )
    return (
        readings.filter(
            all_not_null("device_id", "events_ts", "sensor", "sensor_value")
        )
        .groupBy(*_EVENT_KEYS, F.lower("sensor").alias("sensor"))
        .agg(F.avg("sensor_value").alias("value"))
        .withColumns(
            {"part_of_day": part_of_day.cast("int"), "weekday": F.weekday("events_ts")}
        )
    )


def fit_fault_model(values: DataFrame) -> SensorFaultModel:
    series = materialize(_fit_series(_aggregate_by_slot(values)))
    return SensorFaultModel(
        series, materialize(_compute_correlations(_compute_z_scores(values, series)))
    )


def score_events(
    values: DataFrame, model: SensorFaultModel, threshold: float = 4.5
) -> DataFrame:
    """Return one row per event, with `is_fault` set if its score exceeds `threshold`.

    `fault_score` is on a standard normal scale regardless of the number of sensors. Both it and
    `is_fault` are null if none of the event's sensors has a reliable baseline. `suspect_sensor` is
    the sensor that contributes most to the score.
    """
    # Condition each z-score on the neighbour's, unless the neighbour is itself an outlier.
    rho = null_to_zero(
        F.when(F.abs("neighbour_surprise") <= _MAX_INLIER_Z_SCORE, F.col("correlation"))
    )
    residual = F.col("surprise") - rho * null_to_zero("neighbour_surprise")
    most_anomalous = F.max(F.struct("distance", "sensor", "value", "expected"))
    return (
        join_per_key(_compute_z_scores(values, model.series), model.links, _SERIES_KEYS)
        .withColumn("neighbour_surprise", F.try_element_at("earlier", "neighbour"))
        .withColumn("distance", residual**2 / (1 - rho**2))
        .groupBy(*_EVENT_KEYS)
        .agg(
            _chi_squared_to_z_score(F.sum("distance"), F.count("distance")).alias(
                "fault_score"
            ),
            most_anomalous["sensor"].alias("suspect_sensor"),
            most_anomalous["value"].alias("observed_value"),
            most_anomalous["expected"].alias("expected_value"),
        )
        .withColumn("is_fault", F.col("fault_score") > threshold)
    )


def _aggregate_by_slot(values: DataFrame) -> DataFrame:
    """Aggregate the inliers' offsets from the series median by series, part of day and weekday."""
    quantiles = values.groupBy(*_SERIES_KEYS).agg(
        F.percentile_approx("value", [0.1, 0.5, 0.9], 1000).alias("bulk")
    )
    p10, median, p90 = (F.col("bulk")[index] for index in range(3))
    # Exclude outliers so that they do not distort the baseline.
    is_inlier = F.col("value").between(p10 - 2 * (p90 - p10), p90 + 2 * (p90 - p10))
    offset = F.when(is_inlier, F.col("value") - median)
    return (
        join_per_key(values, quantiles, _SERIES_KEYS)
        .groupBy(*_SERIES_KEYS, *_SEASONAL_FACTORS, median.alias("middle"))
        .agg(
            F.count(offset).alias("n"),
            total(offset).alias("offsets"),
            total(offset**2).alias("squares"),
        )
    )


def _fit_series(slots: DataFrame) -> DataFrame:
    """Fit each factor to the previous factors' residuals. A window holds at most a week of slots."""
    n = F.col("n")
    offsets = F.col("offsets")
    fitted = F.col("fitted")
    series_window = Window.partitionBy(*_SERIES_KEYS)
    mean = F.sum(offsets).over(series_window) / F.sum(n).over(series_window)
    slots = slots.withColumns({"fitted": mean, "level": F.col("middle") + mean})
    for factor in _SEASONAL_FACTORS:
        factor_window = Window.partitionBy(*_SERIES_KEYS, factor)
        effect = F.sum(offsets - n * fitted).over(factor_window) / (
            F.sum(n).over(factor_window) + PRIOR_VALUES
        )
        slots = slots.withColumns(
            {f"{factor}_effect": effect, "fitted": fitted + effect}
        )

    count = F.sum(n)
    sum_squared_errors = F.sum(F.col("squares") - 2 * fitted * offsets + n * fitted**2)
    # Correct for the noise absorbed by fitted effects, and floor the stddev for constant sensors.
    dof = count - F.least(count / 2, F.lit(sum(_SEASONAL_FACTORS.values())))
    stddev = F.greatest(
        F.sqrt(F.abs(sum_squared_errors) / dof), 1e-3 * F.abs("level") + 1e-9
    )
    return slots.groupBy(*_SERIES_KEYS, "level").agg(
        *(_effects_by_level(factor) for factor in _SEASONAL_FACTORS),
        F.when(count >= MIN_VALUES, stddev).alias("deviation"),
    )


def _effects_by_level(factor: str) -> Column:
    effects = (
        null_to_zero(F.max(F.when(F.col(factor) == level, F.col(f"{factor}_effect"))))
        for level in range(_SEASONAL_FACTORS[factor])
    )
    return F.array(*effects).alias(f"{factor}_effects")


def _compute_z_scores(values: DataFrame, series: DataFrame) -> DataFrame:
    """Add each value's z-score (`surprise`) and those of the event's sensors that sort `earlier`."""
    effects = sum(
        F.get(f"{factor}_effects", F.col(factor)) for factor in _SEASONAL_FACTORS
    )
    event_window = Window.partitionBy(*_EVENT_KEYS).orderBy("sensor")
    non_null_scores = F.collect_list(
        F.when(F.isnotnull("surprise"), F.struct("sensor", "surprise"))
    )
    preceding_scores = non_null_scores.over(
        event_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        join_per_key(values, series, _SERIES_KEYS)
        .withColumn("expected", F.col("level") + effects)
        .withColumn(
            "surprise", (F.col("value") - F.col("expected")) / F.col("deviation")
        )
        .withColumn("earlier", F.map_from_entries(preceding_scores))
    )


def _compute_correlations(z_scores: DataFrame) -> DataFrame:
    sensor_z = F.col("surprise")
    neighbour_z = F.col("neighbour_surprise")
    scale = F.sqrt(
        (F.sum(sensor_z**2) + PRIOR_VALUES) * (F.sum(neighbour_z**2) + PRIOR_VALUES)
    )
    most_correlated = F.max(F.struct(F.abs("correlation"), "neighbour", "correlation"))
    return (
        z_scores.select(
            "*", F.explode("earlier").alias("neighbour", "neighbour_surprise")
        )
        .filter(
            (F.abs(sensor_z) <= _MAX_INLIER_Z_SCORE)
            & (F.abs(neighbour_z) <= _MAX_INLIER_Z_SCORE)
        )
        .groupBy(*_SENSOR_PAIR_KEYS)
        .agg((F.sum(sensor_z * neighbour_z) / scale).alias("correlation"))
        .groupBy(*_SERIES_KEYS)
        .agg(
            *(
                most_correlated[name].alias(name)
                for name in ("neighbour", "correlation")
            )
        )
    )


def _chi_squared_to_z_score(chi_squared: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty approximation."""
    variance = F.try_divide(F.lit(2.0), 9 * dof)
    return (F.cbrt(F.try_divide(chi_squared, dof)) - (1 - variance)) / F.sqrt(variance)
