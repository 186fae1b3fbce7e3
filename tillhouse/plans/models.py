"""Jobs that fit a model and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    batteries,
    demand,
    discounts,
    late_deliveries,
    recommendations,
    segments,
    sensor_faults,
)
from tillhouse.plans.inputs import bronze, silver
from tillhouse.schemas import ERP, IOT, POS


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model quantity sold as a function of discount, per category."""
    return discounts.discount_response(silver(spark, data_dir, POS))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by purchasing behaviour."""
    return segments.customer_segments(silver(spark, data_dir, POS))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last two weeks of unit sales per store and category, alongside the actuals."""
    return demand.demand_forecast(silver(spark, data_dir, POS))


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest late-delivery probabilities against outcomes for the last four weeks of orders."""
    return late_deliveries.backtest(bronze(spark, data_dir, ERP))


def open_order_late_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late delivery for each open order."""
    return late_deliveries.score_open_orders(bronze(spark, data_dir, ERP))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, holding out the last two weeks from training."""
    return recommendations.recommend(silver(spark, data_dir, POS), held_out_days=14)


def device_battery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor device's remaining battery life in days."""
    return batteries.forecast_battery_life(silver(spark, data_dir, IOT))


def sensor_fault_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sensor event against its device's baseline and flag likely faults."""
    return sensor_faults.detect_faults(silver(spark, data_dir, IOT))
