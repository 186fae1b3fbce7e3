"""Predict the probability that a purchase order arrives late, using features known at order time."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.numbers import clamp_non_negative
from tillhouse.functions.periods import day_of
from tillhouse.runtime import materialize
from tillhouse.schemas import ORDER_VERSION
from tillhouse.silver.orders import is_open

# Feature hashing keeps the model size fixed and gives unseen or null values zero weight.
NUM_HASHED_FEATURES = 1 << 15

# Precision of the Gaussian prior on each weight, which shrinks rare suppliers towards the average.
PRIOR_PRECISION = 3.0

_CATEGORICAL_COLUMNS = ["supplier_id", "warehouse_id", "category"]
_PLACEMENT_COLUMNS = [
    *_CATEGORICAL_COLUMNS,
    "quantity_ordered",
    "order_date",
    "expected_delivery",
]
_OUTCOME_COLUMNS = ["order_status", "actual_delivery", "is_late"]


@dataclass(frozen=True)
class LatenessModel:
    """A logistic regression, or a constant base rate if the training data has fewer than two classes."""

    base_rate: float
    regression: PipelineModel | None = None

    def score(self, orders: DataFrame) -> DataFrame:
        """Add a `late_probability` column."""
        if self.regression is None:
            return orders.withColumn("late_probability", F.lit(self.base_rate))
        late_probability = vector_to_array(F.col("probability"))[1].alias(
            "late_probability"
        )
        return self.regression.transform(_with_size_feature(orders)).select(
            *orders.columns, late_probability
        )


def fit_lateness_model(delivered_orders: DataFrame) -> LatenessModel:
    """Train on delivered orders to predict `is_late` from supplier, warehouse, category and size."""
    order_count, late_count = delivered_orders.agg(
        F.count("*"), F.count_if("is_late")
    ).first()
    base_rate = (late_count + 1) / (order_count + 2)
    if late_count in (0, order_count):
        return LatenessModel(base_rate)
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_COLUMNS, "size"],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        regParam=PRIOR_PRECISION / order_count,
        standardization=False,
        maxIter=100,
        tol=1e-4,
    )
    training_df = _with_size_feature(delivered_orders).withColumn(
        "label", F.col("is_late").cast("double")
    )
    return LatenessModel(
        base_rate, Pipeline(stages=[hasher, regression]).fit(training_df)
    )


def backtest(bronze_orders: DataFrame, test_days: int = 28) -> DataFrame:
    """Score delivered orders placed in the last `test_days` days of data, training on earlier ones."""
    orders = materialize(_get_latest_versions(bronze_orders).filter(_has_outcome()))
    last_day = orders.agg(F.max(day_of("order_date"))).first()[0]
    is_test = F.datediff(F.lit(last_day), day_of("order_date")) < test_days
    predictions = fit_lateness_model(orders.filter(~is_test)).score(
        orders.filter(is_test)
    )
    return predictions.select("order_id", "is_late", "late_probability")


def score_open_orders(bronze_orders: DataFrame) -> DataFrame:
    """Score open, undelivered orders with a model trained on all delivered orders."""
    orders = materialize(_get_latest_versions(bronze_orders))
    open_orders = orders.filter(is_open() & F.isnull("actual_delivery"))
    predictions = fit_lateness_model(orders.filter(_has_outcome())).score(open_orders)
    return predictions.select(
        "order_id",
        "supplier_id",
        "warehouse_id",
        "expected_delivery",
        "late_probability",
    )


def _get_latest_versions(bronze_orders: DataFrame) -> DataFrame:
    latest_version = F.max_by(
        F.struct(*_PLACEMENT_COLUMNS, *_OUTCOME_COLUMNS), F.struct(*ORDER_VERSION.names)
    ).alias("last")
    orders = (
        bronze_orders.filter(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(latest_version)
    )
    return orders.select("order_id", "last.*")


def _has_outcome() -> Column:
    return all_not_null("order_date", "actual_delivery", "is_late")


def _with_size_feature(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "size", F.log1p(clamp_non_negative(F.col("quantity_ordered")))
    )
