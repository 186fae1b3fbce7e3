"""Customer segmentation using k-means on activity, quantities and discount usage."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.runtime import cached, materialize

# Number of seeds to try before accepting a model with an empty cluster.
_NUM_INITIALISATIONS = 10


def customer_segments(sales: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each customer's purchase metrics and `segment`, an unordered label starting at 0."""
    customers = materialize(
        sales.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("sale_rows"),
            F.avg("quantity").alias("avg_quantity"),
            F.avg("discount_pct").alias("avg_discount"),
        )
    )
    features = [F.log1p("sale_rows"), F.log1p("avg_quantity"), F.col("avg_discount")]
    feature_vector = array_to_vector(F.array(*_standardise(customers, features)))
    customer_features = customers.withColumn("features", feature_vector)

    # Many customers share a feature vector, so fit on distinct vectors weighted by count.
    with cached(customer_features.groupBy("features").count()) as points:
        num_clusters = min(num_segments, points.count())
        if num_clusters < 2:
            return customers.withColumn("segment", F.lit(0))
        return (
            _fit_kmeans(points, num_clusters)
            .transform(customer_features)
            .drop("features")
        )


def _standardise(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over `df`. Constant features become 0."""
    stats = df.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    ).first()
    return [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats, strict=True)
    ]


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=0.01,
    )
    for seed in range(_NUM_INITIALISATIONS):
        model = kmeans.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model
