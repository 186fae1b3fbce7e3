"""Model evaluation metrics and baselines, computed independently of the library."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd


def segment_quality(customers: pd.DataFrame) -> tuple[float, float]:
    """Return the fractions of customers nearest their own centroid and of unexplained variance."""
    points = np.column_stack(
        [
            np.log1p(customers.sale_rows),
            np.log1p(customers.avg_quantity),
            customers.avg_discount,
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = customers.segment.to_numpy()
    centroids = np.array(
        [
            points[segments == segment].mean(axis=0)
            for segment in range(segments.max() + 1)
        ]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    return (
        assigned_distances <= distances.min(axis=1)
    ).mean(), assigned_distances.sum() / (points**2).sum()


def forecast_errors(forecast: pd.DataFrame, sales: pd.DataFrame) -> dict[str, float]:
    """Return the RMSE of the `model` and of the `last_week` and `mean` baselines."""
    sales = sales.dropna(subset=["store_id", "category", "transaction_date"])
    start = forecast.forecast_date.min()
    history = sales[sales.transaction_date < start]
    history_days = (start - history.transaction_date.min()).days
    totals = history.groupby(["store_id", "category"]).quantity.sum().to_dict()
    daily = (
        history.groupby(["store_id", "category", "transaction_date"])
        .quantity.sum()
        .to_dict()
    )

    predictions = {"model": forecast.predicted_units, "last_week": [], "mean": []}
    for row in forecast.itertuples():
        same_weekday = start + timedelta((row.forecast_date - start).days % 7 - 7)
        predictions["last_week"].append(
            daily.get((row.store_id, row.category, same_weekday), 0)
        )
        predictions["mean"].append(totals[row.store_id, row.category] / history_days)
    return {
        name: float(np.sqrt(((forecast.actual_units - values) ** 2).mean()))
        for name, values in predictions.items()
    }


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative (ties count half)."""
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    u_statistic = scores.rank()[is_positive].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def split_purchases(
    sales: pd.DataFrame, test_days: int
) -> tuple[dict[str, set], set[tuple]]:
    """Split by date into training products per customer and test (customer, product) pairs."""
    purchases = sales[sales.quantity > 0][
        ["customer_id", "product_sku", "transaction_date"]
    ].dropna()
    test_start = purchases.transaction_date.max() - timedelta(test_days - 1)
    train_purchases = defaultdict(set)
    test_pairs = set()
    for customer, product, day in purchases.itertuples(index=False):
        if day < test_start:
            train_purchases[customer].add(product)
        else:
            test_pairs.add((customer, product))
    return dict(train_purchases), test_pairs


def recommend_best_sellers(train_purchases: dict[str, set], k: int) -> set[tuple]:
    """Recommend the top `k` products by buyer count that each customer has not yet bought."""
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    return {
        (customer, product)
        for customer, purchased in train_purchases.items()
        for product in [sku for sku in ranking if sku not in purchased][:k]
    }
