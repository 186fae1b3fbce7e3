"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each text is reduced to a small vector of variance-stabilised features, and the good and bad classes
are each modelled as a multivariate Gaussian. Class covariances are shrunk towards the pooled
covariance and towards a scaled identity matrix. This keeps them invertible and prevents a feature
that is nearly constant in good documents from over-penalising a rare outlier. The score is the
posterior probability of the good class, computed from the two Mahalanobis log densities.

Fitting scans all labelled rows, but only their sums and sums of products leave the executors.
"""

import json
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.frames import text_bytes
from tillhouse.llm.workers import apply_arrow_udf, iter_values
from tillhouse.operators.joins import join_per_key

# ASCII character classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "stops": ".,",
    "symbols": string.punctuation.replace(".", "").replace(",", ""),
}
_BYTE_CLASS_MASKS = np.array(
    [[chr(b) in chars for b in range(256)] for chars in _BYTE_CLASSES.values()], float
)

FEATURE_NAMES = (*_BYTE_CLASSES, "non_words", "stutters", "repeated_triples", "brevity")

# Smoothing terms added to the denominators, because ratios from short texts are noisy.
_PRIOR_WORDS = 30
_PRIOR_BYTES = 200

# Variance floor for features that are constant across all labelled documents.
_MIN_VARIANCE = 1e-8


@dataclass(frozen=True, eq=False)
class Gaussian:
    """The prior probability, feature mean and feature covariance of one class."""

    prior: float
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        half_log_det = np.log(np.diag(self.cholesky)).sum()
        return np.log(self.prior) - half_log_det - (whitened**2).sum(axis=0) / 2


@dataclass(frozen=True)
class QualityModel:
    """Binary quality classifier. A class with no labelled documents is None."""

    bad: Gaussian | None
    good: Gaussian | None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        if not (self.bad and self.good):
            return np.full(
                len(features), 1.0 if self.good else 0.0 if self.bad else 0.5
            )
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: Column | None = None) -> Column:
        """Return the probability that a document is good, from `text` or precomputed `features`."""

        def predict_batch(vectors: pa.Array) -> pa.Array:
            feature_matrix = (
                vectors.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
            )
            return pa.array(self.probabilities(feature_matrix))

        features_col = extract_text_features() if features is None else features
        return apply_arrow_udf(predict_batch, "double", features_col)

    def to_json(self) -> str:
        class_params = [
            dist and [dist.prior, dist.mean, dist.covariance]
            for dist in (self.bad, self.good)
        ]
        return json.dumps(class_params, default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "QualityModel":
        return cls(
            *(
                params and Gaussian(*map(np.array, params))
                for params in json.loads(text)
            )
        )


def extract_text_features() -> Column:
    """Compute the features of each full text, in `FEATURE_NAMES` order.

    Null text is treated as empty, and all values are finite.
    """

    def extract_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_features(body) for body in iter_values(bodies)],
            pa.list_(pa.float64()),
        )

    return apply_arrow_udf(extract_batch, "array<double>", text_bytes())


def fit_quality_model(
    features: DataFrame, labels: DataFrame, pooling: float = 0.6, sphering: float = 0.02
) -> QualityModel:
    """Fit a model on `features` (`doc_id`, `statistics`) and `labels` (`doc_id`, `quality`).

    `pooling` and `sphering`, both in [0, 1], control shrinkage towards the pooled covariance and a
    scaled identity matrix respectively. Labels with a null id or a value other than 0 or 1 are
    ignored. Conflicting labels are resolved by majority vote, and tied ids are excluded. If only
    one class has training data, it is always predicted; with no training data, all scores are 0.5.
    """
    votes = (
        labels.filter(F.col("quality").isin(0, 1) & F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("vote"))
        .filter(F.col("vote") != 0.5)
    )
    labelled = join_per_key(
        features.select("doc_id", "statistics"), votes, ["doc_id"], "inner"
    )
    class_moments = _class_moments(labelled, F.col("vote") > 0.5)
    total = sum(count for count, _, _ in class_moments.values())
    pooled_cov = sum(
        count / total * covariance for count, _, covariance in class_moments.values()
    )

    def fit_gaussian(count: int, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        ridge = (sphering * np.diag(blended_cov).mean() + _MIN_VARIANCE) * np.eye(
            len(mean)
        )
        return Gaussian(count / total, mean, (1 - sphering) * blended_cov + ridge)

    fitted = {
        is_good: fit_gaussian(*moments) for is_good, moments in class_moments.items()
    }
    return QualityModel(bad=fitted.get(False), good=fitted.get(True))


def drop_low_quality_documents(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Fit a model on the labelled subset of `docs` and keep rows scoring at least `threshold`.

    If no documents are labelled bad, all rows are kept. The texts are scanned twice, which is
    cheaper than shuffling them to join with their scores.
    """
    model = fit_quality_model(
        docs.select("doc_id", extract_text_features().alias("statistics")), labels
    )
    return docs.filter(model.score() >= threshold) if model.bad else docs


def _compute_features(body: bytes) -> np.ndarray:
    words = body.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    trigrams = np.sort(hashes[:-2] + 3 * hashes[1:-1] + 9 * hashes[2:])
    byte_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(body, np.uint8), minlength=256
    )
    word_counts = [
        len(words) - sum(map(bytes.islower, words)),
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
        1,
    ]
    ratios = byte_counts / (len(body) + _PRIOR_BYTES), np.divide(
        word_counts, len(words) + _PRIOR_WORDS
    )
    # The arcsine square root transform stabilises the variance of proportions.
    return np.arcsin(np.sqrt(np.concatenate(ratios)))


def _class_moments(
    df: DataFrame, label: Column
) -> dict[bool, tuple[int, np.ndarray, np.ndarray]]:
    """Compute the row count, mean and covariance of each non-empty class."""
    num_features = len(FEATURE_NAMES)
    features = [F.col("statistics")[i] for i in range(num_features)]
    products = [
        left * right for left, right in combinations_with_replacement(features, 2)
    ]
    means = (F.array(*map(F.avg, terms)) for terms in (features, products))
    moments = {}
    upper_indices = np.triu_indices(num_features)
    for class_label, count, mean, mean_products in (
        df.groupBy(label).agg(F.count("*"), *means).collect()
    ):
        second_moment = np.empty((num_features, num_features))
        second_moment[upper_indices] = second_moment.T[upper_indices] = mean_products
        moments[class_label] = (
            count,
            np.array(mean),
            second_moment - np.outer(mean, mean),
        )
    return moments
