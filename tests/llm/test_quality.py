"""Test the quality classifier against its discriminant formula and on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    to_sorted_tuples,
    keeps_clashing_columns,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import jobs
from tillhouse.llm.quality import (
    FEATURE_NAMES,
    QualityModel,
    fit_quality_model,
    drop_low_quality_documents,
    extract_text_features,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    num_features = len(FEATURE_NAMES)
    is_good = np.arange(90) % 3 > 0
    features = (
        np.random.default_rng(0).normal(size=(90, num_features))
        * np.where(is_good, 1, 1.4)[:, None]
    )
    schema = "doc_id long, statistics array<double>"
    features_df = spark.createDataFrame(enumerate(features.tolist()), schema)
    labels = [*enumerate(is_good.astype(int).tolist())] * 2 + [
        (0, 1),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    model = QualityModel.from_json(
        fit_quality_model(
            features_df, create_labels_df(spark, labels), 0.3, 0.1
        ).to_json()
    )

    samples_by_class = [features[~is_good], features[is_good]]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class)
        / 90
    )
    densities = []
    for samples in samples_by_class:
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        shrunk_cov = (
            0.9 * blended_cov
            + 0.1 * blended_cov.trace() / num_features * np.eye(num_features)
        )
        deviations = features - samples.mean(0)
        mahalanobis_sq = (deviations @ np.linalg.inv(shrunk_cov) * deviations).sum(1)
        densities.append(
            len(samples)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = [
        row[0] for row in features_df.select(model.score(F.col("statistics"))).collect()
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-6)


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scores_df = jobs.quality_scores(spark, sample_dir).filter("held_out")
    predictions = scores_df.join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert len(predictions) > 50 and {row.quality for row in predictions} == {0, 1}
    assert np.mean([row.predicted == row.quality for row in predictions]) >= 0.98
    assert jobs.training_labels(spark, sample_dir).join(scores_df, "doc_id").isEmpty()


@pytest.mark.parametrize(
    ("labels", "constant"),
    [
        ([], 0.5),
        ([(4, 1)], 1.0),
        ([(4, 0), (5, 0), (5, 1)], 0.0),
        ([(13, 1), (15, 0)], None),
    ],
)
def test_scores_edge_case_texts_with_few_or_no_labels(spark, labels, constant):
    docs = create_documents_df(
        spark, [*edge_case_rows(), (9, generate_text(9, 100_000))]
    )
    model = fit_quality_model(
        docs.withColumn("statistics", extract_text_features()),
        create_labels_df(spark, labels),
    )
    scores = {row[0] for row in docs.select(model.score()).collect()}
    assert all(0 <= score <= 1 for score in scores)
    assert len(scores) > 1 if constant is None else scores == {constant}


def test_filter_drops_only_low_quality_documents(spark):
    high_quality_rows = [(n, generate_text(n, 60 + 9 * n)) for n in range(40)] + [
        (None, generate_text(50, 200))
    ] * 2
    low_quality_rows = [
        (
            100 + n,
            generate_text(n, 90).replace(" ", "#$% ") if n % 2 else "BUY " * n * 9,
        )
        for n in range(9, 29)
    ]
    labels_df = create_labels_df(
        spark, [(n, 1) for n in range(30)] + [(n, 0) for n, _ in low_quality_rows[:12]]
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, high_quality_rows + low_quality_rows)
    )
    result = drop_low_quality_documents(docs, labels_df).collect()
    assert to_sorted_tuples(row[:2] for row in result) == to_sorted_tuples(
        high_quality_rows
    )
    assert keeps_clashing_columns(result)
    assert drop_low_quality_documents(docs, labels_df.limit(0)).count() == len(
        high_quality_rows + low_quality_rows
    )
    assert drop_low_quality_documents(docs.limit(0), labels_df).isEmpty()
