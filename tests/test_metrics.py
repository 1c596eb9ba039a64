import math

import numpy as np
import pytest

from servicebay.models.calibration import apply_calibration, fit_calibration
from servicebay.operators import metrics
from servicebay.queries.scores import calibrate_churn_scores
from servicebay.session import temporary_settings
from tests.support import assert_same_rows, table, collect_sorted_tuples

COUNTS_SCHEMA = (
    "model_name string, churn_probability double, positives bigint, negatives bigint"
)


@pytest.fixture(scope="module")
def scores(spark):
    return table(
        spark,
        "label int, churn_probability double",
        [(0, 0), (0, 0.4), (1, 0.4), (0, 0.6), (1, 0.7), (1, 0.9)],
    )


def test_forecast_errors(spark):
    predictions = table(
        spark, "actual bigint, predicted double", [(0, -0.5), (0, 0), (0, 0.5), (3, 2)]
    )
    expected = (
        4,
        math.sqrt(1.5 / 4),
        0.5,
        math.sqrt(1.25 / 4),
        0.375,
        0.75,
        1.125,
        50.0,
    )
    assert_same_rows(
        metrics.compute_forecast_errors(predictions, "actual").collect(), [expected]
    )
    assert collect_sorted_tuples(
        metrics.compute_forecast_errors(predictions.limit(0), "actual")
    ) == [(0, *[None] * 7)]


def test_roc_auc_and_curve(scores):
    sweep = metrics.threshold_sweep(scores, "label")
    assert_same_rows(metrics.roc_auc(sweep).collect(), [(3, 3, 5 / 6)])
    points = [(0, 0), (0, 1), (0, 2), (1, 2), (2, 3), (3, 3)]
    assert (
        collect_sorted_tuples(
            metrics.roc_curve(sweep), "false_positives", "true_positives"
        )
        == points
    )


def test_confusion_matrix_and_classification_report(scores):
    counts = metrics.confusion_counts(scores, "label")
    assert collect_sorted_tuples(metrics.confusion_matrix(counts)) == [
        (0, 0, 2),
        (0, 1, 1),
        (1, 0, 1),
        (1, 1, 2),
    ]
    assert_same_rows(
        metrics.classification_report(counts).drop("report_line", "support").collect(),
        [[2 / 3] * 3] * 5,
    )


def isotonic_fit(positives, sample_counts):
    """Compute reference isotonic regression: for each point, the max over starts of the min mean of a range containing it."""
    cum_positives = np.concatenate([[0], np.cumsum(positives)])
    cum_samples = np.concatenate([[0], np.cumsum(sample_counts)])
    fitted = np.zeros(len(sample_counts))
    for start in range(len(sample_counts)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_samples[start + 1 :] - cum_samples[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return fitted


def test_logged_score_calibration_matches_reference(spark, data_dir):
    calibrated = (
        calibrate_churn_scores(spark, data_dir)
        .toPandas()
        .sort_values("churn_probability")
    )
    assert calibrated.model_name.nunique() >= 3
    for _, group in calibrated.groupby("model_name"):
        np.testing.assert_allclose(
            group.calibrated, isotonic_fit(group.positives, group.scores), atol=1e-12
        )


@pytest.mark.usefixtures("cluster_like")
def test_calibration_pools_across_partitions(spark):
    rng = np.random.default_rng(2)
    probabilities = np.linspace(0, 1, 300)
    positives = {
        "rising": rng.binomial(3, probabilities),
        "falling": rng.binomial(3, 1 - probabilities),
    }
    counts = table(
        spark,
        COUNTS_SCHEMA,
        [
            (m, v, p, 3 - p)
            for m in positives
            for v, p in zip(probabilities, positives[m], strict=True)
        ],
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        calibrated = (
            apply_calibration(counts, fit_calibration(counts, fan_in=3))
            .toPandas()
            .sort_values("churn_probability")
        )
    for name, group in calibrated.groupby("model_name"):
        np.testing.assert_allclose(
            group.calibrated, isotonic_fit(positives[name], [3] * 300), atol=1e-12
        )


def test_saved_calibration_applies_to_new_scores(spark):
    calibration = table(
        spark,
        "model_name string, churn_probability double, calibrated double",
        [("m", 0.2, 0.1), ("m", 0.6, 0.8)],
    )
    expected = [
        ("m", 0.1, 0.1),
        ("m", 0.59, 0.1),
        ("m", 0.6, 0.8),
        ("m", 1.0, 0.8),
        ("m", 7.0, None),
        ("new", 0.5, None),
    ]
    new_scores = table(
        spark,
        "model_name string, churn_probability double",
        [row[:2] for row in expected],
    )
    assert_same_rows(apply_calibration(new_scores, calibration).collect(), expected)
