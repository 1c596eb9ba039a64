"""Compare histogram-based gradient boosting with MLlib's GBTClassifier."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier

from servicebay.models import churn, histograms
from servicebay.models.boosting import BoostingParams

FEATURE_COLUMNS = ["spend", "visits", "balance", "constant"]
SMALL_BOOSTING_CONFIG = BoostingParams(4, max_depth=4, learning_rate=0.3)


def customers(spark, size):
    rng = np.random.default_rng(size)
    spend = rng.lognormal(size=size)
    visits = rng.poisson(2, size)
    balance = rng.normal(size=size) * (rng.random(size) < 0.7)
    churned = (rng.logistic(size=size) < np.log(spend) * balance + 1 - visits).astype(
        int
    )
    columns = dict(zip(FEATURE_COLUMNS, (spend, visits, balance, 3.0), strict=True))
    return spark.createDataFrame(
        pd.DataFrame({"customer_id": range(size), **columns, "churned": churned})
    )


def force_histogram_training(monkeypatch):
    monkeypatch.setattr(histograms, "LEAST_ROWS", 1)
    monkeypatch.setattr(histograms, "_BLOCK_ROWS", 1000)
    monkeypatch.setattr(histograms, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("the rows were visited one by one")
    )


def fit_histogram_and_mllib_models(monkeypatch, training_df):
    """Fit and return the histogram and MLlib tree models, asserting that their predicted probabilities match."""
    mllib_model = churn.fit_classifier(
        churn.boosted_classifier(SMALL_BOOSTING_CONFIG), training_df, FEATURE_COLUMNS
    )
    force_histogram_training(monkeypatch)
    models = [
        churn.fit_classifier(
            churn.boosted_classifier(SMALL_BOOSTING_CONFIG),
            training_df,
            FEATURE_COLUMNS,
        ),
        mllib_model,
    ]
    scores = (
        churn.with_probability(training_df, model).toPandas().churn_probability
        for model in models
    )
    np.testing.assert_allclose(*scores, rtol=0, atol=1e-12)
    return [model.stages[-1] for model in models]


@pytest.mark.parametrize("size", [30, 3000, 30_000])
def test_histogram_model_matches_mllib(spark, monkeypatch, size):
    histogram_model, mllib_model = fit_histogram_and_mllib_models(
        monkeypatch, customers(spark, size)
    )
    np.testing.assert_allclose(
        histogram_model.featureImportances.toArray(),
        mllib_model.featureImportances.toArray(),
        atol=1e-9,
    )
    assert histogram_model.treeWeights == mllib_model.treeWeights


def test_rounding_errors_do_not_split_single_class_data(spark, monkeypatch):
    histogram_model, _ = fit_histogram_and_mllib_models(
        monkeypatch, customers(spark, 300).where("churned = 0")
    )
    assert histogram_model.totalNumNodes == SMALL_BOOSTING_CONFIG.trees
