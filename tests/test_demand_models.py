from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from servicebay.models.boosting import BoostingParams
from servicebay.models.demand import DEMAND_INPUTS, fit_demand_model, predict_demand
from servicebay.models.seasonal import SeasonalModel, rolling_backtest
from servicebay.operators.demand import demand_series, split_by_time
from servicebay.plans import evaluation, training
from servicebay.queries import demand as queries
from servicebay.queries import inputs
from servicebay.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    rmse,
    collect_sorted_tuples,
    make_visit,
    create_visits_df,
)


@pytest.fixture(scope="module")
def series(spark, medium_dir):
    return queries.demand_series(spark, medium_dir)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("demand"))


@pytest.fixture(scope="module")
def trained(spark, medium_dir, series, output):
    """Train a small demand model and save it to the workspace the queries load from."""
    return training.train_demand(
        inputs.model_workspace(spark, medium_dir, output),
        series,
        BoostingParams(8, max_depth=6),
    )


def assert_beats_the_trailing_mean(predictions_df, series):
    rows = predictions_df.toPandas().merge(series.toPandas(), validate="1:1")
    assert len(rows) == predictions_df.count() and np.isfinite(rows.predicted).all()
    assert rmse(rows.service_count, rows.predicted) < rmse(
        rows.service_count, rows.rolling_7
    )


def test_model_beats_trailing_mean_on_holdout(series, trained):
    assert_beats_the_trailing_mean(trained.read("predictions"), series)
    assert trained.rows_written("predictions") == split_by_time(series)[2].count()
    service_types = sorted({row.service_type for row in series.collect()})
    assert trained.notes["inputs"] == [
        *DEMAND_INPUTS,
        *(f"svc_{name}" for name in service_types),
    ]


def test_backtest_matches_training_predictions(spark, medium_dir, trained, output):
    rows = (
        trained.read("predictions")
        .toPandas()
        .sort_values(["service_type", "visit_date"])
    )
    actual = rows.service_count
    predicted = rows.predicted.clip(lower=0)
    mae = (actual - predicted).abs().mean()
    baseline_mae = (actual - int(actual.mean())).abs().mean()
    split_date, *metrics = queries.backtest_demand_model(
        spark, medium_dir, output
    ).first()
    assert split_date == rows.visit_date.min() - timedelta(1)
    mean_baseline_mae = (actual - actual.mean()).abs().mean()
    improvement_pct = 100 * (baseline_mae - mae) / baseline_mae
    assert metrics == pytest.approx(
        [
            len(rows),
            rmse(actual, predicted),
            mae,
            baseline_mae,
            mean_baseline_mae,
            improvement_pct,
        ]
    )
    chart_df = (
        Workspace(spark, output)
        .latest(evaluation.DEMAND_BACKTEST)
        .read("actual_vs_predicted")
        .orderBy("place")
    )
    assert chart_df.toPandas().predicted.tolist() == predicted[:60].tolist()


def test_one_hot_encoding_uses_saved_feature_list(series, trained):
    model = training.load_pipeline(trained)
    test_df = split_by_time(series)[2].where("service_type = 'oil change'")
    with_unseen_type_df = test_df.unionByName(
        test_df.withColumn("service_type", lit("a new service"))
    )
    predictions_df = predict_demand(model, with_unseen_type_df)
    assert model.stages[-1].numFeatures == len(trained.notes["inputs"])
    assert predictions_df.dropna().count() == with_unseen_type_df.count()
    assert (
        predictions_df.where("service_type = 'oil change'")
        .exceptAll(trained.read("predictions"))
        .isEmpty()
    )


def test_trains_on_single_service_type_with_empty_name(spark):
    short_series = demand_series(
        create_visits_df(
            spark,
            *(make_visit("A", f"2024-01-0{day}", service_type="") for day in (1, 2, 3)),
        )
    )
    assert collect_sorted_tuples(
        predict_demand(
            fit_demand_model(short_series, BoostingParams(2, max_depth=2)), short_series
        ),
        "predicted",
    ) == [(1,), (1,)]


def assert_forecast_is_recursive(forecast, series):
    for service_type, steps in forecast.sort_values("horizon").groupby("service_type"):
        history = series[series.service_type == service_type].sort_values("visit_date")
        values = [history.lag_1.iloc[0], *history.service_count]
        assert steps.forecast_date.tolist() == [
            history.visit_date.max() + timedelta(n) for n in range(1, 15)
        ]
        for step in steps.itertuples():
            assert (step.lag_1, step.rolling_7) == pytest.approx(
                (values[-1], np.mean(values[-7:]))
            )
            assert 0 <= step.predicted < np.inf
            values.append(step.predicted)


def test_forecast_extends_series_recursively(spark, medium_dir, series):
    forecast = queries.forecast_next_days(spark, medium_dir).toPandas()
    history = series.toPandas()
    assert_forecast_is_recursive(forecast, history)
    assert set(forecast.service_type) == set(history.service_type)
    assert (
        7
        < forecast.predicted.sum()
        / history.groupby("visit_date").service_count.sum()[-365:].mean()
        < 21
    )


def test_forecast_uses_full_history_when_shorter_than_a_week(spark):
    short_series = demand_series(
        create_visits_df(
            spark,
            *(
                make_visit("A", f"2024-01-0{day}", service_type="oil")
                for day in (1, 1, 1, 3)
            ),
        )
    )
    assert_forecast_is_recursive(
        SeasonalModel.fit(short_series).forecast(short_series).toPandas(),
        short_series.toPandas(),
    )


def test_rolling_backtest_beats_trailing_mean(spark, medium_dir, series):
    predictions_df = queries.rolling_demand_backtest(spark, medium_dir)
    assert_beats_the_trailing_mean(predictions_df, series)
    max_date = series.agg(F.max("visit_date")).first()[0]
    fold_ranges_df = predictions_df.groupBy("fold", "trained_through").agg(
        F.min("visit_date"), F.max("visit_date")
    )
    assert collect_sorted_tuples(fold_ranges_df) == [
        (fold, *(max_date - timedelta(days_back - offset) for offset in (0, 1, 28)))
        for fold, days_back in ((1, 84), (2, 56), (3, 28))
    ]


def test_backtest_avoids_target_leakage_and_skips_folds_without_history(series):
    max_date = series.agg(F.max("visit_date")).first()[0]
    recent_df = series.where(col("visit_date") > max_date - timedelta(56))
    in_last_fold = col("visit_date") > max_date - timedelta(28)
    perturbed_df = recent_df.withColumn(
        "service_count", col("service_count") + in_last_fold.cast("int") * 1000
    )
    columns = ("fold", "visit_date", "service_type", "predicted")
    predictions = collect_sorted_tuples(rolling_backtest(recent_df), *columns)
    assert {fold for fold, *_ in predictions} == {3}
    assert_same_rows(
        collect_sorted_tuples(rolling_backtest(perturbed_df), *columns), predictions
    )


def test_workshop_model_beats_trailing_mean_and_is_saved(spark, medium_dir, workspace):
    predictions_df = queries.workshop_demand_model(spark, medium_dir, workspace.root)
    series = queries.workshop_demand_series(spark, medium_dir)
    assert_beats_the_trailing_mean(predictions_df, series)
    release = workspace.latest(training.WORKSHOP_DEMAND_MODEL)
    reloaded_predictions_df = training.load_seasonal_model(release).predict(
        split_by_time(series)[2]
    )
    assert (
        reloaded_predictions_df.select(*predictions_df.columns)
        .exceptAll(predictions_df)
        .isEmpty()
    )
    assert (
        release.rows_written("errors")
        == series.select("workshop_location").distinct().count()
    )
