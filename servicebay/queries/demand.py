"""Queries that build demand time series, and train, backtest and apply demand models."""

from pyspark.sql import DataFrame, SparkSession

from servicebay.models.seasonal import SeasonalModel, rolling_backtest
from servicebay.operators import demand, logs, metrics
from servicebay.plans import evaluation, training
from servicebay.queries import inputs
from servicebay.sources.scratch import materialize
from servicebay.sources.tables import read_table
from servicebay.sources.workspace import Workspace


def demand_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish zero-filled daily visit counts per service type, with calendar, lag and 7-day rolling features."""
    series_df = demand.demand_series(inputs.visits(spark, data_dir))
    return Workspace.at(spark, output).publish_table("demand_series", series_df)


def workshop_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zero-filled daily demand series for each workshop and service type."""
    series_df = demand.demand_series(
        inputs.visits(spark, data_dir), demand.BY_WORKSHOP_AND_SERVICE
    )
    return series_df.select(
        "workshop_location", *series_df.drop("workshop_location").columns
    )


def demand_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand series with one-hot encoded service types and a time-based train/test split."""
    series_df = materialize(demand.demand_series(inputs.visits(spark, data_dir)))
    return demand.with_time_split(
        demand.with_service_flags(series_df), demand.split_date(series_df)
    )


def train_demand_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the demand model, and return one-step-ahead predictions for the holdout period."""
    model_workspace = inputs.model_workspace(spark, data_dir, output)
    return training.train_demand(
        model_workspace, demand_series(spark, data_dir, output)
    ).read("predictions")


def backtest_demand_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the saved demand model against a constant baseline, training it first if none is saved."""
    model_workspace = inputs.model_workspace(spark, data_dir, output)
    series_df = demand_series(spark, data_dir, output)
    model_release = model_workspace.find(training.DEMAND_MODEL)
    if model_release is None and not series_df.isEmpty():
        model_release = training.train_demand(model_workspace, series_df)
    return evaluation.backtest_demand(
        Workspace.at(spark, output), series_df, model_release
    ).read("demand_errors")


def forecast_next_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each service type's forecast for the two weeks after the last visit date."""
    series_df = demand_series(spark, data_dir, output)
    return Workspace.at(spark, output).publish_table(
        "demand_forecast", SeasonalModel.fit(series_df).forecast(series_df)
    )


def rolling_demand_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest on the last three four-week folds, refitting before each, and report per-fold error metrics."""
    with Workspace.at(spark, output).publish("rolling_backtest") as release:
        predictions_df = release.write(
            "predictions", rolling_backtest(demand_series(spark, data_dir, output))
        )
        release.report(
            "errors",
            metrics.compute_forecast_errors(predictions_df, "service_count", ["fold"]),
        )
    return predictions_df


def workshop_demand_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Model daily demand per workshop and service type, and return one-step-ahead holdout predictions."""
    series_df = materialize(workshop_demand_series(spark, data_dir))
    return training.train_workshop_demand(Workspace.at(spark, output), series_df).read(
        "predictions"
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each external model's latest forecasts to the actual visit counts."""
    return logs.forecast_vs_actual(
        read_table(spark, data_dir, "forecast_log"), inputs.visits(spark, data_dir)
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external model's error metrics and its improvement over a constant baseline."""
    return metrics.compute_forecast_errors(
        forecast_vs_actual(spark, data_dir), "actual", logs.BY_MODEL
    )
