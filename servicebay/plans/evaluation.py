"""Jobs that load saved models and publish evaluation reports, without modifying models or upstream tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from servicebay.functions.tiers import HIGH_VALUE
from servicebay.models.attribution import attribution_summary, attributions
from servicebay.models.demand import predict_demand
from servicebay.models.trees import with_churn_scores
from servicebay.operators import metrics
from servicebay.operators.demand import split_by_time
from servicebay.operators.ranking import top_k
from servicebay.operators.relational import combine_summaries
from servicebay.operators.risk import top_risk_list
from servicebay.operators.segments import segment_summary
from servicebay.plans import current
from servicebay.plans.preparation import SEGMENTS
from servicebay.plans.training import (
    CHURN_MODEL,
    DEMAND_MODEL,
    load_pipeline,
    load_trees,
)
from servicebay.session import run_in_parallel
from servicebay.sources.workspace import Release, Workspace

EVALUATION = "evaluation"
DEMAND_BACKTEST = "demand_backtest"
CHURN_EVALUATION = "churn_evaluation"
CHURN_EXPLANATION = "churn_explanation"

# Number of test rows shown in the actual vs. predicted chart.
CHART_ROWS = 60


def _write_demand_reports(
    release: Release, series: DataFrame, model_release: Release | None
) -> None:
    last_training_day, _, test_df = split_by_time(series)
    if last_training_day:
        predicted = predict_demand(load_pipeline(model_release), test_df)
    else:
        predicted = test_df.select(
            "visit_date", "service_type", "service_count", lit(0.0).alias("predicted")
        )
    clipped = predicted.withColumn("predicted", metrics.clip(col("predicted")))
    predictions = release.write("demand_predictions", clipped)
    errors = metrics.compute_forecast_errors(predictions, "service_count").select(
        lit(last_training_day).cast("date").alias("split_date"),
        col("forecasts").alias("test_rows"),
        "rmse",
        "mae",
        "baseline_mae",
        "mean_baseline_mae",
        "improvement_pct",
    )
    release.report("demand_errors", errors)
    release.write(
        "actual_vs_predicted",
        top_k(predictions, CHART_ROWS, ["service_type", "visit_date"]),
    )


def _with_saved_split(features: DataFrame, model_release: Release) -> DataFrame:
    """Add ``is_test`` from the split saved at training time, so it stays correct if the table has grown since."""
    holdout = (
        model_release.read("scores").filter("is_test").select("customer_id", "is_test")
    )
    return features.join(holdout, "customer_id", "left").fillna(False, ["is_test"])


def _write_churn_reports(
    release: Release, features: DataFrame, model_release: Release
) -> None:
    scores = release.write(
        "churn_scores",
        with_churn_scores(
            _with_saved_split(features, model_release), load_trees(model_release)
        ),
    )
    group_cols = ["population"]
    populations = when(col("is_test"), lit(["all", "test"])).otherwise(lit(["all"]))
    population_scores = scores.withColumn("population", explode(populations))
    sweep = metrics.threshold_sweep(population_scores, "churned", group_cols)
    quality_metrics = (
        metrics.roc_auc(sweep, group_cols)
        .join(
            metrics.confusion_counts(population_scores, "churned", group_cols),
            group_cols,
        )
        .select(
            "population",
            (col("positives") + col("negatives")).alias("customers"),
            col("positives").alias("churners"),
            "auc",
            *metrics.CONFUSION_COLUMNS.values(),
        )
    )
    confusion_counts = metrics.confusion_counts(scores, "churned")
    run_in_parallel(
        release.workspace.spark,
        lambda: release.report("churn_quality", quality_metrics),
        lambda: release.write("top_risks", top_risk_list(scores), csv=True),
        lambda: release.write(
            "roc_curve", metrics.roc_curve(sweep.filter(col("population") == "all"))
        ),
        lambda: release.write(
            "confusion_matrix", metrics.confusion_matrix(confusion_counts)
        ),
        lambda: release.write(
            "classification_report", metrics.classification_report(confusion_counts)
        ),
    )


def backtest_demand(
    workspace: Workspace, series: DataFrame, model_release: Release | None
) -> Release:
    """Publish the clipped holdout ``demand_predictions``, their ``demand_errors`` and ``actual_vs_predicted``.

    An empty series needs no model: it has no test rows, and its error metrics are null.
    """
    with workspace.publish(DEMAND_BACKTEST) as release:
        _write_demand_reports(release, series, model_release)
    return release


def evaluate_churn(
    workspace: Workspace, features: DataFrame, model_release: Release
) -> Release:
    """Publish ``churn_scores`` for all customers, ``churn_quality``, detailed metrics and the ``top_risks`` CSV."""
    with workspace.publish(CHURN_EVALUATION) as release:
        _write_churn_reports(release, features, model_release)
    return release


def explain_churn(
    workspace: Workspace, features: DataFrame, model_release: Release
) -> Release:
    """Publish feature ``attributions`` for all customers and an ``attribution_summary`` for the holdout set."""
    model = load_trees(model_release)
    feature_cols = model_release.notes["inputs"]
    scores = with_churn_scores(_with_saved_split(features, model_release), model)
    with workspace.publish(CHURN_EXPLANATION) as release:
        attributions_df = release.write(
            "attributions",
            attributions(scores, model, feature_cols, ["churn_probability", "is_test"]),
        )
        release.write(
            "attribution_summary",
            attribution_summary(attributions_df.filter("is_test"), feature_cols),
        )
    return release


def evaluate(
    workspace: Workspace, models: Workspace | None = None, built_from: str | None = None
) -> Release:
    """Publish all demand, churn and segment reports from the stored tables and the models in ``models``."""
    series = current.demand_series(workspace)
    customers = current.customer_features(workspace)
    segments = workspace.latest(SEGMENTS)
    demand_model, churn_model = (
        (models or workspace).latest(job) for job in (DEMAND_MODEL, CHURN_MODEL)
    )
    with workspace.publish(EVALUATION, built_from=built_from) as release:
        run_in_parallel(
            workspace.spark,
            lambda: _write_demand_reports(release, series, demand_model),
            lambda: _write_churn_reports(release, customers, churn_model),
            lambda: release.report(
                "segment_summary", segment_summary(segments.read("segments"))
            ),
        )
    return release


def summarize_evaluation(evaluation: Release) -> DataFrame:
    """Return a single row with the key metrics from the published reports."""
    high_value_share = when(col("ltv_tier") == HIGH_VALUE, col("revenue_share_pct"))
    return combine_summaries(
        evaluation.read("demand_errors").select(
            *(
                col(name).alias(f"demand_{name}")
                for name in ("test_rows", "rmse", "mae")
            ),
            "baseline_mae",
        ),
        evaluation.read("churn_quality")
        .filter(col("population") == "all")
        .select("customers", "churners", col("auc").alias("churn_auc")),
        evaluation.read("top_risks").agg(count("*").alias("top_risk_rows")),
        evaluation.read("segment_summary").agg(
            F.max(high_value_share).alias("high_value_share_pct")
        ),
    )
