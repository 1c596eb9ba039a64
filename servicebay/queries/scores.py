"""Queries that monitor the churn scores logged by external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from servicebay.functions.calendar import month_start, utc_date
from servicebay.models.calibration import apply_calibration, fit_calibration
from servicebay.operators import metrics, risk
from servicebay.operators.logs import BY_MODEL, current_scores, scores_with_outcome
from servicebay.sources.scratch import materialize
from servicebay.sources.tables import read_table
from servicebay.sources.workspace import Workspace


def _read_labelled_scores(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return scores_with_outcome(read_table(spark, data_dir, "score_log"), *keep)


def risk_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per risk tier using each model's current scores."""
    return risk.risk_tier_counts(
        current_scores(read_table(spark, data_dir, "score_log")), BY_MODEL
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    return metrics.roc_auc(
        metrics.threshold_sweep(
            _read_labelled_scores(spark, data_dir), "outcome", BY_MODEL
        ),
        BY_MODEL,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's ROC curve."""
    return metrics.roc_curve(
        metrics.threshold_sweep(
            _read_labelled_scores(spark, data_dir), "outcome", BY_MODEL
        ),
        BY_MODEL,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model's churn predictions."""
    return metrics.confusion_matrix(
        metrics.confusion_counts(
            _read_labelled_scores(spark, data_dir), "outcome", BY_MODEL
        ),
        BY_MODEL,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, their averages, and overall accuracy."""
    counts = metrics.confusion_counts(
        _read_labelled_scores(spark, data_dir), "outcome", BY_MODEL
    )
    return metrics.classification_report(counts, BY_MODEL)


def approx_monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate ROC AUC per model and month."""
    scores = _read_labelled_scores(spark, data_dir, "scored_at").withColumn(
        "month_start", month_start(utc_date("scored_at"))
    )
    return metrics.approximate_auc(scores, "outcome", [*BY_MODEL, "month_start"])


def calibrate_churn_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Calibrate each model's scores to observed churn rates, and publish the calibration for future scores."""
    counts = materialize(
        metrics.score_counts(
            _read_labelled_scores(spark, data_dir), "outcome", BY_MODEL
        )
    )
    calibration = Workspace.at(spark, output).publish_table(
        "calibration", fit_calibration(counts)
    )
    score_count = (col("positives") + col("negatives")).alias("scores")
    return apply_calibration(
        counts.select("model_name", "churn_probability", score_count, "positives"),
        calibration,
    )
