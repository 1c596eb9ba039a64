"""Evaluation metrics for any table of predictions, per group or overall.

The classification metrics read ``label_col`` (0 or 1) and ``churn_probability``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from servicebay.functions.numeric import evenly_spaced_fractions, percentage
from servicebay.functions.tiers import predicted_class
from servicebay.operators.ranking import with_running_totals

# Sentinel threshold for the ROC curve's origin, greater than any probability.
ORIGIN_THRESHOLD = 2.0

# The approximate AUC compares this many quantiles per class, each with rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_POINTS = 500
_SKETCH_ACCURACY = 5000


def clip(predicted: Column) -> Column:
    """Clip negative predicted counts to zero, preserving nulls."""
    return when(predicted < 0, 0.0).otherwise(predicted)


def compute_forecast_errors(
    predictions: DataFrame, actual_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE and MAE for raw and clipped ``predicted`` values and compare with a mean-count baseline.

    ``baseline_mae`` uses the floor of the mean and ``mean_baseline_mae`` uses the mean itself.
    Rows are pre-aggregated by distinct actual count, so the baselines need no second pass. A group with
    v visits has fewer than sqrt(2v) such rows.
    """
    actual = col(actual_col)
    row_count = col("rows")
    error = col("predicted") - actual
    clipped_error = clip(col("predicted")) - actual
    group_window = Window.partitionBy(*group_cols)
    errors_by_actual = (
        predictions.groupBy(*group_cols, actual_col)
        .agg(
            count("*").alias("rows"),
            F.sum(error * error).alias("squared"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(clipped_error * clipped_error).alias("clipped_squared"),
            F.sum(F.abs(clipped_error)).alias("clipped_absolute"),
        )
        .withColumn(
            "mean_count",
            F.sum(actual * row_count).over(group_window)
            / F.sum(row_count).over(group_window),
        )
    )

    def mean_error(error_sum: Column | str) -> Column:
        return F.sum(error_sum) / F.sum(row_count)

    errors = errors_by_actual.groupBy(*group_cols).agg(
        coalesce(F.sum(row_count), lit(0)).alias("forecasts"),
        sqrt(mean_error("squared")).alias("rmse"),
        mean_error("absolute").alias("mae"),
        sqrt(mean_error("clipped_squared")).alias("clipped_rmse"),
        mean_error("clipped_absolute").alias("clipped_mae"),
        mean_error(F.abs(actual - floor("mean_count")) * row_count).alias(
            "baseline_mae"
        ),
        mean_error(F.abs(actual - col("mean_count")) * row_count).alias(
            "mean_baseline_mae"
        ),
    )
    mae_reduction = col("baseline_mae") - col("clipped_mae")
    return errors.withColumn(
        "improvement_pct", percentage(mae_reduction, col("baseline_mae"))
    )


def _class_counts(label_col: str) -> list[Column]:
    return [
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    ]


def score_counts(
    scores: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each distinct probability."""
    return scores.groupBy(*group_cols, "churn_probability").agg(
        *_class_counts(label_col)
    )


def threshold_sweep(
    scores: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute running totals of ``score_counts`` by descending probability, for ``roc_auc`` and ``roc_curve``."""
    counts = score_counts(scores, label_col, group_cols)
    return with_running_totals(
        counts, [desc("churn_probability")], ["positives", "negatives"], group_cols
    )


def _area_under_curve() -> Column:
    """Compute AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    concordant_pairs = F.sum(
        col("negatives") * (col("positives_running") - col("positives") / 2)
    )
    return try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def roc_auc(sweep: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact area under the ROC curve, or null if either class is absent."""
    class_totals = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("positives", "negatives")
    )
    return sweep.groupBy(*group_cols).agg(
        *class_totals, _area_under_curve().alias("auc")
    )


def roc_curve(sweep: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the ROC curve as the origin plus one point per distinct probability."""

    def build_point(threshold: Column, tp: Column, fp: Column) -> Column:
        return struct(
            threshold.alias("threshold"),
            tp.alias("true_positives"),
            fp.alias("false_positives"),
        )

    current_point = build_point(
        col("churn_probability"), col("positives_running"), col("negatives_running")
    )
    origin = build_point(lit(ORIGIN_THRESHOLD), lit(0), lit(0))
    is_top_score = col("positives_running") + col("negatives_running") == col(
        "positives"
    ) + col("negatives")
    points = when(is_top_score, array(origin, current_point)).otherwise(
        array(current_point)
    )
    rates = {
        "tpr": try_divide("true_positives", "positives_total"),
        "fpr": try_divide("false_positives", "negatives_total"),
    }
    total_cols = ("positives_total", "negatives_total")
    return (
        sweep.select(*group_cols, *total_cols, inline(points))
        .withColumns(rates)
        .drop(*total_cols)
    )


def approximate_auc(
    scores: DataFrame, label_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Estimate ROC AUC to within 0.003, using one quantile sketch per class instead of a full sort.

    Each class is approximated by evenly spaced quantiles of its scores. The sketch error is in rank, not
    value, so the bound also holds for tightly clustered scores.
    """
    fractions = evenly_spaced_fractions(_SKETCH_POINTS)
    sketches = scores.groupBy(*group_cols, label_col).agg(
        count("*").alias("scores"),
        percentile_approx("churn_probability", fractions, _SKETCH_ACCURACY).alias(
            "quantiles"
        ),
    )
    class_sizes = {
        label: F.max(when(col(label_col) == label, col("scores")).otherwise(0))
        for label in (0, 1)
    }
    descending_window = Window.partitionBy(*group_cols).orderBy(desc("quantile"))
    return (
        sketches.withColumn("quantile", explode("quantiles"))
        .groupBy(*group_cols, "quantile")
        .agg(
            *_class_counts(label_col),
            class_sizes[1].alias("all_positives"),
            class_sizes[0].alias("all_negatives")
        )
        .withColumn("positives_running", F.sum("positives").over(descending_window))
        .groupBy(*group_cols)
        .agg(F.max("all_positives"), F.max("all_negatives"), _area_under_curve())
        .toDF(*group_cols, "positives", "negatives", "approx_auc")
    )


# Column name for each confusion matrix cell, keyed by (actual, predicted) class.
CONFUSION_COLUMNS = {
    (0, 0): "true_negatives",
    (0, 1): "false_positives",
    (1, 0): "false_negatives",
    (1, 1): "true_positives",
}


def confusion_counts(
    scores: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the four ``CONFUSION_COLUMNS`` per group, for ``confusion_matrix`` and ``classification_report``."""
    prediction = predicted_class(col("churn_probability"))
    counts = (
        count_if((col(label_col) == actual) & (prediction == predicted)).alias(name)
        for (actual, predicted), name in CONFUSION_COLUMNS.items()
    )
    return scores.groupBy(*group_cols).agg(*counts)


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``confusion_counts`` into four rows per group, one per actual and predicted class."""
    cells = (
        struct(*map(lit, classes), col(name).alias("scores"))
        for classes, name in CONFUSION_COLUMNS.items()
    )
    return counts.select(
        *group_cols,
        inline(array(*cells)).alias("actual_class", "predicted_class", "scores")
    )


def classification_report(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus accuracy and macro and weighted averages."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    def build_row(name: str, metrics: Sequence[Column], support: Column) -> Column:
        metric_names = ("precision_score", "recall_score", "f1_score")
        metric_cols = (
            metric.alias(metric_name)
            for metric, metric_name in zip(metrics, metric_names, strict=True)
        )
        return struct(
            lit(name).alias("report_line"), *metric_cols, support.alias("support")
        )

    matrix = {classes: col(name) for classes, name in CONFUSION_COLUMNS.items()}
    class_support = [matrix[actual, 0] + matrix[actual, 1] for actual in (0, 1)]
    pred_counts = [matrix[0, predicted] + matrix[1, predicted] for predicted in (0, 1)]
    total_support = class_support[0] + class_support[1]
    retained_metrics, churned_metrics = (
        (
            safe_divide(matrix[c, c], pred_counts[c]),
            safe_divide(matrix[c, c], class_support[c]),
            safe_divide(2 * matrix[c, c], pred_counts[c] + class_support[c]),
        )
        for c in (0, 1)
    )
    metric_pairs = list(zip(retained_metrics, churned_metrics, strict=True))
    report_rows = (
        build_row("0", retained_metrics, class_support[0]),
        build_row("1", churned_metrics, class_support[1]),
        build_row(
            "accuracy",
            [safe_divide(matrix[0, 0] + matrix[1, 1], total_support)] * 3,
            total_support,
        ),
        build_row("macro avg", [(a + b) / 2 for a, b in metric_pairs], total_support),
        build_row(
            "weighted avg",
            [
                safe_divide(a * class_support[0] + b * class_support[1], total_support)
                for a, b in metric_pairs
            ],
            total_support,
        ),
    )
    return counts.select(*group_cols, inline(array(*report_rows)))
