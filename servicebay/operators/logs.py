"""Queries over the churn score and demand forecast logs written by external tools.

Both logs contain duplicate and late-arriving records, so the latest is chosen by issue time, then record ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from servicebay.functions.numeric import known
from servicebay.functions.tiers import risk_tier
from servicebay.operators.customers import in_date_range, get_visit_date_range
from servicebay.operators.demand import BY_WORKSHOP_AND_SERVICE, daily_counts
from servicebay.operators.metrics import clip

BY_MODEL = ("model_name",)


def _is_valid_probability() -> Column:
    return col("churn_probability").between(0, 1)


def scores_with_outcome(score_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated valid scores with a known ``outcome`` (cast to 0 or 1), including any ``extra_cols``."""
    labeled_scores = score_log.filter(
        _is_valid_probability() & col("outcome").isNotNull()
    )
    return labeled_scores.select(
        "score_id",
        "model_name",
        "churn_probability",
        col("outcome").cast("int"),
        *extra_cols,
    ).distinct()


def current_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest valid score per model and customer, or nulls if none is valid. Supports streaming."""
    latest_score = F.max(
        when(
            _is_valid_probability(),
            struct("scored_at", "score_id", "churn_probability"),
        )
    )
    return (
        score_log.groupBy("model_name", "customer_id")
        .agg(latest_score.alias("latest"))
        .select(
            "model_name",
            "customer_id",
            "latest.score_id",
            "latest.scored_at",
            "latest.churn_probability",
        )
        .withColumn("risk_tier", risk_tier(col("churn_probability")))
    )


def forecast_vs_actual(forecast_log: DataFrame, visits: DataFrame) -> DataFrame:
    """Join each model's latest forecast per series and day to the actual count, within the visit date range."""
    join_keys = [*BY_WORKSHOP_AND_SERVICE, "target_date"]
    valid_forecasts = forecast_log.dropna(subset=list(BY_WORKSHOP_AND_SERVICE)).filter(
        known("predicted").isNotNull()
    )
    latest_forecasts = (
        valid_forecasts.filter(
            in_date_range("target_date", get_visit_date_range(visits))
        )
        .groupBy("model_name", *join_keys)
        .agg(
            F.max(struct("issued_at", "forecast_id", "predicted"))["predicted"].alias(
                "predicted"
            )
        )
    )
    visits_in_range = visits.filter(
        in_date_range(
            "visit_date",
            get_visit_date_range(forecast_log, "target_date", "target_date"),
        )
    )
    actuals = daily_counts(visits_in_range, BY_WORKSHOP_AND_SERVICE).withColumnRenamed(
        "visit_date", "target_date"
    )
    return latest_forecasts.join(actuals, join_keys, "left").select(
        "model_name",
        *join_keys,
        "predicted",
        clip(col("predicted")).alias("clipped"),
        coalesce("service_count", lit(0)).alias("actual"),
    )
