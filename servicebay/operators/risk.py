"""Outreach lists and counts for customers scored with a ``churn_probability`` and a ``risk_tier``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc

from servicebay.functions.numeric import round_half_even, total
from servicebay.functions.tiers import RISK_TIERS, VALUE_TIERS
from servicebay.operators.ranking import top_k
from servicebay.operators.relational import build_label_grid
from servicebay.schema import TOP_RISK_SCHEMA

# Default number of customers in each top-risk report.
TOP_RISK_LIST_SIZE = 10
TOP_RISK_TABLE_SIZE = 15


def _top_k_by_risk(
    scored: DataFrame,
    size: int,
    detail_columns: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    candidates = scored.select(*groups, "customer_id", *detail_columns)
    return top_k(candidates, size, [desc("churn_probability"), "customer_id"], groups)


def top_risk_list(scored: DataFrame, size: int = TOP_RISK_LIST_SIZE) -> DataFrame:
    """Return the top customers by descending churn probability, for the outreach team."""
    return _top_k_by_risk(scored, size, TOP_RISK_SCHEMA.names[1:]).drop("place")


def top_risk_table(scored: DataFrame, size: int = TOP_RISK_TABLE_SIZE) -> DataFrame:
    """Return the customers most likely to churn, with rank and recency, rounded for display."""
    detail_columns = (
        "total_spend",
        "total_visits",
        "avg_rating",
        "days_since_last_visit",
        "churn_probability",
    )
    rounded = {
        name: round_half_even(col(name), 3)
        for name in ("total_spend", "avg_rating", "churn_probability")
    }
    return (
        _top_k_by_risk(scored, size, detail_columns)
        .select("customer_id", "place", *detail_columns)
        .withColumns(rounded)
    )


def outreach_lists(
    scored: DataFrame, home_workshops: DataFrame, size: int = TOP_RISK_LIST_SIZE
) -> DataFrame:
    """Return the customers most likely to churn for each home workshop."""
    detail_columns = (
        "churn_probability",
        "risk_tier",
        "total_spend",
        "days_since_last_visit",
    )
    ranked = _top_k_by_risk(
        scored.join(home_workshops, "customer_id"),
        size,
        detail_columns,
        ["workshop_location"],
    )
    return ranked.select("workshop_location", "place", "customer_id", *detail_columns)


def risk_tier_counts(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count customers per group and risk tier, including empty tiers."""
    counts = scored.groupBy(*groups).agg(
        *(count_if(col("risk_tier") == tier).alias(tier) for tier in RISK_TIERS)
    )
    return counts.unpivot(list(groups), list(RISK_TIERS), "risk_tier", "customers")


def value_risk_matrix(scored_segments: DataFrame) -> DataFrame:
    """Compute customer count, spend and expected spend at risk for all nine value and risk tier combinations."""
    tier_columns = ["ltv_tier", "risk_tier"]
    tier_metrics = scored_segments.groupBy(*tier_columns).agg(
        count("*").alias("customers"),
        total("total_spend").alias("total_spend"),
        total(col("total_spend") * col("churn_probability")).alias(
            "expected_spend_at_risk"
        ),
    )
    grid = build_label_grid(
        scored_segments.sparkSession, ltv_tier=VALUE_TIERS, risk_tier=RISK_TIERS
    )
    return grid.join(tier_metrics, tier_columns, "left").fillna(0)
