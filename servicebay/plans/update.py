"""Propagate a batch of visit changes to all downstream tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from servicebay.models.trees import TreeModel, with_churn_scores
from servicebay.operators.risk import top_risk_list
from servicebay.operators.segments import with_value_tiers
from servicebay.plans import current, dashboard, preparation, refresh
from servicebay.session import run_in_parallel
from servicebay.sources.scratch import materialize
from servicebay.sources.workspace import Workspace

CUSTOMER_SCORES = "customer_scores"
INITIAL_TIERS = "first_standing"


def apply_changes(
    workspace: Workspace,
    visits: DataFrame,
    changes: DataFrame,
    model: TreeModel | None = None,
) -> None:
    """Update the visits, feature tables and segments, plus the scores, top risks and dashboard if a model is given.

    ``visits`` is the base table from before the first batch. Every job publishes atomically and skips changes it
    has already applied, so an interrupted update is safe to rerun.
    """
    jobs = (
        refresh.merge_changes,
        refresh.refresh_demand_series,
        refresh.refresh_customer_features,
    )
    run_in_parallel(
        workspace.spark, *(partial(job, workspace, visits, changes) for job in jobs)
    )
    segments = preparation.segment(
        workspace, current.customer_features(workspace)
    ).read("segments")
    if model:
        scored = workspace.publish_table(
            CUSTOMER_SCORES, with_churn_scores(segments, model)
        )
        top_risks = materialize(top_risk_list(scored))
        workspace.publish_table(dashboard.TOP_RISKS, top_risks, csv=True)
        dashboard.publish_pages(workspace, current.visits(workspace), scored, top_risks)


def initialize_customer_tiers(
    workspace: Workspace, visits: DataFrame, model: TreeModel
) -> DataFrame:
    """Build any missing feature tables from the base visits; publish and return the initial value and risk tiers."""
    if not workspace.find(refresh.DEMAND_REFRESH):
        refresh.initialize_demand_series(workspace, visits)
    release = workspace.find(
        refresh.CUSTOMER_REFRESH
    ) or refresh.initialize_customer_features(workspace, visits)
    initial_tiers = with_churn_scores(
        with_value_tiers(release.read(refresh.INITIAL_FEATURES)), model
    )
    return workspace.publish_table(
        INITIAL_TIERS, initial_tiers.select("customer_id", "ltv_tier", "risk_tier")
    )


def compare_customer_tiers(workspace: Workspace) -> DataFrame:
    """Return each customer's latest value and risk metrics joined with their initial tiers."""
    metric_cols = (
        "total_visits",
        "total_spend",
        "churned",
        "ltv_score",
        "ltv_tier",
        "churn_probability",
        "risk_tier",
    )
    latest_scores = (
        workspace.latest(CUSTOMER_SCORES)
        .read(CUSTOMER_SCORES)
        .select("customer_id", *metric_cols)
    )
    initial_tier_cols = (
        col(name).alias(f"earlier_{name}") for name in ("ltv_tier", "risk_tier")
    )
    initial_tiers = (
        workspace.latest(INITIAL_TIERS)
        .read(INITIAL_TIERS)
        .select("customer_id", *initial_tier_cols)
    )
    return latest_scores.join(initial_tiers, "customer_id", "full")
