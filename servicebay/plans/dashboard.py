"""Publish precomputed dashboard tables so that loading a page does not scan the visit table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from servicebay.models.trees import SCORE_COLUMNS, TreeModel, with_churn_scores
from servicebay.operators import insights, overview, risk
from servicebay.operators.customers import (
    customer_profiles,
    get_visit_date_range,
    with_churn_label,
)
from servicebay.operators.relational import create_small_dataframe
from servicebay.operators.segments import (
    customer_listing,
    segment_summary,
    with_value_tiers,
)
from servicebay.operators.tallies import roll_up_to_month, aggregate_visits
from servicebay.plans.evaluation import CHURN_EVALUATION, EVALUATION
from servicebay.plans.preparation import SEGMENTS
from servicebay.schema import TOP_RISK_SCHEMA
from servicebay.session import run_in_parallel
from servicebay.sources import filesystem
from servicebay.sources.csv_files import read_optional_csv
from servicebay.sources.scratch import materialize
from servicebay.sources.workspace import Release, Workspace

DASHBOARD = "dashboard"
CHURN_PAGE = "churn_page"
TOP_RISKS = "top_risks"

PAGES = {
    "overview": (
        "overview_kpis",
        "monthly_volume",
        "top_service_types",
        "rating_distribution",
    ),
    "demand": ("service_type_options", "service_daily_history"),
    "churn": ("score_saved_churn_model", "top_churn_risks"),
    "segments": ("segment_summary", "customer_listing"),
    "insight": ("insight_summary", "kpi_snapshot"),
}


def refresh_dashboard(
    workspace: Workspace, visits: DataFrame, model: TreeModel
) -> Release:
    """Publish all dashboard tables in two scans of the visits: one for customer profiles, one for visit aggregates."""
    profiles = materialize(with_churn_scores(customer_profiles(visits), model))
    scored = with_churn_label(
        profiles, get_visit_date_range(profiles, "first_visit_date", "last_visit_date")
    )
    return publish_pages(workspace, visits, with_value_tiers(scored))


def publish_pages(
    workspace: Workspace,
    visits: DataFrame,
    customers: DataFrame,
    top_risks: DataFrame | None = None,
) -> Release:
    """Publish all dashboard tables atomically, scanning the visits once.

    ``customers`` should be materialized and include churn scores and value tiers. Pass ``top_risks`` to reuse a
    precomputed ``top_risk_list`` for those customers.
    """
    top_risks = risk.top_risk_list(customers) if top_risks is None else top_risks
    daily_agg = materialize(aggregate_visits(visits))
    monthly_agg = materialize(roll_up_to_month(daily_agg))
    service_counts = overview.service_counts(monthly_agg)
    builders = {
        "overview_kpis": lambda: overview.overview_kpis(monthly_agg, customers.count()),
        "monthly_volume": lambda: overview.monthly_volume(monthly_agg),
        "top_service_types": lambda: overview.top_services(service_counts),
        "rating_distribution": lambda: overview.rating_distribution(monthly_agg),
        "service_type_options": lambda: overview.service_options(service_counts),
        "service_daily_history": lambda: overview.service_history(daily_agg),
        "score_saved_churn_model": lambda: customers.select(
            "customer_id", *SCORE_COLUMNS
        ),
        "top_churn_risks": lambda: risk.top_risk_table(customers),
        "segment_summary": lambda: segment_summary(customers),
        "customer_listing": lambda: customer_listing(customers),
        "insight_summary": lambda: insights.insight_summary(
            monthly_agg, customers, top_risks
        ),
        "kpi_snapshot": lambda: insights.kpi_snapshot(monthly_agg, customers),
    }
    with workspace.publish(DASHBOARD) as release:
        run_in_parallel(
            workspace.spark,
            *(
                lambda name=name: release.write(name, builders[name]())
                for name in builders
            ),
        )
    return release


def publish_churn_page(
    workspace: Workspace, features: DataFrame, model: TreeModel
) -> Release:
    """Score the stored customer features and publish ``scores``, ``risk_tier_counts`` and ``top_churn_risks``."""
    with workspace.publish(CHURN_PAGE) as release:
        scores = release.write("scores", with_churn_scores(features, model))
        release.write_all(
            risk_tier_counts=risk.risk_tier_counts(scores),
            top_churn_risks=risk.top_risk_table(scores),
        )
    return release


def describe_churn_page(release: Release) -> DataFrame:
    """Return each customer on the churn page with their risk tier's size and their top-risk rank, if any."""
    detail_cols = (
        "total_spend",
        "total_visits",
        "avg_rating",
        "days_since_last_visit",
        "churned",
        "churn_probability",
    )
    tier_counts = release.read("risk_tier_counts").withColumnRenamed(
        "customers", "tier_customers"
    )
    ranks = release.read("top_churn_risks").select(
        "customer_id", col("place").alias("top_place")
    )
    customers = release.read("scores").join(broadcast(tier_counts), "risk_tier", "left")
    customers = customers.join(broadcast(ranks), "customer_id", "left")
    return customers.select(
        "customer_id", *detail_cols, "risk_tier", "tier_customers", "top_place"
    )


def describe_pages(release: Release) -> DataFrame:
    """Return the dashboard page and row count of each published table."""
    rows = [
        (name, page, release.rows_written(name))
        for page, names in PAGES.items()
        for name in names
    ]
    return create_small_dataframe(
        release.workspace.spark,
        rows,
        "table_name string, page string, row_count bigint",
    )


def load_top_risks(workspace: Workspace, path: str | None = None) -> DataFrame:
    """Read the top-risk CSV at ``path`` (default: the latest published). Return an empty DataFrame if it is missing."""
    if path is None:
        release = workspace.find(EVALUATION, CHURN_EVALUATION, TOP_RISKS)
        path = (
            release.path(TOP_RISKS)
            if release
            else filesystem.join(workspace.root, f"{TOP_RISKS}.csv")
        )
    return read_optional_csv(workspace.spark, path, TOP_RISK_SCHEMA)


def build_insight_from_stored_tables(
    workspace: Workspace, visits: DataFrame, top_risks_path: str | None = None
) -> DataFrame:
    """Build the insight summary from the published segments and the top-risk list, which may not exist yet."""
    segments = workspace.latest(SEGMENTS).read("segments")
    return insights.insight_summary(
        visits, segments, load_top_risks(workspace, top_risks_path)
    )
