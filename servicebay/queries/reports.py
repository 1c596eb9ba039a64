"""Queries for the dashboard's overview, demand and insight pages, and their breakdowns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from servicebay.models.trees import with_churn_scores
from servicebay.operators import insights, overview, scorecards
from servicebay.operators.customers import customer_profiles
from servicebay.operators.risk import top_risk_list
from servicebay.operators.segments import with_value_tiers
from servicebay.operators.tallies import aggregate_visits
from servicebay.plans import dashboard, preparation
from servicebay.queries import inputs
from servicebay.session import run_in_parallel
from servicebay.sources.scratch import materialize
from servicebay.sources.workspace import Workspace


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service count, customer count, mean cost and mean rating."""
    return overview.overview_kpis(inputs.visits(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per month."""
    return overview.monthly_volume(inputs.visits(spark, data_dir))


def top_service_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 service types by visit count."""
    return overview.top_services(
        overview.service_counts(inputs.visits(spark, data_dir))
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per rating."""
    return overview.rating_distribution(inputs.visits(spark, data_dir))


def service_type_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted service types with display labels."""
    return overview.service_options(
        overview.service_counts(inputs.visits(spark, data_dir))
    )


def service_daily_history(
    spark: SparkSession, data_dir: str, service_type: str | None = None
) -> DataFrame:
    """Return recorded daily visit counts per service type, optionally filtered to a single type."""
    return overview.service_history(inputs.visits(spark, data_dir), service_type)


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-value customer count, revenue per customer and return-visit rate."""
    visits_df = inputs.visits(spark, data_dir)
    return insights.kpi_snapshot(visits_df, inputs.segments(visits_df))


def insight_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the value tiers and the top-risk list, and summarise their key metrics in five sentences."""
    workspace = Workspace.at(spark, output)
    visits_df = inputs.visits(spark, data_dir)
    profiles_df = materialize(customer_profiles(visits_df))
    top_risks_df = top_risk_list(
        with_churn_scores(profiles_df, inputs.load_pretrained_trees(spark, data_dir))
    )
    summary_inputs = run_in_parallel(
        spark,
        lambda: materialize(aggregate_visits(visits_df)),
        lambda: workspace.publish_table("value_tiers", with_value_tiers(profiles_df)),
        lambda: workspace.publish_table(dashboard.TOP_RISKS, top_risks_df, csv=True),
    )
    return insights.insight_summary(*summary_inputs)


def insight_from_stored_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the insight summary from stored tables only, both before and after the top-risk list is written."""
    workspace = Workspace.at(spark, output)
    visits_df = inputs.visits(spark, data_dir)
    segments_df = preparation.segment(
        workspace, materialize(inputs.features(spark, data_dir))
    ).read("segments")
    visit_aggregates_df = materialize(aggregate_visits(visits_df))

    def build_insight(risk_list_status: str, path: str) -> DataFrame:
        customer_count_col = (
            lit(dashboard.load_top_risks(workspace, path).count())
            .cast("long")
            .alias("listed_customers")
        )
        return dashboard.build_insight_from_stored_tables(
            workspace, visit_aggregates_df, path
        ).select(lit(risk_list_status).alias("risk_list"), customer_count_col, "*")

    with workspace.publish(dashboard.TOP_RISKS) as release:
        before_write_df = build_insight("absent", release.path(dashboard.TOP_RISKS))
        top_risks_df = top_risk_list(
            with_churn_scores(
                segments_df, inputs.load_pretrained_trees(spark, data_dir)
            )
        )
        release.write(dashboard.TOP_RISKS, top_risks_df, csv=True)
    return before_write_df.unionByName(
        build_insight("present", release.path(dashboard.TOP_RISKS))
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the twelve dashboard tables and return a listing of them."""
    visits_df = inputs.visits(spark, data_dir)
    model = inputs.load_pretrained_trees(spark, data_dir)
    return dashboard.describe_pages(
        dashboard.refresh_dashboard(Workspace.at(spark, output), visits_df, model)
    )


def workshop_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview KPIs and most frequent service type per workshop and month, with subtotals."""
    return scorecards.workshop_scorecard(inputs.visits(spark, data_dir))


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, customers, revenue, rating and wait time for each category value."""
    return scorecards.category_breakdown(inputs.visits(spark, data_dir))


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a distinct-customer sketch per workshop and month, and estimate subtotals using only the sketches."""
    sketches_df = scorecards.customer_sketches(inputs.visits(spark, data_dir))
    return scorecards.estimate_customers(
        Workspace.at(spark, output).publish_table("customer_sketches", sketches_df)
    )
