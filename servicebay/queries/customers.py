"""Queries that profile customers and segment them by value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from servicebay.models import clusters
from servicebay.operators import customers, segments
from servicebay.plans import preparation
from servicebay.queries import inputs
from servicebay.sources.scratch import materialize
from servicebay.sources.workspace import Workspace


def customer_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each customer's visit, spend and satisfaction features, labelling inactive customers as churned."""
    return Workspace.at(spark, output).publish_table(
        "customer_features", inputs.features(spark, data_dir)
    )


def customer_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish point-in-time snapshots of the customer features for each past quarter end."""
    return preparation.backfill_snapshots(
        Workspace.at(spark, output), inputs.visits(spark, data_dir)
    ).read("snapshots")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first visit."""
    return customers.cohort_retention(inputs.visits(spark, data_dir))


def segment_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each customer's lifetime-value score and tier."""
    release = preparation.segment(
        Workspace.at(spark, output), customer_features(spark, data_dir, output)
    )
    columns = (
        "customer_id",
        "total_visits",
        "total_spend",
        "spend_rank",
        "visit_rank",
        "ltv_score",
        "ltv_tier",
    )
    return release.read("segments").select(*columns)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, average service cost, revenue, average visits and revenue share by value tier."""
    return segments.segment_summary(
        inputs.segments(inputs.visits(spark, data_dir), "avg_service_cost")
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share of the top 20% of customers by lifetime-value score."""
    return segments.revenue_concentration(
        inputs.segments(inputs.visits(spark, data_dir))
    )


def customer_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend, with their visit count, tenure and value tier."""
    return segments.customer_listing(
        inputs.segments(
            inputs.visits(spark, data_dir), "avg_service_cost", "tenure_days"
        )
    )


def spend_visits_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of each value tier that is small enough to plot."""
    return segments.sample_by_tier(inputs.segments(inputs.visits(spark, data_dir)))


def workshop_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer lifetime-value scores and tiers within each workshop."""
    workshop_visits_df = inputs.visits(spark, data_dir).filter(
        col("workshop_location").isNotNull()
    )
    totals_df = materialize(
        customers.customer_totals(workshop_visits_df, "workshop_location")
    )
    return segments.with_value_tiers(totals_df, ["workshop_location"]).drop(
        "spend_rank", "visit_rank"
    )


def approx_ltv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's lifetime-value score and tier from quantile sketches."""
    return segments.with_approximate_value_tiers(
        materialize(customers.customer_totals(inputs.visits(spark, data_dir)))
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between value tiers over the last year."""
    return segments.tier_migration(inputs.visits(spark, data_dir))


def customer_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster customers by recency, visits and spend with k-means, and publish the assignments and centroids."""
    features_df = materialize(
        inputs.features(spark, data_dir).select(
            "customer_id", *clusters.COORDINATES.values()
        )
    )
    with Workspace.at(spark, output).publish("clusters") as release:
        assignments_df = release.write(
            "members", clusters.cluster_customers(features_df)
        )
        release.report("centres", clusters.cluster_centres(assignments_df))
    return assignments_df
