"""Queries that backfill a streaming job from a stored table and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from servicebay.operators.cleaning import compute_fill_values
from servicebay.operators.customers import customer_totals
from servicebay.queries import inputs
from servicebay.schema import RAW_VISIT_SCHEMA, UPLOAD_SCHEMA, VISIT_SCHEMA
from servicebay.sources.tables import table_path
from servicebay.sources.workspace import Workspace
from servicebay.streaming import activity, risk, visits
from servicebay.streaming.sinks import get_append_table_path, await_all
from servicebay.streaming.sources import replay_table


def stream_visit_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the upload stream and summarize each file. A re-uploaded file replaces its previous version."""
    workspace = Workspace.at(spark, output)
    job = visits.UPLOAD_STREAM
    file_stream = replay_table(
        workspace, job, table_path(data_dir, "visit_files"), UPLOAD_SCHEMA
    )
    visits.start_loading_uploads(workspace, file_stream).awaitTermination()
    return workspace.latest(job).read("file_summary")


def stream_clean_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw visit stream, imputing missing values with the medians of the stored visits."""
    workspace = Workspace.at(spark, output)
    job = visits.CLEANING_STREAM
    medians = compute_fill_values(inputs.visits(spark, data_dir))
    raw_stream = replay_table(
        workspace, job, table_path(data_dir, "raw_visits"), RAW_VISIT_SCHEMA
    )
    await_all(visits.start_cleaning(workspace, raw_stream, medians))
    return spark.read.schema(VISIT_SCHEMA).parquet(
        get_append_table_path(workspace, job, "visits")
    )


def stream_daily_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update visit counts and revenue per day and service type from the change feed."""
    workspace = Workspace.at(spark, output)
    job = activity.DAILY_STREAM
    change_stream = replay_table(
        workspace,
        job,
        table_path(data_dir, "visit_changes"),
        activity.DAILY_INPUT_SCHEMA,
    )
    activity.start_daily_demand(workspace, change_stream).awaitTermination()
    return workspace.latest(job).read("daily_demand")


def stream_monthly_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the monthly overview metrics from the visit stream."""
    workspace = Workspace.at(spark, output)
    job = activity.MONTHLY_STREAM
    visit_stream = replay_table(
        workspace,
        job,
        table_path(data_dir, "visit_history"),
        activity.MONTHLY_INPUT_SCHEMA,
    )
    activity.start_monthly_overview(workspace, visit_stream).awaitTermination()
    overview = workspace.latest(job).read("monthly_overview")
    return overview.select(
        "month_start",
        "visits",
        "customers",
        "revenue",
        "avg_service_cost",
        "avg_rating",
    )


def stream_customer_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each customer's profile and churn risk from the visit stream."""
    workspace = Workspace.at(spark, output)
    job = risk.RISK_STREAM
    visit_stream = replay_table(
        workspace, job, table_path(data_dir, "visit_history"), risk.RISK_INPUT_SCHEMA
    )
    risk.start_customer_risk(
        workspace, visit_stream, inputs.load_pretrained_trees(spark, data_dir)
    ).awaitTermination()
    return workspace.latest(job).read("customer_risk")


def stream_current_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest score per model and customer, enriched with the customer's historical spend."""
    workspace = Workspace.at(spark, output)
    job = risk.SCORE_STREAM
    customers = customer_totals(inputs.visits(spark, data_dir))
    score_stream = replay_table(
        workspace, job, table_path(data_dir, "score_log"), risk.SCORE_INPUT_SCHEMA
    )
    risk.start_current_scores(workspace, score_stream, customers).awaitTermination()
    return workspace.latest(job).read("current_scores")
