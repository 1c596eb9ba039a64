"""Queries that run pipeline stages or the full pipeline and summarize the published outputs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from servicebay.models.boosting import BoostingParams
from servicebay.plans import evaluation, preparation, training
from servicebay.plans.workflow import StageFailedError, Workflow, describe_run
from servicebay.queries import inputs
from servicebay.session import run_in_parallel
from servicebay.sources.tables import table_path
from servicebay.sources.workspace import Workspace


def build_feature_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish both feature tables, and report their sizes and the churn rate."""
    release = preparation.build_features(
        Workspace.at(spark, output), inputs.visits(spark, data_dir)
    )
    return preparation.describe_features(release)


def evaluation_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all demand, churn and segment reports for the stored visits, training any model not yet saved."""
    workspace = Workspace.at(spark, output)
    model_workspace = inputs.model_workspace(spark, data_dir, output)
    features = preparation.build_features(workspace, inputs.visits(spark, data_dir))
    series = features.read("demand_series")
    customers = features.read("customer_features")
    run_in_parallel(
        spark,
        lambda: preparation.segment(workspace, customers),
        lambda: model_workspace.find(training.DEMAND_MODEL)
        or training.train_demand(model_workspace, series),
        lambda: model_workspace.find(training.CHURN_MODEL)
        or training.train_churn(model_workspace, customers),
    )
    return evaluation.summarize_evaluation(
        evaluation.evaluate(workspace, model_workspace)
    )


def full_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    **boosting: BoostingParams,
) -> DataFrame:
    """Run every stage from the raw export to the evaluation reports, and summarize the outputs."""
    workspace = Workspace.at(spark, output)
    Workflow(workspace, table_path(data_dir, "raw_visits"), **boosting).run()
    return describe_run(workspace)


def restart_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a failure between the two feature table writes, resume the run, and return its segments."""

    def interrupt_feature_stage(job: str, table: str) -> None:
        if job == preparation.FEATURES:
            raise InterruptedError(f"stopped after writing {table}")

    workspace = Workspace.at(spark, output)
    raw_path = table_path(data_dir, "raw_visits")
    try:
        Workflow(
            replace(workspace, after_write=interrupt_feature_stage), raw_path
        ).build_tables()
    except StageFailedError as error:
        if not isinstance(error.__cause__, InterruptedError):
            raise
    _, segments = Workflow(workspace, raw_path, resume=True).build_tables()
    columns = (
        "total_visits",
        "total_spend",
        "days_since_last_visit",
        "churned",
        "ltv_score",
        "ltv_tier",
    )
    return segments.read("segments").select("customer_id", *columns)
