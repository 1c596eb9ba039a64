"""Queries that apply the change feed to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from servicebay.plans import refresh, update
from servicebay.queries import inputs
from servicebay.sources.tables import read_table
from servicebay.sources.workspace import Workspace


def _read_visits_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.visits(spark, data_dir), read_table(spark, data_dir, "visit_changes")


def merge_visit_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new, corrected and voided job cards into the stored visits, quarantining invalid changes."""
    return refresh.merge_changes(
        Workspace.at(spark, output), *_read_visits_and_changes(spark, data_dir)
    ).read("visits")


def refresh_demand_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored demand series without re-aggregating all visits."""
    release = refresh.refresh_demand_series(
        Workspace.at(spark, output), *_read_visits_and_changes(spark, data_dir)
    )
    return release.read("demand_series")


def refresh_customer_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored customer features, recomputing profiles only for affected customers."""
    release = refresh.refresh_customer_features(
        Workspace.at(spark, output), *_read_visits_and_changes(spark, data_dir)
    )
    return release.read("customer_features")


def update_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Propagate the changes to features, tiers, scores and the dashboard, then compare initial and current tiers."""
    workspace = Workspace.at(spark, output)
    model = inputs.load_pretrained_trees(spark, data_dir)
    visits, changes = _read_visits_and_changes(spark, data_dir)
    update.initialize_customer_tiers(workspace, visits, model)
    update.apply_changes(workspace, visits, changes, model)
    return update.compare_customer_tiers(workspace)
