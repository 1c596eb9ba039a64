"""Shared query inputs loaded or derived from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from servicebay.models.trees import TreeModel
from servicebay.operators.customers import (
    customer_features,
    customer_profiles,
    customer_totals,
)
from servicebay.operators.segments import with_value_tiers
from servicebay.sources import filesystem
from servicebay.sources.scratch import materialize, get_checkpoint_dir
from servicebay.sources.tables import fingerprint, read_table, table_path
from servicebay.sources.workspace import Workspace


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the visit history table."""
    return read_table(spark, data_dir, "visit_history")


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer features from the visit history."""
    return customer_features(visits(spark, data_dir))


def segments(visits_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Each customer's totals, score and tier, computing only those other profile columns that are named."""
    customers_df = (
        customer_profiles(visits_df) if extra_columns else customer_totals(visits_df)
    )
    return with_value_tiers(
        materialize(
            customers_df.select(
                "customer_id", "total_visits", "total_spend", *extra_columns
            )
        )
    )


def load_pretrained_trees(spark: SparkSession, data_dir: str) -> TreeModel:
    """Load the externally trained churn model."""
    return TreeModel.from_table(read_table(spark, data_dir, "churn_trees"))


def model_workspace(
    spark: SparkSession, data_dir: str, output: str | None
) -> Workspace:
    """Return the workspace that stores models trained on the visit history for reuse across queries and sessions.

    The path includes the visit table's current fingerprint, so a model trained on different data is never loaded.
    """
    visits_fingerprint = fingerprint(spark, table_path(data_dir, "visit_history"))
    return Workspace(
        spark,
        filesystem.join(
            output or get_checkpoint_dir(spark), "servicebay-models", visits_fingerprint
        ),
    )
