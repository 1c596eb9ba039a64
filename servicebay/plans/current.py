"""Read the latest version of each stage table, whether from a full build or an incremental update."""

from pyspark.sql import DataFrame

from servicebay.plans.preparation import CLEAN, FEATURES
from servicebay.plans.refresh import CUSTOMER_REFRESH, DEMAND_REFRESH, MERGE
from servicebay.sources.workspace import Workspace


def visits(workspace: Workspace) -> DataFrame:
    """Read visits from the latest clean or merge release."""
    return workspace.latest(CLEAN, MERGE).read("visits")


def demand_series(workspace: Workspace) -> DataFrame:
    """Read the demand series from the latest feature build or demand refresh."""
    return workspace.latest(FEATURES, DEMAND_REFRESH).read("demand_series")


def customer_features(workspace: Workspace) -> DataFrame:
    """Read customer features from the latest feature build or customer refresh."""
    return (
        workspace.latest(FEATURES, CUSTOMER_REFRESH)
        .read("customer_features")
        .drop("was_churned")
    )
