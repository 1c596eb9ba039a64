"""Apply the change data capture (CDC) feed of new, corrected and voided job cards.

For each job card, the valid change with the highest ``change_id`` takes precedence, so the result is independent of
timestamps, arrival order and duplicate deliveries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from servicebay.functions.text import column
from servicebay.operators.relational import rows_without_keys


def _rejection_reason() -> Column:
    missing_customer = col("customer_id").isNull()
    missing_date = col("visit_date").isNull()
    return (
        when(col("voided"), None)
        .when(missing_customer & missing_date, "no_customer_or_date")
        .when(missing_customer, "no_customer")
        .when(missing_date, "no_date")
    )


def invalid_changes(changes_df: DataFrame) -> DataFrame:
    """Return the distinct changes that would leave a visit without a customer or date, with the ``reason``."""
    return (
        changes_df.withColumn("reason", _rejection_reason())
        .filter(col("reason").isNotNull())
        .distinct()
    )


def get_latest_changes(changes_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest valid change per ``visit_id``, with its ``change_id``, ``voided`` flag and ``columns``."""
    payload = struct(
        "change_id", "voided", *(name for name in columns if name != "visit_id")
    )
    latest_df = (
        changes_df.filter(_rejection_reason().isNull())
        .groupBy("visit_id")
        .agg(max_by(payload, "change_id").alias("latest"))
    )
    return latest_df.select("visit_id", "latest.*")


def filter_newer_changes(
    latest_df: DataFrame, applied_df: DataFrame, remember: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows from ``get_latest_changes`` that are newer than any change already applied to their visit.

    The previously applied values of the ``remember`` columns are returned in the ``previous`` struct.
    """
    previous_cols = [struct(*remember).alias("previous")] if remember else []
    state_df = applied_df.select(
        "visit_id", col("change_id").alias("applied_id"), *previous_cols
    )
    is_newer = col("applied_id").isNull() | (col("change_id") > col("applied_id"))
    return (
        latest_df.join(state_df, "visit_id", "left").filter(is_newer).drop("applied_id")
    )


def get_active_visits(latest_df: DataFrame) -> DataFrame:
    """Return the non-voided visits from the output of ``get_latest_changes``."""
    return latest_df.filter(~col("voided")).drop("change_id", "voided")


def apply_changes(visits_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Upsert changed visits and delete voided ones, replacing all existing rows for each changed ``visit_id``."""
    unchanged_df = rows_without_keys(visits_df, latest_df, ["visit_id"])
    return unchanged_df.unionByName(
        get_active_visits(latest_df), allowMissingColumns=True
    ).select(*map(column, visits_df.columns))
