"""Streaming churn risk per customer.

Both jobs are streaming aggregations: Spark pre-aggregates each batch before the shuffle, keeps one small state
row per key, and emits only the keys that the batch updated. State must never expire, so there is no watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from servicebay.models.trees import TreeModel, with_churn_scores
from servicebay.operators.buckets import bucket_filter, rebalance_by_bucket, with_bucket
from servicebay.operators.customers import PROFILE_SOURCE_COLUMNS, customer_profiles
from servicebay.operators.logs import current_scores
from servicebay.schema import SCORE_LOG_SCHEMA, VISIT_SCHEMA, subset_schema
from servicebay.sources.scratch import materialize
from servicebay.sources.workspace import Release, Workspace
from servicebay.streaming.sinks import publish_batches

RISK_STREAM = "customer_risk_stream"
SCORE_STREAM = "current_scores_stream"

RISK_INPUT_SCHEMA = subset_schema(VISIT_SCHEMA, PROFILE_SOURCE_COLUMNS)
SCORE_INPUT_SCHEMA = subset_schema(
    SCORE_LOG_SCHEMA,
    ("score_id", "model_name", "scored_at", "customer_id", "churn_probability"),
)


def start_customer_risk(
    workspace: Workspace,
    visits: DataFrame,
    model: TreeModel,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the stream that maintains ``customer_risk``: each customer's profile, rescored on every new visit."""
    scored_df = with_churn_scores(customer_profiles(visits), model).drop(
        "log_odds", "predicted_class"
    )

    def upsert_batch(release: Release, batch_df: DataFrame) -> None:
        release.upsert("customer_risk", batch_df, ["customer_id"])

    return publish_batches(scored_df, workspace, RISK_STREAM, upsert_batch, interval)


def start_current_scores(
    workspace: Workspace,
    scores: DataFrame,
    customers: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the stream that maintains ``current_scores``: the latest score per model and customer, with total spend.

    Spend comes from ``customers`` and is bucketed once at startup, so a batch reads only its customers' buckets.
    """
    spend_df = materialize(
        rebalance_by_bucket(
            with_bucket(customers.select("customer_id", "total_spend"), "customer_id")
        )
    )

    def upsert_batch(release: Release, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df.filter(col("score_id").isNotNull()))
        enriched_df = batch_df.join(
            spend_df.filter(bucket_filter(batch_df, "customer_id")),
            "customer_id",
            "left",
        )
        release.upsert(
            "current_scores",
            enriched_df.select(*batch_df.columns, "total_spend"),
            ["model_name", "customer_id"],
        )

    return publish_batches(
        current_scores(scores), workspace, SCORE_STREAM, upsert_batch, interval
    )
