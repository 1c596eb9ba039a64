"""Streaming daily and monthly metrics. Late visits and changes are always counted, so there is no watermark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from servicebay.functions.calendar import month_start
from servicebay.functions.numeric import merged_mean, merged_total, sum_and_count, total
from servicebay.operators.buckets import bucket_filter
from servicebay.operators.changes import (
    get_latest_changes,
    get_active_visits,
    filter_newer_changes,
)
from servicebay.operators.relational import rows_with_keys
from servicebay.schema import CHANGE_SCHEMA, VISIT_SCHEMA, subset_schema
from servicebay.sources.workspace import Release, Workspace
from servicebay.streaming.sinks import publish_batches

DAILY_STREAM = "daily_demand_stream"
MONTHLY_STREAM = "monthly_overview_stream"

_DAILY_DEMAND_KEY = ["visit_date", "service_type"]
_JOB_CARD_COLUMNS = (*_DAILY_DEMAND_KEY, "service_cost")

DAILY_INPUT_SCHEMA = subset_schema(
    CHANGE_SCHEMA,
    ("change_id", "visit_id", "voided", "customer_id", *_JOB_CARD_COLUMNS),
)
MONTHLY_INPUT_SCHEMA = subset_schema(
    VISIT_SCHEMA, ("customer_id", "visit_date", "service_cost", "rating")
)


def _update_daily_demand(release: Release, batch: DataFrame) -> None:
    """Recompute demand for the old and new dates of changed job cards. Subtracting would accumulate rounding errors.

    Job cards are stored twice, bucketed by ``visit_id`` and by ``visit_date``, so a batch reads only affected buckets.
    """
    latest_df = get_latest_changes(batch, _JOB_CARD_COLUMNS)
    existing_df = (
        release.read_buckets("cards", bucket_filter(batch, "visit_id"))
        if "cards" in release
        else latest_df.limit(0)
    )
    changed_df = release.upsert_bucketed(
        "cards",
        filter_newer_changes(latest_df, existing_df, remember=_DAILY_DEMAND_KEY),
        ["visit_id"],
    )
    previous_keys_df = changed_df.select("previous.*", "visit_id").dropna()
    active_df = (
        get_active_visits(changed_df).drop("previous").dropna(subset=_DAILY_DEMAND_KEY)
    )
    release.upsert_bucketed(
        "cards_by_day", active_df, ["visit_date", "visit_id"], deleted=previous_keys_df
    )

    affected_keys_df = (
        previous_keys_df.select(*_DAILY_DEMAND_KEY)
        .union(active_df.select(*_DAILY_DEMAND_KEY))
        .distinct()
    )
    candidates_df = release.read_buckets(
        "cards_by_day", bucket_filter(affected_keys_df, "visit_date")
    )
    daily_groups = rows_with_keys(
        candidates_df, affected_keys_df, _DAILY_DEMAND_KEY
    ).groupBy(*_DAILY_DEMAND_KEY)
    demand_df = daily_groups.agg(
        count("*").alias("visits"), total("service_cost").alias("revenue")
    )
    release.upsert(
        "daily_demand", demand_df, _DAILY_DEMAND_KEY, deleted=affected_keys_df
    )


def start_daily_demand(
    workspace: Workspace, changes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start the stream that maintains ``daily_demand``: active job cards and revenue per day and service type."""
    return publish_batches(
        changes, workspace, DAILY_STREAM, _update_daily_demand, interval
    )


def _monthly_increments(visits: DataFrame) -> DataFrame:
    """Emit a row per visit, plus a customer increment the first time a customer is seen in a month.

    ``dropDuplicates`` would shuffle all rows of a hot key to one task, whereas an aggregation combines them map-side.
    In a stream, ``current_timestamp`` is the batch timestamp, so a customer is new if its min and max are equal.
    """
    dated_df = visits.withColumns(
        {"month_start": month_start("visit_date"), "batch_time": current_timestamp()}
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    customers_df = dated_df.groupBy("month_start", "customer_id").agg(
        is_new.cast("int").alias("customers")
    )
    measures_df = dated_df.select(
        "month_start", lit(1).alias("visits"), "service_cost", "rating"
    )
    return measures_df.unionByName(
        customers_df.drop("customer_id"), allowMissingColumns=True
    )


def _update_monthly_overview(release: Release, increments: DataFrame) -> None:
    count_exprs = (F.sum(name).alias(name) for name in ("visits", "customers"))
    partial_aggs_df = increments.groupBy("month_start").agg(
        *count_exprs, *sum_and_count("service_cost", "rating")
    )
    if "monthly_overview" in release:
        partial_aggs_df = partial_aggs_df.unionByName(
            release.read("monthly_overview").select(*partial_aggs_df.columns)
        )
    monthly_df = partial_aggs_df.groupBy("month_start").agg(
        *(F.sum(name).alias(name) for name in partial_aggs_df.columns[1:]),
        merged_total("service_cost").alias("revenue"),
        merged_mean("service_cost").alias("avg_service_cost"),
        merged_mean("rating").alias("avg_rating"),
    )
    release.write("monthly_overview", monthly_df)


def start_monthly_overview(
    workspace: Workspace, visits: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start the stream that maintains ``monthly_overview``: visits, exact distinct customers, revenue and averages."""
    return publish_batches(
        _monthly_increments(visits),
        workspace,
        MONTHLY_STREAM,
        _update_monthly_overview,
        interval,
    )
