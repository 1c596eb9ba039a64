"""Jobs that incrementally update stored tables from a batch of visit changes.

``visits`` is always the read-only base table from before the first batch. Each job commits its applied changes
in the same release as its output. An interrupted run therefore has no effect, and batches may be replayed,
overlap or arrive out of order.

Both refresh jobs store only the visit columns they need, bucketed by visit or customer ID. After the first run,
a batch reads only the affected buckets.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from servicebay.operators.buckets import bucket_filter
from servicebay.operators.changes import (
    apply_changes,
    get_latest_changes,
    invalid_changes,
    get_active_visits,
    filter_newer_changes,
)
from servicebay.operators.customers import (
    PROFILE_SOURCE_COLUMNS,
    customer_features,
    customer_profiles,
    get_visit_date_range,
    with_churn_label,
)
from servicebay.operators.demand import daily_counts, build_series_from_counts
from servicebay.operators.relational import (
    rows_with_keys,
    rows_without_keys,
    create_small_dataframe,
)
from servicebay.schema import REQUIRED_COLUMNS, present_columns, require_columns
from servicebay.session import run_in_parallel
from servicebay.sources import filesystem
from servicebay.sources.scratch import materialize
from servicebay.sources.tables import fingerprint
from servicebay.sources.workspace import Release, Workspace

MERGE = "merge"
DEMAND_REFRESH = "demand_refresh"
CUSTOMER_REFRESH = "customer_refresh"

APPLIED_CHANGES = "applied_changes"
INITIAL_FEATURES = "first_features"

_VISIT_KEY = ["visit_id"]
_CUSTOMER_KEY = ["customer_id"]
_DAILY_DEMAND_KEY = ["visit_date", "service_type"]


class OtherVisitsError(ValueError):
    """Raised when a batch's base visit table differs from the one the stored output was built from."""


def _source_fingerprint(visits: DataFrame) -> str:
    """Fingerprint the input files of ``visits`` by name, size and modification time."""
    files = [filesystem.literal(unquote(uri)) for uri in visits.inputFiles()]
    return fingerprint(visits.sparkSession, *files) if files else ""


def _record_changes(
    release: Release, visits: DataFrame, changes: DataFrame
) -> DataFrame:
    """Record and return the latest change per visit, with the columns of ``visits``, skipping stale or replayed ones."""
    source_id = _source_fingerprint(visits)
    if release.notes.setdefault("built_from", source_id) != source_id:
        raise OtherVisitsError(
            f"job '{release.job}' started from other visit files; use those or a new workspace"
        )
    require_columns(visits, _VISIT_KEY, "the visit table")
    require_columns(
        changes,
        ("change_id", "voided", *_VISIT_KEY, *REQUIRED_COLUMNS),
        "the change feed",
    )
    latest = get_latest_changes(changes, present_columns(changes, visits.columns))
    # Manually entered visit IDs are strings, so cast the feed's key to the visit table's type before comparing.
    latest = latest.withColumn(
        "visit_id", col("visit_id").cast(visits.schema["visit_id"].dataType)
    )
    if APPLIED_CHANGES in release:
        latest = filter_newer_changes(
            latest,
            release.read_buckets(APPLIED_CHANGES, bucket_filter(latest, "visit_id")),
        )
    return release.upsert_bucketed(APPLIED_CHANGES, latest, _VISIT_KEY)


def _upsert_job_cards(release: Release, new_changes: DataFrame) -> DataFrame:
    """Apply the changes to the release's ``cards`` and return the previous versions of updated or deleted rows."""
    cards = release.read_buckets("cards", bucket_filter(new_changes, "visit_id"))
    release.upsert_bucketed(
        "cards",
        get_active_visits(new_changes).select(*cards.columns),
        _VISIT_KEY,
        new_changes.filter("voided"),
    )
    return rows_with_keys(cards, new_changes, _VISIT_KEY)


def merge_changes(
    workspace: Workspace, visits: DataFrame, changes: DataFrame
) -> Release:
    """Publish the merged ``visits`` and the ``invalid_changes``. Later batches write only the changed rows."""
    with workspace.amend(MERGE) as release:
        new_changes = _record_changes(release, visits, changes)
        if "visits" in release:
            upserts = apply_changes(visits.limit(0), new_changes)
            release.upsert(
                "visits", upserts, _VISIT_KEY, deleted=new_changes.filter("voided")
            )
        else:
            release.write("visits", apply_changes(visits, new_changes))
        release.upsert("invalid_changes", invalid_changes(changes), ["change_id"])
    return release


def initialize_demand_series(workspace: Workspace, visits: DataFrame) -> Release:
    """Run a full load of ``demand_series`` and its underlying ``daily_counts``."""
    with workspace.publish(
        DEMAND_REFRESH, built_from=_source_fingerprint(visits)
    ) as release:
        cards = release.upsert_bucketed(
            "cards", visits.select(*_VISIT_KEY, *_DAILY_DEMAND_KEY), _VISIT_KEY
        )
        release.write(
            "demand_series",
            build_series_from_counts(
                release.write("daily_counts", daily_counts(cards))
            ),
        )
    return release


def refresh_demand_series(
    workspace: Workspace, visits: DataFrame, changes: DataFrame
) -> Release:
    """Apply the changes as deltas to the stored daily counts, and upsert the series rows that differ."""
    if not workspace.find(DEMAND_REFRESH):
        initialize_demand_series(workspace, visits)
    with workspace.amend(DEMAND_REFRESH) as release:
        new_changes = _record_changes(
            release, visits.select(*_VISIT_KEY, *_DAILY_DEMAND_KEY), changes
        )
        retracted_counts = daily_counts(_upsert_job_cards(release, new_changes))
        counts = (
            release.read("daily_counts")
            .unionByName(
                retracted_counts.withColumn("service_count", -col("service_count"))
            )
            .unionByName(daily_counts(get_active_visits(new_changes)))
            .groupBy(*_DAILY_DEMAND_KEY)
            .agg(F.sum("service_count").alias("service_count"))
            .filter(col("service_count") > 0)
        )
        series = materialize(
            build_series_from_counts(release.write("daily_counts", counts))
        )
        existing = release.read("demand_series")
        changed = series.join(existing, series.columns, "left_anti")
        obsolete = existing.join(series, _DAILY_DEMAND_KEY, "left_anti")
        release.upsert("demand_series", changed, _DAILY_DEMAND_KEY, deleted=obsolete)
    return release


def initialize_customer_features(workspace: Workspace, visits: DataFrame) -> Release:
    """Run a full load of ``customer_features``, retaining this initial version as ``first_features``."""
    with workspace.publish(
        CUSTOMER_REFRESH, built_from=_source_fingerprint(visits)
    ) as release:
        date_bounds = Observation()
        visit_date = col("visit_date").cast("date")
        observed = visits.select(*_VISIT_KEY, *PROFILE_SOURCE_COLUMNS).observe(
            date_bounds, F.min(visit_date), F.max(visit_date)
        )
        customer_visits = release.upsert_bucketed(
            "customer_visits", observed, _CUSTOMER_KEY + _VISIT_KEY
        )
        # Spark prunes an empty shuffle from the plan, which also removes the observation.
        min_date, max_date = (
            date_bounds.get.values()
            if release.rows_written("customer_visits")
            else (None, None)
        )
        date_range = create_small_dataframe(
            workspace.spark, [(min_date, max_date)], "span_start date, span_end date"
        )
        features = customer_features(customer_visits, span=date_range).withColumn(
            "was_churned", col("churned")
        )
        run_in_parallel(
            workspace.spark,
            lambda: release.upsert_bucketed(
                "cards", customer_visits.select(*_VISIT_KEY, *_CUSTOMER_KEY), _VISIT_KEY
            ),
            lambda: release.write("customer_features", features),
        )
        release.tables[INITIAL_FEATURES] = release.tables["customer_features"]
    return release


def refresh_customer_features(
    workspace: Workspace, visits: DataFrame, changes: DataFrame
) -> Release:
    """Recompute the affected customers' profiles, then update recency and the churn label for all customers.

    ``was_churned`` holds each customer's label from before the last batch that applied any changes.
    """
    if not workspace.find(CUSTOMER_REFRESH):
        initialize_customer_features(workspace, visits)
    with workspace.amend(CUSTOMER_REFRESH) as release:
        new_changes = _record_changes(
            release, visits.select(*_VISIT_KEY, *PROFILE_SOURCE_COLUMNS), changes
        )
        if release.rows_written(APPLIED_CHANGES):
            release.write(
                "customer_features", _recompute_features(release, new_changes)
            )
    return release


def _recompute_features(release: Release, new_changes: DataFrame) -> DataFrame:
    old_rows = materialize(_upsert_job_cards(release, new_changes).distinct())
    new_rows = get_active_visits(new_changes)
    release.upsert_bucketed(
        "customer_visits", new_rows, _CUSTOMER_KEY + _VISIT_KEY, deleted=old_rows
    )
    affected_ids = materialize(
        old_rows.select(*_CUSTOMER_KEY)
        .union(new_rows.select(*_CUSTOMER_KEY))
        .distinct()
    )
    bucket_visits = release.read_buckets(
        "customer_visits", bucket_filter(affected_ids, "customer_id")
    )
    recomputed = customer_profiles(
        rows_with_keys(bucket_visits, affected_ids, _CUSTOMER_KEY)
    )

    features = release.read("customer_features")
    existing = features.drop("days_since_last_visit", "was_churned").withColumnRenamed(
        "churned", "was_churned"
    )
    upserts = materialize(
        recomputed.join(
            existing.select(*_CUSTOMER_KEY, "was_churned"), _CUSTOMER_KEY, "left"
        )
    )
    profiles = rows_without_keys(existing, affected_ids, _CUSTOMER_KEY).unionByName(
        upserts
    )
    date_range = get_visit_date_range(profiles, "first_visit_date", "last_visit_date")
    return with_churn_label(profiles, date_range).select(*features.columns)
