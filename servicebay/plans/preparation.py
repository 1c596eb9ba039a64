"""Jobs that build the cleaned, feature and segment tables from uploads and exports.

``built_from`` identifies a job's input. It is stored in the release metadata so that a resumed run can check
whether the output is up to date.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from servicebay.operators import cleaning, uploads
from servicebay.operators.customers import (
    PROFILE_SOURCE_COLUMNS,
    customer_features,
    customer_snapshots,
    in_date_range,
    get_visit_date_range,
)
from servicebay.operators.demand import demand_series
from servicebay.operators.layout import half_split_size_config
from servicebay.operators.segments import revenue_concentration, with_value_tiers
from servicebay.schema import CORRUPT_RECORD, REQUIRED_COLUMNS, require_columns
from servicebay.session import WIDE_ROW_SETTINGS, temporary_settings
from servicebay.sources.scratch import cached
from servicebay.sources.workspace import Release, Workspace

log = logging.getLogger(__name__)

INGEST = "ingest"
CLEAN = "clean"
FEATURES = "features"
SEGMENTS = "segments"
SNAPSHOTS = "snapshots"


def ingest(workspace: Workspace, files: DataFrame) -> Release:
    """Ingest uploads into ``raw_visits``, quarantining invalid input in ``rejected_files`` and ``rejected_records``."""
    validated = uploads.validate_uploads(files)
    with workspace.publish(INGEST) as release, cached(
        uploads.read_records(validated)
    ) as records:
        release.write_all(
            raw_visits=uploads.raw_visits(records),
            rejected_files=uploads.get_rejected_uploads(validated),
            rejected_records=uploads.rejected_records(records),
        )
    return release


def clean(
    workspace: Workspace, raw: DataFrame, built_from: str | None = None
) -> Release:
    """Publish the typed, median-imputed ``visits``, and the raw ``rejected_visits`` for workshops to correct.

    Malformed CSV records go to ``rejected_records``. Together the tables contain every input row. Visits are
    sorted by date within each file, so that date-filtered scans can skip data pages.
    """
    raw = cleaning.standardize_columns(raw)
    require_columns(raw, REQUIRED_COLUMNS, "the raw visit table")
    settings = temporary_settings(workspace.spark, WIDE_ROW_SETTINGS)
    with settings, workspace.publish(CLEAN, built_from=built_from) as release:
        visits, rejected = cleaning.clean_and_reject(raw)
        if CORRUPT_RECORD in raw.columns:
            release.write(
                "rejected_records",
                rejected.dropna(subset=CORRUPT_RECORD).select(f"{CORRUPT_RECORD}.*"),
            )
            rejected = rejected.filter(col(CORRUPT_RECORD).isNull()).drop(
                CORRUPT_RECORD
            )
        # Use smaller input splits: during the sort, visits expand to about 20x their on-disk size.
        with temporary_settings(
            workspace.spark, half_split_size_config(workspace.spark)
        ):
            release.write_all(
                visits=visits.sortWithinPartitions("visit_date"),
                rejected_visits=rejected,
            )
    input_count = get_input_record_count(release)
    valid_count = release.rows_written("visits")
    log.info(
        "%s: read %d records, kept %d, quarantined %d",
        CLEAN,
        input_count,
        valid_count,
        input_count - valid_count,
    )
    return release


def get_input_record_count(clean_release: Release) -> int:
    """Return the number of input records, valid or rejected, in a ``clean`` release."""
    return sum(map(clean_release.rows_written, clean_release.tables))


def build_features(
    workspace: Workspace, visits: DataFrame, built_from: str | None = None
) -> Release:
    """Publish ``demand_series`` and ``customer_features`` in a single release."""
    require_columns(
        visits, (*PROFILE_SOURCE_COLUMNS, "service_type"), "the visit table"
    )
    with workspace.publish(FEATURES, built_from=built_from) as release:
        release.write("demand_series", demand_series(visits))
        release.write("customer_features", customer_features(visits))
    return release


def describe_features(release: Release) -> DataFrame:
    """Return the row, column and visit counts of each feature table, and the churn rate where applicable."""

    def describe_table(name: str, visit_count_col: str) -> DataFrame:
        table = release.read(name)
        churned = (
            col("churned") if "churned" in table.columns else lit(None).cast("int")
        )
        return table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
            coalesce(F.sum(visit_count_col), lit(0)).alias("visits_covered"),
            avg(churned).alias("churn_rate"),
        )

    return describe_table("demand_series", "service_count").unionByName(
        describe_table("customer_features", "total_visits")
    )


def segment(
    workspace: Workspace, features: DataFrame, built_from: str | None = None
) -> Release:
    """Publish ``segments`` (the features with ranks, score and tier) and their ``revenue_concentration``."""
    require_columns(
        features,
        ("customer_id", "total_visits", "total_spend"),
        "the customer feature table",
    )
    with workspace.publish(SEGMENTS, built_from=built_from) as release:
        segments = release.write("segments", with_value_tiers(features))
        release.report("revenue_concentration", revenue_concentration(segments))
    return release


def backfill_snapshots(workspace: Workspace, visits: DataFrame) -> Release:
    """Publish quarterly customer ``snapshots``, preserving existing snapshots outside the visit date range."""
    require_columns(visits, PROFILE_SOURCE_COLUMNS, "the visit table")
    snapshots = customer_snapshots(visits)
    with workspace.amend(SNAPSHOTS) as release:
        if "snapshots" in release:
            in_backfill_range = in_date_range(
                "snapshot_date", get_visit_date_range(visits)
            )
            snapshots = snapshots.unionByName(
                release.read("snapshots").filter(~in_backfill_range)
            )
        release.write("snapshots", snapshots)
    return release
