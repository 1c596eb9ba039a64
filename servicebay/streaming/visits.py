"""Streaming ingestion and cleaning of visits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from servicebay.functions.numeric import total
from servicebay.operators import cleaning, uploads
from servicebay.operators.relational import rows_with_keys, rows_without_keys
from servicebay.session import WIDE_ROW_SETTINGS, run_in_parallel, temporary_settings
from servicebay.sources.scratch import cached
from servicebay.sources.workspace import Release, Workspace
from servicebay.streaming.sinks import append_to_table, publish_batches

CLEANING_STREAM = "cleaning_stream"
UPLOAD_STREAM = "upload_stream"

_FILE_KEY = ["file_name"]


def start_cleaning(
    workspace: Workspace,
    raw_df: DataFrame,
    fill_values: Mapping[str, float],
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start the streams that append cleaned rows to ``visits`` and invalid rows to ``rejected_visits``.

    Missing values are imputed from precomputed ``fill_values``, so rows are independent and the streams are stateless.
    """
    clean_df = cleaning.fill_measures(cleaning.valid_visits(raw_df), fill_values)
    with temporary_settings(workspace.spark, WIDE_ROW_SETTINGS):
        return [
            append_to_table(clean_df, workspace, CLEANING_STREAM, "visits", interval),
            append_to_table(
                cleaning.rejected_visits(raw_df),
                workspace,
                CLEANING_STREAM,
                "rejected_visits",
                interval,
            ),
        ]


def _summarize_files(visits_df: DataFrame) -> DataFrame:
    return visits_df.groupBy("file_name", "file_id").agg(
        count("*").alias("visits"),
        count_distinct("customer_id").alias("customers"),
        F.min("visit_date").alias("first_visit_date"),
        F.max("visit_date").alias("last_visit_date"),
        total("service_cost").alias("revenue"),
    )


def _load_uploads(release: Release, batch: DataFrame) -> None:
    latest_df = uploads.get_latest_uploads(batch)
    if "current_files" in release:
        existing_df = rows_with_keys(
            release.read("current_files"), latest_df, _FILE_KEY
        )
        latest_df = rows_without_keys(
            uploads.get_latest_uploads(latest_df.unionByName(existing_df)),
            existing_df,
            ["file_id"],
        )
    new_uploads_df = release.upsert("current_files", latest_df, _FILE_KEY)
    validated_df = uploads.validate_uploads(
        batch, uploads.get_superseded_uploads(batch, new_uploads_df)
    )
    with cached(uploads.read_records(validated_df)) as records_df:
        raw_df = uploads.raw_visits(records_df)

        def load_visits() -> None:
            visits_df = release.upsert(
                "visits",
                cleaning.valid_visits(raw_df),
                _FILE_KEY,
                deleted=new_uploads_df,
            )
            release.upsert(
                "file_summary",
                _summarize_files(visits_df),
                _FILE_KEY,
                deleted=new_uploads_df,
            )

        run_in_parallel(
            batch.sparkSession,
            load_visits,
            lambda: release.append(
                "rejected_files", uploads.get_rejected_uploads(validated_df)
            ),
            lambda: release.append(
                "rejected_records", uploads.rejected_records(records_df)
            ),
            lambda: release.append("rejected_visits", cleaning.rejected_visits(raw_df)),
        )


def start_loading_uploads(
    workspace: Workspace, files_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stream each file's latest upload into typed ``visits`` and a ``file_summary``, quarantining the rest."""
    with temporary_settings(workspace.spark, WIDE_ROW_SETTINGS):
        return publish_batches(
            files_df, workspace, UPLOAD_STREAM, _load_uploads, interval
        )
