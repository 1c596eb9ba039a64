"""Queries over the workshops' CSV uploads."""

from pyspark.sql import DataFrame, SparkSession

from servicebay.operators import uploads
from servicebay.plans.preparation import clean, ingest
from servicebay.schema import VISIT_COLUMNS
from servicebay.sources.tables import read_table
from servicebay.sources.workspace import Workspace


def _ingest_and_clean(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Ingest and clean uploads, returning ``file_id`` and the visit columns.

    The stored table also includes the file name, record number and unrecognized columns.
    """
    raw_visits = ingest(workspace, files).read("raw_visits")
    return clean(workspace, raw_visits).read("visits").select("file_id", *VISIT_COLUMNS)


def ingest_visit_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the uploads into one raw visit table, quarantining invalid files and records."""
    release = ingest(
        Workspace.at(spark, output), read_table(spark, data_dir, "visit_files")
    )
    return release.read("raw_visits").select("file_id", *VISIT_COLUMNS)


def clean_uploaded_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert CSV uploads to typed, median-imputed visits, each with its source file ID."""
    return _ingest_and_clean(
        Workspace.at(spark, output), read_table(spark, data_dir, "visit_files")
    )


def clean_edited_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean manually edited uploads, preserving their card numbers exactly as entered."""
    return _ingest_and_clean(
        Workspace.at(spark, output), read_table(spark, data_dir, "edited_files")
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized column name for each header field of each upload."""
    return uploads.extract_header_names(read_table(spark, data_dir, "visit_files"))


def audit_visit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload against the visit columns and count its malformed records."""
    return uploads.audit_uploads(
        uploads.validate_uploads(read_table(spark, data_dir, "visit_files"))
    )


def infer_upload_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded column's type from all its values, to detect text in numeric columns."""
    return uploads.infer_column_types(
        uploads.validate_uploads(read_table(spark, data_dir, "visit_files"))
    )
