"""Queries that clean the raw export, step by step or end to end, and report on its data quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from servicebay.operators import cleaning, spelling
from servicebay.operators.layout import repartition_if_needed
from servicebay.plans.preparation import clean
from servicebay.queries import inputs
from servicebay.schema import (
    CATEGORY_COLUMNS,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    MONEY_COLUMNS,
    NUMBER_COLUMNS,
)
from servicebay.sources.tables import read_table
from servicebay.sources.workspace import Workspace


def _read_raw_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_visits")


def _typed(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    return cleaning.parse_columns(
        repartition_if_needed(
            _read_raw_visits(spark, data_dir).select("visit_id", *columns)
        )
    )


def clean_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the manually entered export into a typed visit table, imputing missing measures with medians."""
    return clean(Workspace.at(spark, output), _read_raw_visits(spark, data_dir)).read(
        "visits"
    )


def parse_visit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the two day-first date columns of the raw export."""
    return _typed(spark, data_dir, DATE_COLUMNS)


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three cost columns of the raw export."""
    return _typed(spark, data_dir, MONEY_COLUMNS)


def parse_plain_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rating, service duration (hours) and wait time (minutes) columns of the raw export."""
    return _typed(spark, data_dir, NUMBER_COLUMNS)


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise case and whitespace in the twelve categorical columns of the raw export."""
    return _typed(spark, data_dir, CATEGORY_COLUMNS)


def parse_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the eight yes/no flag columns of the raw export."""
    return _typed(spark, data_dir, FLAG_COLUMNS)


def rejected_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rows dropped during cleaning, along with their rejection reasons."""
    rejected_df = cleaning.rejected_visits(_read_raw_visits(spark, data_dir))
    published_df = Workspace.at(spark, output).publish_table(
        "rejected_visits", rejected_df
    )
    return published_df.select(
        "visit_id", "customer_id", "visit_date", "no_customer", "date_problem"
    )


def imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact imputation median and the null count for each measure column."""
    return cleaning.exact_medians(
        cleaning.valid_measures(_read_raw_visits(spark, data_dir))
    )


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the imputation medians in a single pass with bounded memory."""
    return cleaning.approximate_medians(
        cleaning.valid_measures(_read_raw_visits(spark, data_dir))
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and valid values per workshop and column."""
    return cleaning.audit_cells(_read_raw_visits(spark, data_dir))


def misspelt_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare category values in the visit history that are likely misspellings of common ones."""
    return spelling.find_misspelt_categories(inputs.visits(spark, data_dir))


def csv_stage_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the visit history as CSV and read it back with the same schema."""
    return Workspace.at(spark, output).publish_table(
        "visit_export", repartition_if_needed(inputs.visits(spark, data_dir)), csv=True
    )
