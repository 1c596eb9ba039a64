"""Daily demand: counts, gap-filled time series with lag features, and the time-based train/test split."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from servicebay.functions.calendar import calendar_features
from servicebay.operators.ranking import with_row_number
from servicebay.sources.scratch import materialize_with_metrics

# Key columns that identify a time series.
BY_SERVICE = ("service_type",)
BY_WORKSHOP_AND_SERVICE = ("workshop_location", "service_type")

TRAILING_DAYS = 7
TRAIN_FRACTION = 0.8


def daily_counts(visits: DataFrame, keys: Sequence[str] = BY_SERVICE) -> DataFrame:
    """Count visits per series and day as ``service_count``, omitting null keys and days without visits."""
    return (
        visits.dropna(subset=list(keys))
        .groupBy("visit_date", *keys)
        .agg(count("*").alias("service_count"))
    )


def build_series_from_counts(
    counts: DataFrame, keys: Sequence[str] = BY_SERVICE
) -> DataFrame:
    """Zero-fill ``daily_counts`` over the date range of all series and add the model features.

    Each row is exploded to cover the missing days after it, which avoids joining to a date spine and lets
    all windows share one shuffle. A window partition holds one row per day, regardless of visit volume.
    The first day has no history, so it only feeds the lag features of later days and is then dropped.
    """
    counts, date_bounds = materialize_with_metrics(
        counts, first=F.min("visit_date"), last=F.max("visit_date")
    )
    start_date, end_date = (
        lit(date_bounds[bound]).cast("date") for bound in ("first", "last")
    )
    series_window = Window.partitionBy(*keys).orderBy("visit_date")
    fill_start = when(row_number().over(series_window) == 1, start_date).otherwise(
        col("visit_date")
    )
    fill_end = coalesce(date_sub(lead("visit_date").over(series_window), 1), end_date)
    filled_count = when(
        col("day") == col("visit_date"), col("service_count")
    ).otherwise(0)
    features = {
        **calendar_features("visit_date"),
        "lag_1": lag("service_count").over(series_window).cast("double"),
        "rolling_7": avg("service_count").over(
            series_window.rowsBetween(-TRAILING_DAYS, -1)
        ),
    }
    return (
        counts.withColumns({"covers_from": fill_start, "covers_to": fill_end})
        .withColumn(
            "day", explode(sequence(unix_date("covers_from"), unix_date("covers_to")))
        )
        .withColumn("day", date_from_unix_date("day"))
        .select(
            col("day").alias("visit_date"), *keys, filled_count.alias("service_count")
        )
        .withColumns(features)
        .filter(col("lag_1").isNotNull())
    )


def demand_series(visits: DataFrame, keys: Sequence[str] = BY_SERVICE) -> DataFrame:
    """Return the count, calendar features, lag and rolling mean per series and day, excluding the first day."""
    return build_series_from_counts(daily_counts(visits, keys), keys)


def split_date(
    series: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> date | None:
    """Return the last training date: the date of the row nearest the ``train_fraction`` quantile of the series.

    Every day of a demand series has the same number of rows, so no sort is needed.
    """
    row_count, start_date, end_date = series.agg(
        count("*"), F.min("visit_date"), F.max("visit_date")
    ).first()
    if not row_count:
        return None
    num_days = (end_date - start_date).days + 1
    return start_date + timedelta(
        days=round(train_fraction * (row_count - 1)) * num_days // row_count
    )


def with_time_split(series: DataFrame, train_end_date: date | None) -> DataFrame:
    """Add ``split_date`` and an ``is_test`` flag that is true for later dates."""
    cutoff = lit(train_end_date).cast("date")
    return series.withColumns(
        {"split_date": cutoff, "is_test": col("visit_date") > cutoff}
    )


def split_by_time(series: DataFrame) -> tuple[date | None, DataFrame, DataFrame]:
    """Return the ``split_date``, training rows and test rows of a materialized series."""
    train_end_date = split_date(series)
    is_test = col("visit_date") > lit(train_end_date)
    return train_end_date, series.filter(~is_test), series.filter(is_test)


def with_service_flags(series: DataFrame) -> DataFrame:
    """Add ``svc_flags``, a one-hot encoding over all service types in the series, in ascending order."""
    service_index = with_row_number(
        series.select("service_type").distinct(), ["service_type"], size="types"
    )
    zeros = array_repeat(lit(0), col("types").cast("int") - 1)
    one_hot = array_insert(zeros, col("place").cast("int"), lit(1))
    return series.join(service_index, "service_type").select(
        *series.columns, one_hot.alias("svc_flags")
    )
