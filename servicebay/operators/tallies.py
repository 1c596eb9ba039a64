"""Pre-aggregate visits by day, service type and rating into one small table that backs all visit reports.

The aggregate expressions below give the same results on raw and pre-aggregated visits, so reports accept either.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from servicebay.functions.calendar import month_start
from servicebay.functions.numeric import (
    mean,
    merged_mean,
    merged_total,
    sum_and_count,
    total,
)
from servicebay.schema import present_columns

_VISIT_COUNT_COLUMN = "tallied_visits"


def aggregate_visits(visits: DataFrame) -> DataFrame:
    """Count visits per day, service type and rating, with sums and counts of costs, ratings and return flags."""
    agg_exprs = sum_and_count(
        *present_columns(visits, ("service_cost", "rating", "return_visit"))
    )
    return visits.groupBy("visit_date", "service_type", "rating").agg(
        count("*").alias(_VISIT_COUNT_COLUMN), *agg_exprs
    )


def roll_up_to_month(daily_totals: DataFrame) -> DataFrame:
    """Roll up daily aggregates by month start date, reducing the row count for reports that need no daily grain."""
    agg_exprs = (
        F.sum(name).alias(name)
        for name in daily_totals.drop("visit_date", "service_type", "rating").columns
    )
    return daily_totals.groupBy(
        month_start("visit_date").alias("visit_date"), "service_type", "rating"
    ).agg(*agg_exprs)


def visit_count(visits: DataFrame) -> Column:
    """Return an aggregate expression for the number of visits."""
    return (
        coalesce(F.sum(_VISIT_COUNT_COLUMN), lit(0))
        if _VISIT_COUNT_COLUMN in visits.columns
        else count("*")
    )


def visit_sum(visits: DataFrame, name: str) -> Column:
    """Return an aggregate expression for the sum of a column's non-missing values."""
    return merged_total(name) if _VISIT_COUNT_COLUMN in visits.columns else total(name)


def visit_mean(visits: DataFrame, name: str) -> Column:
    """Return an aggregate expression for the mean of a column's non-missing values (null if the column is absent)."""
    if {_VISIT_COUNT_COLUMN, f"{name}_sum"} <= set(visits.columns):
        return merged_mean(name)
    return mean(name if name in visits.columns else lit(None).cast("double"))
