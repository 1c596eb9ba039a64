"""Summary counts and means over raw or pre-aggregated visits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc, lit

from servicebay.functions.calendar import month_start
from servicebay.functions.numeric import known
from servicebay.functions.text import title_case
from servicebay.operators.ranking import top_k, with_row_number
from servicebay.operators.tallies import visit_count, visit_mean

TOP_SERVICES = 10


def overview_kpis(visits: DataFrame, customer_count: int | None = None) -> DataFrame:
    """Return one row with the visit count, exact distinct customer count, mean cost and mean rating.

    ``customer_count`` is required when the visits are pre-aggregated.
    """
    unique_customers = (
        count_distinct("customer_id")
        if customer_count is None
        else lit(customer_count).cast("long")
    )
    return visits.agg(
        visit_count(visits).alias("total_services"),
        unique_customers.alias("unique_customers"),
        visit_mean(visits, "service_cost").alias("avg_service_cost"),
        visit_mean(visits, "rating").alias("avg_rating"),
    )


def monthly_volume(visits: DataFrame) -> DataFrame:
    """Count visits per calendar month, omitting months without visits."""
    return visits.groupBy(month_start("visit_date").alias("month_start")).agg(
        visit_count(visits).alias("visits")
    )


def rating_distribution(visits: DataFrame) -> DataFrame:
    """Count visits per rating, excluding unrated visits."""
    return (
        visits.filter(known("rating").isNotNull())
        .groupBy("rating")
        .agg(visit_count(visits).alias("visits"))
    )


def service_history(visits: DataFrame, service_type: str | None = None) -> DataFrame:
    """Count daily visits per service type without gap filling, optionally filtered to one ``service_type``."""
    filtered = (
        visits
        if service_type is None
        else visits.filter(col("service_type") == service_type)
    )
    grouped = filtered.dropna(subset="service_type").groupBy(
        "service_type", "visit_date"
    )
    return grouped.agg(visit_count(visits).alias("visits"))


def service_counts(visits: DataFrame) -> DataFrame:
    """Count visits per non-null service type."""
    return (
        visits.dropna(subset="service_type")
        .groupBy("service_type")
        .agg(visit_count(visits).alias("visits"))
    )


def top_services(counts: DataFrame, limit: int = TOP_SERVICES) -> DataFrame:
    """Return the top ``limit`` rows of ``service_counts`` by visit count."""
    return top_k(counts, limit, [desc("visits"), "service_type"])


def service_options(counts: DataFrame) -> DataFrame:
    """Return the service types in ``service_counts`` with their display labels and sort positions."""
    return with_row_number(counts.select("service_type"), ["service_type"]).select(
        "service_type",
        title_case(col("service_type")).alias("label"),
        col("place").cast("int"),
    )
