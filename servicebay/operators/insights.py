"""Management KPIs and a short text summary of them. Visits may be raw or pre-aggregated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    when,
)

from servicebay.functions.numeric import mean, percentage, total
from servicebay.functions.text import title_case
from servicebay.functions.tiers import HIGH_VALUE
from servicebay.operators.overview import service_counts
from servicebay.operators.relational import combine_summaries
from servicebay.operators.scorecards import busiest_service
from servicebay.operators.tallies import visit_mean, visit_sum

# Minimum mean rating for service quality to be reported as strong.
HIGH_RATING_THRESHOLD = 4.0


def _is_high_value() -> Column:
    return col("ltv_tier") == HIGH_VALUE


def kpi_snapshot(visits: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row with the high-value customer count, revenue per customer and, if recorded, the return rate."""
    return combine_summaries(
        segments.agg(
            count_if(_is_high_value()).alias("high_value_customers"),
            mean("total_spend").alias("avg_revenue_per_customer"),
        ),
        visits.agg(visit_mean(visits, "return_visit").alias("return_visit_rate")),
    )


def _summary_text() -> Column:
    def format_number(name: str, decimals: int = 0) -> Column:
        return F.format_number(name, decimals)

    def build_text(*parts: Column | str, fallback: str | None = None) -> Column:
        text = concat(*(lit(part) for part in parts))
        return coalesce(text, lit(fallback))

    quality_text = when(col("strong_quality"), "is strong").otherwise("needs work")
    rating_text = build_text(
        "Visits are rated ",
        format_number("avg_rating", 1),
        " on average, so service quality ",
        quality_text,
        ".",
    )
    share_text = build_text(
        "bring ",
        format_number("high_value_revenue_pct", 1),
        "% of revenue",
        fallback="have brought no revenue",
    )
    spend_at_risk = when(col("listed") > 0, format_number("spend_at_risk"))
    return concat_ws(
        " ",
        build_text(
            "The workshops have billed ", format_number("total_revenue"), " in revenue."
        ),
        build_text(
            col("top_service"),
            " is the service in most demand.",
            fallback="No visit names a service type.",
        ),
        build_text(rating_text, fallback="No visit is rated."),
        build_text(
            "High-value customers number ",
            col("high_value_customers"),
            " and ",
            share_text,
            ".",
        ),
        build_text(
            "The customers most likely to leave have spent ",
            spend_at_risk,
            ", so call them first.",
        ),
    )


def insight_summary(
    visits: DataFrame, segments: DataFrame, top_risks: DataFrame | None = None
) -> DataFrame:
    """Return one row of KPIs with ``summary_text``. Without ``top_risks``, the spend-at-risk sentence is omitted."""
    top_risks = segments.limit(0) if top_risks is None else top_risks
    high_value_spend = total(when(_is_high_value(), col("total_spend")))
    kpis = combine_summaries(
        visits.agg(
            visit_sum(visits, "service_cost").alias("total_revenue"),
            visit_mean(visits, "rating").alias("avg_rating"),
        ),
        service_counts(visits).agg(title_case(busiest_service()).alias("top_service")),
        segments.agg(
            count_if(_is_high_value()).alias("high_value_customers"),
            percentage(high_value_spend, total("total_spend")).alias(
                "high_value_revenue_pct"
            ),
        ),
        top_risks.agg(
            total("total_spend").alias("spend_at_risk"), count("*").alias("listed")
        ),
    )
    return kpis.withColumn(
        "strong_quality",
        coalesce(col("avg_rating") >= HIGH_RATING_THRESHOLD, lit(False)),
    ).select(
        "total_revenue",
        "top_service",
        "avg_rating",
        "strong_quality",
        "high_value_customers",
        "high_value_revenue_pct",
        "spend_at_risk",
        _summary_text().alias("summary_text"),
    )
