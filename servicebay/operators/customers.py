"""Customer profiles and churn labels, both current and point-in-time.

Profiles are derived from mergeable aggregates (counts, sums, minimums and maximums). Spark partially
aggregates them before the shuffle, so a customer with a large share of all visits causes no skew, and the
same aggregates work for quarterly snapshots and streaming.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
)

from servicebay.functions.calendar import (
    month_start,
    calendar_months_between,
    quarter_end,
)
from servicebay.functions.numeric import known, total
from servicebay.operators.relational import with_summary_columns
from servicebay.sources.scratch import materialize_with_metrics

# A customer has churned once inactive for more than this fraction of the overall visit date range.
CHURN_SPAN_FRACTION = 0.25

_AVERAGED_COLUMNS = (
    "service_cost",
    "rating",
    "wait_time_mins",
    "parts_cost",
    "labour_cost",
    "return_visit",
)
PROFILE_SOURCE_COLUMNS = (
    "customer_id",
    "visit_date",
    *_AVERAGED_COLUMNS,
    "has_insurance_cover",
    "promo_code_used",
)


def _aggregation_rules() -> dict[str, tuple[Column, Callable[[str], Column]]]:
    """Map each aggregate's name to its expression over visits and the function that merges partial results."""
    return {
        "total_visits": (count("*"), F.sum),
        **{f"{name}_sum": (F.sum(known(name)), F.sum) for name in _AVERAGED_COLUMNS},
        **{f"{name}_count": (count(known(name)), F.sum) for name in _AVERAGED_COLUMNS},
        "first_visit_date": (F.min("visit_date"), F.min),
        "last_visit_date": (F.max("visit_date"), F.max),
        "has_insurance": (F.max("has_insurance_cover"), F.max),
        "used_promo": (F.max("promo_code_used"), F.max),
    }


def _aggregate_visits(visits: DataFrame, *keys: Column | str) -> DataFrame:
    return visits.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, (agg_expr, _) in _aggregation_rules().items())
    )


def _merge_aggregates(window: WindowSpec) -> list[Column]:
    return [
        merge_fn(name).over(window).alias(name)
        for name, (_, merge_fn) in _aggregation_rules().items()
    ]


def _profile_columns() -> list[Column | str]:
    def mean_of(name: str) -> Column:
        return try_divide(f"{name}_sum", f"{name}_count")

    return [
        "customer_id",
        "total_visits",
        mean_of("service_cost").alias("avg_service_cost"),
        coalesce("service_cost_sum", lit(0.0)).alias("total_spend"),
        mean_of("rating").alias("avg_rating"),
        mean_of("wait_time_mins").alias("avg_wait_time"),
        mean_of("parts_cost").alias("avg_parts_cost"),
        mean_of("labour_cost").alias("avg_labour_cost"),
        "last_visit_date",
        "first_visit_date",
        mean_of("return_visit").alias("return_visit_rate"),
        "has_insurance",
        "used_promo",
        datediff("last_visit_date", "first_visit_date").alias("tenure_days"),
    ]


def customer_profiles(visits: DataFrame) -> DataFrame:
    """Return one row per customer with the features that depend only on their own visits. Supports streaming."""
    return _aggregate_visits(visits, "customer_id").select(*_profile_columns())


def customer_totals(visits: DataFrame, *group_cols: str) -> DataFrame:
    """Compute only ``total_visits`` and ``total_spend`` per customer within each group."""
    totals = (
        count("*").alias("total_visits"),
        total("service_cost").alias("total_spend"),
    )
    return visits.groupBy(*group_cols, "customer_id").agg(*totals)


def get_visit_date_range(
    df: DataFrame | GroupedData,
    start_col: str = "visit_date",
    end_col: str = "visit_date",
) -> DataFrame:
    """Return the earliest ``start_col`` as ``span_start`` and the latest ``end_col`` as ``span_end``."""
    return df.agg(
        F.min(start_col).alias("span_start"), F.max(end_col).alias("span_end")
    )


def in_date_range(date_col: str, span: DataFrame) -> Column:
    """Build a predicate that checks whether a date lies within a ``get_visit_date_range`` result.

    The bounds are collected and inlined as literals so that the scan can skip files.
    """
    start_date, end_date = span.first()
    return col(date_col).between(start_date, end_date) if start_date else lit(False)


def _add_churn_columns(profiles_with_span: DataFrame, churn_share: float) -> DataFrame:
    days_inactive = datediff("span_end", "last_visit_date")
    churned = (days_inactive > datediff("span_end", "span_start") * churn_share).cast(
        "int"
    )
    churn_cols = {"days_since_last_visit": days_inactive, "churned": churned}
    return profiles_with_span.withColumns(churn_cols).drop("span_start", "span_end")


def with_churn_label(
    profiles: DataFrame, span: DataFrame, churn_share: float = CHURN_SPAN_FRACTION
) -> DataFrame:
    """Add ``days_since_last_visit`` and ``churned`` as of the end of ``span`` rather than the current date."""
    return _add_churn_columns(with_summary_columns(profiles, span), churn_share)


def customer_features(
    visits: DataFrame,
    churn_share: float = CHURN_SPAN_FRACTION,
    span: DataFrame | None = None,
) -> DataFrame:
    """Return each customer's profile, recency and churn label.

    Pass a precomputed ``get_visit_date_range`` result as ``span`` to avoid an extra scan of the visits.
    """
    return with_churn_label(
        customer_profiles(visits),
        get_visit_date_range(visits) if span is None else span,
        churn_share,
    )


def customer_snapshots(
    visits: DataFrame, churn_share: float = CHURN_SPAN_FRACTION
) -> DataFrame:
    """Compute ``customer_features`` as of each quarter end within the visit date range.

    Visits are aggregated once per customer and quarter. The aggregates are then merged cumulatively and
    forward-filled across the quarters until the customer's next visit.
    """
    date_ranges, date_bounds = materialize_with_metrics(
        _snapshot_date_ranges(visits), last=F.max("snapshot_date")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("quarter")
    valid_until = coalesce(
        add_months(lead("quarter").over(customer_window), -3),
        lit(date_bounds["last"]).cast("date"),
    )
    profiles = (
        _aggregate_visits(
            visits, "customer_id", quarter_end("visit_date").alias("quarter")
        )
        .select(
            "customer_id",
            "quarter",
            valid_until.alias("until"),
            *_merge_aggregates(customer_window),
        )
        .transform(_explode_quarters)
        .select("snapshot_date", *_profile_columns())
    )
    # The date ranges are safe to broadcast: four rows per year, regardless of visit volume.
    return _add_churn_columns(
        profiles.join(broadcast(date_ranges), "snapshot_date"), churn_share
    )


def _explode_quarters(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per ``snapshot_date``, from its ``quarter`` through the quarter of ``until``."""
    month_offsets = sequence(
        lit(0), greatest(calendar_months_between("quarter", "until"), lit(0)), lit(3)
    )
    snapshot_date = last_day(add_months("quarter", col("months")))
    return rows.withColumn("months", explode(month_offsets)).withColumn(
        "snapshot_date", snapshot_date
    )


def _snapshot_date_ranges(visits: DataFrame) -> DataFrame:
    """Return the visit date range as of each snapshot date."""
    quarterly_ranges, date_bounds = materialize_with_metrics(
        get_visit_date_range(
            visits.groupBy(quarter_end("visit_date").alias("quarter"))
        ),
        last=F.max("span_end"),
    )
    end_date = lit(date_bounds["last"]).cast("date")
    exploded = _explode_quarters(quarterly_ranges.withColumn("until", end_date)).filter(
        col("snapshot_date") <= end_date
    )
    return get_visit_date_range(
        exploded.groupBy("snapshot_date"), "span_start", "span_end"
    )


def get_primary_workshops(visits: DataFrame) -> DataFrame:
    """Return each customer's most visited workshop, breaking ties by most recent visit, then by name ascending."""
    sort_key = struct(
        -col("visits"), -unix_date("last_visit_date"), "workshop_location"
    )
    return (
        visits.filter(col("workshop_location").isNotNull())
        .groupBy("customer_id", "workshop_location")
        .agg(count("*").alias("visits"), F.max("visit_date").alias("last_visit_date"))
        .groupBy("customer_id")
        .agg(F.min(sort_key)["workshop_location"].alias("workshop_location"))
    )


def cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute active customers, visits, revenue and retention by monthly cohort and months since first visit."""
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    activity, date_bounds = materialize_with_metrics(
        visits.groupBy("customer_id", month_start("visit_date").alias("month"))
        .agg(count("*").alias("visits"), total("service_cost").alias("revenue"))
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            *(F.sum(name).alias(name) for name in ("visits", "revenue")),
        ),
        last=F.max(add_months("cohort_month", col("months_since"))),
    )
    cohort_age = calendar_months_between(
        "cohort_month", lit(date_bounds["last"]).cast("date")
    )
    month_spine = activity.filter(col("months_since") == 0).select(
        "cohort_month",
        explode(sequence(lit(0), cohort_age)).alias("months_since"),
        col("active_customers").alias("cohort_size"),
    )
    return (
        month_spine.join(activity, ["cohort_month", "months_since"], "left")
        .fillna(0, ["active_customers", "visits", "revenue"])
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )
