"""Overview metrics broken down by workshop, month and category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)

from servicebay.functions.calendar import month_start
from servicebay.functions.numeric import (
    known,
    merged_mean,
    merged_total,
    percentage,
    sum_and_count,
)
from servicebay.operators.layout import repartition_if_needed
from servicebay.operators.ranking import cumulative_distribution, median
from servicebay.schema import CATEGORY_COLUMNS, present_columns
from servicebay.sources.scratch import materialize

# Scorecard grains and their grouping columns.
GRAINS = {
    "workshop_month": ("workshop_location", "month_start"),
    "workshop": ("workshop_location",),
    "month": ("month_start",),
    "total": (),
}
_FINEST_GRAIN_KEYS = GRAINS["workshop_month"]
_GROUP_KEYS = ("grain", *_FINEST_GRAIN_KEYS)

# A customer sketch has 2 ** 13 registers: at most 8 KB, with a standard error of about 1.2%.
_SKETCH_PRECISION = 13


def _with_month(visits: DataFrame) -> DataFrame:
    return visits.withColumn("month_start", month_start("visit_date"))


def _explode_grains(df: DataFrame) -> DataFrame:
    """Emit each row once per grain, setting the grouping columns that the grain does not use to null."""

    def key_or_null(name: str) -> Column:
        return when(
            col("grain").isin(
                [grain for grain, keys in GRAINS.items() if name in keys]
            ),
            col(name),
        )

    return df.withColumn("grain", explode(lit(list(GRAINS)))).withColumns(
        {name: key_or_null(name) for name in _FINEST_GRAIN_KEYS}
    )


def busiest_service() -> Column:
    """Return an aggregate expression for the non-null service type with the most ``visits``.

    Expects one row per service type. Ties are broken by ascending service type.
    """
    sort_key = when(
        col("service_type").isNotNull(), struct(-col("visits"), "service_type")
    )
    return F.min(sort_key)["service_type"]


def workshop_scorecard(visits: DataFrame) -> DataFrame:
    """Compute visits, exact distinct customers, revenue, averages and the top service at every grain.

    Visits are pre-aggregated to the finest grain, so subtotals explode the aggregates rather than the raw visits.
    """
    visits = _with_month(visits)
    by_service = visits.groupBy(*_FINEST_GRAIN_KEYS, "service_type").agg(
        count("*").alias("visits"),
        *sum_and_count("service_cost", "rating", "return_visit")
    )
    agg_exprs = (
        F.sum(name).alias(name)
        for name in by_service.drop(*_FINEST_GRAIN_KEYS, "service_type").columns
    )
    service_totals = (
        _explode_grains(by_service)
        .groupBy(*_GROUP_KEYS, "service_type")
        .agg(*agg_exprs)
    )
    customers = _explode_grains(
        visits.select(*_FINEST_GRAIN_KEYS, "customer_id").distinct()
    ).distinct()
    customer_counts = customers.groupBy(*_GROUP_KEYS).agg(count("*").alias("customers"))
    return (
        service_totals.unionByName(customer_counts, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("customers").alias("customers"),
            merged_total("service_cost").alias("revenue"),
            merged_mean("service_cost").alias("avg_service_cost"),
            merged_mean("rating").alias("avg_rating"),
            merged_mean("return_visit").alias("return_visit_rate"),
            busiest_service().alias("top_service"),
        )
    )


def customer_sketches(visits: DataFrame) -> DataFrame:
    """Compute the visit count and a HyperLogLog ``sketch`` of customer IDs per workshop and month."""
    # Hash the IDs because the sketch would ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_PRECISION)
    return (
        _with_month(visits)
        .groupBy(*_FINEST_GRAIN_KEYS)
        .agg(count("*").alias("visits"), sketch.alias("sketch"))
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers at every grain using only the output of ``customer_sketches``."""
    grouped = _explode_grains(sketches).groupBy(*_GROUP_KEYS)
    merged = grouped.agg(
        F.sum("visits").alias("visits"), hll_union_agg("sketch").alias("sketch")
    )
    # An unmerged sketch's estimate depends on insertion order; a union with itself removes that dependence.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return merged.select(*_GROUP_KEYS, "visits", estimate.alias("approx_customers"))


def category_breakdown(visits: DataFrame) -> DataFrame:
    """Compute visits, exact distinct customers, revenue, revenue share, rating and median wait per category value."""
    group_keys = ["category", "category_value"]
    categories = present_columns(visits, CATEGORY_COLUMNS)

    def unpivot_categories(*columns: str) -> DataFrame:
        unpivoted = repartition_if_needed(visits.select(*columns, *categories)).unpivot(
            list(columns), categories, *group_keys
        )
        return unpivoted.filter(col("category_value").isNotNull())

    measures = unpivot_categories(
        "service_cost", "rating", "wait_time_mins"
    ).withColumn("wait", known("wait_time_mins"))
    agg_exprs = [count("*").alias("visits"), *sum_and_count("service_cost", "rating")]
    wait_distribution = cumulative_distribution(
        measures, "wait", group_keys, also=agg_exprs
    )
    metrics = materialize(
        wait_distribution.groupBy(*group_keys).agg(
            F.sum("visits").alias("visits"),
            merged_total("service_cost").alias("revenue"),
            merged_mean("rating").alias("avg_rating"),
            median("wait").alias("median_wait_mins"),
        )
    )
    customer_counts = (
        unpivot_categories("customer_id")
        .groupBy(*group_keys)
        .agg(count_distinct("customer_id").alias("customers"))
    )
    totals = dict(metrics.groupBy("category").sum("revenue").collect())
    revenue_by_category = map_from_arrays(
        lit(categories), lit([totals.get(name, 0.0) for name in categories])
    )
    revenue_share = percentage(
        col("revenue"), revenue_by_category[col("category")]
    ).alias("revenue_share_pct")
    columns = (
        "visits",
        "customers",
        "revenue",
        revenue_share,
        "avg_rating",
        "median_wait_mins",
    )
    return metrics.join(customer_counts, group_keys).select(*group_keys, *columns)
