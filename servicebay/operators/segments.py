"""Lifetime value (LTV) segmentation: scores from spend and visit ranks, three value tiers, and tier reports.

The scoring functions scan their input several times, so pass a stored or materialized table.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    desc,
    floor,
    greatest,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from servicebay.functions.numeric import (
    constant_array,
    evenly_spaced_fractions,
    to_cents,
    mean,
    percentage,
    round_half_even,
    total,
)
from servicebay.functions.tiers import VALUE_TIER_QUANTILES, VALUE_TIERS, value_tier
from servicebay.operators.customers import get_visit_date_range, with_churn_label
from servicebay.operators.layout import estimate_task_count
from servicebay.operators.ranking import (
    cumulative_distribution,
    lower_quantile,
    percentile_rank,
    top_k,
    with_row_number,
)
from servicebay.operators.relational import with_summary_columns, look_up
from servicebay.operators.splits import SEED, shuffled_order
from servicebay.session import run_in_parallel
from servicebay.sources.scratch import materialize

# Weights of the spend rank and the visit rank in the LTV score.
RANK_WEIGHTS = (0.6, 0.4)

TOP_FRACTION = 0.2
SAMPLE_PER_TIER = 1000
MIGRATION_DAYS = 365
NEW_CUSTOMER = "New"

# Number of quantiles used for approximate ranks, each with a rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_POINTS = 1000
_SKETCH_ACCURACY = 10_000


def _ltv_score(weights: tuple[float, float] = RANK_WEIGHTS) -> Column:
    spend_weight, visit_weight = weights
    return col("spend_rank") * spend_weight + col("visit_rank") * visit_weight


def _rank_table(
    customers: DataFrame, value: str, rank: str, groups: Sequence[str]
) -> DataFrame:
    return cumulative_distribution(customers, value, groups).select(
        *groups, value, "known", percentile_rank().alias(rank)
    )


def _with_tier_thresholds(
    scored: DataFrame, groups: Sequence[str], quantiles: tuple[float, float]
) -> DataFrame:
    lower, upper = (lower_quantile("ltv_score", fraction) for fraction in quantiles)
    thresholds = (
        cumulative_distribution(scored, "ltv_score", groups)
        .groupBy(*groups)
        .agg(lower.alias("lower"), upper.alias("upper"), F.sum("known").alias("known"))
    )
    return (
        look_up(scored, materialize(thresholds), groups, "known", "customer_id")
        if groups
        else with_summary_columns(scored, thresholds)
    )


def with_value_tiers(
    customers: DataFrame,
    groups: Sequence[str] = (),
    weights: tuple[float, float] = RANK_WEIGHTS,
    quantiles: tuple[float, float] = VALUE_TIER_QUANTILES,
) -> DataFrame:
    """Add exact ``spend_rank``, ``visit_rank``, ``ltv_score`` and ``ltv_tier``, computed within each group.

    Only distinct values are sorted; their ranks are then joined back to the customers.
    """
    with_cents = customers.withColumn("spend_cents", to_cents(col("total_spend")))
    spend_ranks, visit_ranks = run_in_parallel(
        customers.sparkSession,
        partial(_rank_table, with_cents, "spend_cents", "spend_rank", groups),
        partial(_rank_table, with_cents, "total_visits", "visit_rank", groups),
    )
    scored = materialize(
        with_cents.transform(
            look_up, spend_ranks, [*groups, "spend_cents"], "known", "customer_id"
        )
        .transform(
            look_up, visit_ranks, [*groups, "total_visits"], "known", "customer_id"
        )
        .select(
            *customers.columns,
            "spend_rank",
            "visit_rank",
            _ltv_score(weights).alias("ltv_score"),
        )
    )
    tier = value_tier(col("ltv_score"), col("lower"), col("upper"))
    return _with_tier_thresholds(scored, groups, quantiles).select(
        *scored.columns, tier.alias("ltv_tier")
    )


def _with_approximate_rank(
    customers: DataFrame, value: str, points: list[float] | None, rank: str
) -> DataFrame:
    """Estimate percentile rank as the fraction of quantile points below the value, counting ties as half."""
    unique_points, counts = np.unique(points or [0.0], return_counts=True)
    # Each point gets its own bucket, which ends at the next representable double.
    splits = np.unique(
        [-np.inf, *unique_points, *np.nextafter(unique_points, np.inf), np.inf]
    )
    cdf = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    ranks = (
        cdf[np.searchsorted(unique_points, splits, "left")]
        + cdf[np.searchsorted(unique_points, splits, "right")]
    ) / 2
    bucketed = Bucketizer(
        splits=splits.tolist(), inputCol=value, outputCol=rank
    ).transform(customers)
    return bucketed.withColumn(rank, constant_array(ranks)[col(rank).cast("int")])


def with_approximate_value_tiers(customers: DataFrame) -> DataFrame:
    """Add ``approx_score`` and ``approx_tier`` without sorting or joining the customers.

    The score is within 0.001 + 1 / n of the exact score. It has only a few thousand distinct values, so the
    tier thresholds are computed exactly from the value counts.
    """
    with_cents = customers.withColumn("spend_cents", to_cents(col("total_spend")))
    fractions = evenly_spaced_fractions(_SKETCH_POINTS)
    measures = with_cents.select("spend_cents", "total_visits").repartition(
        estimate_task_count(with_cents)
    )
    spend_points, visit_points = measures.agg(
        percentile_approx("spend_cents", fractions, _SKETCH_ACCURACY),
        percentile_approx(
            col("total_visits").cast("double"), fractions, _SKETCH_ACCURACY
        ),
    ).first()
    scored = (
        with_cents.transform(
            _with_approximate_rank, "spend_cents", spend_points, "spend_rank"
        )
        .transform(_with_approximate_rank, "total_visits", visit_points, "visit_rank")
        .select(
            *customers.columns, round_half_even(_ltv_score(), 4).alias("approx_score")
        )
    )
    scores, counts = np.array(
        sorted(scored.groupBy("approx_score").count().collect()) or [(0.0, 1)]
    ).T
    positions = np.floor(np.multiply(VALUE_TIER_QUANTILES, counts.sum() - 1))
    lower, upper = scores[
        np.searchsorted(np.cumsum(counts), positions, "right")
    ].tolist()
    return scored.withColumn(
        "approx_tier", value_tier(col("approx_score"), lower, upper)
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Compute customer count, average service cost, revenue, average visits and revenue share per non-empty tier."""
    tier_metrics = segments.groupBy("ltv_tier").agg(
        count("*").alias("customer_count"),
        round_half_even(mean("avg_service_cost"), 2).alias("avg_spend"),
        round_half_even(total("total_spend"), 2).alias("total_revenue"),
        round_half_even(avg("total_visits"), 2).alias("avg_visits"),
    )
    grand_total = F.sum("total_revenue").over(Window.partitionBy())
    return tier_metrics.withColumn(
        "revenue_share_pct",
        round_half_even(percentage(col("total_revenue"), grand_total), 1),
    )


def revenue_concentration(
    segments: DataFrame, top_fraction: float = TOP_FRACTION
) -> DataFrame:
    """Return a single row with the revenue share of the top customers by LTV and the size of each tier."""
    ranked = with_row_number(
        segments.select("customer_id", "ltv_score", "ltv_tier", "total_spend"),
        [desc("ltv_score"), "customer_id"],
        size="customers",
    )
    is_top_customer = col("place") <= floor(col("customers") * top_fraction)
    top_revenue = total(when(is_top_customer, col("total_spend")))
    total_revenue = total("total_spend")
    tier_aliases = {
        tier: f"{tier} customers".lower().replace(" ", "_") for tier in VALUE_TIERS
    }
    tier_sizes = (
        count_if(col("ltv_tier") == tier).alias(name)
        for tier, name in tier_aliases.items()
    )
    return ranked.agg(
        count("*").alias("customers"),
        count_if(is_top_customer).alias("top_customers"),
        top_revenue.alias("top_revenue"),
        total_revenue.alias("total_revenue"),
        try_divide(top_revenue, total_revenue).alias("top_revenue_share"),
        *tier_sizes,
    )


def customer_listing(segments: DataFrame) -> DataFrame:
    """Rank all customers by descending spend."""
    detail_columns = (
        "total_visits",
        "total_spend",
        "avg_service_cost",
        "tenure_days",
        "ltv_tier",
    )
    order_by = [to_cents(col("total_spend")).desc(), "customer_id"]
    return with_row_number(
        segments.select("customer_id", *detail_columns), order_by
    ).select("customer_id", "place", *detail_columns)


def sample_by_tier(
    segments: DataFrame, sample_size: int = SAMPLE_PER_TIER, seed: int = SEED
) -> DataFrame:
    """Draw a deterministic uniform sample from each tier, with a ``weight`` that scales it to the tier's size."""
    customers = segments.select(
        "customer_id", "total_visits", "total_spend", "ltv_tier"
    )
    weights = customers.groupBy("ltv_tier").agg(
        greatest(count("*") / sample_size, lit(1.0)).alias("weight")
    )
    sampled = top_k(customers, sample_size, shuffled_order(seed), ["ltv_tier"])
    return sampled.join(weights, "ltv_tier").select(*customers.columns, "weight")


def tier_migration(visits: DataFrame, lookback_days: int = MIGRATION_DAYS) -> DataFrame:
    """Summarize value tier transitions over the last ``lookback_days`` days.

    Both snapshots are aggregated in a single pass over the visits.
    """
    date_range = materialize(get_visit_date_range(visits))
    on_or_before_cutoff = col("visit_date") <= date_sub("span_end", lookback_days)
    customers = materialize(
        with_summary_columns(visits, date_range)
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_visits"),
            total("service_cost").alias("total_spend"),
            count_if(on_or_before_cutoff).alias("earlier_visits"),
            total(when(on_or_before_cutoff, col("service_cost"))).alias(
                "earlier_spend"
            ),
            total(when(~on_or_before_cutoff, col("service_cost"))).alias("spend_since"),
            F.max("visit_date").alias("last_visit_date"),
        )
    )
    customers_at_cutoff = customers.filter(col("earlier_visits") > 0).select(
        "customer_id",
        col("earlier_visits").alias("total_visits"),
        col("earlier_spend").alias("total_spend"),
    )
    earlier_tiers, current_tiers = run_in_parallel(
        visits.sparkSession,
        *(partial(with_value_tiers, df) for df in (customers_at_cutoff, customers)),
    )
    return (
        with_churn_label(current_tiers, date_range)
        .join(
            earlier_tiers.select("customer_id", col("ltv_tier").alias("earlier_tier")),
            "customer_id",
            "left",
        )
        .fillna(NEW_CUSTOMER, ["earlier_tier"])
        .groupBy("earlier_tier", col("ltv_tier").alias("current_tier"))
        .agg(
            count("*").alias("customers"),
            F.sum("churned").alias("churned_customers"),
            F.sum("spend_since").alias("spend_since"),
        )
    )
