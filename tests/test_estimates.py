"""Tests that approximate and sampled results stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, current_date, lit, sqrt, when

from servicebay.operators import metrics, scorecards, segments
from servicebay.queries import (
    customers,
    customers_sql,
    inputs,
    reports,
    reports_sql,
    scores,
)
from tests.support import pairwise_auc, run_sql, table, collect_sorted_tuples


def assert_tiers_within_bounds(approximate, exact):
    joined = approximate.merge(exact, on="customer_id", validate="1:1")
    n = len(exact)
    thresholds = np.sort(exact.ltv_score)[[int(0.5 * (n - 1)), int(0.8 * (n - 1))]]
    outside_margin = (
        np.abs(joined.ltv_score.to_numpy()[:, None] - thresholds).min(axis=1)
        > 0.002 + 2 / n
    )
    assert (
        len(joined) == n
        and (joined.approx_score - joined.ltv_score).abs().max() <= 0.001 + 1 / n
    )
    assert (joined.approx_tier == joined.ltv_tier)[outside_margin].all()


def test_approximate_tiers(spark, data_dir):
    exact = run_sql(data_dir, customers_sql.SEGMENT_CUSTOMERS).to_pandas()
    assert_tiers_within_bounds(
        customers.approx_ltv_tiers(spark, data_dir).toPandas(), exact
    )


def test_approximate_tiers_when_half_the_customers_tie(spark):
    is_tied = col("id") % 2 == 0
    customers_df = spark.range(60_001).select(
        col("id").alias("customer_id"),
        when(is_tied, 1).otherwise(col("id") % 9 + 2).alias("total_visits"),
        when(is_tied, 0.0).otherwise(sqrt("id") * 100).alias("total_spend"),
    )
    approximate_df = segments.with_approximate_value_tiers(customers_df)
    assert_tiers_within_bounds(
        approximate_df.toPandas(), segments.with_value_tiers(customers_df).toPandas()
    )


def test_stratified_sample_is_deterministic_and_representative(spark, medium_dir):
    population = run_sql(medium_dir, customers_sql.SEGMENT_CUSTOMERS).to_pandas()
    sample = customers.spend_visits_sample(spark, medium_dir).toPandas()
    for tier, stratum in population.groupby("ltv_tier"):
        sampled = sample[sample.ltv_tier == tier]
        assert (
            len(sampled)
            == len(set(sampled.customer_id) & set(stratum.customer_id))
            == min(1000, len(stratum))
        )
        assert sampled.weight.sum() == pytest.approx(len(stratum))
        ecdfs = [
            np.sort(rows.total_spend).searchsorted(stratum.total_spend, "right")
            / len(rows)
            for rows in (sampled, stratum)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.08
    reordered_sample_df = segments.sample_by_tier(
        spark.createDataFrame(population[::-1]).repartition(5)
    )
    assert set(reordered_sample_df.toPandas().customer_id) == set(sample.customer_id)


def test_approximate_distinct_customers(spark, data_dir):
    exact = {
        tuple(row.values())[:3]: row
        for row in run_sql(data_dir, reports_sql.WORKSHOP_SCORECARD).to_pylist()
    }
    estimates = reports.approx_distinct_customers(spark, data_dir).collect()
    assert {row[:3] for row in estimates} == exact.keys()
    for row in estimates:
        assert row.visits == exact[row[:3]]["visits"]
        assert row.approx_customers == pytest.approx(
            exact[row[:3]]["customers"], rel=0.05, abs=2
        )


def test_customer_estimates_ignore_duplicates_and_row_order(spark, medium_dir):
    single_group_df = inputs.visits(spark, medium_dir).withColumns(
        {"workshop_location": lit("a"), "visit_date": current_date()}
    )

    def collect_estimates(visits_df):
        return collect_sorted_tuples(
            scorecards.estimate_customers(scorecards.customer_sketches(visits_df)),
            "grain",
            "approx_customers",
        )

    assert collect_estimates(single_group_df.coalesce(1)) == collect_estimates(
        single_group_df.union(single_group_df).repartition(7)
    )


def test_monthly_auc(spark, data_dir):
    sql = """
        SELECT DISTINCT *, date_trunc('month', scored_at)::DATE AS month_start FROM score_log
        WHERE outcome IS NOT NULL AND churn_probability BETWEEN 0 AND 1
    """
    grouped_scores = (
        run_sql(data_dir, sql).to_pandas().groupby(["model_name", "month_start"])
    )
    estimates = scores.approx_monthly_auc(spark, data_dir).collect()
    assert len(estimates) == len(grouped_scores)
    for model, month, positives, negatives, auc in estimates:
        group = grouped_scores.get_group((model, month))
        assert (positives, negatives) == (group.outcome.sum(), (~group.outcome).sum())
        assert auc == pytest.approx(
            pairwise_auc(group.outcome, group.churn_probability), abs=0.003
        )


def test_approximate_auc_with_nearly_identical_scores(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 80_000)
    probabilities = 0.5 + 1e-9 * np.where(
        rng.random(80_000) < 0.3, 0, rng.normal(labels, 1)
    )
    scores_df = table(
        spark,
        "model int, label int, churn_probability double",
        zip(labels * 0, labels, probabilities, strict=True),
    )
    positives = labels.sum()
    exact = (
        pd.Series(probabilities).rank()[labels == 1].mean() - (positives + 1) / 2
    ) / (len(labels) - positives)
    assert metrics.approximate_auc(
        scores_df, "label", ["model"]
    ).first().approx_auc == pytest.approx(exact, abs=0.003)
