"""Test an eight-visit dataset against manually calculated results."""

from datetime import date

import pytest

from servicebay.operators import customers, demand, insights, overview, segments
from servicebay.queries.reports import kpi_snapshot
from tests.support import (
    assert_same_rows,
    table,
    collect_sorted_tuples,
    make_visit,
    create_visits_df,
)


@pytest.fixture(scope="module")
def visits(spark):
    records = [
        ("A", 1, "oil", 100),
        ("B", 1, "oil", 200),
        ("A", 3, "brake", 300),
        ("E", 4, None, 150),
        ("C", 6, "oil", 200),
        ("D", 7, "brake", 50),
        ("A", 9, "oil", 100),
        ("E", 9, "oil", 150),
    ]
    rows = (
        make_visit(
            customer_id,
            f"2024-01-0{day}",
            service_type=service_type,
            service_cost=cost,
            rating=4,
        )
        for customer_id, day, service_type, cost in records
    )
    return create_visits_df(spark, *rows)


@pytest.fixture(scope="module")
def tiers(visits):
    return segments.with_value_tiers(customers.customer_features(visits))


def test_demand_series(visits):
    series_df = demand.demand_series(visits)
    oil_pdf = series_df.where("service_type = 'oil'").orderBy("visit_date").toPandas()
    assert series_df.count() == 16
    assert oil_pdf.day_of_week.tolist() == [1, 2, 3, 4, 5, 6, 0, 1]
    assert oil_pdf.service_count.tolist() == [0, 0, 0, 0, 1, 0, 0, 2]
    assert oil_pdf.lag_1.tolist() == [2, 0, 0, 0, 0, 1, 0, 0]
    assert oil_pdf.rolling_7.tolist() == [
        2,
        1,
        2 / 3,
        1 / 2,
        2 / 5,
        1 / 2,
        3 / 7,
        1 / 7,
    ]
    assert demand.split_date(series_df) == date(2024, 1, 8)


def test_service_history_filters_by_service_type(visits):
    assert collect_sorted_tuples(overview.service_history(visits, "brake")) == [
        ("brake", date(2024, 1, day), 1) for day in (3, 7)
    ]


def test_churn_labels_ltv_scores_and_tiers(tiers):
    result_df = tiers.select(
        "customer_id",
        "tenure_days",
        "days_since_last_visit",
        "churned",
        "ltv_score",
        "ltv_tier",
    )
    expected = [
        ("A", 8, 0, 0, 1.0, "High value"),
        ("B", 0, 8, 1, 0.46, "Low value"),
        ("C", 0, 3, 1, 0.46, "Low value"),
        ("D", 0, 2, 0, 0.28, "Low value"),
        ("E", 5, 0, 0, 0.8, "Medium value"),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_business_rules_are_configurable(visits):
    features_df = customers.customer_features(visits, churn_share=0.5)
    spend_only_tiers_df = segments.with_value_tiers(
        features_df, weights=(1.0, 0.0), quantiles=(0.0, 0.5)
    )
    assert collect_sorted_tuples(
        spend_only_tiers_df, "customer_id", "churned", "ltv_score", "ltv_tier"
    ) == [
        ("A", 0, 1.0, "High value"),
        ("B", 1, 0.5, "Medium value"),
        ("C", 0, 0.5, "Medium value"),
        ("D", 0, 0.2, "Low value"),
        ("E", 0, 0.8, "High value"),
    ]


def test_segment_reports(tiers):
    assert collect_sorted_tuples(segments.segment_summary(tiers)) == [
        ("High value", 1, 166.67, 500, 3, 40),
        ("Low value", 3, 150, 450, 1, 36),
        ("Medium value", 1, 150, 300, 2, 24),
    ]
    assert collect_sorted_tuples(segments.revenue_concentration(tiers)) == [
        (5, 1, 500, 1250, 0.4, 3, 1, 1)
    ]


def test_insight_text(spark, visits, tiers):
    row = insights.insight_summary(
        visits, tiers, table(spark, "total_spend double", [(1000.0,), (200.5,)])
    ).first()
    assert row.summary_text == (
        "The workshops have billed 1,250 in revenue. Oil is the service in most demand. "
        "Visits are rated 4.0 on average, so service quality is strong. "
        "High-value customers number 1 and bring 40.0% of revenue. "
        "The customers most likely to leave have spent 1,200, so call them first."
    )


def test_insight_without_top_risks(visits, tiers):
    row = insights.insight_summary(visits, tiers).first()
    assert row.spend_at_risk == 0 and row.summary_text.endswith("40.0% of revenue.")


def test_insight_without_visits(visits, tiers):
    *metrics, summary_text = insights.insight_summary(
        visits.limit(0), tiers.limit(0)
    ).first()
    assert (
        metrics == [0, None, None, False, 0, None, 0] and summary_text.count(".") == 4
    )


def test_return_rate_is_null_without_return_visit_column(spark, visits, tmp_path):
    visits.drop("return_visit").write.parquet(str(tmp_path / "visit_history.parquet"))
    assert collect_sorted_tuples(kpi_snapshot(spark, str(tmp_path))) == [(1, 250, None)]


@pytest.mark.usefixtures("cluster_like")
def test_spend_rank_ties_when_amounts_round_to_same_cent(spark):
    rows = [("a", -0.001, 1), ("b", 0.0, 1), ("c", 0.1 + 0.2, 1), ("d", 0.3, 1)]
    customers_df = table(
        spark, "customer_id string, total_spend double, total_visits bigint", rows
    )
    assert collect_sorted_tuples(
        segments.with_value_tiers(customers_df), "spend_rank"
    ) == [(0.375,), (0.375,), (0.875,), (0.875,)]
