"""DuckDB reference SQL for the customer queries."""

from servicebay.queries.inputs_sql import (
    FEATURES,
    SEGMENTS,
    VISITS,
    customer_features_sql,
    rounded,
    customer_segments_sql,
)

CUSTOMER_FEATURES = f"SELECT * FROM {FEATURES}"

CUSTOMER_SNAPSHOTS = f"""
WITH days AS (
    SELECT unnest(generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM visit_history
),
known_then AS (
    SELECT * FROM days JOIN {VISITS} ON visit_date <= snapshot_date
    WHERE quarter(snapshot_date) <> quarter(snapshot_date + 1)
)
SELECT * FROM {customer_features_sql("known_then", within="snapshot_date")}
"""

COHORT_RETENTION = f"""
WITH dated AS (
    SELECT *, date_trunc('month', min(visit_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
        max(visit_date) OVER () AS last_day
    FROM {VISITS}
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, max(last_day))))::INT AS months_since
    FROM dated GROUP BY cohort_month
)
SELECT grid.cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
    count(customer_id) AS visits, coalesce(sum(service_cost), 0) AS revenue, active_customers / cohort_size AS retention
FROM grid LEFT JOIN dated
    ON grid.cohort_month = dated.cohort_month AND months_since = date_diff('month', dated.cohort_month, visit_date)
GROUP BY 1, 2, 3
"""

SEGMENT_CUSTOMERS = f"""
SELECT customer_id, total_visits, total_spend, spend_rank, visit_rank, ltv_score, ltv_tier FROM {SEGMENTS}
"""

SEGMENT_SUMMARY = f"""
SELECT *, {rounded("total_revenue / nullif(sum(total_revenue) OVER (), 0) * 100", 10)} AS revenue_share_pct
FROM (
    SELECT ltv_tier, count(*) AS customer_count, {rounded("avg(avg_service_cost)", 100)} AS avg_spend,
        {rounded("sum(total_spend)", 100)} AS total_revenue, {rounded("avg(total_visits)", 100)} AS avg_visits
    FROM {SEGMENTS} GROUP BY ltv_tier
)
"""

REVENUE_CONCENTRATION = f"""
SELECT count(*) AS customers, count(*) // 5 AS top_customers,
    coalesce(sum(total_spend) FILTER (in_top), 0) AS top_revenue, coalesce(sum(total_spend), 0) AS total_revenue,
    top_revenue / nullif(total_revenue, 0) AS top_revenue_share,
    count(*) FILTER (ltv_tier = 'Low value') AS low_value_customers,
    count(*) FILTER (ltv_tier = 'Medium value') AS medium_value_customers,
    count(*) FILTER (ltv_tier = 'High value') AS high_value_customers
FROM (
    SELECT *, row_number() OVER (ORDER BY ltv_score DESC, customer_id) <= count(*) OVER () // 5 AS in_top
    FROM {SEGMENTS}
)
"""

CUSTOMER_LISTING = f"""
SELECT customer_id, row_number() OVER (ORDER BY round(total_spend, 2) DESC, customer_id) AS place,
    total_visits, total_spend, avg_service_cost, tenure_days, ltv_tier
FROM {SEGMENTS}
"""

WORKSHOP_VALUE_TIERS = f"""
SELECT workshop_location, customer_id, total_visits, total_spend, ltv_score, ltv_tier
FROM {customer_segments_sql(customer_features_sql(VISITS, within="workshop_location"), within="workshop_location")}
WHERE workshop_location IS NOT NULL
"""

TIER_MIGRATION = f"""
WITH dated AS (SELECT *, visit_date <= max(visit_date) OVER () - 365 AS is_earlier FROM {VISITS}),
earlier_visits AS (SELECT * FROM dated WHERE is_earlier),
since AS (SELECT customer_id, sum(service_cost) AS spend FROM dated WHERE NOT is_earlier GROUP BY ALL)
SELECT coalesce(earlier.ltv_tier, 'New') AS earlier_tier, today.ltv_tier AS current_tier, count(*) AS customers,
    sum(today.churned)::BIGINT AS churned_customers, coalesce(sum(spend), 0) AS spend_since
FROM {SEGMENTS} AS today
LEFT JOIN {customer_segments_sql(customer_features_sql("earlier_visits"))} AS earlier USING (customer_id)
LEFT JOIN since USING (customer_id)
GROUP BY 1, 2
"""
