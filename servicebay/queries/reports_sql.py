"""DuckDB reference SQL for the report queries."""

from servicebay.queries.churn_sql import SCORE_SAVED_CHURN_MODEL, TOP_CHURN_RISKS
from servicebay.queries.customers_sql import CUSTOMER_LISTING, SEGMENT_SUMMARY
from servicebay.queries.inputs_sql import SCORED_FEATURES, SEGMENTS, VISITS
from servicebay.schema import CATEGORY_COLUMNS

OVERVIEW_KPIS = f"""
SELECT count(*) AS total_services, count(DISTINCT customer_id) AS unique_customers,
    avg(service_cost) AS avg_service_cost, avg(rating) AS avg_rating
FROM {VISITS}
"""

MONTHLY_VOLUME = """
SELECT date_trunc('month', visit_date)::DATE AS month_start, count(*) AS visits FROM visit_history GROUP BY ALL
"""

TOP_SERVICE_TYPES = """
SELECT service_type, count(*) AS visits, row_number() OVER (ORDER BY count(*) DESC, service_type)::INT AS place
FROM visit_history WHERE service_type IS NOT NULL GROUP BY service_type QUALIFY place <= 10
"""

RATING_DISTRIBUTION = f"SELECT rating, count(*) AS visits FROM {VISITS} WHERE rating IS NOT NULL GROUP BY ALL"

SERVICE_TYPE_OPTIONS = r"""
SELECT service_type,
    coalesce(array_to_string([
        if(i > 1 AND regexp_matches(service_type[i - 1], '\pL'), lower(service_type[i]), upper(service_type[i]))
        FOR i IN generate_series(1, length(service_type))
    ], ''), '') AS label,
    row_number() OVER (ORDER BY service_type)::INT AS place
FROM (SELECT DISTINCT service_type FROM visit_history WHERE service_type IS NOT NULL)
"""

SERVICE_DAILY_HISTORY = """
SELECT service_type, visit_date, count(*) AS visits FROM visit_history WHERE service_type IS NOT NULL GROUP BY ALL
"""

KPI_SNAPSHOT = f"""
SELECT count(*) FILTER (ltv_tier = 'High value') AS high_value_customers, avg(total_spend) AS avg_revenue_per_customer,
    (SELECT avg(return_visit) FROM visit_history) AS return_visit_rate
FROM {SEGMENTS}
"""

# The insight summary metrics, excluding the narrative text.
INSIGHT_FIGURES = f"""
SELECT coalesce(sum(total_spend), 0) AS total_revenue,
    (
        SELECT label FROM ({TOP_SERVICE_TYPES}) AS top JOIN ({SERVICE_TYPE_OPTIONS}) USING (service_type)
        WHERE top.place = 1
    ) AS top_service,
    (SELECT avg(rating) FROM {VISITS}) AS avg_rating,
    (SELECT coalesce(avg(rating) >= 4, false) FROM {VISITS}) AS strong_quality,
    count(*) FILTER (ltv_tier = 'High value') AS high_value_customers,
    100 * sum(if(ltv_tier = 'High value', total_spend, 0)) / nullif(sum(total_spend), 0) AS high_value_revenue_pct,
    (
        SELECT coalesce(sum(total_spend), 0)
        FROM (SELECT total_spend FROM {SCORED_FEATURES} ORDER BY churn_probability DESC, customer_id LIMIT 10)
    ) AS spend_at_risk
FROM {SEGMENTS}
"""

STORED_INSIGHT_FIGURES = f"""
SELECT risk_list, if(risk_list = 'present', (SELECT least(count(*), 10) FROM {SEGMENTS}), 0) AS listed_customers,
    figures.* REPLACE (if(risk_list = 'present', spend_at_risk, 0) AS spend_at_risk)
FROM ({INSIGHT_FIGURES}) AS figures, (VALUES ('absent'), ('present')) AS lists(risk_list)
"""

DASHBOARD_REFRESH = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{page}' AS page, count(*) AS row_count FROM ({query})"
    for name, page, query in (
        ("overview_kpis", "overview", OVERVIEW_KPIS),
        ("monthly_volume", "overview", MONTHLY_VOLUME),
        ("top_service_types", "overview", TOP_SERVICE_TYPES),
        ("rating_distribution", "overview", RATING_DISTRIBUTION),
        ("service_type_options", "demand", SERVICE_TYPE_OPTIONS),
        ("service_daily_history", "demand", SERVICE_DAILY_HISTORY),
        ("score_saved_churn_model", "churn", SCORE_SAVED_CHURN_MODEL),
        ("top_churn_risks", "churn", TOP_CHURN_RISKS),
        ("segment_summary", "segments", SEGMENT_SUMMARY),
        ("customer_listing", "segments", CUSTOMER_LISTING),
        ("insight_summary", "insight", INSIGHT_FIGURES),
        ("kpi_snapshot", "insight", KPI_SNAPSHOT),
    )
)

WORKSHOP_SCORECARD = f"""
WITH dated AS (SELECT *, date_trunc('month', visit_date)::DATE AS month_start FROM {VISITS}),
services AS (
    SELECT grouping(workshop_location, month_start) AS level, workshop_location, month_start, service_type,
        count(*) AS n
    FROM dated WHERE service_type IS NOT NULL GROUP BY service_type, CUBE (workshop_location, month_start)
),
figures AS (
    SELECT grouping(workshop_location, month_start) AS level, workshop_location, month_start, count(*) AS visits,
        count(DISTINCT customer_id) AS customers, coalesce(sum(service_cost), 0) AS revenue,
        avg(service_cost) AS avg_service_cost, avg(rating) AS avg_rating, avg(return_visit) AS return_visit_rate
    FROM dated GROUP BY CUBE (workshop_location, month_start) HAVING count(*) > 0
)
SELECT ['workshop_month', 'workshop', 'month', 'total'][level + 1] AS grain, * EXCLUDE (level),
    (
        SELECT first(service_type ORDER BY n DESC, service_type) FROM services
        WHERE services.level = figures.level
            AND services.workshop_location IS NOT DISTINCT FROM figures.workshop_location
            AND services.month_start IS NOT DISTINCT FROM figures.month_start
    ) AS top_service
FROM figures
"""

CATEGORY_BREAKDOWN = f"""
SELECT category, category_value, count(*) AS visits, count(DISTINCT customer_id) AS customers,
    coalesce(sum(service_cost), 0) AS revenue,
    100 * revenue / nullif(sum(sum(service_cost)) OVER (PARTITION BY category), 0) AS revenue_share_pct,
    avg(rating) AS avg_rating, median(wait_time_mins) AS median_wait_mins
FROM {VISITS} UNPIVOT (category_value FOR category IN ({", ".join(CATEGORY_COLUMNS)}))
GROUP BY category, category_value
"""
