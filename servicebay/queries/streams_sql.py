"""DuckDB reference SQL that computes the final output of each streaming query in batch."""

from servicebay.queries.changes_sql import EFFECTIVE_CHANGES
from servicebay.queries.cleaning_sql import imputed_visits_sql
from servicebay.queries.inputs_sql import (
    FEATURES,
    SCORED_FEATURES,
    VISITS,
    nan_to_null_sql,
)
from servicebay.queries.scores_sql import CURRENT_SCORES

STREAM_CLEAN_VISITS = imputed_visits_sql(VISITS)

STREAM_DAILY_DEMAND = f"""
SELECT visit_date, service_type, count(*) AS visits, coalesce(sum(service_cost), 0) AS revenue
FROM {nan_to_null_sql(EFFECTIVE_CHANGES)} WHERE NOT voided AND service_type IS NOT NULL
GROUP BY ALL
"""

STREAM_MONTHLY_OVERVIEW = f"""
SELECT date_trunc('month', visit_date)::DATE AS month_start, count(*) AS visits,
    count(DISTINCT customer_id) AS customers, coalesce(sum(service_cost), 0) AS revenue,
    avg(service_cost) AS avg_service_cost, avg(rating) AS avg_rating
FROM {VISITS} GROUP BY ALL
"""

STREAM_CUSTOMER_RISK = f"""
SELECT * EXCLUDE (days_since_last_visit, churned, log_odds, predicted_class) FROM {SCORED_FEATURES}
"""

STREAM_CURRENT_SCORES = f"""
SELECT scores.*, total_spend FROM {CURRENT_SCORES} AS scores LEFT JOIN {FEATURES} USING (customer_id)
"""
