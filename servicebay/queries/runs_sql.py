"""DuckDB reference SQL for the pipeline stage queries that do not train a model."""

from servicebay.queries.cleaning_sql import CLEAN_VISITS
from servicebay.queries.inputs_sql import (
    FEATURES,
    customer_features_sql,
    customer_segments_sql,
    demand_series_sql,
)

BUILD_FEATURE_TABLES = f"""
SELECT 'demand_series' AS table_name, count(*) AS row_count, 9 AS column_count,
    coalesce(sum(service_count), 0)::BIGINT AS visits_covered, NULL::DOUBLE AS churn_rate
FROM {demand_series_sql("visit_history")}
UNION ALL
SELECT 'customer_features', count(*), 16, coalesce(sum(total_visits), 0)::BIGINT, avg(churned) FROM {FEATURES}
"""

RESTART_AFTER_STOP = f"""
WITH clean AS ({CLEAN_VISITS})
SELECT customer_id, total_visits, total_spend, days_since_last_visit, churned, ltv_score, ltv_tier
FROM {customer_segments_sql(customer_features_sql("clean"))}
"""
