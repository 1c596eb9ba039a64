"""DuckDB reference SQL for the change feed queries. Each result is fully recomputed from the merged visits."""

from servicebay.queries.inputs_sql import (
    FEATURES,
    SEGMENTS,
    customer_features_sql,
    churn_scores_sql,
    customer_segments_sql,
    demand_series_sql,
    nan_to_null_sql,
)
from servicebay.schema import VISIT_COLUMNS

EFFECTIVE_CHANGES = """(
    SELECT * FROM visit_changes WHERE voided OR (customer_id IS NOT NULL AND visit_date IS NOT NULL)
    QUALIFY 1 = row_number() OVER (PARTITION BY visit_id ORDER BY change_id DESC)
)"""

_MERGED_VISITS = f"""(
    SELECT * FROM visit_history ANTI JOIN {EFFECTIVE_CHANGES} USING (visit_id)
    UNION ALL
    SELECT {", ".join(VISIT_COLUMNS)} FROM {EFFECTIVE_CHANGES} WHERE NOT voided
)"""

MERGE_VISIT_CHANGES = f"SELECT * FROM {_MERGED_VISITS}"

REFRESH_DEMAND_SERIES = f"SELECT * FROM {demand_series_sql(_MERGED_VISITS)}"

REFRESH_CUSTOMER_FEATURES = f"""
SELECT refreshed.*, stored.churned AS was_churned
FROM {customer_features_sql(nan_to_null_sql(_MERGED_VISITS))} AS refreshed LEFT JOIN {FEATURES} AS stored USING (customer_id)
"""

UPDATE_RUN = f"""
SELECT customer_id, now.total_visits, now.total_spend, now.churned, now.ltv_score, now.ltv_tier, now.churn_probability,
    now.risk_tier, earlier.ltv_tier AS earlier_ltv_tier, earlier.risk_tier AS earlier_risk_tier
FROM {churn_scores_sql(customer_segments_sql(customer_features_sql(nan_to_null_sql(_MERGED_VISITS))))} AS now
FULL JOIN {churn_scores_sql(SEGMENTS)} AS earlier USING (customer_id)
"""
