"""DuckDB reference SQL for the queries that apply the pretrained churn model."""

from servicebay.models.churn import CHURN_INPUTS
from servicebay.queries.cleaning_sql import CLEAN_VISITS
from servicebay.queries.inputs_sql import (
    FEATURES,
    SCORED_FEATURES,
    customer_features_sql,
    present,
    rounded,
    customer_segments_sql,
)

SCORE_SAVED_CHURN_MODEL = f"""
SELECT customer_id, log_odds, churn_probability, predicted_class, risk_tier FROM {SCORED_FEATURES}
"""

TOP_CHURN_RISKS = f"""
SELECT customer_id, place, {rounded("total_spend", 1000)} AS total_spend, total_visits,
    {rounded("avg_rating", 1000)} AS avg_rating, days_since_last_visit,
    {rounded("churn_probability", 1000)} AS churn_probability
FROM (SELECT *, row_number() OVER (ORDER BY churn_probability DESC, customer_id)::INT AS place FROM {SCORED_FEATURES})
WHERE place <= 15
"""

TOP_RISK_EXPORT = f"""
SELECT {present("customer_id")} AS customer_id, total_spend, total_visits, avg_rating, churn_probability
FROM (SELECT * FROM {SCORED_FEATURES} ORDER BY churn_probability DESC, customer_id LIMIT 10)
"""

CUSTOMER_RISK_COUNTS = f"""
SELECT risk_tier, count(customer_id) AS customers
FROM (SELECT unnest(['Low risk', 'Medium risk', 'High risk']) AS risk_tier)
LEFT JOIN {SCORED_FEATURES} USING (risk_tier)
GROUP BY risk_tier
"""

WORKSHOP_OUTREACH_LISTS = f"""
WITH homes AS (
    SELECT customer_id, workshop_location FROM visit_history WHERE workshop_location IS NOT NULL
    GROUP BY customer_id, workshop_location
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY count(*) DESC, max(visit_date) DESC, workshop_location
    )
)
SELECT workshop_location,
    row_number() OVER (PARTITION BY workshop_location ORDER BY churn_probability DESC, customer_id)::INT AS place,
    customer_id, churn_probability, risk_tier, total_spend, days_since_last_visit
FROM {SCORED_FEATURES} JOIN homes USING (customer_id)
QUALIFY place <= 10
"""

VALUE_RISK_MATRIX = f"""
WITH grid AS (
    SELECT ltv_tier, unnest(['Low risk', 'Medium risk', 'High risk']) AS risk_tier
    FROM (SELECT unnest(['Low value', 'Medium value', 'High value']) AS ltv_tier)
)
SELECT ltv_tier, risk_tier, count(customer_id) AS customers, coalesce(sum(scored.total_spend), 0) AS total_spend,
    coalesce(sum(scored.total_spend * churn_probability), 0) AS expected_spend_at_risk
FROM grid LEFT JOIN {customer_segments_sql(SCORED_FEATURES)} AS scored USING (ltv_tier, risk_tier)
GROUP BY ltv_tier, risk_tier
"""

_INPUT_VALUES = ", ".join(
    f"coalesce({name}, 0)::DOUBLE AS {name}" for name in CHURN_INPUTS
)

CHURN_INPUT_DRIFT = f"""
WITH clean AS ({CLEAN_VISITS}),
cells AS (
    FROM (
        SELECT false AS is_new, {_INPUT_VALUES} FROM {FEATURES}
        UNION ALL SELECT true, {_INPUT_VALUES} FROM {customer_features_sql("clean")}
    ) UNPIVOT (value FOR feature IN ({", ".join(CHURN_INPUTS)}))
),
gaps AS (
    SELECT *, abs(
        count(*) FILTER (is_new) OVER upto / nullif(count(*) FILTER (is_new) OVER whole, 0)
        - count(*) FILTER (NOT is_new) OVER upto / nullif(count(*) FILTER (NOT is_new) OVER whole, 0)
    ) AS gap
    FROM cells WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY round(value, 6))
)
SELECT feature, count(*) FILTER (NOT is_new) AS stored_customers, count(*) FILTER (is_new) AS new_customers,
    avg(value) FILTER (NOT is_new) AS stored_mean, avg(value) FILTER (is_new) AS new_mean, max(gap) AS max_gap
FROM (SELECT unnest({list(CHURN_INPUTS)}) AS feature) LEFT JOIN gaps USING (feature) GROUP BY feature
"""
