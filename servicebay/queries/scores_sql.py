"""DuckDB reference SQL for the score monitoring queries."""

from servicebay.queries.inputs_sql import RISK_TIER

_LABELLED_SCORES = "(SELECT DISTINCT * FROM score_log WHERE outcome IS NOT NULL AND churn_probability BETWEEN 0 AND 1)"

CURRENT_SCORES = f"""(
    SELECT model_name, customer_id, score_id, scored_at, churn_probability, {RISK_TIER} AS risk_tier
    FROM score_log WHERE churn_probability BETWEEN 0 AND 1
    QUALIFY 1 = row_number() OVER (PARTITION BY model_name, customer_id ORDER BY scored_at DESC, score_id DESC)
)"""

RISK_TIER_COUNTS = f"""
WITH grid AS (
    SELECT model_name, unnest(['Low risk', 'Medium risk', 'High risk']) AS risk_tier FROM score_log GROUP BY model_name
)
SELECT model_name, risk_tier, count(customer_id) AS customers
FROM grid LEFT JOIN {CURRENT_SCORES} USING (model_name, risk_tier)
GROUP BY ALL
"""

ROC_AUC = f"""
SELECT model_name, count(*) FILTER (outcome) AS positives, count(*) FILTER (NOT outcome) AS negatives,
    (sum(mean_rank) FILTER (outcome) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank FROM {_LABELLED_SCORES}
    WINDOW upwards AS (PARTITION BY model_name ORDER BY churn_probability)
)
GROUP BY model_name
"""

ROC_CURVE = f"""
WITH points AS (
    SELECT model_name, churn_probability AS threshold, count(*) FILTER (outcome) OVER downwards AS true_positives,
        count(*) FILTER (NOT outcome) OVER downwards AS false_positives
    FROM {_LABELLED_SCORES}
    WINDOW downwards AS (PARTITION BY model_name ORDER BY churn_probability DESC)
    UNION
    SELECT model_name, 2, 0, 0 FROM {_LABELLED_SCORES}
)
SELECT *, true_positives / nullif(max(true_positives) OVER (PARTITION BY model_name), 0) AS tpr,
    false_positives / nullif(max(false_positives) OVER (PARTITION BY model_name), 0) AS fpr
FROM points
"""

CONFUSION_MATRIX = f"""
SELECT model_name, actual_class, predicted_class,
    count(*) FILTER (outcome::INT = actual_class AND (churn_probability > 0.5)::INT = predicted_class) AS scores
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual_class, unnest([0, 1, 0, 1]) AS predicted_class FROM {_LABELLED_SCORES})
GROUP BY model_name, actual_class, predicted_class
"""

CLASSIFICATION_REPORT = f"""
WITH calls AS (
    SELECT model_name, outcome::INT AS actual, (churn_probability > 0.5)::INT AS called, unnest([0, 1]) AS class
    FROM {_LABELLED_SCORES}
),
classes AS (
    SELECT model_name, class::VARCHAR AS report_line,
        coalesce(avg((actual = class)::INT) FILTER (called = class), 0) AS precision_score,
        coalesce(avg((called = class)::INT) FILTER (actual = class), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        count(*) FILTER (actual = class) AS support
    FROM calls GROUP BY model_name, class
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
    weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', avg((actual = called)::INT) AS accuracy, accuracy, accuracy, count(*)
FROM calls WHERE class = 0 GROUP BY model_name
"""
