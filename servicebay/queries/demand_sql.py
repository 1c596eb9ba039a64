"""DuckDB reference SQL for the demand queries."""

from servicebay.queries.inputs_sql import demand_series_sql

DEMAND_SERIES = f"SELECT * FROM {demand_series_sql('visit_history')}"

WORKSHOP_DEMAND_SERIES = f"""
SELECT workshop_location, * EXCLUDE (workshop_location)
FROM {demand_series_sql("visit_history", ("workshop_location", "service_type"))}
"""

DEMAND_MODEL_INPUT = f"""
WITH series AS ({DEMAND_SERIES}),
whole AS (
    SELECT list(DISTINCT service_type ORDER BY service_type) AS types,
        list(visit_date ORDER BY visit_date)[round(0.8 * (count(*) - 1))::BIGINT + 1] AS split_date
    FROM series
)
SELECT series.*, [(other = service_type)::INT FOR other IN types] AS svc_flags, split_date,
    visit_date > split_date AS is_test
FROM series, whole
"""

FORECAST_VS_ACTUAL = """
WITH counts AS (
    SELECT workshop_location, service_type, visit_date AS target_date, count(*) AS n FROM visit_history GROUP BY ALL
)
SELECT model_name, workshop_location, service_type, target_date, predicted, greatest(predicted, 0) AS clipped,
    coalesce(n, 0) AS actual
FROM forecast_log LEFT JOIN counts USING (workshop_location, service_type, target_date)
WHERE workshop_location IS NOT NULL AND service_type IS NOT NULL AND NOT isnan(predicted)
    AND target_date BETWEEN (SELECT min(visit_date) FROM visit_history) AND (SELECT max(visit_date) FROM visit_history)
QUALIFY 1 = row_number() OVER (
    PARTITION BY model_name, workshop_location, service_type, target_date ORDER BY issued_at DESC, forecast_id DESC
)
"""

FORECAST_ERRORS = f"""
SELECT model_name, count(*) AS forecasts,
    sqrt(avg((predicted - actual) ** 2)) AS rmse, avg(abs(predicted - actual)) AS mae,
    sqrt(avg((clipped - actual) ** 2)) AS clipped_rmse, avg(abs(clipped - actual)) AS clipped_mae,
    avg(abs(actual - floor(mean))) AS baseline_mae, avg(abs(actual - mean)) AS mean_baseline_mae,
    100 * (baseline_mae - clipped_mae) / nullif(baseline_mae, 0) AS improvement_pct
FROM (SELECT *, avg(actual) OVER (PARTITION BY model_name) AS mean FROM ({FORECAST_VS_ACTUAL}))
GROUP BY model_name
"""
