"""Shared DuckDB SQL fragments for the cleaning rules and the main derived tables.

These are straightforward reference implementations that share no logic with the Spark code they are compared against.
"""

from collections.abc import Callable, Iterable

from servicebay.functions.text import MISSING_MARKERS
from servicebay.models.churn import CHURN_INPUTS
from servicebay.schema import (
    CATEGORY_COLUMNS,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    MONEY_COLUMNS,
    NUMBER_COLUMNS,
)

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def matches(text: str, pattern: str) -> str:
    return f"regexp_full_match({trimmed(text)}, '{pattern}')"


def present(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ({MISSING_MARKERS_SQL}) THEN {text} END"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def rounded(expr: str, scale_factor: int) -> str:
    return f"round_even(({expr}) * {scale_factor}, 0) / {scale_factor}"


def as_date(text: str) -> str:
    pattern = r"(\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}|\d{4}-\d\d?-\d\d?)( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"
    parts = rf"regexp_extract_all({text}, '\d+')[1:3]"
    parsed_date = f"try_cast(array_to_string(if(length({parts}[1]) = 4, {parts}, list_reverse({parts})), '-') AS DATE)"
    return f"CASE WHEN {matches(text, pattern)} AND year({parsed_date}) BETWEEN 1678 AND 2261 THEN {parsed_date} END"


def as_money(text: str) -> str:
    amount_text = f"regexp_replace(lower({trimmed(present(text))}), '[,₦$]', '', 'g')"
    multiplier = f"CASE regexp_extract({amount_text}, '^[0-9.]+{WHITESPACE_PATTERN}*([km])', 1) WHEN 'k' THEN 1e3 WHEN 'm' THEN 1e6 ELSE 1 END"
    return finite_or_null(
        f"try_cast(regexp_extract({amount_text}, '^[0-9.]+') AS DOUBLE) * {multiplier}"
    )


def as_number(text: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return finite_or_null(
        f"CASE WHEN {matches(text, pattern)} THEN try_cast({trimmed(text)} AS DOUBLE) END"
    )


def as_category(text: str) -> str:
    return present(
        f"lower(regexp_replace({trimmed(present(text))}, '{WHITESPACE_PATTERN}+', ' ', 'g'))"
    )


def as_flag(text: str) -> str:
    flag_text = f"lower({trimmed(text)})"
    return f"CASE WHEN {flag_text} IN ('yes', 'y', 'true', '1') THEN 1 WHEN {flag_text} IN ('no', 'n', 'false', '0') THEN 0 END"


PARSE_RULES: dict[str, Callable[[str], str]] = {
    "customer_id": present,
    **dict.fromkeys(DATE_COLUMNS, as_date),
    **dict.fromkeys(MONEY_COLUMNS, as_money),
    **dict.fromkeys(NUMBER_COLUMNS, as_number),
    **dict.fromkeys(CATEGORY_COLUMNS, as_category),
    **dict.fromkeys(FLAG_COLUMNS, as_flag),
    "notes": present,
}


def parse_columns_sql(columns: Iterable[str]) -> str:
    return ", ".join(f"{PARSE_RULES[name](name)} AS {name}" for name in columns)


def nan_to_null_sql(visits: str) -> str:
    measures = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in MEASURE_COLUMNS
    )
    return f"(SELECT * REPLACE ({measures}) FROM {visits})"


VISITS = nan_to_null_sql("visit_history")


def demand_series_sql(visits: str, keys: tuple[str, ...] = ("service_type",)) -> str:
    key_columns = ", ".join(keys)
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"""(
    WITH counts AS (SELECT visit_date, {key_columns}, count(*) AS n FROM {visits} WHERE {keys_not_null} GROUP BY ALL),
    grid AS (
        SELECT {key_columns}, unnest(generate_series(
            (SELECT min(visit_date) FROM counts), (SELECT max(visit_date) FROM counts), INTERVAL 1 DAY
        ))::DATE AS visit_date
        FROM (SELECT DISTINCT {key_columns} FROM counts)
    ),
    filled AS (SELECT visit_date, {key_columns}, coalesce(n, 0) AS service_count FROM grid NATURAL LEFT JOIN counts)
    SELECT *, (isodow(visit_date) - 1)::INT AS day_of_week, day(visit_date)::INT AS day_of_month,
        month(visit_date)::INT AS month, (isodow(visit_date) > 5)::INT AS is_weekend,
        (lag(service_count) OVER by_day)::DOUBLE AS lag_1,
        avg(service_count) OVER (by_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7
    FROM filled
    WINDOW by_day AS (PARTITION BY {key_columns} ORDER BY visit_date)
    QUALIFY lag_1 IS NOT NULL
)"""


def customer_features_sql(visits: str, within: str = "") -> str:
    group_columns, window_spec = (
        (f"{within},", f"(PARTITION BY {within})") if within else ("", "()")
    )
    return f"""(
    SELECT *, (last_visit_date - first_visit_date)::INT AS tenure_days,
        (max(last_visit_date) OVER {window_spec} - last_visit_date)::INT AS days_since_last_visit,
        (4 * days_since_last_visit
            > max(last_visit_date) OVER {window_spec} - min(first_visit_date) OVER {window_spec})::INT AS churned
    FROM (
        SELECT {group_columns} customer_id, count(*) AS total_visits, avg(service_cost) AS avg_service_cost,
            coalesce(sum(service_cost), 0) AS total_spend, avg(rating) AS avg_rating,
            avg(wait_time_mins) AS avg_wait_time, avg(parts_cost) AS avg_parts_cost,
            avg(labour_cost) AS avg_labour_cost, max(visit_date) AS last_visit_date,
            min(visit_date) AS first_visit_date, avg(return_visit) AS return_visit_rate,
            max(has_insurance_cover) AS has_insurance, max(promo_code_used) AS used_promo
        FROM {visits} GROUP BY ALL
    )
)"""


def customer_segments_sql(customers: str, within: str = "") -> str:
    partition_clause = f"PARTITION BY {within}" if within else ""

    def percentile_rank_sql(order_by: str) -> str:
        return f"(rank() OVER ({partition_clause} ORDER BY {order_by}) + count(*) OVER ({partition_clause} ORDER BY {order_by})) / 2 / n"

    def tier_threshold_sql(decile: int) -> str:
        return f"max(ltv_score) FILTER (place = {decile} * (n - 1) // 10) OVER ({partition_clause})"

    return f"""(
    WITH sized AS (SELECT *, count(*) OVER ({partition_clause}) AS n FROM {customers}),
    ranked AS (
        SELECT *, {percentile_rank_sql("round(total_spend, 2)")} AS spend_rank, {percentile_rank_sql("total_visits")} AS visit_rank
        FROM sized
    ),
    scored AS (SELECT *, spend_rank * 0.6::DOUBLE + visit_rank * 0.4::DOUBLE AS ltv_score FROM ranked),
    placed AS (SELECT *, row_number() OVER ({partition_clause} ORDER BY ltv_score) - 1 AS place FROM scored)
    SELECT * EXCLUDE (n, place),
        CASE WHEN ltv_score <= {tier_threshold_sql(5)} THEN 'Low value' WHEN ltv_score <= {tier_threshold_sql(8)} THEN 'Medium value'
            ELSE 'High value' END AS ltv_tier
    FROM placed
)"""


FEATURES = customer_features_sql(VISITS)
SEGMENTS = customer_segments_sql(FEATURES)

RISK_TIER = """CASE WHEN churn_probability > 0.7 THEN 'High risk' WHEN churn_probability > 0.4 THEN 'Medium risk'
    WHEN churn_probability > 0 THEN 'Low risk' END"""

_SPLIT_FEATURE_CASES = " ".join(f"WHEN '{name}' THEN {name}" for name in CHURN_INPUTS)


def churn_scores_sql(customers: str) -> str:
    return f"""(
    WITH RECURSIVE profiles AS MATERIALIZED {customers},
    nodes AS MATERIALIZED (
        SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true) FROM churn_trees
    ),
    paths AS (
        SELECT customer_id, unnest((SELECT list(tree_id) FROM churn_trees)) AS tree_id, 0 AS node FROM profiles
        UNION ALL
        SELECT customer_id, tree_id,
            if(coalesce(CASE feature {_SPLIT_FEATURE_CASES} END, 0) <= threshold, left_node, right_node)
        FROM paths JOIN nodes USING (tree_id, node) JOIN profiles USING (customer_id)
        WHERE feature IS NOT NULL
    ),
    sums AS (
        SELECT customer_id, sum(leaf_value ORDER BY tree_id) AS log_odds
        FROM paths JOIN nodes USING (tree_id, node) WHERE feature IS NULL GROUP BY ALL
    )
    SELECT *, 1 / (1 + exp(-log_odds)) AS churn_probability, (churn_probability > 0.5)::INT AS predicted_class,
        {RISK_TIER} AS risk_tier
    FROM profiles JOIN sums USING (customer_id)
)"""


SCORED_FEATURES = churn_scores_sql(FEATURES)
