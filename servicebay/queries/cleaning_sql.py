"""DuckDB reference SQL for the cleaning queries."""

from servicebay.queries.inputs_sql import (
    PARSE_RULES,
    VISITS,
    as_category,
    as_date,
    present,
    parse_columns_sql,
)
from servicebay.schema import (
    CATEGORY_COLUMNS,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    MONEY_COLUMNS,
    NUMBER_COLUMNS,
)

_VALID_VISITS = f"""(
    SELECT * FROM (SELECT visit_id, {parse_columns_sql(PARSE_RULES)} FROM raw_visits)
    WHERE customer_id IS NOT NULL AND visit_date IS NOT NULL
)"""


def imputed_visits_sql(median_source: str) -> str:
    imputed_columns = (
        f"coalesce({name}, (SELECT median({name}) FROM {median_source})) AS {name}"
        for name in MEASURE_COLUMNS
    )
    return f"WITH usable AS MATERIALIZED {_VALID_VISITS} SELECT * REPLACE ({', '.join(imputed_columns)}) FROM usable"


CLEAN_VISITS = imputed_visits_sql("usable")

PARSE_VISIT_DATES = (
    f"SELECT visit_id, {parse_columns_sql(DATE_COLUMNS)} FROM raw_visits"
)
PARSE_MONEY = f"SELECT visit_id, {parse_columns_sql(MONEY_COLUMNS)} FROM raw_visits"
PARSE_PLAIN_NUMBERS = (
    f"SELECT visit_id, {parse_columns_sql(NUMBER_COLUMNS)} FROM raw_visits"
)
NORMALIZE_CATEGORIES = (
    f"SELECT visit_id, {parse_columns_sql(CATEGORY_COLUMNS)} FROM raw_visits"
)
PARSE_FLAGS = f"SELECT visit_id, {parse_columns_sql(FLAG_COLUMNS)} FROM raw_visits"

REJECTED_VISITS = f"""
SELECT visit_id, customer_id, visit_date, {present("customer_id")} IS NULL AS no_customer,
    CASE WHEN {present("visit_date")} IS NULL THEN 'missing'
        WHEN {as_date("visit_date")} IS NULL THEN 'unreadable' END AS date_problem
FROM raw_visits
WHERE no_customer OR date_problem IS NOT NULL
"""

IMPUTATION_MEDIANS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS known_values, count(*) - count({name}) AS null_values,
        median({name}) AS median_value
    FROM {_VALID_VISITS}
    """ for name in MEASURE_COLUMNS)

CLEANING_AUDIT = " UNION ALL ".join(f"""
    SELECT {as_category("workshop_location")} AS workshop_location, '{name}' AS column_name,
        count(*) - count({present(name)}) AS missing_cells,
        count({present(name)}) - count({rule(name)}) AS unreadable_cells, count({rule(name)}) AS usable_cells
    FROM raw_visits GROUP BY 1
    """ for name, rule in PARSE_RULES.items() if name != "notes")

_TEXT_WITHOUT_MARKERS = ", ".join(
    f"{present(name)} AS {name}" for name in ("customer_id", *CATEGORY_COLUMNS, "notes")
)

CSV_STAGE_ROUND_TRIP = f"SELECT * REPLACE ({_TEXT_WITHOUT_MARKERS}) FROM {VISITS}"
