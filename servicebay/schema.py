"""Visit column groups and schemas for the input and output tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Job card columns, grouped by cleaning rule.
DATE_COLUMNS = ("visit_date", "follow_up_date")
MONEY_COLUMNS = ("service_cost", "parts_cost", "labour_cost")
NUMBER_COLUMNS = ("rating", "service_time_hours", "wait_time_mins")
CATEGORY_COLUMNS = (
    "service_type",
    "vehicle_type",
    "status",
    "workshop_location",
    "referral_source",
    "spare_parts_availability",
    "parts_source",
    "service_priority",
    "customer_type",
    "mechanic_skill_level",
    "payment_mode",
    "service_package",
)
FLAG_COLUMNS = (
    "return_visit",
    "fuel_topup",
    "promo_code_used",
    "has_insurance_cover",
    "request_for_pickup",
    "home_service",
    "towing_required",
    "whatsapp_followup",
)

MEASURE_COLUMNS = MONEY_COLUMNS + NUMBER_COLUMNS
REQUIRED_COLUMNS = ("customer_id", "visit_date")

# Column that holds CSV export records that could not be parsed against the header.
CORRUPT_RECORD = "broken_record"


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


VISIT_SCHEMA = StructType(
    _fields(LongType(), "visit_id")
    + _fields(StringType(), "customer_id")
    + _fields(DateType(), *DATE_COLUMNS)
    + _fields(DoubleType(), *MEASURE_COLUMNS)
    + _fields(StringType(), *CATEGORY_COLUMNS)
    + _fields(IntegerType(), *FLAG_COLUMNS)
    + _fields(StringType(), "notes")
)
VISIT_COLUMNS = tuple(VISIT_SCHEMA.names)

RAW_VISIT_SCHEMA = StructType(
    _fields(LongType(), "visit_id") + _fields(StringType(), *VISIT_COLUMNS[1:])
)

UPLOAD_SCHEMA = StructType(
    _fields(LongType(), "file_id")
    + _fields(StringType(), "file_name")
    + _fields(TimestampType(), "landed_at")
    + _fields(StringType(), "csv_text")
)

CHANGE_SCHEMA = StructType(
    _fields(LongType(), "change_id")
    + _fields(BooleanType(), "voided")
    + _fields(TimestampType(), "changed_at", "received_at")
    + VISIT_SCHEMA.fields
)

SCORE_LOG_SCHEMA = StructType(
    _fields(LongType(), "score_id")
    + _fields(StringType(), "model_name")
    + _fields(TimestampType(), "scored_at")
    + _fields(StringType(), "customer_id")
    + _fields(DoubleType(), "churn_probability")
    + _fields(BooleanType(), "outcome")
)

TOP_RISK_SCHEMA = StructType(
    _fields(StringType(), "customer_id")
    + _fields(DoubleType(), "total_spend")
    + _fields(LongType(), "total_visits")
    + _fields(DoubleType(), "avg_rating", "churn_probability")
)


class SchemaError(ValueError):
    """Raised when a table does not have the columns a job requires."""


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Fail fast with a ``SchemaError`` listing any ``columns`` missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{description} lacks required columns: {', '.join(missing)}")


def present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the given order."""
    return [name for name in columns if name in df.columns]


def subset_schema(schema: StructType, columns: Iterable[str]) -> StructType:
    """Return ``schema`` restricted to ``columns``."""
    return StructType([schema[name] for name in columns])
