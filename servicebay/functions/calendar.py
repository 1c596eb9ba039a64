"""Calendar features and period boundaries, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    dayofmonth,
    floor,
    last_day,
    month,
    trunc,
    unix_seconds,
    year,
)

CALENDAR_FEATURES = ("day_of_week", "day_of_month", "month", "is_weekend")

_SATURDAY = 5
_SECONDS_PER_DAY = 86_400


def calendar_features(date: Column | str) -> dict[str, Column]:
    """Return the demand models' calendar features, keyed by name. ``day_of_week`` is 0 for Monday."""
    weekday = F.weekday(date)
    features = (
        weekday,
        dayofmonth(date),
        month(date),
        (weekday >= _SATURDAY).cast("int"),
    )
    return dict(zip(CALENDAR_FEATURES, features, strict=True))


def month_start(date: Column | str) -> Column:
    """Return the first day of the month containing ``date``."""
    return trunc(date, "month")


def quarter_end(date: Column | str) -> Column:
    """Return the last day of the calendar quarter containing ``date``."""
    return last_day(add_months(trunc(date, "quarter"), 2))


def calendar_months_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of calendar months from ``start_date`` to ``end_date``, ignoring the day of the month."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
