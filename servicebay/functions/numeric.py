"""Numeric expressions and aggregates that treat NaN as null."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    lit,
    nanvl,
    rint,
    split,
    try_divide,
)


def known(value: Column | str) -> Column:
    """Return the value as a double, replacing NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None).cast("double"))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and turns infinities into NaN, evaluating the input only once.
    return known(value % math.inf)


def total(value: Column | str) -> Column:
    """Return the group sum, ignoring null and NaN, or 0 if there are no valid values."""
    return coalesce(F.sum(known(value)), lit(0.0))


def mean(value: Column | str) -> Column:
    """Return the group mean, ignoring null and NaN, or null if there are no valid values."""
    return avg(known(value))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(numerator, denominator) * 100


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back, all in double precision to match the report definitions."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def to_cents(amount: Column) -> Column:
    """Convert to whole cents, for comparing sums whose floating-point error depends on summation order."""
    return rint(amount * 100)


def sum_and_count(*names: str) -> list[Column]:
    """Return mergeable partial aggregates ``<name>_sum`` and ``<name>_count``, ignoring null and NaN."""
    return [
        agg_fn(known(name)).alias(f"{name}_{suffix}")
        for name in names
        for suffix, agg_fn in (("sum", F.sum), ("count", count))
    ]


def merged_total(name: str) -> Column:
    """Compute ``total`` by merging partial aggregates from ``sum_and_count``."""
    return coalesce(F.sum(f"{name}_sum"), lit(0.0))


def merged_mean(name: str) -> Column:
    """Compute ``mean`` by merging partial aggregates from ``sum_and_count``."""
    return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))


def constant_array(values: Iterable[float], element_type: str = "double") -> Column:
    """Build a non-empty numeric array from one string literal, because a long list of literals is slow to build."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def evenly_spaced_fractions(num_bins: int) -> Column:
    """Return the midpoints of ``num_bins`` equal-width bins between 0 and 1."""
    return constant_array((i + 0.5) / num_bins for i in range(num_bins))
