"""Feature standardisation for scale-sensitive models."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, stddev_pop, struct, when


class Scale(NamedTuple):
    """A column's mean and population standard deviation. Both are None for empty input."""

    mean: float | None
    stddev: float | None

    def standardize(self, col: Column) -> Column:
        """Return the column's z-score, or 0 if the column is constant."""
        return (col - self.mean) / self.stddev if self.stddev else lit(0.0)


def compute_scales(df: DataFrame, columns: Mapping[str, Column]) -> dict[str, Scale]:
    """Compute each column's scale in one pass. Constant columns get a stddev of exactly 0 to avoid rounding error."""

    def scale_expr(col: Column) -> Column:
        return struct(
            avg(col), when(F.min(col) == F.max(col), 0.0).otherwise(stddev_pop(col))
        )

    stats = df.agg(
        *(scale_expr(col).alias(name) for name, col in columns.items())
    ).first()
    return {name: Scale(*stats[name]) for name in columns}
