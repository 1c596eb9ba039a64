"""Join helpers and DataFrame utilities shared by the other operators."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, lit, struct, when
from pyspark.sql.types import StructType

from servicebay.operators.layout import can_broadcast

# Maximum number of hot keys to broadcast from a large lookup table.
HOT_KEYS = 10_000


def with_summary_columns(table: DataFrame, summary: DataFrame) -> DataFrame:
    """Eagerly collect a single-row summary and add its values to ``table`` as literal columns."""
    (row,) = summary.collect()
    return table.withColumns(
        {
            field.name: lit(row[field.name]).cast(field.dataType)
            for field in summary.schema
        }
    )


def look_up(
    table: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    frequency: str,
    row_id: str,
    hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Left join a materialized lookup table with one row per join key, handling key skew.

    The lookup's ``frequency`` column holds each key's row count in ``table``. If the lookup is too large to
    broadcast, only keys with more than ``1 / hot_keys`` of all rows are broadcast, so at most ``hot_keys`` keys.
    Rows matching those keys are then salted by ``row_id`` for the shuffle join that resolves the remaining keys.
    """
    lookup_values = struct(*lookup.drop(*on, frequency).columns)
    if can_broadcast(lookup):
        joined = table.join(
            broadcast(lookup.select(*on, lookup_values.alias("_entry"))),
            list(on),
            "left",
        )
    else:
        total_rows = lookup.agg(F.sum(frequency)).first()[0] or 0
        hot_lookup = lookup.filter(col(frequency) > total_rows // hot_keys).select(
            *on, lookup_values.alias("_hot_entry")
        )
        salt = when(col("_hot_entry").isNull(), 0).otherwise(F.hash(row_id))
        # Wrap the salt and key in a struct, because Spark would drop a constant column from the shuffle key.
        unsalted_lookup = lookup.select(
            struct(*on, lit(0).alias("salt")).alias("_key"),
            lookup_values.alias("_entry"),
        )
        joined = (
            table.join(broadcast(hot_lookup), list(on), "left")
            .withColumn("_key", struct(*on, salt.alias("salt")))
            .join(unsalted_lookup, "_key", "left")
            .withColumn("_entry", coalesce("_hot_entry", "_entry"))
        )
    return joined.select(*table.columns, "_entry.*")


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to keep Python workers out of the query plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records), struct_type)


def build_label_grid(spark: SparkSession, **labels: Sequence[str | int]) -> DataFrame:
    """Build the Cartesian product of small, fixed label sets, for reports that include empty groups."""
    grid = spark.range(1, numPartitions=1).select()
    for name, values in labels.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    return grid


def rows_with_keys(table: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``keys`` (null-safe semi join). ``keys`` should be deduplicated."""
    return _null_safe_join(table, keys, on, "left_semi")


def rows_without_keys(
    table: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``keys`` (null-safe anti join). ``keys`` should be deduplicated."""
    return _null_safe_join(table, keys, on, "left_anti")


def _null_safe_join(
    table: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    # A downstream groupBy on the same key cannot reuse a null-safe join's partitioning. This lets adaptive query
    # execution split a skewed key across tasks, and lets the groupBy partially aggregate before its shuffle.
    join_keys = keys.select(*(col(name).alias(f"_wanted_{name}") for name in on))
    return table.join(
        join_keys, [col(name).eqNullSafe(col(f"_wanted_{name}")) for name in on], how
    )
