"""Hash bucketing for key lookups without a full table scan.

Rows are assigned a bucket by hashing their key and are written in bucket order. Filtering on a batch's buckets then
lets the Parquet reader skip all other row groups and pages. The bucket list is bounded regardless of batch size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

BUCKET = "_bucket"
BUCKETS = 2**14


def with_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add the hash bucket of ``key``. A release writes tables with this column in bucket order."""
    return df.withColumn(
        BUCKET, pmod(xxhash64(col(key).cast("string")), lit(BUCKETS)).cast("int")
    )


def rebalance_by_bucket(df: DataFrame) -> DataFrame:
    """Rebalance and sort rows by bucket for writing. Spark splits buckets that are skewed by a hot key."""
    return df.hint("rebalance", col(BUCKET)).sortWithinPartitions(BUCKET)


def bucket_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate matching the buckets of the ``key`` values in ``keys_df``."""
    buckets = (
        with_bucket(keys_df, key)
        .select(BUCKET)
        .distinct()
        .toArrow()[BUCKET]
        .to_pylist()
    )
    return (
        expr(f"{BUCKET} IN ({', '.join(map(str, buckets))})") if buckets else lit(False)
    )
