"""Deterministic, stratified holdout splits and cross-validation folds with exact sizes.

Customers are ordered pseudo-randomly by a hash of their ID, so splits are independent of input order and
partitioning, and stable across task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit, when, xxhash64

from servicebay.operators.ranking import with_row_number

SEED = 42

# Assign one in every N customers to the test set.
HOLD_OUT_ONE_IN = 5


def shuffled_order(seed: int = SEED) -> list[Column | str]:
    """Return sort keys that define a pseudo-random total order of customers."""
    return [xxhash64(lit(seed), "customer_id"), "customer_id"]


def with_holdout_split(
    customers: DataFrame,
    label: str,
    seed: int = SEED,
    holdout_divisor: int = HOLD_OUT_ONE_IN,
) -> DataFrame:
    """Add ``is_test``, true for ``1 / holdout_divisor`` of the customers (rounded up), stratified by binary label."""
    ranked = with_row_number(customers, shuffled_order(seed), [label])
    total_count, positive_count = ranked.agg(
        greatest(count("*"), lit(1)), count_if(col(label) == 1)
    ).first()
    test_size = -(-total_count // holdout_divisor)
    # Round to the nearest integer, with ties rounded down.
    test_positives = (2 * test_size * positive_count + total_count - 1) // (
        2 * total_count
    )
    class_test_size = when(col(label) == 1, test_positives).otherwise(
        test_size - test_positives
    )
    return ranked.withColumn("is_test", col("place") <= class_test_size).drop("place")


def with_folds(
    customers: DataFrame, label: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold``, assigned round-robin within each label so that lower folds get any remainder."""
    ranked = with_row_number(customers, shuffled_order(seed), [label])
    return ranked.withColumn(
        "fold", ((col("place") - 1) % num_folds + 1).cast("int")
    ).drop("place")
