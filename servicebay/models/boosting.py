"""Hyperparameters and training data partitioning shared by the tree models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from servicebay.operators.splits import SEED
from servicebay.sources.scratch import checkpoint

# Each level of each tree runs a Spark job, so task overhead matters. Use more cores only while partitions stay at
# the minimum size, and add a second wave of tasks only when they would exceed the maximum.
_MIN_PARTITION_ROWS = 5_000
_MAX_PARTITION_ROWS = 250_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for a gradient-boosted tree model."""

    trees: int
    max_depth: int
    learning_rate: float = 0.05
    seed: int = SEED
    min_rows_per_leaf: int = 20
    bins: int = 64

    def parameters(self) -> dict[str, Any]:
        """Return the hyperparameters keyed by their MLlib names."""
        return {
            "maxIter": self.trees,
            "maxDepth": self.max_depth,
            "stepSize": self.learning_rate,
            "seed": self.seed,
            "minInstancesPerNode": self.min_rows_per_leaf,
            "maxBins": self.bins,
        }


class NoTrainingDataError(ValueError):
    """Raised when the training set is empty."""


def training_rows(
    examples: DataFrame, key_columns: Sequence[str], *columns: str
) -> DataFrame:
    """Select ``features`` and ``columns``, partitioned and sorted by key so training is independent of input layout.

    The result is checkpointed to truncate lineage for the many training jobs and let them recover from storage.
    """
    row_count = examples.count()
    if not row_count:
        raise NoTrainingDataError("there are no rows to train on")
    spark = examples.sparkSession
    min_partitions = min(
        math.ceil(row_count / _MIN_PARTITION_ROWS),
        spark.sparkContext.defaultParallelism,
    )
    partitioned = examples.repartition(
        max(min_partitions, math.ceil(row_count / _MAX_PARTITION_ROWS)), *key_columns
    )
    return checkpoint(
        partitioned.sortWithinPartitions(*key_columns).select("features", *columns)
    )
