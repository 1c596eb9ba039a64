"""Isotonic calibration, which maps each model's scores to observed churn rates.

The pool adjacent violators algorithm (PAVA) merges neighbouring scores until the observed rates are increasing.
Merge order does not matter, so each task pools one range partition of a model's scores, and the few remaining steps
are then merged across progressively wider ranges.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    xxhash64,
)

from servicebay.operators.ranking import with_running_totals
from servicebay.operators.relational import look_up
from servicebay.sources.scratch import materialize, materialize_with_metrics

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of adjacent score ranges that one task merges in each pass after the first.
FAN_IN = 64


def _pool_adjacent_violators(scores: pd.DataFrame) -> pd.DataFrame:
    """Pool all runs of scores with non-increasing rates at once, repeating until the rates strictly increase.

    Rates are compared exactly by cross-multiplying the integer counts.
    """
    scores = scores.sort_values("churn_probability")
    starts = np.arange(len(scores))
    counts = scores[["positives", "negatives"]].to_numpy()
    if counts.sum() >= 2**32:
        counts = counts.astype(object)
    while True:
        is_block_start = np.append(
            True, counts[:-1, 0] * counts[1:, 1] < counts[1:, 0] * counts[:-1, 1]
        )
        if is_block_start.all():
            positives, negatives = counts.astype(np.int64).T
            return scores.iloc[starts].assign(positives=positives, negatives=negatives)
        starts = starts[is_block_start]
        counts = np.add.reduceat(counts, np.flatnonzero(is_block_start))


def fit_calibration(counts: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Fit a step function per model from ``score_counts``.

    Each step maps scores from its ``churn_probability`` up to the next step to its ``calibrated`` rate.
    """
    partitioned = counts.repartitionByRange(
        "model_name", "churn_probability"
    ).withColumn("slice", spark_partition_id())
    steps, metrics = materialize_with_metrics(partitioned, last=F.max("slice"))
    schema = steps.schema
    last_slice = metrics["last"] or 0
    steps = steps.groupBy("model_name", "slice").applyInPandas(
        _pool_adjacent_violators, schema
    )
    while last_slice:
        last_slice //= fan_in
        regrouped = steps.withColumn("slice", (col("slice") / fan_in).cast("int"))
        steps = regrouped.groupBy("model_name", "slice").applyInPandas(
            _pool_adjacent_violators, schema
        )
    rate = col("positives") / (col("positives") + col("negatives"))
    return steps.select("model_name", "churn_probability", rate.alias("calibrated"))


def apply_calibration(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add a ``calibrated`` column. Scores below a model's first step use that step; models without steps get null.

    Scores and steps are sorted together, so the running count of steps identifies the step for each score.
    """
    key_columns = ["model_name", "churn_probability"]
    rate = F.max("calibrated").alias("calibrated")
    distinct_scores = (
        scores.where(col("churn_probability").between(0, 1))
        .select(*key_columns)
        .unionByName(steps, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(rate, count("calibrated").alias("steps"), count("*").alias("scores"))
    )
    cumulative = with_running_totals(
        distinct_scores, ["churn_probability"], ["steps"], ["model_name"]
    )
    indexed = cumulative.select(
        *key_columns,
        "calibrated",
        "scores",
        greatest("steps_running", lit(1)).alias("step")
    )
    step_key = ["model_name", "step"]
    rates = materialize(indexed.groupBy(*step_key).agg(rate, count("*").alias("n")))
    lookup = look_up(
        indexed.drop("calibrated"), rates, step_key, "n", "churn_probability"
    ).drop("step")
    salted = scores.withColumn("_salt", xxhash64(*scores.columns))
    return look_up(salted, materialize(lookup), key_columns, "scores", "_salt").drop(
        "_salt"
    )
