"""Exact per-customer Shapley values for the features of a tree model, in log-odds of churn.

At a split on a known feature, a tree follows the customer's branch; otherwise it averages its children by cover
(Lundberg, Erion and Lee, arXiv:1802.03888). A leaf's weight is then a product over the features on its path:
for a known feature, 1 if the customer meets its split conditions and 0 if not; for an unknown one, its cover fraction.
The Shapley value of such a product is a polynomial integral (Owen, 1972). It depends only on which conditions the
customer meets, so it is precomputed once per leaf, and each customer needs only table lookups.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    desc,
    inline,
    lit,
    pandas_udf,
    struct,
    xxhash64,
)

from servicebay.models.trees import Tree, TreeModel, input_value
from servicebay.operators.layout import estimate_task_count
from servicebay.operators.ranking import cumulative_distribution, percentile_rank, top_k
from servicebay.schema import require_columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALUE_BANDS = 10


class _PathCondition(NamedTuple):
    """A path's bounds on one feature, and the fraction of training rows that pass its splits on that feature."""

    above: float = -np.inf
    up_to: float = np.inf
    share: float = 1.0


# A leaf's value and the bounds on each feature along its path.
_Leaf = tuple[float, dict[str, _PathCondition]]


def _iter_leaves(
    tree: Tree, path: dict[str, _PathCondition], node_idx: int = 0
) -> Iterator[_Leaf]:
    node = tree[node_idx]
    if node.feature is None:
        yield node.leaf_value, path
        return
    lower, upper, fraction = path.get(node.feature, _PathCondition())
    left = tree[node.left_node].cover
    right = tree[node.right_node].cover
    left_condition = _PathCondition(
        lower, min(upper, node.threshold), fraction * left / (left + right)
    )
    right_condition = _PathCondition(
        max(lower, node.threshold), upper, fraction * right / (left + right)
    )
    yield from _iter_leaves(
        tree, {**path, node.feature: left_condition}, node.left_node
    )
    yield from _iter_leaves(
        tree, {**path, node.feature: right_condition}, node.right_node
    )


def _shapley_table(
    fractions: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute Shapley values for a leaf of value 1: a row per path feature, a column per bitmask of met conditions."""
    gain = (
        np.arange(2 ** len(fractions)) >> np.arange(len(fractions))[:, None] & 1
    ) - fractions[:, None]
    factors = fractions[:, None] + points[:, None, None] * gain
    return gain * np.einsum(
        "p,pic->ic", weights, factors.prod(axis=1, keepdims=True) / factors
    )


def _compute_attributions(
    batches: Iterator[pd.DataFrame], leaves: list[_Leaf]
) -> Iterator[pd.DataFrame]:
    # Gauss-Legendre quadrature with this many points is exact for the longest path.
    points, weights = np.polynomial.legendre.leggauss(
        max((len(path) for _, path in leaves), default=0) // 2 + 1
    )
    tables = [
        value
        * _shapley_table(
            np.array([cond.share for cond in path.values()]),
            (points + 1) / 2,
            weights / 2,
        )
        for value, path in leaves
    ]
    for batch in batches:
        columns = {
            name: np.nan_to_num(values.to_numpy()) for name, values in batch.items()
        }
        sums = {name: np.zeros(len(batch)) for name in columns}
        for (_, path), table in zip(leaves, tables, strict=True):
            bitmask = np.zeros(len(batch), np.min_scalar_type(table.shape[1]))
            for name, (lower, upper, _) in reversed(path.items()):
                bitmask += bitmask + (
                    (columns[name] > lower) & (columns[name] <= upper)
                )
            bitmask = bitmask.astype(np.intp)
            for name, contributions in zip(path, table, strict=True):
                sums[name] += contributions.take(bitmask)
        yield pd.DataFrame(sums)


def attributions(
    customers: DataFrame,
    model: TreeModel,
    inputs: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per customer and feature. A customer's attributions plus ``base_value`` sum to their log-odds."""
    require_columns(
        customers.select(*inputs), model.inputs, "the list of inputs to explain"
    )
    leaves = [leaf for tree in model.trees for leaf in _iter_leaves(tree, {})]
    base_value = float(
        sum(
            value * np.prod([cond.share for cond in path.values()])
            for value, path in leaves
        )
    )

    @pandas_udf(", ".join(f"{name} double" for name in inputs))
    def explain_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _compute_attributions(batches, leaves)

    feature_structs = (
        struct(
            lit(name).alias("feature"),
            col(name).alias("feature_value"),
            col("attributions")[name].alias("attribution"),
        )
        for name in inputs
    )
    # Repartition explicitly: AQE sizes partitions by bytes, a poor measure of this CPU-heavy work.
    return (
        customers.select("customer_id", *keep, *map(input_value, inputs))
        .repartition(estimate_task_count(customers), xxhash64("customer_id"))
        .withColumn("attributions", explain_batches(struct(*inputs)))
        .select(
            "customer_id",
            inline(array(*feature_structs)),
            lit(base_value).alias("base_value"),
            *keep,
        )
    )


def attribution_summary(attributions_df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Rank features by mean absolute attribution."""
    feature_stats = attributions_df.groupBy("feature").agg(
        avg(F.abs("attribution")).alias("mean_abs_attribution"),
        avg("attribution").alias("mean_attribution"),
        F.min("attribution").alias("min_attribution"),
        F.max("attribution").alias("max_attribution"),
    )
    ranked = top_k(
        feature_stats, len(inputs), [desc("mean_abs_attribution"), "feature"]
    )
    return ranked.select("feature", "place", *feature_stats.columns[1:])


def attribution_by_value(
    attributions_df: DataFrame, bands: int = VALUE_BANDS
) -> DataFrame:
    """Return the mean attribution in each percentile band of a feature's values. Equal values share a band."""
    distribution = cumulative_distribution(
        attributions_df,
        "feature_value",
        ["feature"],
        also=[F.sum("attribution").alias("attribution")],
    )
    return distribution.groupBy(
        "feature", ceil(percentile_rank() * bands).cast("int").alias("band")
    ).agg(
        F.min("feature_value").alias("min_value"),
        F.max("feature_value").alias("max_value"),
        F.sum("known").alias("customers"),
        (F.sum("attribution") / F.sum("known")).alias("mean_attribution"),
    )
