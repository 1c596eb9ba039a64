"""Churn models stored as a table of trees, whether trained by this package or externally.

The table has one row per tree: ``tree_id`` and ``nodes``, an array with the root first. An internal node routes a
customer to index ``left_node`` if its feature's value is at most ``threshold``, otherwise to ``right_node``.
A leaf has no feature and adds its ``leaf_value`` to the log-odds of churn. ``cover`` is the number of training rows
that reached a node.

Spark's code generation handles thousands of nested conditions poorly, so each task evaluates
the trees with NumPy on its Arrow batches. Scoring requires no shuffle.
"""

import sys
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    when,
)

from servicebay.functions.numeric import known
from servicebay.functions.tiers import predicted_class, risk_tier
from servicebay.schema import require_columns
from servicebay.sources import filesystem

# Serialise this module's code with task closures, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The model is sent to every executor, so its size is checked first. This limit is about 50 MB.
MAX_MODEL_NODES = 1_000_000

SCORE_COLUMNS = ("log_odds", "churn_probability", "predicted_class", "risk_tier")


class Node(NamedTuple):
    """A decision tree node."""

    feature: str | None
    threshold: float | None
    left_node: int | None
    right_node: int | None
    leaf_value: float | None
    cover: int


Tree = list[Node]


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble that predicts churn."""

    trees: list[Tree]

    @classmethod
    def from_table(
        cls, trees_df: DataFrame, max_nodes: int = MAX_MODEL_NODES
    ) -> "TreeModel":
        """Load a table of trees, ordered by ``tree_id`` so that floating-point sums are deterministic."""
        node_count = trees_df.agg(F.sum(size("nodes"))).first()[0] or 0
        if node_count > max_nodes:
            raise ValueError(
                f"the model has {node_count:,} nodes; raise max_nodes if the executors can hold that many"
            )
        rows = sorted(
            trees_df.select("tree_id", "nodes").collect(), key=lambda row: row.tree_id
        )
        return cls([[Node(**node.asDict()) for node in row.nodes] for row in rows])

    @property
    def inputs(self) -> list[str]:
        """The features used in at least one split."""
        return sorted({node.feature for tree in self.trees for node in tree} - {None})


def load_gbt_trees(spark: SparkSession, path: str, input_cols: list[str]) -> DataFrame:
    """Load a saved ``GBTClassificationModel`` as a table of trees. Its log-odds are twice the weighted tree sum."""
    weights_df = spark.read.parquet(filesystem.join(path, "treesMetadata")).toDF(
        "treeID", "metadata", "weight"
    )
    nodes_df = spark.read.parquet(filesystem.join(path, "data")).select(
        "treeID", "nodeData.*"
    )
    is_internal = col("leftChild") >= 0
    node = struct(
        when(is_internal, lit(input_cols)[col("split.featureIndex")]).alias("feature"),
        when(is_internal, col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        when(is_internal, col("leftChild")).alias("left_node"),
        when(is_internal, col("rightChild")).alias("right_node"),
        when(~is_internal, 2 * col("weight") * col("prediction")).alias("leaf_value"),
        col("rawCount").alias("cover"),
    )
    sorted_nodes = sort_array(collect_list(struct("id", node.alias("node"))))["node"]
    tree_id = col("treeID").cast("bigint").alias("tree_id")
    return (
        nodes_df.join(weights_df, "treeID")
        .groupBy(tree_id)
        .agg(sorted_nodes.alias("nodes"))
    )


def input_value(name: str) -> Column:
    """Return a customer feature as a model input: a double with missing values filled with 0."""
    return coalesce(known(name), lit(0.0)).alias(name)


def _leaf_positions(
    tree: Tree, columns: dict[str, np.ndarray], node_index: int = 0
) -> np.ndarray:
    """Return each row's leaf index. Selecting by arithmetic on small integers is much faster than ``np.where``."""
    node = tree[node_index]
    if node.feature is None:
        return np.array(node_index, np.min_scalar_type(len(tree)))
    left = _leaf_positions(tree, columns, node.left_node)
    right = _leaf_positions(tree, columns, node.right_node)
    return right ^ (left ^ right) * (columns[node.feature] <= node.threshold).view(
        np.uint8
    )


def _tree_values(tree: Tree, columns: dict[str, np.ndarray]) -> np.ndarray | float:
    return np.array([node.leaf_value for node in tree], float).take(
        _leaf_positions(tree, columns)
    )


def with_churn_scores(customers_df: DataFrame, model: TreeModel) -> DataFrame:
    """Add the ``SCORE_COLUMNS`` to a batch or streaming DataFrame."""
    require_columns(customers_df, model.inputs, "the customer table to be scored")
    trees = model.trees

    @pandas_udf("double")
    def log_odds(batch: pd.DataFrame) -> pd.Series:
        columns = {name: values.to_numpy() for name, values in batch.items()}
        return pd.Series(
            sum((_tree_values(tree, columns) for tree in trees), np.zeros(len(batch)))
        )

    features = (
        struct(*map(input_value, model.inputs))
        if model.inputs
        else struct("customer_id")
    )
    probability = col("churn_probability")
    return (
        customers_df.withColumn("log_odds", log_odds(features))
        .withColumn("churn_probability", 1 / (1 + exp(-col("log_odds"))))
        .withColumns(
            {
                "predicted_class": predicted_class(probability),
                "risk_tier": risk_tier(probability),
            }
        )
    )
