"""Histogram-based training of MLlib's gradient-boosted tree classifier on millions of rows.

MLlib processes one object per row for each level of each tree. This implementation also uses every row, but caches
them as columnar blocks with one byte per value, which tasks aggregate into histograms with NumPy. Only the smaller
child's histogram is computed; its sibling's is derived by subtraction from the parent. Thresholds, loss and split
criterion match MLlib's, so the trees are identical unless two splits tie on gain.
"""

import json
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from servicebay.sources import filesystem
from servicebay.sources.scratch import new_scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this row count, job startup dominates training time, and jobs start faster without Python workers.
LEAST_ROWS = 250_000

_SETTINGS = {
    "labelCol",
    "maxIter",
    "maxDepth",
    "stepSize",
    "seed",
    "minInstancesPerNode",
    "maxBins",
}
_MAX_BINS, _MAX_DEPTH = 128, 8
_THRESHOLD_SAMPLE = 10_000

_BLOCK_ROWS, _TASK_ROWS = 2**17, 2**22
_TASKS_PER_MERGE = 128
_TREES_PER_CHECKPOINT = 25

# Rounding error tolerances: the minimum gain for a split, and the relative tolerance for tied gains.
_LEAST_GAIN, _EQUAL_GAINS = 1e-18, 1e-10

_SAVED_NODES = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: long, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""
_SAVED_WEIGHTS = "treeID int, metadata string, weights double"


class _RowBlock(NamedTuple):
    """A columnar block of rows: binned features, labels as -1 or 1, and the weighted sum of tree outputs so far."""

    bins: np.ndarray
    signs: np.ndarray
    margins: np.ndarray


@dataclass
class _Node:
    """A tree node's row count, sum of residuals, sum of squared residuals and optional split."""

    rows: float
    total: float
    squares: float
    feature: int | None = None
    last_left_bin: int = 0
    gain: float = -1.0


# The root is node 1, and the children of node n are 2n and 2n + 1. Parents are inserted before their children.
_Tree = dict[int, _Node]


def should_use_histograms(classifier: Estimator, rows: DataFrame) -> bool:
    """Return whether ``fit_by_histograms`` supports the classifier's params and is faster at this row count."""
    if not isinstance(classifier, GBTClassifier):
        return False
    set_params = {param.name for param in classifier.params if classifier.isSet(param)}
    supported = (
        set_params <= _SETTINGS
        and classifier.getMaxBins() <= _MAX_BINS
        and classifier.getMaxDepth() <= _MAX_DEPTH
    )
    return supported and rows.count() >= LEAST_ROWS


def fit_by_histograms(
    classifier: GBTClassifier, rows: DataFrame
) -> GBTClassificationModel:
    """Fit like ``classifier.fit(rows)`` on the output of ``training_rows``, using one pass per level of each tree."""
    spark = rows.sparkSession
    size = rows.count()
    label = col(classifier.getLabelCol()).cast("double")
    train_df = rows.select(
        vector_to_array("features").alias("inputs"), label.alias("label")
    )
    thresholds = _candidate_thresholds(train_df, size, classifier)
    binned_rdd = train_df.mapInArrow(
        partial(_bin_features, thresholds), "rows binary"
    ).rdd
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(size / _TASK_ROWS)
    )
    blocks = binned_rdd.coalesce(num_partitions).mapPartitions(
        partial(_build_blocks, len(thresholds))
    )

    trees = []
    cached_rdds = []
    weights = [1.0, *[classifier.getStepSize()] * (classifier.getMaxIter() - 1)]
    try:
        for weight in weights:
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if trees and len(trees) % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            # The first tree fits the signed labels directly, which equal half the initial log loss residuals.
            trees.append(
                _grow_tree(
                    blocks, max(map(len, thresholds)) + 1, 4 if trees else 2, classifier
                )
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            blocks = blocks.map(partial(_update_margins, trees[-1], weight))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return _to_mllib_model(spark, classifier, trees, weights, thresholds)


def _candidate_thresholds(
    train_df: DataFrame, size: int, classifier: GBTClassifier
) -> list[np.ndarray]:
    """Compute each feature's candidate thresholds from the same sample of about 10,000 rows that MLlib draws."""
    spark = train_df.sparkSession
    max_bins = classifier.getMaxBins()
    fraction = min(max(max_bins**2, _THRESHOLD_SAMPLE) / size, 1.0)
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        classifier.getSeed()
    ).nextInt()
    sample_rdd = train_df._jdf.javaRDD().sample(False, fraction, seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, train_df._jdf.schema()), spark
    )
    columns = np.array([row["inputs"] for row in sample_df.collect()]).T
    return [
        _equal_frequency_splits(values, fraction * size, min(max_bins, size))
        for values in columns
    ]


def _equal_frequency_splits(
    sample: np.ndarray, expected_size: float, num_bins: int
) -> np.ndarray:
    """Return midpoints that split values into similar-sized bins. A sample below its expected size is zero-padded."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (
        zero_count := expected_size - counts.sum()
    ) > 100 * sys.float_info.epsilon * counts.sum():
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    cum_counts = np.cumsum(counts)
    if len(midpoints) < num_bins:
        return midpoints
    splits = []
    target_count = expected_size / num_bins
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts[:-1], cum_counts[1:], strict=True
    ):
        if abs(cum_count - target_count) < abs(next_cum_count - target_count):
            splits.append(midpoint)
            target_count += expected_size / num_bins
    return np.array(splits)


def _bin_features(
    thresholds: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each batch as one binary value. Each row takes one byte per binned feature and one for the label."""
    for batch in batches:
        features = (
            batch["inputs"].flatten().to_numpy().reshape(len(batch), len(thresholds))
        )
        labels = batch["label"].to_numpy(zero_copy_only=False)
        if not (np.isfinite(features).all() and np.isin(labels, (0, 1)).all()):
            raise ValueError("inputs must be finite, and labels 0 or 1")
        rows = np.column_stack(
            [*map(np.searchsorted, thresholds, features.T), labels]
        ).astype(np.uint8)
        yield pa.record_batch({"rows": [rows.tobytes()]})


def _build_blocks(inputs: int, pieces: Iterator[tuple[bytes]]) -> Iterator[_RowBlock]:
    def decode_block(rows: bytearray) -> _RowBlock:
        columns = np.frombuffer(rows, np.uint8).reshape(-1, inputs + 1).T
        return _RowBlock(
            columns[:-1].copy(),
            2 * columns[-1].astype(np.int8) - 1,
            np.zeros(columns.shape[1]),
        )

    buffer = bytearray()
    for (chunk,) in pieces:
        buffer += chunk
        if len(buffer) >= _BLOCK_ROWS * (inputs + 1):
            yield decode_block(buffer)
            buffer = bytearray()
    if buffer:
        yield decode_block(buffer)


def _rows_by_node(tree: _Tree, block: _RowBlock) -> dict[int, np.ndarray]:
    """Return a boolean mask of the rows that reach each node."""
    masks = {1: np.ones(len(block.signs), bool)}
    for number, node in tree.items():
        if node.feature is not None:
            masks[2 * number] = masks[number] & (
                block.bins[node.feature] <= node.last_left_bin
            )
            masks[2 * number + 1] = masks[number] ^ masks[2 * number]
    return masks


def _update_margins(tree: _Tree, weight: float, block: _RowBlock) -> _RowBlock:
    margins = block.margins.copy()
    for number, mask in _rows_by_node(tree, block).items():
        if (node := tree[number]).feature is None:
            margins[np.flatnonzero(mask)] += node.total / node.rows * weight
    return block._replace(margins=margins)


def _count(
    tree: _Tree, wanted: list[int], width: int, scale: int, block: _RowBlock
) -> np.ndarray:
    """Compute the row count, sum of residuals and sum of squared residuals per requested node, feature and bin."""
    masks = _rows_by_node(tree, block)
    histograms = np.zeros((len(wanted), len(block.bins), width, 3))
    for number, histogram in zip(wanted, histograms, strict=True):
        row_indices = np.flatnonzero(masks[number]) if tree else slice(None)
        signs = block.signs[row_indices]
        residuals = scale * signs / (1 + np.exp(2 * signs * block.margins[row_indices]))
        bincount_weights = (None, residuals, residuals**2)
        for column, feature_histogram in zip(block.bins, histogram, strict=True):
            bins = column[row_indices].astype(np.intp)
            feature_histogram.T[:] = [
                np.bincount(bins, values, width) for values in bincount_weights
            ]
    return histograms


def _grow_tree(blocks: RDD, width: int, scale: int, classifier: GBTClassifier) -> _Tree:
    tree = {}
    reduce_depth = max(
        math.ceil(math.log(blocks.getNumPartitions(), _TASKS_PER_MERGE)), 1
    )

    def compute_histograms(wanted: list[int]) -> dict[int, np.ndarray]:
        block_histograms = blocks.map(partial(_count, tree, wanted, width, scale))
        return dict(
            zip(wanted, block_histograms.treeReduce(np.add, reduce_depth), strict=True)
        )

    level = compute_histograms([1])
    tree[1] = _Node(*level[1][0].sum(axis=0).tolist())
    for depth in range(1, classifier.getMaxDepth() + 1):
        for number, histogram in level.items():
            _split_node(tree, number, histogram, classifier.getMinInstancesPerNode())
        smaller_children = [
            2 * n + (tree[2 * n + 1].rows < tree[2 * n].rows)
            for n in level
            if tree[n].feature is not None
        ]
        if not smaller_children or depth == classifier.getMaxDepth():
            break
        histograms = compute_histograms(smaller_children)
        level = histograms | {
            number ^ 1: level[number // 2] - histogram
            for number, histogram in histograms.items()
        }
    return tree


def _split_node(tree: _Tree, number: int, histogram: np.ndarray, min_rows: int) -> None:
    """Apply the split with the largest reduction in residual variance. Ties go to the first candidate."""
    left = np.cumsum(np.where(histogram[..., :1] > 0, histogram, 0), axis=1)
    right, node = left[:, -1:] - left, tree[number]
    left_mean, right_mean = (
        side[..., 1] / np.maximum(side[..., 0], 1) for side in (left, right)
    )
    gains = left[..., 0] * right[..., 0] * ((left_mean - right_mean) / node.rows) ** 2
    gains[np.minimum(left[..., 0], right[..., 0]) < min_rows] = 0
    if gains.max() > _LEAST_GAIN:
        best_split = divmod(
            int(np.argmax(gains >= gains.max() * (1 - _EQUAL_GAINS))), gains.shape[1]
        )
        node.feature, node.last_left_bin, node.gain = *best_split, float(
            gains[best_split]
        )
        tree[2 * number], tree[2 * number + 1] = _Node(
            *left[best_split].tolist()
        ), _Node(*right[best_split].tolist())


def _to_mllib_nodes(
    tree: _Tree, thresholds: list[np.ndarray], ids: Iterator[int], number: int = 1
) -> list[tuple]:
    """Convert a subtree to MLlib's saved node format, assigning node ids depth first."""
    node, node_id, left, right, split = tree[number], next(ids), [], [], (-1, [], -1)
    if node.feature is not None:
        left, right = (
            _to_mllib_nodes(tree, thresholds, ids, 2 * number + side) for side in (0, 1)
        )
        split = (
            node.feature,
            [float(thresholds[node.feature][node.last_left_bin])],
            -1,
        )
    mean = node.total / node.rows
    child_ids = (subtree[0][0] if subtree else -1 for subtree in (left, right))
    impurity_stats = [node.rows, node.total, node.squares]
    variance = node.squares / node.rows - mean**2
    return [
        (
            node_id,
            mean,
            variance,
            impurity_stats,
            int(node.rows),
            node.gain,
            *child_ids,
            split,
        ),
        *left,
        *right,
    ]


def _to_mllib_model(
    spark: SparkSession,
    classifier: GBTClassifier,
    trees: list[_Tree],
    weights: list[float],
    thresholds: list[np.ndarray],
) -> GBTClassificationModel:
    """Write the trees in MLlib's saved model format and load them back, the only way to import trees into MLlib."""

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": classifier.uid,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "timestamp": 0,
                "paramMap": params,
                "defaultParamMap": {},
                **sizes,
            }
        )

    path = new_scratch_path(spark)
    params = {key.name: value for key, value in classifier.extractParamMap().items()}
    sizes = {"numFeatures": len(thresholds), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **sizes
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _to_mllib_nodes(tree, thresholds, count())
    ]
    tree_weights = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    filesystem.create_text(
        spark, filesystem.join(path, "metadata", "part-00000"), model_metadata
    )
    for name, rows, schema in (
        ("data", nodes, _SAVED_NODES),
        ("treesMetadata", tree_weights, _SAVED_WEIGHTS),
    ):
        spark.createDataFrame(rows, schema).write.parquet(filesystem.join(path, name))
    return GBTClassificationModel.load(path)
