"""Test scoring and feature attributions against a reference tree traversal and brute-force Shapley values."""

from math import factorial

import numpy as np
import pytest

from servicebay.models.attribution import attributions
from servicebay.models.churn import CHURN_INPUTS
from servicebay.models.trees import Node, TreeModel, with_churn_scores
from servicebay.queries import churn, inputs
from servicebay.schema import SchemaError
from servicebay.sources.tables import read_table
from tests.support import assert_same_rows, table


def split(feature, threshold, left, right, cover):
    return Node(feature, threshold, left, right, None, cover)


def leaf(value, cover):
    return Node(None, None, None, None, value, cover)


# Two paths split on "a" twice, and one of them has an unreachable leaf. No node splits on "c".
HAND_BUILT_MODEL = TreeModel(
    [
        [
            split("a", 5, 1, 2, 100),
            split("b", 0, 3, 4, 70),
            split("a", 2, 5, 6, 30),
            split("a", 1, 7, 8, 25),
            *map(leaf, (0.5, 9.0, -1.0, 2.0, -0.25), (45, 1, 29, 5, 20)),
        ],
        [leaf(0.125, 100)],
    ]
)


def compute_coalition_values(tree, features, in_coalition, node_index=0):
    """Return the tree's expected output for every feature coalition in one vectorized traversal."""
    node = tree[node_index]
    if node.feature is None:
        return node.leaf_value
    left, right = (
        compute_coalition_values(tree, features, in_coalition, child)
        for child in (node.left_node, node.right_node)
    )
    covers = tree[node.left_node].cover, tree[node.right_node].cover
    branch_value = left if features[node.feature] <= node.threshold else right
    return np.where(
        in_coalition[node.feature],
        branch_value,
        (left * covers[0] + right * covers[1]) / sum(covers),
    )


def reference_shapley_values(model, features):
    n = len(features)
    coalitions = np.arange(2 ** len(features))
    in_coalition = {
        name: (coalitions >> bit & 1).astype(bool) for bit, name in enumerate(features)
    }
    values = sum(
        compute_coalition_values(tree, features, in_coalition) for tree in model.trees
    )
    weights = np.array(
        [factorial(size) * factorial(n - size - 1) / factorial(n) for size in range(n)]
    )
    sizes = sum(in_coalition.values())
    shapley_values = {}
    for bit, name in enumerate(features):
        without_feature = coalitions[~in_coalition[name]]
        shapley_values[name] = float(
            weights[sizes[without_feature]]
            @ (values[without_feature | 1 << bit] - values[without_feature])
        )
    return shapley_values, float(values[0]), float(values[-1])


def test_hand_built_model_matches_reference_scores_and_attributions(spark):
    rows = [
        (f"{a} {b}", a, b, 3.0)
        for a in (None, 1.0, 2.0, 5.0, 6.0, np.inf, -np.inf)
        for b in (np.nan, 0.0, 0.5)
    ]
    customers_df = table(
        spark, "customer_id string, a double, b double, c double", rows
    )
    expected_attributions, expected_scores = [], []
    for customer_id, *values in rows:
        features = {
            key: value if value and not np.isnan(value) else 0.0
            for key, value in zip("abc", values, strict=True)
        }
        shapley_values, base_value, log_odds = reference_shapley_values(
            HAND_BUILT_MODEL, features
        )
        expected_attributions += [
            (customer_id, key, features[key], attribution, base_value)
            for key, attribution in shapley_values.items()
        ]
        expected_scores.append((customer_id, log_odds))
    assert_same_rows(
        attributions(customers_df, HAND_BUILT_MODEL, ["a", "b", "c"]).collect(),
        expected_attributions,
    )
    assert_same_rows(
        with_churn_scores(customers_df, HAND_BUILT_MODEL)
        .select("customer_id", "log_odds")
        .collect(),
        expected_scores,
    )


def test_single_leaf_model_returns_constant_score(spark):
    customers_df = table(spark, "customer_id string, a double", [("x", 1.0)])
    model = TreeModel([[leaf(0.0, 1)]])
    assert tuple(with_churn_scores(customers_df, model).first()) == (
        "x",
        1,
        0,
        0.5,
        0,
        "Medium risk",
    )
    assert tuple(attributions(customers_df, model, ["a"]).first()) == (
        "x",
        "a",
        1,
        0,
        0,
    )


def test_scoring_reaches_every_leaf_of_large_tree(spark):
    tree = [
        node
        for a in range(150)
        for node in (split("a", a, 2 * a + 1, 2 * a + 2, 151 - a), leaf(a / 8, 1))
    ]
    customers_df = spark.range(151).selectExpr("id AS customer_id", "double(id) AS a")
    scores_df = with_churn_scores(customers_df, TreeModel([[*tree, leaf(150 / 8, 1)]]))
    assert scores_df.where("log_odds = a / 8").count() == 151


def test_saved_model_attributions_match_exact_shapley_values(spark, awkward_dir):
    attributions_pdf = churn.churn_attributions(spark, awkward_dir).toPandas()
    scores = (
        churn.score_saved_churn_model(spark, awkward_dir)
        .toPandas()
        .set_index("customer_id")
        .log_odds
    )
    reconstructed_scores = (
        attributions_pdf.groupby("customer_id").attribution.sum()
        + attributions_pdf.base_value[0]
    )
    assert len(attributions_pdf) == len(CHURN_INPUTS) * len(scores)
    np.testing.assert_allclose(reconstructed_scores[scores.index], scores, atol=1e-9)

    model = inputs.load_pretrained_trees(spark, awkward_dir)
    for _, group in list(attributions_pdf.groupby("customer_id"))[::10]:
        shapley_values, _, _ = reference_shapley_values(
            model, dict(zip(group.feature, group.feature_value, strict=True))
        )
        np.testing.assert_allclose(
            group.attribution, list(shapley_values.values()), atol=1e-10
        )

    stats_pdf = attributions_pdf.groupby("feature").attribution.agg(
        [lambda values: values.abs().mean(), "mean", "min", "max"]
    )
    ranked_features = sorted(
        stats_pdf.itertuples(name=None), key=lambda row: (-row[1], row[0])
    )
    expected = [
        (name, rank, *stats)
        for rank, (name, *stats) in enumerate(ranked_features, start=1)
    ]
    assert_same_rows(churn.attribution_summary(spark, awkward_dir).collect(), expected)

    deciles = np.ceil(
        attributions_pdf.groupby("feature").feature_value.rank(pct=True) * 10
    ).astype(int)
    expected = [
        (
            name,
            int(decile),
            float(group.feature_value.min()),
            float(group.feature_value.max()),
            len(group),
            group.attribution.mean(),
        )
        for (name, decile), group in attributions_pdf.groupby(["feature", deciles])
    ]
    assert_same_rows(churn.attribution_by_value(spark, awkward_dir).collect(), expected)


def test_schema_error_reports_missing_feature_column(spark):
    with pytest.raises(SchemaError, match="columns: b$"):
        with_churn_scores(
            table(spark, "customer_id string, a double", []), HAND_BUILT_MODEL
        )


def test_loading_rejects_model_exceeding_max_nodes(spark, small_dir):
    with pytest.raises(ValueError, match="nodes"):
        TreeModel.from_table(read_table(spark, small_dir, "churn_trees"), max_nodes=100)
