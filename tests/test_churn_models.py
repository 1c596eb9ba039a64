import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, when

from servicebay.models import churn
from servicebay.models.boosting import BoostingParams, NoTrainingDataError
from servicebay.models.clusters import COORDINATES, cluster_customers
from servicebay.models.odds import odds_weights
from servicebay.operators.splits import with_folds, with_holdout_split
from servicebay.plans import evaluation, training
from servicebay.queries import churn as queries
from servicebay.queries import customers, inputs
from servicebay.sources.scratch import materialize
from servicebay.sources.workspace import Workspace
from tests.support import pairwise_auc, table, collect_sorted_tuples


@pytest.fixture(scope="module")
def features(spark, medium_dir):
    return materialize(inputs.features(spark, medium_dir))


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("churn"))


@pytest.fixture(scope="module")
def trained(spark, medium_dir, features, output):
    """Train a small churn model and save it to the workspace the queries load from."""
    return training.train_churn(
        inputs.model_workspace(spark, medium_dir, output),
        features,
        BoostingParams(8, max_depth=5),
    )


def create_labelled_df(spark, num_customers, num_churners):
    return spark.range(num_customers).selectExpr(
        "string(id) AS customer_id", f"int(id < {num_churners}) AS churned"
    )


@pytest.mark.parametrize(
    ("size", "churners", "held_out", "held_out_churners"),
    [
        (1, 1, 1, 1),
        (10, 0, 2, 0),
        (4, 2, 1, 0),
        (12, 6, 3, 1),
        (11, 2, 3, 1),
        (1001, 333, 201, 67),
    ],
)
def test_holdout_sizes_are_exact(spark, size, churners, held_out, held_out_churners):
    test_df = with_holdout_split(
        create_labelled_df(spark, size, churners), "churned"
    ).where("is_test")
    assert tuple(test_df.agg(F.count("*"), F.sum("churned")).first()) == (
        held_out,
        held_out_churners,
    )


@pytest.mark.usefixtures("cluster_like")
def test_holdout_split_is_independent_of_partitioning_and_id_order(spark):
    customers_df = create_labelled_df(spark, 2000, 700)
    split_df = with_holdout_split(customers_df, "churned")
    assert collect_sorted_tuples(split_df) == collect_sorted_tuples(
        with_holdout_split(
            customers_df.orderBy(desc("customer_id")).repartition(3), "churned"
        )
    )
    assert split_df.where("is_test").agg(avg(col("customer_id").cast("int"))).first()[
        0
    ] == pytest.approx(1000, abs=60)


def test_remainder_rows_are_assigned_to_lowest_folds(spark):
    fold_sizes_df = (
        with_folds(create_labelled_df(spark, 12, 4), "churned", 3)
        .groupBy("churned", "fold")
        .count()
    )
    assert [count for *_, count in collect_sorted_tuples(fold_sizes_df)] == [
        3,
        3,
        2,
        2,
        1,
        1,
    ]


def test_model_input_has_no_nulls(spark, awkward_dir):
    examples = queries.churn_model_input(spark, awkward_dir).toPandas()
    assert list(examples) == ["customer_id", *churn.CHURN_INPUTS, "churned", "is_test"]
    assert examples.notna().all(axis=None) and examples.is_test.sum() == -(
        -len(examples) // 5
    )


def test_model_meets_minimum_holdout_auc(trained):
    holdout = trained.read("scores").where("is_test").toPandas()
    auc = trained.read("hold_out_auc").first().auc
    assert (
        auc == pytest.approx(pairwise_auc(holdout.churned, holdout.churn_probability))
        and auc >= 0.65
    )
    assert trained.notes["inputs"] == list(churn.CHURN_INPUTS)
    assert (
        trained.rows_written("classification_report"),
        trained.rows_written("attribution_summary"),
    ) == (5, 11)


def test_exported_trees_match_fitted_model(trained):
    scores_df = trained.read("scores").withColumnRenamed(
        "churn_probability", "from_trees"
    )
    rescored = churn.with_probability(
        scores_df, training.load_pipeline(trained)
    ).toPandas()
    np.testing.assert_allclose(
        rescored.from_trees, rescored.churn_probability, atol=1e-12
    )

    def assert_node_cover(tree, node_index, samples):
        node = tree[node_index]
        assert node.cover == len(samples)
        if node.feature:
            assert_node_cover(
                tree, node.left_node, samples[samples[node.feature] <= node.threshold]
            )
            assert_node_cover(
                tree, node.right_node, samples[samples[node.feature] > node.threshold]
            )

    for tree in training.load_trees(trained).trees:
        assert_node_cover(tree, 0, rescored[~rescored.is_test])


def test_evaluation_matches_training_scores(spark, medium_dir, trained, output):
    scores = trained.read("scores").toPandas()
    metrics = {
        row.population: row
        for row in queries.evaluate_churn_model(spark, medium_dir, output).collect()
    }
    for population, rows in (("all", scores), ("test", scores[scores.is_test])):
        confusion_counts = [
            ((rows.churned == a) & (rows.predicted_class == p)).sum()
            for a in (0, 1)
            for p in (0, 1)
        ]
        auc = pairwise_auc(rows.churned, rows.churn_probability)
        assert metrics[population][1:] == pytest.approx(
            (len(rows), rows.churned.sum(), auc, *confusion_counts)
        )
    expected_ids = scores.sort_values(
        ["churn_probability", "customer_id"], ascending=[False, True]
    ).customer_id[:10]
    top_risks = (
        Workspace(spark, output)
        .latest(evaluation.CHURN_EVALUATION)
        .read("top_risks")
        .toPandas()
    )
    assert top_risks.customer_id.tolist() == expected_ids.tolist()


def test_attributions_and_base_value_sum_to_log_odds(
    spark, medium_dir, trained, output
):
    by_customer = (
        queries.explain_trained_churn_model(spark, medium_dir, output)
        .toPandas()
        .groupby("customer_id")
    )
    scores = trained.read("scores").toPandas().set_index("customer_id").sort_index()
    np.testing.assert_allclose(
        by_customer.attribution.sum() + by_customer.base_value.first(),
        scores.log_odds,
        atol=1e-9,
    )
    assert by_customer.is_test.first().equals(scores.is_test)


@pytest.mark.usefixtures("trained")
def test_model_generalizes_to_new_export(spark, medium_dir, output):
    scored = queries.score_new_export(spark, medium_dir, output).toPandas()
    assert (
        scored.customer_id.is_unique
        and pairwise_auc(scored.churned, scored.churn_probability) >= 0.65
    )


def test_training_raises_on_empty_input(workspace, features):
    with pytest.raises(NoTrainingDataError):
        training.train_churn(workspace, features.limit(0))


def test_training_handles_single_class_and_missing_features(workspace, features):
    non_churners_df = features.where("churned = 0").drop("avg_rating", "used_promo")
    release = training.train_churn(
        workspace, non_churners_df, BoostingParams(2, max_depth=2)
    )
    assert (
        len(release.notes["inputs"]) == 9
        and release.read("hold_out_auc").first().auc is None
    )
    assert release.read("scores").where("predicted_class = 1").isEmpty()


def test_tuning_selects_depth_with_highest_mean_auc(workspace, features):
    release = training.tune_churn(workspace, features, BoostingParams(2, max_depth=1))
    trials = release.read("trials").toPandas()
    mean_aucs = trials.groupby("max_depth").auc.mean()
    assert len(trials) == 9 and set(trials.groupby("max_depth").customers.sum()) == {
        features.count()
    }
    np.testing.assert_allclose(trials.mean_auc, mean_aucs[trials.max_depth])
    assert (
        trials[trials.chosen].max_depth.tolist() == [mean_aucs.idxmax()] * 3
        and mean_aucs.max() >= 0.65
    )
    assert (
        training.load_pipeline(release).stages[-1].getMaxDepth() == mean_aucs.idxmax()
    )


def test_forward_model_predicts_future_churn(spark, medium_dir):
    holdout = queries.forward_churn_model(spark, medium_dir).where("is_test").toPandas()
    assert pairwise_auc(holdout.stayed_away, holdout.churn_probability) >= 0.7


def test_post_cutoff_visits_set_label_without_leaking_into_features(spark, small_dir):
    visits_df = inputs.visits(spark, small_dir)
    examples_df = churn.forward_examples(visits_df)
    is_after_cutoff = col("visit_date") > examples_df.first().cutoff_date
    perturbed_df = visits_df.withColumn(
        "service_cost", when(is_after_cutoff, 1e9).otherwise(col("service_cost"))
    )
    assert collect_sorted_tuples(
        churn.forward_examples(perturbed_df)
    ) == collect_sorted_tuples(examples_df)
    returning_ids = {
        row.customer_id for row in visits_df.where(is_after_cutoff).collect()
    }
    assert all(
        row.stayed_away == (row.customer_id not in returning_ids)
        for row in examples_df.collect()
    )


def test_odds_weights_match_newton_solution(features):
    examples_df = churn.churn_examples(features).withColumn("used_promo", lit(0.1))
    rows = examples_df.toPandas()
    terms = odds_weights(examples_df).toPandas().set_index("term")
    values = rows[list(churn.CHURN_INPUTS)]
    design_matrix = ((values - values.mean()) / values.std(ddof=0)).assign(
        used_promo=0, intercept=1
    )
    x = design_matrix.to_numpy()
    l2_penalty = np.diag([0.01] * 11 + [0])
    weights = np.zeros(12)
    for _ in range(30):
        p = (1 + np.tanh(x @ weights / 2)) / 2
        gradient = x.T @ (p - rows.churned.to_numpy()) / len(x) + l2_penalty @ weights
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(x) + l2_penalty, gradient
        )
    np.testing.assert_allclose(terms.weight[design_matrix.columns], weights, atol=2e-4)
    np.testing.assert_allclose(
        terms.input_stddev[values.columns], values.std(ddof=0), atol=1e-9
    )


def test_odds_weights_are_null_for_single_class(features):
    terms = odds_weights(churn.churn_examples(features.where("churned = 1"))).toPandas()
    assert len(terms) == 12 and terms.weight.isna().all()


def assert_converged(clustered, num_clusters):
    points = clustered[list(COORDINATES)]
    centroids = points.groupby(clustered.cluster).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        centroids.index.tolist() == list(range(num_clusters))
        and centroids.spend_z.is_monotonic_increasing
    )
    assert (
        distances[np.arange(len(points)), clustered.cluster] - distances.min(axis=1)
    ).max() <= 0.01


def test_clustering_converges(spark, data_dir):
    clustered = customers.customer_clusters(spark, data_dir).toPandas()
    assert_converged(clustered, 3)
    np.testing.assert_allclose(clustered[list(COORDINATES)].std(ddof=0), 1)


@pytest.mark.parametrize("distinct", [1, 2, 3, 4])
def test_duplicate_points_produce_no_empty_clusters(spark, distinct):
    rows = [(str(n), 5, 1, 10.0 ** (n if n < distinct else 0)) for n in range(500)]
    features = table(
        spark,
        "customer_id string, days_since_last_visit int, total_visits bigint, total_spend double",
        rows,
    )
    assert_converged(cluster_customers(features).toPandas(), min(distinct, 3))
