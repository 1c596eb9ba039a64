import math

import numpy as np
import pytest

from servicebay.llm.kd_tree import KdTree
from servicebay.llm.neighbours import chi_square_quantile, nearest_neighbours
from tests.llm.corpus import with_clashing_columns
from tests.support import table


def search_neighbours(spark, rows, every=1, **options):
    vectors_df = with_clashing_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )
    return sorted(
        map(
            tuple,
            nearest_neighbours(
                vectors_df, vectors_df.filter(f"vec_id % {every} = 0"), **options
            ).collect(),
        )
    )


def recall(points, neighbours):
    hits = 0
    for query_id, rank, neighbour_id, score in neighbours:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert (
            score == pytest.approx(distances[neighbour_id], abs=1e-12)
            and neighbour_id != query_id
            and 1 <= rank <= 10
        )
        hits += (
            neighbour_id
            in [
                vec_id
                for vec_id in np.argsort(distances, kind="stable")[:11]
                if vec_id != query_id
            ][:10]
        )
    return hits / len(neighbours)


def test_chi_square_quantiles_match_tabulated_values():
    actual = [
        chi_square_quantile(*case)
        for case in ((1, 0.95), (2, 0.5), (8, 0.99), (15, 0.9))
    ]
    assert actual == pytest.approx([3.841, 1.386, 20.090, 22.307], abs=1e-3)


@pytest.mark.parametrize("count", [1, 5, 700])
def test_kd_tree_yields_all_points_in_distance_order(count):
    points = np.random.default_rng(0).integers(0, 5, (count, 3)).astype(float)
    tree = KdTree(points, 4)
    target = np.array([1.5, -2.0, 3.0])
    indices, distances = map(
        np.concatenate, zip(*tree.nearest_first(target), strict=True)
    )
    assert sorted(indices) == list(range(count))
    assert distances.tolist() == sorted(np.square(points - target).sum(axis=1))
    assert all(
        tree.gaps(point)[leaf] == 0
        for point, leaf in zip(points, tree.leaf_of(points), strict=True)
    )


@pytest.mark.parametrize("cluster_distance", [0, 8])
def test_recall_when_one_third_of_vectors_are_identical(
    spark, cluster_like, cluster_distance
):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(3000, 24))
        + cluster_distance * rng.normal(size=(12, 24))[np.arange(3000) % 11]
    )
    points[::3] = points[0]
    neighbours = search_neighbours(
        spark,
        list(enumerate(points.tolist())),
        every=50,
        piece_size=200,
        query_block=16,
        sample_size=500,
    )
    assert len(neighbours) == 600 and recall(points, neighbours) >= 0.95
    assert [row[2] for row in neighbours if row[0] == 150] == list(range(0, 30, 3))


def test_lower_confidence_terminates_search_earlier(spark):
    points = np.random.default_rng(2).normal(size=(2000, 32))
    assert (
        0.3
        <= recall(
            points,
            search_neighbours(
                spark, list(enumerate(points.tolist())), every=50, confidence=0.3
            ),
        )
        < 0.9
    )


def test_handles_invalid_vectors_ties_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (1, [2.0, 1.0]),
        (1, [9.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(10 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    assert search_neighbours(spark, rows, every=10) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert (
        search_neighbours(spark, rows[:1])
        == search_neighbours(spark, rows[1:5], every=10)
        == search_neighbours(spark, [])
        == []
    )
