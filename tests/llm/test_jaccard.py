import random

import pytest
from pyspark.sql.functions import explode

from servicebay.llm import jaccard
from servicebay.llm.components import connected_components
from servicebay.llm.jaccard import choose_size_boundary, similarity_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_duplicate_clusters,
    generate_words,
)
from tests.support import table


def corpus():
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\tWORDS ",
        "É" * 70,
        "no break here",
        "no break here",
    ]
    for length in (4, 7, 12, 13, 22, 40, 150):
        base_words = generate_words(length, length)
        texts += [" ".join(base_words[:end]) for end in range(length - 3, length + 1)]
        texts += [
            " ".join(replace_random_words(base_words, seed, seed % 3))
            for seed in range(6)
        ]
    texts += [
        " ".join(replace_random_words(generate_words(0, 120), seed, seed % 4))
        for seed in range(90)
    ]
    texts += [
        " ".join(generate_words(1, 400)[start : start + 100])
        for start in range(0, 120, 4)
    ]
    texts += [
        " ".join(replace_random_words(generate_words(2, 30_000), seed, 150 * seed))
        for seed in range(3)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(
    ("width", "threshold", "count_links", "boundary"),
    [
        (3, 0.9, False, None),
        (3, 0.9, True, 0),
        (3, 0.9, True, 118),
        (5, 0.8, False, 35),
        (2, 0.3, True, 9),
    ],
)
def test_clusters_match_brute_force_at_any_size_boundary(
    spark, monkeypatch, width, threshold, count_links, boundary
):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 16)
    clusters_df = similarity_classes(
        documents(spark, corpus()), width, threshold, count_links, boundary
    )
    expected = [
        row[: 3 + count_links]
        for row in reference_duplicate_clusters(corpus(), width, threshold)
    ]
    assert sorted(map(tuple, clusters_df.collect())) == expected


def test_each_set_in_dense_cluster_is_compared_in_only_two_blocks(spark, monkeypatch):
    def spy_verify(*args):
        probe_counts.append(args[-1].select(explode("hosts")).count())
        return original_verify(*args)

    probe_counts = []
    original_verify = jaccard._verify
    text = " ".join(generate_words(0, 100))
    monkeypatch.setattr(jaccard, "_verify", spy_verify)
    clusters_df = similarity_classes(
        documents(spark, [(doc_id, f"{text} {doc_id}") for doc_id in range(5000)])
    )
    assert {row.component_id for row in clusters_df.collect()} == {
        0
    } and probe_counts == [2 * 5000, 0]


def test_size_boundary_is_chosen_by_cost(spark):
    def compute_boundary(num_blocks):
        sets = [
            (set_id, size)
            for size in (20, 50, 400)
            for set_id in range(size, size + num_blocks)
        ]
        rows = [
            (size + element, set_id, size, set_id)
            for set_id, size in sets
            for element in range(size // 10 + 3)
        ]
        return choose_size_boundary(
            table(spark, "signature long, set_id long, size long, block long", rows)
        )

    assert [compute_boundary(num_blocks) for num_blocks in (1, 3, 9)] == [0, 21, 51]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, cluster_like):
    text = " ".join(generate_words(5, 50))
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (1, "another text"),
        (2, f"{text} more"),
        (2, None),
        (3, text),
    ]
    actual = similarity_classes(documents(spark, rows), count_links=True).collect()
    assert sorted(map(tuple, actual)) == [(1, 46, 1, 2), (2, 47, 1, 2), (3, 46, 1, 2)]
    assert similarity_classes(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    actual = dict(
        connected_components(table(spark, "a long, b long", edges), "a", "b").collect()
    )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
