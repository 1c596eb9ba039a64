import math
import random
from collections import Counter

import numpy as np
import pytest
import regex
import xxhash

from servicebay.llm.decontamination import (
    find_benchmark_passages,
    window_fingerprints,
    join_within_hamming_radius,
)
from servicebay.llm.tasks import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
)
from tests.support import assert_same_rows, table


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def extract_words(text):
    return regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").upper())


def simhash(words):
    hashes = np.array(
        [xxhash.xxh64_intdigest(word.encode(), 42) for word in words], np.uint64
    )
    return 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0) > len(
        words
    )


def reference_passage_matches(rows, item_rows, width, threshold, radius):
    """Yield the best match for each document and benchmark item by comparing every sliding window."""

    def count_shingles(words):
        return Counter(
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        )

    def sum_idf(counts):
        return sum(
            n * round(math.log1p(len(items) / max(item_freq[shingle], 1)) * 1e6)
            for shingle, n in counts.items()
        )

    items = {
        item_id: extract_words(text)
        for item_id, text in item_rows
        if extract_words(text)
    }
    item_freq = Counter(
        shingle for words in items.values() for shingle in count_shingles(words)
    )
    for doc_id, words in (
        (doc_id, extract_words(text)) for doc_id, text in rows if extract_words(text)
    ):
        for item_id, item in items.items():
            matches, item_shingles = [], count_shingles(item)
            for start in range(max(len(words) - len(item) + 1, 1)):
                window = words[start : start + len(item)]
                similarity = sum_idf(count_shingles(window) & item_shingles) / sum_idf(
                    count_shingles(window) | item_shingles
                )
                if (
                    similarity >= threshold
                    and (distance := int((simhash(window) != simhash(item)).sum()))
                    <= radius
                ):
                    matches.append(
                        (doc_id, item_id, start, len(window), distance, similarity)
                    )
            if matches:
                yield max(matches, key=lambda match: match[-1])


@pytest.mark.parametrize(
    ("width", "threshold", "radius", "broadcast_rows"),
    [(5, 0.8, 11, 10**6), (3, 0.5, 6, 0)],
)
def test_passages_match_brute_force(
    spark, cluster_like, width, threshold, radius, broadcast_rows
):
    template = generate_words(99, 9)
    items = [
        generate_words(1, 15),
        generate_words(2, 60),
        template + generate_words(3, 20),
        template + generate_words(4, 20),
        ["Ab", "cd"],
        ["la"] * 12,
    ]
    item_rows = [*enumerate(map(" ".join, items)), (7, None), (8, ""), (9, "?!")]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(items[1][:-2]),
        " ".join(template + generate_words(5, 30)),
        "la " * 50,
        "ab ef cd",
    ]
    for seed in range(36):
        passage = replace_random_words(items[seed % 6], seed, seed // 12)
        text = ", ".join(
            [
                *generate_words(100 + seed, seed * 5 % 70),
                *passage,
                *generate_words(200 + seed, seed % 4 * 9),
            ]
        )
        texts.append(text.upper() if seed % 5 == 0 else text)
    rows = list(enumerate(texts))
    input_dfs = documents(spark, rows), benchmark(spark, item_rows)
    expected = list(
        reference_passage_matches(rows, item_rows, width, threshold, radius)
    )
    assert any(match[-1] < 1 and match[-2] > 0 for match in expected)
    assert_same_rows(
        find_benchmark_passages(
            *input_dfs, width, threshold, radius, broadcast_rows
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(20)]
    windows = [
        item ^ sum(1 << bit for bit in rng.sample(range(64), n % 13))
        for item in items
        for n in range(52)
    ]

    def make_fingerprint_df(id_column, values):
        rows = [(row_id, 10, value - 2**63) for row_id, value in enumerate(values)]
        return table(spark, f"{id_column} long, size int, fingerprint long", rows)

    joined_df = join_within_hamming_radius(
        make_fingerprint_df("window", windows),
        make_fingerprint_df("item", items),
        radius,
    )
    pairs = [
        (w, i, (window ^ item).bit_count())
        for w, window in enumerate(windows)
        for i, item in enumerate(items)
    ]
    assert_same_rows(
        joined_df.select("window", "item", "distance").collect(),
        [row for row in pairs if row[2] <= radius],
    )


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    item = " ".join(generate_words(1, 20))
    rows = [
        (1, " ".join([*generate_words(2, 150_000), item])),
        (2, f"x {item} {item}"),
        (2, f"x {item} {item}"),
        (None, item),
    ]
    benchmark_df = benchmark(spark, [(5, item), (5, item), (None, item)])
    matches_df = find_benchmark_passages(
        documents(spark, [*rows, (2, "other text")]), benchmark_df
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (1, 5, 150_000, 20, 0, 1.0),
        (2, 5, 1, 20, 0, 1.0),
    ]


def test_documents_sharing_only_a_common_phrase_are_not_fingerprinted(
    spark, monkeypatch
):
    def spy_window_fingerprints(candidates_df):
        fingerprinted_ids.update(
            row.doc_id for row in candidates_df.select("doc_id").collect()
        )
        return window_fingerprints(candidates_df)

    fingerprinted_ids = set()
    phrase = "at the end of the day".split()
    monkeypatch.setattr(
        "servicebay.llm.decontamination.window_fingerprints", spy_window_fingerprints
    )
    item = " ".join([*generate_words(1, 12), *phrase, *generate_words(2, 12)])
    rows = [
        (
            doc_id,
            " ".join(
                [*generate_words(doc_id, 40), *phrase, *generate_words(-doc_id, 40)]
            ),
        )
        for doc_id in range(100, 150)
    ]
    matches_df = find_benchmark_passages(
        documents(spark, [*rows, (7, item)]), benchmark(spark, [(7, item)])
    )
    assert [row.doc_id for row in matches_df.collect()] == [
        7
    ] and fingerprinted_ids == {7}


def test_empty_benchmark_matches_nothing_and_plans_avoid_python_udfs_and_cross_joins(
    spark, monkeypatch
):
    def spy_store(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df)

    plans = []
    monkeypatch.setattr("servicebay.llm.decontamination.store", spy_store)
    assert (
        find_benchmark_passages(
            documents(spark, [(1, "some text")]), benchmark(spark, [])
        ).collect()
        == []
    )
    assert plans and not regex.search("Python|Pandas|InArrow|Cross", "".join(plans))
