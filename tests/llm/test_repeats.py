import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from servicebay.llm import repeats
from servicebay.llm.repeats import find_equal_windows, remove_repeats
from servicebay.llm.tasks import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_repeated_spans,
    generate_words,
)


def results(df):
    return sorted(
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in df.collect()
    )


def corpus():
    base_words = generate_words(1, 200)
    boilerplate = " ".join(generate_words(2, 12))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 200,
        "ba" * 30,
        "x" * 49,
        "x" * 50,
        "x" * 50,
        "x" * 49,
    ]
    texts += [
        " ".join(replace_random_words(base_words, seed, seed % 9)) for seed in range(25)
    ]
    texts += [
        " ".join([*generate_words(seed, 5), boilerplate, *generate_words(-seed, 7)])
        for seed in range(100, 400)
    ]
    random.Random(0).shuffle(texts)
    return [((i - 50) * 2**40, text) for i, text in enumerate(texts)]


@settings(deadline=None)
@given(st.text("ab\0", max_size=120), st.integers(1, 20))
def test_suffix_sort_returns_exactly_the_duplicate_windows_in_order(text, depth):
    data, starts = text.encode(), defaultdict(list)
    for start in range(len(data) - depth + 1):
        starts[data[start : start + depth]].append(start)
    suffixes = np.arange(max(len(data) - depth + 1, 0))
    sorted_batches = find_equal_windows(
        np.frombuffer(data, np.uint8), suffixes, suffixes * 0, depth
    )
    groups = [
        group.tolist()
        for offsets, is_group_start in sorted_batches
        for group in np.split(offsets, np.flatnonzero(is_group_start))[1:]
    ]
    assert groups == [
        starts[window] for window in sorted(starts) if len(starts[window]) > 1
    ]


@pytest.mark.parametrize("window", [2, 13, 50, 130])
def test_removal_matches_brute_force(spark, window):
    assert results(
        remove_repeats(documents(spark, corpus()), window)
    ) == reference_repeated_spans(corpus(), window)


def test_skewed_anchors_and_extra_shuffles_do_not_change_results(
    spark, cluster_like, monkeypatch
):
    skewed_anchors = []
    find_skewed_anchors = repeats._crowded_anchors
    monkeypatch.setattr(
        repeats,
        "_crowded_anchors",
        lambda *args: skewed_anchors.append(find_skewed_anchors(*args))
        or skewed_anchors[0],
    )
    deduped_df = remove_repeats(
        documents(spark, corpus()), bucket_bytes=2000, fan_out=4
    )
    assert results(deduped_df) == reference_repeated_spans(corpus(), 50)
    assert len(skewed_anchors[0]) > 0


def test_windows_do_not_cross_document_boundaries(spark):
    text = " ".join(generate_words(3, 30))[:70]
    rows = [(1, text[:35]), (2, text[35:]), (3, text)]
    assert [
        row[2] for row in results(remove_repeats(documents(spark, rows).coalesce(1)))
    ] == [0, 0, 0]


def test_long_text_is_fully_scanned(spark):
    long_text = " ".join(generate_words(4, 200_000))
    slice_boundary_text = long_text.encode()[2**20 - 40 : 2**20 + 60].decode(
        errors="ignore"
    )
    rows = [
        (0, slice_boundary_text),
        (1, long_text[-80:]),
        (2, long_text),
        (3, long_text[10**6 : 10**6 + 90]),
    ]
    assert results(remove_repeats(documents(spark, rows))) == reference_repeated_spans(
        rows, 50
    )


def test_distinct_texts_with_same_id_are_deduplicated_independently(
    spark, cluster_like
):
    passage = "q" * 20 + "r" * 40
    other_text = " ".join(generate_words(5, 40))
    rows = [
        (1, passage),
        (2, passage + "!"),
        (2, other_text),
        (2, other_text + passage),
        (3, other_text),
    ]
    actual = remove_repeats(documents(spark, rows)).collect()
    expected = [(1, passage), (2, "!"), (2, other_text), (2, other_text), (3, "")]
    assert sorted(
        (row.doc_id, bytes(row.kept).decode(errors="replace")) for row in actual
    ) == sorted(expected)


def test_join_shuffles_texts_and_spans_once_each(spark, cluster_like):
    deduped_df = remove_repeats(store(documents(spark, corpus())))
    assert (
        deduped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = "q" * 20 + "r" * 40
    actual = results(
        remove_repeats(
            documents(
                spark, [(None, text), (1, text), (1, text), (2, text), (2, "short")]
            )
        )
    )
    assert [row[:3] for row in actual] == [
        (1, 60, 0),
        (1, 60, 0),
        (2, 5, 0),
        (2, 60, 60),
    ]
    assert remove_repeats(documents(spark, [])).collect() == []
