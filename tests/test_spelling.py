"""Compare misspelling detection with a brute-force, all-pairs reference. The misspellings are synthetic."""

import random
from collections import Counter
from itertools import product

import pyarrow.parquet as pq

from servicebay.operators import spelling
from servicebay.operators.spelling import find_misspelt_categories
from servicebay.queries import cleaning
from servicebay.schema import CATEGORY_COLUMNS
from tests.support import assert_same_rows, table


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (a != b)))
    return row[-1]


def reference_spelling_corrections(column, values):
    counts = Counter(value for value in values if value is not None)
    for suspect, suspect_count in counts.items():
        candidates = [
            (distance(suspect, candidate), -n, candidate)
            for candidate, n in counts.items()
            if n >= 20 * suspect_count
        ]
        edit_distance, negated_count, suggestion = min(candidates, default=(3, 0, None))
        if edit_distance <= 2:
            yield column, suspect, suspect_count, suggestion, -negated_count, edit_distance


def test_visit_history_misspellings_match_reference(spark, data_dir):
    visits = pq.read_table(f"{data_dir}/visit_history.parquet")
    expected = [
        row
        for name in CATEGORY_COLUMNS
        for row in reference_spelling_corrections(name, visits[name].to_pylist())
    ]
    assert_same_rows(cleaning.misspelt_categories(spark, data_dir).collect(), expected)


def test_similar_values_of_varying_length_match_reference(spark):
    rng, alphabet = random.Random(1), "ab é🔧"

    def add_typos(word):
        for _ in range(rng.randint(1, 3)):
            pos = rng.choice([0, len(word), rng.randint(0, len(word))])
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    base_words = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 1, 2, 3, 4, 5, 9, 46, 47, 48, 49, 50, 51, 120)
    ]
    frequent_values = base_words + [add_typos(base_word) for base_word in base_words]
    values = [
        word
        for word in frequent_values
        for _ in range(rng.choice([19, 20, 20, 40, 400]))
    ]
    values += [add_typos(word) for word in frequent_values for _ in range(8)]
    expected = list(reference_spelling_corrections("status", values))
    assert len(expected) > 80
    assert_same_rows(
        find_misspelt_categories(
            table(spark, "status string", [(v,) for v in values])
        ).collect(),
        expected,
    )


def long_values(count):
    prefix = "the chain's workshop on the long road by the old market, branch"
    return [f"{prefix} {i * 37 % 10_000:04d} é" for i in range(count)]


def test_similar_long_values_match_reference(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_CROWD", 3)
    frequent_values = long_values(8)
    edits = product(
        frequent_values[:2], (0, 30, 64, 66, 69), ("", "1", "xy"), (0, 1, 2)
    )
    misspellings = [
        word[:pos] + replacement + word[pos + num_deleted :]
        for word, pos, replacement, num_deleted in edits
    ]
    misspellings += [word[1:-1] for word in frequent_values] + [
        f"x{word}y" for word in frequent_values
    ]
    values = [
        word for i, word in enumerate(frequent_values) for _ in range(20 + i % 3)
    ] + misspellings
    result_df = find_misspelt_categories(
        table(spark, "status string", [(value,) for value in values])
    )
    assert_same_rows(
        result_df.collect(), reference_spelling_corrections("status", values)
    )


def test_candidate_pairs_scale_linearly_for_long_values_with_shared_prefix(spark):
    def count_candidate_pairs(num_values):
        values = table(
            spark,
            "name string, value string, n long",
            [("c", value, 1) for value in long_values(num_values)],
        )
        suspects = values.toDF("column_name", "suspect_value", "suspect_rows")
        suggestions = values.toDF("column_name", "suggested_value", "suggested_rows")
        return spelling._long_candidates(suspects, suggestions).count()

    assert count_candidate_pairs(2000) < 6 * count_candidate_pairs(500)
