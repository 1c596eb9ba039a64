import json
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from servicebay.llm import tokens
from servicebay.llm.packing import assign, pack_documents, padded_sequences
from servicebay.llm.token_files import TokenFile, read_documents, write_token_files
from servicebay.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_words,
    unpack_token_ids,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0    　aéÿ×7.,'’😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(end_id=0)


def corpus():
    texts = [*EDGE_CASE_TEXTS, "!!! !", " ".join(generate_words(0, 20_000))]
    texts += [" ".join(generate_words(seed, seed * 7 % 45)) for seed in range(300)]
    return [(i * 37 % 311 - 9, text) for i, text in enumerate(texts)]


def encode_to_lists(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(["left out", *texts])[1:])
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    assert encode_to_lists(vocabulary, texts) == reference_token_ids(vocabulary, texts)


@pytest.fixture
def tokenizer_calls(monkeypatch):
    calls, original_encode = [], tokens._ids
    monkeypatch.setattr(
        tokens,
        "_ids",
        lambda tokenizer, text: calls.append(text) or original_encode(tokenizer, text),
    )
    return calls


def test_new_words_are_batch_encoded_and_cached_after_cache_fills(
    monkeypatch, tokenizer_calls
):
    def make_text(prefix, num_words):
        text = "".join(f" {prefix}{i}" for i in range(num_words))
        return text.translate(str.maketrans("0123456789", "abcdeféöñß"))

    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2**18)
    small_cache_vocab = Vocabulary.load(end_id=7)
    new_texts = [make_text("later", 240)]
    for texts, max_calls in (
        ([make_text("first", 24_000)], 1000),
        (new_texts, 10),
        (new_texts, 1),
    ):
        tokenizer_calls.clear()
        assert encode_to_lists(small_cache_vocab, texts) == reference_token_ids(
            small_cache_vocab, texts
        )
        assert len(tokenizer_calls) <= max_calls


def test_cache_collisions_do_not_corrupt_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 64)
    small_cache_vocab = Vocabulary.load(end_id=8)
    for text in [
        "a",
        "a\0",
        "a",
        "",
        *(
            "a" * length + suffix
            for length in (29, 30, 31, 32, 287)
            for suffix in "bbc\x1f"
        ),
    ]:
        assert encode_to_lists(small_cache_vocab, [text]) == reference_token_ids(
            small_cache_vocab, [text]
        )


def test_encoding_matches_reference_with_custom_tokenizer_settings(vocabulary):
    strip_definition = json.loads(vocabulary.definition) | {
        "normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}
    }
    texts = [" two words ", "", "", "a <|endoftext|> b", ""]
    for overrides in (
        {"definition": json.dumps(strip_definition)},
        {"special_tokens_as_text": True},
        {"end_id": 70_000},
    ):
        assert encode_to_lists(
            replace(vocabulary, **overrides), texts
        ) == reference_token_ids(replace(vocabulary, **overrides), texts)


@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_assigns_each_item_to_lowest_cost_sequence_with_capacity(lengths):
    lengths.sort(reverse=True)
    segments = assign(lengths, 20, 0.25)
    num_sequences = -(-sum(lengths) // 20)
    used = [0] * num_sequences
    costs = [0] * num_sequences
    expected_unsplit = []
    for item, length in enumerate(lengths):
        candidates = [
            sequence
            for sequence in range(num_sequences)
            if used[sequence] + length <= 20
        ]
        if candidates:
            sequence = min(candidates, key=costs.__getitem__)
            expected_unsplit.append((item, 0, length, sequence, used[sequence]))
            used[sequence], costs[sequence] = (
                used[sequence] + length,
                costs[sequence] + length + length**2 / 4,
            )
    assert segments[: len(expected_unsplit)] == expected_unsplit
    assert sum(segment[2] for segment in segments) == sum(lengths)
    assert all(
        length > 0 and offset + length <= 20 for _, _, length, _, offset in segments
    )


def test_packing_includes_each_token_once_with_bounded_padding(spark, vocabulary):
    packed_df = pack_documents(
        documents(spark, corpus()), vocabulary, capacity=128, shard_bytes=60_000
    )
    rows = packed_df.collect()
    tokens_by_doc = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        assert row.start == len(tokens_by_doc[row.doc_id])
        tokens_by_doc[row.doc_id] += unpack_token_ids(row.ids)
    doc_ids, texts = zip(*corpus(), strict=True)
    assert tokens_by_doc == dict(
        zip(doc_ids, reference_token_ids(vocabulary, texts), strict=True)
    )
    for row in sorted(rows, key=lambda row: row.offset):
        assert (row.offset, row.doc_tokens) == (
            len(tokens_by_sequence[row.sequence_id]),
            len(tokens_by_doc[row.doc_id]),
        )
        tokens_by_sequence[row.sequence_id] += unpack_token_ids(row.ids)
    assert (
        0 <= 128 * len(tokens_by_sequence) - sum(row.length for row in rows) < 4 * 128
    )

    padded = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in padded_sequences(packed_df, 128, pad_id=7).collect()
    }
    assert padded == {
        sequence_id: ids + [7] * (128 - len(ids))
        for sequence_id, ids in tokens_by_sequence.items()
    }
    repacked_df = pack_documents(
        documents(spark, corpus()[::-1]).coalesce(1),
        vocabulary,
        capacity=128,
        shard_bytes=60_000,
    )
    assert sorted(repacked_df.collect()) == sorted(rows)


def test_packing_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    segments = pack_documents(
        documents(spark, [(None, "a"), (1, "a"), (1, "a"), (2, None)]), vocabulary
    ).collect()
    assert sorted((row.offset, row.doc_id, row.length) for row in segments) == [
        (0, 1, 2),
        (2, 1, 2),
        (4, 2, 1),
    ]
    assert pack_documents(documents(spark, []), vocabulary).collect() == []


def test_token_files_round_trip_with_zero_copy_sequence_reads(
    spark, vocabulary, tmp_path
):
    rows = sorted(
        [*corpus(), (5, "again"), (5, "again")], key=lambda row: (row[0], row[1] or "")
    )
    output_dir = str(tmp_path / "token files")
    manifest_df = write_token_files(
        documents(spark, [*rows[::-1], (None, "no id")]), output_dir, vocabulary, 24, 5
    )
    expected, start = [], 0
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(vocabulary, [text for _, text in rows]), strict=True
    ):
        expected.append((start, doc_id, len(ids), ids))
        start += len(ids)

    Path(output_dir, "shard-000000-lost-attempt.arrow").write_bytes(b"ARROW1")
    actual = read_documents(spark, output_dir).collect()
    assert (
        sorted(
            (row.start, row.doc_id, row.n_tokens, unpack_token_ids(row.ids))
            for row in actual
        )
        == expected
    )

    token_stream = [token for *_, ids in expected for token in ids]
    entries = manifest_df.collect()
    assert len(entries) > 1
    for entry in entries:
        token_file, baseline_bytes = (
            TokenFile(f"{output_dir}/{entry.file}"),
            pa.total_allocated_bytes(),
        )
        sequences = [token_file[i] for i in range(len(token_file))]
        assert pa.total_allocated_bytes() <= baseline_bytes
        assert [len(ids) for ids, _ in sequences] == [24] * entry.n_sequences
        unpadded_tokens = [
            token for ids, mask in sequences for token in ids[mask.to_pylist()]
        ]
        assert (
            unpadded_tokens == token_stream[entry.start : entry.start + entry.n_tokens]
        )


def test_empty_input_writes_valid_output_that_cannot_be_overwritten(
    spark, vocabulary, tmp_path
):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert read_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "text")]), str(tmp_path), vocabulary)
