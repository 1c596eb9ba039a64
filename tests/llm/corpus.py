"""Test corpora with edge-case rows, and pure-Python reference implementations of the operators."""

import random
import re
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import table

# Column names the operators use internally, added to inputs to catch name collisions.
CLASHING_COLUMNS = (
    "start",
    "end",
    "size",
    "score",
    "ids",
    "words",
    "shard",
    "block",
    "digest",
    "place",
    "spans",
    "owner",
    "toxic",
    "kind",
    "id",
    "vector",
    "piece",
    "rank",
    "decision",
    "responses",
    "source",
    "outcome",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Two words",
    "é" * 70,
    "z" * 300,
    "日本語のテキスト。" * 12,
    "\x00" * 60 + "😀",
]


def with_clashing_columns(df):
    return df.withColumns({name: lit("clash") for name in CLASHING_COLUMNS})


def documents(spark, rows):
    """Build a three-partition DataFrame of (doc_id, text) rows, with extra columns that must not affect results."""
    return with_clashing_columns(
        table(spark, "doc_id long, text string", rows).repartition(3)
    )


def generate_words(seed, length):
    """Return a reproducible list of synthetic words."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "ru",
        "sa",
        "té",
        "vo",
        "ßi",
        "ña",
        "dre",
        "pol",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)]


def replace_random_words(words, seed, num_edits):
    """Return a copy of `words` with `num_edits` random replacements applied."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


@cache
def _load_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = vocabulary.special_tokens_as_text
    return tokenizer


def reference_token_ids(vocabulary, texts):
    """Encode each full text directly with the tokenizer and append the end-of-text token ID."""
    tokenizer = _load_tokenizer(vocabulary)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def reference_repeated_spans(rows, window):
    """Return (doc_id, byte count, removed byte count, removed spans, retained bytes) per row, by brute force."""
    seen_windows, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        mask = bytearray(len(data))
        for start, content in enumerate(windows):
            if content in seen_windows:
                mask[start : start + window] = b"\1" * window
        seen_windows.update(windows)
        retained = bytes(
            byte for byte, is_removed in zip(data, mask, strict=True) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(mask),
                [run.span() for run in re.finditer(b"\1+", mask)],
                retained,
            )
        )
    return results


def reference_duplicate_clusters(rows, width, threshold):
    """Return (doc_id, shingle count, component ID, link count) per document, using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    component_ids, link_counts, min_similarity = (
        {doc_id: doc_id for doc_id in shingles},
        dict.fromkeys(shingles, 0),
        Fraction(str(threshold)),
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= min_similarity * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            low, high = sorted((component_ids[left], component_ids[right]))
            if low != high:
                component_ids = {
                    doc_id: low if label == high else label
                    for doc_id, label in component_ids.items()
                }
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], link_counts[doc_id])
        for doc_id in shingles
    )
