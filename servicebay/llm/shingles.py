"""Convert texts to sets of hashed word shingles and estimate each shingle's document frequency."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from servicebay.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    hash_spans,
    mix64,
    run_start_mask,
    word_spans,
)
from servicebay.llm.tasks import Columns, iter_chunks, map_groups, map_partitions
from servicebay.operators.layout import source_bytes, repartition_if_needed

_CELLS_PER_SLICE = 2**16
_INPUT_BYTES_PER_SLICE = 2**21
_TASKS_PER_MERGE = 1024
_SLICE_SCHEMA = "slice int, team int, counts binary"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``width``
    words produces a single shingle, and a text with no words produces none.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, lengths = word_spans(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))), offsets
    )
    word_hashes = hash_spans(data, starts, lengths)
    word_offsets = np.searchsorted(starts, offsets)
    text_starts = word_offsets[:-1]
    word_counts = np.diff(word_offsets)
    # Hash a shingle at every word position. Shingles that cross a text boundary are ignored.
    shingles = word_hashes.copy()
    for step in range(1, width):
        short_text_starts = text_starts[(word_counts > 0) & (word_counts <= step)]
        short_text_hashes = shingles[short_text_starts]
        shingles[:-step] = mix64(
            shingles[:-step] * GOLDEN_RATIO_64 + word_hashes[step:]
        )
        shingles[short_text_starts] = short_text_hashes
    shingle_ends = text_starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(shingles[start:end])
        for start, end in zip(text_starts.tolist(), shingle_ends.tolist(), strict=True)
    )
    return [hashes[run_start_mask(hashes)].view(np.int64) for hashes in sorted_hashes]


def frequency_sketch(texts_df: DataFrame, width: int, max_buckets: int) -> np.ndarray:
    """Build a sketch in which bucket ``hash % len(sketch)`` increases with a shingle's document frequency.

    The sketch size scales with the corpus, up to ``max_buckets`` two-byte counters. Each task counts locally, and
    the partial counts are summed per slice in a two-level tree aggregation.
    """
    slices = (
        min(
            source_bytes(texts_df) // _INPUT_BYTES_PER_SLICE,
            (max_buckets - 1) // _CELLS_PER_SLICE,
        )
        + 1
    )
    counts_df = map_partitions(
        repartition_if_needed(texts_df), partial(_count, width, slices), _SLICE_SCHEMA
    )
    for keys in (["slice", "team"], ["slice"]):
        counts_df = map_groups(counts_df, keys, _merge_slice_counts, _SLICE_SCHEMA)
    sketch = np.zeros((slices, _CELLS_PER_SLICE), np.uint32)
    for row in counts_df.collect():
        sketch[row["slice"]] = _decompress(row["counts"])
    # Subtract the noise floor: in a large corpus, many rare shingles collide in every bucket.
    sketch -= sketch.min()
    return sketch.clip(max=2**16 - 1, out=sketch).astype(np.uint16).ravel()


def _count(
    width: int, slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(slices * _CELLS_PER_SLICE, np.uint32)
    for chunk in iter_chunks(batches):
        np.add.at(
            counts,
            np.concatenate(shingle_sets(chunk["text"], width)) % len(counts),
            np.uint32(1),
        )
    merge_group = TaskContext.get().partitionId() // _TASKS_PER_MERGE
    yield range(slices), [merge_group] * slices, [
        zstandard.compress(part.tobytes(), 1) for part in np.split(counts, slices)
    ]


def _decompress(counts: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(counts), np.uint32)


def _merge_slice_counts(parts: pa.Table) -> Columns:
    total = sum(_decompress(part.as_py()).astype(np.uint64) for part in parts["counts"])
    counts = total.clip(max=2**32 - 1).astype(np.uint32)
    return parts["slice"][:1], [0], [zstandard.compress(counts.tobytes(), 1)]
