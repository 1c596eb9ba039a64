"""Exact substring deduplication across documents, using a depth-limited suffix sort.

Whether a window of ``window`` bytes is a duplicate depends only on the first ``window`` bytes of its suffix, so
suffixes are sorted only to that depth. MSD radix sort passes split them into progressively smaller groups, and the
groups that remain are exactly the duplicate windows. Hashes are used only for partitioning, never to decide a match.

Shuffling each suffix individually would move the corpus ``window`` times. Instead, each window is partitioned by its
*anchor* (minimizer), the short substring with the lowest hash. Equal windows have equal anchors, and adjacent windows
usually share one, so they are shuffled together as one *fragment* (a super-k-mer, in k-mer counting terms). Fragments
for the same bucket are compressed into one block (a *parcel*), which reduces the shuffle to about twice the text size.

Two measures prevent bucket skew, even for a passage that occurs in a third of all documents. Before every shuffle,
fragments are deduplicated map-side so that only the earliest copy carries its text. If an anchor is still a hot key,
its windows are partitioned individually, each by its own hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    substring,
    xxhash64,
)

from servicebay.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    binary_array,
    expand_counts,
    sliding_uint64,
    find_sorted,
    flatten_bytes,
    hash_spans,
    mix64,
    lengths_to_offsets,
    run_start_mask,
)
from servicebay.llm.tasks import (
    Columns,
    chunk_bounds,
    select_id_and_text,
    map_groups,
    map_texts,
    store,
)
from servicebay.operators.layout import repartition_if_needed, estimate_task_count

MAX_WINDOW = 2**14

# Maximum number of anchors treated as hot keys. The rest are still sorted, each within a single bucket.
_CROWDED_ANCHORS = 2**20
_SUFFIXES_PER_SORT = 2**16
_SLICE_BYTES = 2**20

# ``lead`` is the anchor's offset in the fragment, or one of the two sentinel values below.
_FRAGMENT = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("length", "<i2"),
        ("lead", "<i2"),
    ]
)
_SINGLE_WINDOW, _SETTLED = -1, -2

_PARCELS = "bucket long, rows binary, text binary"
_SPANS = "doc_id long, variant long, start int, end int"
_RESULT = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


class _Fragments(NamedTuple):
    rows: np.ndarray
    text: pa.Array


@dataclass(frozen=True)
class _Routing:
    window: int
    buckets: int
    crowded: np.ndarray

    @property
    def anchor(self) -> int:
        return min(16, -(-self.window // 3))

    @property
    def choices(self) -> int:
        """The number of possible anchor positions in a window."""
        return self.window - self.anchor + 1


def remove_repeats(
    documents: DataFrame,
    window: int = 50,
    bucket_bytes: int = 2**23,
    fan_out: int = 2**13,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (merged byte ranges removed, end
    exclusive) and ``kept``, the remaining bytes. Removal may split a multi-byte character. Windows never cross
    documents and are matched against the original input. Each task sorts the suffixes of about ``bucket_bytes`` of
    text at a time. Each shuffle fans out to at most ``fan_out`` buckets, so a very large corpus needs two shuffles.
    Neither setting affects the result.

    Nothing is removed from null, empty or short texts, or for repetition within a single document. Rows with a null
    id are dropped. Rows that share an id are each deduplicated and returned, but are not matched against each other.
    """
    if not 2 <= window <= MAX_WINDOW or fan_out < 2:
        raise ValueError(
            f"window must be from 2 to {MAX_WINDOW}, and fan_out at least 2"
        )
    texts = select_id_and_text(documents, id_column, text_column)
    total_bytes, has_id_conflicts = _profile_texts(texts)
    # The variant distinguishes texts that share an id. Without id conflicts it is constant and compresses away.
    texts = texts.withColumn(
        "variant", xxhash64("text") if has_id_conflicts else lit(0)
    )
    join_keys = ["doc_id", "variant"] if has_id_conflicts else ["doc_id"]
    spans_df = store(
        _find_repeated_spans(texts, total_bytes, window, bucket_bytes, fan_out)
    )
    # A document's spans are spread evenly over all buckets, so map-side aggregation would not shrink this shuffle.
    grouped_spans = spans_df.repartition(*join_keys).groupBy(*join_keys)
    doc_spans_df = grouped_spans.agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    return map_texts(
        texts.join(doc_spans_df, join_keys, "left"), _remove_spans, _RESULT
    )


def find_equal_windows(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> Iterator[Columns]:
    """Radix-sort suffixes of ``data`` by their first ``depth`` bytes within ``groups``, which must be ascending.

    For each batch of groups, yields the suffixes that still tie with another, in sorted order, and a mask marking
    the start of each run of equal suffixes. A suffix is dropped from the sort as soon as it becomes unique.
    """
    digits = sliding_uint64(data, ">")
    boundaries = np.append(np.flatnonzero(run_start_mask(groups)), len(groups))
    for start, end in chunk_bounds(np.diff(boundaries), _SUFFIXES_PER_SORT):
        candidates = suffixes[boundaries[start] : boundaries[end]]
        is_run_start = run_start_mask(groups[boundaries[start] : boundaries[end]])
        # Use the widest digit that fits in a 64-bit sort key alongside the group id.
        digit_bytes = (64 - len(candidates).bit_length()) // 8
        for offset in range(0, depth, digit_bytes):
            bits = 8 * min(digit_bytes, depth - offset)
            keys = np.cumsum(is_run_start, dtype=np.uint64) << bits | digits[
                candidates + offset
            ] >> (64 - bits)
            order = np.argsort(keys, kind="stable")
            is_run_start = run_start_mask(keys[order])
            has_duplicate = ~(is_run_start & np.roll(is_run_start, -1))
            candidates = candidates[order[has_duplicate]]
            is_run_start = is_run_start[has_duplicate]
        yield candidates, is_run_start


def _profile_texts(texts: DataFrame) -> tuple[int, bool]:
    """Return the total text size in bytes and whether any id has more than one distinct text."""
    digest = xxhash64("text")
    length = octet_length("text")
    stats_df = texts.groupBy("doc_id").agg(
        F.sum(length).alias("bytes"), (F.min(digest) != F.max(digest)).alias("differ")
    )
    total_bytes, has_id_conflicts = stats_df.agg(
        F.sum("bytes"), bool_or("differ")
    ).first()
    return total_bytes or 0, bool(has_id_conflicts)


def _find_repeated_spans(
    texts: DataFrame, size: int, window: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    texts = _slice_texts(repartition_if_needed(texts), window)
    routing = _Routing(
        window,
        max(size // bucket_bytes + 1, estimate_task_count(texts)),
        np.empty(0, np.uint64),
    )
    routing = replace(routing, crowded=_crowded_anchors(texts, routing, size))
    strides = [1]
    while strides[0] * fan_out < routing.buckets:
        strides.insert(0, strides[0] * fan_out)
    parcels = map_texts(texts, partial(_partition_texts, routing, strides[0]), _PARCELS)
    for stride in strides[1:]:
        parcels = map_groups(
            parcels,
            ["bucket"],
            partial(_repartition_fragments, routing, stride),
            _PARCELS,
        )
    return map_groups(
        parcels, ["bucket"], partial(_find_repeats_in_bucket, routing), _SPANS
    )


def _slice_texts(texts: DataFrame, window: int) -> DataFrame:
    """Split long texts into overlapping slices at byte offset ``skipped``, with each window in exactly one slice."""
    binary_df = texts.withColumn("text", col("text").cast("binary"))
    sliced_df = binary_df.withColumn(
        "skipped", explode(sequence(lit(0), F.length("text"), lit(_SLICE_BYTES)))
    )
    return sliced_df.withColumn(
        "text", substring("text", col("skipped") + 1, _SLICE_BYTES + window - 1)
    )


def _crowded_anchors(texts: DataFrame, routing: _Routing, size: int) -> np.ndarray:
    """Return the sorted hashes of hot anchors, those that would each fill half a bucket."""

    def count_frequent_anchors(chunk: pa.RecordBatch) -> Columns:
        fragments = _mark_duplicate_fragments(_split_into_fragments(routing, chunk))
        anchors, counts = np.unique(
            _routing_keys(routing, fragments)[fragments.rows["lead"] >= 0],
            return_counts=True,
        )
        return anchors[counts > 2].view(np.int64), counts[counts > 2]

    counts_df = (
        map_texts(texts, count_frequent_anchors, "anchor long, n long")
        .groupBy("anchor")
        .agg(F.sum("n").alias("n"))
    )
    hot_anchors_df = counts_df.filter(
        col("n") > size / routing.buckets / routing.choices
    )
    anchors = (
        hot_anchors_df.orderBy(desc("n"), "anchor")
        .limit(_CROWDED_ANCHORS)
        .toArrow()["anchor"]
    )
    return np.sort(anchors.to_numpy().view(np.uint64))


def _anchor_hashes(
    routing: _Routing, data: np.ndarray, positions: np.ndarray | slice
) -> np.ndarray:
    """Hash the anchor-length substrings at ``positions``, clearing the low 16 bits of each hash."""
    words = sliding_uint64(data)
    mask = LOW_BYTE_MASKS[min(routing.anchor, 8)]
    hashes = (words[positions] & mask) * GOLDEN_RATIO_64
    hashes ^= hashes >> 32
    hashes += words[max(routing.anchor - 8, 0) :][positions] & mask
    hashes *= GOLDEN_RATIO_64
    hashes &= ~LOW_BYTE_MASKS[2]
    return hashes


def _split_into_fragments(routing: _Routing, chunk: pa.RecordBatch) -> _Fragments:
    """Split texts into fragments so that each window belongs to exactly one fragment."""
    data, offsets = flatten_bytes(chunk["text"])
    max_length = routing.window + routing.choices - 1
    padded = np.pad(data, (0, max_length))

    # Compute each window's minimum hash by range doubling. The low 16 bits record the position of the minimum.
    min_hashes = _anchor_hashes(routing, padded, slice(len(data) + routing.choices - 1))
    min_hashes |= np.resize(np.arange(2**16, dtype=np.uint16), len(min_hashes))
    width = 1
    while width < routing.choices:
        step = min(width, routing.choices - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    is_run_start = np.append(run_start_mask(min_hashes), True)
    is_run_start[offsets] = True
    boundaries = np.flatnonzero(is_run_start)
    row_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    window_counts = np.maximum(
        np.minimum(boundaries[1:], offsets[row_idx + 1] - routing.window + 1)
        - boundaries[:-1],
        0,
    )
    is_hot = np.zeros(len(window_counts), bool)
    is_hot[
        find_sorted(routing.crowded, min_hashes[boundaries[:-1]] & ~LOW_BYTE_MASKS[2])[
            0
        ]
    ] = True

    run_idx, run_offset = expand_counts(
        np.where(is_hot, window_counts, window_counts > 0)
    )
    starts = boundaries[run_idx] + run_offset
    rows = np.empty(len(run_idx), _FRAGMENT)
    for name in ("doc_id", "variant"):
        rows[name] = chunk[name].to_numpy()[row_idx[run_idx]]
    rows["start"] = (
        starts + (chunk["skipped"].to_numpy() - offsets[:-1])[row_idx[run_idx]]
    )
    rows["length"] = np.where(is_hot, 1, window_counts)[run_idx] + routing.window - 1
    rows["lead"] = np.where(
        is_hot[run_idx],
        _SINGLE_WINDOW,
        (min_hashes[starts].view(np.int64) - starts) % 2**16,
    )
    in_fragment = np.arange(max_length, dtype=np.int16) < rows["length"][:, None]
    text = sliding_window_view(padded, max_length)[starts][in_fragment]
    return _Fragments(rows, binary_array(text, lengths_to_offsets(rows["length"])))


def _mark_duplicate_fragments(fragments: _Fragments) -> _Fragments:
    """Mark fragments that also occur in an earlier document as duplicates, and drop their now unneeded text."""
    rows = fragments.rows.copy()
    text_codes = fragments.text.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, np.ascontiguousarray(rows["doc_id"]))
    is_duplicate = rows["doc_id"] > min_doc_ids[text_codes]
    rows["lead"][is_duplicate] = _SETTLED
    return _Fragments(
        rows,
        pc.if_else(is_duplicate, pa.scalar(b"", pa.large_binary()), fragments.text),
    )


def _routing_keys(routing: _Routing, fragments: _Fragments) -> np.ndarray:
    """Return each fragment's partition key. Known duplicates can go to any bucket and are keyed by document."""
    (data, offsets), anchor_offsets = (
        flatten_bytes(fragments.text),
        fragments.rows["lead"],
    )
    anchored_idx = np.flatnonzero(anchor_offsets >= 0)
    single_window_idx = np.flatnonzero(anchor_offsets == _SINGLE_WINDOW)
    keys = (fragments.rows["doc_id"] ^ fragments.rows["variant"]).astype(np.uint64)
    keys[anchored_idx] = _anchor_hashes(
        routing, data, offsets[anchored_idx] + anchor_offsets[anchored_idx]
    )
    keys[single_window_idx] = hash_spans(
        data,
        offsets[single_window_idx],
        np.full(len(single_window_idx), routing.window),
    )
    return keys


def _partition_texts(routing: _Routing, stride: int, chunk: pa.RecordBatch) -> Columns:
    salt = int(mix64(chunk["doc_id"].to_numpy()[:1].astype(np.uint64))[0])
    return _partition_fragments(
        routing, stride, salt, _split_into_fragments(routing, chunk)
    )


def _repartition_fragments(
    routing: _Routing, stride: int, parcels: pa.Table
) -> Columns:
    return _partition_fragments(
        routing, stride, parcels["bucket"][0].as_py(), _unpack_fragments(parcels)
    )


def _partition_fragments(
    routing: _Routing, stride: int, salt: int, fragments: _Fragments
) -> Columns:
    """Build one compressed parcel per range of ``stride`` buckets. ``salt`` selects the bucket within the range."""
    fragments = _mark_duplicate_fragments(fragments)
    bucket = (mix64(_routing_keys(routing, fragments)) % routing.buckets).astype(
        np.int64
    ) // stride * stride + salt % stride
    order = np.argsort(bucket, kind="stable")
    bucket, (data, offsets) = bucket[order], flatten_bytes(fragments.text.take(order))
    # Transpose into byte planes, which compress much better than a row-major layout.
    planes = fragments.rows.take(order).view(np.uint8).reshape(-1, _FRAGMENT.itemsize).T
    compress = zstandard.ZstdCompressor(level=1).compress
    parcels = [
        (
            bucket[start],
            compress(planes[:, start:end].tobytes()),
            compress(data[offsets[start] : offsets[end]]),
        )
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(bucket)), len(bucket)]
        )
    ]
    return list(zip(*parcels, strict=True))


def _unpack_fragments(parcels: pa.Table) -> _Fragments:
    decompress = zstandard.ZstdDecompressor().decompress

    def decompress_column(name: str) -> list[np.ndarray]:
        return [
            np.frombuffer(decompress(value.as_py()), np.uint8)
            for value in parcels[name]
        ]

    planes = np.concatenate(
        [
            buffer.reshape(_FRAGMENT.itemsize, -1)
            for buffer in decompress_column("rows")
        ],
        axis=1,
    )
    rows = np.frombuffer(planes.T.tobytes(), _FRAGMENT)
    text_lengths = np.where(rows["lead"] == _SETTLED, 0, rows["length"])
    return _Fragments(
        rows,
        binary_array(
            np.concatenate(decompress_column("text")), lengths_to_offsets(text_lengths)
        ),
    )


def _find_repeats_in_bucket(routing: _Routing, parcels: pa.Table) -> Columns:
    """Return the spans of the windows in one bucket that also occur in an earlier document."""
    fragments = _unpack_fragments(parcels)
    rows = fragments.rows
    keys = _routing_keys(routing, fragments)
    duplicates = rows[rows["lead"] == _SETTLED]
    candidate_idx = np.flatnonzero(rows["lead"] != _SETTLED)
    spans = [
        (
            duplicates["doc_id"],
            duplicates["variant"],
            duplicates["start"],
            duplicates["start"] + duplicates["length"],
        )
    ]

    # The partition key is the first radix digit. It sorts whole fragments and eliminates most of them as unique.
    order = candidate_idx[np.argsort(keys[candidate_idx])]
    is_run_start = run_start_mask(keys[order])
    order = order[~(is_run_start & np.roll(is_run_start, -1))]
    boundaries = np.append(np.flatnonzero(run_start_mask(keys[order])), len(order))
    for start, end in chunk_bounds(np.diff(boundaries), _SUFFIXES_PER_SORT // 2):
        indices = order[boundaries[start] : boundaries[end]]
        spans.append(
            _duplicate_window_spans(
                routing.window,
                rows.take(indices),
                fragments.text.take(indices),
                keys[indices],
            )
        )
    return [np.concatenate(values) for values in zip(*spans, strict=True)]


def _duplicate_window_spans(
    window: int, rows: np.ndarray, text: pa.Array, keys: np.ndarray
) -> Columns:
    data, offsets = flatten_bytes(text)
    fragment_idx, window_offset = expand_counts(rows["length"] - window + 1)
    doc_id_by_byte = np.repeat(rows["doc_id"], rows["length"])
    is_duplicate = np.zeros(len(data), bool)
    for matches, is_run_start in find_equal_windows(
        data, offsets[fragment_idx] + window_offset, keys[fragment_idx], window
    ):
        doc_ids = doc_id_by_byte[matches]
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))
        is_duplicate[matches] = doc_ids > min_doc_ids[np.cumsum(is_run_start) - 1]
    starts, ends = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    fragment_idx = np.searchsorted(offsets, starts, side="right") - 1
    shift = rows["start"][fragment_idx] - offsets[fragment_idx]
    return (
        rows["doc_id"][fragment_idx],
        rows["variant"][fragment_idx],
        starts + shift,
        ends + shift + window - 1,
    )


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    data, offsets = flatten_bytes(chunk["text"])
    row_idx, _ = expand_counts(
        pc.list_value_length(chunk["starts"]).fill_null(0).to_numpy()
    )
    starts, ends = (
        offsets[row_idx] + chunk[name].flatten().to_numpy()
        for name in ("starts", "ends")
    )
    # Starts and ends can be sorted independently because the union of intervals does not depend on their pairing.
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = run_start_mask(row_idx) | (starts > np.roll(ends, 1))
    starts, ends, row_idx = (
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        row_idx[is_span_start],
    )

    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
    )
    return (
        chunk["doc_id"],
        np.diff(offsets),
        np.diff(cumulative_removed),
        pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        binary_array(retained_bytes, offsets - cumulative_removed),
    )
