"""Vectorized helpers for converting between Arrow and flat NumPy arrays and for hashing byte spans."""

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

_MAX_VECTORISED_SPAN_BYTES = 64


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their ``len(values) + 1`` boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy Arrow binary array, split at ``offsets`` (measured in elements, not bytes)."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based position in its group."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - lengths_to_offsets(counts)[indices]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up values by binary search and return the indices of the matches in ``values`` and in ``sorted_keys``."""
    key_indices = np.searchsorted(sorted_keys, values)
    matches = (
        np.flatnonzero(sorted_keys.take(key_indices, mode="clip") == values)
        if len(sorted_keys)
        else key_indices[:0]
    )
    return matches, key_indices[matches]


def find_hashes_with_prefilter(
    sorted_keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``find_sorted`` against a few thousand hash keys, first rejecting most non-matches by their low 16 bits."""
    prefilter = np.zeros(2**16, bool)
    prefilter[sorted_keys.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter.take(hashes.astype(np.uint16)))
    matches, key_indices = find_sorted(sorted_keys, hashes[candidates])
    return candidates[matches], key_indices


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read eight bytes as a uint64 at every offset from 0 to ``len(data)`` inclusive, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_prefixes(prefixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span's length and first eight bytes. Longer spans still need their remaining bytes mixed in."""
    return mix64(
        lengths.astype(np.uint64) * GOLDEN_RATIO_64
        ^ (prefixes & LOW_BYTE_MASKS.take(lengths, mode="clip"))
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    windows = sliding_uint64(data)
    hashes = hash_prefixes(windows[starts], lengths)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = (
            windows[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def word_spans(
    is_word_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of word bytes. Runs never cross the text boundaries in ``offsets``."""
    is_continuation = np.zeros(len(is_word_byte) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    return starts, np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1 - starts
