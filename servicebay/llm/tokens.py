"""Encode texts as token ids using a vocabulary from the ``tokenizers`` library."""

import json
import os
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from servicebay.llm.arrays import (
    LOW_BYTE_MASKS,
    binary_array,
    sliding_uint64,
    flatten_bytes,
    hash_spans,
    lengths_to_offsets,
)
from servicebay.llm.memory import get_or_create_cached

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Word cache size per Python worker, and slot capacity: a word's bytes and token ids, each including a length field.
_MEMORY_BYTES = 80 * 2**20
_BYTES_PER_SLOT, _IDS_PER_SLOT = 32, 16

_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_SEPARATOR, _WORDS_PER_CALL = "\0", 24
_MARKUP = re.compile(r"<[^\s.,]*>")

# Every non-ASCII whitespace character has one of these as the second-to-last byte of its UTF-8 encoding.
_MAY_PRECEDE_END_OF_SPACE = (0x80, 0x81, 0x9A, 0xC2)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task, and the end-of-document token id."""

    definition: str
    end_id: int
    special_tokens_as_text: bool = False

    @classmethod
    def load(
        cls, end_id: int, path: str | None = None, special_tokens_as_text: bool = False
    ) -> "Vocabulary":
        """Load a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory.

        A special token that appears literally in a text gets its own id, unless ``special_tokens_as_text`` is set.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
        tokenizer_path = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(
            tokenizer_path.read_text(encoding="utf-8"), end_id, special_tokens_as_text
        )

    @property
    def id_type(self) -> np.dtype:
        """The token id dtype: ``uint16`` if every id fits, otherwise ``uint32``."""
        return get_or_create_cached(_Encoder, self).id_type

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the text boundary offsets."""
        ids, offsets = get_or_create_cached(_Encoder, self).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _WordTokenCache:
    """A direct-mapped cache of token ids for short words, with vectorized lookups and inserts.

    Each word hashes to one slot and evicts any existing entry, so the cache adapts as the corpus changes language
    or source. Words are compared byte for byte.
    """

    def __init__(self, id_type: np.dtype):
        slot_dtype = np.dtype(
            [("word", np.uint64, _BYTES_PER_SLOT // 8), ("ids", id_type, _IDS_PER_SLOT)]
        )
        self.slots = np.zeros(_MEMORY_BYTES // slot_dtype.itemsize, slot_dtype)

    def recall(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a cache hit mask and each word's token ids as bytes, which are empty on a cache miss."""
        slot_indices, keys = self._locate(words)
        slots = self.slots.take(slot_indices)
        counts = np.where((slots["word"] == keys).all(axis=1), slots["ids"][:, -1], 0)
        return counts > 0, binary_array(
            slots["ids"][np.arange(_IDS_PER_SLOT) < counts[:, None]],
            lengths_to_offsets(counts),
        )

    def remember(self, words: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Cache each word's token ids, delimited by ``offsets``. Words that do not fit in a slot are skipped."""
        counts = np.diff(offsets)
        lengths = np.diff(flatten_bytes(words)[1])
        cacheable_indices = np.flatnonzero(
            (counts > 0) & (counts < _IDS_PER_SLOT) & (lengths < _BYTES_PER_SLOT)
        )
        slots = np.zeros(len(cacheable_indices), self.slots.dtype)
        slot_indices, slots["word"] = self._locate(words.take(cacheable_indices))
        slots["ids"] = ids.take(
            offsets[cacheable_indices, None] + np.arange(_IDS_PER_SLOT), mode="clip"
        )
        slots["ids"][:, -1] = counts[cacheable_indices]
        self.slots.put(slot_indices, slots)

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's slot index and cache key: its padded bytes, ending in its length or an overflow marker."""
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        key_offsets = np.arange(0, _BYTES_PER_SLOT, 8)
        keys = sliding_uint64(data)[
            np.minimum(starts[:, None] + key_offsets, len(data))
        ]
        keys &= LOW_BYTE_MASKS.take(lengths[:, None] - key_offsets, mode="clip")
        keys.view(np.uint8)[:, -1] = np.minimum(lengths, _BYTES_PER_SLOT)
        return (hash_spans(data, starts, lengths) % len(self.slots)).astype(
            np.intp
        ), keys


class _Encoder:
    """Encodes each distinct word once when that is equivalent to encoding the full text, for a severalfold speedup."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.encode_special_tokens = vocabulary.special_tokens_as_text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        max_id = max(vocabulary.end_id, *self.tokenizer.get_vocab().values())
        self.id_type = np.dtype(np.uint16 if max_id < 2**16 else np.uint32)
        definition = json.loads(vocabulary.definition)
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.by_word = _tokens_stay_within_words(definition)
        self.spelling = [
            pre_tokenize(chr(code_point))[0][0] for code_point in range(256)
        ]
        self.model_alone = Tokenizer(self.tokenizer.model)
        self.separator_id = _id_if_never_merged(
            definition["model"], _SEPARATOR.translate(self.spelling)
        )
        self.recent = _WordTokenCache(self.id_type)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        boundaries = _word_boundaries(data, offsets) if self.by_word else offsets
        words = binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids.view(self.id_type),
            id_offsets[np.searchsorted(boundaries, offsets)] // self.id_type.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_cached, cached_ids = self.recent.recall(words)
        parts = [cached_ids]
        result_indices = np.arange(len(words))
        miss_indices = np.flatnonzero(~is_cached)
        is_plain = pc.match_substring_regex(
            words.take(miss_indices).view(pa.large_string()), _PLAIN_WORD
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & bool(
            self.by_word and self.separator_id is not None
        )
        for indices, encode in (
            (miss_indices[is_plain], self._encode_plain),
            (miss_indices[~is_plain], self._encode_any),
        ):
            uncached_words = words.take(indices)
            ids, offsets = encode(
                uncached_words.view(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            self.recent.remember(uncached_words, ids, offsets)
            result_indices[indices] = sum(map(len, parts)) + np.arange(len(indices))
            parts.append(binary_array(ids, offsets))
        return pa.concat_arrays(parts).take(result_indices)

    def _encode_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [_ids(self.tokenizer, word) for word in words]
        return np.fromiter(
            chain.from_iterable(encoded), self.id_type
        ), lengths_to_offsets(list(map(len, encoded)))

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pass plain words directly to the model in separator-delimited batches, as they need no pre-tokenization."""
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        texts = (
            _SEPARATOR.join([*batch, ""]).translate(self.spelling) for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(_ids(self.model_alone, text) for text in texts),
            self.id_type,
        )
        separator_indices = np.flatnonzero(ids == self.separator_id)
        return np.delete(ids, separator_indices), np.append(
            0, separator_indices - np.arange(len(separator_indices))
        )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _id_if_never_merged(model: dict, symbol: str) -> int | None:
    """Return the symbol's id if the model encodes the text on either side of it as separate words, otherwise None."""
    uses_word_boundaries = any(
        map(
            model.get,
            ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
        )
    )
    if (
        model.get("type") != "BPE"
        or uses_word_boundaries
        or [token for token in model["vocab"] if symbol in token] != [symbol]
    ):
        return None
    return model["vocab"][symbol]


def _tokens_stay_within_words(definition: dict) -> bool:
    """Return whether tokens never cross the boundaries found by ``_word_boundaries``, as in plain byte-level BPE."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    has_incompatible_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or not _MARKUP.fullmatch(token["content"])
        for token in definition.get("added_tokens", [])
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = definition.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    return is_byte_level and not (
        alters_text or has_incompatible_tokens or definition["model"].get("dropout")
    )


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, whitespace known to follow non-whitespace, and "." or "," after a-z."""
    space_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte = data.take(space_offsets - 1, mode="clip")
    second_prev_byte = data.take(space_offsets - 2, mode="clip")
    may_follow_space = (prev_byte <= ord(" ")) | (
        (prev_byte >= 0x80) & np.isin(second_prev_byte, _MAY_PRECEDE_END_OF_SPACE)
    )
    punct_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    before_punct = data.take(punct_offsets - 1, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[~may_follow_space]] = is_boundary[
        punct_offsets[(before_punct >= ord("a")) & (before_punct <= ord("z"))]
    ] = is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
