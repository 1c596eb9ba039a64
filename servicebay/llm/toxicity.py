"""Toxicity detection by multiple-instance learning: the model learns sentence scores from document-level labels.

A sentence is toxic with probability ``sigmoid(bias + sum of its feature weights)``, and a document is toxic if any
of its sentences is (a noisy-OR). Weights are non-negative, so adding benign text cannot mask toxic content.
Features are words and word prefixes; the prefixes let the model generalise to other forms of a word.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    struct,
)

from servicebay.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    find_hashes_with_prefilter,
    flatten_bytes,
    hash_prefixes,
    hash_spans,
    lengths_to_offsets,
    run_start_mask,
    word_spans,
)
from servicebay.llm.shingles import shingle_sets
from servicebay.llm.tasks import (
    Columns,
    bounded_sample,
    select_id_and_text,
    iter_chunks,
    map_texts,
    prepare_tasks,
    store,
    sanitize_text,
)
from servicebay.operators.layout import repartition_if_needed

THRESHOLD = 0.3

_WORD_BYTE_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_SENTENCE_END_TABLE = bytes(chr(byte) in ".!?\n" for byte in range(256))
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]"
_STEM_BYTES = (4, 6, 8)
_DEDUP_SHINGLE_WORDS = 5

# Small enough for a chunk's working arrays to fit in the CPU cache.
_SCORING_CHUNK_BYTES = 2**18

# Prior log-odds that a feature is toxic: about one in a thousand.
_OFFENDING_LOG_ODDS = -7.0

_NON_TOXIC_BIAS = -30.0
_INITIAL_BIAS = -9.0
_FLAT_SLOPE = 0.1
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their weights. ``leak`` is the probability of toxicity not due to any sentence."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


class _Sentences(NamedTuple):
    """The source row and byte span of each sentence with a word, and the sentence index of each feature occurrence."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    feature_sentence: np.ndarray
    data: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    max_features: int = 2048,
    penalty: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on at most ``sample_size`` labelled documents, sampled by id hash.

    Spark selects the ``max_features`` features most over-represented in toxic documents, and only their occurrences
    are collected to the driver. The fit maximises the log-likelihood of the labels with an L1 ``penalty`` on
    features whose over-representation could be due to chance.

    Null labels and labels without a matching document are ignored. A document is toxic if any of its labels is true.
    Duplicate rows and most near-duplicates count once. With no toxic examples, the model flags nothing as toxic.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    doc_labels = labels.select(
        labels[id_column].cast("long"), labels[label_column].cast("boolean")
    ).toDF("doc_id", "toxic")
    doc_labels = (
        doc_labels.dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = store(bounded_sample(store(doc_labels), "doc_id", sample_size))
    sample = store(_deduplicate_sample(texts.join(broadcast(sampled_labels), "doc_id")))

    features, llr = _select_features(sample, max_features)
    schema = "doc_id long, toxic boolean, n_sentences long, sentences array<long>, features array<long>"
    bags = (
        map_texts(sample, partial(_build_feature_bags, features), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    if not pc.any(bags["toxic"]).as_py():
        return ToxicityModel(features[:0], llr[:0], _NON_TOXIC_BIAS, 0.0)
    weights, bias, leak = _maximise_likelihood(bags, llr, penalty)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias, leak)


def toxicity_score(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> Column:
    """Return a column with the toxicity probability of each document. Text without words scores ``model.leak``.

    Each score depends only on the row's text, so null ids and duplicate rows have no effect.
    """
    prepare_tasks(documents.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.empty(0)]
        for chunk in iter_chunks(
            [pa.record_batch({"text": texts})], _SCORING_CHUNK_BYTES
        ):
            sentences = _featurize_sentences(chunk["text"])
            scores.append(
                _noisy_or(model, sentences.row, _log_odds(model, sentences), len(chunk))
            )
        return pa.array(np.concatenate(scores))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every expression that uses the result.
    return score.asNondeterministic()(sanitize_text(text_column))


def offending_sentences(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` and the ``sentences`` scoring at least ``threshold`` for each row with an id.

    Each sentence has a ``score`` and code point offsets: ``start`` at its first word and ``end`` just after its last.
    Null or empty text has no sentences and scores ``model.leak``. Duplicate rows are preserved.
    """
    schema = "doc_id long, score double, sentences array<struct<start: long, end: long, score: double>>"
    texts = repartition_if_needed(select_id_and_text(documents, id_column, text_column))
    return map_texts(texts, partial(_locate, model, threshold), schema)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, replace non-ASCII punctuation with spaces, and return the bytes and offsets.

    Both steps map code points one-to-one, so code point offsets still match the original text.
    """
    data, offsets = flatten_bytes(lowered := pc.utf8_lower(texts))
    if pc.match_substring_regex(
        data[data >= 0x80].tobytes().decode(), _NON_ASCII_PUNCTUATION
    ).as_py():
        return flatten_bytes(
            pc.replace_substring_regex(lowered, _NON_ASCII_PUNCTUATION, " ")
        )
    return data, offsets


def _featurize_sentences(texts: pa.Array) -> _Sentences:
    data, offsets = _normalize_texts(texts)
    in_word, is_terminator = (
        np.frombuffer(data.tobytes().translate(table), bool)
        for table in (_WORD_BYTE_TABLE, _SENTENCE_END_TABLE)
    )
    starts, lengths = word_spans(in_word, offsets)
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[
        np.searchsorted(starts, np.append(offsets, np.flatnonzero(is_terminator)))
    ] = True
    sentence_idx = np.cumsum(is_boundary[:-1]) - 1
    prefixes = sliding_uint64(data)[starts]
    features = [hash_spans(data, starts, lengths)]
    feature_sentence = [sentence_idx]
    for size in _STEM_BYTES:
        eligible_words = np.flatnonzero(lengths >= size)
        features.append(
            hash_prefixes(prefixes[eligible_words], np.array([size])) + GOLDEN_RATIO_64
        )
        feature_sentence.append(sentence_idx[eligible_words])
    start = starts[is_boundary[:-1]]
    end = (starts + lengths)[is_boundary[1:]]
    row = np.searchsorted(offsets, start, side="right") - 1
    return _Sentences(
        row,
        start,
        end,
        np.concatenate(features).view(np.int64),
        np.concatenate(feature_sentence),
        data,
    )


def _feature_occurrences(
    features: np.ndarray, sentences: _Sentences
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, index into ``features``) pairs, sorted by sentence."""
    matches, feature_idx = find_hashes_with_prefilter(features, sentences.features)
    stride = max(len(features), 1)
    return np.divmod(
        np.unique(sentences.feature_sentence[matches] * stride + feature_idx), stride
    )


def _log_odds(model: ToxicityModel, sentences: _Sentences) -> np.ndarray:
    sentence_idx, feature_idx = _feature_occurrences(model.features, sentences)
    return model.bias + np.bincount(
        sentence_idx, model.weights[feature_idx], len(sentences.row)
    )


def _noisy_or(
    model: ToxicityModel, row_idx: np.ndarray, log_odds: np.ndarray, num_rows: int
) -> np.ndarray:
    hazard = np.bincount(row_idx, np.logaddexp(0, log_odds), num_rows)
    return (model.leak - (1 - model.leak) * np.expm1(-hazard)).clip(0, 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _locate(model: ToxicityModel, threshold: float, chunk: pa.RecordBatch) -> Columns:
    sentences = _featurize_sentences(chunk["text"])
    log_odds = _log_odds(model, sentences)
    flagged = np.flatnonzero(_sigmoid(log_odds) >= threshold)
    row_idx = sentences.row[flagged]
    continuation_offsets = np.flatnonzero(sentences.data & 0xC0 == 0x80)
    text_start = lengths_to_offsets(pc.utf8_length(chunk["text"]).to_numpy())[row_idx]
    start, end = (
        byte_offset - np.searchsorted(continuation_offsets, byte_offset) - text_start
        for byte_offset in (sentences.start[flagged], sentences.end[flagged])
    )
    spans = pa.StructArray.from_arrays(
        [start, end, _sigmoid(log_odds[flagged])], ["start", "end", "score"]
    )
    list_offsets = np.searchsorted(row_idx, np.arange(len(chunk) + 1)).astype(np.int32)
    scores = _noisy_or(model, sentences.row, log_odds, len(chunk))
    return chunk["doc_id"], scores, pa.ListArray.from_arrays(list_offsets, spans)


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Deduplicate by label and minimum shingle hash, or every word of an often-copied toxic text would look toxic."""

    def with_min_hash(chunk: pa.RecordBatch) -> Columns:
        min_hashes = [
            hashes[:1].sum()
            for hashes in shingle_sets(chunk["text"], _DEDUP_SHINGLE_WORDS)
        ]
        return chunk["doc_id"], chunk["text"], chunk["toxic"], min_hashes

    keyed = map_texts(
        sample, with_min_hash, "doc_id long, text string, toxic boolean, lowest long"
    )
    deduplicated = keyed.groupBy("lowest", "toxic").agg(
        F.min(struct("doc_id", "text")).alias("first")
    )
    return deduplicated.select("first.*", "toxic")


def _document_frequencies(chunk: pa.RecordBatch) -> Columns:
    sentences = _featurize_sentences(chunk["text"])
    features, feature_idx = np.unique(sentences.features, return_inverse=True)
    pairs = np.sort(
        feature_idx * len(chunk) + sentences.row[sentences.feature_sentence]
    )
    feature_idx, row_idx = np.divmod(pairs[run_start_mask(pairs)], len(chunk))
    toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[row_idx]
    return features, *(
        np.bincount(feature_idx[mask], minlength=len(features))
        for mask in (toxic, ~toxic)
    )


def _select_features(sample: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features of mostly toxic documents, sorted by hash, and their log-likelihood ratios (LLR)."""
    partial_counts = map_texts(
        sample, _document_frequencies, "feature long, toxic long, harmless long"
    )
    counts = store(
        partial_counts.groupBy("feature").agg(
            F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")
        )
    )
    toxic = col("toxic")
    harmless = col("harmless")
    base_rate = (
        counts.agg((F.sum(toxic) + 1) / (F.sum(toxic + harmless) + 2)).first()[0] or 0.5
    )
    rate = toxic / (toxic + harmless)
    llr = toxic * log(rate / base_rate) + coalesce(
        harmless * log((1 - rate) / (1 - base_rate)), lit(0.0)
    )
    candidates = counts.filter((toxic > 1) & (rate > (1 + base_rate) / 2)).select(
        "feature", llr.alias("evidence")
    )
    top_features = (
        candidates.orderBy(desc("evidence"), "feature")
        .limit(limit)
        .toArrow()
        .sort_by("feature")
    )
    return top_features["feature"].to_numpy(), top_features["evidence"].to_numpy()


def _build_feature_bags(features: np.ndarray, chunk: pa.RecordBatch) -> Columns:
    sentences = _featurize_sentences(chunk["text"])
    sentence_idx, feature_idx = _feature_occurrences(features, sentences)
    sentence_offsets = np.searchsorted(sentences.row, np.arange(len(chunk) + 1))
    list_offsets = np.searchsorted(sentence_idx, sentence_offsets).astype(np.int32)
    return (
        chunk["doc_id"],
        chunk["toxic"],
        np.diff(sentence_offsets),
        pa.ListArray.from_arrays(
            list_offsets, sentence_idx - sentence_offsets[sentences.row[sentence_idx]]
        ),
        pa.ListArray.from_arrays(list_offsets, feature_idx),
    )


def _maximise_likelihood(
    bags: pa.Table, llr: np.ndarray, penalty: float
) -> tuple[np.ndarray, float, float]:
    """Fit the weights, bias and leak with projected Adam. Sentences without features enter only as counts."""
    toxic = bags["toxic"].to_numpy()
    sentence_counts = bags["n_sentences"].to_numpy()
    feature_idx = pc.list_flatten(bags["features"]).to_numpy()
    bag_idx = pc.list_parent_indices(bags["features"]).to_numpy()
    sentence_ids = (
        lengths_to_offsets(sentence_counts)[bag_idx]
        + pc.list_flatten(bags["sentences"]).to_numpy()
    )
    is_sentence_start = run_start_mask(sentence_ids)
    sentence_idx = np.cumsum(is_sentence_start) - 1
    doc_idx = bag_idx[is_sentence_start]
    featureless_counts = sentence_counts - np.bincount(doc_idx, minlength=len(toxic))
    posterior = _sigmoid(llr + _OFFENDING_LOG_ODDS)

    def compute_gradient(
        weights: np.ndarray, bias: float, leak_logit: float
    ) -> np.ndarray:
        log_odds = bias + np.bincount(sentence_idx, weights[feature_idx], len(doc_idx))
        hazard = np.bincount(doc_idx, np.logaddexp(0, log_odds), len(toxic))
        hazard = (
            hazard
            + featureless_counts * np.logaddexp(0, bias)
            + np.logaddexp(0, leak_logit)
        )
        doc_grad = np.where(toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        sentence_grad = doc_grad[doc_idx] * _sigmoid(log_odds)
        weight_grad = np.bincount(
            feature_idx, sentence_grad[sentence_idx], len(weights)
        ) + penalty * (1 - posterior)
        bias_grad = sentence_grad.sum() + doc_grad @ featureless_counts * _sigmoid(bias)
        return np.append(
            weight_grad, [bias_grad, doc_grad.sum() * _sigmoid(leak_logit)]
        )

    # The likelihood is nearly flat at zero weights, and again once other words explain a feature's documents. So
    # high-posterior features are initialised as toxic, and gradients far below one document's contribution are damped.
    params = np.append(-_INITIAL_BIAS * posterior, [_INITIAL_BIAS, _INITIAL_BIAS / 2])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(params[:-2], *params[-2:])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + _FLAT_SLOPE)
        )
        params -= _LEARNING_RATE * min(1, 3 * (1 - step / _TRAINING_STEPS)) * direction
        params[:-2] = params[:-2].clip(min=0)
    return params[:-2], float(params[-2]), float(_sigmoid(params[-1]))
