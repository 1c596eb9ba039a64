"""Detect and redact secrets and their related credential components in text.

Strong patterns are reported wherever they occur. Weak patterns, such as a user name, a host or a random-looking
string, are too common to report on their own. They require a nearby complementary match in the same paragraph or
configuration section: an identifier or endpoint needs a secret, and a secret needs an identifier or endpoint.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from servicebay.functions.text import column
from servicebay.llm.tasks import (
    Columns,
    select_id_and_text,
    map_texts,
    prepare_tasks,
    store,
    sanitize_text,
    unique_column_name,
)
from servicebay.operators.layout import repartition_if_needed

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex rule that detects one kind of credential component.

    ``pattern`` must be valid in both Python and RE2, and its last group captures the value. Matches are leftmost
    and non-overlapping. A value is dropped if it is shorter than ``min_length`` or does not contain a match for
    every pattern in ``must_hold``.
    """

    kind: str
    role: str
    pattern: str
    weak: bool = False
    min_length: int = 1
    must_hold: tuple[str, ...] = ()


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"([A-Za-z0-9+/_.=-]+)"

# Key and variable names used for each credential component in configuration files and source code.
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_WEAK_SECRET_NAMES = "pwd|pass|passphrase|pin|key|auth|credential"
_ACCOUNT_NAMES = (
    "user|user_?name|user_?id|login|client_?id|app_?id|key_?id|account|account_?name"
)
_HOST_NAMES = "host|hostname|server|endpoint"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE}",
        min_length=6,
    ),
    Detector("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})"),
    Detector("hex", SECRET, r"([0-9a-f]{24,})"),
    Detector(
        "opaque",
        SECRET,
        r"([A-Za-z0-9+/_-]{32,}={0,2})",
        weak=True,
        must_hold=("[a-z]", "[A-Z]", "[0-9]"),
    ),
    Detector(
        "setting",
        SECRET,
        rf"(?i:{_SECRET_NAMES}|(?:\b|_)(?:{_WEAK_SECRET_NAMES})){_ASSIGNMENT_OPERATOR}{_VALUE}",
        weak=True,
        min_length=4,
    ),
    Detector("url_password", SECRET, r"://[\w.%+-]*:([^\s/@]+)@", weak=True),
    Detector("url_user", IDENTIFIER, r"://([\w.%+-]+):[^\s/@]+@", weak=True),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?:\b|_)(?i:{_ACCOUNT_NAMES}){_ASSIGNMENT_OPERATOR}([\w.@+-]*\w)",
        weak=True,
    ),
    Detector("url_host", ENDPOINT, r"://(?:[^\s/@]+@)?([\w.-]*\w(?::\d+)?)", weak=True),
    Detector(
        "host",
        ENDPOINT,
        rf"(?:\b|_)(?i:{_HOST_NAMES}){_ASSIGNMENT_OPERATOR}([\w-]+\.[\w.-]*\w(?::\d+)?)",
        weak=True,
    ),
)

# A blank line, or a section header such as "[staging]".
_SCOPE_BOUNDARY = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n)")

_MATCH_SCHEMA = (
    "doc_id long, text_hash long, scope int, kind string, role string, weak boolean, start long, end long, "
    "match_start long"
)
_TEXT_KEY = ("doc_id", "text_hash")


def find_credentials(
    documents: DataFrame,
    reach: int = 200,
    detectors: Sequence[Detector] = DETECTORS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per credential finding, with the ``doc_id`` and ``text_hash`` of its source text.

    The other columns are ``kind``, ``role``, ``weak``, the value's ``start`` and ``end``, ``partner_start``, and
    ``match_start``, the start of the full regex match (the key name, for an assignment).
    Offsets are in code points, end exclusive. ``partner_start`` is the start of the nearest non-overlapping
    complementary match in the same scope and within ``reach`` characters, with ties going to the earliest.
    Weak matches are dropped if they have no such partner or lie inside a strong finding.

    Null and empty texts have no findings, and rows with a null id are skipped. Findings from duplicate rows are
    deduplicated. Different texts with the same id are scanned separately, so matches are never paired across texts.
    """
    texts = repartition_if_needed(
        select_id_and_text(documents, id_column, text_column)
    ).withColumn("text_hash", xxhash64("text"))
    matches = store(
        map_texts(texts, partial(_scan_chunk, detectors), _MATCH_SCHEMA).distinct()
    )
    with_partners = matches.join(
        _join_nearest_matches(matches, reach), [*_TEXT_KEY, "kind", "start"], "left"
    )
    findings = with_partners.filter(~col("weak") | col("partner_start").isNotNull())
    return findings.select(
        *_TEXT_KEY,
        "kind",
        "role",
        "weak",
        "start",
        "end",
        "partner_start",
        "match_start",
    )


def redact(
    documents: DataFrame,
    findings: DataFrame,
    placeholder: str = "[REDACTED]",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each run of overlapping findings with one placeholder, preserving all rows and columns.

    A finding applies only to the exact text it was detected in. Texts without findings, null texts and rows with
    a null id are left unchanged.
    """
    prepare_tasks(documents.sparkSession)

    @arrow_udf("string")
    def redact_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [
                text and placeholder.join(_text_outside_spans(text, offsets))
                for text, offsets in rows
            ],
            pa.string(),
        )

    key_column = unique_column_name(documents, "owner")
    spans_column = unique_column_name(documents, "spans")
    text = column(text_column)
    by_document = findings.groupBy(struct(*_TEXT_KEY).alias(key_column))
    spans_by_text = by_document.agg(
        sort_array(collect_set(array("start", "end"))).alias(spans_column)
    )
    text_to_redact = when(
        col(spans_column).isNotNull() & text.isNotNull(), sanitize_text(text_column)
    )
    join_condition = [
        column(id_column) == col(key_column).doc_id,
        xxhash64(sanitize_text(text_column)) == col(key_column).text_hash,
    ]
    joined = documents.join(store(spans_by_text), join_condition, "left")
    return joined.withColumn(
        text_column, coalesce(redact_spans(text_to_redact, spans_column), text)
    ).drop(key_column, spans_column)


def _scan_chunk(detectors: Sequence[Detector], chunk: pa.RecordBatch) -> Columns:
    # Every finding needs a secret or a strong match. Prefilter in one linear pass to the few texts that may have one.
    prefilter_pattern = "|".join(
        detector.pattern
        for detector in detectors
        if detector.role == SECRET or not detector.weak
    )
    candidates = chunk.filter(
        pc.match_substring_regex(chunk["text"], prefilter_pattern)
    ).to_pylist()
    rows = [
        (row["doc_id"], row["text_hash"], *match)
        for row in candidates
        for match in _find_matches(detectors, row["text"])
    ]
    return list(zip(*rows, strict=True))


def _find_matches(detectors: Sequence[Detector], text: str) -> Iterator[tuple]:
    scope_boundaries = [match.start() for match in _SCOPE_BOUNDARY.finditer(text)]
    strong_mask = np.zeros(len(text), bool)
    for detector in sorted(detectors, key=lambda detector: detector.weak):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if end - start < detector.min_length or (
                detector.weak and strong_mask[start:end].all()
            ):
                continue
            if all(
                re.search(required_pattern, text[start:end])
                for required_pattern in detector.must_hold
            ):
                strong_mask[start:end] |= not detector.weak
                scope = bisect_right(scope_boundaries, start)
                yield scope, detector.kind, detector.role, detector.weak, start, end, match.start()


def _join_nearest_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Find each match's nearest partner with a range join. Bins are ``reach`` characters wide to keep them small."""
    start = col("start")
    end = col("end")
    bin_width = max(reach, 1)

    def explode_bins(margin: int) -> DataFrame:
        bin_ids = sequence(
            floor((start - margin) / bin_width), floor((end + margin) / bin_width)
        )
        return matches.withColumn("cell", explode(bin_ids))

    probes = explode_bins(reach).withColumn("wants_secret", col("role") != SECRET)
    partners = explode_bins(0).select(
        *_TEXT_KEY,
        "scope",
        "cell",
        (col("role") == SECRET).alias("wants_secret"),
        start.alias("partner_start"),
        end.alias("partner_end"),
    )
    gap = greatest(col("partner_start") - end, start - col("partner_end"))
    pairs = probes.join(partners, [*_TEXT_KEY, "scope", "cell", "wants_secret"]).filter(
        gap.between(0, reach)
    )
    nearest = F.min(struct(gap, "partner_start"))["partner_start"]
    return pairs.groupBy(*_TEXT_KEY, "kind", "start").agg(
        nearest.alias("partner_start")
    )


def _text_outside_spans(text: str, spans: list[list[int]]) -> Iterator[str]:
    """Yield the substrings before, between and after the given sorted spans."""
    last_end = -1
    for start, end in spans:
        if last_end < start < len(text):
            yield text[max(last_end, 0) : start]
        last_end = max(last_end, end) if start < len(text) else last_end
    yield text[max(last_end, 0) :]
