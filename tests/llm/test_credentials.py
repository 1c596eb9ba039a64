import random
import re
from hashlib import sha256

from servicebay.llm.credentials import find_credentials, redact
from servicebay.llm.queries import credential_findings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

# All credentials in this file are fake test values.
ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
OPAQUE_SECRET = "madeUp0Key/" * 4
HEX = "0123456789abcdef" * 2

CASES = [
    (
        f"{ACCESS_KEY_ID} and {OPAQUE_SECRET}",
        {("access", ACCESS_KEY_ID), ("opaque", OPAQUE_SECRET)},
    ),
    (f"a checksum {OPAQUE_SECRET} alone", set()),
    ("user = ada\nhost: db.example.com", set()),
    (f"{ACCESS_KEY_ID}\n\n{OPAQUE_SECRET}", {("access", ACCESS_KEY_ID)}),
    ("[one]\nuser = ada\n[two]\npwd = 4321\n", set()),
    ("[one]\nDB_USER = ada\npwd = 4321\n", {("account", "ada"), ("setting", "4321")}),
    (
        f"{ACCESS_KEY_ID}{' ' * 200}{OPAQUE_SECRET}",
        {("access", ACCESS_KEY_ID), ("opaque", OPAQUE_SECRET)},
    ),
    (f"{ACCESS_KEY_ID}{' ' * 201}{OPAQUE_SECRET}", {("access", ACCESS_KEY_ID)}),
    (
        "😀 db://ada:s3!x@db.test:54/x",
        {("url_user", "ada"), ("url_password", "s3!x"), ("url_host", "db.test:54")},
    ),
    (f'é Token = "{HEX}" {OPAQUE_SECRET}', {("assign", HEX), ("hex", HEX)}),
    ("server=a.test, PASSWORD:'letmein'", {("host", "a.test"), ("assign", "letmein")}),
    ("ſecret=letmein to\N{KELVIN SIGN}en=letmein token=abc", set()),
    ("word " * 500_000 + "api_key=abcdef", {("assign", "abcdef")}),
]


def reference_strong_findings(text, whole_match=False):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    for kind, pattern, group, min_length in rules:
        matches = (
            match
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        yield from (
            (kind, *match.span(0 if whole_match else group)) for match in matches
        )


def test_weak_findings_require_nearby_partner_in_same_scope(spark):
    actual = [set() for _ in CASES]
    for row in find_credentials(
        documents(spark, list(enumerate(text for text, _ in CASES)))
    ).collect():
        actual[row.doc_id].add((row.kind, CASES[row.doc_id][0][row.start : row.end]))
    assert actual == [expected for _, expected in CASES]


def test_strong_findings_and_partners_match_brute_force(spark, cluster_like):
    fragments = [
        "token",
        "API_KEY",
        "user",
        "pin",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "é",
        "abc",
        "AKIA",
        ACCESS_KEY_ID,
        HEX,
        HEX[:12],
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=80)) for seed in range(150)
    ]
    rows = find_credentials(
        documents(spark, list(enumerate(texts))), reach=30
    ).collect()
    expected = [
        (doc_id, *finding)
        for doc_id, text in enumerate(texts)
        for finding in reference_strong_findings(text)
    ]
    assert sorted(
        (row.doc_id, row.kind, row.start, row.end) for row in rows if not row.weak
    ) == sorted(expected)
    spans = [(row.doc_id, row.role == "secret", row.start, row.end) for row in rows]
    for row, (doc_id, is_secret, start, end) in zip(rows, spans, strict=True):
        gaps = [
            (max(span[2] - end, start - span[3]), span[2])
            for span in spans
            if span[:2] == (doc_id, not is_secret)
        ]
        assert (
            row.partner_start
            == min((gap for gap in gaps if 0 <= gap[0] <= 30), default=(0, None))[1]
        )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = [
        (f'😀 Token = "{HEX}"', (1, 0, 1), "assign:2:43,hex:11:43", ""),
        (f"my_APIKEY:{ACCESS_KEY_ID}", (1, 1, 0), "assign:3:30,access:10:30", ""),
        ("secret=token=abc\0user=ada", (1, 0, 0), "assign:0:16", ",account:22:25"),
        ("secret=token: abcdef", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    documents(spark, list(enumerate(text for text, *_ in cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (*counts, sha256(strong.encode()).hexdigest(), strong + weak)
        for _, counts, strong, weak in cases
    ]
    assert [
        row[1:] for row in sorted(credential_findings(spark, str(tmp_path)).collect())
    ] == expected


def test_redaction_preserves_rows_and_columns(spark):
    leak = f'é token = "{HEX}", user: ada.'
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, leak),
        (20, leak),
        (20, None),
        (20, "é"),
        (21, ACCESS_KEY_ID),
        (None, leak),
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact(docs_df, find_credentials(docs_df), "#")
    assert redacted_df.columns == docs_df.columns
    redactions = {
        (20, leak): (20, 'é token = "#", user: #.'),
        (21, ACCESS_KEY_ID): (21, "#"),
    }
    expected = [redactions.get(row, row) for row in rows]
    assert sorted((row[:2] for row in redacted_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_distinct_texts_with_same_id_are_redacted_independently(spark):
    unchanged_texts = [
        "a harmless sentence of some length",
        "                 user = ada",
        "pwd = 4321",
    ]
    docs_df = documents(
        spark, [(1, text) for text in ["token=abcdef", *unchanged_texts]]
    )
    redacted_df = redact(docs_df, find_credentials(docs_df), "#")
    assert sorted(row.text for row in redacted_df.collect()) == sorted(
        ["token=#", *unchanged_texts]
    )


def test_empty_input_has_no_findings(spark):
    assert find_credentials(documents(spark, [])).collect() == []
