import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from servicebay.llm.revisits import canonical_url, parse_records, resolve_revisits
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, table

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit"


# All WARC records in this file, including the malformed ones, are synthetic test data.
def record(warc_type, record_id, url, seconds, status, headers, payload=b"", more=()):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Status", *headers, "", ""]).encode() + payload
    )
    date = (
        seconds is not None
        and (datetime(2024, 1, 1) + timedelta(seconds=seconds)).isoformat()
    )
    fields = [
        f"WARC-Type: {warc_type}",
        f"warc-record-id: {record_id}",
        f"WARC-Target-URI: <{url}>",
        f"WARC-Date: {date}Z",
    ]
    warc_header = "\r\n".join(
        ["WARC/1.1", *fields, *more, f"Content-Length: {len(block)}", "", ""]
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def response(record_id, url, seconds, *headers, payload=b"page", status=200, more=()):
    return record("response", record_id, url, seconds, status, headers, payload, more)


def revisit(record_id, url, seconds, *headers, profile="server-not-modified"):
    return record(
        "revisit",
        record_id,
        url,
        seconds,
        304,
        headers,
        more=[f"WARC-Profile: {REVISIT_PROFILE_PREFIX}/{profile}"],
    )


def parse_and_resolve_revisits(spark, records):
    raw_df = with_clashing_columns(
        table(spark, "record binary", [(content,) for content in records])
    )
    return resolve_revisits(with_clashing_columns(parse_records(raw_df))).collect()


def test_canonical_urls(spark):
    expected = [
        (
            "HTTP://User@Example.COM:80?b=2&utm_source=x&a=1#top",
            "http://example.com/?a=1&b=2",
        ),
        ("https://example.com:443/A/b?", "https://example.com/A/b"),
        ("https://example.com:80/?gclid=1", "https://example.com:80/"),
        ("example.com/a", None),
        (None, None),
    ]
    urls_df = table(spark, "url string", [row[:1] for row in expected])
    assert_same_rows(
        urls_df.select("url", canonical_url(col("url"))).collect(), expected
    )


def test_merges_only_allowed_headers_and_preserves_payload(spark):
    payload = bytes(range(256)) * 8000 + b"\r\n\r\nend"
    response_headers = [
        "Content-Type: text/é",
        'ETag: "1"',
        "Vary: a",
        "Vary: b",
        "X-Long: one\r\n\ttwo",
    ]
    revisit_headers = [
        'etag: W/"1"',
        "VARY: c",
        "Content-Type: other",
        "Content-Length: 0",
        "Date: 10:30",
    ]
    records = [
        response("r", "http://a/", 0, *response_headers, payload=payload),
        revisit("v", "HTTP://A#x", 1, *revisit_headers),
    ]
    (row,) = parse_and_resolve_revisits(spark, records)
    assert (row.outcome, row.http_status, row.payload) == ("validated", 200, payload)
    expected_headers = [
        "Content-Type: text/é",
        "X-Long: one two",
        'etag: W/"1"',
        "VARY: c",
        "Date: 10:30",
    ]
    assert [": ".join(field) for field in row.http_headers] == expected_headers


def test_resolution_outcomes_and_malformed_records(spark):
    url = "http://a/"
    validators = ('ETag: "1"', "Last-Modified: then")
    records = [
        *(
            response(record_id, url, 10, *validators)
            for record_id in ("r1", "r2", "r2")
        ),
        response("error", url, 11, status=404),
        response("partial", url, 11, status=206),
        response("truncated", url, 11, more=["WARC-Truncated: length"]),
        response("cut off", url, 11)[:-6],
        response("undated", url, None),
        revisit("other profile", url, 12, profile="identical-payload-digest"),
        revisit("simultaneous", url, 10, *validators),
        *[revisit("twice", url, 12, validators[1])] * 2,
        revisit("tag decides", url, 12, 'ETag: "2"', validators[1]),
        revisit("bare", url, 12),
        revisit("elsewhere", "http://b/", 12),
        revisit("no date", url, None),
        revisit("no url", "", 12),
        *(None, b"", b"\xff\xfe no record"),
    ]
    expected = [
        ("simultaneous", "no_earlier_response", None, None),
        *[("twice", "validated", "r2", b"page")] * 2,
        ("tag decides", "validator_mismatch", "r2", None),
        ("bare", "unvalidated", "r2", b"page"),
        ("elsewhere", "no_earlier_response", None, None),
        ("no date", "invalid_record", None, None),
        ("no url", "invalid_record", None, None),
    ]
    actual = [
        (row.record_id, row.outcome, row.source_record_id, row.payload)
        for row in parse_and_resolve_revisits(spark, records)
    ]
    assert_same_rows(actual, expected)
    assert parse_and_resolve_revisits(spark, []) == []


def test_as_of_join_matches_brute_force_with_skewed_urls(spark, cluster_like):
    rng = random.Random(0)
    captures = [
        (rng.randrange(200), f"c{n}", f"http://{n % 3 and n % 17}/") for n in range(900)
    ]
    responses, revisits = captures[:90], captures[90:]
    records = [
        response(record_id, url, seconds, payload=record_id.encode())
        for seconds, record_id, url in responses
    ]
    records += [
        revisit(record_id, url, seconds) for seconds, record_id, url in revisits
    ]
    expected = []
    for seconds, record_id, url in revisits:
        source_id = max(
            (row for row in responses if row[2] == url and row[0] < seconds),
            default=(0, None),
        )[1]
        expected.append((record_id, source_id, source_id and source_id.encode()))
    assert_same_rows(
        [
            (row.record_id, row.source_record_id, row.payload)
            for row in parse_and_resolve_revisits(spark, records)
        ],
        expected,
    )
