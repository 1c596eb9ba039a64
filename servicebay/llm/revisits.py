"""Resolve "not modified" revisit records in a web archive to their original content.

When a server returns 304, the crawler stores a revisit record with no payload (WARC 1.1, section 6.7). Its content
comes from the latest earlier full response for the same URL, provided that their validators match, and some of its
headers replace the stored ones (RFC 9111, sections 3.2 and 4.3.4).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from servicebay.functions.text import column
from servicebay.llm.tasks import store
from servicebay.operators.ranking import with_running_totals

# Headers that a 304 response may update. None of them describes the payload bytes or is connection-specific.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

# Query parameters that track the traffic source and do not affect the content.
_TRACKING_PARAMETER = "^(utm_[a-z]+|gclid|fbclid)(=|$)"

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
_FULL_STATUSES = (200, 203)
_BLANK_LINE = "\r\n\r\n"


def parse_records(raw_df: DataFrame, record_column: str = "record") -> DataFrame:
    """Parse a column of uncompressed WARC records, one per row.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``, ``truncated``,
    ``http_status``, ``http_headers`` (ordered name-value pairs) and ``payload``. Missing or unparseable values are
    null. A record is truncated if it has a ``WARC-Truncated`` header or is shorter than its ``Content-Length``.
    """
    record = col("record")
    warc_header = substring_index(record.cast("string"), _BLANK_LINE, 1)
    warc_and_http_headers = substring_index(record.cast("string"), _BLANK_LINE, 2)
    split_df = raw_df.select(
        column(record_column).cast("binary").alias("record")
    ).select(
        "record",
        _parse_header_fields(warc_header).alias("fields"),
        (octet_length(warc_header) + len(_BLANK_LINE)).alias("block_start"),
        (octet_length(warc_and_http_headers) + len(_BLANK_LINE)).alias("payload_start"),
    )
    fields = col("fields")
    block_start = col("block_start")
    payload_start = col("payload_start")
    block_end = block_start.cast("long") + _header_value(
        fields, "content-length"
    ).try_cast("int")
    http_header = make_valid_utf8(
        substring(record, block_start + 1, payload_start - block_start).cast("string")
    )
    is_incomplete = coalesce(block_end > length(record), lit(True))
    payload_length = greatest(
        least(block_end, length(record)) - payload_start, lit(0)
    ).cast("int")
    return split_df.select(
        _header_value(fields, "warc-record-id").alias("record_id"),
        lower(_header_value(fields, "warc-type")).alias("warc_type"),
        btrim(_header_value(fields, "warc-target-uri"), lit("<>")).alias("target_uri"),
        _header_value(fields, "warc-date").try_cast("timestamp").alias("warc_date"),
        btrim(_header_value(fields, "warc-profile"), lit("<>")).alias("profile"),
        (_header_value(fields, "warc-truncated").isNotNull() | is_incomplete).alias(
            "truncated"
        ),
        regexp_extract(http_header, r"\AHTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        _parse_header_fields(http_header).alias("http_headers"),
        substring(record, payload_start + 1, payload_length).alias("payload"),
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    The scheme and host are lowercased. User info, default ports, the fragment and tracking parameters are dropped,
    the remaining parameters are sorted, and an empty path becomes ``/``.
    """
    pattern = (
        r"\A\s*([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#\s]+)([^?#]*)\??([^#]*)"
    )
    scheme, authority, path, query = (
        regexp_extract(rtrim(url), pattern, group) for group in range(1, 5)
    )
    origin = regexp_replace(
        lower(concat(scheme, authority)),
        r"\A(?:(http://.*):80|(https://.*):443)\z",
        "$1$2",
    )
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    base_url = concat(origin, coalesce(nullif(path, lit("")), lit("/")))
    full_url = concat_ws(
        "?", base_url, nullif(array_join(sort_array(params), "&"), lit(""))
    )
    return when(scheme != "", full_url)


def resolve_revisits(
    records_df: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit, given records with the ``parse_records`` schema.

    The columns are ``record_id``, ``url``, ``warc_date``, ``outcome``, ``source_record_id`` and ``source_date`` (from
    the latest strictly earlier full response, with ties broken by highest id), and the restored ``http_status``,
    ``http_headers`` and ``payload``, which are only populated for the first two outcomes:

    - ``validated``: the ETags match, weak or strong; or at least one ETag is missing and ``Last-Modified`` matches.
    - ``unvalidated``: the two records have no validator in common.
    - ``validator_mismatch``: the server confirmed a different version from the stored one.
    - ``no_earlier_response``: there is no complete, untruncated response before the revisit.
    - ``invalid_record``: the revisit has no usable URL or date.

    Responses without an id, URL or date are never used as sources. Duplicate responses count once, while duplicate
    revisits each produce a row. Payloads are excluded from the as-of join. To handle skew, each URL's captures are
    range-partitioned by time, so even a URL with a third of all records is spread across tasks.
    """
    warc_type = col("warc_type")
    is_full = (
        (warc_type == "response")
        & col("http_status").isin(*_FULL_STATUSES)
        & ~col("truncated").eqNullSafe(True)
    )
    is_revisit = (warc_type == "revisit") & col("profile").endswith(
        _NOT_MODIFIED_PROFILE
    )
    captures_df = records_df.select(
        "record_id",
        canonical_url(col("target_uri")).alias("url"),
        "warc_date",
        "http_status",
        coalesce("http_headers", array()).alias("http_headers"),
        when(is_full, xxhash64("payload")).alias("payload_hash"),
        when(is_full, 1).when(is_revisit, 0).alias("responses"),
    )
    has_url_and_date = col("url").isNotNull() & col("warc_date").isNotNull()
    responses = col("responses")
    captures_df = store(captures_df).filter(
        (responses == 0)
        | ((responses == 1) & has_url_and_date & col("record_id").isNotNull())
    )

    # As-of join: the running response count per URL is the join key between a revisit and its latest earlier response.
    order_by = ["warc_date", "responses", "record_id", "payload_hash"]
    numbered_df = with_running_totals(captures_df, order_by, ["responses"], ["url"])
    source = struct(
        "record_id", "warc_date", "http_status", "http_headers", "payload_hash"
    ).alias("source")
    sources_df = numbered_df.filter(responses == 1).select(
        "url", "responses_running", source
    )
    joined_df = numbered_df.filter(responses == 0).join(
        sources_df, ["url", "responses_running"], "left"
    )

    stored_headers = col("source.http_headers")
    revisit_headers = col("http_headers")
    validators_match = coalesce(
        _entity_tag(stored_headers) == _entity_tag(revisit_headers),
        _header_value(stored_headers, "last-modified")
        == _header_value(revisit_headers, "last-modified"),
    )
    outcome = (
        when(~has_url_and_date, "invalid_record")
        .when(col("source").isNull(), "no_earlier_response")
        .when(col("agree").isNull(), "unvalidated")
        .when(col("agree"), "validated")
        .otherwise("validator_mismatch")
    )
    is_restorable = col("outcome").isin("validated", "unvalidated")
    resolved_df = (
        joined_df.withColumn("agree", validators_match)
        .withColumn("outcome", outcome)
        .select(
            "record_id",
            "url",
            "warc_date",
            "outcome",
            col("source.record_id").alias("source_record_id"),
            col("source.warc_date").alias("source_date"),
            when(is_restorable, col("source.http_status")).alias("http_status"),
            when(
                is_restorable,
                _merge_headers(stored_headers, revisit_headers, permitted_headers),
            ).alias("http_headers"),
            when(is_restorable, col("source.payload_hash")).alias("payload_hash"),
        )
    )
    return _with_payloads(store(resolved_df), records_df)


def _with_payloads(resolved_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Join the deduplicated source payloads. Both sides are materialized so that Spark can split skewed partitions."""
    join_keys = ["source_record_id", "payload_hash"]
    payloads_df = records_df.select(
        col("record_id").alias(join_keys[0]),
        xxhash64("payload").alias(join_keys[1]),
        "payload",
    )
    referenced_df = payloads_df.join(
        resolved_df.select(*join_keys).distinct(), join_keys
    ).dropDuplicates(join_keys)
    return resolved_df.join(store(referenced_df), join_keys, "left").select(
        *resolved_df.drop("payload_hash").columns, "payload"
    )


def _parse_header_fields(header_block: Column) -> Column:
    """Parse a header block into name-value structs, skipping the start line and unfolding continuation lines."""
    unfolded = regexp_replace(make_valid_utf8(header_block), r"\r\n[ \t]+", " ")
    lines = F.filter(
        split(unfolded, "\r\n"), lambda line, index: (index > 0) & line.contains(":")
    )
    return transform(
        lines,
        lambda line: struct(
            substring_index(line, ":", 1).alias("name"),
            btrim(substr(line, instr(line, ":") + 1), lit(" \t")).alias("value"),
        ),
    )


def _header_value(fields: Column, name: str) -> Column:
    """Return the value of the first field whose lowercased name equals ``name``."""
    return get(F.filter(fields, lambda field: lower(field["name"]) == name), 0)["value"]


def _entity_tag(fields: Column) -> Column:
    return regexp_replace(_header_value(fields, "etag"), r"\AW/", "")


def _merge_headers(
    stored_headers: Column, revisit_headers: Column, permitted_headers: Sequence[str]
) -> Column:
    """Append the permitted revisit headers to the stored headers, dropping any stored ones with the same name."""
    updates = F.filter(
        revisit_headers,
        lambda field: lower(field["name"]).isin(
            [name.lower() for name in permitted_headers]
        ),
    )
    updated_names = transform(updates, lambda field: lower(field["name"]))
    retained_headers = transform(
        array(updated_names),
        lambda names: F.filter(
            stored_headers, lambda field: ~array_contains(names, lower(field["name"]))
        ),
    )
    return concat(retained_headers[0], updates)
