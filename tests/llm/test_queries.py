"""Validate the built-in queries on the sample tables against SQL, brute-force references and held-out labels."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from servicebay.llm import queries, queries_sql
from servicebay.llm.tokens import Vocabulary
from tests.llm.corpus import reference_token_ids, reference_repeated_spans
from tests.llm.test_credentials import reference_strong_findings
from tests.llm.test_neighbours import recall
from tests.support import assert_matches_sql, assert_same_rows, pairwise_auc


def read_sorted_rows(data_dir, table_name, *columns):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(medium_dir):
    return dict(read_sorted_rows(medium_dir, "documents", "doc_id", "text"))


def test_embedding_neighbours(spark, medium_dir):
    points = np.array(
        [
            vector
            for _, vector in read_sorted_rows(
                medium_dir, "embeddings", "vec_id", "embedding"
            )
        ]
    )
    neighbours = queries.embedding_neighbours(spark, medium_dir).collect()
    assert (
        len(neighbours) == 10 * len(points[::100]) and recall(points, neighbours) >= 0.9
    )


def test_benchmark_passages(spark, medium_dir, texts):
    items = read_sorted_rows(medium_dir, "benchmark", "item_id", "text")
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items
        if item.upper() in text.upper()
    }
    assert (
        expected
        and {row[:2] for row in queries.benchmark_passages(spark, medium_dir).collect()}
        == expected
    )


def test_packed_pieces(spark, medium_dir, texts):
    tokens_by_doc = dict(
        zip(texts, reference_token_ids(Vocabulary.load(1), texts.values()), strict=True)
    )
    segments = queries.packed_pieces(spark, medium_dir).collect()
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert all(
        row.ids_crc32 == checksum(tokens_by_doc[row.doc_id][row.start :][: row.length])
        for row in segments
    )
    assert sum(row.length for row in segments) == total_tokens
    assert len({row.sequence_id for row in segments}) == -(-total_tokens // 2048)


def test_url_verdicts(spark, medium_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_dir), medium_dir, queries_sql.URL_VERDICTS
    )


def test_repeated_passages(spark, medium_dir, texts):
    expected = [
        (*row[:3], len(row[3]), sha256(row[4]).hexdigest())
        for row in reference_repeated_spans(texts.items(), 50)
    ]
    assert_same_rows(queries.repeated_passages(spark, medium_dir).collect(), expected)


def test_toxicity_scores(spark, medium_dir, texts):
    scores = queries.toxicity_scores(spark, medium_dir).collect()
    labels = dict(read_sorted_rows(medium_dir, "labels", "doc_id", "toxic"))
    assert {row.doc_id: row.held_out for row in scores} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in texts
    }
    eval_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert (
        pairwise_auc(
            [labels[row.doc_id] for row in eval_rows], [row.score for row in eval_rows]
        )
        >= 0.8
    )
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.9


def test_credential_findings(spark, medium_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        findings = sorted(
            reference_strong_findings(text, whole_match=True),
            key=lambda finding: finding[1],
        )
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = (
            sum(finding[0] == kind for finding in findings)
            for kind in ("assign", "access", "hex")
        )
        expected.append((doc_id, *counts, sha256(serialized.encode()).hexdigest()))
    assert_same_rows(
        queries.credential_findings(spark, medium_dir).drop("spans").collect(), expected
    )


def test_similar_documents(spark, medium_dir):
    assert_matches_sql(
        queries.similar_documents(spark, medium_dir),
        medium_dir,
        queries_sql.SIMILAR_DOCUMENTS,
    )


def test_document_link_counts(spark, small_dir):
    assert_matches_sql(
        queries.document_link_counts(spark, small_dir),
        small_dir,
        queries_sql.DOCUMENT_LINK_COUNTS,
    )


def test_token_file_documents(spark, medium_dir, texts):
    ids = reference_token_ids(Vocabulary.load(0), texts.values())
    expected = zip(
        texts,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(checksum, ids),
        strict=False,
    )
    assert_same_rows(
        queries.token_file_documents(spark, medium_dir).collect(), expected
    )
