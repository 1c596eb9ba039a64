"""Test the upload readers against Python's csv module. The malformed files are synthetic test data."""

import csv
import io
import os
import re
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from servicebay.functions import csv_text
from servicebay.functions.text import MISSING_MARKERS
from servicebay.operators.cleaning import valid_visits
from servicebay.plans.preparation import ingest
from servicebay.queries import cleaning_sql, streams, uploads
from servicebay.schema import VISIT_COLUMNS
from servicebay.sources.upload_folder import read_uploads
from servicebay.sources.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    table,
    collect_sorted_tuples,
)

csv.field_size_limit(10**7)
END = "end of the file"

# Placeholder for a CR not followed by LF, which the csv module would otherwise treat as a line terminator.
LONE_CR_PLACEHOLDER = chr(0xE000)


def read_records(text):
    """Parse CSV text and return the complete records and whether all quoted fields are closed."""
    text = re.sub("\r(?!\n)", LONE_CR_PLACEHOLDER, text.removeprefix(chr(0xFEFF)))
    rows = csv.reader(io.StringIO(f"{text}\n{END}", newline=""))
    records = [
        [field.replace(LONE_CR_PLACEHOLDER, "\r") for field in row]
        for row in rows
        if row
    ]
    return records[:-1], records[-1] == [END]


@dataclass
class Upload:
    file_id: int
    file_name: str
    text: str
    replaced: bool

    def __post_init__(self):
        records, is_complete = read_records(self.text)
        self.readable = is_complete and bool(records)
        self.header, self.records = (records[0], records[1:]) if records else ([], [])
        self.names = [
            name.strip().replace(" ", "_").replace("?", "") for name in self.header
        ]
        canonical_names = [
            "visit_date" if name.lower() == "date" else name.lower()
            for name in self.names
        ]
        self.positions = {
            name: canonical_names.index(name)
            for name in VISIT_COLUMNS
            if name in canonical_names
        }

    @property
    def verdict(self):
        if self.replaced or not self.readable:
            return "replaced" if self.replaced else "unreadable"
        return (
            "accepted"
            if {"visit_date", "customer_id"} <= self.positions.keys()
            else "missing_required"
        )

    def kept_records(self):
        for record in self.records if self.verdict == "accepted" else []:
            if len(record) <= len(self.header):
                yield {
                    position: field
                    for position, field in enumerate(record)
                    if field not in MISSING_MARKERS
                }


def read_files(data_dir, table_name):
    rows = (
        pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("file_id").to_pylist()
    )
    latest_file_ids = {row["file_name"]: row["file_id"] for row in rows}
    return [
        Upload(
            r["file_id"],
            r["file_name"],
            r["csv_text"],
            r["file_id"] < latest_file_ids[r["file_name"]],
        )
        for r in rows
    ]


@pytest.fixture
def files(data_dir):
    return read_files(data_dir, "visit_files")


def test_normalizes_headers(spark, data_dir, files):
    expected = [
        (f.file_id, i + 1, raw_name, f.names[i])
        for f in files
        for i, raw_name in enumerate(f.header)
    ]
    assert_same_rows(uploads.normalize_headers(spark, data_dir).collect(), expected)


def test_ingested_rows_match_reference_parser(spark, data_dir, files):
    expected = [
        (f.file_id, *(record.get(f.positions.get(name)) for name in VISIT_COLUMNS))
        for f in files
        for record in f.kept_records()
    ]
    assert_same_rows(uploads.ingest_visit_files(spark, data_dir).collect(), expected)


def assert_cleaned(spark, query, data_dir, files, tmp_path):
    rows = [
        {name: record.get(f.positions.get(name)) for name in VISIT_COLUMNS}
        for f in files
        for record in f.kept_records()
    ]
    string_schema = pa.schema(dict.fromkeys(VISIT_COLUMNS, pa.string()))
    pq.write_table(
        pa.Table.from_pylist(rows, string_schema), tmp_path / "raw_visits.parquet"
    )
    clean_df = query(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(clean_df.drop("file_id"), tmp_path, cleaning_sql.CLEAN_VISITS)
    assert (
        "unknown_columns"
        in Workspace(spark, str(tmp_path / "out"))
        .latest("clean")
        .read("visits")
        .columns
    )


def test_cleans_uploads(spark, data_dir, files, tmp_path):
    assert_cleaned(spark, uploads.clean_uploaded_visits, data_dir, files, tmp_path)


def test_cleans_manually_edited_uploads(spark, medium_dir, tmp_path):
    assert_cleaned(
        spark,
        uploads.clean_edited_uploads,
        medium_dir,
        read_files(medium_dir, "edited_files"),
        tmp_path,
    )


def test_audit_reports_file_status_and_counts(spark, data_dir, files):
    def compute_audit_counts(f):
        num_columns = len(f.header)
        num_mapped = len(f.positions)
        num_short = sum(len(r) < num_columns for r in f.records)
        num_long = sum(len(r) > num_columns for r in f.records)
        return (
            (
                31 - num_mapped,
                num_columns - num_mapped,
                len(f.records),
                num_short,
                num_long,
            )
            if f.readable
            else (None,) * 5
        )

    expected = [
        (f.file_id, f.file_name, f.verdict, *compute_audit_counts(f)) for f in files
    ]
    assert_same_rows(uploads.audit_visit_files(spark, data_dir).collect(), expected)


def test_infers_column_types(spark, data_dir, files):
    type_predicates = {
        "empty": lambda value: False,
        "bigint": lambda value: re.fullmatch("[+-]?[0-9]+", value.strip())
        and -(2**63) <= int(value) < 2**63,
        "double": lambda value: re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value.strip()
        ),
        "boolean": lambda value: value.lower() in ("true", "false"),
        "string": lambda value: True,
    }
    expected = []
    for f in (f for f in files if f.verdict == "accepted"):
        for position, name in enumerate(f.names):
            values = [
                record[position] for record in f.kept_records() if position in record
            ]
            inferred_type = next(
                type_name
                for type_name, predicate in type_predicates.items()
                if all(map(predicate, values))
            )
            expected.append((f.file_id, position + 1, name, len(values), inferred_type))
    assert_same_rows(uploads.infer_upload_types(spark, data_dir).collect(), expected)


def test_streaming_ingestion_matches_batch(spark, data_dir, files):
    file_names = {f.file_id: f.file_name for f in files}
    visits_pdf = valid_visits(uploads.ingest_visit_files(spark, data_dir)).toPandas()
    expected = [
        (
            file_names[file_id],
            file_id,
            len(group),
            group.customer_id.nunique(),
            group.visit_date.min(),
            group.visit_date.max(),
            float(group.service_cost.sum()),
        )
        for file_id, group in visits_pdf.groupby("file_id")
    ]
    assert_same_rows(streams.stream_visit_files(spark, data_dir).collect(), expected)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", " ", ",", '"', "\\", "\n", "\r\n"])).map(
            "".join
        ),
        min_size=100,
    )
)
def test_parsing_arbitrary_text_matches_csv_module(spark, texts):
    text_col = col("text")
    records_col = transform(
        csv_text.split_records(text_col),
        lambda r: transform(csv_text.split_fields(r), csv_text.unquote),
    )
    result_df = table(spark, "text string", [(text,) for text in texts]).select(
        records_col, csv_text.is_complete(text_col)
    )
    assert [tuple(row) for row in result_df.collect()] == [
        read_records(text) for text in texts
    ]


def test_directory_ingestion_quarantines_rejected_files_and_records(
    spark, workspace, tmp_path
):
    file_contents = {
        "late/a.csv": "Date,Customer_ID\n1/1/2024,first version\n",
        "early/a.csv": "Bay,Customer ID,Date\n3,A,2/1/2024\n1,2,3,4\n",
        "b.CSV": "Rating\n5\n",
        "c.csv": 'Date,Customer_ID\n"cut off',
        "empty.csv": "",
        "_d.csv": "Date,Customer_ID\n1/1/2024,D\n",
        "ignored.txt": "Date,Customer_ID\n1/1/2024,X\n",
    }
    for mtime, (name, text) in enumerate(file_contents.items(), start=1):
        path = tmp_path / "uploads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        os.utime(path, (mtime, mtime))
    release = ingest(workspace, read_uploads(spark, str(tmp_path / "uploads")))
    assert collect_sorted_tuples(
        release.read("raw_visits"), "customer_id", "visit_date", "unknown_columns"
    ) == [("A", "2/1/2024", [("Bay", "3")])]
    assert Counter(
        collect_sorted_tuples(release.read("rejected_files"), "file_name", "reason")
    ) == {
        ("a.csv", "replaced"): 1,
        ("b.CSV", "missing_required"): 1,
        ("c.csv", "unreadable"): 1,
        ("empty.csv", "unreadable"): 1,
        (f"file:{tmp_path}/uploads/_d.csv", "hidden_name"): 1,
    }
    rejected_df = release.read("rejected_records")
    assert collect_sorted_tuples(rejected_df, "record_no", "reason", "record") == [
        (2, "too_many_fields", "1,2,3,4")
    ]
