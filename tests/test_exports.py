"""Tests that every CSV export record is loaded or quarantined, or the load fails. The malformed files are synthetic."""

import csv
import io
import random

import pytest

from servicebay.plans import preparation
from servicebay.schema import SchemaError
from servicebay.session import temporary_settings
from servicebay.sources import exports
from servicebay.sources.exports import BrokenExportError, read_export
from servicebay.sources.tables import read_raw_visits
from tests.support import assert_same_rows, rows_read, collect_sorted_tuples

HEADER = "Visit ID,Customer ID,Date,Service Cost,Rating\n"


def write_export_files(tmp_path, **files):
    (tmp_path / "export").mkdir()
    for name, text in files.items():
        (tmp_path / "export" / f"{name}.csv").write_bytes(text.encode())
    return str(tmp_path / "export")


def test_reads_multiline_values_across_input_splits(spark, tmp_path, monkeypatch):
    rng, buffer = random.Random(0), io.StringIO()
    tokens = ["a", "é", " ", ",", '"', '"', "\n", "\n", "\r\n", "\r", "\\"]
    rows = [
        [str(n), *("".join(rng.choices(tokens, k=n * step % 9)) for step in (1, 2))]
        for n in range(1500)
    ]
    rows.append(["long", "line\n" * 3000, ""])
    csv.writer(buffer).writerows([["id", "one", "two"], *rows])
    monkeypatch.setattr(exports, "_LINES_PER_BLOCK", 7)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        export_df = read_export(
            spark,
            write_export_files(
                tmp_path, big=f"\N{ZERO WIDTH NO-BREAK SPACE}\r\n{buffer.getvalue()}\n"
            ),
        )
    assert (
        export_df.columns == ["id", "one", "two", "broken_record"]
        and len(export_df.inputFiles()) > 1
    )
    assert_same_rows(
        export_df.collect(), [(*(value or None for value in row), None) for row in rows]
    )


def test_malformed_records_are_quarantined_and_excluded_from_medians(
    spark, workspace, tmp_path
):
    stray_quote_record = '5,E,1/1/2024,"7\n6,F,1/1/2024,"8k"'
    files = {
        "a": f"{HEADER}JC-3,A,1/1/2024,100\n2,B,1/1/2024,30,000,5\n007,C,1/1/2024,,4\n4,,1/1/2024",
        "b": f'{HEADER}{stray_quote_record}\n7,G 17" rim,1/1/2024,100,4\n',
        "empty": "",
    }
    release = preparation.clean(
        workspace, read_raw_visits(spark, write_export_files(tmp_path, **files))
    )
    assert collect_sorted_tuples(
        release.read("visits"), "visit_id", "service_cost"
    ) == [("007", 100), ("7", 100), ("JC-3", 100)]
    assert collect_sorted_tuples(
        release.read("rejected_records"), "reason", "record"
    ) == [
        ("stray_quote", stray_quote_record),
        ("too_many_fields", "2,B,1/1/2024,30,000,5"),
    ]
    assert preparation.get_input_record_count(release) == 6


def test_cleaning_an_export_takes_four_passes(spark, workspace, tmp_path):
    """Cleaning scans the raw text once, its lines once, and the typed rows twice (for medians and for visits)."""
    valid_records = "".join(f'{n},C{n},1/1/2024,"1,000",4\n' for n in range(2000))
    edge_cases = '7,C7,1/1/2024,"1,000",4\n\n,"two\n1,A,1/1/2024\nlines",1/1/2024,,\n8,,1/1/2024\n,,,,\n9,D,1/1/2024,3,000,5\n'
    export_dir = write_export_files(
        tmp_path, a=HEADER + valid_records + edge_cases + valid_records
    )
    with rows_read(spark, export_dir, "servicebay-scratch") as scan_row_counts:
        release = preparation.clean(workspace, read_export(spark, export_dir))
    assert [
        release.rows_written(name)
        for name in ("visits", "rejected_visits", "rejected_records")
    ] == [4002, 2, 1]
    null_id_df = release.read("visits").filter("visit_id IS NULL")
    assert collect_sorted_tuples(null_id_df, "customer_id", "service_cost") == [
        ("two\n1,A,1/1/2024\nlines", 1000)
    ]
    assert release.read("rejected_visits").columns == [
        *null_id_df.columns,
        "no_customer",
        "date_problem",
    ]
    assert sum(scan_row_counts) < 4.1 * preparation.get_input_record_count(release)


def test_header_only_export_produces_empty_tables(spark, workspace, tmp_path):
    export_dir = write_export_files(
        tmp_path, a=f"\N{ZERO WIDTH NO-BREAK SPACE}\n\n{HEADER}\n\n", b=HEADER.upper()
    )
    release = preparation.clean(workspace, read_export(spark, export_dir))
    assert [release.read(name).count() for name in release.tables] == [0, 0, 0]


@pytest.mark.parametrize(
    ("files", "error", "message"),
    [
        (
            {"a": HEADER + '1,"A,1/1/2024\n' + "2,B,1/1/2024\n" * 990},
            BrokenExportError,
            "a.csv ends inside",
        ),
        ({"a": HEADER, "_b": HEADER}, BrokenExportError, "_b.csv cannot be read"),
        ({"a": HEADER, "b": "Date,Customer ID\n"}, SchemaError, "different headers"),
        ({"a": ""}, SchemaError, "lacks required columns"),
    ],
)
def test_invalid_export_raises_instead_of_dropping_records(
    spark, workspace, tmp_path, files, error, message
):
    with pytest.raises(error, match=message):
        preparation.clean(
            workspace, read_export(spark, write_export_files(tmp_path, **files))
        )
