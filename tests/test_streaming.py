"""Test that streams interrupted at critical points recover and produce the same tables as batch SQL."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from servicebay.operators import uploads
from servicebay.operators.cleaning import compute_fill_values, valid_visits
from servicebay.operators.customers import customer_totals
from servicebay.queries import inputs, streams, streams_sql
from servicebay.schema import RAW_VISIT_SCHEMA, UPLOAD_SCHEMA
from servicebay.session import temporary_settings
from servicebay.sources import filesystem
from servicebay.sources.tables import table_path
from servicebay.streaming import activity, risk, sources, visits
from servicebay.streaming.sinks import get_append_table_path
from servicebay.streaming.sources import read_landing_folder, replay_table
from tests.support import (
    assert_matches_sql,
    run_sql,
    interrupt_after_writes,
    table,
    collect_sorted_tuples,
)


def copy_to_landing_dir(source_path, landing_dir, parts, of=3):
    """Split the source table into ``of`` parts and write the selected ``parts`` to the landing directory."""
    source_table = pq.read_table(source_path)
    Path(landing_dir).mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(
            source_table.take(list(range(part, len(source_table), of))),
            Path(landing_dir) / f"{part}.parquet",
        )
    return str(landing_dir)


@pytest.fixture(
    params=["daily_demand", "monthly_overview", "customer_risk", "current_scores"]
)
def stream(request, spark, awkward_dir, tmp_path):
    """Return the output table name, the job name and a function that runs the stream in a given workspace."""
    source, schema, job, start_stream, *static_inputs = {
        "daily_demand": (
            "visit_changes",
            activity.DAILY_INPUT_SCHEMA,
            activity.DAILY_STREAM,
            activity.start_daily_demand,
        ),
        "monthly_overview": (
            "visit_history",
            activity.MONTHLY_INPUT_SCHEMA,
            activity.MONTHLY_STREAM,
            activity.start_monthly_overview,
        ),
        "customer_risk": (
            "visit_history",
            risk.RISK_INPUT_SCHEMA,
            risk.RISK_STREAM,
            risk.start_customer_risk,
            inputs.load_pretrained_trees(spark, awkward_dir),
        ),
        "current_scores": (
            "score_log",
            risk.SCORE_INPUT_SCHEMA,
            risk.SCORE_STREAM,
            risk.start_current_scores,
            customer_totals(inputs.visits(spark, awkward_dir)),
        ),
    }[request.param]
    stream_df = read_landing_folder(
        spark,
        copy_to_landing_dir(table_path(awkward_dir, source), tmp_path / "in", range(3)),
        schema,
        1,
    )
    return (
        request.param,
        job,
        lambda workspace: start_stream(
            workspace, stream_df, *static_inputs
        ).awaitTermination(),
    )


def test_output_is_exactly_once_with_failures_before_and_after_publish(
    stream, workspace, awkward_dir, monkeypatch
):
    table_name, job, run_stream = stream
    with pytest.raises(StreamingQueryException, match="on purpose"):
        run_stream(interrupt_after_writes(workspace, table_name, writes=2))
    assert workspace.latest(job).notes["batch_id"] == 0

    original_create_text = filesystem.create_text

    def publish_then_fail(*args):
        original_create_text(*args)
        raise InterruptedError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(filesystem, "create_text", publish_then_fail)
        run_stream(workspace)
    assert workspace.latest(job).notes["batch_id"] == 1

    run_stream(workspace)
    sql = getattr(streams_sql, f"STREAM_{table_name.upper()}")
    assert_matches_sql(
        workspace.latest(job)
        .read(table_name)
        .select(*run_sql(awkward_dir, sql).schema.names),
        awkward_dir,
        sql,
    )


def test_cleaning_processes_only_new_files_on_restart(
    spark, workspace, awkward_dir, tmp_path
):
    source_path = table_path(awkward_dir, "raw_visits")
    medians = compute_fill_values(inputs.visits(spark, awkward_dir))
    for parts in ([0], [1, 2], []):
        raw_df = read_landing_folder(
            spark,
            copy_to_landing_dir(source_path, tmp_path / "in", parts),
            RAW_VISIT_SCHEMA,
            1,
        )
        for query in visits.start_cleaning(workspace, raw_df, medians):
            query.awaitTermination()
    clean_df, rejected_df = (
        spark.read.parquet(
            get_append_table_path(workspace, visits.CLEANING_STREAM, name)
        )
        for name in ("visits", "rejected_visits")
    )
    assert_matches_sql(clean_df, awkward_dir, streams_sql.STREAM_CLEAN_VISITS)
    assert (
        clean_df.count() + rejected_df.count() == pq.read_metadata(source_path).num_rows
    )


def test_file_is_replaced_only_by_upload_with_higher_file_id(
    spark, workspace, tmp_path
):
    def ingest_files(*files, target_workspace=workspace):
        rows = [
            {
                "file_id": file_id,
                "file_name": name,
                "csv_text": f"Date,Customer_ID\n{text}",
            }
            for file_id, name, text in files
        ]
        table(spark, UPLOAD_SCHEMA, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "in")
        )
        stream_df = read_landing_folder(spark, str(tmp_path / "in"), UPLOAD_SCHEMA, 1)
        visits.start_loading_uploads(target_workspace, stream_df).awaitTermination()
        return workspace.latest(visits.UPLOAD_STREAM)

    # The malformed records and the truncated file are synthetic test data.
    ingest_files(
        (5, "a", "1/1/2024,A5\nsoon,A5\n1,2,3"),
        (6, "b", "1/1/2024,B6"),
        (7, "c", "1/1/2024,C7"),
    )
    reuploads = [(1, "a", "1/1/2024,A1"), (8, "b", '"cut off'), (9, "c", "2/1/2024,C9")]
    with pytest.raises(StreamingQueryException, match="on purpose"):
        ingest_files(
            *reuploads, target_workspace=interrupt_after_writes(workspace, "visits")
        )
    release = ingest_files()
    assert collect_sorted_tuples(release.read("visits"), "file_id", "customer_id") == [
        (5, "A5"),
        (9, "C9"),
    ]
    assert collect_sorted_tuples(
        release.read("file_summary"), "file_name", "visits"
    ) == [("a", 1), ("c", 1)]
    assert collect_sorted_tuples(
        release.read("rejected_files"), "file_id", "reason"
    ) == [(1, "replaced"), (8, "unreadable")]
    assert collect_sorted_tuples(release.read("rejected_records"), "record") == [
        ("1,2,3",)
    ]
    assert collect_sorted_tuples(
        release.read("rejected_visits"), "visit_date", "date_problem"
    ) == [("soon", "unreadable")]


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("stream_visit_files", "visit_files"),
        ("stream_clean_visits", "raw_visits"),
        ("stream_daily_demand", "visit_changes"),
        ("stream_monthly_overview", "visit_history"),
        ("stream_customer_risk", "visit_history"),
        ("stream_current_scores", "score_log"),
    ],
)
def test_stream_matches_batch_as_source_files_are_added(
    spark, workspace, small_dir, tmp_path, name, source
):
    query = getattr(streams, name)
    incremental_dir = tmp_path / "growing"
    batch_dir = tmp_path / "whole"
    for directory in (incremental_dir, batch_dir):
        directory.mkdir()
        for static_table in {"visit_history", "churn_trees"} - {source}:
            shutil.copyfile(
                table_path(small_dir, static_table), table_path(directory, static_table)
            )
    for parts in ([0], [1], [2, 3]):
        landing_dir = copy_to_landing_dir(
            table_path(small_dir, source),
            table_path(incremental_dir, source),
            parts,
            of=4,
        )
        pq.write_table(pq.read_table(landing_dir), table_path(batch_dir, source))
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": "2"}
        ), pytest.MonkeyPatch.context() as patch:
            patch.setattr(sources, "LEAST_BATCHES", 1)
            result_df = query(spark, str(incremental_dir), workspace.root)
        if sql := getattr(streams_sql, name.upper(), None):
            assert_matches_sql(result_df, batch_dir, sql)
        else:
            records_df = uploads.read_records(
                uploads.validate_uploads(spark.read.parquet(landing_dir))
            )
            expected_df = (
                valid_visits(uploads.raw_visits(records_df)).groupBy("file_id").count()
            )
            assert collect_sorted_tuples(
                result_df, "file_id", "visits"
            ) == collect_sorted_tuples(expected_df)


def test_replay_limits_batch_bytes_recovers_from_failure_and_rejects_modified_input(
    spark, workspace, small_dir, tmp_path
):
    path = str(tmp_path / "one file.parquet")
    job = activity.MONTHLY_STREAM
    shutil.copyfile(table_path(small_dir, "visit_history"), path)
    with pytest.raises(InterruptedError):
        replay_table(
            interrupt_after_writes(workspace, "files"),
            job,
            path,
            activity.MONTHLY_INPUT_SCHEMA,
        )
    stream_df = replay_table(
        workspace, job, path, activity.MONTHLY_INPUT_SCHEMA, batch_bytes=12_000
    )
    query = activity.start_monthly_overview(workspace, stream_df)
    query.awaitTermination()
    release = workspace.latest(job)
    staged_bytes = workspace.latest(f"{job}_input").notes["bytes"]
    assert release.notes["batch_id"] + 1 >= max(staged_bytes / 12_000, 3)
    assert (
        release.read("monthly_overview").toPandas().visits.sum()
        == pq.read_metadata(path).num_rows
    )
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 8

    pq.write_table(pq.read_table(path).slice(5), path)
    with pytest.raises(sources.ChangedInputError, match="file.parquet"):
        replay_table(workspace, job, path, activity.MONTHLY_INPUT_SCHEMA)


def test_highly_compressible_table_is_staged_in_small_files(spark, workspace, tmp_path):
    df = spark.range(1_000_000).selectExpr("'oil change' AS service_type")
    path = str(tmp_path / "table")
    df.write.parquet(path)
    replay_table(workspace, "job", path, df.schema)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(workspace.root).glob("job_input/ready/*/*.parquet")
    ]
    assert sum(row_counts) == 1_000_000 and max(row_counts) <= 2**18
