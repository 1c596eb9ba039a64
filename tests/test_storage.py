import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from servicebay.schema import SchemaError
from servicebay.session import temporary_settings
from servicebay.sources import filesystem, scratch
from servicebay.sources.csv_files import read_csv, read_optional_csv, write_csv
from servicebay.sources.tables import fingerprint
from servicebay.sources.workspace import (
    MAX_PATCHES,
    ConcurrentUpdateError,
    MissingOutputError,
)
from tests.support import table, collect_sorted_tuples

ID_TEXT_SCHEMA = StructType().add("id", "integer").add("text", "string")


def test_new_release_supersedes_previous_release(spark, workspace):
    previous_df = workspace.publish_table("numbers", spark.range(3))
    workspace.publish_table("numbers", spark.range(5))
    assert workspace.latest("numbers").read("numbers").count() == 5
    assert previous_df.count() == 3


def test_interrupted_run_publishes_nothing(spark, workspace):
    workspace.publish_table("numbers", spark.range(3))
    with pytest.raises(InterruptedError), workspace.publish("numbers") as release:
        release.write("numbers", spark.range(5))
        raise InterruptedError
    assert workspace.latest("numbers").rows_written("numbers") == 3


def test_missing_output_error_includes_output_name(spark, workspace):
    with pytest.raises(MissingOutputError, match="'numbers'.*run it first"):
        workspace.latest("numbers")
    workspace.publish_table("numbers", spark.range(0))
    with pytest.raises(MissingOutputError, match="'letters'"):
        workspace.latest("numbers").read("letters")


def test_concurrent_amend_is_rejected(spark, workspace):
    with pytest.raises(ConcurrentUpdateError), workspace.amend("log") as stale_release:
        stale_release.append("lines", spark.range(1))
        with workspace.amend("log") as concurrent_release:
            concurrent_release.append("lines", spark.range(2))
    assert workspace.latest("log").read("lines").count() == 2


def test_upserts_replace_and_delete_by_key_and_compact_patches(spark, workspace):
    expected = {}
    for step in range(MAX_PATCHES + 3):
        upserted_key = step % 5
        deleted_key = (step + 3) % 7
        rows = [(upserted_key, f"{step}a"), (upserted_key, f"{step}b")]
        with workspace.amend("cards") as release:
            release.upsert(
                "cards",
                table(spark, ID_TEXT_SCHEMA, rows),
                ["id"],
                deleted=table(spark, "id int", [(deleted_key,)]),
            )
        expected.pop(deleted_key, None)
        expected[upserted_key] = rows
        if step % 6 == 0:
            assert collect_sorted_tuples(release.read("cards")) == sorted(
                row for rows in expected.values() for row in rows
            )
    assert len(release.tables["cards"].patches) == 2


def test_small_patches_are_compacted_without_rewriting_large_table(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr("servicebay.sources.workspace.MAX_PATCHES", 2)
    with workspace.amend("cards") as release:
        release.upsert_bucketed(
            "cards",
            spark.range(20_000).selectExpr("int(id)", "md5(string(id)) AS text"),
            ["id"],
        )
    base_folders = release.tables["cards"].folders
    for step in range(5):
        with workspace.amend("cards") as release:
            deleted_keys = table(spark, "id int", [(step - 2,)])
            release.upsert_bucketed(
                "cards",
                table(spark, ID_TEXT_SCHEMA, [(step, "new")]),
                ["id"],
                deleted_keys,
            )
    assert (
        release.tables["cards"].folders == base_folders
        and len(release.tables["cards"].patches) == 2
    )
    assert collect_sorted_tuples(
        release.read("cards").filter("id < 5"), "id", "text"
    ) == [(3, "new"), (4, "new")]
    assert [Path(folder).name[:9] for folder in workspace.expired_folders("cards")] == [
        f"{n:09d}" for n in range(2, 6)
    ]


def test_latest_release_lookup_avoids_linear_scan(spark, workspace, monkeypatch):
    with workspace.publish("log"):
        pass
    first_manifest = Path(workspace.root, "log", "_releases", "000000001.json")
    for version in range(2, 5001):
        first_manifest.with_stem(f"{version:09d}").write_text(
            first_manifest.read_text().replace("000000001", f"{version:09d}")
        )
    exists_calls = []
    original_exists = filesystem.exists
    monkeypatch.setattr(
        filesystem,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    monkeypatch.delattr(filesystem, "list_names")
    assert workspace.latest("log").id.startswith("000005000") and len(exists_calls) < 30


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = scratch.materialize(spark.range(9)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_create_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.create_temporary_folder(spark, str(tmp_path))


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1")
    before = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == before
    (tmp_path / "a.csv").write_text("22")
    assert fingerprint(spark, str(tmp_path)) != before


# Synthetic strings that exercise edge cases in CSV writers and readers.
EDGE_CASE_STRINGS = [
    "a\r",
    "\rb",
    "a\r\nb",
    "\n\n",
    " x ",
    "\t",
    '"',
    '""',
    '"a"',
    'a"',
    ' "a" ',
    ",",
    "\\",
    '\\"',
    "#",
    "\0",
    "a\0b",
]


def test_csv_round_trip_preserves_special_characters_in_any_column(spark, tmp_path):
    values = [
        *EDGE_CASE_STRINGS,
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
        "\N{LINE SEPARATOR}",
        "é🔧" * 30_000,
    ]
    df = table(
        spark,
        "first string, middle string, last string",
        [(value,) * 3 for value in [*values, None]],
    )
    write_csv(df, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_sorted_tuples(df)


def test_csv_round_trip_preserves_double_precision(spark, tmp_path):
    numbers = [
        0.1 + 0.2,
        1e-320,
        1.7976931348623157e308,
        12345678.9,
        math.inf,
        -math.inf,
        None,
    ]
    df = table(spark, "id int, number double", list(enumerate(numbers)))
    write_csv(df, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_sorted_tuples(df)


def test_write_csv_uses_standard_dialect(spark, tmp_path):
    write_csv(
        table(spark, ID_TEXT_SCHEMA, [(1, 'say "hi", twice'), (2, None)]).coalesce(1),
        str(tmp_path / "out"),
    )
    (part_file,) = Path(tmp_path / "out").glob("*.csv")
    assert part_file.read_text() == 'id,text\n1,"say ""hi"", twice"\n2,\n'


def test_csv_written_from_single_partition_is_read_in_parallel(spark, tmp_path):
    df = spark.range(0, 160_000, 1, 1).withColumn("text", lit("two\nlines"))
    write_csv(df, str(tmp_path / "out"))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        loaded_df = read_csv(spark, str(tmp_path / "out"), df.schema)
        partition_sizes = [
            row["count"]
            for row in loaded_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 160_000
        and max(partition_sizes) <= 50_000
        and df.exceptAll(loaded_df).isEmpty()
    )


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text("text,id\na,1\n")
    with pytest.raises(SchemaError, match="header"):
        read_csv(spark, str(tmp_path / "pairs.csv"), ID_TEXT_SCHEMA)


def test_read_optional_csv_returns_empty_df_for_missing_file(spark, tmp_path):
    result_df = read_optional_csv(spark, str(tmp_path / "absent.csv"), ID_TEXT_SCHEMA)
    assert result_df.schema == ID_TEXT_SCHEMA and result_df.isEmpty()
