"""File stream sources with explicit schemas: a landing directory for new data, or a stored table for a backfill.

A stream's number of state partitions is fixed at its first start, from the session's
``spark.sql.shuffle.partitions``. Size that setting for the stream's eventual volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from servicebay.operators.layout import source_bytes
from servicebay.schema import require_columns
from servicebay.sources import filesystem
from servicebay.sources.tables import list_file_versions
from servicebay.sources.workspace import Release, Workspace

BATCH_BYTES = 2**36

# Even a table that fits in fewer batches is replayed in about this many, so an interruption loses less work.
LEAST_BATCHES = 3

# One task writes each staged file, and its rows can be many times their compressed size, so cap both bytes and rows.
_STAGED_FILE_BYTES = 2**24
_STAGED_FILE_ROWS = 2**18


class ChangedInputError(ValueError):
    """Raised when a file that a stream already ingested has been rewritten or deleted."""


def read_landing_folder(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a directory's Parquet files, oldest first. A batch holds up to ``batch_bytes``, but at least one file."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def replay_table(
    workspace: Workspace,
    job: str,
    path: str,
    schema: StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay a stored table as a stream for ``job``, regardless of its file layout.

    A file stream reads whole files and requires stable paths. On each start, the table's new files are therefore
    projected to the columns of ``schema`` and staged in the workspace as evenly sized files. The table must be
    append-only between starts; any other change raises ``ChangedInputError``.
    """
    spark = workspace.spark
    staging_job = f"{job}_input"
    require_columns(spark.read.parquet(path), schema.names, path)
    new_files = list_file_versions(spark, [path])
    release = workspace.find(staging_job)
    if release:
        _move_to_ready_dir(release)
        ingested_files = release.read("files")
        if changed_file := ingested_files.join(
            new_files, ingested_files.columns, "left_anti"
        ).first():
            raise ChangedInputError(
                f"{changed_file['path']} is no longer what '{job}' read; use a new workspace"
            )
        new_files = new_files.join(ingested_files, "path", "left_anti")
    new_files = new_files.toArrow()
    if len(new_files):
        rows = spark.read.option("basePath", filesystem.get_directory(spark, path))
        rows = rows.parquet(
            *map(filesystem.literal, new_files["path"].to_pylist())
        ).select(*schema.names)
        with workspace.amend(staging_job) as release:
            rows.repartition(_compute_file_count(rows, batch_bytes)).write.parquet(
                release.path("rows")
            )
            release.notes["bytes"] = source_bytes(
                spark.read.schema(schema).parquet(release.path("rows"))
            )
            release.append("files", spark.createDataFrame(new_files).coalesce(1))
        _move_to_ready_dir(release)
    target_bytes = int(release.notes["bytes"] / (LEAST_BATCHES - 0.5))
    return read_landing_folder(
        spark,
        filesystem.join(_get_ready_dir(release), "*"),
        schema,
        min(target_bytes, batch_bytes),
    )


def _compute_file_count(rows: DataFrame, batch_bytes: int) -> int:
    """Return the file count needed to stay within the size limits, rounded up to a multiple of ``LEAST_BATCHES``."""
    min_files = (
        max(
            source_bytes(rows) // min(_STAGED_FILE_BYTES, batch_bytes),
            rows.count() // _STAGED_FILE_ROWS,
        )
        + 1
    )
    return -(-min_files // LEAST_BATCHES) * LEAST_BATCHES


def _get_ready_dir(release: Release) -> str:
    return filesystem.join(release.workspace.root, release.job, "ready")


def _move_to_ready_dir(release: Release) -> None:
    """Move committed staged files to the stream's source directory, so it never sees files from an aborted start."""
    spark = release.workspace.spark
    target_dir = filesystem.join(_get_ready_dir(release), release.id)
    for name in filesystem.list_names(spark, release.path("rows")):
        filesystem.move(
            spark,
            filesystem.join(release.path("rows"), name),
            filesystem.join(target_dir, name),
        )
