"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from servicebay.session import temporary_settings
from servicebay.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_NO_STATISTICS = {
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}

_SPLIT_FLAG_COLUMN = "_chosen_row"

# A task sorts its rows by partition column unless it is allowed more concurrent writers than output partitions.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

_lock = threading.RLock()
_scratch_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    with _lock:
        configured_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="servicebay-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _scratch_folders:
            scratch_dir = filesystem.join(
                checkpoint_dir, f"servicebay-scratch-{uuid.uuid4().hex}"
            )
            filesystem.create_temporary_folder(spark, scratch_dir)
            _scratch_folders[cache_key] = scratch_dir
        return filesystem.join(_scratch_folders[cache_key], uuid.uuid4().hex)


def materialize(
    table: DataFrame, statistics: bool = True, folders_by: str | None = None
) -> DataFrame:
    """Write a table to scratch storage as Parquet and read it back, so it is computed only once.

    Besides truncating the lineage, this gives Spark the table's actual size: a later join broadcasts it only if
    it is below ``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise. Disabling ``statistics`` speeds
    up the write but prevents row group skipping. ``folders_by`` partitions the output, enabling partition pruning.
    """
    spark = table.sparkSession
    path = new_scratch_path(spark)
    table.write.options(**({} if statistics else _NO_STATISTICS)).parquet(
        path, partitionBy=folders_by
    )
    return spark.read.schema(table.schema).parquet(path)


def materialize_split(
    table: DataFrame, condition: Column, statistics: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Materialize a table and return the rows matching ``condition`` and the rest, each from its own partition."""
    with temporary_settings(table.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        stored_df = materialize(
            table.withColumn(_SPLIT_FLAG_COLUMN, condition.eqNullSafe(True)),
            statistics,
            _SPLIT_FLAG_COLUMN,
        )
    return stored_df.filter(stored_df[_SPLIT_FLAG_COLUMN]).drop(
        _SPLIT_FLAG_COLUMN
    ), stored_df.filter(~stored_df[_SPLIT_FLAG_COLUMN]).drop(_SPLIT_FLAG_COLUMN)


def materialize_with_metrics(
    table: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a table and return it with table-level aggregates observed during the write."""
    observation = Observation()
    observed_df = table.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed_df), observation.get


def checkpoint(table: DataFrame) -> DataFrame:
    """Truncate the lineage. Unlike ``materialize``, this preserves the partitions and their row order."""
    spark = table.sparkSession
    with _lock:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a table for the duration of a ``with`` block. Lost partitions are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()
