"""Run NumPy code on bounded-size inputs inside Spark tasks, and materialize intermediate DataFrames."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from servicebay.functions.text import column
from servicebay.llm.memory import release_task_memory
from servicebay.session import temporary_settings
from servicebay.sources import filesystem
from servicebay.sources.scratch import materialize, new_scratch_path

Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | Sequence]

# Intermediate arrays use tens of bytes per byte of text, so texts are processed in chunks of this size.
CHUNK_BYTES = 2**21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PREFILTER_BUCKETS = 2**21

_ship_lock = threading.Lock()


def sanitize_text(name: str) -> Column:
    """Return the column as a valid UTF-8 string, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def select_id_and_text(
    documents_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, dropping rows with a null id."""
    texts_df = documents_df.select(
        column(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    return texts_df.where(col("doc_id").isNotNull())


def total_bytes(texts_df: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample the ``size`` rows whose unique keys have the lowest hashes, prefiltering to keep the sort small."""
    normalized_hash = shiftrightunsigned(xxhash64(key), 11) / 2**53
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.where(normalized_hash < fraction).orderBy(normalized_hash, key).limit(size)
    )


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``, without shuffling ``df``. An exact join must follow.

    Only non-empty hash buckets are broadcast, so at most ``_PREFILTER_BUCKETS`` rows regardless of the key count.
    """
    bucket = pmod(xxhash64(key), lit(_PREFILTER_BUCKETS))
    buckets_df = keys_df.select(bucket.alias("occupied_cell")).distinct()
    return df.join(broadcast(buckets_df), bucket == col("occupied_cell"), "left_semi")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column_name.lower() for column_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files immediately."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this package to the executors and cap Arrow batches at ``CHUNK_BYTES``, unless a limit is already set.

    By default a batch holds up to 64 MB, and each core needs several times that in memory outside the JVM heap.
    Spark only reads the setting when an action runs, so it must stay set for the session.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    with _ship_lock:
        _ship_once(spark)


@cache
def _ship_once(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    path = filesystem.qualify_path(spark, f"{new_scratch_path(spark)}.zip")
    filesystem.create_file_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split items into contiguous index ranges. A range may exceed ``limit`` by less than its last item's size."""
    start_offsets = np.cumsum(sizes) - sizes
    return pairwise(
        [
            *np.flatnonzero(np.diff(start_offsets // limit, prepend=-1)).tolist(),
            len(sizes),
        ]
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks with about ``chunk_bytes`` bytes of ``text`` each."""
    for batch in batches:
        for start, end in chunk_bounds(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[start:end]


def make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return a function that builds an Arrow table with a Spark schema from columns. Empty input gives no rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_table(columns: Columns) -> pa.Table:
        arrays = [
            (
                values.cast(field.type)
                if isinstance(values, pa.Array | pa.ChunkedArray)
                else pa.array(values, field.type)
            )
            for values, field in zip(
                columns or [[]] * len(arrow_schema), arrow_schema, strict=True
            )
        ]
        return pa.table(arrays, schema=arrow_schema)

    return build_table


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's batches through a function that yields columns."""
    prepare_tasks(df.sparkSession)
    build_table = make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        has_output = False
        for columns in func(batches):
            has_output = True
            yield from build_table(columns).to_batches()
        if has_output:
            release_task_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    texts_df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a function to each chunk of a DataFrame with a ``text`` column."""
    return map_partitions(
        texts_df, lambda batches: map(func, iter_chunks(batches)), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply a function to each group. The caller must ensure that group sizes are bounded."""
    prepare_tasks(df.sparkSession)
    build_table = make_table_builder(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return build_table(func(group))

    return df.groupBy(*keys).applyInArrow(process_group, schema)
