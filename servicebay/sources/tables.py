"""Readers for the Parquet tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, lower, xxhash64

from servicebay.sources import filesystem
from servicebay.sources.exports import read_export


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which is either a single Parquet file or a directory of them."""
    return filesystem.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so a missing column is detected instead of being read as null."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_visits(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read a raw export as ``csv`` or ``parquet``. Defaults to CSV if the first file's path contains ``.csv``."""
    if file_format is None:
        first_path = next(
            (file.path for file in filesystem.walk(spark, path) if not file.hidden),
            path,
        )
        file_format = (
            "csv"
            if ".csv" in "/".join(first_path.lower().split("/")[-2:])
            else "parquet"
        )
    return (
        read_export(spark, path)
        if file_format == "csv"
        else spark.read.load(path, file_format)
    )


def list_file_versions(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the ``path``, ``length`` and ``modificationTime`` of the non-empty files in ``paths``."""
    return spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short digest that changes whenever a file at or under ``paths`` is added, removed or rewritten."""
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return (
        list_file_versions(spark, paths)
        .agg(concat_ws("-", count("*"), lower(F.hex(digest))))
        .first()[0]
    )
