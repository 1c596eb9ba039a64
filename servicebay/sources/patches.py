"""Merge-on-read upserts for plain Parquet: write only the changed keys and apply them with an anti-join."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from servicebay.operators.relational import rows_with_keys, rows_without_keys

_TOMBSTONE_COLUMN = "_deleted"
_PATCH_NUMBER_COLUMN = "_patch"


def read_patch(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored patch for a table with the given ``schema``."""
    return spark.read.schema(
        StructType([*schema.fields, StructField(_TOMBSTONE_COLUMN, BooleanType())])
    ).parquet(path)


def get_upserted_rows(patch: DataFrame) -> DataFrame:
    """Return a patch's upserted rows, excluding tombstones."""
    return patch.filter(~col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)


def make_patch(
    upserts: DataFrame, key: Sequence[str], deletes: DataFrame | None = None
) -> DataFrame:
    """Build a patch from ``upserts``, adding a tombstone for each key in ``deletes``."""
    patch = upserts.withColumn(_TOMBSTONE_COLUMN, lit(False))
    if deletes is None:
        return patch
    return patch.unionByName(
        deletes.select(*key, lit(True).alias(_TOMBSTONE_COLUMN)),
        allowMissingColumns=True,
    )


def _union_numbered_patches(
    patches: Sequence[DataFrame], key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return all rows tagged with their patch number, and the latest patch number per key."""
    numbered = (
        patch.withColumn(_PATCH_NUMBER_COLUMN, lit(number))
        for number, patch in enumerate(patches)
    )
    changes = reduce(DataFrame.unionByName, numbered)
    return changes, changes.groupBy(*key).agg(
        F.max(_PATCH_NUMBER_COLUMN).alias(_PATCH_NUMBER_COLUMN)
    )


def merge_patches(patches: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Merge patches into one, keeping the rows from the latest patch for each key."""
    return rows_with_keys(
        *_union_numbered_patches(patches, key), [*key, _PATCH_NUMBER_COLUMN]
    ).drop(_PATCH_NUMBER_COLUMN)


def apply_patches(
    df: DataFrame, patches: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Upsert or delete each patched key according to its latest patch, leaving all other rows unchanged."""
    if not patches:
        return df
    _, patched_keys = _union_numbered_patches(patches, key)
    unchanged = rows_without_keys(df, patched_keys, key)
    return unchanged.unionByName(get_upserted_rows(merge_patches(patches, key)))
