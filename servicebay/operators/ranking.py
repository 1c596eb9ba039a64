"""Exact row numbers, running totals, ranks and quantiles, without forcing a whole group into one partition."""

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    from_json,
    get,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from servicebay.functions.numeric import constant_array
from servicebay.operators.layout import estimate_task_count
from servicebay.sources.scratch import cached, materialize_with_metrics

Ordering = Sequence[Column | str]

# Number of salt buckets per group in the first pass of ``top_k``.
_TOP_K_SALTS = 64

# Smaller range partitions are coalesced, but only if AQE partition coalescing is enabled for the session.
_MIN_ROWS_PER_PARTITION = 50_000
_SAMPLES_PER_PARTITION = 40


def _parse_sort_key(order: Column | str) -> tuple[Column, bool]:
    """Return a sort expression's key and whether it is descending. Nulls must sort as the smallest values."""
    key = col(order) if isinstance(order, str) else order
    node = key._jc.node()
    if node.getClass().getSimpleName() != "SortOrder":
        return key, False
    return (
        Column(SparkContext._jvm.org.apache.spark.sql.Column(node.child())),
        node.sortDirection().sql() == "DESC",
    )


def _range_partition(df: DataFrame, order: Ordering) -> DataFrame:
    """Split rows into range partitions of similar size in one shuffle, adding the ordered partition ID as ``_slice``.

    Boundaries come from a bounded sample and are inlined as a literal, in which each row finds its partition by
    binary search. They affect only partition balance. The input is read three times, so it should be cached.
    """
    row_count, num_partitions = df.count(), estimate_task_count(df)
    if (
        df.sparkSession.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
        == "true"
    ):
        num_partitions = min(num_partitions, row_count // _MIN_ROWS_PER_PARTITION + 1)
    if num_partitions == 1:
        return df.repartition(1).withColumn("_slice", spark_partition_id())

    sort_keys, desc_flags = zip(*map(_parse_sort_key, order), strict=True)
    key_struct = struct(*(key.alias(f"key_{i}") for i, key in enumerate(sort_keys)))
    sample_size = num_partitions * _SAMPLES_PER_PARTITION
    sample = (
        df.sample(min(sample_size / max(row_count, 1), 1.0), seed=0)
        .orderBy(*order)
        .limit(2 * sample_size)
    )
    sampled_keys = [
        key_json for (key_json,) in sample.select(to_json(key_struct)).collect()
    ] or ["{}"]
    bounds = ",".join(
        sampled_keys[len(sampled_keys) * i // num_partitions]
        for i in range(num_partitions)
    )
    bounds = from_json(
        lit(f"[{bounds}]"), ArrayType(df.select(key_struct).schema[0].dataType)
    )

    bucketed = df.withColumn("_slice", lit(0))
    for bit in reversed(range((num_partitions - 1).bit_length())):
        candidate_id = col("_slice") + 2**bit
        pairs = [
            (key, get(bounds, candidate_id)[f"key_{i}"])
            for i, key in enumerate(sort_keys)
        ]
        lhs, rhs = zip(
            *(
                pair[::-1] if is_desc else pair
                for pair, is_desc in zip(pairs, desc_flags)
            ),
            strict=True,
        )
        meets_bound = (candidate_id < num_partitions) & (struct(*lhs) >= struct(*rhs))
        bucketed = bucketed.withColumn(
            "_slice", when(meets_bound, candidate_id).otherwise(col("_slice"))
        )
    return bucketed.repartitionById(num_partitions, "_slice")


def with_running_totals(
    df: DataFrame,
    order: Ordering,
    weight_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<weight>_running`` (including the current row) and ``<weight>_total`` within each group.

    Weights must be integers, and ``order`` must be unique within a group. The result is materialized.

    Rows are range-partitioned evenly, so a large group spans many partitions, and each partition is summed
    independently. Only a partition's first and last groups can extend into other partitions. Their subtotals,
    at most two per shuffle partition, are collected during the write and added back as literal offsets.
    """
    partition_window = Window.partitionBy("_slice")
    local_group_window = Window.partitionBy("_slice", "_group")
    running_window = local_group_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_key = col("_group")
    lower_boundary_id = 2 * col("_slice")
    boundary_id = when(
        group_key == F.min(group_key).over(partition_window), lower_boundary_id
    )
    boundary_id = boundary_id.when(
        group_key == F.max(group_key).over(partition_window), lower_boundary_id + 1
    )
    subtotals = struct(
        "_edge", "_group", *(col(f"{name}_total").alias(name) for name in weight_cols)
    )
    starts_boundary_group = col("_opens") & col("_edge").isNotNull()
    with cached(
        df.withColumn("_group", struct(*group_cols) if group_cols else lit(0))
    ) as cached_df:
        partitioned = _range_partition(cached_df, [*group_cols, *order]).withColumn(
            "_edge", boundary_id if group_cols else lower_boundary_id
        )
        local_totals = partitioned.select(
            "*",
            (F.row_number().over(running_window) == 1).alias("_opens"),
            *(
                F.sum(name).over(running_window).alias(f"{name}_running")
                for name in weight_cols
            ),
            *(
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in weight_cols
            ),
        )
        materialized, metrics = materialize_with_metrics(
            local_totals, edges=collect_list(when(starts_boundary_group, subtotals))
        )
    global_totals = {}
    for name in weight_cols:
        running_offset, total_offset = _cross_partition_sums(
            metrics["edges"] or [], name
        )
        global_totals[f"{name}_running"] = col(f"{name}_running") + running_offset
        global_totals[f"{name}_total"] = col(f"{name}_total") + total_offset
    return materialized.withColumns(global_totals).drop(
        "_group", "_slice", "_edge", "_opens"
    )


def _cross_partition_sums(boundary_rows: list[Row], weight_col: str) -> list[Column]:
    """Return two columns: the weight of each row's group in preceding partitions, and in all other partitions."""
    num_boundaries = max((row["_edge"] for row in boundary_rows), default=0) + 1
    running_offsets = [0] * num_boundaries
    total_offsets = [0] * num_boundaries
    for _, group_rows in groupby(
        sorted(boundary_rows, key=itemgetter("_edge")), key=itemgetter("_group")
    ):
        subtotals = {row["_edge"]: row[weight_col] for row in group_rows}
        prefix_sum = 0
        group_total = sum(subtotals.values())
        for boundary_id, subtotal in subtotals.items():
            running_offsets[boundary_id], total_offsets[boundary_id] = (
                prefix_sum,
                group_total - subtotal,
            )
            prefix_sum += subtotal
    return [
        coalesce(constant_array(offsets, "bigint")[col("_edge")], lit(0))
        for offsets in (running_offsets, total_offsets)
    ]


def with_row_number(
    df: DataFrame,
    order: Ordering,
    group_cols: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``place``. ``size`` names an optional column for the group's row count."""
    numbered = with_running_totals(
        df.withColumn("_row", lit(1)), order, ["_row"], group_cols
    )
    renames = {"_row_running": "place", **({"_row_total": size} if size else {})}
    return numbered.withColumnsRenamed(renames).drop("_row", "_row_total")


def top_k(
    df: DataFrame, k: int, order: Ordering, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered as ``place``.

    Groups are salted, so only the top ``k`` rows of each salt bucket reach the final ranking.
    """
    if not group_cols:
        return (
            df.orderBy(*order)
            .limit(k)
            .withColumn("place", F.row_number().over(Window.orderBy(*order)))
        )

    def keep_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("place", row_number).filter(col("place") <= k)

    salt = pmod(xxhash64(*df.columns), lit(_TOP_K_SALTS))
    return keep_top_k(keep_top_k(df, *group_cols, salt), *group_cols)


def cumulative_distribution(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return cumulative counts per group and distinct value, for computing exact ranks and quantiles.

    ``known`` counts the rows with the value (0 for null), ``known_running`` those at or below it and
    ``known_total`` all non-null rows. Equal values are aggregated before the shuffle, so ties cause no skew.
    ``also`` lists additional aggregates to compute per value.
    """
    counts = df.groupBy(*group_cols, value_col).agg(
        count(value_col).alias("known"), *also
    )
    return with_running_totals(counts, [value_col], ["known"], group_cols)


def percentile_rank() -> Column:
    """Return a ``cumulative_distribution`` row's 1-based rank, averaged over ties, divided by the non-null count."""
    return (col("known_running") - (col("known") - 1) / 2) / col("known_total")


def _value_at(value_col: str, position: Column) -> Column:
    return F.min(when(col("known_running") > position, col(value_col)))


def lower_quantile(value_col: str, fraction: float) -> Column:
    """Aggregate a ``cumulative_distribution`` to the value at 0-based position ``floor(fraction * (n - 1))``."""
    return _value_at(value_col, floor((col("known_total") - 1) * fraction))


def median(value_col: str) -> Column:
    """Aggregate a ``cumulative_distribution`` to its median, averaging the two middle values for an even count."""
    return (
        lower_quantile(value_col, 0.5) / 2
        + _value_at(value_col, floor(col("known_total") / 2)) / 2
    )
