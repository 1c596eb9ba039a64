"""Size-based heuristics for partition counts and broadcast eligibility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import AtomicType

from servicebay.functions.text import column

# Sizes refer to compressed files, so this is a reasonable amount of input for one task.
_BYTES_PER_TASK = 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def source_bytes(table: DataFrame) -> int:
    """Return the total size of the table's sources from plan statistics, without triggering a Spark job."""
    leaf_nodes = table._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def _task_count_by_size(table: DataFrame) -> int:
    return source_bytes(table) // _BYTES_PER_TASK


def can_broadcast(table: DataFrame) -> bool:
    """Whether a stored table's files are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return source_bytes(table) <= threshold


def half_split_size_config(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config that halves the input split size, for tasks that hold all their rows in memory."""
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return {"spark.sql.files.maxPartitionBytes": str(split_bytes // 2)}


def estimate_task_count(table: DataFrame, min_tasks: int | None = None) -> int:
    """Estimate a task count from the table's input size.

    The estimate is raised to ``min_tasks`` (one per core by default), then capped at the shuffle partition count.
    """
    spark = table.sparkSession
    return min(
        max(
            _task_count_by_size(table),
            min_tasks or spark.sparkContext.defaultParallelism,
        ),
        get_shuffle_partitions(spark),
    )


def _has_enough_splits(table: DataFrame, num_cores: int) -> bool:
    num_files = len(table.inputFiles())
    is_large = _task_count_by_size(table) >= num_cores
    if is_large and 0 < num_files < num_cores:
        # Files split only at row group boundaries, so size alone does not give the number of non-empty partitions.
        return table.select(spark_partition_id()).distinct().count() >= num_cores
    return is_large or num_files >= num_cores


def repartition_if_needed(table: DataFrame) -> DataFrame:
    """Spread expensive per-row work across all cores, shuffling only if the scan has too few input splits."""
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    if _has_enough_splits(table, num_cores):
        return table
    # Hash partitioning on a few columns is much cheaper than round-robin, for which Spark sorts the rows first.
    hashable_cols = [
        column(field.name)
        for field in table.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return table.repartition(num_cores, *hashable_cols[:3])
