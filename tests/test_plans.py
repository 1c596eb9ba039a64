"""Check the physical plan properties that jobs need to scale to large tables."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, spark_partition_id, when

from servicebay.operators.layout import repartition_if_needed
from servicebay.operators.relational import look_up, rows_with_keys, rows_without_keys
from servicebay.operators.segments import with_value_tiers
from servicebay.queries import cleaning, demand, inputs, reports, uploads
from servicebay.session import temporary_settings
from servicebay.sources.scratch import materialize
from tests.support import get_final_plan, rows_read

# Lower the AQE thresholds so that a few megabytes behave like gigabytes on a cluster.
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.mark.parametrize(
    "query",
    [
        cleaning.cleaning_audit,
        uploads.infer_upload_types,
        demand.demand_model_input,
        reports.workshop_scorecard,
    ],
)
def test_queries_avoid_python_udfs_and_cross_joins(spark, small_dir, query):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_final_plan(query(spark, small_dir))
    )


def test_service_history_pushes_down_filter_and_prunes_columns(spark, small_dir):
    plan = get_final_plan(reports.service_daily_history(spark, small_dir, "oil change"))
    assert (
        "EqualTo(service_type,oil change)" in plan
        and "struct<visit_date:date,service_type:string>" in plan
    )


def test_customer_features_use_one_shuffle_with_partial_aggregation(spark, small_dir):
    plan = get_final_plan(inputs.features(spark, small_dir))
    assert (
        plan.count("Exchange") == 1 and "partial_count" in plan and "notes" not in plan
    )


def test_date_gap_filling_uses_one_shuffle_and_no_join(spark, small_dir):
    plan = get_final_plan(demand.workshop_demand_series(spark, small_dir))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_multi_file_input_is_not_repartitioned(spark):
    df = materialize(
        spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    )
    assert repartition_if_needed(df) is df


def test_large_single_row_group_file_is_repartitioned_across_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    numbers = np.random.default_rng(0).integers(2**62, size=cores * 150_000)
    pq.write_table(
        pa.table({"number": numbers}),
        tmp_path / "one.parquet",
        row_group_size=len(numbers),
    )
    repartitioned_df = repartition_if_needed(
        spark.read.parquet(str(tmp_path / "one.parquet"))
    )
    assert repartitioned_df.select(spark_partition_id()).distinct().count() == cores


def test_approx_medians_do_not_coalesce_partitions(spark, small_dir):
    assert "Coalesce " not in get_final_plan(
        cleaning.approx_fill_medians(spark, small_dir)
    )


@pytest.mark.parametrize(
    ("query", "name", "passes"),
    [
        (cleaning.clean_visits, "raw_visits", 1),
        (reports.dashboard_refresh, "visit_history", 2),
        (reports.insight_summary, "visit_history", 2),
    ],
)
def test_large_table_scan_counts(spark, small_dir, query, name, passes):
    with rows_read(spark, f"{name}.parquet") as row_counts:
        query(spark, small_dir).collect()
    assert (
        sum(row_counts)
        == passes * pq.read_metadata(f"{small_dir}/{name}.parquet").num_rows
    )


@pytest.fixture
def crowd(spark, cluster_like):
    """Yield skewed customer data where a third of the rows have the same spend and visit count."""
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    columns = {
        "customer_id": md5(col("id").cast("string")),
        "total_visits": skewed_key,
        "total_spend": skewed_key * 1.5,
    }
    with temporary_settings(spark, TINY_PARTITIONS_CONF):
        yield spark.range(60_000, numPartitions=8).withColumns(columns)


def test_large_lookup_distributes_hot_key_across_partitions(crowd):
    lookup = materialize(
        crowd.groupBy("total_visits")
        .count()
        .withColumn("doubled", col("total_visits") * 2)
    )
    with temporary_settings(
        crowd.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = look_up(
            crowd, lookup, ["total_visits"], "count", "customer_id", hot_keys=10
        )
        rows = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(rows) == 60_000 and (rows.doubled == rows.total_visits * 2).all()
    assert rows.task.value_counts().max() < 60_000 / 8 * 1.2


def test_value_tiers_distribute_tied_customers_across_partitions(crowd):
    with temporary_settings(
        crowd.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        tiers = (
            with_value_tiers(crowd).withColumn("task", spark_partition_id()).toPandas()
        )
    assert tiers.task.value_counts().max() < 60_000 / 8 * 1.2


@pytest.mark.parametrize("match", [rows_with_keys, rows_without_keys])
def test_key_filters_use_skew_join_even_before_aggregation(spark, crowd, match):
    keys = spark.range(0, 5000, 2).toDF("total_visits")
    grouped = (
        match(crowd, keys, ["total_visits"])
        .groupBy("total_visits")
        .agg(F.max("customer_id"))
    )
    assert "skew=true" in get_final_plan(grouped)
