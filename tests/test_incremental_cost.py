"""Check that small batches scan only a fraction of the stored data and that jobs avoid redundant table scans."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from servicebay.models.trees import Node, TreeModel
from servicebay.plans import dashboard, refresh
from servicebay.schema import VISIT_SCHEMA
from servicebay.streaming import activity, risk
from servicebay.streaming.sources import read_landing_folder
from tests.support import rows_read, table, collect_sorted_tuples
from tests.test_refresh import card, create_change_feed

STORED_ROW_COUNT = 100_000


@pytest.fixture
def visits(spark, tmp_path):
    """Yield stored visits, with the Parquet page row limit scaled down in proportion to the small test table."""
    columns = {
        "visit_id": col("id"),
        "customer_id": expr("string(id div 4)"),
        "visit_date": expr("date '2022-01-01' + int(id % 1000)"),
        "service_type": lit("oil"),
    }
    select_exprs = (
        columns.get(field.name, lit(None).cast(field.dataType)).alias(field.name)
        for field in VISIT_SCHEMA
    )
    spark.range(STORED_ROW_COUNT).select(*select_exprs).write.parquet(
        str(tmp_path / "visits")
    )
    spark.conf.set("parquet.page.row.count.limit", "200")
    yield spark.read.parquet(str(tmp_path / "visits"))
    spark.conf.unset("parquet.page.row.count.limit")


@pytest.mark.parametrize(
    "job", [refresh.refresh_demand_series, refresh.refresh_customer_features]
)
def test_single_visit_refresh_avoids_full_scan(spark, workspace, visits, job):
    job(workspace, visits, create_change_feed(spark, 1))
    with rows_read(spark, "/visits", "/cards", "/customer_visits") as row_counts:
        assert (
            job(
                workspace, visits, create_change_feed(spark, card(77, "9", 5))
            ).rows_written(refresh.APPLIED_CHANGES)
            == 1
        )
    assert 0 < sum(row_counts) < STORED_ROW_COUNT / 20


def test_feature_initialization_scans_stored_visits_twice(spark, workspace, visits):
    with rows_read(spark, "/customer_visits") as row_counts:
        refresh.initialize_customer_features(workspace, visits)
    assert sum(row_counts) == 2 * STORED_ROW_COUNT


def test_dashboard_scans_daily_aggregates_twice(spark, workspace, visits):
    days = 1000
    model = TreeModel([[Node(None, None, None, None, 0.0, 1)]])
    with rows_read(spark, "servicebay-scratch") as row_counts:
        release = dashboard.refresh_dashboard(
            workspace, visits.filter(col("visit_id") < 2 * days), model
        )
    assert release.rows_written("service_daily_history") == days
    assert collect_sorted_tuples(
        release.read("monthly_volume").filter("month_start = '2022-02-01'"), "visits"
    ) == [(2 * 28,)]
    assert row_counts.count(days) == 2


def test_single_streamed_change_avoids_full_scan(spark, workspace, visits, tmp_path):
    def ingest_changes(changes):
        changes.select(*activity.DAILY_INPUT_SCHEMA.names).write.mode("append").parquet(
            str(tmp_path / "in")
        )
        stream_df = read_landing_folder(
            spark, str(tmp_path / "in"), activity.DAILY_INPUT_SCHEMA
        )
        activity.start_daily_demand(workspace, stream_df).awaitTermination()

    ingest_changes(
        visits.withColumns({"change_id": lit(-1).cast("long"), "voided": lit(False)})
    )
    with rows_read(spark, "/cards") as row_counts:
        ingest_changes(create_change_feed(spark, 77))
    assert 0 < sum(row_counts) < STORED_ROW_COUNT / 20
    assert collect_sorted_tuples(
        workspace.latest(activity.DAILY_STREAM)
        .read("daily_demand")
        .agg(F.sum("visits"))
    ) == [(STORED_ROW_COUNT - 1,)]


def test_single_streamed_score_avoids_full_scan(spark, workspace, visits, tmp_path):
    score = table(
        spark, risk.SCORE_INPUT_SCHEMA, [(1, "model", datetime(2024, 1, 1), "77", 0.5)]
    )
    score.write.parquet(str(tmp_path / "in"))
    stream_df = read_landing_folder(
        spark, str(tmp_path / "in"), risk.SCORE_INPUT_SCHEMA
    )
    customers = visits.selectExpr(
        "string(visit_id) AS customer_id", "visit_id / 2 AS total_spend"
    )
    with rows_read(spark, "servicebay-scratch") as row_counts:
        risk.start_current_scores(workspace, stream_df, customers).awaitTermination()
    assert 0 < sum(row_counts) < STORED_ROW_COUNT / 20
    assert collect_sorted_tuples(
        workspace.latest(risk.SCORE_STREAM).read("current_scores"), "total_spend"
    ) == [(38.5,)]
