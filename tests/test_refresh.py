"""Check that out-of-order, replayed or interrupted change batches give the same result as a single batch."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, median

from servicebay.models.trees import Node, TreeModel
from servicebay.operators import insights, overview
from servicebay.operators.customers import customer_features
from servicebay.operators.demand import demand_series
from servicebay.operators.risk import top_risk_list
from servicebay.plans import current, dashboard, refresh, update
from servicebay.queries import changes_sql, inputs
from servicebay.schema import CHANGE_SCHEMA
from servicebay.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    interrupt_after_writes,
    table,
    collect_sorted_tuples,
    make_visit,
    create_visits_df,
)

REFRESH_WITHOUT_PREVIOUS_LABEL_SQL = (
    f"SELECT * EXCLUDE (was_churned) FROM ({changes_sql.REFRESH_CUSTOMER_FEATURES})"
)


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        pytest.param(
            refresh.merge_changes,
            "visits",
            changes_sql.MERGE_VISIT_CHANGES,
            id="visits",
        ),
        pytest.param(
            refresh.refresh_demand_series,
            "demand_series",
            changes_sql.REFRESH_DEMAND_SERIES,
            id="demand",
        ),
        pytest.param(
            refresh.refresh_customer_features,
            "customer_features",
            REFRESH_WITHOUT_PREVIOUS_LABEL_SQL,
            id="customers",
        ),
    ],
)
def test_incremental_batches_match_single_batch(
    spark, awkward_dir, workspace, job, name, sql
):
    visits = inputs.visits(spark, awkward_dir)
    changes = read_table(spark, awkward_dir, "visit_changes")
    median_id = changes.agg(median("change_id")).first()[0]
    older_batch = changes.filter(col("change_id") < median_id + 10)
    newer_batch = changes.filter(col("change_id") > median_id)
    job(workspace, visits, newer_batch)
    with pytest.raises(InterruptedError):
        job(interrupt_after_writes(workspace, name), visits, older_batch)
    job(workspace, visits, older_batch)
    replay_release = job(workspace, visits, changes)
    assert replay_release.rows_written(refresh.APPLIED_CHANGES) == 0
    assert_matches_sql(replay_release.read(name).drop("was_churned"), awkward_dir, sql)


def test_refresh_rejects_different_source_table(
    spark, small_dir, awkward_dir, workspace
):
    refresh.initialize_demand_series(workspace, inputs.visits(spark, small_dir))
    with pytest.raises(refresh.OtherVisitsError):
        refresh.refresh_demand_series(
            workspace, inputs.visits(spark, awkward_dir), create_change_feed(spark, 1)
        )


@pytest.mark.parametrize("job", [refresh.merge_changes, refresh.refresh_demand_series])
def test_refresh_rejects_overwritten_source_table(
    spark, small_dir, workspace, tmp_path, job
):
    source_table = pq.read_table(f"{small_dir}/visit_history.parquet")
    path = str(tmp_path / "the visits.parquet")
    pq.write_table(source_table.slice(0, 500), path)
    job(workspace, spark.read.parquet(path), create_change_feed(spark, 1))
    pq.write_table(source_table, path)
    with pytest.raises(refresh.OtherVisitsError):
        job(workspace, spark.read.parquet(path), create_change_feed(spark, 1))


def test_free_text_visit_ids_are_matched_as_strings(spark, workspace):
    visits = create_visits_df(spark, card(1, "A", 1), card(2, "B", 2))
    visits = visits.withColumns(
        {"visit_id": expr("if(visit_id = 1, '1', 'JC-2')"), "Bay No.": lit(7)}
    )
    assert collect_sorted_tuples(
        refresh.merge_changes(workspace, visits, create_change_feed(spark, 1, 2)).read(
            "visits"
        ),
        "visit_id",
    ) == [("JC-2",)]


def card(visit_id, customer_id, day, service_type="oil", **columns):
    return make_visit(
        customer_id,
        f"2024-01-{day:02d}",
        visit_id=visit_id,
        service_type=service_type,
        **columns,
    )


def create_change_feed(spark, *changes):
    """Build a change feed with sequential change IDs. An integer argument voids the visit with that ID."""
    rows = (
        (
            {"visit_id": c, "voided": True}
            if isinstance(c, int)
            else {**c, "voided": False}
        )
        for c in changes
    )
    return table(
        spark,
        CHANGE_SCHEMA,
        [{**row, "change_id": change_id} for change_id, row in enumerate(rows)],
    )


def test_invalid_change_is_quarantined_once_without_overriding_valid_change(
    spark, workspace
):
    visits = create_visits_df(spark, card(1, "A", 1), card(1, "A", 1))
    changes = create_change_feed(spark, card(1, "B", 2), card(1, None, 3), 99)
    for _ in range(2):
        release = refresh.merge_changes(workspace, visits, changes.union(changes))
    assert collect_sorted_tuples(
        release.read("visits"), "customer_id", "visit_date"
    ) == [("B", date(2024, 1, 2))]
    assert collect_sorted_tuples(
        release.read("invalid_changes"), "change_id", "reason"
    ) == [(1, "no_customer")]


def test_refresh_writes_only_affected_rows(spark, workspace):
    visits = create_visits_df(
        spark, card(1, "A", 1), card(2, "A", 31), card(3, "A", 5, "brake")
    )
    release = refresh.refresh_demand_series(
        workspace, visits, create_change_feed(spark, card(4, "A", 10))
    )
    assert release.rows_written("demand_series") == 1 + 7


def test_voided_visits_shrink_date_range_and_service_types(spark, workspace):
    remaining_visits = [card(2, "A", 4), card(3, "A", 20)]
    visits = create_visits_df(
        spark, card(1, "A", 1, "brake"), *remaining_visits, card(4, "A", 25)
    )
    release = refresh.refresh_demand_series(
        workspace, visits, create_change_feed(spark, 1, 4)
    )
    assert collect_sorted_tuples(
        release.read("demand_series")
    ) == collect_sorted_tuples(
        demand_series(create_visits_df(spark, *remaining_visits))
    )


def test_refresh_inserts_deletes_and_relabels_customers(spark, workspace):
    unchanged_visit = card(2, "B", 2)
    reassigned_visit = card(1, "C", 30, promo_code_used=1)
    visits = create_visits_df(spark, card(1, "A", 1), unchanged_visit)
    for _ in range(2):
        features = refresh.refresh_customer_features(
            workspace, visits, create_change_feed(spark, reassigned_visit)
        ).read("customer_features")
        assert collect_sorted_tuples(
            features, "customer_id", "churned", "was_churned"
        ) == [("B", 1, 0), ("C", 0, None)]
    assert collect_sorted_tuples(features.drop("was_churned")) == collect_sorted_tuples(
        customer_features(create_visits_df(spark, unchanged_visit, reassigned_visit))
    )


UNDATED_VISIT = {"visit_id": 9, "customer_id": "U"}
EDGE_CASE_VISITS = [
    *[card(1, "A", 2, rating=4.0, service_cost=10.0)] * 2,
    card(None, None, 31, None, rating=float("nan"), service_cost=float("nan")),
    make_visit(
        "B",
        "2023-12-31",
        service_type="oil",
        rating=4.0,
        service_cost=5.0,
        return_visit=1,
    ),
    UNDATED_VISIT,
]


@pytest.mark.parametrize(
    "cards", [EDGE_CASE_VISITS, [UNDATED_VISIT], []], ids=["odd", "undated", "empty"]
)
def test_stored_feature_labels_use_full_visit_date_range(spark, workspace, cards):
    visits = create_visits_df(spark, *cards)
    stored_features = refresh.initialize_customer_features(workspace, visits).read(
        "customer_features"
    )
    assert collect_sorted_tuples(
        stored_features.drop("was_churned")
    ) == collect_sorted_tuples(customer_features(visits))


def test_updated_dashboard_matches_reports_on_merged_visits(spark, workspace):
    model = TreeModel([[Node(None, None, None, None, 0.0, 1)]])
    changes = create_change_feed(spark, card(5, "C", 9, rating=4.0))
    update.apply_changes(
        workspace, create_visits_df(spark, *EDGE_CASE_VISITS), changes, model
    )
    visits = current.visits(workspace)
    scored = workspace.latest(update.CUSTOMER_SCORES).read(update.CUSTOMER_SCORES)
    reports = {
        "monthly_volume": overview.monthly_volume(visits),
        "rating_distribution": overview.rating_distribution(visits),
        "service_daily_history": overview.service_history(visits),
        "kpi_snapshot": insights.kpi_snapshot(visits, scored),
        "insight_summary": insights.insight_summary(
            visits, scored, top_risk_list(scored)
        ),
    }
    for name, report in reports.items():
        assert_same_rows(
            workspace.latest(dashboard.DASHBOARD).read(name).collect(), report.collect()
        )
    assert (
        dashboard.load_top_risks(workspace).collect() == top_risk_list(scored).collect()
    )
