import shutil
from dataclasses import replace
from threading import Barrier

import pyarrow.parquet as pq
import pytest

from servicebay.models.boosting import BoostingParams
from servicebay.plans import dashboard, evaluation, preparation, training
from servicebay.plans.workflow import StageFailedError, Workflow, describe_run
from servicebay.queries import (
    churn_sql,
    customers_sql,
    inputs,
    reports,
    reports_sql,
    runs_sql,
)
from servicebay.schema import SchemaError
from servicebay.sources.tables import table_path
from servicebay.sources.workspace import MissingOutputError, Workspace
from tests.support import (
    assert_matches_sql,
    run_sql,
    interrupt_after_writes,
    collect_sorted_tuples,
    make_visit,
    create_visits_df,
)

SMALL_BOOSTING_CONFIG = BoostingParams(3, max_depth=3)
STAGES = ("clean", "features", "segments", "demand_model", "churn_model", "evaluation")


@pytest.fixture(scope="module")
def finished(spark, small_dir, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("run") / "not yet there"))
    workflow = Workflow(
        workspace,
        table_path(small_dir, "raw_visits"),
        demand_boosting=SMALL_BOOSTING_CONFIG,
        churn_boosting=SMALL_BOOSTING_CONFIG,
    )
    workflow.run()
    return workflow


def get_latest_release_ids(workspace, stages=STAGES):
    return [workspace.latest(job).id for job in stages]


def test_run_summary_reports_output_metrics(finished, small_dir):
    summary = describe_run(finished.workspace).first()
    customers_pdf = run_sql(small_dir, runs_sql.RESTART_AFTER_STOP).to_pandas()
    assert summary.raw_rows == pq.read_metadata(finished.raw_path).num_rows
    assert (summary.clean_rows, summary.customers) == (
        customers_pdf.total_visits.sum(),
        len(customers_pdf),
    )
    assert summary.churn_rate == pytest.approx(customers_pdf.churned.mean())
    assert (
        summary.high_value_customers == (customers_pdf.ltv_tier == "High value").sum()
    )
    assert 0 < summary.demand_mae <= summary.demand_rmse and 0 <= summary.churn_auc <= 1


def test_resuming_completed_run_is_noop(finished):
    release_ids_before = get_latest_release_ids(finished.workspace)
    replace(finished, resume=True).run()
    assert get_latest_release_ids(finished.workspace) == release_ids_before


def test_rerunning_evaluation_updates_only_evaluation_release(finished):
    workspace = finished.workspace
    upstream_ids = get_latest_release_ids(workspace, STAGES[:-1])
    previous_release = workspace.latest(evaluation.EVALUATION)
    new_release = evaluation.evaluate(
        workspace, built_from=previous_release.notes["built_from"]
    )
    assert (
        new_release.id != previous_release.id
        and get_latest_release_ids(workspace, STAGES[:-1]) == upstream_ids
    )
    assert evaluation.summarize_evaluation(new_release).first() == pytest.approx(
        evaluation.summarize_evaluation(previous_release).first()
    )


def test_insight_reads_stored_top_risks(finished):
    workspace = finished.workspace
    insight = dashboard.build_insight_from_stored_tables(
        workspace, workspace.latest(preparation.CLEAN).read("visits")
    ).first()
    top_risks_pdf = workspace.latest(evaluation.EVALUATION).read("top_risks").toPandas()
    assert len(top_risks_pdf) == 10 and insight.spend_at_risk == pytest.approx(
        top_risks_pdf.total_spend.sum()
    )


def test_evaluation_reports_missing_upstream_output(finished, workspace):
    with pytest.raises(MissingOutputError, match="features"):
        evaluation.evaluate(workspace)
    with pytest.raises(MissingOutputError, match="demand_model"):
        evaluation.evaluate(finished.workspace, models=workspace)


def test_interrupted_run_resumes_and_rebuilds_when_input_changes(
    workspace, small_dir, tmp_path
):
    raw_path = shutil.copyfile(
        table_path(small_dir, "raw_visits"), str(tmp_path / "raw.parquet")
    )
    with pytest.raises(StageFailedError, match="stage 'features'"):
        Workflow(
            interrupt_after_writes(workspace, "demand_series"), raw_path
        ).build_tables()
    clean_release = workspace.latest("clean")
    assert workspace.find("features") is None and workspace.find("segments") is None

    _, segments_release = Workflow(workspace, raw_path, resume=True).build_tables()
    assert workspace.latest("clean").id == clean_release.id

    pq.write_table(pq.read_table(raw_path).slice(0, 100), raw_path)
    _, rebuilt_release = Workflow(workspace, raw_path, resume=True).build_tables()
    assert rebuilt_release.rows_written("segments") < segments_release.rows_written(
        "segments"
    )


def test_segmentation_runs_concurrently_with_training_and_propagates_failure(
    workspace, small_dir, monkeypatch
):
    start_barrier = Barrier(3, timeout=60)

    def fail(*_):
        start_barrier.wait()
        raise InterruptedError("on purpose")

    monkeypatch.setattr(preparation, "segment", fail)
    monkeypatch.setattr(training, "train_demand", lambda *_: start_barrier.wait())
    monkeypatch.setattr(training, "train_churn", lambda *_: start_barrier.wait())
    with pytest.raises(StageFailedError, match="stage 'segments' failed: on purpose"):
        Workflow(workspace, table_path(small_dir, "raw_visits")).run()
    assert workspace.find(evaluation.EVALUATION) is None


def test_error_reports_first_failed_stage(workspace, tmp_path):
    (tmp_path / "raw.csv").write_text("Date,Customer_ID\n1/1/2024,A\n")
    with pytest.raises(
        StageFailedError, match="stage 'features'.*service_cost"
    ) as exc_info:
        Workflow(workspace, str(tmp_path / "raw.csv")).run()
    assert (
        isinstance(exc_info.value.__cause__, SchemaError)
        and workspace.find("segments") is None
    )


def test_dashboard_tables_match_sql_after_interrupted_refresh(
    spark, awkward_dir, workspace
):
    visits_df = inputs.visits(spark, awkward_dir)
    model = inputs.load_pretrained_trees(spark, awkward_dir)
    dashboard.refresh_dashboard(workspace, visits_df, model)
    with pytest.raises(InterruptedError):
        dashboard.refresh_dashboard(
            interrupt_after_writes(workspace, "monthly_volume"),
            visits_df.limit(5),
            model,
        )
    release = workspace.latest(dashboard.DASHBOARD)
    reference_sql = {
        **vars(churn_sql),
        **vars(customers_sql),
        **vars(reports_sql),
        "INSIGHT_SUMMARY": reports_sql.INSIGHT_FIGURES,
    }
    assert (
        len(collect_sorted_tuples(dashboard.describe_pages(release)))
        == len(release.tables)
        == 12
    )
    for name in release.tables:
        assert_matches_sql(
            release.read(name).drop("summary_text"),
            awkward_dir,
            reference_sql[name.upper()],
        )


def test_backfill_overwrites_only_snapshots_for_its_dates(spark, workspace):
    preparation.backfill_snapshots(
        workspace,
        create_visits_df(
            spark, make_visit("A", "2024-01-05"), make_visit("A", "2024-07-01")
        ),
    )
    later_visits_df = create_visits_df(
        spark, make_visit("B", "2024-05-01"), make_visit("B", "2024-09-30")
    )
    snapshots_df = preparation.backfill_snapshots(workspace, later_visits_df).read(
        "snapshots"
    )
    assert collect_sorted_tuples(
        snapshots_df.selectExpr("string(snapshot_date)", "customer_id")
    ) == [
        ("2024-03-31", "A"),
        ("2024-06-30", "B"),
        ("2024-09-30", "B"),
    ]


def test_insight_metrics_match_sql(spark, data_dir):
    assert_matches_sql(
        reports.insight_summary(spark, data_dir).drop("summary_text"),
        data_dir,
        reports_sql.INSIGHT_FIGURES,
    )


@pytest.mark.works_without_rows
def test_stored_insight_mentions_churn_only_when_top_risks_exist(spark, data_dir):
    insights_df = reports.insight_from_stored_tables(spark, data_dir)
    assert_matches_sql(
        insights_df.drop("summary_text"), data_dir, reports_sql.STORED_INSIGHT_FIGURES
    )
    assert all(
        ("likely to leave" in row.summary_text) == (row.listed_customers > 0)
        for row in insights_df.collect()
    )
