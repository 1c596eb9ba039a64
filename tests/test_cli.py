import logging
import re
import shutil

import pytest

from servicebay.cli import main
from servicebay.sources.tables import table_path
from tests.support import collect_sorted_tuples, create_visits_df
from tests.test_refresh import card, create_change_feed


@pytest.fixture
def run(workspace, capsys):
    def run_command(*args):
        exit_code = main([*args, "--workspace", workspace.root])
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    yield run_command
    logging.getLogger("servicebay").setLevel(logging.NOTSET)


def test_stages_run_individually(run, small_dir, tmp_path, caplog):
    assert run("clean", "--raw", table_path(small_dir, "raw_visits"))[0] == 0
    assert "31 columns" in caplog.text
    assert "customer_features" in run("features")[1]
    assert run("segment")[0] == 0 and "top_revenue_share" in caplog.text
    assert "revenue_share_pct" in run("summarize-segments")[1]
    assert "% of revenue.|" in run("insight")[1]
    assert run("score", "--trees", table_path(small_dir, "churn_trees"))[0] == 0
    assert "risk_tier" in run("show", "--table", "customer_scores")[1]
    assert (
        run("export", "--table", "segments/segments", "--to", str(tmp_path / "csv"))[0]
        == 0
    )
    assert (
        next((tmp_path / "csv").glob("*.csv"))
        .read_text()
        .startswith("customer_id,total_visits,")
    )


def test_uploads_are_ingested_and_then_cleaned(run, tmp_path):
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "a.csv").write_text(
        "Customer ID,Date,Service Cost,Bay\nA,3/4/2024,30k,7\n"
    )
    assert (
        run("ingest", "--uploads", str(tmp_path / "uploads"))[0] == run("clean")[0] == 0
    )
    assert "2024-04-03" in run("show", "--table", "clean/visits")[1]
    assert (
        run("export", "--table", "clean/visits", "--to", str(tmp_path / "csv"))[0] == 0
    )
    assert any(
        '""name"":""Bay""' in part_file.read_text()
        for part_file in (tmp_path / "csv").glob("*.csv")
    )


def test_applied_changes_propagate_to_downstream_stages(
    run, workspace, tmp_path, small_dir
):
    spark = workspace.spark
    trees_args = ("--trees", table_path(small_dir, "churn_trees"))
    visits = [
        card(n, customer_id, n, service_cost=100.0 * n)
        for n, customer_id in enumerate("ABC", start=1)
    ]
    create_visits_df(spark, *visits).write.parquet(str(tmp_path / "raw"))
    create_change_feed(spark, 3).write.parquet(str(tmp_path / "changes"))
    assert run("clean", "--raw", str(tmp_path / "raw"))[0] == run("features")[0] == 0
    assert (
        run("apply-changes", "--changes", str(tmp_path / "changes"))[0]
        == run("segment")[0]
        == 0
    )
    assert collect_sorted_tuples(
        workspace.latest("segments").read("segments"), "customer_id"
    ) == [("A",), ("B",)]
    assert "billed 300 " in run("insight")[1]
    assert (
        run("refresh-dashboard", *trees_args)[0]
        == run("churn-page", *trees_args)[0]
        == 0
    )
    assert collect_sorted_tuples(
        workspace.latest("dashboard").read("overview_kpis"), "total_services"
    ) == [(2,)]
    assert run("expired", "--of", "segments")[1].count("/segments/000000001-") == 1
    assert (
        run("clean", "--raw", str(tmp_path / "raw"))[0] == 0
        and "billed 600 " in run("insight")[1]
    )


def test_stream_processes_files_in_landing_directory(run, small_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copyfile(
        table_path(small_dir, "visit_history"), tmp_path / "landing" / "first.parquet"
    )
    assert (
        run(
            "stream",
            "--job",
            "monthly-overview",
            "--landing",
            str(tmp_path / "landing"),
        )[0]
        == 0
    )
    output = run(
        "show",
        "--table",
        "monthly_overview_stream/monthly_overview",
        "--order-by",
        "month_start",
    )[1]
    months = re.findall(r"\d{4}-\d\d-01", output)
    assert months and months == sorted(months)


def test_error_names_missing_upstream_stage(run):
    exit_code, output = run("evaluate")
    assert exit_code == 1 and "'features'" in output


def test_queries_are_listed_and_run_by_name(run, small_dir, capsys):
    assert main(["queries"]) == 0 and "monthly_volume: Count" in capsys.readouterr().out
    assert (
        "unique_customers"
        in run("query", "--name", "overview_kpis", "--data", small_dir)[1]
    )
