"""Test every metric of the end-to-end queries against DuckDB and pandas reference values, using small models."""

import math

import pytest

from servicebay.models.boosting import BoostingParams
from servicebay.models.churn import with_probability
from servicebay.plans import training
from servicebay.queries import churn, demand, inputs, runs
from servicebay.queries.cleaning_sql import CLEAN_VISITS
from servicebay.queries.customers_sql import SEGMENT_SUMMARY
from servicebay.queries.inputs_sql import (
    FEATURES,
    customer_features_sql,
    customer_segments_sql,
    demand_series_sql,
)
from servicebay.schema import RAW_VISIT_SCHEMA
from servicebay.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    rmse,
    run_sql,
    collect_sorted_tuples,
    make_visit,
    create_visits_df,
)
from tests.test_histograms import force_histogram_training

FAST_BOOSTING_CONFIG = BoostingParams(6, max_depth=4, learning_rate=0.3)


def compute_demand_metrics(series_pdf, model_release):
    split_date = sorted(series_pdf.visit_date)[round(0.8 * (len(series_pdf) - 1))]
    predictions_pdf = (
        model_release.read("predictions").toPandas().drop(columns="service_count")
    )
    test_pdf = series_pdf[series_pdf.visit_date > split_date].merge(
        predictions_pdf, how="left"
    )
    actual = test_pdf.service_count
    predicted = test_pdf.predicted.clip(lower=0)
    assert predicted.notna().all()
    return {
        "split_date": split_date,
        "demand_test_rows": len(test_pdf),
        "demand_rmse": rmse(actual, predicted),
        "demand_mae": (actual - predicted).abs().mean(),
        "baseline_mae": (actual - math.floor(actual.mean())).abs().mean(),
        "mean_baseline_mae": (actual - actual.mean()).abs().mean(),
    }


def with_scores(customers_pdf, model_release):
    return customers_pdf.merge(
        model_release.read("scores")
        .select("customer_id", "is_test", "churn_probability")
        .toPandas()
    )


def assert_metrics_match(row, expected):
    assert_same_rows([row], [[expected[name] for name in row.asDict()]])


def test_full_run(spark, large_dir, workspace):
    def query_clean_visits(sql):
        return run_sql(
            large_dir, f"WITH clean AS ({CLEAN_VISITS}) SELECT * FROM {sql}"
        ).to_pandas()

    (row,) = runs.full_run(
        spark,
        large_dir,
        workspace.root,
        demand_boosting=FAST_BOOSTING_CONFIG,
        churn_boosting=FAST_BOOSTING_CONFIG,
    ).collect()
    series_pdf = query_clean_visits(demand_series_sql("clean"))
    segments_pdf = query_clean_visits(
        customer_segments_sql(customer_features_sql("clean"))
    )
    test_pdf = with_scores(segments_pdf, workspace.latest(training.CHURN_MODEL)).query(
        "is_test"
    )
    top_quintile_pdf = segments_pdf.sort_values(
        ["ltv_score", "customer_id"], ascending=[False, True]
    ).head(len(segments_pdf) // 5)
    expected = compute_demand_metrics(
        series_pdf, workspace.latest(training.DEMAND_MODEL)
    ) | {
        "raw_rows": len(run_sql(large_dir, "SELECT visit_id FROM raw_visits")),
        "clean_rows": segments_pdf.total_visits.sum(),
        "demand_rows": len(series_pdf),
        "customers": len(segments_pdf),
        "churn_rate": segments_pdf.churned.mean(),
        "high_value_customers": (segments_pdf.ltv_tier == "High value").sum(),
        "top_revenue_share": top_quintile_pdf.total_spend.sum()
        / segments_pdf.total_spend.sum(),
        "churn_auc": pairwise_auc(test_pdf.churned, test_pdf.churn_probability),
    }
    assert_metrics_match(row, expected)
    assert len(test_pdf) == math.ceil(len(segments_pdf) / 5)
    assert row.demand_mae < row.mean_baseline_mae and row.churn_auc >= 0.65


def test_full_run_fits_churn_model_with_histogram_training(
    spark, workspace, tmp_path, monkeypatch
):
    column_exprs = dict.fromkeys(RAW_VISIT_SCHEMA.names, "string(NULL)") | {
        "visit_id": "id",
        "customer_id": "concat('C', id % 500)",
        "visit_date": "string(date'2024-01-01' + int(id % 500 % 100 * (id div 500)))",
        "service_type": "'oil change'",
        "service_cost": "string(id % 37)",
    }
    raw_df = spark.range(1000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    raw_df.write.parquet(str(tmp_path / "raw_visits.parquet"))
    force_histogram_training(monkeypatch)
    row = runs.full_run(
        spark,
        str(tmp_path),
        workspace.root,
        demand_boosting=FAST_BOOSTING_CONFIG,
        churn_boosting=FAST_BOOSTING_CONFIG,
    ).first()
    assert row.customers == 500 and row.churn_auc > 0.95

    model_release = workspace.latest(training.CHURN_MODEL)
    assert [tree[0].cover for tree in training.load_trees(model_release).trees] == [
        400
    ] * FAST_BOOSTING_CONFIG.trees
    scores_df = model_release.read("scores").withColumnRenamed(
        "churn_probability", "from_trees"
    )
    comparison_df = with_probability(scores_df, training.load_pipeline(model_release))
    assert (
        comparison_df.where("abs(from_trees - churn_probability) < 1e-12").count()
        == 500
    )


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    """Train both models on the stored visits; return the output directory, demand release and scored customers."""
    output_dir = str(tmp_path_factory.mktemp("trained"))
    model_workspace = inputs.model_workspace(spark, small_dir, output_dir)
    demand_release = training.train_demand(
        model_workspace, demand.demand_series(spark, small_dir), FAST_BOOSTING_CONFIG
    )
    churn_release = training.train_churn(
        model_workspace, inputs.features(spark, small_dir), FAST_BOOSTING_CONFIG
    )
    return (
        output_dir,
        demand_release,
        with_scores(run_sql(small_dir, f"FROM {FEATURES}").to_pandas(), churn_release),
    )


def test_evaluation_run(spark, small_dir, trained):
    output_dir, demand_release, customers_pdf = trained
    tiers_pdf = run_sql(small_dir, SEGMENT_SUMMARY).to_pandas().set_index("ltv_tier")
    expected = compute_demand_metrics(
        run_sql(small_dir, f"FROM {demand_series_sql('visit_history')}").to_pandas(),
        demand_release,
    ) | {
        "customers": len(customers_pdf),
        "churners": customers_pdf.churned.sum(),
        "churn_auc": pairwise_auc(
            customers_pdf.churned, customers_pdf.churn_probability
        ),
        "top_risk_rows": 10,
        "high_value_share_pct": tiers_pdf.revenue_share_pct["High value"],
    }
    assert_metrics_match(
        runs.evaluation_run(spark, small_dir, output_dir).first(), expected
    )


def test_trained_churn_page(spark, small_dir, trained):
    output_dir, _, customers_pdf = trained
    customers_pdf = customers_pdf.sort_values(
        ["churn_probability", "customer_id"], ascending=[False, True]
    )
    tiers = [
        "High risk" if p > 0.7 else "Medium risk" if p > 0.4 else "Low risk"
        for p in customers_pdf.churn_probability
    ]
    page_df = churn.trained_churn_page(spark, small_dir, output_dir)
    details = (
        customers_pdf[page_df.columns[:7]]
        .astype(object)
        .where(customers_pdf.notna(), None)
        .to_numpy()
    )
    ranks = [*range(1, 16), *[None] * (len(tiers) - 15)]
    expected = [
        (*row, tier, tiers.count(tier), rank)
        for row, tier, rank in zip(details, tiers, ranks, strict=True)
    ]
    assert_same_rows(page_df.collect(), expected)
    release = Workspace(spark, output_dir).latest("churn_page")
    assert (
        release.rows_written("risk_tier_counts"),
        release.rows_written("top_churn_risks"),
    ) == (3, 15)


def test_single_day_backtest_has_no_test_rows(spark, tmp_path):
    single_day_df = create_visits_df(
        spark, make_visit("A", "2024-01-01", service_type="oil")
    )
    single_day_df.write.parquet(str(tmp_path / "visit_history.parquet"))
    assert collect_sorted_tuples(
        demand.backtest_demand_model(spark, str(tmp_path))
    ) == [(None, 0, None, None, None, None, None)]
