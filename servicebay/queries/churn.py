"""Queries that train, evaluate, apply and explain churn models."""

from pyspark.sql import DataFrame, SparkSession

from servicebay.models import attribution
from servicebay.models.churn import CHURN_INPUTS, churn_examples
from servicebay.models.odds import odds_weights
from servicebay.models.trees import SCORE_COLUMNS, with_churn_scores
from servicebay.operators import cleaning, risk
from servicebay.operators.customers import (
    PROFILE_SOURCE_COLUMNS,
    customer_features,
    customer_profiles,
    get_primary_workshops,
)
from servicebay.operators.drift import compute_input_drift
from servicebay.operators.segments import with_value_tiers
from servicebay.operators.splits import with_holdout_split
from servicebay.plans import dashboard, evaluation, training
from servicebay.queries import inputs
from servicebay.sources.scratch import materialize
from servicebay.sources.tables import read_table
from servicebay.sources.workspace import Release, Workspace


def _get_or_train_model(
    spark: SparkSession, data_dir: str, output: str | None
) -> Release:
    """Return the saved churn model release for the visit history, training a model if none exists."""
    model_workspace = inputs.model_workspace(spark, data_dir, output)
    return model_workspace.find(training.CHURN_MODEL) or training.train_churn(
        model_workspace, inputs.features(spark, data_dir)
    )


def _scored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_churn_scores(
        customer_profiles(inputs.visits(spark, data_dir)),
        inputs.load_pretrained_trees(spark, data_dir),
    )


def _raw_export_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_features(
        cleaning.clean_visits(
            read_table(spark, data_dir, "raw_visits").select(*PROFILE_SOURCE_COLUMNS)
        )
    )


def churn_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's churn features and label, with a stratified 20% holdout split."""
    return with_holdout_split(
        churn_examples(inputs.features(spark, data_dir)), "churned"
    )


def train_churn_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the churn model, and score every customer with it."""
    release = training.train_churn(
        inputs.model_workspace(spark, data_dir, output),
        inputs.features(spark, data_dir),
    )
    return release.read("scores").select(
        "customer_id", "churned", "is_test", "churn_probability", "predicted_class"
    )


def evaluate_churn_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the trained churn model on the full and holdout sets, and list the highest-risk customers."""
    model_release = _get_or_train_model(spark, data_dir, output)
    release = evaluation.evaluate_churn(
        Workspace.at(spark, output), inputs.features(spark, data_dir), model_release
    )
    return release.read("churn_quality")


def explain_trained_churn_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute per-customer feature attributions for the trained churn model."""
    model_release = _get_or_train_model(spark, data_dir, output)
    release = evaluation.explain_churn(
        Workspace.at(spark, output), inputs.features(spark, data_dir), model_release
    )
    return release.read("attributions")


def score_new_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw export and score its customers with the model trained on the visit history."""
    model = training.load_trees(_get_or_train_model(spark, data_dir, output))
    scored_df = with_churn_scores(_raw_export_features(spark, data_dir), model)
    published_df = Workspace.at(spark, output).publish_table("export_scores", scored_df)
    return published_df.select(
        "customer_id",
        "total_visits",
        "total_spend",
        "churned",
        "churn_probability",
        "risk_tier",
    )


def churn_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each churn feature between the visit history and the raw export."""
    return compute_input_drift(
        customer_profiles(inputs.visits(spark, data_dir)),
        _raw_export_features(spark, data_dir),
        CHURN_INPUTS,
    )


def trained_churn_page(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the churn page using the trained model: risk tiers, tier counts and the 15 highest-risk customers."""
    workspace = Workspace.at(spark, output)
    model = training.load_trees(_get_or_train_model(spark, data_dir, output))
    features_df = workspace.publish_table(
        "customer_features", inputs.features(spark, data_dir)
    )
    return dashboard.describe_churn_page(
        dashboard.publish_churn_page(workspace, features_df, model)
    )


def tune_churn_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the churn model's tree depth by cross-validation, and save the best model."""
    features_df = materialize(inputs.features(spark, data_dir))
    return training.tune_churn(Workspace.at(spark, output), features_df).read("trials")


def forward_churn_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict future churn using only features computed before the label window."""
    return training.train_forward_churn(
        Workspace.at(spark, output), inputs.visits(spark, data_dir)
    ).read("scores")


def churn_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression baseline and return the coefficient of each standardised feature."""
    return odds_weights(materialize(churn_examples(inputs.features(spark, data_dir))))


def score_saved_churn_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every customer's churn score and risk tier using the pretrained model."""
    scores_df = _scored_profiles(spark, data_dir).select("customer_id", *SCORE_COLUMNS)
    return Workspace.at(spark, output).publish_table("customer_scores", scores_df)


def top_churn_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 customers most likely to churn according to the pretrained model."""
    return risk.top_risk_table(
        with_churn_scores(
            inputs.features(spark, data_dir),
            inputs.load_pretrained_trees(spark, data_dir),
        )
    )


def top_risk_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the pretrained model's 10 highest-risk customers as CSV for the outreach team."""
    top_risks_df = risk.top_risk_list(_scored_profiles(spark, data_dir))
    return Workspace.at(spark, output).publish_table(
        "top_risks", top_risks_df, csv=True
    )


def customer_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per risk tier using the pretrained model, including empty tiers."""
    return risk.risk_tier_counts(_scored_profiles(spark, data_dir))


def workshop_outreach_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workshop's 10 customers most likely to churn according to the pretrained model."""
    visits_df = inputs.visits(spark, data_dir)
    scored_df = with_churn_scores(
        customer_features(visits_df), inputs.load_pretrained_trees(spark, data_dir)
    )
    return risk.outreach_lists(scored_df, get_primary_workshops(visits_df))


def value_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate value tiers and risk tiers to show where high-value customers are at risk."""
    scored_df = _scored_profiles(spark, data_dir).select(
        "customer_id", "total_visits", "total_spend", *SCORE_COLUMNS
    )
    return risk.value_risk_matrix(with_value_tiers(materialize(scored_df)))


def churn_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-customer feature attributions for the pretrained model."""
    profiles_df = customer_profiles(inputs.visits(spark, data_dir))
    return attribution.attributions(
        profiles_df, inputs.load_pretrained_trees(spark, data_dir), CHURN_INPUTS
    )


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pretrained model's features by attribution magnitude."""
    return attribution.attribution_summary(
        churn_attributions(spark, data_dir), CHURN_INPUTS
    )


def attribution_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how the pretrained model's attributions vary from low to high values of each feature."""
    return attribution.attribution_by_value(churn_attributions(spark, data_dir))
