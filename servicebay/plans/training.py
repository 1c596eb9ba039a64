"""Jobs that train a model and publish it with its feature list and holdout results."""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from servicebay.models import churn
from servicebay.models.attribution import attribution_summary, attributions
from servicebay.models.boosting import BoostingParams
from servicebay.models.demand import (
    DEMAND_BOOSTING,
    demand_inputs,
    fit_demand_model,
    predict_demand,
)
from servicebay.models.seasonal import SeasonalModel
from servicebay.models.trees import TreeModel, load_gbt_trees, with_churn_scores
from servicebay.operators import metrics
from servicebay.operators.demand import BY_WORKSHOP_AND_SERVICE, split_by_time
from servicebay.operators.splits import with_holdout_split
from servicebay.schema import present_columns
from servicebay.session import run_in_parallel
from servicebay.sources import filesystem
from servicebay.sources.workspace import Release, Workspace

DEMAND_MODEL = "demand_model"
WORKSHOP_DEMAND_MODEL = "workshop_demand_model"
CHURN_MODEL = "churn_model"
TUNED_CHURN_MODEL = "tuned_churn_model"
FORWARD_CHURN_MODEL = "forward_churn_model"


def _save_model(
    release: Release, model: PipelineModel, feature_cols: Sequence[str]
) -> None:
    model.save(release.path("model"))
    release.notes["inputs"] = list(feature_cols)


def _save_boosted_classifier(
    release: Release, model: PipelineModel, feature_cols: list[str]
) -> None:
    _save_model(release, model, feature_cols)
    spark = release.workspace.spark
    stages_dir = filesystem.join(release.path("model"), "stages")
    classifier_path = filesystem.join(
        stages_dir, filesystem.list_names(spark, stages_dir)[-1]
    )
    release.write("trees", load_gbt_trees(spark, classifier_path, feature_cols))


def load_pipeline(release: Release) -> PipelineModel:
    """Load the MLlib model saved by a training job."""
    return PipelineModel.load(release.path("model"))


def load_trees(release: Release) -> TreeModel:
    """Load the boosted churn model saved by ``train_churn`` or ``tune_churn`` for scoring and feature attribution."""
    return TreeModel.from_table(release.read("trees"))


def load_seasonal_model(release: Release) -> SeasonalModel:
    """Load the model saved by ``train_workshop_demand``."""
    return SeasonalModel(
        release.read("levels"), release.notes["factors"], release.notes["weights"]
    )


def train_demand(
    workspace: Workspace,
    series: DataFrame,
    boosting: BoostingParams = DEMAND_BOOSTING,
    built_from: str | None = None,
) -> Release:
    """Train on a time-based split of a stored series; publish the holdout ``predictions`` and their ``errors``."""
    last_training_day, train_df, test_df = split_by_time(series)
    model = fit_demand_model(train_df, boosting)
    metadata = {
        "built_from": built_from,
        "settings": asdict(boosting),
        "split_date": last_training_day,
    }
    with workspace.publish(DEMAND_MODEL, **metadata) as release:
        _save_model(release, model, demand_inputs(model))
        predictions = release.write("predictions", predict_demand(model, test_df))
        errors = metrics.compute_forecast_errors(predictions, "service_count")
        release.report("errors", errors.select("forecasts", "rmse", "mae"))
    return release


def train_workshop_demand(workspace: Workspace, series: DataFrame) -> Release:
    """Train one seasonal model for all workshops; publish the holdout ``predictions`` and per-workshop ``errors``."""
    last_training_day, train_df, test_df = split_by_time(series)
    model = SeasonalModel.fit(train_df, BY_WORKSHOP_AND_SERVICE)
    metadata = {
        "factors": model.factors,
        "weights": model.weights,
        "split_date": last_training_day,
    }
    with workspace.publish(WORKSHOP_DEMAND_MODEL, **metadata) as release:
        predictions = model.predict(test_df).select(
            *BY_WORKSHOP_AND_SERVICE, "visit_date", "service_count", "predicted"
        )
        release.write_all(levels=model.levels, predictions=predictions)
        errors = metrics.compute_forecast_errors(
            release.read("predictions"), "service_count", ["workshop_location"]
        )
        release.write("errors", errors)
    return release


def _report_auc(release: Release, holdout: DataFrame, label_col: str) -> None:
    release.report(
        "hold_out_auc", metrics.roc_auc(metrics.threshold_sweep(holdout, label_col))
    )


def train_churn(
    workspace: Workspace,
    features: DataFrame,
    boosting: BoostingParams = churn.CHURN_BOOSTING,
    built_from: str | None = None,
) -> Release:
    """Train on 80% of customers; publish ``scores`` for all customers and reports on the holdout set."""
    feature_cols = present_columns(features, churn.CHURN_INPUTS)
    examples = with_holdout_split(churn.churn_examples(features), "churned")
    model = churn.fit_classifier(
        churn.boosted_classifier(boosting),
        examples.filter(~col("is_test")),
        feature_cols,
    )
    with workspace.publish(
        CHURN_MODEL, built_from=built_from, settings=asdict(boosting)
    ) as release:
        _save_boosted_classifier(release, model, feature_cols)
        trees = load_trees(release)
        holdout = release.write("scores", with_churn_scores(examples, trees)).filter(
            "is_test"
        )
        confusion_counts = metrics.confusion_counts(holdout, "churned")
        attributions_df = attributions(holdout, trees, feature_cols)
        run_in_parallel(
            workspace.spark,
            lambda: _report_auc(release, holdout, "churned"),
            lambda: release.report(
                "classification_report", metrics.classification_report(confusion_counts)
            ),
            lambda: release.write(
                "attribution_summary",
                attribution_summary(attributions_df, feature_cols),
            ),
        )
    return release


def tune_churn(
    workspace: Workspace,
    features: DataFrame,
    boosting: BoostingParams = churn.TUNING_BOOSTING,
) -> Release:
    """Publish the cross-validation ``trials`` and a model refitted on all customers with the best ``max_depth``."""
    feature_cols = present_columns(features, churn.CHURN_INPUTS)
    examples = churn.churn_examples(features)
    with workspace.publish(TUNED_CHURN_MODEL) as release:
        trials = release.write(
            "trials", churn.compare_depths(examples, boosting=boosting)
        )
        best_params = replace(
            boosting, max_depth=trials.filter("chosen").first()["max_depth"]
        )
        release.notes["settings"] = asdict(best_params)
        model = churn.fit_classifier(
            churn.boosted_classifier(best_params), examples, feature_cols
        )
        _save_boosted_classifier(release, model, feature_cols)
    return release


def train_forward_churn(workspace: Workspace, visits: DataFrame) -> Release:
    """Train a model to predict future churn from point-in-time features; publish ``scores`` for all customers."""
    examples = with_holdout_split(churn.forward_examples(visits), "stayed_away")
    model = churn.fit_classifier(
        churn.forward_classifier(),
        examples.filter(~col("is_test")),
        churn.FORWARD_INPUTS,
    )
    with workspace.publish(FORWARD_CHURN_MODEL) as release:
        _save_model(release, model, churn.FORWARD_INPUTS)
        # Score with the reloaded model: a newly fitted forest holds a training summary that cannot be serialized to tasks.
        scores = churn.with_probability(examples, load_pipeline(release)).drop(
            *churn.FORWARD_INPUTS
        )
        _report_auc(
            release, release.write("scores", scores).filter("is_test"), "stayed_away"
        )
    return release
