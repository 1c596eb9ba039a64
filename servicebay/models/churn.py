"""Churn classifiers: features, training, cross-validation, and a variant without label leakage.

The standard label marks a long time since the last visit, and ``tenure_days`` ends on that same visit, so it partly
leaks the label. ``forward_examples`` avoids this by taking the features and the label from separate periods.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, desc_nulls_last, lit

from servicebay.models.boosting import BoostingParams, training_rows
from servicebay.models.histograms import fit_by_histograms, should_use_histograms
from servicebay.operators import metrics
from servicebay.operators.customers import (
    CHURN_SPAN_FRACTION,
    customer_features,
    get_visit_date_range,
)
from servicebay.operators.relational import build_label_grid
from servicebay.operators.splits import SEED, with_folds
from servicebay.schema import present_columns
from servicebay.session import run_in_parallel
from servicebay.sources.scratch import materialize

# Input features of the churn models, in order.
CHURN_INPUTS = (
    "total_visits",
    "avg_service_cost",
    "total_spend",
    "avg_rating",
    "avg_wait_time",
    "avg_parts_cost",
    "avg_labour_cost",
    "tenure_days",
    "return_visit_rate",
    "has_insurance",
    "used_promo",
)
FORWARD_INPUTS = (*CHURN_INPUTS, "days_since_last_visit")

CHURN_BOOSTING = BoostingParams(trees=200, max_depth=5)

# Tuning fits ten models, so each uses fewer trees and a higher learning rate.
TUNING_BOOSTING = BoostingParams(trees=12, max_depth=5, learning_rate=0.3)
TUNING_DEPTHS = (3, 5, 7)
TUNING_FOLDS = 3


def churn_examples(features: DataFrame) -> DataFrame:
    """Select each customer's label and the available churn features, filling missing feature values with 0."""
    inputs = present_columns(features, CHURN_INPUTS)
    return features.select("customer_id", *inputs, "churned").fillna(0, inputs)


def forward_examples(visits: DataFrame) -> DataFrame:
    """Build features from visits up to ``cutoff_date``, labelling customers with no later visit as ``stayed_away``."""
    first, last = get_visit_date_range(visits).first()
    cutoff = lit(
        last and last - timedelta(int((last - first).days * CHURN_SPAN_FRACTION))
    ).cast("date")
    retained_customers = (
        visits.filter(col("visit_date") > cutoff).select("customer_id").distinct()
    )
    return (
        customer_features(visits.filter(col("visit_date") <= cutoff))
        .join(
            retained_customers.withColumn("stayed_away", lit(0)), "customer_id", "left"
        )
        .select(
            "customer_id", cutoff.alias("cutoff_date"), *FORWARD_INPUTS, "stayed_away"
        )
        .fillna({"stayed_away": 1, **dict.fromkeys(FORWARD_INPUTS, 0)})
    )


def boosted_classifier(boosting: BoostingParams = CHURN_BOOSTING) -> GBTClassifier:
    """Create a gradient-boosted tree classifier for the ``churned`` label."""
    return GBTClassifier(labelCol="churned", **boosting.parameters())


def forward_classifier() -> RandomForestClassifier:
    """Create a random forest for the ``stayed_away`` label. Its trees train together, in one data pass per level."""
    return RandomForestClassifier(
        labelCol="stayed_away",
        numTrees=40,
        maxDepth=7,
        minInstancesPerNode=20,
        seed=SEED,
    )


def fit_classifier(
    classifier: Estimator, examples: DataFrame, inputs: Sequence[str]
) -> PipelineModel:
    """Fit a classifier. The first stage of the returned pipeline holds the ordered input columns."""
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    train = training_rows(
        assembler.transform(examples), ["customer_id"], classifier.getLabelCol()
    )
    model = (
        fit_by_histograms(classifier, train)
        if should_use_histograms(classifier, train)
        else classifier.fit(train)
    )
    return PipelineModel([assembler, model])


def with_probability(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``churn_probability`` predicted by a fitted classifier."""
    probability = vector_to_array("probability")[1].alias("churn_probability")
    return model.transform(examples).select(*examples.columns, probability)


def compare_depths(
    examples: DataFrame,
    depths: Sequence[int] = TUNING_DEPTHS,
    num_folds: int = TUNING_FOLDS,
    boosting: BoostingParams = TUNING_BOOSTING,
) -> DataFrame:
    """Cross-validate each tree depth and return per-fold and mean AUC, with the best depth flagged as ``chosen``."""
    spark = examples.sparkSession
    inputs = present_columns(examples, CHURN_INPUTS)
    trial_key = ["max_depth", "fold"]
    folds_df = with_folds(examples, "churned", num_folds)

    def score_fold(depth: int, fold: int) -> DataFrame:
        held_out = folds_df.filter(col("fold") == fold).withColumn(
            "max_depth", lit(depth)
        )
        classifier = boosted_classifier(replace(boosting, max_depth=depth))
        return with_probability(
            held_out,
            fit_classifier(classifier, folds_df.filter(col("fold") != fold), inputs),
        )

    fold_numbers = range(1, num_folds + 1)
    scores = run_in_parallel(
        spark,
        *(partial(score_fold, depth, fold) for depth in depths for fold in fold_numbers)
    )
    fold_auc = metrics.roc_auc(
        metrics.threshold_sweep(
            reduce(DataFrame.unionByName, scores), "churned", trial_key
        ),
        trial_key,
    )
    trials = materialize(
        build_label_grid(spark, max_depth=depths, fold=fold_numbers)
        .join(fold_auc, trial_key, "left")
        .fillna(0, ["positives", "negatives"])
        .selectExpr(
            *trial_key,
            "positives + negatives AS customers",
            "positives AS churners",
            "auc"
        )
    )
    mean_auc = trials.groupBy("max_depth").agg(avg("auc").alias("mean_auc"))
    best_depth = mean_auc.orderBy(desc_nulls_last("mean_auc"), "max_depth").first()[
        "max_depth"
    ]
    return trials.join(mean_auc, "max_depth").withColumn(
        "chosen", col("max_depth") == best_depth
    )
