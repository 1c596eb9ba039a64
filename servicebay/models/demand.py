"""Daily demand regression using gradient-boosted trees on calendar, lag and service type features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from servicebay.functions.calendar import CALENDAR_FEATURES
from servicebay.models.boosting import (
    BoostingParams,
    NoTrainingDataError,
    training_rows,
)

DEMAND_INPUTS = (*CALENDAR_FEATURES, "lag_1", "rolling_7")
DEMAND_BOOSTING = BoostingParams(trees=300, max_depth=6)


def _with_indicator_name(series: DataFrame) -> DataFrame:
    return series.withColumn("indicator", concat(lit("svc_"), "service_type"))


def fit_demand_model(
    series: DataFrame, boosting: BoostingParams = DEMAND_BOOSTING
) -> PipelineModel:
    """Fit a model to predict ``service_count`` from the given rows of a demand series."""
    if series.isEmpty():
        raise NoTrainingDataError("the demand series has no rows to train on")
    with_indicator = _with_indicator_name(series)
    preprocessor = Pipeline(
        stages=[
            StringIndexer(
                inputCol="indicator",
                outputCol="index",
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCol="index", outputCol="indicators"),
            VectorAssembler(
                inputCols=[*DEMAND_INPUTS, "indicators"], outputCol="features"
            ),
        ]
    ).fit(with_indicator)
    train = training_rows(
        preprocessor.transform(with_indicator),
        ["service_type", "visit_date"],
        "service_count",
    )
    regressor = GBTRegressor(
        labelCol="service_count", predictionCol="predicted", **boosting.parameters()
    ).fit(train)
    return PipelineModel([*preprocessor.stages, regressor])


def demand_inputs(model: PipelineModel) -> list[str]:
    """Return the model's feature names, in order."""
    return [*DEMAND_INPUTS, *model.stages[0].labels]


def predict_demand(model: PipelineModel, series: DataFrame) -> DataFrame:
    """Return each row's actual and unclipped ``predicted`` count. Unseen service types are encoded as all zeros."""
    predictions = model.transform(_with_indicator_name(series))
    return predictions.select(
        "visit_date", "service_type", "service_count", "predicted"
    )
