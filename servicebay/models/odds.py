"""A logistic regression baseline whose coefficients show how each feature affects the odds of churn."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from servicebay.models.churn import CHURN_INPUTS
from servicebay.models.scaling import compute_scales
from servicebay.operators.relational import create_small_dataframe

# L2 regularisation strength: this times the sum of squared weights is added to the mean log loss.
PENALTY = 0.005

_TERM_SCHEMA = "term string, input_mean double, input_stddev double, weight double"


def odds_weights(
    train_df: DataFrame,
    input_cols: Sequence[str] = CHURN_INPUTS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Return one row per standardised feature plus the intercept. Weights are null if only one class is present."""
    scales = compute_scales(
        train_df, {name: col(name) for name in (*input_cols, "churned")}
    )
    weights, intercept = [None] * len(input_cols), None
    if scales["churned"].stddev:
        features = array_to_vector(
            array(*(scales[name].standardize(col(name)) for name in input_cols))
        )
        scaled_df = train_df.select(
            features.alias("features"), col("churned").alias("label")
        )
        model = LogisticRegression(
            regParam=2 * penalty, standardization=False, tol=1e-12, maxIter=500
        ).fit(scaled_df)
        weights, intercept = model.coefficients.toArray().tolist(), model.intercept
    terms = [
        (name, *scales[name], weight)
        for name, weight in zip(input_cols, weights, strict=True)
    ]
    return create_small_dataframe(
        train_df.sparkSession,
        [*terms, ("intercept", None, None, intercept)],
        _TERM_SCHEMA,
    )
