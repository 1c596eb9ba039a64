"""Feature drift between two customer populations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from servicebay.functions.numeric import known, round_half_even
from servicebay.operators.ranking import with_running_totals
from servicebay.operators.relational import build_label_grid

# Values equal to this many decimal places tie, so floating-point summation order in a mean cannot show up as drift.
TIE_DECIMAL_PLACES = 6


def compute_input_drift(
    reference_df: DataFrame, current_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute each population's size and mean, and ``max_gap`` between their distributions, per feature.

    Missing values are imputed as 0. ``max_gap`` is the exact two-sample Kolmogorov-Smirnov statistic, or null
    if either population is empty.
    """
    populations = {"stored": reference_df, "new": current_df}
    imputed_cols = [
        coalesce(known(name), lit(0.0)).alias(name) for name in feature_cols
    ]
    combined = DataFrame.unionByName(
        *(
            df.select(lit(name).alias("group"), *imputed_cols)
            for name, df in populations.items()
        )
    )
    unpivoted = combined.unpivot("group", list(feature_cols), "feature", "value")
    counts = unpivoted.groupBy(
        "feature", round_half_even(col("value"), TIE_DECIMAL_PLACES).alias("level")
    ).agg(
        *(count_if(col("group") == name).alias(name) for name in populations),
        *(
            F.sum(when(col("group") == name, col("value"))).alias(f"{name}_sum")
            for name in populations
        ),
    )
    reference_cdf, current_cdf = (
        try_divide(f"{name}_running", f"{name}_total") for name in populations
    )
    return (
        with_running_totals(counts, ["level"], list(populations), ["feature"])
        .unionByName(
            build_label_grid(reference_df.sparkSession, feature=feature_cols),
            allowMissingColumns=True,
        )
        .groupBy("feature")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(f"{name}_customers")
                for name in populations
            ),
            *(
                try_divide(F.sum(f"{name}_sum"), F.sum(name)).alias(f"{name}_mean")
                for name in populations
            ),
            F.max(F.abs(reference_cdf - current_cdf)).alias("max_gap"),
        )
    )
