"""A lightweight demand model for large numbers of series, frequent refits and multi-day forecasts.

All series share multiplicative calendar factors, and each has its own level. The prediction is a least squares
combination of three signals: the level and the trailing weekly mean, both calendar-adjusted, and the one-day lag.
Fitting takes three aggregations regardless of the number of series.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    avg,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    struct,
)

from servicebay.functions.calendar import calendar_features
from servicebay.functions.numeric import constant_array
from servicebay.operators.demand import BY_SERVICE, TRAILING_DAYS
from servicebay.operators.metrics import clip
from servicebay.session import run_in_parallel
from servicebay.sources.scratch import materialize

FORECAST_DAYS = 14
BACKTEST_FOLDS = 3
BACKTEST_DAYS = 28

# Calendar features that get factors, each mapped to its factor array size (maximum value + 1).
_PERIODS = {"day_of_week": 7, "month": 13, "day_of_month": 32}

# Additive smoothing: this pseudocount of visits shrinks each factor towards 1.
_PRIOR_VISITS = 20


def _fit_calendar_factors(series: DataFrame) -> dict[str, list[float]]:
    """Fit each period's factors after adjusting for the preceding periods. Collects at most 2,604 groups."""
    groups = series.groupBy(*_PERIODS).agg(F.sum("service_count"), count("*")).collect()
    *period_indices, visits, row_counts = (
        np.array(sorted(groups), dtype=np.int64).reshape(-1, len(_PERIODS) + 2).T
    )
    expected = row_counts * (visits.sum() / max(row_counts.sum(), 1))
    factors = {}
    for (period, size), indices in zip(_PERIODS.items(), period_indices, strict=True):
        observed, fitted = (
            np.bincount(indices, counts, size) + _PRIOR_VISITS
            for counts in (visits, expected)
        )
        factors[period] = (observed / fitted).tolist()
        expected = expected * (observed / fitted)[indices]
    return factors


@dataclass(frozen=True)
class SeasonalModel:
    """A fitted seasonal demand model. ``levels`` has one row per series and stays distributed."""

    levels: DataFrame
    factors: dict[str, list[float]]
    weights: Sequence[float] = (1.0, 0.0, 0.0)

    @classmethod
    def fit(
        cls, series: DataFrame, keys: Sequence[str] = BY_SERVICE
    ) -> "SeasonalModel":
        """Fit the model on the given rows of a materialised demand series."""
        levels = series.groupBy(*keys).agg(avg("service_count").alias("level"))
        model = cls(
            *run_in_parallel(
                series.sparkSession,
                partial(materialize, levels),
                partial(_fit_calendar_factors, series),
            )
        )
        signals = model._signals(col("visit_date"), col("lag_1"), col("rolling_7"))
        products = [
            F.sum(signal * other)
            for signal in signals
            for other in (*signals, col("service_count"))
        ]
        sums = np.array(
            [value or 0.0 for value in model._with_level(series).agg(*products).first()]
        )
        equations = sums.reshape(len(signals), -1)
        return replace(
            model,
            weights=np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-9)[
                0
            ].tolist(),
        )

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a series."""
        return [name for name in self.levels.columns if name != "level"]

    def predict(self, series: DataFrame) -> DataFrame:
        """Add a non-negative ``predicted`` column computed from each row's observed lags."""
        prediction = self._estimate(col("visit_date"), col("lag_1"), col("rolling_7"))
        return self._with_level(series).select(
            *series.columns, prediction.alias("predicted")
        )

    def forecast(self, series: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
        """Forecast recursively past the end of the series, feeding each prediction into the next day's lags."""
        last_date = lit(series.agg(F.max("visit_date")).first()[0]).cast("date")

        def compute_lags(newest_first: Column) -> tuple[Column, Column]:
            week = F.slice(newest_first, 1, TRAILING_DAYS)
            return get(week, 0), aggregate(
                week, lit(0.0), lambda acc, x: acc + x
            ) / F.size(week)

        def prepend_prediction(values: Column, horizon: Column) -> Column:
            return array_prepend(
                values,
                self._estimate(date_add(last_date, horizon), *compute_lags(values)),
            )

        # lag_1 provides one extra day of history, which matters for series shorter than a week.
        recent_rows = sort_array(
            collect_list(struct("visit_date", "service_count", "lag_1")), asc=False
        )
        actuals = array_prepend(
            col("recent.lag_1"), col("recent")[0]["service_count"].cast("double")
        )
        horizons = sequence(lit(1), lit(days))
        forecast_index = days - col("horizon")
        lag_1, rolling_7 = compute_lags(
            F.slice("values", forecast_index + 2, lit(TRAILING_DAYS))
        )
        return (
            series.filter(col("visit_date") > date_sub(last_date, TRAILING_DAYS))
            .groupBy(*self.keys)
            .agg(recent_rows.alias("recent"))
            .transform(self._with_level)
            .withColumn("values", aggregate(horizons, actuals, prepend_prediction))
            .withColumn("horizon", explode(horizons))
            .select(
                *self.keys,
                "horizon",
                date_add(last_date, col("horizon")).alias("forecast_date"),
                lag_1.alias("lag_1"),
                rolling_7.alias("rolling_7"),
                get("values", forecast_index).alias("predicted"),
            )
        )

    def _with_level(self, series: DataFrame) -> DataFrame:
        return series.join(self.levels, self.keys, "left").fillna(0.0, ["level"])

    def _signals(
        self, date_col: Column, lag_1: Column, rolling_7: Column
    ) -> list[Column]:
        calendar = calendar_features(date_col)
        factors = {
            period: constant_array(values)[calendar[period]]
            for period, values in self.factors.items()
        }
        daily_factor = factors["day_of_week"] * factors["day_of_month"]
        return [
            col("level") * factors["month"] * daily_factor,
            rolling_7 * daily_factor,
            lag_1,
        ]

    def _estimate(self, date_col: Column, lag_1: Column, rolling_7: Column) -> Column:
        signals = self._signals(date_col, lag_1, rolling_7)
        return clip(
            sum(
                signal * weight
                for signal, weight in zip(signals, self.weights, strict=True)
            )
        )


def rolling_backtest(
    series: DataFrame, folds: int = BACKTEST_FOLDS, days: int = BACKTEST_DAYS
) -> DataFrame:
    """Backtest on the last ``folds`` windows of a materialised series, refitting on all earlier rows for each."""
    first_date, last_date = series.agg(F.min("visit_date"), F.max("visit_date")).first()

    def predict_fold(fold: int) -> DataFrame:
        cutoff = lit(
            last_date and last_date - timedelta(days * (folds - fold + 1))
        ).cast("date")
        model = SeasonalModel.fit(series.filter(col("visit_date") <= cutoff))
        has_history = cutoff >= lit(first_date)
        test_df = series.filter(
            has_history
            & col("visit_date").between(date_add(cutoff, 1), date_add(cutoff, days))
        )
        fold_cols = (lit(fold).alias("fold"), cutoff.alias("trained_through"))
        return model.predict(test_df).select(
            "visit_date", "service_type", *fold_cols, "service_count", "predicted"
        )

    fold_dfs = run_in_parallel(
        series.sparkSession,
        *(partial(predict_fold, fold) for fold in range(1, folds + 1)),
    )
    return reduce(DataFrame.unionByName, fold_dfs)
