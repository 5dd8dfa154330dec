"""Forecasts from a piecewise-linear trend plus yearly seasonality, one model per series.

Spark groups observations by series and distributes the series across tasks. Only the fit runs in
NumPy. Each model is a plain row, and everything derived from it uses built-in expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cleanmart.forecasting.series import (
    HORIZON,
    MIN_MONTHS,
    extended_history,
    months_after,
    pack_series,
)
from cleanmart.forecasting.solver import N_BASE_TERMS, ModelSettings, fit_batch

# The trend starts at `intercept` on a series' first date, and slopes are per day. `yearly` has one
# term per month, starting in January. `noise_band` and `drift` determine the prediction interval.
# `settled` is false if the solver reached its iteration limit before converging.
MODEL_SCHEMA = """intercept double, slope double,
    changepoints array<struct<ds: date, slope_change: double>>, yearly array<double>,
    noise_band double, drift double, settled boolean"""

INTERVAL_COLUMNS = ("yhat_lower", "yhat_upper")
SERIES_PER_BATCH = 500
DAYS_PER_MONTH = 365.25 / 12


@dataclass(frozen=True)
class Forecaster:
    """Fits and applies one model per series, where the `keys` columns identify a series."""

    keys: Sequence[str]
    horizon: int = HORIZON
    settings: ModelSettings = ModelSettings()

    def fit(self, history_df: DataFrame) -> DataFrame:
        """Fit one model per series.

        Each row has the keys, `n_months`, `first_ds`, `last_ds`, `fitted`, `model` and `history`.
        If a series is too short, `fitted` is false and `model` is null. `history` may be dropped
        before the models are stored; only `explain`, `outliers` and `score` need it.
        """
        return self._fit_packed(pack_series(history_df))

    def predict(self, models_df: DataFrame, with_band: bool = False) -> DataFrame:
        """Return `(*keys, ds, yhat)` over the forecast horizon for each fitted series."""
        future_ds = F.explode(months_after(F.col("last_ds"), self.horizon))
        forecast_df = self._evaluate(
            models_df.where("fitted").withColumn("ds", future_ds)
        )
        return forecast_df.select(
            *self.keys, "ds", "yhat", *(INTERVAL_COLUMNS if with_band else ())
        )

    def explain(self, models_df: DataFrame) -> DataFrame:
        """Return `y`, `trend`, `yearly`, `yhat` and its interval for historical and future months.

        In sample, the interval covers the `interval_width` fraction of the series' residuals. Out
        of sample, it widens to account for parameter uncertainty and future trend changes.
        """
        months_df = models_df.where("fitted").select(
            "*", F.inline(extended_history(self.horizon))
        )
        value_cols = "y", "trend", "yearly", "yhat"
        return self._evaluate(months_df).select(
            *self.keys, "ds", *value_cols, *INTERVAL_COLUMNS
        )

    def score(self, models_df: DataFrame) -> DataFrame:
        """Return the in-sample MAPE of each fitted series, excluding months where `y` is zero."""
        nonzero_months = F.filter("history", lambda month: month["y"] != 0)
        total_error = F.aggregate(
            nonzero_months,
            F.lit(0.0),
            lambda acc, month: acc + F.abs(1 - _yhat(month["ds"]) / month["y"]),
        )
        return models_df.where("fitted").select(
            *self.keys,
            F.size(nonzero_months).cast("bigint").alias("n_scored"),
            F.try_divide(100 * total_error, F.size(nonzero_months)).alias("mape"),
        )

    def outliers(self, models_df: DataFrame, threshold: float) -> DataFrame:
        """Return months where `y` is more than `threshold` interval half-widths from `expected`.

        An outlier biases the fit of its calendar month in every year. Adding back that month's
        median residual avoids false positives in the other years.
        """
        residual = F.col("y") - F.col("yhat")
        margin = F.col("yhat_upper") - F.col("yhat")
        median_residual = F.median(residual).over(
            Window.partitionBy(*self.keys, F.month("ds"))
        )
        return (
            self.explain(models_df)
            .withColumn("expected", F.col("yhat") + median_residual)
            .withColumn("deviation", F.col("y") - F.col("expected"))
            .where(F.abs("deviation") > threshold * margin)
            .select(*self.keys, "ds", "y", "expected", "deviation")
        )

    def summarize(self, models_df: DataFrame) -> DataFrame:
        """Return each series' next-month forecast, annual trend growth and seasonal range."""
        last_ds = F.col("last_ds")
        return models_df.select(
            *self.keys,
            "n_months",
            "first_ds",
            "last_ds",
            "fitted",
            _yhat(F.add_months(last_ds, 1)).alias("next_yhat"),
            (_trend(F.add_months(last_ds, 12)) - _trend(last_ds)).alias("trend_growth"),
            (F.array_max("model.yearly") - F.array_min("model.yearly")).alias(
                "yearly_range"
            ),
        )

    def changepoints(self, models_df: DataFrame) -> DataFrame:
        """Return each changepoint's date, trend value, and monthly slopes before and after."""
        previous_deltas = F.slice(
            "model.changepoints.slope_change", 1, F.col("n_earlier")
        )
        slope_before = F.aggregate(
            previous_deltas, F.col("model.slope"), lambda acc, x: acc + x
        )
        delta = F.col("bend.slope_change")
        changepoints = F.posexplode("model.changepoints").alias("n_earlier", "bend")
        return models_df.select(*self.keys, "first_ds", "model", changepoints).select(
            *self.keys,
            "bend.ds",
            _trend(F.col("bend.ds")).alias("trend"),
            (slope_before * DAYS_PER_MONTH).alias("slope_before"),
            (delta * DAYS_PER_MONTH).alias("slope_change"),
            ((slope_before + delta) * DAYS_PER_MONTH).alias("slope_after"),
        )

    def backtest(self, history_df: DataFrame) -> DataFrame:
        """Hold out each series' last `horizon` months and forecast them from the earlier ones.

        Returns the actual `y`, the forecast `yhat`, and `naive`, the value one year earlier.
        """
        cutoff = F.col("cut")
        series_df = pack_series(history_df).withColumnRenamed("history", "known")
        cutoff_df = series_df.withColumn(
            "cut", F.add_months(F.array_max("known.ds"), -self.horizon)
        )
        models_df = self._fit_packed(
            cutoff_df.withColumn(
                "history", F.filter("known", lambda month: month["ds"] <= cutoff)
            )
        )
        holdout = F.inline(F.filter("known", lambda month: month["ds"] > cutoff))
        lag_index = (
            F.array_position("known.ds", F.add_months("ds", -12)).cast("int") - 1
        )
        return (
            models_df.where("fitted")
            .select("*", holdout)
            .withColumns(
                {"naive": F.get("known", lag_index)["y"], "yhat": _yhat(F.col("ds"))}
            )
            .select(*self.keys, "ds", "y", "naive", "yhat")
        )

    def _evaluate(self, months_df: DataFrame) -> DataFrame:
        ds = F.col("ds")
        yhat = F.col("trend") + F.col("yearly")
        margin = F.when(ds <= F.col("last_ds"), F.col("model.noise_band")).otherwise(
            _forecast_margin(ds, self.settings.interval_width)
        )
        return months_df.withColumns(
            {"trend": _trend(ds), "yearly": _yearly(ds)}
        ).withColumns(
            {"yhat": yhat, "yhat_lower": yhat - margin, "yhat_upper": yhat + margin}
        )

    def _fit_packed(self, series_df: DataFrame) -> DataFrame:
        model_type = StructType.fromDDL(MODEL_SCHEMA)
        arrow_type = to_arrow_type(model_type)
        settings = self.settings

        @F.arrow_udf(model_type)
        def fit_series(dates: pa.Array, values: pa.Array) -> pa.Array:
            lengths = dates.value_lengths().to_numpy()
            flattened = (
                array.flatten().to_numpy(zero_copy_only=False)
                for array in (dates, values)
            )
            batch = list(
                zip(*(np.split(column, lengths.cumsum()) for column in flattened))
            )
            models = {}
            for indices in batched(
                np.flatnonzero(lengths >= MIN_MONTHS), SERIES_PER_BATCH
            ):
                models.update(
                    zip(indices, fit_batch([batch[i] for i in indices], settings))
                )
            return pa.array([models.get(i) for i in range(len(lengths))], arrow_type)

        return series_df.withColumns(
            {
                "n_months": F.size("history").cast("bigint"),
                "first_ds": F.array_min("history.ds"),
                "last_ds": F.array_max("history.ds"),
                "fitted": F.size("history") >= MIN_MONTHS,
                "model": fit_series("history.ds", "history.y"),
            }
        )


def _trend(ds: Column) -> Column:
    def add_changepoint(acc: Column, point: Column) -> Column:
        return acc + point["slope_change"] * F.greatest(
            F.datediff(ds, point["ds"]), F.lit(0)
        )

    base_trend = F.col("model.intercept") + F.col("model.slope") * F.datediff(
        ds, "first_ds"
    )
    return F.aggregate("model.changepoints", base_trend, add_changepoint)


def _yearly(ds: Column) -> Column:
    return F.element_at("model.yearly", F.month(ds))


def _yhat(ds: Column) -> Column:
    return _trend(ds) + _yearly(ds)


def _forecast_margin(ds: Column, interval_width: float) -> Column:
    n_months = F.col("n_months")
    days_ahead = F.datediff(ds, "last_ds")
    n_terms = F.least(N_BASE_TERMS + F.size("model.changepoints"), n_months - 1)

    # Standard linear extrapolation variance, applied to the last trend segment.
    segment_start = F.coalesce(F.array_max("model.changepoints.ds"), "first_ds")
    segment_days = F.greatest(
        F.datediff("last_ds", segment_start), F.lit(DAYS_PER_MONTH)
    )
    horizon_ratio = days_ahead / segment_days
    trend_variance = (
        (4 + 12 * horizon_ratio * (1 + horizon_ratio)) * DAYS_PER_MONTH / segment_days
    )

    inflation = (n_months * (1 + trend_variance) + n_terms) / (n_months - n_terms)
    drift = (
        NormalDist().inv_cdf((1 + interval_width) / 2)
        * F.col("model.drift")
        * days_ahead**1.5
    )
    return F.hypot(F.col("model.noise_band") * F.sqrt(inflation), drift)
