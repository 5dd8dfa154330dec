"""Twelve-month forecasts of users per service, plays per genre and demand per category.

A series needs 24 months of history to be forecast. `ds` is always the first day of a month.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.forecasting.baseline import forecast_linear_trend
from cleanmart.forecasting.model import Forecaster
from cleanmart.forecasting.series import (
    HORIZON,
    describe_gaps,
    extend_with_future_months,
    fill_gaps_with_zero,
    build_monthly_history,
)
from cleanmart.functions.dates import truncate_to_month
from cleanmart.music.plays import listens_per_genre
from cleanmart.operators.profiling import profile_columns
from cleanmart.retail.rules import DEFAULT_RUN_TIME
from cleanmart.retail.shop import shop_for_reports
from cleanmart.runtime.parallel import run_concurrently
from cleanmart.runtime.scratch import stage, temporary_stages
from cleanmart.sources.inputs import Inputs, read_input, read_inputs
from cleanmart.sources.store import Store

SERVICE_FORECASTER = Forecaster(keys=["series_id"])


def series_gaps(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report the missing and restated months in each service's history.

    The forecasts silently span gaps and average restated months, so check this report first.
    """
    return describe_gaps(
        read_input(spark, data, "monthly_usage"), SERVICE_FORECASTER.keys, "target"
    )


def future_frame(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build monthly time series from the usage data, and extend each over the forecast horizon.

    This is the date spine for the forecasts. `y` is the month's mean target, and null for future
    months. Rows without a series id, a target or a valid month are ignored.
    """
    return extend_with_future_months(_load_usage_history(spark, data))


@temporary_stages()
def forecast_monthly_users(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Forecast each service's users for the twelve months after its last observation.

    Writes `usage_forecast`, an input profile as `usage_profile`, and `forecast_quality`, which
    gives each series' in-sample error. `fitted` is false if a series is too short, and `settled` is
    false if its fit did not converge within the iteration limit.
    """
    store = Store(spark, output)
    profile = profile_columns(read_input(spark, data, "monthly_usage"))
    models, _ = run_concurrently(
        spark,
        lambda: stage(_fit_usage_models(spark, data)),
        lambda: store.table("usage_profile").replace(profile),
    )
    fit_metrics = models.select(
        "series_id", "n_months", "fitted", "model.settled"
    ).join(SERVICE_FORECASTER.score(models), "series_id", "left")
    forecast, _ = run_concurrently(
        spark,
        lambda: store.table("usage_forecast").replace(
            SERVICE_FORECASTER.predict(models)
        ),
        lambda: store.table("forecast_quality").replace(fit_metrics),
    )
    return forecast


def forecast_fit(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Fit one model per service, save the models to `forecast_models`, and summarise each.

    The summary gives next month's forecast, annual trend growth and the seasonal swing. A series
    that is too short is listed with `fitted` false. `forecast_predict` uses the saved models.
    """
    models = _fit_usage_models(spark, data).drop("history")
    return SERVICE_FORECASTER.summarize(
        Store(spark, output).table("forecast_models").replace(models)
    )


def forecast_predict(
    spark: SparkSession, data: Inputs, output: str | None = None, months: int = HORIZON
) -> DataFrame:
    """Forecast `months` ahead, with prediction intervals, using the models saved in `output`.

    The history is not read again. The models are fitted first if `output` has none.
    """
    models_table = Store(spark, output).table("forecast_models")
    if not models_table.exists():
        models_table.replace(_fit_usage_models(spark, data).drop("history"))
    return replace(SERVICE_FORECASTER, horizon=months).predict(
        models_table.read(), with_band=True
    )


def forecast_components(spark: SparkSession, data: Inputs) -> DataFrame:
    """Decompose each service's fitted and forecast users into trend and yearly seasonality.

    Returns one row per historical and future month, where `trend` and `yearly` sum to `yhat`. This
    distinguishes underlying growth from seasonal peaks.
    """
    return SERVICE_FORECASTER.explain(_fit_usage_models(spark, data)).drop(
        "yhat_lower", "yhat_upper"
    )


def forecast_intervals(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return 80% prediction intervals for each service's fitted and forecast users.

    The interval is based on the series' residuals and widens with the distance from its last
    observed month, so `yhat_upper` can be used for capacity planning.
    """
    return SERVICE_FORECASTER.explain(_fit_usage_models(spark, data)).drop(
        "trend", "yearly"
    )


def forecast_changepoints(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report each service's trend changepoints, with the slope (users/month) before and after."""
    return SERVICE_FORECASTER.changepoints(_fit_usage_models(spark, data))


def forecast_mape(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the in-sample mean absolute percentage error (MAPE) of each service's model.

    Months with zero users are excluded, as their percentage error is undefined. A low in-sample
    error does not guarantee forecast accuracy; `forecast_backtest` measures that.
    """
    return SERVICE_FORECASTER.score(_fit_usage_models(spark, data))


def forecast_backtest(spark: SparkSession, data: Inputs) -> DataFrame:
    """Backtest each service's model on its final year, alongside a seasonal naive baseline.

    The holdout year is excluded from training. The model is worth using for a series if `yhat` is
    closer to the actual `y` than `naive` is.
    """
    return SERVICE_FORECASTER.backtest(_load_usage_history(spark, data))


def usage_outliers(spark: SparkSession, data: Inputs, bands: float = 4.0) -> DataFrame:
    """List the months whose absolute residual exceeds `bands` times the 80% margin of error.

    These are more likely outages or counting errors than real demand, and they distort the fit.
    """
    # User counts are integers, so a residual of one is insignificant even for a near-exact fit.
    return SERVICE_FORECASTER.outliers(_fit_usage_models(spark, data), bands).filter(
        F.abs("deviation") > 1
    )


def forecast_straight_trend(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute a baseline forecast per service from a linear trend and twelve monthly effects.

    This is an ordinary least squares fit with no hyperparameters, so it is a reproducible benchmark
    for the main model.
    """
    return forecast_linear_trend(_load_usage_history(spark, data))


def forecast_genre_listens(spark: SparkSession, data: Inputs) -> DataFrame:
    """Forecast each genre's monthly plays with the baseline model.

    Each genre's series covers the full date range of the logs, with zero for months without plays.
    """
    logs, songs = read_inputs(spark, data, "listening_logs", "songs")
    ts = F.col("listen_time")
    first_ds, last_ds = logs.agg(
        truncate_to_month(F.min(ts)), truncate_to_month(F.max(ts))
    ).first()
    plays = listens_per_genre(
        logs.filter(ts.isNotNull()), songs, truncate_to_month(ts).alias("ds")
    )
    history = fill_gaps_with_zero(
        plays.withColumnRenamed("total_listens", "y"), first_ds, last_ds
    )
    return forecast_linear_trend(history).drop("slope")


def forecast_category_demand(
    spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Forecast the units ordered per product category from its full history.

    The history runs from the category's first valid, non-orphaned order to the last complete month
    in which the shop had any. Intervening months without orders are filled with zero.
    """
    orders = shop_for_reports(spark, data, run_time).orders_with_category()
    month = truncate_to_month(F.col("order_timestamp"))
    past_orders = orders.filter(month < run_time.date().replace(day=1))
    units = stage(
        past_orders.groupBy("category", month.alias("ds")).agg(
            F.sum("quantity").alias("y")
        )
    )
    (last_ds,) = units.agg(F.max("ds")).first()
    forecaster = Forecaster(keys=["category"])
    return forecaster.predict(forecaster.fit(fill_gaps_with_zero(units, None, last_ds)))


def _load_usage_history(spark: SparkSession, data: Inputs) -> DataFrame:
    return build_monthly_history(
        read_input(spark, data, "monthly_usage"), SERVICE_FORECASTER.keys, "target"
    )


def _fit_usage_models(spark: SparkSession, data: Inputs) -> DataFrame:
    return SERVICE_FORECASTER.fit(_load_usage_history(spark, data))
