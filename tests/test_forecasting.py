"""Tests for the forecasting model, using synthetic series and holdout months."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cleanmart.forecasting import solver
from cleanmart.forecasting.baseline import forecast_linear_trend
from cleanmart.forecasting.model import DAYS_PER_MONTH, Forecaster
from cleanmart.forecasting.series import build_monthly_history
from cleanmart.forecasting.solver import ModelSettings, fit_batch
from cleanmart.plans import forecasts
from cleanmart.plans.sql import sql_for
from cleanmart.retail.feeds import FEEDS
from cleanmart.sources.store import Store
from tests.support import assert_same_rows, frame, query

SEASONAL_PATTERN = [0, -40, 10, 30, 90, 160, 200, 150, 40, -20, -60, -80]
SLOPE_CHANGES = {1: (40, -25), 2: (5, 60), 3: (-125, 125)}


def make_usage_tables(spark, values_by_series: dict) -> dict:
    """Build input tables from monthly values starting in January 2018. None is a missing value."""
    rows = [
        (series_id, 2018 + t // 12, t % 12 + 1, value)
        for series_id, values in values_by_series.items()
        for t, value in enumerate(values)
    ]
    schema = "series_id bigint, year int, month int, target bigint"
    return {"monthly_usage": frame(spark, schema, rows)}


def make_changepoint_series(
    slope_before: int, slope_after: int, n_months: int
) -> list[int]:
    """Build a seasonal series with a trend changepoint in July 2020."""
    trend = (
        4_000 + slope_before * min(t, 30) + slope_after * max(t - 30, 0)
        for t in range(n_months)
    )
    return [level + SEASONAL_PATTERN[t % 12] for t, level in enumerate(trend)]


def percentage_errors(pdf: pd.DataFrame, forecast_col: str) -> pd.Series:
    scored = pdf[pdf.y.notna() & (pdf.y != 0)]
    return (
        100
        * (1 - scored[forecast_col] / scored.y).abs().groupby(scored.series_id).mean()
    )


@pytest.fixture(scope="module")
def components(spark, sample_data) -> pd.DataFrame:
    components_df = forecasts.forecast_components(spark, sample_data)
    return components_df.toPandas().sort_values(["series_id", "ds"], ignore_index=True)


def test_extrapolates_piecewise_linear_trend(spark):
    data = make_usage_tables(
        spark,
        {
            key: make_changepoint_series(*slopes, 60)
            for key, slopes in SLOPE_CHANGES.items()
        },
    )
    forecast = (
        forecasts.forecast_monthly_users(spark, data).toPandas().sort_values("ds")
    )
    for key, slopes in SLOPE_CHANGES.items():
        expected = make_changepoint_series(*slopes, 72)
        predicted = list(forecast[forecast.series_id == key].yhat)
        assert predicted == pytest.approx(expected[60:], abs=0.01 * max(expected))


def test_forecasts_single_series_without_key_columns(spark):
    expected = make_changepoint_series(40, -25, 72)
    usage_df = make_usage_tables(spark, {1: expected[:60]})["monthly_usage"].drop(
        "series_id"
    )
    forecaster = Forecaster(keys=[])
    forecast_df = forecaster.predict(
        forecaster.fit(build_monthly_history(usage_df, [], "target"))
    )
    assert [yhat for _, yhat in sorted(forecast_df.collect())] == pytest.approx(
        expected[60:], rel=0.01
    )


def test_reports_changepoint_date_and_slopes(spark):
    # Slopes are per average-length month, so build trends that are linear in days.
    month_starts = (np.datetime64("2018-01") + np.arange(60)).astype("datetime64[D]")
    offsets = (month_starts - month_starts[30]).astype(float) / DAYS_PER_MONTH
    series = {
        key: 4_000
        + np.where(offsets < 0, before, after) * offsets
        + np.tile(SEASONAL_PATTERN, 5)
        for key, (before, after) in SLOPE_CHANGES.items()
    }
    data = make_usage_tables(
        spark, {key: np.rint(values).astype(int) for key, values in series.items()}
    )
    changepoints = (
        forecasts.forecast_changepoints(spark, data).toPandas().sort_values("ds")
    )
    for key, (before, after) in SLOPE_CHANGES.items():
        series_changes = changepoints[changepoints.series_id == key]
        assert series_changes.ds[series_changes.slope_change.abs().idxmax()] == date(
            2020, 7, 1
        )
        assert series_changes.slope_before.iloc[0] == pytest.approx(before, abs=1)
        assert series_changes.slope_after.iloc[-1] == pytest.approx(after, abs=1)


def test_edge_case_series_are_forecast_or_flagged(spark, output):
    missing_december = [None if t % 12 == 11 else 500 for t in range(48)]
    data = make_usage_tables(
        spark, {1: [7] * 24, 2: [0] * 30, 3: missing_december, 4: [5] * 23, 5: [9]}
    )
    forecast = forecasts.forecast_monthly_users(spark, data, output).toPandas()
    assert forecast.series_id.value_counts().to_dict() == {1: 12, 2: 12, 3: 12}
    expected_levels = forecast.series_id.map({1: 7, 2: 0, 3: 500})
    assert list(forecast.yhat) == pytest.approx(list(expected_levels), abs=0.5)

    quality_df = Store(spark, output).table("forecast_quality").read()
    quality = {row.series_id: row for row in quality_df.collect()}
    assert [quality[key].fitted for key in range(1, 6)] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert quality[1].mape < 1e-6 and quality[2].mape is None


def test_batch_fit_matches_individual_fits():
    rng = np.random.default_rng(7)
    months = np.datetime64("2018-01") + np.arange(90)
    batch = [
        (
            months[:n].astype("datetime64[D]"),
            make_changepoint_series(30, -10, n) + rng.normal(0, 50, n),
        )
        for n in (24, 47, 90)
    ]
    batch_models = fit_batch(batch, ModelSettings())
    for series, model in zip(batch, batch_models):
        np.testing.assert_equal(fit_batch([series], ModelSettings())[0], model)


def test_small_prior_scale_suppresses_changepoints():
    months = (np.datetime64("2018-01") + np.arange(60)).astype("datetime64[D]")
    series = months, make_changepoint_series(10, 20, 60) + np.random.default_rng(
        8
    ).normal(0, 40, 60)
    assert fit_batch([series], ModelSettings())[0]["changepoints"]
    assert not fit_batch([series], ModelSettings(change_prior_scale=1e-5))[0][
        "changepoints"
    ]


def test_components_sum_to_forecast_and_future_trend_is_linear(components):
    assert np.isfinite(components[["trend", "yearly", "yhat"]]).all(axis=None)
    np.testing.assert_allclose(components.trend + components.yearly, components.yhat)
    for _, future in components[components.y.isna()].groupby("series_id"):
        daily_slopes = np.diff(future.trend) / [
            delta.days for delta in np.diff(future.ds)
        ]
        assert len(future) == 12 and np.ptp(daily_slopes) < 1e-6
        assert abs(future.yearly.mean()) < 1e-6


def test_mape_matches_errors_computed_from_components(spark, sample_data, components):
    mape_df = (
        forecasts.forecast_mape(spark, sample_data).dropna().select("series_id", "mape")
    )
    assert_same_rows(mape_df, percentage_errors(components, "yhat").items())


def test_saved_models_predict_without_training_data(
    spark, sample_data, components, output
):
    summary_df = forecasts.forecast_fit(spark, sample_data, output)
    expected = [
        (
            key,
            rows.yhat.iloc[-12],
            rows.trend.iloc[-1] - rows.trend.iloc[-13],
            np.ptp(rows.yearly),
        )
        for key, rows in components.groupby("series_id")
    ]
    summary_cols = "series_id", "next_yhat", "trend_growth", "yearly_range"
    assert_same_rows(summary_df.where("fitted").select(*summary_cols), expected)
    unfitted_df = summary_df.where("NOT fitted").select(*summary_cols)
    assert {row[1:] for row in unfitted_df.collect()} == {(None, None, None)}

    future = components[components.y.isna()][["series_id", "ds", "yhat"]]
    forecast_df = forecasts.forecast_predict(spark, {}, output)
    assert_same_rows(
        forecast_df.select(*future.columns), future.itertuples(index=False)
    )
    two_year_df = forecasts.forecast_predict(spark, {}, output, months=24)
    assert two_year_df.where(
        "yhat BETWEEN yhat_lower AND yhat_upper"
    ).count() == 2 * len(future)


def test_model_outperforms_seasonal_naive_baseline_on_holdout(spark, sample_data):
    holdout = forecasts.forecast_backtest(spark, sample_data).toPandas().dropna()
    assert holdout.series_id.nunique() >= 20
    model_mape, naive_mape = (
        percentage_errors(holdout, col).median() for col in ("yhat", "naive")
    )
    assert model_mape < naive_mape / 2


def test_backtest_does_not_leak_holdout_data(spark):
    history = make_changepoint_series(20, 5, 48)
    data = make_usage_tables(
        spark, {1: history, 2: history[:36] + [1] * 12, 3: history[:35]}
    )
    result = forecasts.forecast_backtest(spark, data).toPandas().sort_values("ds")
    original, altered = (result[result.series_id == key] for key in (1, 2))
    assert len(result) == 24
    assert list(original.yhat) == list(altered.yhat)
    assert list(altered.naive) == history[24:36]


def test_prediction_intervals_cover_about_80_percent_in_and_out_of_sample(
    spark, sample_data
):
    usage_df = spark.read.parquet(f"{sample_data}/monthly_usage.parquet")
    intervals_df = forecasts.forecast_intervals(
        spark, {"monthly_usage": usage_df.where("year < 2026")}
    )
    actuals_df = forecasts.future_frame(spark, sample_data).withColumnRenamed(
        "y", "actual"
    )
    joined = intervals_df.join(actuals_df.dropna(), ["series_id", "ds"]).toPandas()
    joined = joined[joined.yhat_upper - joined.yhat_lower > 1e-3]
    in_interval = joined.actual.between(joined.yhat_lower, joined.yhat_upper)
    assert 0.75 < in_interval[joined.y.notna()].mean() < 0.85
    assert 0.70 < in_interval[joined.y.isna()].mean() < 0.92


def test_flags_only_injected_outlier(spark):
    noise = np.random.default_rng(9).integers(-30, 30, 96)
    values = [int(value) for value in make_changepoint_series(10, 10, 96) + noise]
    values[40] //= 2
    outliers_df = forecasts.usage_outliers(
        spark, make_usage_tables(spark, {1: values, 2: [7] * 40})
    )
    assert [(row.series_id, row.ds) for row in outliers_df.collect()] == [
        (1, date(2021, 5, 1))
    ]


def test_baseline_matches_least_squares_fit(spark):
    times = np.array([t for t in range(40) if t % 12 != 5 and t != 20])
    values = 3.0 * times + np.random.default_rng(10).normal(0, 5, len(times))
    slope, *month_effects = np.linalg.lstsq(
        np.c_[times, np.eye(12)[times % 12]], values
    )[0]

    def month_start(t: int) -> date:
        return date(2020 + t // 12, t % 12 + 1, 1)

    history_df = frame(spark, "ds date, y double", zip(map(month_start, times), values))
    expected = [
        (
            month_start(t),
            slope,
            None if t % 12 == 5 else slope * t + month_effects[t % 12],
        )
        for t in range(40, 52)
    ]
    assert_same_rows(forecast_linear_trend(history_df), expected)


def test_category_demand_predicts_holdout_year(spark, sample_data):
    forecast_df = forecasts.forecast_category_demand(
        spark, sample_data, datetime(2026, 1, 1)
    )
    sql = f"""SELECT category, sum(units) FROM ({sql_for("revenue_breakdown")})
        WHERE year_month LIKE '2026%' GROUP BY category"""
    predicted = dict(forecast_df.groupBy("category").agg(F.sum("yhat")).collect())
    actual = dict(query(sample_data, sql))
    assert set(predicted) == set(actual)
    assert sum(predicted.values()) == pytest.approx(sum(actual.values()), rel=0.25)


def test_category_demand_uses_full_history_per_category(spark, monkeypatch):
    n_months = {"Home": 24, "Toys": 6, "Food": 84}
    orders = [
        (
            100 * product + t,
            1,
            product,
            "100",
            "1",
            "EUR",
            f"{2026 - t // 12}-{12 - t % 12:02}-09",
        )
        for product, history_length in enumerate(n_months.values(), start=1)
        for t in range(history_length)
    ]
    tables = {
        "customers": [(1, "Anna", None, None, None, None)],
        "products": [
            (n, "Item", name, "1", "EUR", "1") for n, name in enumerate(n_months, 1)
        ],
        "orders": [(*order, "shipped") for order in orders],
    }
    data = {
        f"shop_{name}": frame(spark, FEEDS[name].schema, rows)
        for name, rows in tables.items()
    }
    forecast = forecasts.forecast_category_demand(spark, data).collect()
    assert sorted(row.category for row in forecast) == ["Food"] * 12 + ["Home"] * 12
    assert [row.yhat for row in forecast] == pytest.approx([100] * 24, rel=0.01)

    monkeypatch.setattr(
        Forecaster, "predict", lambda _, models: models["category", "n_months"]
    )
    assert dict(forecasts.forecast_category_demand(spark, data).collect()) == n_months


def test_flags_fit_that_does_not_converge(spark, output, monkeypatch):
    def fit_converges() -> bool:
        forecasts.forecast_monthly_users(
            spark,
            make_usage_tables(spark, {1: make_changepoint_series(40, -25, 60)}),
            output,
        )
        return Store(spark, output).table("forecast_quality").read().first().settled

    assert fit_converges()
    monkeypatch.setattr(solver, "MAX_STEPS", 0)
    assert not fit_converges()
