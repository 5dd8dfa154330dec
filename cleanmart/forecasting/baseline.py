"""A reproducible baseline model: a linear trend plus calendar-month fixed effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.forecasting.series import HORIZON, MIN_MONTHS, months_after, series_keys
from cleanmart.functions.dates import month_index
from cleanmart.functions.numbers import snap_to_zero


def forecast_linear_trend(history_df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return least-squares forecasts `(*keys, ds, slope, yhat)` for series with enough history.

    With calendar-month fixed effects, the optimal slope is the pooled within-month slope, so two
    aggregations give the exact fit. `yhat` is null for a calendar month with no observations.
    """
    keys = series_keys(history_df)
    time_index = month_index(F.col("ds"))
    month_stats_df = history_df.groupBy(*keys, F.month("ds").alias("month")).agg(
        F.count("*").alias("n_months"),
        F.regr_sxx("y", time_index).alias("sxx"),
        F.regr_sxy("y", time_index).alias("sxy"),
        F.struct(F.avg(time_index).alias("time"), F.avg("y").alias("y")).alias(
            "centre"
        ),
        F.max("ds").alias("last_ds"),
    )
    models_df = month_stats_df.groupBy(*keys).agg(
        F.sum("n_months").alias("n_months"),
        F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("slope"),
        F.map_from_entries(F.collect_list(F.struct("month", "centre"))).alias(
            "centres"
        ),
        F.max("last_ds").alias("last_ds"),
    )
    centroid = F.try_element_at("centres", F.month("ds"))
    yhat = centroid["y"] + F.col("slope") * (time_index - centroid["time"])
    return (
        models_df.filter(F.col("n_months") >= MIN_MONTHS)
        .withColumn("ds", F.explode(months_after(F.col("last_ds"), horizon)))
        .withColumns(
            {"slope": snap_to_zero(F.col("slope")), "yhat": snap_to_zero(yhat)}
        )
        .select(*keys, "ds", "slope", "yhat")
    )
