"""Forecast hourly alert volume from each alert type's mean and its daily and weekly seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.times import HOUR, to_micros
from alertlake.session import materialize

# Alerts are bursty, so a seasonal effect must be well above the noise expected from independent hourly counts.
_NOISE_FACTOR = 2.0


def _epoch_hour(time: Column | str) -> Column:
    return F.floor(F.unix_micros(time) / to_micros(HOUR))


def _with_seasonal_effect(
    hours: DataFrame, season: Column, output_col: str
) -> DataFrame:
    """Add the season's deviation from the alert type's mean, shrunk toward zero according to the estimated noise."""
    type_window = Window.partitionBy("alert_type")
    season_window = Window.partitionBy("alert_type", season)
    offsets = hours.withColumns(
        {
            "offset": F.avg("history").over(season_window)
            - F.avg("history").over(type_window),
            "noise": F.try_divide(
                F.var_samp("history").over(season_window),
                F.count("history").over(season_window),
            ),
        }
    )
    noise_ratio = F.try_divide(
        F.avg("noise").over(type_window), F.avg(F.pow("offset", 2)).over(type_window)
    )
    shrinkage_factor = F.greatest(1 - _NOISE_FACTOR * noise_ratio, F.lit(0.0))
    return offsets.withColumn(
        output_col, shrinkage_factor * F.zeroifnull("offset")
    ).drop("offset", "noise")


def forecast_hourly_events(
    events: DataFrame, start: datetime, hours: int = 168
) -> DataFrame:
    """Return forecast_events and actual_events per alert type for `hours` hours from `start` (hour-aligned).

    The model is fitted only on events before `start`, aggregated to one row per alert type and hour.
    """
    start_hour = _epoch_hour(F.lit(start))
    counts = materialize(
        events.groupBy("alert_type", _epoch_hour("archived_at").alias("hour")).count()
    )
    history = counts.filter(F.col("hour") < start_hour)
    alert_types = (
        history.select("alert_type")
        .distinct()
        .withColumn("first_hour", history.agg(F.min("hour")).scalar())
    )
    grid = alert_types.select(
        "alert_type",
        F.explode(F.sequence("first_hour", start_hour + hours - 1)).alias("hour"),
    )
    series = grid.join(counts, ["alert_type", "hour"], "left").withColumn(
        "history", F.when(F.col("hour") < start_hour, F.zeroifnull("count"))
    )
    series = _with_seasonal_effect(series, F.pmod("hour", F.lit(24)), "daily")
    series = _with_seasonal_effect(
        series, F.pmod(F.floor(F.col("hour") / 24), F.lit(7)), "weekly"
    )
    forecast = (
        F.avg("history").over(Window.partitionBy("alert_type"))
        + F.col("daily")
        + F.col("weekly")
    )
    return (
        series.withColumn("forecast_events", F.greatest(forecast, F.lit(0.0)))
        .filter("history is null")
        .select(
            "alert_type",
            F.timestamp_micros(F.col("hour") * to_micros(HOUR)).alias("hour_start"),
            "forecast_events",
            F.zeroifnull("count").alias("actual_events"),
        )
    )
