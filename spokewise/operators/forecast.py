"""Forecast daily units beyond the last order date.

The model is a linear trend plus a day-of-week effect, fitted to the
gap-filled daily series of the last ``history_days`` days: ordinary least
squares of units on the day number (closed form from five sums), then the
mean residual of each weekday. Fitting is a handful of aggregates over a
series bounded by the calendar, and the forecast days are generated from
the one-row fit, so nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.reports import daily_quantity


def fit_trend_weekly(daily: DataFrame, history_days: int = 365) -> tuple[DataFrame, DataFrame]:
    """Fit on a gap-filled (order_date, quantity) series.

    Returns the one-row fit (last_date, intercept, slope) and the weekday
    effects (weekday, effect). Day numbers count from the last date (0)
    backwards, so the intercept is the trend value on the last date.
    """
    last = daily.agg(F.max("order_date").alias("last_date"))
    recent = daily.join(F.broadcast(last), F.col("order_date") > F.date_sub("last_date", history_days))
    t = F.datediff("order_date", "last_date").cast("double")
    y = F.col("quantity").cast("double")
    sums = recent.groupBy("last_date").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(t).alias("st"),
        F.sum(y).alias("sy"),
        F.sum(t * t).alias("stt"),
        F.sum(t * y).alias("sty"),
    )
    denominator = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denominator != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denominator).otherwise(0.0)
    fit = sums.select("last_date", "n", "st", "sy", slope.alias("slope")).select(
        "last_date", ((F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")).alias("intercept"), "slope"
    )
    residual = y - (F.col("intercept") + F.col("slope") * t)
    effects = (
        recent.join(F.broadcast(fit), "last_date")
        .groupBy(F.dayofweek("order_date").alias("weekday"))
        .agg(F.avg(residual).alias("effect"))
    )
    return fit, effects


def forecast_daily(daily: DataFrame, horizon: int = 28, history_days: int = 365) -> DataFrame:
    """Forecast units for the ``horizon`` days after the series ends (never below 0)."""
    fit, effects = fit_trend_weekly(daily, history_days)
    days = fit.select(
        "intercept",
        "slope",
        "last_date",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))).alias("forecast_date"),
    )
    t = F.datediff("forecast_date", "last_date").cast("double")
    trend = F.col("intercept") + F.col("slope") * t
    return (
        days.withColumn("weekday", F.dayofweek("forecast_date"))
        .join(F.broadcast(effects), "weekday", "left")
        .select(
            "forecast_date",
            F.greatest(F.lit(0.0), trend + F.coalesce(F.col("effect"), F.lit(0.0))).alias("quantity"),
            trend.alias("trend"),
        )
        .orderBy("forecast_date")
    )


def daily_quantity_forecast(order_lines: DataFrame, horizon: int = 28, history_days: int = 365) -> DataFrame:
    """Forecast from the gap-filled daily units over all order lines."""
    return forecast_daily(daily_quantity(order_lines), horizon, history_days)
