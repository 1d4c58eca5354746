"""Forecasts of daily revenue and cost with ranges that hold most outcomes.

The width of a range comes from the errors that the same model made in the past: it
is fitted again as of many earlier days, and what it then got wrong so many days ahead
is how wrong it may be again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.functions.calendar import calendar_features
from shopcast.functions.holidays import holiday_flags
from shopcast.operators.metrics import log_target, unlog_target
from shopcast.operators.splits import FORECAST_CUTOFF, HOLDOUT_END, HOLDOUT_START
from shopcast.plans.features import feature_columns, promotion_features
from shopcast.sources.tables import load_tables

DATE = "sale_date"
TARGETS = ("revenue", "cogs")
#: Forecasts made as of a day, with the last day of each.
WINDOWS = ((HOLDOUT_START, HOLDOUT_END), (FORECAST_CUTOFF, dt.date(2024, 7, 1)))
#: Earlier fits that errors are taken from, the days between them, and the rows they need.
PAST_FITS, PAST_STEP, PAST_ROWS = 12, 91, 365
#: Days ahead over which errors are pooled; the last period has no end.
PERIOD, PERIODS = 182, 3
#: Penalty on the squared coefficients of the standardised day features.
PENALTY = 10.0


def known_days(spark: SparkSession, promos: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(sale_date, x): what can be known of each day in advance, as an array of numbers."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(DATE))
    features = calendar_features(days, DATE).join(holiday_flags(spark, days, DATE, causal=True), DATE).join(
        promotion_features(days, promos, DATE), DATE)
    # A squared trend and the year's number run away beyond the days they are fitted on.
    plain = feature_columns(features, exclude=[DATE, "trend_days_sq", "year"])
    dummies = [(F.col(part) == value).cast("double") for part, top in (("day_of_week", 7), ("month", 12))
               for value in range(top + 1)]
    return features.select(DATE, F.array(
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in plain], *dummies).alias("x"))


def ridge_forecast(x: np.ndarray, y: np.ndarray, future: np.ndarray) -> np.ndarray:
    """Fit ``y`` by ridge regression on standardised ``x``; the values at ``future``, between
    0 and four times the highest seen (both on the log scale of the targets)."""
    if not len(y):
        return np.zeros(len(future))
    mean, spread = x.mean(axis=0), x.std(axis=0)
    spread[spread == 0] = 1
    z = (x - mean) / spread
    slopes = np.linalg.solve(z.T @ z + PENALTY * np.eye(z.shape[1]), z.T @ (y - y.mean()))
    return np.clip(y.mean() + (future - mean) / spread @ slopes, 0, y.max() + np.log(4))


def range_forecasts(series: DataFrame, promos: DataFrame, windows: Sequence[tuple[dt.date, dt.date]] = WINDOWS,
                    targets: Sequence[str] = TARGETS, share: float = 0.8) -> DataFrame:
    """(as_of, sale_date, target, low, middle, high) for every day of each window.

    A window (as_of, last day) is forecast from rows of ``series`` before its first day; promotions
    count as planned ahead. From low to high lies what should hold ``share`` of the outcomes.
    Each fit is a group of one row a day, and all fits run side by side. A history too short
    for earlier fits takes the errors on its own days; without any row all values are 0.
    """
    spark = series.sparkSession
    first = series.agg(F.min(DATE)).first()[0] or min(start for start, _ in windows)
    days = known_days(spark, promos, min(first, *(start for start, _ in windows)), max(end for _, end in windows))
    fits = spark.createDataFrame(
        [(start, start - dt.timedelta(days=PAST_STEP * i), end) for start, end in windows for i in range(PAST_FITS + 1)],
        "as_of date, fitted_at date, last_day date")
    longest = max((end - start).days for start, end in windows)
    # One row of fits for each window and past fit, so this pairs each day with a few dozen.
    rows = days.join(series.groupBy(DATE).agg(*[F.max(log_target(F.col(t))).alias(t) for t in targets]), DATE, "left").join(
        F.broadcast(fits), (F.col(DATE) <= F.col("last_day")) & (F.datediff(DATE, "fitted_at") <= longest)).select(
        "as_of", "fitted_at", DATE, "x", *[F.when(F.col(DATE) < F.col("as_of"), F.col(t)).alias(t) for t in targets])

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        as_of, fitted_at = frame["as_of"].iloc[0], frame["fitted_at"].iloc[0]
        x, past, found = np.stack(frame["x"]), (frame[DATE] < fitted_at).to_numpy(), []
        for target in targets:
            y = frame[target].to_numpy(dtype=float)
            known = past & ~np.isnan(y)
            if fitted_at == as_of or known.sum() >= PAST_ROWS:
                kept = slice(None) if fitted_at == as_of else ~past
                found.append(pd.DataFrame({
                    "as_of": as_of, "fitted_at": fitted_at, DATE: frame[DATE][kept], "target": target, "actual": y[kept],
                    "forecast": ridge_forecast(x[known], y[known], x)[kept]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["as_of", "fitted_at", DATE, "target", "actual", "forecast"])

    forecasts = rows.groupBy("as_of", "fitted_at").applyInPandas(
        fit, f"as_of date, fitted_at date, {DATE} date, target string, actual double, forecast double").withColumn(
        "period", F.when(F.col(DATE) >= F.col("fitted_at"), F.least(
            F.floor(F.datediff(DATE, "fitted_at") / PERIOD), F.lit(PERIODS - 1))).otherwise(-1))
    tail = (1 - share) / 2
    errors = forecasts.where("actual IS NOT NULL AND NOT isnan(actual)").groupBy("as_of", "target", "period").agg(
        F.percentile(F.col("actual") - F.col("forecast"), F.array(F.lit(tail), F.lit(0.5), F.lit(1 - tail))).alias("errors"))
    fitted = errors.where("period = -1").select("as_of", "target", F.col("errors").alias("own_errors"))
    none = F.array(F.lit(0.0), F.lit(0.0), F.lit(0.0))
    ahead = forecasts.where((F.col("fitted_at") == F.col("as_of")) & (F.col("period") >= 0)).join(
        F.broadcast(errors), ["as_of", "target", "period"], "left").join(
        F.broadcast(fitted), ["as_of", "target"], "left").withColumn("errors", F.coalesce("errors", "own_errors", none))
    return ahead.select("as_of", DATE, "target", *[
        unlog_target(F.col("forecast") + F.col("errors")[i]).alias(name) for i, name in enumerate(("low", "middle", "high"))])


def forecast_intervals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and cost of each day with the range that should hold four in five outcomes, as of
    2021-07-01 (where it can be checked) and 2023-01-01."""
    tables = load_tables(spark, folder, ["daily_totals", "promos"])
    return range_forecasts(tables["daily_totals"], tables["promos"])
