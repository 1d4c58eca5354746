"""Jobs over the daily totals series: splits, summaries, samples, naive
stand-in predictors with their scores, weights and blends, and the
seven-row-mean recursive forecast.

The stand-in predictors (previous row, seven rows back, mean of the last
seven rows) exercise the scoring, weighting, blending and recursion
machinery with results that can be stated exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.operators.metrics import (blend, ensemble_weights, log_rmse,
                                        regression_metrics)
from shopcast.operators.recursion import horizon_days, mean_of_last, recursive_forecast
from shopcast.operators.splits import (FORECAST_CUTOFF, dense_spine, expanding_folds,
                                       fraction_split, history_before, holdout_mask,
                                       leak_guard, seeded_sample)
from shopcast.sources.tables import read_table

DATE = "sale_date"
TARGETS = {"revenue": "revenue", "cogs": "cogs"}
HORIZON_END = dt.date(2024, 7, 1)
SEED = 42
ATTRIBUTION_ROWS = 300


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_totals")


def series_summary(totals: DataFrame, date: str = DATE) -> DataFrame:
    """Row count, first and last date, mean and sample std of both targets."""
    return totals.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(date).alias("first_date"), F.max(date).alias("last_date"),
        F.avg("revenue").alias("mean_revenue"), F.stddev_samp("revenue").alias("std_revenue"),
        F.avg("cogs").alias("mean_cogs"), F.stddev_samp("cogs").alias("std_cogs"))


def naive_predictions(totals: DataFrame, date: str = DATE) -> DataFrame:
    """Long table of the two stand-in models per row from the eighth row on:
    'lag1' (one row back) and 'lag7' (seven rows back), for each target."""
    w = Window.orderBy(date)
    wide = totals.select(date, "revenue", "cogs",
                         F.row_number().over(w).alias("_rn"),
                         *[F.lag(c, n).over(w).alias(f"{c}_lag{n}")
                           for c in TARGETS for n in (1, 7)])
    rows = wide.where(F.col("_rn") >= 8)
    parts = F.array(*[F.struct(F.lit(t).alias("target"), F.lit(f"lag{n}").alias("model"),
                               F.col(t).cast("double").alias("actual"),
                               F.col(f"{t}_lag{n}").cast("double").alias("prediction"))
                      for t in TARGETS for n in (1, 7)])
    return rows.select(date, F.explode(parts).alias("p")).select(date, "p.*")


def naive_weights(totals: DataFrame) -> DataFrame:
    scores = log_rmse(naive_predictions(totals), "actual", "prediction", ["target", "model"])
    return ensemble_weights(scores, ["target"])


def ensemble_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    return naive_weights(_totals(spark, folder)).select("target", "model", "log_rmse", "weight")


def blend_forecasts_job(spark: SparkSession, folder: str) -> DataFrame:
    totals = _totals(spark, folder)
    return blend(naive_predictions(totals), naive_weights(totals), keys=[DATE]) \
        .select(DATE, "target", "blended")


def regression_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout scores of the previous-row predictor."""
    totals = _totals(spark, folder)
    w = Window.orderBy(DATE)
    prev = totals.select(DATE, *[F.col(t) for t in TARGETS],
                         *[F.lag(t, 1).over(w).alias(f"{t}_prev") for t in TARGETS])
    held = prev.where(holdout_mask(DATE))
    parts = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("actual"),
                               F.col(f"{t}_prev").cast("double").alias("prediction"))
                      for t in TARGETS])
    long = held.select(F.explode(parts).alias("p")).select("p.*")
    return regression_metrics(long, "actual", "prediction", ["target"]) \
        .select("target", "mae", "rmse", "r2")


def recursive_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-row-mean forecast from 2023-01-01 to 2024-07-01, fed back daily."""
    history = history_before(_totals(spark, folder), DATE, FORECAST_CUTOFF)
    horizon = horizon_days(history, [], DATE, FORECAST_CUTOFF, HORIZON_END)
    return recursive_forecast(history, horizon, mean_of_last(7, list(TARGETS)),
                              list(TARGETS), DATE, tail_rows=7)


def expanding_time_folds_job(spark: SparkSession, folder: str) -> DataFrame:
    return expanding_folds(_totals(spark, folder).select(DATE), DATE, k=3) \
        .select("fold", DATE, "role")


def fraction_time_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return fraction_split(_totals(spark, folder).select(DATE), DATE, 0.8).select(DATE, "role")


def leak_guarded_training_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Targets of the guarded train and validation sets, with the surviving
    input columns (the date alone, once outcome columns are dropped)."""
    parts = leak_guard(_totals(spark, folder), DATE, list(TARGETS))
    train = parts["x_train"].join(parts["y_train"], DATE).withColumn("role", F.lit("train"))
    val = (parts["x_validation"].join(parts["y_validation"], DATE)
           .withColumn("role", F.lit("validation")))
    return train.unionByName(val).select(DATE, "role", "revenue", "cogs")


def dense_daily_spine_job(spark: SparkSession, folder: str) -> DataFrame:
    return dense_spine(_totals(spark, folder), DATE).select(DATE, "revenue", "cogs", "is_filled")


def series_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return series_summary(_totals(spark, folder))


def attribution_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    held = _totals(spark, folder).where(holdout_mask(DATE)).select(DATE)
    return seeded_sample(held, ATTRIBUTION_ROWS, SEED, [DATE])
