"""Scores, ensemble weights and log-space blending.

All functions take long tables (one row per key, target and model), so any
number of targets, models or series is scored by one grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def at_least_zero(x: Column) -> Column:
    return F.when(x < 0, F.lit(0.0)).otherwise(x.cast("double"))


def log_target(x: Column) -> Column:
    """ln(1 + max(x, 0)), NULL for NULL: the scale models are fitted and scored on."""
    return F.log1p(at_least_zero(x))


def unlog_target(x: Column) -> Column:
    """exp(max(x, 0)) - 1, NULL for NULL: the inverse of :func:`log_target` on its range."""
    return F.expm1(at_least_zero(x))


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clamp that keeps NULL as NULL."""
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def log_rmse(df: DataFrame, actual: str, prediction: str, by: Sequence[str]) -> DataFrame:
    """Root mean squared error on the log scale, per group."""
    err = log_target(F.col(actual)) - log_target(F.col(prediction))
    return df.groupBy(*by).agg(F.sqrt(F.avg(err * err)).alias("log_rmse"))


def regression_metrics(df: DataFrame, actual: str, prediction: str,
                       by: Sequence[str]) -> DataFrame:
    """MAE, RMSE and R² = 1 - SSE/SST per group, on the raw scale.

    SST is taken around the group's mean actual, as the population variance
    times the count, so it is computed in the same single pass. A constant
    actual has no R².
    """
    rows = df.where(F.col(actual).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(actual).cast("double") - F.col(prediction).cast("double")
    a = F.col(actual).cast("double")
    return rows.groupBy(*by).agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop(a) * F.count(a))).alias("r2"))


def ensemble_weights(scores: DataFrame, by: Sequence[str] = ("target",),
                     error: str = "log_rmse") -> DataFrame:
    """Inverse-error weights: (1 / error) / sum of (1 / error) within each group.

    Models without error share the weight of their group equally.
    """
    group = Window.partitionBy(*by)
    inv = F.try_divide(F.lit(1.0), F.col(error))
    perfect = (F.col(error) == 0).cast("double")
    return scores.withColumn("weight", F.when(
        F.max(perfect).over(group) > 0, F.try_divide(perfect, F.sum(perfect).over(group))).otherwise(
        inv / F.sum(inv).over(group)))


def blend(predictions: DataFrame, weights: DataFrame, keys: Sequence[str],
          by: Sequence[str] = ("target",), model: str = "model",
          prediction: str = "prediction", out: str = "blended") -> DataFrame:
    """Weighted blend in log space: expm1(max(sum of weight * log_target(p), 0)).

    The weights table has one row per group and model, so it is broadcast.
    """
    w = weights.select(*by, model, "weight")
    joined = predictions.join(F.broadcast(w), [*by, model])
    s = F.sum(F.col("weight") * log_target(F.col(prediction)))
    return joined.groupBy(*keys, *by).agg(unlog_target(s).alias(out))
