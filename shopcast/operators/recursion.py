"""Day-by-day recursive forecasting, one independent group per series.

Each forecast day depends on the previous ones, so a series is inherently
sequential; parallelism is across series. A group holds one row for each day
of the series and of the horizon; a predictor that looks at the last few days
only can be given just those (``tail_rows``). Everything a predictor needs besides the targets (for
example calendar or side-table features) arrives precomputed on the horizon
rows, built by Spark in one plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A predictor maps the history of every target (oldest first, forecasts
# appended) and the horizon row's other columns to the next value of each target.
Predictor = Callable[[dict[str, np.ndarray], pd.Series], dict[str, float]]


def history_tail(history: DataFrame, date: str, keys: Sequence[str], tail_rows: int) -> DataFrame:
    """The last ``tail_rows`` rows of each series."""
    w = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    return history.withColumn("_back", F.row_number().over(w)).where(
        F.col("_back") <= tail_rows).drop("_back")


def horizon_days(history: DataFrame, keys: Sequence[str], date: str,
                 start: dt.date, end: dt.date) -> DataFrame:
    """Every day from ``start`` to ``end`` for each series key present."""
    days = F.explode(F.sequence(F.lit(start), F.lit(end))).alias(date)
    if keys:
        return history.select(*keys).distinct().select(*keys, days)
    return history.sparkSession.range(1).select(days)


def recursive_forecast(history: DataFrame, horizon: DataFrame, predictor: Predictor,
                       targets: Sequence[str], date: str, keys: Sequence[str] = (),
                       tail_rows: int | None = None) -> DataFrame:
    """Forecast each horizon row in date order, appending every unrounded
    forecast to its series' history before the next day.

    ``history`` has keys, date and targets; ``horizon`` has keys, date and any
    columns the predictor reads. The predictor sees the last ``tail_rows`` rows of
    history, or all of it. Returns keys, date and one column per target.
    """
    tail = history.select(*keys, date, *targets)
    if tail_rows:
        tail = history_tail(tail, date, keys, tail_rows)
    extra = [c for c in horizon.columns if c not in (*keys, date, *targets)]
    hist_rows = tail.select(*keys, date, *[F.col(t).cast("double").alias(t) for t in targets],
                            *[F.lit(None).cast(horizon.schema[c].dataType).alias(c) for c in extra],
                            F.lit(False).alias("_future"))
    future_rows = horizon.select(*keys, date,
                                 *[F.lit(None).cast("double").alias(t) for t in targets],
                                 *extra, F.lit(True).alias("_future"))
    rows = hist_rows.unionByName(future_rows)
    key_fields = [history.schema[k] for k in keys]
    out_schema = T.StructType(key_fields + [T.StructField(date, T.DateType())]
                              + [T.StructField(t, T.DoubleType()) for t in targets])
    target_list = list(targets)
    key_list = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(date, kind="mergesort")
        past = pdf[~pdf["_future"]]
        future = pdf[pdf["_future"]]
        hist = {t: past[t].to_numpy(dtype=float) for t in target_list}
        values: dict[str, list[float]] = {t: [] for t in target_list}
        for _, row in future.iterrows():
            step = predictor(hist, row)
            for t in target_list:
                hist[t] = np.append(hist[t], step[t])
                values[t].append(step[t])
        out = future[[*key_list, date]].copy()
        for t in target_list:
            out[t] = np.asarray(values[t], dtype=float)
        return out

    if keys:
        return rows.groupBy(*keys).applyInPandas(run, out_schema)
    # A single series is one group: its tail plus the horizon, a bounded size.
    single = rows.withColumn("_series", F.lit(0))

    def run_single(pdf: pd.DataFrame) -> pd.DataFrame:
        return run(pdf.drop(columns=["_series"]))

    return single.groupBy("_series").applyInPandas(run_single, out_schema)


def mean_of_last(n: int, targets: Sequence[str]) -> Predictor:
    """Predicts each target as the mean of its last ``n`` history values, 0 without any."""
    def predict(hist: dict[str, np.ndarray], row: pd.Series) -> dict[str, float]:
        return {t: float(np.mean(hist[t][-n:])) if len(hist[t]) else 0.0 for t in targets}
    return predict
