"""Window operators over daily series: lags, rolling statistics over earlier
rows, exponential means and forward fills.

Every frame counts rows, not days. A series is ``partitionBy(*keys)
.orderBy(date)``: with keys, series are independent and spread across tasks;
without keys there is one series, which callers reduce to one row per day
before these run, so the single partition holds at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

def series_window(keys: Sequence[str], date: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(date)


def lag(x: Column, n: int, w: WindowSpec) -> Column:
    """Value ``n`` rows back; NULL without that many earlier rows."""
    return F.lag(x, n).over(w)


def previous_rows(w: WindowSpec, n: int) -> WindowSpec:
    """The ``n`` rows before the current one, current row excluded."""
    return w.rowsBetween(-n, -1)


def trailing_rows(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def rolling_mean(x: Column, n: int, w: WindowSpec) -> Column:
    return F.avg(x).over(previous_rows(w, n))


def rolling_std(x: Column, n: int, w: WindowSpec) -> Column:
    """Sample standard deviation of the previous ``n`` rows; 0 when undefined."""
    return F.coalesce(F.stddev_samp(x).over(previous_rows(w, n)), F.lit(0.0))


def trailing_mean(x: Column, n: int, w: WindowSpec) -> Column:
    """Mean of the non-NULL values of the current and ``n - 1`` previous rows."""
    return F.avg(x).over(trailing_rows(w, n))


def trailing_sum(x: Column, n: int, w: WindowSpec) -> Column:
    """Sum of the non-NULL values of the current and ``n - 1`` previous rows."""
    return F.sum(x).over(trailing_rows(w, n))


def forward_fill(x: Column, w: WindowSpec) -> Column:
    """Last non-NULL value up to and including the current row."""
    return F.last(x, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding,
                                                          Window.currentRow))


def log1p_target(x: Column) -> Column:
    """ln(1 + x), NULL at or below -1."""
    return F.log1p(x.cast("double"))


def exponential_means(df: DataFrame, specs: Sequence[tuple[str, str, int, bool]],
                      keys: Sequence[str], date: str) -> DataFrame:
    """Exact exponential means of earlier rows, one pass per series.

    ``specs`` lists (output, input column, span, on_log1p). The recursion
    e = (1 - a) * e + a * x is inherently sequential, so each series is one
    pandas group (a series holds at most one row per day) and runs in O(rows)
    over the whole history; series are spread over tasks by their keys. When NULLs
    leave a gap of g rows since the last value, the update is
    ((1 - a) ** g * e + a * x) / ((1 - a) ** g + a).
    """
    fields = [df.schema[k] for k in keys] + [T.StructField(date, T.DateType())]
    fields += [T.StructField(out, T.DoubleType()) for out, _, _, _ in specs]
    schema = T.StructType(fields)
    key_list = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(date, kind="mergesort").reset_index(drop=True)
        result = pdf[[*key_list, date]].copy()
        for out, col, span, on_log in specs:
            x = pdf[col].astype(float).to_numpy()
            if on_log:
                with np.errstate(invalid="ignore", divide="ignore"):
                    x = np.where(x > -1.0, np.log1p(np.where(x > -1.0, x, 0.0)), np.nan)
            means = pd.Series(x).ewm(span=span, adjust=False).mean().shift(1)
            result[out] = means.to_numpy(dtype=float)
        return result

    cols = [*key_list, date, *sorted({c for _, c, _, _ in specs})]
    if key_list:
        return df.select(*cols).groupBy(*key_list).applyInPandas(run, schema)
    single = df.select(*cols).withColumn("_series", F.lit(0))

    def run_single(pdf: pd.DataFrame) -> pd.DataFrame:
        return run(pdf.drop(columns=["_series"]))

    return single.groupBy("_series").applyInPandas(run_single, schema)
