"""Calendar, Fourier and trend columns as plain Spark expressions.

Everything here is a column expression over one date, so a whole block is a
single ``select`` inside one whole-stage-codegen span, with no shuffle.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Origin of the linear and quadratic trend terms: the first day of trading.
TREND_ORIGIN = dt.date(2012, 7, 4)


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def date_parts(date: Column) -> list[Column]:
    """day_of_week (Monday 0), day_of_month, day_of_year, ISO week_of_year,
    month, quarter and year, all ``int``."""
    return [
        F.weekday(date).alias("day_of_week"),
        F.dayofmonth(date).alias("day_of_month"),
        F.dayofyear(date).alias("day_of_year"),
        F.weekofyear(date).alias("week_of_year"),
        F.month(date).alias("month"),
        F.quarter(date).alias("quarter"),
        F.year(date).alias("year"),
    ]


def calendar_flags(date: Column) -> list[Column]:
    """Weekend, month start and end, quarter end, payday window and double date."""
    day = F.dayofmonth(date)
    month = F.month(date)
    month_end = date == F.last_day(date)
    return [
        _flag(F.weekday(date) >= 5).alias("is_weekend"),
        _flag(day == 1).alias("is_month_start"),
        _flag(month_end).alias("is_month_end"),
        _flag(month_end & (month % 3 == 0)).alias("is_quarter_end"),
        _flag((day >= 25) | (day <= 5)).alias("is_payday_window"),
        _flag(month == day).alias("is_double_date"),
    ]


def fourier(x: Column, period: float, orders: range, name: str) -> list[Column]:
    """``sin_{name}_k`` and ``cos_{name}_k`` of 2*pi*k*x/period for each order k."""
    cols = []
    for k in orders:
        angle = F.lit(2.0 * math.pi * k / period) * x.cast("double")
        cols += [F.sin(angle).alias(f"sin_{name}_{k}"), F.cos(angle).alias(f"cos_{name}_{k}")]
    return cols


def trend(date: Column, origin: dt.date = TREND_ORIGIN) -> list[Column]:
    """Days since ``origin`` and its square (squared in double, never overflowing)."""
    days = F.datediff(date, F.lit(origin))
    return [days.alias("trend_days"),
            (days.cast("double") * days.cast("double")).alias("trend_days_sq")]


def calendar_columns(date: Column, origin: dt.date = TREND_ORIGIN) -> list[Column]:
    """The 25 calendar, Fourier and trend features of one date column."""
    return (date_parts(date) + calendar_flags(date)
            + fourier(F.dayofyear(date), 365.25, range(1, 4), "year")
            + fourier(F.weekday(date), 7.0, range(1, 3), "week")
            + trend(date, origin))


def calendar_features(spine: DataFrame, date_col: str = "sale_date",
                      origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """The spine with the 25 calendar columns appended."""
    return spine.select("*", *calendar_columns(F.col(date_col), origin))
