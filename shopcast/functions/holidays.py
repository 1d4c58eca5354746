"""Vietnamese public holidays, the lunar new year countdown and holiday halos.

The holiday calendar is built from the years present in the data, so it holds
at most 16 dates per year: a table whose size is bounded by the calendar and
therefore safe to broadcast against any spine.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# First day of Tết (lunar new year), by year.
TET_FIRST_DAYS: tuple[dt.date, ...] = (
    dt.date(2012, 1, 23), dt.date(2013, 2, 10), dt.date(2014, 1, 31), dt.date(2015, 2, 19),
    dt.date(2016, 2, 8), dt.date(2017, 1, 28), dt.date(2018, 2, 16), dt.date(2019, 2, 5),
    dt.date(2020, 1, 25), dt.date(2021, 2, 12), dt.date(2022, 2, 1), dt.date(2023, 1, 22),
    dt.date(2024, 2, 10),
)

# The Tết holiday window: from 4 days before to 7 days after the first day.
TET_WINDOW = (-4, 7)

# Fixed public holidays as (month, day): New Year, Reunification Day,
# Labour Day and National Day.
FIXED_HOLIDAYS: tuple[tuple[int, int], ...] = ((1, 1), (4, 30), (5, 1), (9, 2))

# A day is "pre" or "post" holiday when a holiday lies 1 to this many days away.
HALO_DAYS = 3

# The countdown to Tết is capped: values of 365 or more are reported as 365.
TET_COUNTDOWN_CAP = 365


def _tet_table(spark: SparkSession, tet_days: Sequence[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d.year, d) for d in tet_days], "year int, tet_date date")


def holiday_calendar(spark: SparkSession, years: DataFrame,
                     tet_days: Sequence[dt.date] = TET_FIRST_DAYS) -> DataFrame:
    """Holiday dates for the distinct ``year`` values of ``years``.

    One row per distinct date, with ``is_tet_window`` 1 inside a Tết window.
    """
    years = years.select(F.col("year").cast("int").alias("year")).distinct()
    tet = years.join(F.broadcast(_tet_table(spark, tet_days)), "year").select(
        F.explode(F.sequence(F.date_add("tet_date", TET_WINDOW[0]),
                             F.date_add("tet_date", TET_WINDOW[1]))).alias("holiday_date"),
        F.lit(1).alias("is_tet_window"))
    fixed = years.select(
        F.explode(F.array(*[F.make_date(F.col("year"), F.lit(m), F.lit(d))
                            for m, d in FIXED_HOLIDAYS])).alias("holiday_date"),
        F.lit(0).alias("is_tet_window"))
    return (tet.unionByName(fixed).groupBy("holiday_date")
            .agg(F.max("is_tet_window").cast("int").alias("is_tet_window")))


def days_to_tet(date: Column, tet_days: Sequence[dt.date] = TET_FIRST_DAYS) -> Column:
    """Days to the next Tết first day on or after ``date``; 365 when none is
    within 0-364 days."""
    days = F.array(*[F.lit(d) for d in sorted(tet_days)])
    candidates = F.filter(days, lambda d: d >= date)
    diff = F.datediff(F.array_min(candidates), date)
    return (F.when(diff.isNull() | (diff > TET_COUNTDOWN_CAP - 1), F.lit(TET_COUNTDOWN_CAP))
            .otherwise(diff).cast("int"))


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("int")


def holiday_flags(spark: SparkSession, dates: DataFrame, date_col: str = "sale_date",
                  tet_days: Sequence[dt.date] = TET_FIRST_DAYS, causal: bool = False) -> DataFrame:
    """Per distinct date of ``dates``: is_holiday, days_to_tet, is_pre_tet_rush,
    is_tet_holiday, is_pre_holiday, is_post_holiday, is_holiday_halo.

    Holidays exist only for years present among the dates, so the last days of
    the final year see no next-year holiday. With ``causal``, no date sees a
    holiday of a later year, as when the dates arrive one day at a time.
    """
    days = dates.select(F.col(date_col)).where(F.col(date_col).isNotNull()).distinct()
    holidays = holiday_calendar(spark, days.select(F.year(date_col).alias("year")), tet_days)
    # Each holiday marks itself and the days up to HALO_DAYS before and after it;
    # the result has at most (2 * HALO_DAYS + 1) rows per holiday.
    offsets = F.explode(F.sequence(F.lit(-HALO_DAYS), F.lit(HALO_DAYS)))
    shifted = holidays.select("holiday_date", offsets.alias("offset")).withColumn(
        date_col, F.date_sub("holiday_date", F.col("offset")))
    if causal:
        shifted = shifted.where(F.year("holiday_date") <= F.year(date_col))
    marks = (shifted
             .select(F.col(date_col),
                     F.when(F.col("offset") == 0, 1).otherwise(0).alias("h"),
                     F.when(F.col("offset") > 0, 1).otherwise(0).alias("pre"),
                     F.when(F.col("offset") < 0, 1).otherwise(0).alias("post"))
             .groupBy(date_col).agg(F.max("h").alias("is_holiday"),
                                    F.max("pre").alias("is_pre_holiday"),
                                    F.max("post").alias("is_post_holiday")))
    # Only Tết days on or after the date itself count, so Tết days before the
    # earliest date can never be chosen and need no separate filter.
    joined = days.join(F.broadcast(marks), date_col, "left")
    countdown = days_to_tet(F.col(date_col), tet_days)
    out = joined.select(
        F.col(date_col),
        _flag("is_holiday").alias("is_holiday"),
        countdown.alias("days_to_tet"),
        _flag("is_pre_holiday").alias("is_pre_holiday"),
        _flag("is_post_holiday").alias("is_post_holiday"))
    return out.select(
        date_col, "is_holiday", "days_to_tet",
        F.when(F.col("days_to_tet").between(1, 21), 1).otherwise(0).alias("is_pre_tet_rush"),
        F.when(F.col("days_to_tet") == 0, 1).otherwise(0).alias("is_tet_holiday"),
        "is_pre_holiday", "is_post_holiday",
        F.greatest("is_holiday", "is_pre_holiday", "is_post_holiday").alias("is_holiday_halo"))
