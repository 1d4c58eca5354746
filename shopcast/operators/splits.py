"""Time-ordered splits, leakage guards and seeded samples of daily series.

Positions come from ``row_number`` over ``partitionBy(*keys).orderBy(date)``,
so a split never looks at the future of a series and stays per series when
keys are given (without keys the input is one row per day).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns that describe an outcome (what happened to the order after it was
# placed); they must never reach model inputs.
OUTCOME_COLUMNS = ("return_date", "return_reason", "refund_amount", "ship_date",
                   "delivery_date", "order_status")

FORECAST_CUTOFF = dt.date(2023, 1, 1)
GUARD_VALIDATION_START = dt.date(2022, 1, 1)
HOLDOUT_START = dt.date(2021, 7, 1)
HOLDOUT_END = dt.date(2022, 12, 31)


def with_positions(df: DataFrame, date: str, keys: Sequence[str] = ()) -> DataFrame:
    """Adds ``_pos`` (0-based position in its series) and ``_n`` (series length)."""
    w = Window.partitionBy(*keys).orderBy(date)
    whole = Window.partitionBy(*keys)
    return (df.withColumn("_pos", F.row_number().over(w) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(whole)))


def expanding_folds(df: DataFrame, date: str, k: int = 3,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Rows assigned to ``k`` expanding time folds.

    With n rows and t = n div (k + 1), fold i tests the t rows from position
    n - (k - i) * t and trains on every earlier row; later rows are in neither
    role. Output: the input columns plus ``fold`` and ``role``.
    """
    pos = with_positions(df, date, keys)
    t = F.floor(F.col("_n") / (k + 1))
    folded = pos.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    test_start = F.col("_n") - (F.lit(k) - F.col("fold")) * t
    role = (F.when(F.col("_pos") < test_start, F.lit("train"))
            .when(F.col("_pos") < test_start + t, F.lit("test")))
    return (folded.withColumn("role", role).where(F.col("role").isNotNull())
            .withColumn("fold", F.col("fold").cast("int")).drop("_pos", "_n"))


def fraction_split(df: DataFrame, date: str, fraction: float = 0.8,
                   keys: Sequence[str] = (), roles: tuple[str, str] = ("train", "validation")
                   ) -> DataFrame:
    """The first floor(fraction * n) rows of each series train, the rest validate."""
    pos = with_positions(df, date, keys)
    cut = F.floor(F.col("_n") * F.lit(fraction))
    return (pos.withColumn("role", F.when(F.col("_pos") < cut, F.lit(roles[0]))
                           .otherwise(F.lit(roles[1])))
            .drop("_pos", "_n"))


def history_before(df: DataFrame, date: str, cutoff: dt.date = FORECAST_CUTOFF) -> DataFrame:
    return df.where(F.col(date) < F.lit(cutoff))


def holdout_mask(date: str, start: dt.date = HOLDOUT_START, end: dt.date = HOLDOUT_END):
    return F.col(date).between(F.lit(start), F.lit(end))


def leak_guard(df: DataFrame, date: str, targets: Sequence[str],
               cutoff: dt.date = FORECAST_CUTOFF, validation_start: dt.date = GUARD_VALIDATION_START,
               deny: Sequence[str] = OUTCOME_COLUMNS, disjoint: bool = False
               ) -> dict[str, DataFrame]:
    """Train and validation inputs and targets, with outcome columns dropped.

    Train is every row before ``cutoff``; validation is ``validation_start`` up
    to the cutoff. As in the original split, validation rows also appear in
    train unless ``disjoint`` is set. Targets keep the date to align on.
    """
    history = history_before(df, date, cutoff)
    validation = history.where(F.col(date) >= F.lit(validation_start))
    train = history.where(F.col(date) < F.lit(validation_start)) if disjoint else history
    dropped = [c for c in (*deny, *targets) if c in df.columns]
    return {
        "x_train": train.drop(*dropped), "y_train": train.select(date, *targets),
        "x_validation": validation.drop(*dropped),
        "y_validation": validation.select(date, *targets),
    }


def dense_spine(df: DataFrame, date: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per calendar day between each series' first and last date.

    Only the per-series bounds are computed from the data; the calendar is
    generated from them, and the series' own rows are joined back on the date.
    ``is_filled`` is 1 for days present in ``df``.
    """
    bounds = df.groupBy(*keys).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    days = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(date))
    present = df.withColumn("is_filled", F.lit(1))
    joined = days.join(present, [*keys, date], "left")
    return joined.withColumn("is_filled", F.coalesce("is_filled", F.lit(0)).cast("int"))


def seeded_sample(df: DataFrame, n: int, seed: int, order_cols: Sequence[str]) -> DataFrame:
    """At most ``n`` rows without replacement, chosen by a seeded hash.

    Every row gets a pseudo-random rank from hashing the seed with its key
    columns, so every row can be drawn and the same seed returns the same
    rows on any partitioning. The top-n is taken per partition and merged,
    so no task holds more than n rows.
    """
    rank = F.xxhash64(F.lit(seed), *[F.col(c) for c in order_cols])
    return df.withColumn("_rank", rank).orderBy("_rank", *order_cols).limit(n).drop("_rank")
