"""Gaps between consecutive events of one key, and exact medians over them.

A naive ``lag`` over every order of a shopper sends all of a hot shopper's
rows (a reseller can hold a large share of all orders) to one task. Instead
the rows are first counted per (key, date) with a map-side combine; a key
then has at most one row per calendar day, so the window below is bounded by
the calendar, not by the number of orders. The multiset of gaps follows
exactly: a (key, date) with ``n`` rows yields ``n - 1`` zero gaps plus one gap
to the key's previous date, if any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_histogram(df: DataFrame, key: str, date: str,
                  group_cols: Sequence[str] = ()) -> DataFrame:
    """Weighted gap values: one row per (group, gap_days) with ``weight`` gaps.

    ``group_cols`` must be columns of ``df`` that are constant per key (for
    example an attribute joined from the key's dimension row).
    """
    counted = (df.where(F.col(date).isNotNull())
               .groupBy(key, date, *group_cols)
               .agg(F.count(F.lit(1)).alias("n_rows")))
    w = Window.partitionBy(key).orderBy(date)
    pairs = counted.withColumn("prev_date", F.lag(date).over(w))
    parts = F.array(
        F.struct(F.lit(0).alias("gap_days"), (F.col("n_rows") - 1).alias("weight")),
        F.struct(F.datediff(F.col(date), F.col("prev_date")).alias("gap_days"),
                 F.when(F.col("prev_date").isNotNull(), F.lit(1)).otherwise(F.lit(0))
                 .cast("long").alias("weight")))
    exploded = pairs.select(*group_cols, F.explode(parts).alias("g"))
    return (exploded.where(F.col("g.weight") > 0)
            .groupBy(*group_cols, F.col("g.gap_days").alias("gap_days"))
            .agg(F.sum("g.weight").alias("weight")))


def weighted_median(hist: DataFrame, value: str, weight: str,
                    group_cols: Sequence[str] = (), out: str = "median") -> DataFrame:
    """Exact median of a weighted histogram, the mean of the two middle values
    for an even total. One row per group (one row, NULL when empty, without groups).

    The histogram has one row per distinct value, so the ordered window is
    small even when the underlying rows are not.
    """
    order = Window.partitionBy(*group_cols).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols)
    ranked = (hist.withColumn("_cum", F.sum(weight).over(order))
              .withColumn("_total", F.sum(weight).over(whole)))
    k_low = F.floor((F.col("_total") + 1) / 2)
    k_high = F.floor(F.col("_total") / 2) + 1
    low = F.min(F.when(F.col("_cum") >= k_low, F.col(value)))
    high = F.min(F.when(F.col("_cum") >= k_high, F.col(value)))
    agg_exprs: list[Column] = [((low + high) / 2.0).cast("double").alias(out),
                               F.sum(weight).cast("long").alias("n_values")]
    if group_cols:
        return ranked.groupBy(*group_cols).agg(*agg_exprs)
    return ranked.agg(*agg_exprs)


def row_gaps(df: DataFrame, key: str, date: str, keep: Sequence[str],
             tiebreak: str | None = None) -> DataFrame:
    """Per input row, days since the key's previous row (NULL on its first row).

    Rows sharing a (key, date) get one positive gap and zeros for the rest;
    the positive gap goes to the row with the smallest ``tiebreak`` value.
    Rows are numbered within their (key, date) and joined with the key's dates
    on that pair, so a hot key is spread over its days. Rows without a key
    count as one key.
    """
    extra = [c for c in (key, date, tiebreak) if c and c not in keep]
    rows = df.where(F.col(date).isNotNull()).select(
        *keep, *extra, F.col(key).isNull().alias("_no_key"),
        F.coalesce(F.col(key), F.lit(0).cast(df.schema[key].dataType)).alias("_key"))
    day = ["_key", "_no_key", date]
    numbered = rows.withColumn("_number", F.row_number().over(
        Window.partitionBy(*day).orderBy(tiebreak or date)))
    previous = F.lag(date).over(Window.partitionBy("_key", "_no_key").orderBy(date))
    dates = rows.select(*day).distinct().withColumn("_gap", F.datediff(F.col(date), previous))
    gap = F.when(F.col("_number") == 1, F.col("_gap")).otherwise(F.lit(0))
    return numbered.join(dates, day).select(*keep, gap.cast("int").alias("gap_days"))
