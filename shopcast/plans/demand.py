"""Monthly sales of every product, forecast by one model for all of them.

Most products have short histories with gaps. So nothing is fitted for a product alone: a
single regression learns from all products how sales some months ahead follow from a
product's recent, yearly and long-run level and from the season.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.operators.splits import FORECAST_CUTOFF, HOLDOUT_START
from shopcast.sources.tables import read_table

MONTHS = 18
LEVELS = ("recent", "year", "season")
INPUTS = (*LEVELS, "months_ahead", *(f"month_{m}" for m in range(2, 13)))


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def monthly_sales(snapshots: DataFrame) -> DataFrame:
    """(product_id, month, units): what the latest snapshot of each calendar month says was sold."""
    return snapshots.groupBy("product_id", month_number(F.col("snapshot_date")).alias("month")).agg(
        F.max_by("units_sold", "snapshot_date").cast("long").alias("units"))


def demand_inputs(sales: DataFrame, until: int) -> DataFrame:
    """What was known of each product ``months_ahead`` months before each month.

    One row per product, month after its first one (the month ``until`` and those after it
    included) and distance, with the product's ``level``, the mean of all earlier months, and
    its last three months, last year and same calendar month of earlier years relative to it.
    """
    life = sales.groupBy("product_id").agg(F.min("month").alias("first"))
    grid = life.select("product_id", F.explode(F.sequence(F.col("first"), F.lit(until + MONTHS - 1))).alias("month")).join(
        sales, ["product_id", "month"], "left")
    by_month = Window.partitionBy("product_id").orderBy("month")
    same_month = Window.partitionBy("product_id", F.col("month") % 12).orderBy("month")

    def mean(window: Window, first: int, last: int) -> Column:
        return F.avg("units").over(window.rangeBetween(first, last))

    everything = Window.unboundedPreceding
    known = grid.select("product_id", F.col("month").alias("made_in"), mean(by_month, everything, -1).alias("level"),
                        mean(by_month, -3, -1).alias("recent"), mean(by_month, -12, -1).alias("year")).where(
        (F.col("made_in") <= until) & F.col("level").isNotNull())
    seasons = grid.select("product_id", "month", "units", mean(same_month, everything, -12).alias("season_12"),
                          mean(same_month, everything, -24).alias("season_24"))
    ahead = known.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(MONTHS)))).withColumn(
        "month", F.col("made_in") + F.col("months_ahead") - 1).join(seasons, ["product_id", "month"])
    values = {"recent": F.col("recent"), "year": F.col("year"),
              "season": F.when(F.col("months_ahead") <= 12, F.col("season_12")).otherwise(F.col("season_24"))}
    scale = F.greatest("level", F.lit(1.0))
    return ahead.select(
        "product_id", "month", "made_in", scale.alias("level"), "units",
        *[(F.coalesce(value, "level") / scale).alias(name) for name, value in values.items()],
        F.col("months_ahead").cast("double").alias("months_ahead"),
        *[(F.col("month") % 12 == m - 1).cast("double").alias(f"month_{m}") for m in range(2, 13)])


def forecast_demand(snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """(product_id, month, predicted_units) for the MONTHS months from ``as_of``, a first of month.

    Every product with an earlier snapshot is forecast, and only earlier snapshots are used. The
    model is fitted on all products, months and distances; large products weigh more, as errors
    count in units. With too little history to fit it, products keep their level.
    """
    until = as_of.year * 12 + as_of.month - 1
    sales = monthly_sales(snapshots.where(F.col("snapshot_date") < F.lit(as_of)))
    rows = VectorAssembler(inputCols=list(INPUTS), outputCol="inputs").transform(demand_inputs(sales, until))
    past = rows.where((F.col("month") < until) & F.col("units").isNotNull()).withColumn("ratio", F.col("units") / F.col("level"))
    ahead = rows.where(F.col("made_in") == until)
    if past.limit(2).count() == 2:
        ahead = LinearRegression(featuresCol="inputs", labelCol="ratio", weightCol="level", predictionCol="expected",
                                 regParam=1e-3, solver="normal").fit(past).transform(ahead)
    else:
        ahead = ahead.withColumn("expected", F.lit(1.0))
    return ahead.select("product_id", "month", F.greatest(F.col("expected") * F.col("level"), F.lit(0.0)).alias("predicted_units"))


def product_demand(snapshots: DataFrame, dates: Sequence[dt.date] = (HOLDOUT_START, FORECAST_CUTOFF)) -> DataFrame:
    """The forecasts as of each of ``dates`` beside what was then sold, NULL where nothing is known."""
    actual = monthly_sales(snapshots).withColumnRenamed("units", "actual_units")
    parts = [forecast_demand(snapshots, as_of).withColumn("as_of", F.lit(as_of)) for as_of in dates]
    forecasts = parts[0]
    for part in parts[1:]:
        forecasts = forecasts.unionByName(part)
    return forecasts.join(actual, ["product_id", "month"], "left").select(
        "as_of", F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        "product_id", "predicted_units", "actual_units")


def product_demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product expected in each of the next 18 months, for reordering stock."""
    return product_demand(read_table(spark, folder, "stock_snapshots"))
