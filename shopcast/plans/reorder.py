"""How much of every product to order each quarter, so that stock lasts and does not pile up."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.plans.demand import month_number, monthly_sales
from shopcast.session import stored
from shopcast.sources.tables import read_table

#: Share of cases in which stock should last. A missing unit then costs nine times a unit left over.
SERVICE_LEVEL = 0.9
QUARTER_STARTS = tuple(dt.date(2021 + i // 4, 1 + 3 * (i % 4), 1) for i in range(2, 9))
LEVELS = ("last", "recent", "half", "year", "season", "season_before")
INPUTS = (*LEVELS, *(f"month_{m}" for m in range(2, 13)))


def quarter_inputs(sales: DataFrame, until: int) -> DataFrame:
    """What was known of each product at the start of each month, and the ``needed`` units of the
    three months from then on (NULL unless all three are known).

    One row per product and month after its first one, up to ``until``. Levels are mean monthly
    sales: of the last month, three, six and twelve months, and of the same quarter one and two
    years before, all relative to the product's ``level``.
    """
    grid = sales.groupBy("product_id").agg(F.min("month").alias("first")).select(
        "product_id", F.explode(F.sequence(F.col("first"), F.greatest("first", F.lit(until + 2)))).alias("month")).join(
        sales, ["product_id", "month"], "left")
    by_month = Window.partitionBy("product_id").orderBy("month")

    def mean(first: int, last: int) -> Column:
        return F.avg("units").over(by_month.rangeBetween(first, last))

    quarter = by_month.rangeBetween(0, 2)
    known = grid.select(
        "product_id", "month", F.when(F.count("units").over(quarter) == 3, F.sum("units").over(quarter)).alias("needed"),
        mean(Window.unboundedPreceding, -1).alias("all"), mean(-1, -1).alias("last"), mean(-3, -1).alias("recent"),
        mean(-6, -1).alias("half"), mean(-12, -1).alias("year"), mean(-12, -10).alias("season"),
        mean(-24, -22).alias("season_before")).where((F.col("month") <= until) & F.col("all").isNotNull())
    usual = F.coalesce("year", "all")
    scale = F.greatest(usual, F.lit(1.0))
    return known.select("product_id", "month", "needed", scale.alias("level"),
                        *[(F.coalesce(name, usual) / scale).alias(name) for name in LEVELS],
                        *[(F.col("month") % 12 == m - 1).cast("double").alias(f"month_{m}") for m in range(2, 13)])


def enough_for_quarter(inputs: DataFrame, month: int) -> DataFrame:
    """(product_id, enough): units that last the quarter from ``month`` at the SERVICE_LEVEL.

    A regression over all products expects the quarter's sales; the share by which sales then
    exceeded what was expected, at that level, is added. Only quarters that had ended before
    ``month`` teach either. Without any, three months at the usual level are enough.
    """
    rows = VectorAssembler(inputCols=list(INPUTS), outputCol="inputs").transform(inputs)
    past = rows.where((F.col("month") <= month - 3) & F.col("needed").isNotNull()).withColumn(
        "ratio", F.col("needed") / F.col("level"))
    now = rows.where(F.col("month") == month)
    if past.limit(2).count() < 2:
        return now.select("product_id", (3 * F.col("level")).alias("enough"))
    model = LinearRegression(featuresCol="inputs", labelCol="ratio", weightCol="level", predictionCol="expected",
                             regParam=1e-3, solver="normal").fit(past)
    units = F.greatest(F.col("expected"), F.lit(0.1)) * F.col("level")
    # Shares are rounded, so that few different ones are counted; large products weigh more, as in costs.
    excess = F.least(F.round(F.col("needed") / units, 3), F.lit(100.0))
    share = model.transform(past).agg(F.percentile(excess, SERVICE_LEVEL, F.ceil(units).cast("long"))).first()[0]
    return model.transform(now).select("product_id", (units * share).alias("enough"))


def reorder_plan(snapshots: DataFrame, dates: Sequence[dt.date] = QUARTER_STARTS) -> DataFrame:
    """(as_of, product_id, stock_on_hand, order_units, needed_units) on each of ``dates``, firsts of a month.

    Every product with an earlier snapshot has a row. ``order_units`` fills its latest stock up to
    what should last three months in nine of ten cases, and rests on earlier snapshots alone.
    ``needed_units`` is what was then sold, NULL unless all three months are known.
    """
    months = {as_of: as_of.year * 12 + as_of.month - 1 for as_of in dates}
    inputs = stored(quarter_inputs(monthly_sales(snapshots), max(months.values())), "quarter-inputs")
    parts = []
    for as_of, month in months.items():
        stock = snapshots.where(F.col("snapshot_date") < F.lit(as_of)).groupBy("product_id").agg(
            F.max_by("stock_on_hand", "snapshot_date").alias("stock_on_hand"))
        needed = inputs.where(F.col("month") == month).select("product_id", "needed")
        missing = F.ceil(F.coalesce("enough", F.lit(0.0)) - F.greatest("stock_on_hand", F.lit(0)))
        parts.append(stock.join(enough_for_quarter(inputs, month), "product_id", "left").join(
            needed, "product_id", "left").select(
            F.lit(as_of).alias("as_of"), "product_id", "stock_on_hand",
            F.greatest(missing, F.lit(0)).cast("long").alias("order_units"), F.col("needed").alias("needed_units")))
    plan = parts[0]
    for part in parts[1:]:
        plan = plan.unionByName(part)
    return plan


def reorder_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units of every product to order at the start of each quarter."""
    return reorder_plan(read_table(spark, folder, "stock_snapshots"))
