"""Which shoppers come back: odds of another order, and cohorts by first order."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import chain

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.operators.splits import FORECAST_CUTOFF, HOLDOUT_START
from shopcast.plans.sql import statement
from shopcast.session import stored
from shopcast.sources.tables import read_table

#: Days in which another order counts, and earlier dates whose outcome the odds are learned from.
WITHIN, PAST_DATES = 90, 8
#: Days with orders, of all its shoppers, that a task counts.
TASK_DAYS = 250_000
HABITS = ("silence", "orders", "pace", "last_year", "last_quarter", "last_month", "age", "silence_by_pace", "silence_squared")


def dated_orders(orders: DataFrame) -> DataFrame:
    """Each order with a date once, although its row may repeat."""
    return orders.where(F.col("order_date").isNotNull()).dropDuplicates(["order_id"])


def order_counts(days: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Each shopper's orders before each of ``dates``, counted, and whether another one followed.

    ``days`` has (shopper_id, order_date, orders), partitioned by shopper: days are repeated for the
    dates and counted where they are, without another shuffle. Shoppers without an earlier order have no row.
    """
    marked = days.withColumn("as_of", F.explode(F.array(*map(F.lit, dates)))).where(
        F.col("order_date") < F.date_add("as_of", WITHIN))
    ago = F.datediff("as_of", "order_date")

    def count(within: int | None = None):
        return F.sum(F.when((ago > 0) & (ago <= (within or 10 ** 6)), F.col("orders")).otherwise(0))

    return marked.groupBy("shopper_id", "as_of").agg(
        F.min(F.when(ago > 0, ago)).alias("last"), F.max(ago).alias("first"), count().alias("n"),
        count(365).alias("n_365"), count(91).alias("n_91"), count(30).alias("n_30"), (F.min(ago) <= 0).alias("ordered_again")
    ).where(F.col("n") > 0)


def shopper_habits(counts: DataFrame) -> DataFrame:
    """The HABITS of each shopper and date in ``counts``."""
    log = F.log1p
    pace = F.col("n") / (F.col("first") + 90)  # orders a day; 90 days more, so that one order is no habit
    return counts.select("shopper_id", "as_of", "ordered_again", log("last").alias("silence"), log("n").alias("orders"),
                         F.log(pace).alias("pace"), log("n_365").alias("last_year"), log("n_91").alias("last_quarter"),
                         log("n_30").alias("last_month"), log("first").alias("age"),
                         log(F.col("last") * pace).alias("silence_by_pace"), (log("last") ** 2).alias("silence_squared"))


def return_odds(orders: DataFrame, dates: Sequence[dt.date] = (HOLDOUT_START, FORECAST_CUTOFF)) -> DataFrame:
    """(as_of, shopper_id, probability, ordered_again) for every shopper with an order before ``as_of``.

    The probability of an order within WITHIN days is learned from all shoppers as they stood
    on the PAST_DATES dates before, one for each such span, whose outcome was known by then; so
    later orders change nothing. ``ordered_again`` is NULL unless orders reach beyond the span.
    """
    days = stored(dated_orders(orders).groupBy("shopper_id", "order_date").agg(F.count(F.lit(1)).alias("orders")),
                  "order-days")
    last, rows = days.agg(F.max("order_date"), F.count(F.lit(1))).first()
    past = {as_of: [as_of - dt.timedelta(days=WITHIN * i) for i in range(PAST_DATES + 1)] for as_of in dates}
    counts = stored(order_counts(days.repartition(1 + rows // TASK_DAYS, "shopper_id"), sorted({*chain(*past.values())})),
                    "order-counts")
    everyone = VectorAssembler(inputCols=list(HABITS), outputCol="habits").transform(shopper_habits(counts))
    parts = []
    for as_of in dates:
        habits = everyone.where(F.col("as_of").isin(past[as_of]))
        known = habits.where(F.col("as_of") < F.lit(as_of)).withColumn("label", F.col("ordered_again").cast("double"))
        now = habits.where(F.col("as_of") == F.lit(as_of))
        rows, again = known.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        if 0 < again < rows:
            model = LogisticRegression(featuresCol="habits", regParam=1e-5, maxIter=50).fit(known.select("habits", "label"))
            chance = vector_to_array("probability")[1]
            now = model.transform(now)
        else:
            chance = F.lit((again + 1) / (rows + 2))
        seen = last is not None and last >= as_of + dt.timedelta(days=WITHIN - 1)
        parts.append(now.select("as_of", "shopper_id", F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6)).alias(
            "probability"), F.col("ordered_again") if seen else F.lit(None).cast("boolean").alias("ordered_again")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def shopper_return_odds_job(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each past shopper's return within 90 days, to choose whom to win back."""
    return return_odds(read_table(spark, folder, "shop_orders"))


def first_order_cohorts(orders: DataFrame) -> DataFrame:
    """Shoppers by the month of their first order: how many ordered in each later month, and what.

    Orders are summed per shopper and month before anything else, so a shopper with very many
    orders is a few rows. Months in which nobody of a cohort ordered have no row.
    """
    month = F.trunc("order_date", "month")
    months = dated_orders(orders).groupBy("shopper_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("payment_value").cast("decimal(18,2)")).alias("paid"))
    cohort = F.min("month").over(Window.partitionBy("shopper_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    grid = months.withColumn("cohort_month", cohort).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_shoppers"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(38,2)").alias("payment_value"))
    # All of a cohort order in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_shoppers"))).over(Window.partitionBy("cohort_month"))
    return grid.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_shoppers", "orders", "payment_value",
        (F.col("active_shoppers") / F.col("cohort_size")).alias("retention"))


FIRST_ORDER_COHORTS_SQL = statement("first_order_cohorts")


def first_order_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_order_cohorts(read_table(spark, folder, "shop_orders"))
