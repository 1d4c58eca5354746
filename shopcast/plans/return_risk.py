"""The chance that a product of an order will be sent back, as the order is placed."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators.splits import HOLDOUT_END, HOLDOUT_START
from shopcast.session import stored
from shopcast.sources.tables import load_tables

#: Days after which an order's returns are in, and days of orders that the risk is learned from.
SETTLED, LEARNED_FROM = 60, 540
#: Lines at the shop's mean rate that each product starts with, so that few sales say little.
PRIOR = 30
#: Columns that the risk is learned from.
SIGNS = ("usual", "amount", "repeated")


def sold_items(lines: DataFrame, orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Each product of each dated order once, with its quantity, how many kinds of line it has, and its
    first return date."""
    items = lines.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("quantity"), F.count_distinct("quantity", "unit_price").alias("kinds"))
    dated = orders.where(F.col("order_date").isNotNull()).groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    back = returns.groupBy("order_id", "product_id").agg(F.min("return_date").alias("return_date"))
    return items.join(dated, "order_id").join(back, ["order_id", "product_id"], "left")


def with_signs(items: DataFrame, history: DataFrame, day: dt.date) -> DataFrame:
    """``items`` with the log odds that their products were returned before ``day``, and their quantity."""
    settled = history.where(F.col("order_date") < F.lit(day - dt.timedelta(days=SETTLED)))
    back = F.count_if(F.col("return_date") < F.lit(day))
    total, returned = settled.agg(F.count(F.lit(1)), back).first()
    mean = (returned + 1) / (total + 20)
    rates = settled.groupBy("product_id").agg(
        ((back + PRIOR * mean) / (F.count(F.lit(1)) + PRIOR)).alias("rate"))
    rate = F.least(F.coalesce("rate", F.lit(mean)), F.lit(0.999))
    signed = items.join(rates, "product_id", "left").select(
        *items.columns, F.log(rate / (1 - rate)).alias("usual"),
        F.log1p(F.greatest("quantity", F.lit(0))).alias("amount"), (F.col("kinds") > 1).cast("double").alias("repeated"))
    return VectorAssembler(inputCols=list(SIGNS), outputCol="signs").transform(signed)


def return_risk(lines: DataFrame, orders: DataFrame, returns: DataFrame, as_of: dt.date = HOLDOUT_START,
                until: dt.date = HOLDOUT_END) -> DataFrame:
    """(order_id, product_id, probability, returned) for the products of all orders from ``as_of`` to ``until``.

    How often a product came back before tells most. How much that and the quantity mean is
    learned from orders of the LEARNED_FROM days before ``as_of``, which see the returns before
    those days as later orders see the returns before ``as_of``. Later returns and orders
    change nothing. Without returned and kept products to learn from, all have the mean risk.
    """
    items = stored(sold_items(lines, orders, returns), "sold-items")
    last = as_of - dt.timedelta(days=SETTLED)
    began = last - dt.timedelta(days=LEARNED_FROM)
    past = with_signs(items.where(F.col("order_date").between(F.lit(began), F.lit(last))), items, began).withColumn(
        "label", F.coalesce(F.col("return_date") < F.lit(as_of), F.lit(False)).cast("double"))
    now = with_signs(items.where(F.col("order_date").between(F.lit(as_of), F.lit(until))), items, as_of)
    rows, back = past.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < back < rows:
        now = LogisticRegression(featuresCol="signs", regParam=1e-5).fit(past.select("signs", "label")).transform(now)
        chance = vector_to_array("probability")[1]
    else:
        chance = F.lit((back + 1) / (rows + 20))
    return now.select("order_id", "product_id", F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6)).alias("probability"),
                      F.col("return_date").isNotNull().alias("returned"))


def line_return_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["order_lines", "shop_orders", "return_lines"])
    return return_risk(t["order_lines"], t["shop_orders"], t["return_lines"])
