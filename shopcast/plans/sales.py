"""What was sold together, and what promotions brought in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.plans.sql import statement
from shopcast.session import stored
from shopcast.sources.tables import load_tables, read_table

MONEY = "decimal(18,2)"


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Each pair of products that orders contain together, and its lift: how much more often
    that happens than if products were spread over orders by chance.

    Repeated lines are removed before the shuffle. Pairs are made inside orders, where a
    best-selling product is one entry; it never is a join key on its own rows.
    """
    items = stored(lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct(), "order-items")
    counts = stored(items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")), "product-orders")
    total = lines.agg(F.count_distinct("order_id")).first()[0]
    pairs = items.withColumnRenamed("product_id", "product_a").join(
        items.withColumnRenamed("product_id", "product_b"), "order_id").where("product_a < product_b").groupBy(
        "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("product_id").alias(f"product_{side}"),
                                         F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = statement("products_bought_together")


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together(read_table(spark, folder, "order_lines"))


def promotion_results(lines: DataFrame, orders: DataFrame, promos: DataFrame) -> DataFrame:
    """What each promotion sold and gave away, and how many of its lines lie outside its dates.

    A line counts for both promotions that it names, once if they are the same. Lines are
    summed per promotion and order, then per promotion and day, before they meet the promotions,
    so a promotion on a large share of all lines is one row a day.
    """
    codes = F.array_distinct(F.array_compact(F.array("promo_id", "promo_id_2")))
    discount = F.col("discount_amount").cast(MONEY)
    named = lines.select("order_id", F.explode(codes).alias("promo_id"), discount.alias("discount"),
                         (F.col("quantity") * F.col("unit_price").cast(MONEY) - discount).alias("net_revenue"))
    per_order = named.groupBy("promo_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("discount").alias("discount"), F.sum("net_revenue").alias("net_revenue"))
    dates = orders.groupBy("order_id").agg(F.max("order_date").alias("order_date"))
    per_day = per_order.join(dates, "order_id", "left").groupBy("promo_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), *[F.sum(c).alias(c) for c in ("lines", "discount", "net_revenue")])
    off = (F.col("order_date") < F.col("start_date")) | (F.col("order_date") > F.col("end_date"))

    def total(column, kind: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind)

    return promos.select("promo_id", "start_date", "end_date").join(per_day, "promo_id", "left").groupBy("promo_id").agg(
        total("lines", "long").alias("lines"), total("orders", "long").alias("orders"),
        total("discount", "decimal(38,2)").alias("discount"), total("net_revenue", "decimal(38,2)").alias("net_revenue"),
        total(F.when(off, F.col("lines")), "long").alias("lines_off_dates"))


PROMOTION_RESULTS_SQL = statement("promotion_results")


def promotion_results_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["order_lines", "shop_orders", "promos"])
    return promotion_results(t["order_lines"], t["shop_orders"], t["promos"])


def order_profit(orders: DataFrame, lines: DataFrame, products: DataFrame, returns: DataFrame,
                 shipments: DataFrame) -> DataFrame:
    """What each order earned after discounts, cost of goods and refunds; shipping fees stand beside.

    Every table is summed per order before it meets the orders, and lines per order and product
    before they meet the catalog. Lines without a known cost add none and are counted.
    """
    discount = F.col("discount_amount").cast(MONEY)
    per_product = lines.groupBy("order_id", "product_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price").cast(MONEY) - discount).alias("net"),
        F.sum("quantity").cast("long").alias("quantity"), F.count(F.lit(1)).alias("lines"))
    costs = products.where(F.col("cogs").isNotNull()).select("product_id", F.col("cogs").cast(MONEY).alias("cogs"))
    sold = per_product.join(costs, "product_id", "left").groupBy("order_id").agg(
        F.sum("net").alias("net_revenue"), F.sum(F.col("quantity") * F.col("cogs")).alias("cost"),
        F.sum(F.when(F.col("cogs").isNull(), F.col("lines"))).alias("lines_without_cost"))
    refunds = returns.groupBy("order_id").agg(F.sum(F.col("refund_amount").cast(MONEY)).alias("refunds"))
    fees = shipments.groupBy("order_id").agg(F.sum(F.col("shipping_fee").cast(MONEY)).alias("shipping_fees"))
    out = orders.select("order_id", "order_date", "order_status").dropDuplicates(["order_id"])
    for part in (sold, refunds, fees):
        out = out.join(part, "order_id", "left")

    def money(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("decimal(38,2)")

    return out.select("order_id", "order_date", "order_status", money("net_revenue").alias("net_revenue"),
                      money("cost").alias("cost"), F.coalesce("lines_without_cost", F.lit(0)).alias("lines_without_cost"),
                      money("refunds").alias("refunds"), money("shipping_fees").alias("shipping_fees"),
                      (money("net_revenue") - money("cost") - money("refunds")).cast("decimal(38,2)").alias("profit"))


ORDER_PROFIT_SQL = statement("order_profit")


def order_profit_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["shop_orders", "order_lines", "products", "return_lines", "shipments"])
    return order_profit(t["shop_orders"], t["order_lines"], t["products"], t["return_lines"], t["shipments"])
