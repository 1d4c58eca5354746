"""Business questions over the shop tables.

Each question is a function of DataFrames returning a small result
DataFrame, plus a ``*_job(spark, folder)`` that reads the tables it needs.
Fact tables are reduced before they meet a dimension, and hot keys (a
reseller shopper, a best-selling product) never become a join or window key
on raw fact rows. Each query with an exact answer has its SQL statement of
that answer beside it, written for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators.gaps import gap_histogram, row_gaps, weighted_median
from shopcast.sources.tables import load_tables, read_table

MONEY = "decimal(18,2)"
CANCELLED = "cancelled"


def _money_sum(col: F.Column) -> F.Column:
    """Exact to-the-cent sum of a two-decimal double."""
    return F.sum(col.cast(MONEY)).cast("decimal(38,2)")


def unit_margin() -> F.Column:
    """(price - cogs) / price; NULL when an input is NULL or the price is 0."""
    return F.try_divide(F.col("price") - F.col("cogs"), F.col("price")).cast("double")


# --------------------------------------------------------------------------
# Repurchase gaps
# --------------------------------------------------------------------------

def median_repurchase_gap(orders: DataFrame) -> DataFrame:
    """Exact median of all gaps between a shopper's consecutive dated orders."""
    hist = gap_histogram(orders, "shopper_id", "order_date")
    return weighted_median(hist, "gap_days", "weight", out="median_gap_days") \
        .select("median_gap_days")


MEDIAN_REPURCHASE_GAP_SQL = """
WITH g AS (
  SELECT date_diff('day', lag(order_date) OVER (PARTITION BY shopper_id ORDER BY order_date),
                   order_date) AS gap
  FROM shop_orders WHERE order_date IS NOT NULL)
SELECT CAST(median(gap) AS DOUBLE) AS median_gap_days FROM g WHERE gap IS NOT NULL
"""


def median_repurchase_gap_by_age_group(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Exact median gap per age group of the shopper (unknown shoppers form NULL)."""
    # Gaps are counted per shopper before the join, so no shopper's orders travel.
    gaps = gap_histogram(orders.withColumn("shopper", F.col("shopper_id")), "shopper_id", "order_date",
                         group_cols=["shopper"])
    ages = shoppers.select(F.col("shopper_id").alias("shopper"), "age_group")
    hist = gaps.join(ages, "shopper", "left").groupBy("age_group", "gap_days").agg(
        F.sum("weight").alias("weight"))
    med = weighted_median(hist, "gap_days", "weight", ["age_group"], out="median_gap_days")
    return med.select("age_group", "median_gap_days", F.col("n_values").alias("gaps"))


MEDIAN_REPURCHASE_GAP_BY_AGE_GROUP_SQL = """
WITH g AS (
  SELECT o.shopper_id,
         date_diff('day', lag(o.order_date) OVER (PARTITION BY o.shopper_id ORDER BY o.order_date),
                   o.order_date) AS gap
  FROM shop_orders o WHERE o.order_date IS NOT NULL)
SELECT s.age_group, CAST(median(g.gap) AS DOUBLE) AS median_gap_days, count(*) AS gaps
FROM g LEFT JOIN shoppers s ON s.shopper_id = g.shopper_id
WHERE g.gap IS NOT NULL
GROUP BY s.age_group
"""


def shopper_order_gaps(orders: DataFrame) -> DataFrame:
    """Every dated order row with the days since the shopper's previous row.

    Among one shopper's orders on one date, the smallest order_id takes the
    gap to the previous date and the others get 0.
    """
    return row_gaps(orders, "shopper_id", "order_date",
                    keep=["order_id", "shopper_id", "order_date"], tiebreak="order_id")


SHOPPER_ORDER_GAPS_SQL = """
SELECT order_id, shopper_id, order_date,
       CAST(date_diff('day', lag(order_date) OVER (PARTITION BY shopper_id ORDER BY order_date, order_id),
                      order_date) AS INTEGER) AS gap_days
FROM shop_orders WHERE order_date IS NOT NULL
"""


def approx_median_repurchase_gap(orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median gap from a mergeable quantile sketch.

    ``percentile_approx`` with ``accuracy`` a has a rank error of at most
    N / a, so the default keeps it within 0.1% of N. Gaps come from
    :func:`row_gaps`, whose plan has no hot key, and the sketch is combined
    map-side, so no task sees more than its own split.
    """
    gaps = row_gaps(orders, "shopper_id", "order_date", keep=["shopper_id"])
    return gaps.agg(F.percentile_approx("gap_days", 0.5, accuracy).cast("double")
                    .alias("median_gap_days"))


# --------------------------------------------------------------------------
# Catalog margins
# --------------------------------------------------------------------------

def top_margin_segment(products: DataFrame) -> DataFrame:
    """Segment with the highest mean unit margin; ties to the smallest name."""
    per_segment = (products.groupBy("segment").agg(F.avg(unit_margin()).alias("avg_margin"))
                   .where(F.col("avg_margin").isNotNull()))
    return per_segment.orderBy(F.desc("avg_margin"), F.asc("segment")).limit(1)


TOP_MARGIN_SEGMENT_SQL = """
SELECT segment, avg(CASE WHEN price IS NULL OR price = 0 OR cogs IS NULL THEN NULL
                         ELSE (price - cogs) / price END) AS avg_margin
FROM products GROUP BY segment
HAVING avg_margin IS NOT NULL
ORDER BY avg_margin DESC, segment ASC LIMIT 1
"""


def margin_by_category_segment(products: DataFrame) -> DataFrame:
    """Mean unit margin and product count per (category, segment)."""
    return products.groupBy("category", "segment").agg(
        F.avg(unit_margin()).alias("avg_margin"),
        F.count(F.lit(1)).alias("products"))


MARGIN_BY_CATEGORY_SEGMENT_SQL = """
SELECT category, segment,
       avg(CASE WHEN price IS NULL OR price = 0 OR cogs IS NULL THEN NULL
                ELSE (price - cogs) / price END) AS avg_margin,
       count(*) AS products
FROM products GROUP BY category, segment
"""


# --------------------------------------------------------------------------
# Returns
# --------------------------------------------------------------------------

def top_return_reason(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Most frequent (category, return reason) pair over all return rows.

    Returns are counted per (product, reason) first, so the join to the
    catalog sees one row per pair instead of every return of a hot product.
    """
    per_product = returns.groupBy("product_id", "return_reason").agg(
        F.count(F.lit(1)).alias("n"))
    joined = per_product.join(products.select("product_id", "category"), "product_id")
    counts = joined.groupBy("category", "return_reason").agg(
        F.sum("n").cast("long").alias("return_count"))
    return counts.orderBy(F.desc("return_count"), F.asc_nulls_last("category"),
                          F.asc_nulls_last("return_reason")).limit(1)


TOP_RETURN_REASON_SQL = """
SELECT p.category, r.return_reason, count(*) AS return_count
FROM return_lines r JOIN products p ON p.product_id = r.product_id
GROUP BY p.category, r.return_reason
ORDER BY return_count DESC, p.category ASC NULLS LAST, r.return_reason ASC NULLS LAST
LIMIT 1
"""


def _line_return_counts(products: DataFrame, lines: DataFrame, returns: DataFrame,
                        group_cols: list[str]) -> DataFrame:
    """Joined-row and matched-row counts of products x lines x returns per group.

    The left join of a line to its returns yields max(r, 1) rows, r of them
    matched, where r counts the returns of that (order, product). Computing r
    per (order, product) and summing per product before touching the catalog
    keeps a best-selling product from landing in one task.
    """
    per_line = returns.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("r"))
    lined = lines.select("order_id", "product_id").join(
        per_line, ["order_id", "product_id"], "left")
    r = F.coalesce(F.col("r"), F.lit(0))
    per_product = lined.groupBy("product_id").agg(
        F.sum(F.greatest(r, F.lit(1))).alias("joined_rows"),
        F.sum(r).alias("matched_rows"))
    joined = per_product.join(products.select("product_id", *group_cols), "product_id")
    return joined.groupBy(*group_cols).agg(
        F.sum("joined_rows").cast("long").alias("lines"),
        F.sum("matched_rows").cast("long").alias("matched"))


def return_rate_by_size(products: DataFrame, lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Matched return rows over all joined rows per size (NULL size is a group)."""
    counts = _line_return_counts(products, lines, returns, ["size"])
    return counts.select("size", (F.col("matched") / F.col("lines")).cast("double")
                         .alias("return_rate"))


RETURN_RATE_BY_SIZE_SQL = """
SELECT p.size, CAST(count(r.return_id) AS DOUBLE) / count(*) AS return_rate
FROM products p JOIN order_lines l ON l.product_id = p.product_id
LEFT JOIN return_lines r ON r.order_id = l.order_id AND r.product_id = l.product_id
GROUP BY p.size
"""


def return_rate_by_category_and_size(products: DataFrame, lines: DataFrame,
                                     returns: DataFrame) -> DataFrame:
    """As :func:`return_rate_by_size`, per (category, size), with the row count."""
    counts = _line_return_counts(products, lines, returns, ["category", "size"])
    return counts.select("category", "size",
                         (F.col("matched") / F.col("lines")).cast("double").alias("return_rate"),
                         "lines")


RETURN_RATE_BY_CATEGORY_AND_SIZE_SQL = """
SELECT p.category, p.size, CAST(count(r.return_id) AS DOUBLE) / count(*) AS return_rate,
       count(*) AS lines
FROM products p JOIN order_lines l ON l.product_id = p.product_id
LEFT JOIN return_lines r ON r.order_id = l.order_id AND r.product_id = l.product_id
GROUP BY p.category, p.size
"""


# --------------------------------------------------------------------------
# Traffic, promotions, payments
# --------------------------------------------------------------------------

def lowest_bounce_source(traffic: DataFrame) -> DataFrame:
    """Traffic source with the lowest plain mean bounce rate."""
    per_source = (traffic.groupBy("traffic_source")
                  .agg(F.avg("bounce_rate").alias("avg_bounce_rate"))
                  .where(F.col("avg_bounce_rate").isNotNull()))
    return per_source.orderBy(F.asc("avg_bounce_rate"), F.asc("traffic_source")).limit(1)


LOWEST_BOUNCE_SOURCE_SQL = """
SELECT traffic_source, avg(bounce_rate) AS avg_bounce_rate
FROM site_traffic GROUP BY traffic_source
HAVING avg(bounce_rate) IS NOT NULL
ORDER BY avg_bounce_rate ASC, traffic_source ASC LIMIT 1
"""


def promo_line_share(lines: DataFrame) -> DataFrame:
    """Percentage of order lines carrying a promotion code."""
    return lines.agg(F.try_divide(F.lit(100.0) * F.count("promo_id"), F.count(F.lit(1)))
                     .cast("double").alias("promo_line_pct"))


PROMO_LINE_SHARE_SQL = """
SELECT 100.0 * count(promo_id) / count(*) AS promo_line_pct FROM order_lines
"""


def top_installment_plan(orders: DataFrame) -> DataFrame:
    """Installment count with the highest mean payment value."""
    per_plan = (orders.groupBy("installments")
                .agg(F.avg("payment_value").alias("avg_payment_value"))
                .where(F.col("avg_payment_value").isNotNull()))
    return per_plan.orderBy(F.desc("avg_payment_value"), F.asc("installments")).limit(1)


TOP_INSTALLMENT_PLAN_SQL = """
SELECT installments, avg(payment_value) AS avg_payment_value
FROM shop_orders GROUP BY installments
HAVING avg(payment_value) IS NOT NULL
ORDER BY avg_payment_value DESC, installments ASC LIMIT 1
"""


# --------------------------------------------------------------------------
# Orders and shoppers
# --------------------------------------------------------------------------

def top_age_group(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Age group with the most distinct orders per distinct ordering shopper."""
    ages = shoppers.where(F.col("age_group").isNotNull()).select("shopper_id", "age_group")
    # Orders are counted per shopper before the join, so every shopper is one row there.
    counts = (orders.select("shopper_id", "order_id").distinct()
              .groupBy("shopper_id").agg(F.count(F.lit(1)).alias("orders")))
    per_group = counts.join(ages, "shopper_id").groupBy("age_group").agg(
        (F.sum("orders") / F.count(F.lit(1))).cast("double").alias("orders_per_shopper"))
    return per_group.orderBy(F.desc("orders_per_shopper"), F.asc("age_group")).limit(1)


TOP_AGE_GROUP_SQL = """
SELECT s.age_group,
       CAST(count(DISTINCT o.order_id) AS DOUBLE) / count(DISTINCT o.shopper_id) AS orders_per_shopper
FROM shop_orders o JOIN shoppers s ON s.shopper_id = o.shopper_id
WHERE s.age_group IS NOT NULL
GROUP BY s.age_group
ORDER BY orders_per_shopper DESC, s.age_group ASC LIMIT 1
"""


def cancelled_by_payment_method(orders: DataFrame) -> DataFrame:
    """Cancelled order rows per payment method, most frequent first."""
    return (orders.where(F.col("order_status") == CANCELLED)
            .groupBy("payment_method").agg(F.count(F.lit(1)).alias("cancelled_orders"))
            .orderBy(F.desc("cancelled_orders"), F.asc_nulls_last("payment_method")))


CANCELLED_BY_PAYMENT_METHOD_SQL = """
SELECT payment_method, count(*) AS cancelled_orders
FROM shop_orders WHERE order_status = 'cancelled'
GROUP BY payment_method ORDER BY cancelled_orders DESC, payment_method
"""


def cancelled_by_payment_and_month(orders: DataFrame) -> DataFrame:
    """Cancelled order rows per payment method and order month."""
    return (orders.where(F.col("order_status") == CANCELLED)
            .groupBy("payment_method", F.trunc("order_date", "month").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("cancelled_orders")))


CANCELLED_BY_PAYMENT_AND_MONTH_SQL = """
SELECT payment_method, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(*) AS cancelled_orders
FROM shop_orders WHERE order_status = 'cancelled'
GROUP BY ALL
"""


def _home_zip_order_revenue(orders: DataFrame, shoppers: DataFrame, regions: DataFrame,
                            lines: DataFrame) -> DataFrame:
    """Line revenue by region and month of orders delivered to the shopper's home zip.

    Revenue is unit_price + unit_price per line. Lines are summed per order, and
    orders per shopper, zip and month, before they meet the shoppers, so a shopper
    with very many orders is a few rows there. Each order row and each region
    listing of its zip counts, as in a join of the rows themselves.
    """
    per_order = lines.groupBy("order_id").agg(
        F.sum(F.col("unit_price").cast(MONEY) + F.col("unit_price").cast(MONEY))
        .alias("line_revenue"))
    homes = shoppers.select("shopper_id", F.col("zip").alias("home_zip"))
    o = orders.select("order_id", "shopper_id", "zip", F.trunc("order_date", "month").alias("order_month"))
    per_shopper = (o.join(per_order, "order_id").groupBy("shopper_id", "zip", "order_month")
                   .agg(F.sum("line_revenue").cast("decimal(38,2)").alias("line_revenue")))
    matched = per_shopper.join(homes, "shopper_id").where(F.col("zip") == F.col("home_zip"))
    return matched.join(regions.select("zip", "region"), "zip")


def revenue_by_region(orders: DataFrame, shoppers: DataFrame, regions: DataFrame,
                      lines: DataFrame) -> DataFrame:
    """Line revenue per region for orders shipped to the shopper's home zip."""
    joined = _home_zip_order_revenue(orders, shoppers, regions, lines)
    return (joined.groupBy("region")
            .agg(F.sum("line_revenue").cast("decimal(38,2)").alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc("region")))


REVENUE_BY_REGION_SQL = """
SELECT g.region, CAST(sum(CAST(l.unit_price AS DECIMAL(18,2)) + CAST(l.unit_price AS DECIMAL(18,2)))
                      AS DECIMAL(38,2)) AS revenue
FROM shop_orders o
JOIN shoppers s ON s.shopper_id = o.shopper_id
JOIN zip_regions g ON g.zip = s.zip AND g.zip = o.zip
JOIN order_lines l ON l.order_id = o.order_id
GROUP BY g.region ORDER BY revenue DESC
"""


def region_revenue_by_month(orders: DataFrame, shoppers: DataFrame, regions: DataFrame,
                            lines: DataFrame) -> DataFrame:
    """As :func:`revenue_by_region`, per region and order month."""
    joined = _home_zip_order_revenue(orders, shoppers, regions, lines)
    return (joined.groupBy("region", "order_month")
            .agg(F.sum("line_revenue").cast("decimal(38,2)").alias("revenue")))


REGION_REVENUE_BY_MONTH_SQL = """
SELECT g.region, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
       CAST(sum(CAST(l.unit_price AS DECIMAL(18,2)) + CAST(l.unit_price AS DECIMAL(18,2)))
            AS DECIMAL(38,2)) AS revenue
FROM shop_orders o
JOIN shoppers s ON s.shopper_id = o.shopper_id
JOIN zip_regions g ON g.zip = s.zip AND g.zip = o.zip
JOIN order_lines l ON l.order_id = o.order_id
GROUP BY ALL
"""


def approx_distinct_shoppers_by_region(orders: DataFrame, regions: DataFrame,
                                       rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering shoppers per region and order month.

    HyperLogLog++ sketches merge map-side, so a hot shopper or month costs no
    more than any other; ``rsd`` 0.01 keeps nearly every group well inside 5%.
    """
    o = (orders.where(F.col("zip").isNotNull() & F.col("order_date").isNotNull())
         .select("shopper_id", "zip", F.trunc("order_date", "month").alias("order_month")))
    joined = o.join(regions.select("zip", "region"), "zip")
    return joined.groupBy("region", "order_month").agg(
        F.approx_count_distinct("shopper_id", rsd).cast("long").alias("shoppers"))


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def median_repurchase_gap_job(spark: SparkSession, folder: str) -> DataFrame:
    return median_repurchase_gap(read_table(spark, folder, "shop_orders"))


def median_repurchase_gap_by_age_group_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["shop_orders", "shoppers"])
    return median_repurchase_gap_by_age_group(t["shop_orders"], t["shoppers"])


def shopper_order_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return shopper_order_gaps(read_table(spark, folder, "shop_orders"))


def approx_median_repurchase_gap_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_median_repurchase_gap(read_table(spark, folder, "shop_orders"))


def top_margin_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_margin_segment(read_table(spark, folder, "products"))


def margin_by_category_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    return margin_by_category_segment(read_table(spark, folder, "products"))


def top_return_reason_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["return_lines", "products"])
    return top_return_reason(t["return_lines"], t["products"])


def return_rate_by_size_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["products", "order_lines", "return_lines"])
    return return_rate_by_size(t["products"], t["order_lines"], t["return_lines"])


def return_rate_by_category_and_size_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["products", "order_lines", "return_lines"])
    return return_rate_by_category_and_size(t["products"], t["order_lines"], t["return_lines"])


def lowest_bounce_source_job(spark: SparkSession, folder: str) -> DataFrame:
    return lowest_bounce_source(read_table(spark, folder, "site_traffic"))


def promo_line_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return promo_line_share(read_table(spark, folder, "order_lines"))


def top_installment_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_installment_plan(read_table(spark, folder, "shop_orders"))


def top_age_group_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["shop_orders", "shoppers"])
    return top_age_group(t["shop_orders"], t["shoppers"])


def cancelled_by_payment_method_job(spark: SparkSession, folder: str) -> DataFrame:
    return cancelled_by_payment_method(read_table(spark, folder, "shop_orders"))


def cancelled_by_payment_and_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return cancelled_by_payment_and_month(read_table(spark, folder, "shop_orders"))


def revenue_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["shop_orders", "shoppers", "zip_regions", "order_lines"])
    return revenue_by_region(t["shop_orders"], t["shoppers"], t["zip_regions"], t["order_lines"])


def region_revenue_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["shop_orders", "shoppers", "zip_regions", "order_lines"])
    return region_revenue_by_month(t["shop_orders"], t["shoppers"], t["zip_regions"],
                                   t["order_lines"])


def approx_distinct_shoppers_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["shop_orders", "zip_regions"])
    return approx_distinct_shoppers_by_region(t["shop_orders"], t["zip_regions"])
