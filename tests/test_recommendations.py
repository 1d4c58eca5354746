"""Recommended products: as many hits as plain popularity, loyal to categories, blind to later orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopcast.plans.recommendations import recommend_products
from shopcast.sources.tables import load_tables
from tests.conftest import data_dir, duck_for

AS_OF = dt.date(2021, 7, 1)
HITS_OF_POPULAR_PRODUCTS = """
WITH sold AS (
  SELECT DISTINCT o.shopper_id, o.order_id, o.order_date, l.product_id
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id WHERE o.order_date IS NOT NULL),
past AS (SELECT * FROM sold WHERE order_date < DATE '2021-07-01'),
sales AS (SELECT p.product_id, count(s.order_id) AS orders FROM products p LEFT JOIN past s ON s.product_id = p.product_id GROUP BY ALL),
listed AS (
  SELECT s.shopper_id, p.product_id FROM (SELECT DISTINCT shopper_id FROM past) s CROSS JOIN sales p
  WHERE (s.shopper_id, p.product_id) NOT IN (SELECT (shopper_id, product_id) FROM past)
  QUALIFY row_number() OVER (PARTITION BY s.shopper_id ORDER BY p.orders DESC, p.product_id) <= 10)
SELECT count(*), count(*) FILTER ((shopper_id, product_id) IN (
  SELECT (shopper_id, product_id) FROM sold WHERE order_date >= DATE '2021-07-01' AND order_date < DATE '2021-07-01' + 90))
FROM listed
"""


def shop(spark):
    t = load_tables(spark, data_dir("sf0.01"), ["order_lines", "shop_orders", "products"])
    return t["order_lines"], t["shop_orders"], t["products"]


def test_finds_as_many_purchases_as_popular_products_do(spark):
    found = recommend_products(*shop(spark)).toPandas()
    places, hits = duck_for(data_dir("sf0.01")).execute(HITS_OF_POPULAR_PRODUCTS).fetchall()[0]
    first, second = found[found.as_of == AS_OF], found[found.as_of != AS_OF]
    print(places, hits, len(first), first.bought.sum())
    assert len(first) == places and first.bought.sum() >= 0.95 * hits > 0
    assert len(second) and second.bought.isna().all()
    keys = ["as_of", "shopper_id"]
    assert not found.duplicated([*keys, "product_id"]).any()
    assert (found.groupby(keys)["rank"].agg(lambda r: sorted(r) == list(range(1, len(r) + 1)))).all()


def test_later_orders_change_no_list(spark):
    lines, orders, products = shop(spark)
    lists = [{(r.shopper_id, r.rank): r.product_id for r in recommend_products(lines, part, products, [AS_OF]).collect()}
             for part in (orders, orders.where(F.col("order_date") < F.lit(AS_OF)))]
    assert lists[0] and lists[0] == lists[1]


def test_shoppers_of_one_category_are_shown_that_category(spark):
    """Made-up orders: 40 shoppers with three products each, all of one category; one buys everything
    in a category but two products. Category 0 sells ten times as often."""
    products = spark.createDataFrame([(100 * c + i, f"c{c}") for c in range(3) for i in range(20)], "product_id long, category string")
    buys = [(s, 100 * c + (s * 7 + i) % 20) for s in range(40) for c in [0 if s % 10 else 1 + s // 10 % 2] for i in range(3)]
    buys += [(99, 200 + i) for i in range(18)] + [(50, 7777)]  # the last product is not in the catalog
    orders = spark.createDataFrame([(n, s, dt.date(2021, 1, 1)) for n, (s, _) in enumerate(buys)] * 2,
                                   "order_id long, shopper_id long, order_date date")
    lines = spark.createDataFrame([(n, p) for n, (_, p) in enumerate(buys)], "order_id long, product_id long")
    lists = {}
    for r in recommend_products(lines, orders, products, [AS_OF]).orderBy("rank").collect():
        assert r.bought is None and (r.shopper_id, r.product_id) not in buys
        lists.setdefault(r.shopper_id, []).append(r.product_id)
    home = {s: p // 100 for s, p in buys}
    assert set(lists) == set(home) and all(len(x) == 10 for x in lists.values())
    assert all(p // 100 == home[s] for s, x in lists.items() if s < 40 for p in x)
    assert lists[99][:2] == [218, 219]
    assert recommend_products(lines.limit(0), orders, products, [AS_OF]).count() == 0


def test_candidates_are_not_shuffled(spark):
    plan = recommend_products(*shop(spark))._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "Exchange" not in plan
