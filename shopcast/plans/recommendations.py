"""Products that each shopper is likeliest to buy for the first time."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import nsmallest
from itertools import chain, islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators.splits import FORECAST_CUTOFF, HOLDOUT_START
from shopcast.plans.retention import WITHIN, dated_orders
from shopcast.session import stored
from shopcast.sources.tables import load_tables

PLACES = 10


def loyalty(tastes: DataFrame) -> DataFrame:
    """(as_of, prior): how many purchases of its own a shopper needs before they say as much of the
    shopper's taste as the sales of all shoppers do.

    ``tastes`` counts products per (as_of, shopper_id, category) in ``own``. Shoppers' categories are
    taken as draws from a Dirichlet prior around the overall shares; two products of a shopper then
    agree in category more often than chance, the more so the smaller ``prior``. It is 0 if
    they always agree, and very large if they agree no more than chance.
    """
    shares = tastes.groupBy("as_of", "category").agg(F.sum("own").alias("n")).groupBy("as_of").agg(
        (F.sum(F.col("n") * F.col("n")) / F.sum("n") ** 2).alias("chance"))
    pairs = tastes.groupBy("as_of", "shopper_id").agg(
        F.sum("own").alias("n"), F.sum(F.col("own") * (F.col("own") - 1)).alias("same")).where("n > 1").groupBy("as_of").agg(
        F.try_divide(F.sum(F.try_divide("same", F.col("n") - 1)), F.sum("n")).alias("agree"))
    above = F.greatest(F.coalesce("agree", F.lit(1.0)) - F.col("chance"), F.lit(1e-9))
    return shares.join(pairs, "as_of", "left").select(
        "as_of", F.greatest((1 - F.col("chance")) / above - 1, F.lit(0.0)).alias("prior"))


@dataclass
class Shelf:
    """What is known on a date of a category: its share of all purchases, the prior weight of that
    share, and its products as (orders, product_id), those in most orders first."""
    share: float
    prior: float
    products: list[tuple[int, int]]

    def unbought(self, bought: set[int], own: int) -> Iterator[tuple[float, int, int]]:
        """The first PLACES products that aren't ``bought``, as (-score, -orders, product_id).

        ``own`` of the products bought are in this category.
        """
        # How much likelier than others: the shopper's share of the category, drawn towards everyone's.
        lift = (own + self.prior * self.share) / ((len(bought) + self.prior) * self.share)
        left = ((-lift * (orders + 0.5), -orders, product) for orders, product in self.products if product not in bought)
        return islice(left, PLACES)


def shelves(catalog: DataFrame, tastes: DataFrame, dates: Sequence[dt.date]) -> list[dict[str, Shelf]]:
    """The categories on each of ``dates``. ``catalog`` counts the earlier orders of each product in ``orders_0``, ..."""
    sold = {(r.as_of, r.category): r.n for r in tastes.groupBy("as_of", "category").agg(F.sum("own").alias("n")).collect()}
    priors = {r.as_of: r.prior for r in loyalty(tastes).collect()}
    table, found = catalog.toPandas(), []
    for i, day in enumerate(dates):
        total = sum(n for (as_of, _), n in sold.items() if as_of == day)
        ranked = table.sort_values([f"orders_{i}", "product_id"], ascending=[False, True])
        found.append({category: Shelf(max(sold.get((day, category), 0) / max(total, 1), 1e-9), priors.get(day, 1e9),
                                      list(zip(own[f"orders_{i}"].tolist(), own["product_id"].tolist())))
                      for category, own in ranked.groupby("category")})
    return found


def recommend_products(lines: DataFrame, orders: DataFrame, products: DataFrame,
                       dates: Sequence[dt.date] = (HOLDOUT_START, FORECAST_CUTOFF)) -> DataFrame:
    """(as_of, shopper_id, rank, product_id, bought): PLACES products for everyone who bought before ``as_of``.

    A product scores by the earlier orders that hold it, times how much likelier the shopper is than
    others to buy in its category. Within a category the order is the same for everyone, so only its
    first PLACES unbought products can matter. Orders from ``as_of`` on change nothing but ``bought``:
    whether the shopper bought the product within WITHIN days, NULL unless orders reach that far.

    A shopper's purchases become one row, a product once. Each task has the whole catalog and lists
    products for its own shoppers, so that no candidates are shuffled.
    """
    placed = dated_orders(orders).select("order_id", "shopper_id", "order_date")
    earlier = [F.count_if(F.col("order_date") < F.lit(day)).cast("int").alias(f"orders_{i}") for i, day in enumerate(dates)]
    kinds = products.select("product_id", F.coalesce("category", F.lit("")).alias("category"))
    first = (lines.select("order_id", "product_id").repartition("order_id").distinct().join(placed, "order_id")
             .groupBy("shopper_id", "product_id").agg(F.unix_date(F.min("order_date")).alias("first"), *earlier)
             .join(F.broadcast(kinds), "product_id", "left"))
    columns = ["product_id", "category", "first", *(f"orders_{i}" for i in range(len(dates)))]
    shoppers = stored(first.repartition("shopper_id").groupBy("shopper_id").agg(
        F.collect_list(F.struct(*columns)).alias("purchases")), "purchases")

    bought = shoppers.select("shopper_id", F.inline("purchases"))
    sales = bought.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in columns[3:]])
    as_of = F.explode(F.array(*map(F.lit, dates))).alias("as_of")
    tastes = stored(bought.where("category IS NOT NULL").select("*", as_of).where(F.col("first") < F.unix_date("as_of")).groupBy(
        "as_of", "shopper_id", "category").agg(F.count(F.lit(1)).alias("own")), "tastes")
    known = lines.sparkSession.sparkContext.broadcast(
        shelves(kinds.join(sales, "product_id", "left").na.fill(0, columns[3:]), tastes, dates))
    last = orders.agg(F.max("order_date")).first()[0]
    starts = [(day - dt.date(1970, 1, 1)).days for day in dates]
    seen = [last is not None and last >= day + dt.timedelta(days=WITHIN - 1) for day in dates]

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for shopper, ids, categories, firsts in frame.itertuples(index=False):
                when = dict(zip(ids.tolist(), firsts.tolist()))
                for day, start, complete, categories_then in zip(dates, starts, seen, known.value):
                    past = firsts < start
                    if not past.any():
                        continue
                    had, own = set(ids[past].tolist()), Counter(categories[past].tolist())
                    best = nsmallest(PLACES, chain.from_iterable(
                        shelf.unbought(had, own[category]) for category, shelf in categories_then.items()))
                    rows += [(day, shopper, rank, product, when.get(product, start + WITHIN) < start + WITHIN if complete else None)
                             for rank, (_, _, product) in enumerate(best, 1)]
            yield pd.DataFrame(rows, columns=["as_of", "shopper_id", "rank", "product_id", "bought"])

    return shoppers.select("shopper_id", "purchases.product_id", "purchases.category", "purchases.first").mapInPandas(
        listed, "as_of date, shopper_id long, rank int, product_id long, bought boolean")


def product_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every past shopper, to show on the site and in mails."""
    t = load_tables(spark, folder, ["order_lines", "shop_orders", "products"])
    return recommend_products(t["order_lines"], t["shop_orders"], t["products"])
