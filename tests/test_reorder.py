"""Order quantities per quarter: cheaper than a simple rule, and blind to later snapshots."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopcast.plans.reorder import reorder_plan
from shopcast.sources.tables import read_table
from tests.conftest import data_dir, duck_for

FILL_TO_RECENT_SALES = """
WITH monthly AS (
  SELECT product_id, date_trunc('month', snapshot_date) AS month, arg_max(units_sold, snapshot_date) AS units
  FROM stock_snapshots GROUP BY ALL),
recent AS (
  SELECT p.as_of, p.product_id, avg(m.units) AS units
  FROM plan p JOIN monthly m ON m.product_id = p.product_id AND m.month < p.as_of AND m.month >= p.as_of - INTERVAL 3 MONTH
  GROUP BY ALL)
SELECT needed_units, stock_on_hand + order_units AS planned, greatest(stock_on_hand, 3.6 * units) AS simple
FROM plan JOIN recent USING (as_of, product_id) WHERE needed_units IS NOT NULL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_costs_less_than_filling_up_to_recent_sales(spark, folder):
    con = duck_for(data_dir(folder))
    plan = reorder_plan(read_table(spark, data_dir(folder), "stock_snapshots")).toPandas()
    assert not plan.duplicated(["as_of", "product_id"]).any() and (plan.order_units >= 0).all()
    con.register("plan", plan)
    found = con.execute(FILL_TO_RECENT_SALES).df()
    cost = {name: (9 * (found.needed_units - found[name]).clip(lower=0) + (found[name] - found.needed_units).clip(lower=0)
                   ).mean() for name in ("planned", "simple")}
    print(folder, cost, len(found), (found.needed_units <= found.planned).mean())
    assert len(found) > 100 and cost["planned"] < cost["simple"]


def test_later_snapshots_change_no_order(spark):
    as_of = dt.date(2021, 10, 1)
    rows = read_table(spark, data_dir("sf0.01"), "stock_snapshots")
    later = F.col("snapshot_date") >= F.lit(as_of)
    changed = rows.withColumn("units_sold", F.when(later, F.lit(9999)).otherwise(F.col("units_sold"))).withColumn(
        "stock_on_hand", F.when(later, F.lit(0)).otherwise(F.col("stock_on_hand")))
    plans = [{r.product_id: (r.stock_on_hand, r.order_units) for r in reorder_plan(part, [as_of]).collect()}
             for part in (rows, changed, rows.where(~later))]
    assert plans[0] and plans[0] == plans[1] == plans[2]


def test_few_snapshots(spark):
    """Made-up rows: a new product, one without sales, and an empty table."""
    schema = "snapshot_date date, product_id long, stock_on_hand int, units_sold int"
    rows = [(dt.date(2021, 6, 30), 1, 5, 10), (dt.date(2021, 6, 15), 1, 90, 70), (dt.date(2021, 6, 30), 2, 7, 0)]
    got = reorder_plan(spark.createDataFrame(rows, schema), [dt.date(2021, 7, 1)]).orderBy("product_id").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 5, 25, None), (2, 7, 0, None)]
    assert reorder_plan(spark.createDataFrame([], schema), [dt.date(2021, 7, 1)]).count() == 0
