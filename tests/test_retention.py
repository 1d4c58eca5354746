"""Return odds and cohorts: laws, accuracy and small cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopcast.plans.retention import first_order_cohorts, order_counts, return_odds, shopper_return_odds_job
from shopcast.sources.tables import read_table
from tests.conftest import data_dir

AS_OF = dt.date(2021, 7, 1)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_odds_beat_the_true_share(spark, name):
    got = shopper_return_odds_job(spark, data_dir(name)).toPandas()
    orders = read_table(spark, data_dir(name), "shop_orders").where("order_date IS NOT NULL").toPandas()
    for as_of, own in got.groupby("as_of"):
        assert sorted(own["shopper_id"]) == sorted(set(orders.loc[orders["order_date"] < as_of, "shopper_id"]))
    assert ((got["probability"] > 0) & (got["probability"] < 1)).all()
    assert got.loc[got["as_of"] != AS_OF, "ordered_again"].isna().all()
    own = got[got["as_of"] == AS_OF]
    within = (orders["order_date"] >= AS_OF) & (orders["order_date"] < AS_OF + dt.timedelta(days=90))
    again = own["shopper_id"].isin(orders.loc[within, "shopper_id"]).to_numpy()
    assert (own["ordered_again"].astype(bool).to_numpy() == again).all()
    loss = -np.log(np.where(again, own["probability"], 1 - own["probability"])).mean()
    share = again.mean()
    assert loss < 0.9 * -(share * np.log(share) + (1 - share) * np.log(1 - share))


def test_later_and_repeated_orders_change_nothing(spark):
    orders = read_table(spark, data_dir("sf0.001"), "shop_orders").select("order_id", "shopper_id", "order_date")
    before = orders.where(F.col("order_date") < F.lit(AS_OF))

    def odds(rows):
        return {r.shopper_id: r.probability for r in return_odds(rows, [AS_OF]).collect()}

    want = odds(orders)
    assert odds(before) == pytest.approx(want)
    assert odds(orders.unionByName(orders)) == pytest.approx(want)
    assert return_odds(before.limit(0), [AS_OF]).count() == 0
    (row,) = return_odds(before.limit(1), [AS_OF]).collect()
    assert 0 < row.probability < 1 and row.ordered_again is None


def test_days_are_shuffled_before_they_are_repeated(spark):
    days = spark.createDataFrame([(7, dt.date(2021, 1, 1), 2), (7, dt.date(2021, 6, 30), 1), (8, AS_OF, 1)],
                                 "shopper_id long, order_date date, orders long")
    counts = order_counts(days.repartition(3, "shopper_id"), [AS_OF, dt.date(2021, 4, 1)])
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [tuple(r)[2:] for r in counts.orderBy("as_of").collect()] == [(90, 90, 2, 2, 2, 0, False), (1, 181, 3, 3, 1, 1, False)]


def test_cohorts_by_hand(spark):
    d = dt.date
    rows = [(1, 7, d(2020, 1, 31), 1.1), (1, 7, d(2020, 1, 31), 1.1), (2, 7, d(2020, 3, 1), None), (3, 8, d(2020, 1, 1), 2.2),
            (4, 8, None, 5.0), (5, 9, d(2020, 3, 1), 3.3), (6, 7, d(2020, 3, 9), 0.1)]
    orders = spark.createDataFrame(rows, "order_id long, shopper_id long, order_date date, payment_value double")
    got = [(str(r.cohort_month), r.months_since, r.cohort_size, r.active_shoppers, r.orders, float(r.payment_value), r.retention)
           for r in first_order_cohorts(orders).orderBy("cohort_month", "months_since").collect()]
    assert got == [("2020-01-01", 0, 2, 2, 2, 3.3, 1.0), ("2020-01-01", 2, 2, 1, 2, 0.1, 0.5), ("2020-03-01", 0, 1, 1, 1, 3.3, 1.0)]
