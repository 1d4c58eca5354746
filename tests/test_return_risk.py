"""The risk of returns: its laws, and how well it tells returned from kept products."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopcast.plans.return_risk import line_return_risk_job, return_risk
from shopcast.sources.tables import load_tables
from tests.conftest import data_dir, duck_for

AS_OF = dt.date(2021, 7, 1)
PAIRS = """SELECT DISTINCT order_id, product_id FROM order_lines JOIN shop_orders USING (order_id)
           WHERE order_date BETWEEN '2021-07-01' AND '2022-12-31'"""


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_risks_beat_the_true_share(spark, name):
    got = line_return_risk_job(spark, data_dir(name)).toPandas()
    assert set(zip(got["order_id"], got["product_id"])) == set(duck_for(data_dir(name)).execute(PAIRS).fetchall())
    assert not got.duplicated(["order_id", "product_id"]).any()
    share = got["returned"].mean()
    loss = -np.log(np.where(got["returned"], got["probability"], 1 - got["probability"])).mean()
    assert loss < -(share * np.log(share) + (1 - share) * np.log(1 - share))


def test_later_rows_change_nothing(spark):
    t = load_tables(spark, data_dir("sf0.001"), ["order_lines", "shop_orders", "return_lines"])

    def risks(orders, returns):
        return {(r.order_id, r.product_id): r.probability for r in return_risk(t["order_lines"], orders, returns).collect()}

    want = risks(t["shop_orders"], t["return_lines"])
    assert risks(t["shop_orders"], t["return_lines"].where(F.col("return_date") < F.lit(AS_OF))) == pytest.approx(want)
    some = t["shop_orders"].where((F.col("order_date") < F.lit(AS_OF)) | (F.col("order_id") % 2 == 0))
    got = risks(some.unionByName(some), t["return_lines"])
    assert got == pytest.approx({pair: want[pair] for pair in got}) and 0 < len(got) < len(want)
    constant = risks(t["shop_orders"], t["return_lines"].limit(0))
    assert len(constant) == len(want) and len(set(constant.values())) == 1
