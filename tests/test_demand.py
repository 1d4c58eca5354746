"""Demand forecasts per product: their laws and their accuracy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopcast.plans.demand import product_demand, product_demand_forecast_job
from shopcast.sources.tables import read_table
from tests.conftest import data_dir

AS_OF = dt.date(2021, 7, 1)


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_forecasts_beat_the_last_month(spark, name):
    got = product_demand_forecast_job(spark, data_dir(name)).toPandas()
    stock = read_table(spark, data_dir(name), "stock_snapshots").toPandas().sort_values("snapshot_date")
    for as_of, own in got.groupby("as_of"):
        before = stock[stock["snapshot_date"] < as_of]
        assert len(own) == 18 * before["product_id"].nunique()
        assert set(own["month"]) == {dt.date(as_of.year + (as_of.month - 1 + i) // 12, (as_of.month - 1 + i) % 12 + 1, 1)
                                     for i in range(18)}
    assert not got.duplicated(["as_of", "month", "product_id"]).any()
    assert np.isfinite(got["predicted_units"]).all() and (got["predicted_units"] >= 0).all()
    last = stock[stock["snapshot_date"] < AS_OF].groupby("product_id")["units_sold"].last()
    known = got[(got["as_of"] == AS_OF) & got["actual_units"].notna()]
    error = (known["predicted_units"] - known["actual_units"]).abs().mean()
    assert error < 0.85 * (known["product_id"].map(last) - known["actual_units"]).abs().mean()


def test_seasons_and_short_histories(spark):
    """Made-up sales: a summer product, one with a single month, and one that began late."""
    rows = [(p, dt.date(y, m, 28), 10 * p + (40 if 6 <= m <= 8 else 0)) for p in range(1, 30) for y in range(2015, 2021)
            for m in range(1, 13) if (y + m + p) % 9]
    rows += [(100, dt.date(2021, 6, 3), 7), (100, dt.date(2021, 6, 30), 9), (101, dt.date(2021, 7, 31), 5)]
    stock = spark.createDataFrame(rows, "product_id long, snapshot_date date, units_sold int")
    got = {(r.product_id, r.month): r for r in product_demand(stock, [AS_OF]).collect()}
    assert len(got) == 30 * 18 and (101, AS_OF) not in got
    assert got[100, AS_OF].actual_units is None and got[100, AS_OF].predicted_units > 4
    for p in (1, 10, 29):
        summer, winter = got[p, dt.date(2022, 7, 1)].predicted_units, got[p, dt.date(2022, 1, 1)].predicted_units
        assert summer - winter > 20
    later = stock.withColumn("units_sold", F.when(F.col("snapshot_date") < F.lit(AS_OF), F.col("units_sold")).otherwise(9999))
    changed = {(r.product_id, r.month): r.predicted_units for r in product_demand(later, [AS_OF]).collect()}
    assert changed == {key: pytest.approx(r.predicted_units) for key, r in got.items()}
    assert product_demand(stock.limit(0), [AS_OF]).count() == 0
