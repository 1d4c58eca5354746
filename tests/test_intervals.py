"""Ranges of daily forecasts: their laws, and how well they hold the actual values."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopcast.plans.intervals import forecast_intervals_job, range_forecasts
from shopcast.sources.tables import load_tables
from tests.conftest import data_dir

AS_OF = dt.date(2021, 7, 1)


def score(low, high, actual):
    """Mean width of the range plus ten times the distance of outcomes beyond it."""
    return np.mean(high - low + 10 * np.maximum(0, np.maximum(low - actual, actual - high)))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ranges_beat_a_constant_one(spark, name):
    totals = load_tables(spark, data_dir(name), ["daily_totals"])["daily_totals"].toPandas().sort_values("sale_date")
    got = forecast_intervals_job(spark, data_dir(name)).toPandas()
    assert len(got) == 2194 and not got.duplicated(["as_of", "sale_date", "target"]).any()
    values = got[["low", "middle", "high"]].to_numpy()
    assert np.isfinite(values).all() and (values[:, 0] >= 0).all() and (np.diff(values, axis=1) >= 0).all()
    for target in ("revenue", "cogs"):
        own = got[(got["as_of"] == AS_OF) & (got["target"] == target)].merge(totals, on="sale_date")
        before = totals.loc[totals["sale_date"] < AS_OF, target].tail(365)
        inside = own[target].between(own["low"], own["high"]).mean()
        assert 0.7 < inside < 0.9
        assert score(own["low"], own["high"], own[target]) < 0.8 * score(
            before.quantile(0.1), before.quantile(0.9), own[target])


def test_later_rows_change_nothing_and_short_histories_work(spark):
    tables = load_tables(spark, data_dir("sf0.001"), ["daily_totals", "promos"])
    series, window = tables["daily_totals"], [(AS_OF, dt.date(2021, 9, 30))]
    before = F.col("sale_date") < F.lit(AS_OF)

    def forecast(rows):
        return sorted(map(tuple, range_forecasts(rows, tables["promos"], window).collect()))

    assert forecast(series) == forecast(series.withColumn("revenue", F.when(before, F.col("revenue")).otherwise(1e12)))
    for rows in (0, 1, 40):
        got = forecast(series.where(before).orderBy(F.desc("sale_date")).limit(rows))
        assert len(got) == 2 * 92
        assert all(np.isfinite(r[3:]).all() and 0 <= r[3] <= r[4] <= r[5] < 1e8 for r in got)
