"""Trend ridge, next-row history features, search and hybrid model checks."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from shopcast.operators.history import next_row_history
from shopcast.plans import forecasting as fc
from shopcast.plans.features import daily_spine, target_history
from shopcast.sources.tables import load_tables, read_table
from tests.conftest import data_dir


def _closed_form_ridge(x: np.ndarray, y: np.ndarray, alpha: float):
    mean, std = x.mean(axis=0), x.std(axis=0)
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1.0), 0.0)
    yc = y - y.mean()
    beta = np.linalg.solve(z.T @ z + alpha * np.eye(z.shape[1]), z.T @ yc)
    return beta, y.mean()


def test_next_row_history_matches_spark(spark):
    totals = read_table(spark, data_dir("sf0.01"), "daily_totals")
    hist = target_history(daily_spine(totals)).orderBy("sale_date").toPandas()
    values = totals.orderBy("sale_date").toPandas()
    for n in (1, 8, 400, len(values) - 1):
        past = {t: values[t].to_numpy(dtype=float)[:n] for t in ("revenue", "cogs")}
        mine = next_row_history(past, ["revenue", "cogs"])
        row = hist.iloc[n]
        for name, value in mine.items():
            expected = row[name]
            if expected is None or (isinstance(expected, float) and math.isnan(expected)):
                assert math.isnan(value), (n, name)
            else:
                assert value == pytest.approx(expected, rel=1e-9, abs=1e-9), (n, name)


def test_search_shape_and_seed(spark):
    totals = read_table(spark, data_dir("sf0.01"), "daily_totals")
    rows = totals.select("sale_date", "revenue").withColumn("x", totals.revenue * 0 + 1.0)
    table = fc.model_table(rows.withColumn("lag", rows.revenue), ["revenue"],
                           same_day=["x"])[0]
    config = fc.ForecastConfig(targets=("revenue",), trials=3)
    first = fc.search_trees(table, "revenue", config)
    again = fc.search_trees(table.repartition(5), "revenue", config)
    assert len(first) == 3 and first["is_best"].sum() == 1
    assert first["log_rmse"].min() == first.loc[first["is_best"], "log_rmse"].iloc[0]
    assert first.equals(again)
    assert first["n_trees"].between(400, 2000).all()
    assert first["learning_rate"].between(0.005, 0.1).all()


def test_tables_as_of_keeps_only_what_was_known(spark):
    day = dt.date(2022, 3, 10)
    # Made-up side-table rows on both sides of the cut.
    tables = {
        "site_traffic": spark.createDataFrame(
            [(dt.date(2022, 3, 9), 5), (dt.date(2022, 3, 10), 7)], "traffic_date date, sessions int"),
        "stock_snapshots": spark.createDataFrame(
            [(dt.date(2022, 2, 28),), (dt.date(2022, 3, 31),)], "snapshot_date date"),
        "product_reviews": spark.createDataFrame(
            [(dt.date(2022, 3, 1),), (dt.date(2022, 3, 11),)], "review_date date"),
        "shipments": spark.createDataFrame(
            [(1, dt.date(2022, 3, 1), dt.date(2022, 3, 4)),
             (2, dt.date(2022, 3, 8), dt.date(2022, 3, 12)),
             (3, dt.date(2022, 3, 10), dt.date(2022, 3, 13))],
            "order_id int, ship_date date, delivery_date date"),
        "return_lines": spark.createDataFrame(
            [(dt.date(2022, 3, 9),), (dt.date(2022, 4, 1),)], "return_date date"),
        "promos": spark.createDataFrame(
            [(dt.date(2022, 3, 20), dt.date(2022, 3, 25))], "start_date date, end_date date"),
    }
    cut = fc.tables_as_of(tables, day)
    assert [r[0] for r in cut["site_traffic"].collect()] == [dt.date(2022, 3, 9)]
    assert cut["stock_snapshots"].count() == 1 and cut["product_reviews"].count() == 1
    assert cut["return_lines"].count() == 1
    ships = {r.order_id: r.delivery_date for r in cut["shipments"].collect()}
    assert ships == {1: dt.date(2022, 3, 4), 2: None}
    assert cut["shipments"].columns == tables["shipments"].columns
    assert cut["promos"].count() == 1


@pytest.mark.parametrize("rows", [0, 1, 306])
def test_short_histories_are_continued(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = load_tables(spark, data_dir("sf0.001"), ["daily_totals", *fc.SIDE_TABLES])
    tables["daily_totals"] = tables["daily_totals"].orderBy(F.desc("sale_date")).limit(rows)
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    forecast = fc.daily_revenue_cogs_forecast_job(spark, folder).toPandas()
    assert len(forecast) == forecast["sale_date"].nunique() == 548
    values = forecast[list(fc.TARGETS)].to_numpy()
    assert np.isfinite(values).all() and (values >= 0).all() and (values > 0).any() == (rows > 0)


def test_run_is_shared_until_a_table_changes(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("daily_totals", *fc.SIDE_TABLES):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{folder}/{name}.parquet")
    first = fc.company_run(spark, folder)
    assert fc.company_run(spark, folder) is first
    more = spark.createDataFrame([(dt.date(2022, 12, 31), 1.0, 1.0)], "sale_date date, revenue double, cogs double")
    more.write.mode("append").parquet(f"{folder}/daily_totals.parquet")
    assert fc.company_run(spark, folder) is not first
