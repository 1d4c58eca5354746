"""Side tables reduced to their days serve the features of any date, and are read once for all of them."""

from __future__ import annotations

import datetime as dt

import pytest

from shopcast.plans import features as f
from shopcast.plans import forecasting as fc
from shopcast.sources.tables import load_tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_days_can_be_cut_instead_of_tables(spark, name):
    tables = load_tables(spark, data_dir(name), ["daily_totals", *f.SIDE_TABLES])
    day = dt.date(2021, 7, 1)
    known = fc.tables_as_of(tables, day)
    got = f.day_features(spark, tables["daily_totals"], fc.tables_as_of(tables | f.side_days(tables), day))
    want = f.day_features(spark, tables["daily_totals"], known | f.side_days(known))
    assert_same_rows(got.toPandas(), want.toPandas())


@pytest.mark.parametrize("start", [fc.company_run, fc.segment_run])
def test_features_of_every_date_start_from_written_days(spark, start):
    run = start(spark, data_dir("sf0.001"))
    for sides in (run.sides(), fc.tables_as_of(run.sides(), run.config.holdout_start)):
        files = run.build_features(run.series, sides).inputFiles()
        assert {file.split("/")[-1] for file in files if data_dir("sf0.001") in file} == {"promos.parquet", "shipments.parquet"}


def test_orders_do_not_pass_through_the_driver(spark):
    t = load_tables(spark, data_dir("sf0.001"), ["order_lines", "shop_orders", "products"])
    plan = f.daily_line_revenue_by_segment(t["order_lines"], t["shop_orders"], t["products"])._jdf.queryExecution().executedPlan()
    assert "SortMergeJoin [order_id" in plan.toString() and "BroadcastHashJoin [order_id" not in plan.toString()


def test_shoppers_do_not_pass_through_the_driver(spark):
    t = load_tables(spark, data_dir("sf0.001"), ["product_reviews", "shoppers", "zip_regions"])
    plan = f.daily_region_concentration(t["product_reviews"], t["shoppers"], t["zip_regions"])._jdf.queryExecution().executedPlan()
    assert "SortMergeJoin [shopper_id" in plan.toString() and "BroadcastHashJoin [shopper_id" not in plan.toString()
