"""Exported files read back, large CSV files split among tasks, and the whole feature table."""

from __future__ import annotations

import datetime as dt
import glob
import json
import tempfile

import pandas as pd

from shopcast.plans import features, forecasting
from shopcast.sources.tables import (load_csv_folder, load_tables, read_csv, read_table, write_csv_table, write_forecast,
                                     write_report)
from tests.conftest import data_dir


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_forecast_export(spark):
    rows = [(dt.date(2023, 1, 2), 1234567.005, 0.0), (dt.date(2023, 1, 1), 2.5, 1.0 / 3)]
    path = f"{folder()}/forecast"
    write_forecast(spark.createDataFrame(rows, "sale_date date, revenue double, cogs double"), path)
    (file,) = glob.glob(f"{path}/*.csv")
    with open(file, encoding="utf-8") as lines:
        assert lines.read().splitlines() == ["Date,Revenue,COGS", "2023-01-01,2.50,0.33", "2023-01-02,1234567.00,0.00"]


def test_report_exports(spark):
    rows = spark.createDataFrame([("revenue", 0.5), ("cogs", None)], "target string, r2 double")
    path = folder()
    write_report(rows, f"{path}/metrics", "csv")
    write_report(rows, f"{path}/settings", "json")
    (table,), (lines,) = glob.glob(f"{path}/metrics/*.csv"), glob.glob(f"{path}/settings/*.json")
    assert pd.read_csv(table).fillna(-1).to_numpy().tolist() == [["revenue", 0.5], ["cogs", -1]]
    with open(lines, encoding="utf-8") as text:
        assert [json.loads(line) for line in text] == [{"target": "revenue", "r2": 0.5}, {"target": "cogs"}]


def test_files_without_line_breaks_are_split(spark):
    orders, path = read_table(spark, data_dir("sf0.001"), "shop_orders"), f"{folder()}/orders"
    write_csv_table(orders.coalesce(1), path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        whole, split = (read_csv(spark, path, orders.schema, multi_line=m) for m in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.exceptAll(orders).count() == 0 and split.count() == orders.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_csv_folders_are_split_unless_a_field_goes_on_in_the_next_line(spark):
    """Made-up notes: quotes and commas alone do not keep tasks from sharing a file; a line break does."""
    notes = [(i, f'a "{i}", b') for i in range(2000)]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        for more, split in (([], True), ([(-1, "two\nlines")], False)):
            rows, path = spark.createDataFrame(notes + more, "id long, note string"), folder()
            write_csv_table(rows.coalesce(1), f"{path}/notes.csv")
            got = load_csv_folder(spark, path, {"notes": rows.schema}, register=False)["notes"]
            assert (got.rdd.getNumPartitions() > 1) == split
            assert sorted(map(tuple, got.collect())) == sorted(notes + more)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_feature_table_joins_all_blocks(spark):
    path = data_dir("sf0.001")
    table = features.daily_feature_table_job(spark, path).toPandas().set_index("sale_date").sort_index()
    totals = load_tables(spark, path, ["daily_totals"])["daily_totals"].toPandas().set_index("sale_date").sort_index()
    assert table.index.equals(totals.index)
    for job in (features.calendar_features_job, features.holiday_features_job, features.target_history_job,
                features.traffic_features_job, features.promotion_features_job, features.inventory_features_job,
                features.review_features_job, features.shipment_features_job, features.return_features_job,
                features.geography_features_job):
        block = job(spark, path).toPandas().set_index("sale_date").sort_index()
        pd.testing.assert_frame_equal(table.loc[block.index[::97], block.columns], block[::97], check_dtype=False)
    matrix = forecasting.model_input_matrix_job(spark, path).toPandas()
    assert len(matrix) == len(totals) - 365 and not matrix.isna().any().any()
    day = matrix.set_index("sale_date").iloc[100]
    assert day["revenue_lag1"] == totals["revenue"].iloc[365 + 99] and day["revenue"] == totals["revenue"].iloc[365 + 100]
