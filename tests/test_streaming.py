"""Streaming jobs end equal to the batch answer, across stops and arrival orders."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from shopcast.plans.sql import statement
from shopcast.sources.tables import read_table
from shopcast.streaming import incremental as inc
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

JOBS = {
    "streaming_daily_line_revenue": inc.streaming_daily_line_revenue_job,
    "streaming_daily_returns": inc.streaming_daily_returns_job,
    "streaming_daily_review_stats": inc.streaming_daily_review_stats_job,
    "streaming_order_dedup": inc.streaming_order_dedup_job,
    "streaming_late_shipments": inc.streaming_late_shipments_job,
}


def _split_into_files(spark, df, folder, parts, seed):
    """Writes ``df`` as ``parts`` Parquet files of a random row split."""
    chunks = df.randomSplit([1.0] * parts, seed)
    paths = []
    for i, chunk in enumerate(chunks):
        target = f"{folder}/chunk_{i}"
        chunk.coalesce(1).write.parquet(target)
        paths.append(target)
    return paths


def _arrivals(spark, df, work, order=(2, 0, 3, 1)):
    """Moves four random parts of ``df`` to ``work``/source one by one; yields after each."""
    chunks = _split_into_files(spark, df, f"{work}/chunks", 4, seed=7)
    os.mkdir(f"{work}/source")
    for i in order:
        (part,) = glob.glob(f"{chunks[i]}/*.parquet")
        os.rename(part, f"{work}/source/part_{i}.parquet")
        yield i


def test_lines_may_arrive_before_their_orders(spark):
    path = data_dir("sf0.01")
    lines, orders = (read_table(spark, path, name) for name in ("order_lines", "shop_orders"))
    expected = duck_for(path).execute(statement("streaming_daily_line_revenue")).df()
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    known = orders.limit(0)
    for _ in _arrivals(spark, lines, work):
        result = inc.streaming_daily_line_revenue(spark, f"{work}/source", known, f"{work}/state")
        known = orders.where("order_id % 2 = 0")
    # Running once more with all orders and no new lines completes the result.
    result = inc.streaming_daily_line_revenue(spark, f"{work}/source", orders, f"{work}/state")
    assert_same_rows(result.toPandas(), expected)


@pytest.mark.parametrize("order", [(2, 0, 3, 1), (1, 3, 0, 2)])
def test_parcels_and_orders_arrive_in_any_order(spark, order):
    """The query stops after each arrival; half of the arrivals bring parcels of unknown orders."""
    path = data_dir("sf0.001")
    works = [tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3)]
    arrivals = [_arrivals(spark, read_table(spark, path, name), work, way)
                for name, work, way in zip(("shipments", "shop_orders"), works, (order, order[::-1]))]
    for parcels, orders in zip(*arrivals):
        result = inc.streaming_late_shipments(spark, f"{works[1]}/source", f"{works[0]}/source", f"{works[2]}/state")
    expected = duck_for(path).execute(statement("streaming_late_shipments")).df()
    assert len(expected) and result.count() == len(expected)
    assert_same_rows(result.toPandas(), expected)
