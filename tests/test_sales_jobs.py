"""Baskets, promotions, cohorts and reference checks against their SQL statements and by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from shopcast.plans import references, retention, sales
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = [
    (sales.products_bought_together_job, sales.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (sales.promotion_results_job, sales.PROMOTION_RESULTS_SQL),
    (sales.order_profit_job, sales.ORDER_PROFIT_SQL),
    (retention.first_order_cohorts_job, retention.FIRST_ORDER_COHORTS_SQL),
    (references.reference_check_job, references.REFERENCE_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path).toPandas(), duck_for(path).execute(sql).df())


def test_pairs_by_hand(spark):
    lines = [(1, 1), (1, 2), (2, 2), (2, 1), (2, 1), (3, 1), (4, 3), (5, None)]
    (row,) = sales.products_bought_together(spark.createDataFrame(lines, "order_id long, product_id long")).collect()
    assert tuple(row)[:5] == (1, 2, 2, 3, 2) and row.lift == pytest.approx(2 * 5 / 6)
    # One order of many products, and a product that every order holds.
    large = [(0, p) for p in range(300)] + [(o, 7) for o in range(1, 2000)] * 2
    pairs = sales.products_bought_together(spark.createDataFrame(large, "order_id long, product_id long"))
    assert pairs.count() == 300 * 299 // 2
    assert {r.orders_b for r in pairs.where("product_b = 7").collect()} == {2000}


def test_promotions_by_hand(spark):
    day = dt.date(2020, 5, 5)
    lines = [(1, 2, 10.0, 1.5, "A", "B"), (1, 2, 10.0, 1.5, "A", "B"), (2, 1, 5.0, 0.0, "A", "A"), (3, 1, 5.0, 1.0, None, "B"),
             (9, 1, 5.0, 1.0, "A", None), (2, 1, 5.0, 1.0, "a", None)]
    orders = [(1, day), (1, day), (2, dt.date(2021, 1, 1)), (3, None)]
    promos = [("A", day, day), ("B", day, dt.date(2020, 1, 1)), ("C", day, day)]
    got = sales.promotion_results(
        spark.createDataFrame(lines, "order_id long, quantity int, unit_price double, discount_amount double, "
                                     "promo_id string, promo_id_2 string"),
        spark.createDataFrame(orders, "order_id long, order_date date"),
        spark.createDataFrame(promos, "promo_id string, start_date date, end_date date")).orderBy("promo_id").collect()
    assert [tuple(r) for r in got] == [("A", 4, 3, Decimal("4.00"), Decimal("46.00"), 1),
                                       ("B", 3, 2, Decimal("4.00"), Decimal("41.00"), 2),
                                       ("C", 0, 0, Decimal(0), Decimal(0), 0)]


def test_unmatched_rows_are_set_aside(spark):
    tables = {"a": spark.createDataFrame([(1, "x"), (1, "x"), (2, "x "), (3, None), (None, "y")], "id long, name string"),
              "b": spark.createDataFrame([(1, "x"), (1, "x")], "id long, label string")}
    checks = [references.Reference("a", ("id",), "b"), references.Reference("a", ("name",), "b", ("label",)),
              references.Reference("a", ("id", "name"), "b", ("id", "label"))]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = references.check_references(tables, folder, checks).collect()
    assert [tuple(r)[3:] for r in got] == [(5, 1, 2), (5, 1, 2), (5, 2, 1)]
    assert sorted(r.id for r in spark.read.parquet(f"{folder}/a.id").collect()) == [2, 3]
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/a.id.name").collect()] == [(2, "x ")]
    empty = references.check_references({"a": tables["a"].limit(0), "b": tables["b"]}, f"{folder}/empty", checks[:1])
    assert tuple(empty.first())[3:] == (0, 0, 0)
