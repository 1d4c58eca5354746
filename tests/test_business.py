"""Business questions against their SQL statements, on regular and odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from shopcast.plans import business as b
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = [
    (b.median_repurchase_gap_job, b.MEDIAN_REPURCHASE_GAP_SQL),
    (b.median_repurchase_gap_by_age_group_job, b.MEDIAN_REPURCHASE_GAP_BY_AGE_GROUP_SQL),
    (b.shopper_order_gaps_job, b.SHOPPER_ORDER_GAPS_SQL),
    (b.top_margin_segment_job, b.TOP_MARGIN_SEGMENT_SQL),
    (b.margin_by_category_segment_job, b.MARGIN_BY_CATEGORY_SEGMENT_SQL),
    (b.top_return_reason_job, b.TOP_RETURN_REASON_SQL),
    (b.return_rate_by_size_job, b.RETURN_RATE_BY_SIZE_SQL),
    (b.return_rate_by_category_and_size_job, b.RETURN_RATE_BY_CATEGORY_AND_SIZE_SQL),
    (b.lowest_bounce_source_job, b.LOWEST_BOUNCE_SOURCE_SQL),
    (b.promo_line_share_job, b.PROMO_LINE_SHARE_SQL),
    (b.top_installment_plan_job, b.TOP_INSTALLMENT_PLAN_SQL),
    (b.top_age_group_job, b.TOP_AGE_GROUP_SQL),
    (b.cancelled_by_payment_method_job, b.CANCELLED_BY_PAYMENT_METHOD_SQL),
    (b.cancelled_by_payment_and_month_job, b.CANCELLED_BY_PAYMENT_AND_MONTH_SQL),
    (b.revenue_by_region_job, b.REVENUE_BY_REGION_SQL),
    (b.region_revenue_by_month_job, b.REGION_REVENUE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    actual = job(spark, path).toPandas()
    expected = duck_for(path).execute(sql).df()
    assert_same_rows(actual, expected)


def test_gap_median_small_case(spark):
    # Orders made up for the test: A on 1, 1 and 11 Jan; B on 1, 3 and 6 Jan; C once.
    d = dt.date
    rows = [(1, 10, d(2023, 1, 1)), (2, 10, d(2023, 1, 1)), (3, 10, d(2023, 1, 11)),
            (4, 20, d(2023, 1, 1)), (5, 20, d(2023, 1, 3)), (6, 20, d(2023, 1, 6)),
            (7, 30, d(2023, 1, 1)), (8, 40, None)]
    orders = spark.createDataFrame(rows, "order_id long, shopper_id long, order_date date")
    assert b.median_repurchase_gap(orders).collect()[0][0] == 2.5
    gaps = sorted((r.order_id, r.gap_days) for r in b.shopper_order_gaps(orders).collect())
    assert gaps == [(1, None), (2, 0), (3, 10), (4, None), (5, 2), (6, 3), (7, None)]


def test_gap_median_empty(spark):
    orders = spark.createDataFrame([(1, 10, None)], "order_id long, shopper_id long, order_date date")
    assert b.median_repurchase_gap(orders).collect()[0][0] is None


def test_approx_median_within_rank_error(spark):
    path = data_dir("sf0.01")
    approx = b.approx_median_repurchase_gap_job(spark, path).collect()[0][0]
    gaps = duck_for(path).execute(
        "SELECT gap FROM (" + b.SHOPPER_ORDER_GAPS_SQL.replace("gap_days", "gap") + ") WHERE gap IS NOT NULL"
    ).df()["gap"].sort_values().to_numpy()
    n = len(gaps)
    lo, hi = (gaps < approx).sum(), (gaps <= approx).sum()
    assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def test_approx_distinct_within_five_percent(spark):
    path = data_dir("sf0.01")
    approx = b.approx_distinct_shoppers_by_region_job(spark, path).toPandas()
    exact = duck_for(path).execute("""
        SELECT g.region, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
               count(DISTINCT o.shopper_id) AS exact
        FROM shop_orders o JOIN zip_regions g ON g.zip = o.zip
        WHERE o.order_date IS NOT NULL GROUP BY ALL""").df()
    exact["order_month"] = exact["order_month"].dt.date
    merged = approx.merge(exact, on=["region", "order_month"], how="outer")
    assert merged["shoppers"].notna().all() and merged["exact"].notna().all()
    within = ((merged["shoppers"] - merged["exact"]).abs() <= 0.05 * merged["exact"]).mean()
    assert within >= 0.95
