"""Hand-worked edge cases of the calendar, holiday and side-table blocks.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shopcast.plans import features as f

D = dt.date


def _days(spark, start, end):
    n = (end - start).days + 1
    return spark.createDataFrame([(start + dt.timedelta(days=i),) for i in range(n)], "sale_date date")


def test_date_parts(spark):
    row = f.calendar_features(spark.createDataFrame([(D(2023, 1, 1),)], "sale_date date")).collect()[0]
    assert (row.day_of_week, row.week_of_year, row.year) == (6, 52, 2023)


def test_tet_window_and_halo(spark):
    flags = {r.sale_date: r for r in
             f.holiday_features(spark, _days(spark, D(2023, 1, 10), D(2023, 2, 10))).collect()}
    holiday = {d for d, r in flags.items() if r.is_holiday}
    pre = {d for d, r in flags.items() if r.is_pre_holiday}
    post = {d for d, r in flags.items() if r.is_post_holiday}
    assert holiday == {D(2023, 1, 18) + dt.timedelta(days=i) for i in range(12)}
    assert pre == {D(2023, 1, 15) + dt.timedelta(days=i) for i in range(14)}
    assert post == {D(2023, 1, 19) + dt.timedelta(days=i) for i in range(14)}


def test_tet_countdown(spark):
    days = spark.createDataFrame([(D(2023, 1, 1),), (D(2023, 1, 22),), (D(2023, 1, 23),)],
                                 "sale_date date")
    out = {r.sale_date: r for r in f.holiday_features(spark, days).collect()}
    assert [out[d].days_to_tet for d in sorted(out)] == [21, 0, 365]
    assert [out[d].is_pre_tet_rush for d in sorted(out)] == [1, 0, 0]
    assert [out[d].is_tet_holiday for d in sorted(out)] == [0, 1, 0]


def test_no_next_year_holiday_after_last_year(spark):
    out = {r.sale_date: r for r in
           f.holiday_features(spark, _days(spark, D(2021, 1, 1), D(2022, 12, 31))).collect()}
    assert out[D(2021, 12, 30)].is_pre_holiday == 1
    assert out[D(2022, 12, 30)].is_pre_holiday == 0


def test_rating_fill_uses_mean_of_all_ratings(spark):
    reviews = spark.createDataFrame([(D(2023, 3, 1), 5), (D(2023, 3, 4), 1)],
                                    "review_date date, rating int")
    out = f.review_features(_days(spark, D(2023, 3, 1), D(2023, 3, 4)), reviews).orderBy("sale_date")
    assert [r.rev_avg_rating_lag1 for r in out.collect()] == [3.0, 3.0, 3.0, 5.0]


def test_delivery_stats(spark):
    ships = spark.createDataFrame(
        [(1, D(2023, 1, 1), D(2023, 1, 5), 10.0), (2, D(2023, 1, 1), D(2022, 12, 30), 20.0),
         (3, D(2023, 1, 1), None, 30.0)],
        "order_id long, ship_date date, delivery_date date, shipping_fee double")
    row = f.daily_delivery_stats(ships).collect()[0]
    assert row.avg_delivery_days == 2.0 and row.parcels == 3
    assert row.std_delivery_days == pytest.approx(2.8284, abs=1e-4)


def test_region_concentration(spark):
    reviews = spark.createDataFrame([(D(2023, 1, 1), i) for i in (1, 2, 3, 4)],
                                    "review_date date, shopper_id long")
    shoppers = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (4, 20)], "shopper_id long, zip int")
    regions = spark.createDataFrame([(10, "North"), (20, "South")], "zip int, region string")
    row = f.daily_region_concentration(reviews, shoppers, regions).collect()[0]
    assert (row.hhi, row.top_share, row.n_regions) == (0.625, 0.75, 2)


def test_promotion_rates_and_end_dates(spark):
    promos = spark.createDataFrame(
        [("a", "percentage", 20.0, D(2023, 1, 1), D(2023, 1, 3), 1, 100.0, "web"),
         ("b", "fixed", 50.0, D(2023, 1, 2), D(2023, 1, 3), 0, 0.0, "app")],
        "promo_id string, promo_type string, discount_value double, start_date date, "
        "end_date date, stackable_flag int, min_order_value double, promo_channel string")
    out = {r.sale_date: r for r in
           f.promotion_features(_days(spark, D(2023, 1, 1), D(2023, 1, 4)), promos).collect()}
    end = out[D(2023, 1, 3)]
    assert end.promo_n_active == 2 and end.promo_max_eff_rate == 50.0
    assert end.promo_sum_eff_rate == pytest.approx(50.2)
    assert out[D(2023, 1, 4)].promo_n_active == 0 and out[D(2023, 1, 4)].promo_max_eff_rate == 0.0


def test_previous_month_snapshot(spark):
    snaps = spark.createDataFrame(
        [(D(2022, 1, 31), 1, 10, 1, 2, 0, 0.9, 3.0, 0.5, 0, 1, 0)],
        "snapshot_date date, product_id long, stock_on_hand int, units_received int, "
        "units_sold int, stockout_days int, fill_rate double, days_of_supply double, "
        "sell_through_rate double, stockout_flag int, overstock_flag int, reorder_flag int")
    out = {r.sale_date: r for r in
           f.inventory_features(_days(spark, D(2022, 1, 1), D(2022, 3, 31)), snaps).collect()}
    assert all(out[d].inv_stock_on_hand == 10.0 for d in out if d.month == 2)
    assert all(out[d].inv_stock_on_hand is None for d in out if d.month in (1, 3))


def test_metrics_of_constant_actuals_and_perfect_models(spark):
    from shopcast.operators.metrics import ensemble_weights, regression_metrics

    rows = spark.createDataFrame([("a", 2.0, 1.0), ("a", 2.0, 3.0)], "target string, actual double, predicted double")
    (found,) = regression_metrics(rows, "actual", "predicted", ["target"]).collect()
    assert (found.mae, found.rmse, found.r2) == (1.0, 1.0, None)
    scores = spark.createDataFrame([("a", "x", 0.0), ("a", "y", 0.5), ("b", "x", 0.1), ("b", "y", 0.3)],
                                   "target string, model string, log_rmse double")
    weights = {(r.target, r.model): round(r.weight, 9) for r in ensemble_weights(scores).collect()}
    assert weights == {("a", "x"): 1.0, ("a", "y"): 0.0, ("b", "x"): 0.75, ("b", "y"): 0.25}


def test_horizon_features_ignore_side_rows_after_the_cutoff(spark):
    """The reviews dated 2023 are made up and extreme."""
    import datetime as dt

    from shopcast.plans.forecasting import KNOWN_FROM, tables_as_of

    day = dt.date(2023, 1, 1)
    tables = {name: spark.createDataFrame([(dt.date(2022, 12, 31), 1), (day, 999)], f"{column} date, rating int")
              for name, column in KNOWN_FROM.items()}
    tables["shipments"] = spark.createDataFrame(
        [(dt.date(2022, 12, 30), dt.date(2023, 1, 2)), (day, day)], "ship_date date, delivery_date date")
    known = tables_as_of(tables, day)
    assert all(known[name].count() == 1 for name in KNOWN_FROM)
    assert known["shipments"].first().delivery_date is None
