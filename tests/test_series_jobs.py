"""Splits, summaries, stand-in predictors and the recursive forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopcast.operators.metrics import ensemble_weights, regression_metrics
from shopcast.operators.splits import expanding_folds
from shopcast.operators.series import exponential_means, rolling_mean, rolling_std, series_window
from shopcast.plans import ingest, series_jobs as s
from shopcast.plans.sql import statement
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

JOBS = {
    "expanding_time_folds": s.expanding_time_folds_job,
    "fraction_time_split": s.fraction_time_split_job,
    "leak_guarded_training_split": s.leak_guarded_training_split_job,
    "dense_daily_spine": s.dense_daily_spine_job,
    "series_summary": s.series_summary_job,
    "ensemble_weights": s.ensemble_weights_job,
    "blend_forecasts": s.blend_forecasts_job,
    "regression_metrics": s.regression_metrics_job,
    "recursive_forecast": s.recursive_forecast_job,
    "load_and_profile_tables": ingest.load_and_profile_tables_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, folder, name):
    path = data_dir(folder)
    actual = JOBS[name](spark, path).toPandas()
    expected = duck_for(path).execute(statement(name)).df()
    assert_same_rows(actual, expected, rel=1e-7, abs_tol=1e-7)


def test_attribution_sample_is_seeded_and_whole(spark):
    path = data_dir("sf0.01")
    first = sorted(r[0] for r in s.attribution_sample_job(spark, path).collect())
    again = s.attribution_sample_job(spark, path).repartition(7).collect()
    assert first == sorted(r[0] for r in again)
    assert len(first) == len(set(first)) == 300
    assert all(dt.date(2021, 7, 1) <= d <= dt.date(2022, 12, 31) for d in first)


def test_recursive_forecast_law(spark):
    path = data_dir("sf0.01")
    out = s.recursive_forecast_job(spark, path).toPandas()
    assert len(out) == 548
    tail = duck_for(path).execute(
        "SELECT revenue FROM daily_totals WHERE sale_date < DATE '2023-01-01' ORDER BY sale_date DESC LIMIT 7"
    ).df()["revenue"]
    assert out["revenue"].between(tail.min() - 1e-6, tail.max() + 1e-6).all()


def test_folds_small_case(spark):
    days = spark.createDataFrame([(dt.date(2023, 1, i + 1),) for i in range(10)], "d date")
    rows = expanding_folds(days, "d", 3).where("role = 'test'").collect()
    by_fold = {}
    for r in rows:
        by_fold.setdefault(r.fold, []).append(r.d.day - 1)
    assert {k: sorted(v) for k, v in by_fold.items()} == {0: [4, 5], 1: [6, 7], 2: [8, 9]}


def test_weights_and_metrics_small_cases(spark):
    scores = spark.createDataFrame([("t", "a", 0.1), ("t", "b", 0.3)], "target string, model string, log_rmse double")
    w = {r.model: r.weight for r in ensemble_weights(scores).collect()}
    assert w["a"] == pytest.approx(0.75) and w["b"] == pytest.approx(0.25)
    pairs = spark.createDataFrame([("t", 1.0, 1.0), ("t", 2.0, 2.0), ("t", 3.0, 5.0)], "target string, a double, p double")
    m = regression_metrics(pairs, "a", "p", ["target"]).collect()[0]
    assert m.mae == pytest.approx(2 / 3) and m.rmse == pytest.approx(1.1547, abs=1e-4) and m.r2 == pytest.approx(-1.0)


def test_window_small_cases(spark):
    # Values made up for the test; the last row's value is never looked at.
    rows = [(1, 10.0), (2, 20.0), (3, None), (4, 40.0), (5, 1.0)]
    df = spark.createDataFrame(rows, "p int, x double")
    w = series_window([], "p")
    days = df.select(F.date_add(F.lit("2023-01-01"), df.p).alias("p"), "x")
    out = exponential_means(days, [("e", "x", 7, False)], [], "p").orderBy("p").collect()
    assert [r.e for r in out][:3] == [None, 10.0, 12.5]
    assert out[3].e == pytest.approx(12.5) and out[4].e == pytest.approx(20.961538, abs=1e-6)
    three = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 40.0)], "p int, x double")
    got = three.select(rolling_mean(three.x, 7, w).alias("m"), rolling_std(three.x, 7, w).alias("s")) \
        .collect()
    assert [r.m for r in got] == [None, 10.0, 15.0]
    assert [round(r.s, 4) for r in got] == [0.0, 0.0, 7.0711]
