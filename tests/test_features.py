"""Feature blocks and daily statistics against their SQL statements."""

from __future__ import annotations

import pytest

from shopcast.plans import features as f
from shopcast.plans.sql import statement
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

JOBS = {
    "calendar_features": f.calendar_features_job,
    "holiday_features": f.holiday_features_job,
    "holiday_calendar": f.holiday_calendar_job,
    "target_history": f.target_history_job,
    "traffic_features": f.traffic_features_job,
    "review_features": f.review_features_job,
    "shipment_features": f.shipment_features_job,
    "geography_features": f.geography_features_job,
    "return_features": f.return_features_job,
    "promotion_features": f.promotion_features_job,
    "inventory_features": f.inventory_features_job,
    "promotion_effective_rates": f.promotion_effective_rates_job,
    "daily_delivery_stats": f.daily_delivery_stats_job,
    "daily_return_totals": f.daily_return_totals_job,
    "daily_review_stats": f.daily_review_stats_job,
    "daily_region_concentration": f.daily_region_concentration_job,
    "daily_source_sessions": f.daily_source_sessions_job,
    "snapshot_stock_totals": f.snapshot_stock_totals_job,
    "daily_line_revenue_by_segment": f.daily_line_revenue_by_segment_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, folder, name):
    path = data_dir(folder)
    actual = JOBS[name](spark, path).toPandas()
    expected = duck_for(path).execute(statement(name)).df()
    assert_same_rows(actual, expected, rel=1e-7, abs_tol=1e-7)
