"""Side features per segment equal those of the segment's own tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopcast.plans import features as f
from shopcast.sources.tables import load_tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_each_segment_sees_its_own_rows(spark, name):
    t = load_tables(spark, data_dir(name), ["daily_totals", "products", "return_lines", "product_reviews", "stock_snapshots"])
    extra = t["products"].limit(1).withColumn("product_id", F.lit(-5).cast("long")).withColumn("segment", F.lit("unsold"))
    products = t["products"].unionByName(extra).cache()
    dates = t["daily_totals"].select("sale_date").distinct()
    got = f.segment_side_features(dates, products, t["return_lines"], t["product_reviews"], t["stock_snapshots"]).cache()
    segments = [r.segment for r in products.select("segment").distinct().collect()]
    assert got.count() == dates.count() * len(segments)
    for segment in [*segments[:2], "unsold"]:
        own = products.where(F.col("segment") == segment).select("product_id")
        want = dates
        for block, rows in ((f.return_features, "return_lines"), (f.review_features, "product_reviews"),
                            (f.inventory_features, "stock_snapshots")):
            want = want.join(block(dates, t[rows].join(own, "product_id", "left_semi")), "sale_date")
        assert_same_rows(got.where(F.col("segment") == segment).drop("segment").toPandas(), want.toPandas())
