"""Daily feature blocks and the daily statistics behind them.

Every block follows one shape: reduce the side table to one row per day (a
map-side-combined aggregate, whatever the size of the facts), compute lags
and trailing windows over those day rows, then left-join the result to the
spine on the date. Each block keeps the spine's rows. Blocks that count rows
(lags, "7d" windows) count the side table's own days, not calendar days.

The per-day tables are bounded by the calendar (one row per day present), so
joining them to a spine never shuffles the facts again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.functions.calendar import calendar_columns
from shopcast.functions.holidays import holiday_calendar, holiday_flags
from shopcast.operators.history import LAGS, LOG_LAGS, RATIO_EPS, ROLL_WINDOWS, YEAR_ROWS
from shopcast.operators.series import (exponential_means, forward_fill, lag, log1p_target,
                                       rolling_mean, rolling_std, series_window,
                                       trailing_mean, trailing_sum)
from shopcast.sources.tables import load_tables, read_table

DATE = "sale_date"
TARGETS = ("revenue", "cogs")

# Traffic sources of the shop, in report order; spaces become "_" in names.
TRAFFIC_SOURCES = ("organic_search", "paid search", "direct", "social_media",
                   "email_campaign", "referral")

# Region spellings of the two largest cities, Ho Chi Minh City and Hanoi.
TOP_CITY_REGIONS = ("Ho Chi Minh City", "Hanoi", "HCM", "Hà Nội", "TP.HCM")
TOP_CITY_DOMINANT_SHARE = 0.6
UNKNOWN_REGION = "Unknown"

# Fill values of side-table features on days the side table does not cover.
SHARE_DEFAULT = 0.5
DELIVERY_DAYS_DEFAULT = 3.0

MONEY = "decimal(18,2)"


def _dbl(c: Column) -> Column:
    return c.cast("double")


def source_column(prefix: str, source: str) -> str:
    return f"{prefix}{source.replace(' ', '_')}"


def daily_spine(totals: DataFrame, keys: Sequence[str] = (), date: str = DATE) -> DataFrame:
    """One row per (keys, date) of the daily totals, with their other columns."""
    return totals.where(F.col(date).isNotNull()).dropDuplicates([*keys, date])


def attach(spine: DataFrame, block: DataFrame, date: str = DATE,
           keys: Sequence[str] = ()) -> DataFrame:
    """Left-join a block (one row per key and date) to the spine.

    A block without keys holds one row per calendar day, so its size is bounded
    by the date range, not the data, and it is broadcast.
    """
    return spine.join(block if keys else F.broadcast(block), [*keys, date], "left")


# --------------------------------------------------------------------------
# Calendar and holidays
# --------------------------------------------------------------------------

def calendar_features(totals: DataFrame, date: str = DATE) -> DataFrame:
    """The 25 calendar, Fourier and trend columns per distinct date."""
    days = totals.select(date).where(F.col(date).isNotNull()).distinct()
    return days.select(date, *calendar_columns(F.col(date)))


def holiday_features(spark: SparkSession, totals: DataFrame, date: str = DATE) -> DataFrame:
    """Holiday, Tết countdown and halo flags per distinct date."""
    return holiday_flags(spark, totals, date)


def holiday_dates(spark: SparkSession, totals: DataFrame, date: str = DATE) -> DataFrame:
    """Holiday calendar of the years present among the dates."""
    years = totals.where(F.col(date).isNotNull()).select(F.year(date).alias("year"))
    return holiday_calendar(spark, years)


# --------------------------------------------------------------------------
# Target history
# --------------------------------------------------------------------------

def target_history_columns(target: str) -> list[str]:
    cols = [f"{target}_lag{n}" for n in LAGS]
    cols += [f"log_{target}_lag{n}" for n in LOG_LAGS]
    cols.append(f"{target}_yoy_log_diff")
    for n in ROLL_WINDOWS:
        cols += [f"{target}_roll_mean_{n}", f"{target}_roll_std_{n}", f"log_{target}_roll_mean_{n}"]
    cols += [f"{target}_ewm7", f"{target}_ewm30", f"log_{target}_ewm30", f"{target}_yoy_ratio"]
    return cols


def target_history(series: DataFrame, targets: Sequence[str] = TARGETS,
                   keys: Sequence[str] = (), date: str = DATE) -> DataFrame:
    """Lags, rolling statistics, exponential means and year-over-year ratios of
    each target, over earlier rows of its series only (offsets count rows).

    Returns keys, date and the history columns (29 per target, plus the cost
    share ``margin_ratio_lag1`` when both revenue and cogs are targets).
    """
    w = series_window(keys, date)
    base = series.select(*keys, date, *targets)
    out: list[Column] = []
    ewm_specs: list[tuple[str, str, int, bool]] = []
    for t in targets:
        x = _dbl(F.col(t))
        lx = log1p_target(F.col(t))
        exprs: dict[str, Column] = {}
        for n in LAGS:
            exprs[f"{t}_lag{n}"] = lag(x, n, w)
        for n in LOG_LAGS:
            exprs[f"log_{t}_lag{n}"] = lag(lx, n, w)
        exprs[f"{t}_yoy_log_diff"] = lag(lx, 1, w) - lag(lx, YEAR_ROWS, w)
        for n in ROLL_WINDOWS:
            exprs[f"{t}_roll_mean_{n}"] = rolling_mean(x, n, w)
            exprs[f"{t}_roll_std_{n}"] = rolling_std(x, n, w)
            exprs[f"log_{t}_roll_mean_{n}"] = rolling_mean(lx, n, w)
        exprs[f"{t}_yoy_ratio"] = lag(x, 1, w) / (lag(x, YEAR_ROWS, w) + F.lit(RATIO_EPS))
        out += [exprs[c].alias(c) if c in exprs else F.col(c)
                for c in target_history_columns(t)]
        ewm_specs += [(f"{t}_ewm7", t, 7, False), (f"{t}_ewm30", t, 30, False),
                      (f"log_{t}_ewm30", t, 30, True)]
    if "revenue" in targets and "cogs" in targets:
        out.append((lag(_dbl(F.col("cogs")), 1, w)
                    / (lag(_dbl(F.col("revenue")), 1, w) + F.lit(RATIO_EPS)))
                   .alias("margin_ratio_lag1"))
    means = exponential_means(base, ewm_specs, keys, date)
    return base.join(means, [*keys, date]).select(*keys, date, *out)


# --------------------------------------------------------------------------
# Web traffic
# --------------------------------------------------------------------------

TRAFFIC_TOTALS = ("wt_sessions", "wt_unique_visitors", "wt_page_views",
                  "wt_bounce_rate", "wt_session_duration")


def daily_traffic(traffic: DataFrame, sources: Sequence[str] = TRAFFIC_SOURCES,
                  date: str = "traffic_date") -> DataFrame:
    """Per traffic day: totals, mean rates and sessions per source (NULL when
    the source has no row that day), in one aggregate pass."""
    per_source = [F.sum(F.when(F.col("traffic_source") == s, F.col("sessions")))
                  .alias(source_column("wt_src_", s)) for s in sources]
    return traffic.groupBy(date).agg(
        F.sum("sessions").alias("wt_sessions"),
        F.sum("unique_visitors").alias("wt_unique_visitors"),
        F.sum("page_views").alias("wt_page_views"),
        F.avg("bounce_rate").alias("wt_bounce_rate"),
        F.avg("avg_session_duration_sec").alias("wt_session_duration"),
        *per_source)


def traffic_features(spine: DataFrame, traffic: DataFrame,
                     sources: Sequence[str] = TRAFFIC_SOURCES, date: str = DATE) -> DataFrame:
    """Previous traffic day's values under the same names, plus 7-row means."""
    return traffic_history(spine, daily_traffic(traffic, sources), sources, date)


def traffic_history(spine: DataFrame, days: DataFrame, sources: Sequence[str] = TRAFFIC_SOURCES,
                    date: str = DATE) -> DataFrame:
    """``traffic_features`` from the rows of ``daily_traffic``."""
    daily = days.withColumnRenamed("traffic_date", date)
    names = list(TRAFFIC_TOTALS) + [source_column("wt_src_", s) for s in sources]
    w = series_window([], date)
    lagged = daily.select(date, *[_dbl(lag(F.col(c), 1, w)).alias(c) for c in names])
    w2 = series_window([], date)
    block = lagged.select(date, *names,
                          *[trailing_mean(F.col(c), 7, w2).alias(f"{c}_roll7") for c in names])
    return attach(spine, block, date)


def daily_source_sessions(traffic: DataFrame,
                          sources: Sequence[str] = TRAFFIC_SOURCES) -> DataFrame:
    """One wide row per traffic day: sessions per source, NULL when absent."""
    return traffic.groupBy("traffic_date").agg(
        *[F.sum(F.when(F.col("traffic_source") == s, F.col("sessions"))).cast("long")
          .alias(source_column("sessions_", s)) for s in sources])


# --------------------------------------------------------------------------
# Reviews and reviewer geography
# --------------------------------------------------------------------------

def daily_review_stats(reviews: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per review day (and ``keys``): mean rating, non-NULL ratings, share rated 1 or 2."""
    return daily_ratings(reviews, keys).drop("rating_sum")


def daily_ratings(reviews: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``daily_review_stats`` with the sum of the ratings, which gives the mean over many days."""
    n = F.count("rating")
    return reviews.groupBy(*keys, "review_date").agg(
        F.avg("rating").alias("avg_rating"),
        n.alias("ratings"),
        (F.count_if(F.col("rating") <= 2) / F.greatest(n, F.lit(1))).cast("double")
        .alias("low_rate"),
        F.sum("rating").cast("long").alias("rating_sum"))


def review_features(spine: DataFrame, reviews: DataFrame, date: str = DATE,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Previous review day's rating level, volume and low-rating rate, smoothed
    over 7 review days. Missing rating columns take the mean of all ratings.

    With ``keys`` (columns of both tables) each group counts its own reviews only.
    """
    return review_history(spine, daily_ratings(reviews, keys), date, keys)


def review_history(spine: DataFrame, days: DataFrame, date: str = DATE, keys: Sequence[str] = ()) -> DataFrame:
    """``review_features`` from the rows of ``daily_ratings``."""
    daily = days.withColumnRenamed("review_date", date)
    w = series_window(keys, date)
    lagged = daily.select(*keys, date,
                          lag(F.col("avg_rating"), 1, w).alias("rev_avg_rating_lag1"),
                          _dbl(lag(F.col("ratings"), 1, w)).alias("rev_count_lag1"),
                          lag(F.col("low_rate"), 1, w).alias("_low_lag1"))
    block = lagged.select(
        *keys, date, "rev_avg_rating_lag1", "rev_count_lag1",
        trailing_mean(F.col("rev_avg_rating_lag1"), 7, w).alias("rev_avg_rating_7d"),
        trailing_sum(F.col("rev_count_lag1"), 7, w).alias("rev_count_roll7"),
        trailing_mean(F.col("_low_lag1"), 7, w).alias("rev_low_rating_rate7d"))
    joined = attach(spine, block, date, keys)
    mean = F.try_divide(F.sum("rating_sum"), F.sum("ratings"))
    if keys:
        joined = joined.join(days.groupBy(*keys).agg(mean.alias("_mean")), list(keys), "left")
        all_ratings_mean = F.col("_mean")
    else:
        all_ratings_mean = days.agg(mean).scalar()
    return joined.select(
        *spine.columns,
        F.coalesce("rev_avg_rating_lag1", all_ratings_mean).alias("rev_avg_rating_lag1"),
        F.coalesce("rev_count_lag1", F.lit(0.0)).alias("rev_count_lag1"),
        F.coalesce("rev_avg_rating_7d", all_ratings_mean).alias("rev_avg_rating_7d"),
        F.coalesce("rev_count_roll7", F.lit(0.0)).alias("rev_count_roll7"),
        F.coalesce("rev_low_rating_rate7d", F.lit(0.0)).alias("rev_low_rating_rate7d"))


def review_regions(reviews: DataFrame, shoppers: DataFrame, regions: DataFrame) -> DataFrame:
    """(review_date, region, n): reviews by their shoppers' home region. A zip listed twice
    takes its smallest region name, and anything unmatched is ``Unknown``. Reviews are counted
    per day and shopper before the join, which shuffles both sides: a list of all shoppers is too
    large to pass through the driver, even where its file is small."""
    zip_region = regions.groupBy("zip").agg(F.min("region").alias("region"))
    # No hint: the zip list has no stated bound, so adaptive execution
    # broadcasts it only when its measured size is under the threshold.
    homes = shoppers.select("shopper_id", "zip").join(zip_region, "zip", "left")
    counts = reviews.groupBy("review_date", "shopper_id").agg(F.count(F.lit(1)).alias("n"))
    tagged = counts.join(homes.select("shopper_id", "region").hint("merge"), "shopper_id", "left")
    return tagged.groupBy("review_date", F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("region")).agg(
        F.sum("n").alias("n"))


def daily_region_concentration(reviews: DataFrame, shoppers: DataFrame,
                               regions: DataFrame) -> DataFrame:
    """Per review day: Herfindahl index of reviewer regions, the top region's
    share, the number of regions and the share of the two largest cities."""
    per_region = review_regions(reviews, shoppers, regions)
    total = F.sum("n")
    return per_region.groupBy("review_date").agg(
        _dbl(F.sum(F.col("n") * F.col("n")) / (total * total)).alias("hhi"),
        _dbl(F.max("n") / total).alias("top_share"),
        F.count(F.lit(1)).cast("long").alias("n_regions"),
        _dbl(F.sum(F.when(F.col("region").isin(*TOP_CITY_REGIONS), F.col("n"))
                   .otherwise(0)) / total).alias("top_city_share"))


def geography_features(spine: DataFrame, reviews: DataFrame, shoppers: DataFrame,
                       regions: DataFrame, date: str = DATE) -> DataFrame:
    """Previous review day's reviewer concentration, with a 7-row mean index."""
    return geography_history(spine, daily_region_concentration(reviews, shoppers, regions), date)


def geography_history(spine: DataFrame, days: DataFrame, date: str = DATE) -> DataFrame:
    """``geography_features`` from the rows of ``daily_region_concentration``."""
    daily = days.withColumnRenamed("review_date", date)
    w = series_window([], date)
    dominant = F.when(F.col("top_city_share") > TOP_CITY_DOMINANT_SHARE, 1.0).otherwise(0.0)
    lagged = daily.select(
        date,
        lag(F.col("hhi"), 1, w).alias("geo_hhi_lag1"),
        lag(F.col("top_share"), 1, w).alias("geo_top_region_share_lag1"),
        _dbl(lag(F.col("n_regions"), 1, w)).alias("geo_n_active_regions_lag1"),
        lag(F.col("top_city_share"), 1, w).alias("geo_top_city_share_lag1"),
        lag(dominant, 1, w).alias("geo_is_top_city_dominant_lag1"))
    block = lagged.select(date, "geo_hhi_lag1",
                          trailing_mean(F.col("geo_hhi_lag1"), 7, w).alias("geo_hhi_7d"),
                          "geo_top_region_share_lag1", "geo_n_active_regions_lag1",
                          "geo_top_city_share_lag1", "geo_is_top_city_dominant_lag1")
    joined = attach(spine, block, date)
    share = F.lit(SHARE_DEFAULT)
    return joined.select(
        *spine.columns,
        F.coalesce("geo_hhi_lag1", share).alias("geo_hhi_lag1"),
        F.coalesce("geo_hhi_7d", share).alias("geo_hhi_7d"),
        F.coalesce("geo_top_region_share_lag1", share).alias("geo_top_region_share_lag1"),
        F.coalesce("geo_n_active_regions_lag1", F.lit(0.0)).alias("geo_n_active_regions_lag1"),
        F.coalesce("geo_top_city_share_lag1", share).alias("geo_top_city_share_lag1"),
        F.coalesce("geo_is_top_city_dominant_lag1", F.lit(0.0))
        .alias("geo_is_top_city_dominant_lag1"))


# --------------------------------------------------------------------------
# Shipments
# --------------------------------------------------------------------------

def delivery_days(ship: Column, delivered: Column) -> Column:
    """Whole days from ship to delivery, negatives raised to 0, NULL if undelivered."""
    d = F.datediff(delivered, ship)
    return F.when(d.isNull(), F.lit(None)).when(d < 0, F.lit(0)).otherwise(d)


def daily_delivery_stats(shipments: DataFrame) -> DataFrame:
    """Per ship day: mean and sample std of delivery days, mean fee, parcels."""
    days = shipments.select("ship_date", "shipping_fee",
                            delivery_days(F.col("ship_date"), F.col("delivery_date")).alias("dd"))
    return days.groupBy("ship_date").agg(
        _dbl(F.avg("dd")).alias("avg_delivery_days"),
        F.coalesce(F.stddev_samp("dd"), F.lit(0.0)).alias("std_delivery_days"),
        F.avg("shipping_fee").alias("avg_fee"),
        F.count(F.lit(1)).alias("parcels"))


def shipment_features(spine: DataFrame, shipments: DataFrame, date: str = DATE) -> DataFrame:
    """Previous ship day's delivery time, spread, fee and parcel count.

    Delivery columns carry the last earlier value along the spine, then 3.0.
    """
    daily = daily_delivery_stats(shipments).withColumnRenamed("ship_date", date)
    w = series_window([], date)
    lagged = daily.select(date,
                          lag(F.col("avg_delivery_days"), 1, w).alias("ship_avg_delivery_days_lag1"),
                          lag(F.col("std_delivery_days"), 1, w).alias("_std_lag1"),
                          lag(F.col("avg_fee"), 1, w).alias("ship_avg_fee_lag1"),
                          _dbl(lag(F.col("parcels"), 1, w)).alias("ship_count_lag1"))
    block = lagged.select(
        date, "ship_avg_delivery_days_lag1",
        trailing_mean(F.col("ship_avg_delivery_days_lag1"), 7, w).alias("ship_avg_delivery_days_7d"),
        trailing_mean(F.col("_std_lag1"), 7, w).alias("ship_delivery_std_7d"),
        "ship_avg_fee_lag1", "ship_count_lag1")
    joined = attach(spine, block, date)
    ws = series_window([], date)
    filled = [F.coalesce(forward_fill(F.col(c), ws), F.lit(DELIVERY_DAYS_DEFAULT)).alias(c)
              for c in ("ship_avg_delivery_days_lag1", "ship_avg_delivery_days_7d",
                        "ship_delivery_std_7d")]
    return joined.select(*spine.columns, *filled,
                         F.coalesce("ship_avg_fee_lag1", F.lit(0.0)).alias("ship_avg_fee_lag1"),
                         F.coalesce("ship_count_lag1", F.lit(0.0)).alias("ship_count_lag1"))


# --------------------------------------------------------------------------
# Returns
# --------------------------------------------------------------------------

def daily_return_totals(returns: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per return day (and ``keys``): return rows, refunds (exact, 0 when all NULL), quantity."""
    return returns.groupBy(*keys, "return_date").agg(
        F.count(F.lit(1)).alias("returns"),
        F.coalesce(F.sum(F.col("refund_amount").cast(MONEY)), F.lit(0).cast(MONEY))
        .cast("decimal(38,2)").alias("refund"),
        F.sum("return_quantity").cast("long").alias("quantity"))


def return_features(spine: DataFrame, returns: DataFrame, date: str = DATE,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Previous return day's count and refunds, with 7- and 30-row sums, of each group of ``keys``."""
    return return_history(spine, daily_return_totals(returns, keys), date, keys)


def return_history(spine: DataFrame, days: DataFrame, date: str = DATE, keys: Sequence[str] = ()) -> DataFrame:
    """``return_features`` from the rows of ``daily_return_totals``."""
    daily = days.withColumnRenamed("return_date", date)
    w = series_window(keys, date)
    lagged = daily.select(*keys, date,
                          _dbl(lag(F.col("returns"), 1, w)).alias("ret_count_lag1"),
                          _dbl(lag(F.col("refund"), 1, w)).alias("ret_refund_lag1"))
    block = lagged.select(*keys, date, "ret_count_lag1", "ret_refund_lag1",
                          trailing_sum(F.col("ret_count_lag1"), 7, w).alias("ret_count_roll7"),
                          trailing_sum(F.col("ret_count_lag1"), 30, w).alias("ret_count_roll30"),
                          trailing_sum(F.col("ret_refund_lag1"), 30, w).alias("ret_refund_roll30"))
    joined = attach(spine, block, date, keys)
    cols = ["ret_count_lag1", "ret_refund_lag1", "ret_count_roll7", "ret_count_roll30",
            "ret_refund_roll30"]
    return joined.select(*spine.columns, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in cols])


# --------------------------------------------------------------------------
# Promotions
# --------------------------------------------------------------------------

def effective_rate(promo_type: Column, value: Column, min_order: Column) -> Column:
    """value / 100 for percentage promotions, else value / max(min_order, 1);
    NULL when a needed input is NULL."""
    floor_one = F.when(min_order.isNull(), F.lit(None)).when(min_order < 1, F.lit(1.0)) \
        .otherwise(min_order)
    return F.when(promo_type == "percentage", value / 100.0).otherwise(value / floor_one)


def promotion_effective_rates(promos: DataFrame) -> DataFrame:
    return promos.select("promo_id", _dbl(effective_rate(
        F.col("promo_type"), F.col("discount_value"), F.col("min_order_value")))
        .alias("effective_rate"))


PROMOTION_COLUMNS = ("promo_n_active", "promo_max_eff_rate", "promo_sum_eff_rate",
                     "promo_any_stackable", "promo_min_order_val", "promo_channel_count",
                     "promo_has_percentage", "promo_has_fixed")


def active_on(spine_dates: DataFrame, intervals: DataFrame, start: str, end: str,
              date: str = DATE) -> DataFrame:
    """Pairs each spine date with every interval row where start <= date <= end.

    Intervals are clamped to the spine's date range and expanded to one row per
    covered day, then equi-joined on the date, so the join is a hash join on a
    day key instead of a nested loop over a range predicate. Reversed
    intervals match nothing.
    """
    lo = spine_dates.agg(F.min(date)).scalar()
    hi = spine_dates.agg(F.max(date)).scalar()
    first = F.greatest(F.col(start), lo)
    last = F.least(F.col(end), hi)
    expanded = (intervals.where(F.col(start) <= F.col(end))
                .withColumn("_first", first).withColumn("_last", last)
                .where(F.col("_first") <= F.col("_last"))
                .withColumn(date, F.explode(F.sequence("_first", "_last")))
                .drop("_first", "_last"))
    return expanded.join(spine_dates.select(date).distinct(), date)


def promotion_features(spine: DataFrame, promos: DataFrame, date: str = DATE) -> DataFrame:
    """Counts and effective rates of the promotions active on each spine day."""
    rated = promos.select("start_date", "end_date", "promo_type", "stackable_flag",
                          "min_order_value", "promo_channel",
                          effective_rate(F.col("promo_type"), F.col("discount_value"),
                                         F.col("min_order_value")).alias("rate"))
    active = active_on(spine.select(date), rated, "start_date", "end_date", date)
    per_day = active.groupBy(date).agg(
        F.count(F.lit(1)).cast("int").alias("promo_n_active"),
        _dbl(F.max("rate")).alias("promo_max_eff_rate"),
        F.coalesce(_dbl(F.sum("rate")), F.lit(0.0)).alias("promo_sum_eff_rate"),
        F.max(F.when(F.col("stackable_flag") == 1, 1).otherwise(0)).cast("int")
        .alias("promo_any_stackable"),
        _dbl(F.min("min_order_value")).alias("promo_min_order_val"),
        F.countDistinct("promo_channel").cast("int").alias("promo_channel_count"),
        F.max(F.when(F.col("promo_type") == "percentage", 1).otherwise(0)).cast("int")
        .alias("promo_has_percentage"),
        F.max(F.when(F.col("promo_type") == "fixed", 1).otherwise(0)).cast("int")
        .alias("promo_has_fixed"))
    joined = attach(spine, per_day, date)
    none_active = F.col("promo_n_active").isNull()
    out = []
    for c in PROMOTION_COLUMNS:
        zero = F.lit(0.0) if c in ("promo_max_eff_rate", "promo_sum_eff_rate",
                                   "promo_min_order_val") else F.lit(0)
        out.append(F.when(none_active, zero).otherwise(F.col(c)).alias(c))
    return joined.select(*spine.columns, *out)


# --------------------------------------------------------------------------
# Stock snapshots
# --------------------------------------------------------------------------

INVENTORY_SUMS = (("inv_stock_on_hand", "stock_on_hand"), ("inv_units_received", "units_received"),
                  ("inv_units_sold", "units_sold"))
INVENTORY_MEANS = (("inv_fill_rate", "fill_rate"), ("inv_days_of_supply", "days_of_supply"),
                   ("inv_sell_through", "sell_through_rate"))
INVENTORY_FLAGS = (("inv_n_stockout", "stockout_flag"), ("inv_n_overstock", "overstock_flag"),
                   ("inv_n_reorder", "reorder_flag"), ("inv_stockout_days", "stockout_days"))
INVENTORY_COLUMNS = ("inv_stock_on_hand", "inv_units_received", "inv_units_sold", "inv_fill_rate",
                     "inv_days_of_supply", "inv_sell_through", "inv_n_stockout",
                     "inv_n_overstock", "inv_n_reorder", "inv_stockout_days")


def snapshot_stock_totals(snapshots: DataFrame) -> DataFrame:
    """Catalog-wide stock totals and mean rates per snapshot date."""
    def s(c: str) -> Column:
        return F.sum(c).cast("long")

    return snapshots.groupBy("snapshot_date").agg(
        s("stock_on_hand").alias("stock_on_hand"), s("units_received").alias("units_received"),
        s("units_sold").alias("units_sold"), s("stockout_flag").alias("n_stockout"),
        s("overstock_flag").alias("n_overstock"), s("reorder_flag").alias("n_reorder"),
        s("stockout_days").alias("stockout_days"),
        F.avg("fill_rate").alias("fill_rate"), F.avg("days_of_supply").alias("days_of_supply"),
        F.avg("sell_through_rate").alias("sell_through"),
        F.countDistinct("product_id").alias("n_products"))


def daily_stock(snapshots: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The inventory columns per snapshot date (and ``keys``)."""
    return snapshots.groupBy(*keys, "snapshot_date").agg(
        *[_dbl(F.sum(src)).alias(name) for name, src in INVENTORY_SUMS + INVENTORY_FLAGS],
        *[F.avg(src).alias(name) for name, src in INVENTORY_MEANS])


def monthly_stock(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The rows of ``daily_stock`` of each month's latest snapshot date, by ``keys`` and that month."""
    month = F.trunc("snapshot_date", "month")
    latest = (days.withColumn("snapshot_month", month)
              .withColumn("_latest", F.max("snapshot_date").over(
                  Window.partitionBy(*keys, "snapshot_month")))
              .where(F.col("snapshot_date") == F.col("_latest")))
    return latest.select(*keys, "snapshot_month", *INVENTORY_COLUMNS)


def inventory_features(spine: DataFrame, snapshots: DataFrame, date: str = DATE,
                       keys: Sequence[str] = ()) -> DataFrame:
    """Each day gets the totals of the previous calendar month's latest snapshot, of each group of ``keys``."""
    return stock_history(spine, daily_stock(snapshots, keys), date, keys)


def stock_history(spine: DataFrame, days: DataFrame, date: str = DATE, keys: Sequence[str] = ()) -> DataFrame:
    """``inventory_features`` from the rows of ``daily_stock``."""
    monthly = monthly_stock(days, keys).select(
        *keys, F.add_months("snapshot_month", 1).alias("_month"), *INVENTORY_COLUMNS)
    keyed = spine.withColumn("_month", F.trunc(date, "month"))
    joined = attach(keyed, monthly, "_month", keys)
    return joined.select(*spine.columns, *INVENTORY_COLUMNS)


# --------------------------------------------------------------------------
# Returns, reviews and stock per segment
# --------------------------------------------------------------------------

def segment_side_features(dates: DataFrame, products: DataFrame, returns: DataFrame, reviews: DataFrame,
                          snapshots: DataFrame, date: str = DATE) -> DataFrame:
    """``return_features``, ``review_features`` and ``inventory_features`` of each product segment's
    own products, for every date and segment, also where a segment has no such rows.

    Rows of products outside the catalog drop out.
    """
    return segment_history(dates, segment_days(products, returns, reviews, snapshots), date)


def segment_days(products: DataFrame, returns: DataFrame, reviews: DataFrame, snapshots: DataFrame) -> dict[str, DataFrame]:
    """The segments, and their returns, reviews and stock reduced to a row per segment and day."""
    segments, keys = products.select("product_id", "segment"), ["segment"]
    own = [rows.drop("segment").join(segments, "product_id") for rows in (returns, reviews, snapshots)]
    return {"segments": products.select("segment").distinct(),
            "segment_returns": daily_return_totals(own[0], keys),
            "segment_reviews": daily_ratings(own[1], keys),
            "segment_stock": daily_stock(own[2], keys)}


def segment_history(dates: DataFrame, sides: dict[str, DataFrame], date: str = DATE) -> DataFrame:
    """``segment_side_features`` from the rows of ``segment_days``."""
    days = dates.agg(F.array_sort(F.collect_set(date))).scalar()  # at most one for each calendar day
    spine = sides["segments"].select("segment", F.explode(days).alias(date))
    out, keys = spine, ["segment"]
    for block, name in ((return_history, "segment_returns"), (review_history, "segment_reviews"), (stock_history, "segment_stock")):
        out = out.join(block(spine, sides[name], date, keys), [*keys, date])
    return out


# --------------------------------------------------------------------------
# Line revenue per segment
# --------------------------------------------------------------------------

def daily_line_revenue_by_segment(lines: DataFrame, orders: DataFrame,
                                  products: DataFrame) -> DataFrame:
    """Net line revenue, cost and line count per order date and product segment.

    Lines meet their orders by order, so that each is shuffled once, and are summed per day and
    segment before the next shuffle: a best-selling product never concentrates lines in one task.
    Each order counts once although its row may repeat.
    """
    # The hint keeps the list of orders, which can look small as a file, from passing through the driver.
    dated = (orders.where(F.col("order_date").isNotNull())
             .select("order_id", "order_date").dropDuplicates(["order_id"]).hint("merge"))
    joined = (lines.select("order_id", "product_id", "quantity", "unit_price", "discount_amount").join(dated, "order_id")
              .join(products.select("product_id", "segment", "cogs"), "product_id"))
    net = F.col("quantity") * F.col("unit_price").cast(MONEY) - F.col("discount_amount").cast(MONEY)
    cost = F.col("quantity") * F.col("cogs").cast(MONEY)
    return joined.groupBy("order_date", "segment").agg(
        F.sum(net).cast("decimal(38,2)").alias("net_revenue"),
        F.coalesce(F.sum(cost), F.lit(0)).cast("decimal(38,2)").alias("cost"),
        F.count(F.lit(1)).alias("lines"))


# --------------------------------------------------------------------------
# The daily feature table
# --------------------------------------------------------------------------

SIDE_TABLES = ("site_traffic", "promos", "stock_snapshots", "product_reviews", "shipments",
               "return_lines", "shoppers", "zip_regions")


def side_days(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The side tables reduced to their days, with the same date columns.

    Features need no more of them. Dropping later days from these rows gives what the tables
    themselves would give without those days, so they serve features as of any date. Promotions and
    shipments are not among them: the delivery times of a day depend on the date they are seen from.
    """
    return {"site_traffic": daily_traffic(tables["site_traffic"]),
            "stock_snapshots": daily_stock(tables["stock_snapshots"]),
            "product_reviews": daily_ratings(tables["product_reviews"]),
            "return_lines": daily_return_totals(tables["return_lines"]),
            "reviewer_regions": daily_region_concentration(
                tables["product_reviews"], tables["shoppers"], tables["zip_regions"])}


def day_features(spark: SparkSession, dates: DataFrame, sides: dict[str, DataFrame],
                 date: str = DATE, causal_holidays: bool = False) -> DataFrame:
    """Features that depend on the date alone: calendar, holidays, traffic,
    promotions, inventory, reviews, shipments, returns and reviewer
    geography, one row per distinct date of ``dates``.

    ``sides`` are the rows of ``side_days``, promotions and shipments. They carry no
    series key, so the result has one row per day and is shared by every series.
    """
    days = dates.select(date).where(F.col(date).isNotNull()).distinct()
    # Every block is built from the bare date set and joined on the date, so
    # no block's plan contains another's.
    blocks = [
        calendar_features(days, date),
        holiday_flags(spark, days, date, causal=causal_holidays),
        traffic_history(days, sides["site_traffic"], date=date),
        promotion_features(days, sides["promos"], date),
        stock_history(days, sides["stock_snapshots"], date),
        review_history(days, sides["product_reviews"], date),
        shipment_features(days, sides["shipments"], date),
        return_history(days, sides["return_lines"], date),
        geography_history(days, sides["reviewer_regions"], date),
    ]
    out = days
    for block in blocks:
        out = out.join(block, date)
    return out


def build_features(spark: SparkSession, series: DataFrame, sides: dict[str, DataFrame],
                   targets: Sequence[str] = TARGETS, keys: Sequence[str] = (),
                   date: str = DATE) -> DataFrame:
    """The dated feature table: calendar, holidays, target history (when the
    targets are present), traffic, promotions, inventory, reviews, shipments,
    returns and reviewer geography, one row per (keys, date) of ``series``.
    ``sides`` are those of ``day_features``.

    Only the target history is per series; the per-day blocks are built once
    over the distinct dates and joined on the date.
    """
    spine = daily_spine(series, keys, date)
    out = spine
    present = [t for t in targets if t in series.columns]
    if present:
        out = out.join(target_history(spine, present, keys, date), [*keys, date])
    return out.join(day_features(spark, spine.select(date), sides, date), date)


def feature_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Numeric columns usable as model inputs: every signed integer or
    floating column except the excluded ones (targets, keys, date)."""
    numeric = ("tinyint", "smallint", "int", "bigint", "float", "double")
    return [name for name, dtype in df.dtypes
            if dtype in numeric or dtype.startswith("decimal")
            if name not in set(exclude)]


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def _totals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_totals")


def _dates(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(spark, folder).select(DATE).distinct()


def calendar_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return calendar_features(_totals(spark, folder))


def holiday_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return holiday_features(spark, _totals(spark, folder))


def holiday_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return holiday_dates(spark, _totals(spark, folder))


def target_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return target_history(daily_spine(_totals(spark, folder)))


def traffic_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_features(_dates(spark, folder), read_table(spark, folder, "site_traffic"))


def review_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_features(_dates(spark, folder), read_table(spark, folder, "product_reviews"))


def shipment_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return shipment_features(_dates(spark, folder), read_table(spark, folder, "shipments"))


def geography_features_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["product_reviews", "shoppers", "zip_regions"])
    return geography_features(_dates(spark, folder), t["product_reviews"], t["shoppers"],
                              t["zip_regions"])


def return_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return return_features(_dates(spark, folder), read_table(spark, folder, "return_lines"))


def promotion_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return promotion_features(_dates(spark, folder), read_table(spark, folder, "promos"))


def inventory_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return inventory_features(_dates(spark, folder), read_table(spark, folder, "stock_snapshots"))


def promotion_effective_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return promotion_effective_rates(read_table(spark, folder, "promos"))


def daily_delivery_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_delivery_stats(read_table(spark, folder, "shipments"))


def daily_return_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_return_totals(read_table(spark, folder, "return_lines"))


def daily_review_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_review_stats(read_table(spark, folder, "product_reviews"))


def daily_region_concentration_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["product_reviews", "shoppers", "zip_regions"])
    return daily_region_concentration(t["product_reviews"], t["shoppers"], t["zip_regions"])


def daily_source_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_source_sessions(read_table(spark, folder, "site_traffic"))


def snapshot_stock_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_stock_totals(read_table(spark, folder, "stock_snapshots"))


def daily_line_revenue_by_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["order_lines", "shop_orders", "products"])
    return daily_line_revenue_by_segment(t["order_lines"], t["shop_orders"], t["products"])


def daily_feature_table_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = load_tables(spark, folder, SIDE_TABLES)
    return build_features(spark, _totals(spark, folder), tables | side_days(tables))


def segment_side_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each segment's own returns, reviews and stock tell about every day of the daily totals."""
    t = load_tables(spark, folder, ["products", "return_lines", "product_reviews", "stock_snapshots"])
    return segment_side_features(_dates(spark, folder), t["products"], t["return_lines"], t["product_reviews"],
                                 t["stock_snapshots"])
