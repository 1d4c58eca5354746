"""Declared schemas of the shop tables.

Reading with a declared schema (never inference) keeps column types stable
across files and formats and lets date columns arrive as dates.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D, _DT, _TS = (T.LongType(), T.IntegerType(), T.StringType(),
                            T.DoubleType(), T.DateType(), T.TimestampType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _struct(
        ("order_id", _L), ("shopper_id", _L), ("order_date", _DT), ("zip", _I),
        ("order_status", _S), ("payment_method", _S), ("device_type", _S),
        ("installments", _I), ("payment_value", _D), ("updated_at", _TS)),
    "order_lines": _struct(
        ("order_id", _L), ("product_id", _L), ("quantity", _I), ("unit_price", _D),
        ("discount_amount", _D), ("promo_id", _S), ("promo_id_2", _S)),
    "shoppers": _struct(
        ("shopper_id", _L), ("zip", _I), ("city", _S), ("age_group", _S),
        ("gender", _S), ("signup_date", _DT), ("acquisition_channel", _S)),
    "return_lines": _struct(
        ("return_id", _L), ("order_id", _L), ("product_id", _L), ("return_date", _DT),
        ("return_reason", _S), ("return_quantity", _I), ("refund_amount", _D)),
    "product_reviews": _struct(
        ("review_id", _L), ("order_id", _L), ("product_id", _L), ("shopper_id", _L),
        ("review_date", _DT), ("rating", _I), ("review_title", _S)),
    "shipments": _struct(
        ("order_id", _L), ("ship_date", _DT), ("delivery_date", _DT), ("shipping_fee", _D)),
    "products": _struct(
        ("product_id", _L), ("product_name", _S), ("category", _S), ("segment", _S),
        ("size", _S), ("color", _S), ("price", _D), ("cogs", _D)),
    "zip_regions": _struct(("zip", _I), ("district", _S), ("region", _S)),
    "promos": _struct(
        ("promo_id", _S), ("promo_name", _S), ("promo_type", _S), ("discount_value", _D),
        ("start_date", _DT), ("end_date", _DT), ("applicable_category", _S),
        ("promo_channel", _S), ("stackable_flag", _I), ("min_order_value", _D)),
    "stock_snapshots": _struct(
        ("snapshot_date", _DT), ("product_id", _L), ("stock_on_hand", _I),
        ("units_received", _I), ("units_sold", _I), ("stockout_days", _I),
        ("fill_rate", _D), ("days_of_supply", _D), ("sell_through_rate", _D),
        ("stockout_flag", _I), ("overstock_flag", _I), ("reorder_flag", _I)),
    "site_traffic": _struct(
        ("traffic_date", _DT), ("traffic_source", _S), ("sessions", _L),
        ("unique_visitors", _L), ("page_views", _L), ("bounce_rate", _D),
        ("avg_session_duration_sec", _D)),
    "daily_totals": _struct(("sale_date", _DT), ("revenue", _D), ("cogs", _D)),
}

SHOP_TABLES: tuple[str, ...] = tuple(SCHEMAS)
