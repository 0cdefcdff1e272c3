"""Declared schemas of the raw marketplace extracts.

Reading with a declared schema avoids an inference pass per file, keeps zip prefixes such as
``01234`` as text and fixes money to exact decimals.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)
_D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_HEADERS = _struct(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)

ORDER_UNITS = _struct(
    ("order_id", _S),
    ("order_item_id", _I),
    ("product_id", _S),
    ("seller_id", _S),
    ("shipping_limit_date", _TS),
    ("price", _MONEY),
    ("freight_value", _MONEY),
)

BUYERS = _struct(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code_prefix", _S),
    ("customer_city", _S),
    ("customer_state", _S),
)

MERCHANTS = _struct(
    ("seller_id", _S),
    ("seller_zip_code_prefix", _S),
    ("seller_city", _S),
    ("seller_state", _S),
)

PRODUCTS = _struct(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_name_length", _I),
    ("product_description_length", _I),
    ("product_photos_qty", _I),
    ("product_weight_g", _I),
    ("product_length_cm", _I),
    ("product_height_cm", _I),
    ("product_width_cm", _I),
)

CATEGORY_NAMES = _struct(
    ("product_category_name", _S),
    ("product_category_name_english", _S),
)

PAYMENTS = _struct(
    ("order_id", _S),
    ("payment_sequential", _I),
    ("payment_type", _S),
    ("payment_installments", _I),
    ("payment_value", _MONEY),
)

REVIEWS = _struct(
    ("review_id", _S),
    ("order_id", _S),
    ("review_score", _I),
    ("review_comment_title", _S),
    ("review_comment_message", _S),
    ("review_creation_date", _TS),
    ("review_answer_timestamp", _TS),
)

GEO_POINTS = _struct(
    ("geolocation_zip_code_prefix", _S),
    ("geolocation_lat", _D),
    ("geolocation_lng", _D),
    ("geolocation_city", _S),
    ("geolocation_state", _S),
)

RETURN_REQUESTS = _struct(
    ("order_id", _S),
    ("product_id", _S),
    ("seller_id", _S),
    ("requested_at", _TS),
    ("reason", _S),
)

CAMPAIGN_ORDERS = _struct(
    ("order_id", _S),
    ("campaign", _S),
    ("touched_at", _TS),
)

# Table name -> declared schema, for every raw extract the library reads.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_headers": ORDER_HEADERS,
    "order_units": ORDER_UNITS,
    "buyers": BUYERS,
    "merchants": MERCHANTS,
    "products": PRODUCTS,
    "category_names": CATEGORY_NAMES,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
    "geo_points": GEO_POINTS,
    "return_requests": RETURN_REQUESTS,
    "campaign_orders": CAMPAIGN_ORDERS,
}

# Extracts whose free text can hold line breaks, so that their CSV files can't be split.
MULTI_LINE_TABLES = ("reviews",)

# The six extracts the warehouse rebuild needs.
WAREHOUSE_INPUTS = ("order_headers", "order_units", "buyers", "merchants", "products", "category_names")
