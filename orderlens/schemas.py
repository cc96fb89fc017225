"""Declared schemas of the raw extracts and of the curated tables.

Raw extracts are always read with these schemas, never inferred, so a file
with extra columns still reads and a renamed column fails loudly.
"""

from pyspark.sql import types as T

_S, _I, _L, _D, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PURCHASE_ORDERS = _struct(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)

ORDER_LINES = _struct(
    ("order_id", _S),
    ("order_item_id", _I),
    ("product_id", _S),
    ("seller_id", _S),
    ("price", _D),
    ("freight_value", _D),
    ("shipping_limit_date", _TS),
)

ORDER_PAYMENTS = _struct(
    ("order_id", _S),
    ("payment_sequential", _I),
    ("payment_type", _S),
    ("payment_installments", _I),
    ("payment_value", _D),
)

ORDER_REVIEWS = _struct(
    ("review_id", _S),
    ("order_id", _S),
    ("review_score", _I),
    ("review_comment_title", _S),
    ("review_comment_message", _S),
    ("review_creation_date", _TS),
    ("review_answer_timestamp", _TS),
)

BUYERS = _struct(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code_prefix", _S),
    ("customer_city", _S),
    ("customer_state", _S),
)

PRODUCTS = _struct(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_photos_qty", _I),
    ("product_weight_g", _I),
)

SELLERS = _struct(
    ("seller_id", _S),
    ("seller_zip_code_prefix", _S),
    ("seller_city", _S),
    ("seller_state", _S),
)

CATEGORY_NAMES = _struct(
    ("product_category_name", _S),
    ("product_category_name_english", _S),
)

STATE_NAMES = _struct(
    ("state_code", _S),
    ("state_name", _S),
)

GAME_UNITS = _struct(
    ("userid", _L),
    ("version", _S),
    ("sum_gamerounds", _L),
    ("retention_1", _B),
    ("retention_7", _B),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "purchase_orders": PURCHASE_ORDERS,
    "order_lines": ORDER_LINES,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "buyers": BUYERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "category_names": CATEGORY_NAMES,
    "state_names": STATE_NAMES,
    "game_units": GAME_UNITS,
}

# Curated tables.

ORDER_ITEMS = _struct(
    ("order_id", _S),
    ("order_item_id", _I),
    ("product_id", _S),
    ("seller_id", _S),
    ("category", _S),
    ("price", _D),
    ("freight_value", _D),
    ("shipping_limit_date", _TS),
)

ORDERS = _struct(
    ("order_id", _S),
    ("customer_unique_id", _S),
    ("customer_state", _S),
    ("customer_city", _S),
    ("order_status", _S),
    ("is_delivered", _B),
    ("order_purchase_timestamp", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
    ("order_month", _DATE),
    ("order_value", _D),
    ("freight_value", _D),
    ("payment_value", _D),
    ("payment_type", _S),
    ("payment_installments", _I),
    ("n_items", _L),
    ("category", _S),
    ("review_score", _D),
    ("delivery_days", _D),
    ("estimated_days", _D),
    ("delay_days", _D),
    ("is_late", _B),
)

CUSTOMERS = _struct(
    ("customer_unique_id", _S),
    ("first_order", _TS),
    ("last_order", _TS),
    ("n_orders", _L),
    ("total_spend", _D),
    ("avg_review", _D),
    ("state", _S),
    ("cohort_month", _DATE),
    ("is_repeat", _B),
)

EXPERIMENT = _struct(
    ("userid", _L),
    ("version", _S),
    ("sum_gamerounds", _L),
    ("retention_1", _I),
    ("retention_7", _I),
)

MONTHLY_METRICS = _struct(
    ("order_month", _DATE),
    ("orders", _L),
    ("gmv", _D),
    ("unique_customers", _L),
    ("avg_review", _D),
    ("avg_delivery_days", _D),
    ("aov", _D),
    ("on_time_rate", _D),
)

# Columns of the slim table that the interactive explorer queries.
SLIM_COLUMNS = [
    "order_id",
    "order_month",
    "customer_state",
    "category",
    "payment_value",
    "review_score",
    "delivery_days",
    "is_late",
    "order_status",
]
