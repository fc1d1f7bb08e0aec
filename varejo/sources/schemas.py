"""Fixed schemas of the stored tables.

Every column is read as nullable, so that quality checks can report values
that break the stored rules instead of failing the read.
"""

from pyspark.sql import types as T

_DEC = T.DecimalType(10, 2)

SHOP_CUSTOMER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("created_at", T.DateType()),
])

SHOP_PRODUCT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("cost", _DEC),
    T.StructField("suggested_price", _DEC),
    T.StructField("lifecycle", T.StringType()),
])

SHOP_ORDER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("channel", T.StringType()),
])

SHOP_ORDER_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", _DEC),
    T.StructField("unit_cost", _DEC),
    T.StructField("discount_applied", T.DecimalType(5, 2)),
])

SHOP_LINE_FEED = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", _DEC),
])

MARKET_EVENT = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

STATE_REGION = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
])

SCHEMAS = {
    "shop_customer": SHOP_CUSTOMER,
    "shop_product": SHOP_PRODUCT,
    "shop_order": SHOP_ORDER,
    "shop_order_item": SHOP_ORDER_ITEM,
    "shop_line_feed": SHOP_LINE_FEED,
    "market_event": MARKET_EVENT,
    "state_region": STATE_REGION,
}

# The four tables of the store, parents before children.
STORE_TABLES = ("shop_customer", "shop_product", "shop_order", "shop_order_item")
