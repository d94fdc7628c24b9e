"""The canonical typed order schema."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CUSTOMER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("total_spent", MONEY),
])
SHIPPING_ADDRESS = T.StructType([
    T.StructField("first_name", T.StringType()),
    T.StructField("phone", T.StringType()),
])
LINE_ITEM = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
])
DISCOUNT_CODE = T.StructType([T.StructField("code", T.StringType())])
DISCOUNT_APPLICATION = T.StructType([T.StructField("value", MONEY)])

NESTED_TYPES = {
    "customer": CUSTOMER,
    "shipping_address": SHIPPING_ADDRESS,
    "line_items": T.ArrayType(LINE_ITEM),
    "discount_codes": T.ArrayType(DISCOUNT_CODE),
    "discount_applications": T.ArrayType(DISCOUNT_APPLICATION),
}

ORDER_SCHEMA = T.StructType([
    T.StructField("shop", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("order_number", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("processed_at", T.TimestampNTZType()),
    T.StructField("financial_status", T.StringType()),
    T.StructField("total_price", MONEY),
    T.StructField("current_total_price", MONEY),
    T.StructField("current_total_discounts", MONEY),
    T.StructField("tags", T.StringType()),
    T.StructField("referring_site", T.StringType()),
    *[T.StructField(name, dtype) for name, dtype in NESTED_TYPES.items()],
])

ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]
MONEY_COLUMNS = ["total_price", "current_total_price", "current_total_discounts"]
NESTED_COLUMNS = list(NESTED_TYPES)

# A stored order version also carries the time it last changed.
VERSIONED_ORDER_SCHEMA = T.StructType(
    ORDER_SCHEMA.fields + [T.StructField("updated_at", T.TimestampNTZType())]
)
VERSIONED_ORDER_COLUMNS = [f.name for f in VERSIONED_ORDER_SCHEMA.fields]
