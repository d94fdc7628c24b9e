"""Row filters and projections that decide which orders an analysis sees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import contains_any, trim_whitespace
from orderlens.schema import VERSIONED_ORDER_COLUMNS

# Fields every customer analysis needs (cohorts, retention, recency, segments).
CUSTOMER_FIELDS = ("id", "created_at", "line_items", "total_price", "shipping_address")
# Fields every channel and discount analysis needs; empty lists pass.
DISCOUNT_FIELDS = ("id", "total_price", "current_total_price", "current_total_discounts",
                   "line_items", "discount_codes", "discount_applications", "shipping_address")

LISTING_PHRASES = ("testing", "live sale")


def _has_customer() -> Column:
    return F.col("customer").isNotNull() & F.col("customer.id").isNotNull()


def _all_present(fields: Sequence[str]) -> Column:
    cond = F.lit(True)
    for name in fields:
        cond = cond & F.col(name).isNotNull()
    return cond


def eligible_customer_orders(orders: DataFrame) -> DataFrame:
    """Orders with a real customer and every field the customer analyses read."""
    return orders.where(_has_customer() & _all_present(CUSTOMER_FIELDS))


def eligible_discount_orders(orders: DataFrame) -> DataFrame:
    """Orders with a real customer, the money columns and all nested columns."""
    return orders.where(_has_customer() & _all_present(DISCOUNT_FIELDS))


def customer_orders(orders: DataFrame) -> DataFrame:
    """Eligible customer orders with ``customer_id`` pulled out of the struct."""
    return eligible_customer_orders(orders).withColumn("customer_id", F.col("customer.id"))


def carry_order_columns(orders: DataFrame) -> DataFrame:
    """The stored order columns in their canonical order."""
    return orders.select(*VERSIONED_ORDER_COLUMNS)


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode white space from every top-level string column."""
    cols = [
        trim_whitespace(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def fill_contact_defaults(orders: DataFrame) -> DataFrame:
    """Contact fields for display: tags default to Shopify, email and name to placeholders."""
    return orders.select(
        "shop", "id",
        F.coalesce(F.col("tags"), F.lit("Shopify")).alias("tags"),
        F.coalesce(F.col("customer.email"), F.lit("No Email")).alias("email"),
        F.coalesce(F.col("shipping_address.first_name"), F.lit("-")).alias("name"),
    )


def extract_order_fields(orders: DataFrame) -> DataFrame:
    """Customer and shipping fields flattened into plain columns, no defaults."""
    return orders.select(
        "shop", "id", "created_at", "total_price",
        F.col("customer.id").alias("customer_id"),
        F.col("customer.first_name").alias("customer_name"),
        F.col("customer.email").alias("email"),
        F.col("customer.total_spent").alias("total_spent"),
        F.col("shipping_address.first_name").alias("ship_name"),
        F.col("shipping_address.phone").alias("phone"),
    )


def paid_orders(orders: DataFrame) -> DataFrame:
    """Paid orders (status exactly ``paid``) with their processed day and price."""
    return orders.where((F.col("financial_status") == "paid") & F.col("processed_at").isNotNull()).select(
        "shop", "id", F.to_date("processed_at").alias("processed_date"), "total_price"
    )


def trailing_orders(orders: DataFrame, as_of: str, days: int) -> DataFrame:
    """Orders whose processed date is at most ``days`` calendar days before ``as_of``.

    Later dates, including ones after ``as_of``, are kept. The predicate is a
    plain range on ``processed_at`` so it reaches the Parquet scan.
    """
    start = F.date_sub(F.to_date(F.lit(as_of)), days)
    return orders.where(F.col("processed_at") >= F.to_timestamp_ntz(start.cast("string")))


def explode_line_items(orders: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per line item with its 0-based position; null or empty lists give none.

    ``carry`` names extra order columns to keep beside each item.
    """
    carry = list(carry)
    return orders.select("shop", "id", *carry, F.posexplode("line_items").alias("pos", "item")).select(
        "shop", "id", *carry, F.col("pos").cast("int").alias("pos"),
        F.col("item.title").alias("title"), F.col("item.name").alias("name"),
        F.col("item.quantity").alias("quantity"),
    )


def exclude_items(items: DataFrame, phrases: Sequence[str] = LISTING_PHRASES, column: str = "title",
                  ignore_case: bool = True) -> DataFrame:
    """Drop items whose ``column`` contains any phrase; a null value is kept."""
    hit = contains_any(F.col(column), phrases, ignore_case)
    return items.where(F.col(column).isNull() | ~hit)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per distinct (shop, customer, order, creation time) among eligible orders."""
    return customer_orders(orders).select("shop", "customer_id", "id", "created_at").distinct()


# Check statements for DuckDB: each restates one result over the stored tables.

_ORDER_COLUMN_LIST = ", ".join(VERSIONED_ORDER_COLUMNS)

CUSTOMER_ELIGIBLE_ORDERS_SQL = f"""
SELECT {_ORDER_COLUMN_LIST} FROM shop_orders
WHERE customer IS NOT NULL AND customer.id IS NOT NULL AND id IS NOT NULL AND created_at IS NOT NULL
  AND line_items IS NOT NULL AND total_price IS NOT NULL AND shipping_address IS NOT NULL
"""

DISCOUNT_ELIGIBLE_ORDERS_SQL = f"""
SELECT {_ORDER_COLUMN_LIST} FROM shop_orders
WHERE customer IS NOT NULL AND customer.id IS NOT NULL AND id IS NOT NULL AND total_price IS NOT NULL
  AND current_total_price IS NOT NULL AND current_total_discounts IS NOT NULL AND line_items IS NOT NULL
  AND discount_codes IS NOT NULL AND discount_applications IS NOT NULL AND shipping_address IS NOT NULL
"""

CONTACT_DEFAULTS_SQL = """
SELECT shop, id, COALESCE(tags, 'Shopify') AS tags, COALESCE(customer.email, 'No Email') AS email,
       COALESCE(shipping_address.first_name, '-') AS name
FROM shop_orders
"""

FLAT_ORDER_FIELDS_SQL = """
SELECT shop, id, created_at, total_price, customer.id AS customer_id, customer.first_name AS customer_name,
       customer.email AS email, customer.total_spent AS total_spent,
       shipping_address.first_name AS ship_name, shipping_address.phone AS phone
FROM shop_orders
"""

TRAILING_30_DAY_ORDERS_SQL = f"""
SELECT {_ORDER_COLUMN_LIST} FROM shop_orders
WHERE processed_at IS NOT NULL AND DATE '2023-02-28' - CAST(processed_at AS DATE) <= 30
"""

LINE_ITEM_ROWS_SQL = """
SELECT shop, id, CAST(i - 1 AS INTEGER) AS pos, line_items[i].title AS title, line_items[i].name AS name,
       line_items[i].quantity AS quantity
FROM (SELECT *, unnest(range(1, len(line_items) + 1)) AS i FROM shop_orders WHERE len(line_items) > 0)
"""

LISTED_ITEM_ROWS_SQL = """
SELECT * FROM (""" + LINE_ITEM_ROWS_SQL + """)
WHERE title IS NULL OR NOT (contains(lower(title), 'testing') OR contains(lower(title), 'live sale'))
"""

DISTINCT_CUSTOMER_ORDERS_SQL = """
SELECT DISTINCT shop, customer.id AS customer_id, id, created_at FROM shop_orders
WHERE customer IS NOT NULL AND customer.id IS NOT NULL AND id IS NOT NULL AND created_at IS NOT NULL
  AND line_items IS NOT NULL AND total_price IS NOT NULL AND shipping_address IS NOT NULL
"""

_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

TRIMMED_EXPORT_SQL = "SELECT " + ", ".join(
    f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g') AS {c}"
    for c in ("shop", "export_row", "id", "order_number", "created_at", "processed_at", "financial_status",
              "total_price", "current_total_price", "current_total_discounts", "tags", "referring_site",
              "customer", "shipping_address", "line_items", "discount_codes", "discount_applications")
) + " FROM order_exports"
