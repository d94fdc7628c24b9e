"""Stored API page bodies: validation and ingest into typed orders.

A page body is ``{"orders": [...]}`` with string money, offset timestamps,
nested objects and members the order schema does not know. The orders of a
usable page are taken apart as texts first, so that one odd element costs none of
the others; each is then parsed with ``from_json`` against a schema of string
leaves (unknown members are skipped by the parser) and typed with Spark
expressions. An order fetched several times is taken from its latest fetch,
picked with a ``max_by`` aggregate per (shop, id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.parsing import local_timestamp_sql, parse_integer_sql, parse_money_sql
from orderlens.functions.strictjson import STRICT, one_json_value
from orderlens.schema import MONEY_COLUMNS, NESTED_TYPES, ORDER_COLUMNS
from orderlens.sources.typed import TEXT_NESTED_TYPES, typed_value_sql

SCALAR_TEXT_FIELDS = ("id", "order_number", "created_at", "processed_at", "updated_at", "financial_status",
                      *MONEY_COLUMNS, "tags", "referring_site")
ORDER_TEXT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in SCALAR_TEXT_FIELDS]
    + [T.StructField(n, t) for n, t in TEXT_NESTED_TYPES.items()]
)

PRICED_ORDER_SCHEMA = ("id string, financial_status string, processed_at string, "
                       "line_items array<struct<title: string, quantity: string, price: string>>")


def order_texts(body: Column) -> Column:
    """The elements of the body's ``orders`` array as JSON texts; null without such an array.

    An element that is itself a text comes out as null, even if it looks like an object.
    """
    texts = F.when(F.rlike(body, F.lit(r"^\s*\{")), F.from_json(body, "orders array<string>", STRICT)["orders"])
    kinds = F.transform(F.try_variant_get(F.try_parse_json(body), "$.orders", "array<variant>"), F.schema_of_variant)
    objects = F.zip_with(texts, F.coalesce(kinds, F.array()), lambda text, kind: F.when(F.coalesce(kind != "STRING", F.lit(True)), text))
    # Texts and objects can only be mixed up where a text starts with a brace.
    return F.when(F.rlike(body, F.lit(r'"(?:\{|\\u007[bB])')), objects).otherwise(texts)


def page_problem(pages: DataFrame) -> Column:
    """First reason a page cannot be ingested, or null for a usable page."""
    return (
        F.when(F.col("http_status") != 200, F.lit("status"))
        .when(~one_json_value(F.col("body")), F.lit("not_json"))
        .when(order_texts(F.col("body")).isNull(), F.lit("no_orders"))
    )


def validate_order_pages(pages: DataFrame) -> DataFrame:
    """Pages that cannot be ingested, with the first reason that applies."""
    return pages.select("page_id", "shop", "fetched_at", page_problem(pages).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _parsed_orders(pages: DataFrame, shops: DataFrame, schema: T.StructType | str) -> DataFrame:
    """The order objects of every usable page as ``o``, with their place and their shop's UTC offset."""
    usable = pages.where(page_problem(pages).isNull())
    offsets = shops.select("shop", "utc_offset_minutes")
    return usable.join(offsets, "shop", "left").select(
        "shop", "page_id", "fetched_at", "utc_offset_minutes",
        F.posexplode(order_texts(F.col("body"))).alias("pos", "text"),
    ).where(F.startswith("text", F.lit("{"))).withColumn("o", F.from_json("text", schema, STRICT))


def page_orders(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """Every order of every usable page, typed, with its fetch time (no de-duplication)."""
    parsed = _parsed_orders(pages, shops, ORDER_TEXT_SCHEMA)
    off = "utc_offset_minutes"
    typed = parsed.select(
        "shop", "page_id", "fetched_at", "pos",
        F.expr(parse_integer_sql("o.id")).alias("id"),
        F.expr(parse_integer_sql("o.order_number")).alias("order_number"),
        F.expr(local_timestamp_sql("o.created_at", off)).alias("created_at"),
        F.expr(local_timestamp_sql("o.processed_at", off)).alias("processed_at"),
        F.col("o.financial_status").alias("financial_status"),
        *[F.expr(parse_money_sql(f"o.{c}")).alias(c) for c in MONEY_COLUMNS],
        F.col("o.tags").alias("tags"), F.col("o.referring_site").alias("referring_site"),
        *[F.expr(typed_value_sql(f"o.{n}", t)).alias(n) for n, t in NESTED_TYPES.items()],
        F.expr(local_timestamp_sql("o.updated_at", off)).alias("updated_at"),
    )
    return typed.where(F.col("id").isNotNull())


def latest_fetch(orders: DataFrame) -> DataFrame:
    """One row per (shop, id): the version from the latest fetch."""
    payload = F.struct(*[c for c in orders.columns if c not in ("shop", "id")])
    order_key = F.struct("fetched_at", "page_id", "pos")
    return orders.groupBy("shop", "id").agg(F.max_by(payload, order_key).alias("p")).select(
        "shop", "id", *[F.col(f"p.{c}").alias(c) for c in orders.columns if c not in ("shop", "id")]
    )


def ingest_order_pages(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """Typed orders of all usable pages, one row per (shop, order id)."""
    return latest_fetch(page_orders(pages, shops)).select(*ORDER_COLUMNS)


def sold_items(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """Line items of paid orders with their unit price: ``shop``, ``title``, ``quantity`` and ``price``.

    Prices are only in the page bodies, not in the typed orders. An order fetched
    several times counts once, as its latest fetch has it.
    """
    parsed = _parsed_orders(pages, shops, PRICED_ORDER_SCHEMA)
    orders = parsed.select(
        "shop", "page_id", "fetched_at", "pos", F.expr(parse_integer_sql("o.id")).alias("id"),
        ((F.col("o.financial_status") == "paid")
         & F.expr(local_timestamp_sql("o.processed_at", "utc_offset_minutes")).isNotNull()).alias("paid"),
        F.col("o.line_items").alias("line_items"),
    ).where(F.col("id").isNotNull())
    items = latest_fetch(orders).where("paid").select("shop", F.inline("line_items"))
    return items.select("shop", "title", F.expr(f"try_cast({parse_integer_sql('quantity')} AS INT)").alias("quantity"),
                        F.expr(parse_money_sql("price")).alias("price"))


def resume_cursors(orders: DataFrame) -> DataFrame:
    """Highest order id per shop: where the next paged fetch resumes."""
    return orders.groupBy("shop").agg(F.max("id").alias("since_id"))
