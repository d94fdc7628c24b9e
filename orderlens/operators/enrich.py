"""Per-row labels added to orders and line items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.channels import referrer_site, sales_channel
from orderlens.functions.lexicon import all_matches, first_match
from orderlens.functions.text import NOT_FOUND_SUFFIX, normalize_title, strip_suffix
from orderlens.operators.prepare import explode_line_items
from orderlens.operators.sqltext import LINE_ITEMS_CTE, normalized


def order_calendar(orders: DataFrame) -> DataFrame:
    """Shop-local order date, processed date and order month of typed orders."""
    return orders.select(
        "shop", "id", F.to_date("created_at").alias("order_date"), F.to_date("processed_at").alias("processed_date"),
        F.trunc(F.to_date("created_at"), "month").alias("order_month"),
    )


def classify_channel(orders: DataFrame) -> DataFrame:
    """Sales channel from the free-text tags."""
    return orders.select("shop", "id", "tags", sales_channel(F.col("tags")).alias("channel"))


def label_referrers(orders: DataFrame) -> DataFrame:
    """Short referring-site label from the referring URL."""
    return orders.select("shop", "id", "referring_site", referrer_site(F.col("referring_site")).alias("site"))


def flag_discounts(orders: DataFrame) -> DataFrame:
    """Whether an order used a discount code, and its first code."""
    return orders.select(
        "shop", "id",
        F.coalesce(F.size("discount_codes") > 0, F.lit(False)).alias("has_discount"),
        F.get(F.col("discount_codes"), 0)["code"].alias("code"),
    )


def normalize_titles(orders: DataFrame) -> DataFrame:
    """Line item titles cleaned into product names."""
    items = explode_line_items(orders)
    return items.select("shop", "id", "pos", "title", normalize_title(F.col("title")).alias("product"))


def strip_title_suffix(orders: DataFrame, suffix: str = NOT_FOUND_SUFFIX) -> DataFrame:
    """Line item names without the trailing not-found marker."""
    items = explode_line_items(orders)
    return items.select("shop", "id", "pos", "name", strip_suffix(F.col("name"), suffix).alias("clean_name"))


def tag_items_first_match(orders: DataFrame, keywords: Sequence[str], label: str) -> DataFrame:
    """Each line item tagged with the first lexicon keyword in its normalized name."""
    items = explode_line_items(orders)
    text = F.lower(normalize_title(F.col("name")))
    return items.select("shop", "id", "pos", "name", first_match(text, keywords).alias(label))


def tag_title_keywords(orders: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Each line item title tagged with every keyword it contains."""
    items = explode_line_items(orders)
    labels = F.coalesce(all_matches(F.lower(F.col("title")), keywords), F.array().cast("array<string>"))
    return items.select("shop", "id", "pos", "title", labels.alias("labels"))


# Check statements for DuckDB: each restates one result over the stored tables.

ORDER_CALENDAR_SQL = """
SELECT shop, id, CAST(created_at AS DATE) AS order_date, CAST(processed_at AS DATE) AS processed_date,
       CAST(date_trunc('month', created_at) AS DATE) AS order_month
FROM shop_orders
"""

PRODUCT_NAMES_SQL = "WITH " + LINE_ITEMS_CTE + f"SELECT shop, id, pos, title, {normalized('title')} AS product FROM items"

NAMES_WITHOUT_SUFFIX_SQL = "WITH " + LINE_ITEMS_CTE + """
SELECT shop, id, pos, name,
       CASE WHEN suffix(name, '(Not found on Shopify)') THEN left(name, length(name) - 22) ELSE name END AS clean_name
FROM items
"""


def _first_match_sql(lexicon: str, label: str) -> str:
    return "WITH " + LINE_ITEMS_CTE + f""", terms AS (
  SELECT keyword, MIN(priority) AS priority FROM lexicon_terms WHERE lexicon = '{lexicon}' GROUP BY keyword),
n AS (SELECT *, lower({normalized('name')}) AS lowered FROM items)
SELECT n.shop, n.id, n.pos, n.name,
       COALESCE((SELECT arg_min(keyword, priority) FROM terms WHERE contains(n.lowered, keyword)), 'others') AS {label}
FROM n
"""


ITEM_MATERIALS_SQL = _first_match_sql("material", "material")
ITEM_CATEGORIES_SQL = _first_match_sql("category", "category")

TITLE_KEYWORDS_SQL = "WITH " + LINE_ITEMS_CTE + """, terms AS (
  SELECT keyword, MIN(priority) AS priority FROM lexicon_terms WHERE lexicon = 'multi' GROUP BY keyword)
SELECT i.shop, i.id, i.pos, i.title,
       COALESCE((SELECT list(keyword ORDER BY priority) FROM terms WHERE contains(lower(i.title), keyword)),
                []::VARCHAR[]) AS labels
FROM items i
"""
