"""Referrals, sales channels and discounts, per shop and across shops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.channels import referrer_site, sales_channel
from orderlens.functions.text import capitalize_first
from orderlens.operators.prepare import eligible_discount_orders
from orderlens.operators.ranking import top_k
from orderlens.operators.revenue import money_sum, zero_money
from orderlens.schema import MONEY
from orderlens.scopes import scoped_agg

DISCOUNTED = "Discounted"
UNDISCOUNTED = "Undiscounted"
TOTAL_DISCOUNTS = "Total discounts"
TOTAL_REVENUE = "Total revenue"


def _with_site(orders: DataFrame) -> DataFrame:
    # Rows without a site are dropped after aggregating (a filter on the group
    # key), so the label is computed once per row rather than once for a
    # pushed-down filter and again for the projection.
    site = capitalize_first(referrer_site(F.col("referring_site")))
    return orders.select("shop", "total_price", site.alias("site"))


def referral_performance(orders: DataFrame) -> DataFrame:
    """Order count and order value per referring site and shop.

    A single grouping set plans as a one-projection ``Expand``, which keeps
    the site filter above the projection that computes the label.
    """
    grouped = _with_site(orders).groupingSets([["shop", "site"]], "shop", "site")
    return grouped.agg(
        money_sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("orders")
    ).where(F.col("site").isNotNull()).select("shop", "site", "revenue", "orders")


def referral_rollup(orders: DataFrame) -> DataFrame:
    """Referral performance per shop plus cross-shop totals per site, in one pass."""
    return scoped_agg(
        _with_site(orders), ["site"],
        money_sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("orders"),
    ).where(F.col("site").isNotNull()).select("shop", "site", "revenue", "orders")


def orders_by_channel(orders: DataFrame) -> DataFrame:
    """Orders per sales channel in each shop and across shops."""
    rows = eligible_discount_orders(orders).select("shop", sales_channel(F.col("tags")).alias("channel"))
    return scoped_agg(rows, ["channel"], F.count(F.lit(1)).alias("orders")).select("shop", "channel", "orders")


def discount_order_split(orders: DataFrame) -> DataFrame:
    """Counts of orders with and without a discount code."""
    label = F.when(F.size("discount_codes") > 0, F.lit(DISCOUNTED)).otherwise(F.lit(UNDISCOUNTED))
    rows = eligible_discount_orders(orders).select("shop", label.alias("label"))
    return scoped_agg(rows, ["label"], F.count(F.lit(1)).alias("orders")).select("shop", "label", "orders")


def _two_totals(df: DataFrame, discounts, revenue) -> DataFrame:
    sums = scoped_agg(df, [], discounts.alias("d"), revenue.alias("r"))
    return sums.select(
        "shop",
        F.explode(F.array(
            F.struct(F.lit(TOTAL_DISCOUNTS).alias("category"), F.col("d").alias("amount")),
            F.struct(F.lit(TOTAL_REVENUE).alias("category"), F.col("r").alias("amount")),
        )).alias("t"),
    ).select("shop", "t.category", F.col("t.amount").cast(MONEY).alias("amount"))


def discount_vs_revenue(orders: DataFrame) -> DataFrame:
    """Total discounts granted against total current revenue; every row counts."""
    return _two_totals(orders, money_sum("current_total_discounts"), money_sum("current_total_price"))


def applied_discount_totals(orders: DataFrame) -> DataFrame:
    """Sum of each order's first applied discount value beside total order value."""
    rows = eligible_discount_orders(orders).select(
        "shop", "total_price",
        F.coalesce(F.get(F.col("discount_applications"), 0)["value"], zero_money()).alias("first_value"),
    )
    return _two_totals(rows, money_sum("first_value"), money_sum("total_price"))


def top_discount_codes(orders: DataFrame, k: int = 10) -> DataFrame:
    """Most used first discount codes per scope; codes compare exactly."""
    rows = eligible_discount_orders(orders).select(
        "shop", F.get(F.col("discount_codes"), 0)["code"].alias("code")
    ).where(F.col("code").isNotNull())
    counts = scoped_agg(rows, ["code"], F.count(F.lit(1)).alias("orders"))
    ranked = top_k(counts, ["shop"], [F.desc("orders"), F.asc("code")], k)
    return ranked.select("shop", F.col("rank").cast("int"), "code", "orders")


def _paid(orders: DataFrame) -> DataFrame:
    return orders.where((F.col("financial_status") == "paid") & F.col("processed_at").isNotNull())


def discount_code_revenue(orders: DataFrame) -> DataFrame:
    """Paid orders, revenue and mean order value per first discount code; codes compare exactly."""
    rows = _paid(orders).select("shop", F.get(F.col("discount_codes"), 0)["code"].alias("code"), "total_price")
    sums = scoped_agg(rows.where(F.col("code").isNotNull()), ["code"], F.count(F.lit(1)).alias("orders"),
                      money_sum("total_price").alias("revenue"), F.count("total_price").alias("priced"))
    mean = F.try_divide(F.col("revenue").cast("double"), F.col("priced"))
    return sums.select("shop", "code", "orders", "revenue", mean.alias("average_order_value"))


def channel_monthly_revenue(orders: DataFrame) -> DataFrame:
    """Paid revenue per sales channel and calendar month of processing."""
    rows = _paid(orders).select("shop", sales_channel(F.col("tags")).alias("channel"),
                                F.trunc(F.to_date("processed_at"), "month").alias("month"), "total_price")
    return scoped_agg(rows, ["channel", "month"], money_sum("total_price").alias("revenue")).select(
        "shop", "channel", "month", "revenue")


def top_customer_discount_mix(orders: DataFrame, k: int = 10) -> DataFrame:
    """For the k most frequent customers per scope, orders with and without a code."""
    rows = eligible_discount_orders(orders).select(
        "shop", F.col("customer.id").alias("customer_id"), (F.size("discount_codes") > 0).alias("has_code")
    )
    mix = scoped_agg(
        rows, ["customer_id"],
        F.count_if(F.col("has_code")).alias("discounted"),
        F.count_if(~F.col("has_code")).alias("undiscounted"),
    )
    ranked = top_k(mix, ["shop"], [F.desc(F.col("discounted") + F.col("undiscounted")), F.asc("customer_id")], k)
    return ranked.select("shop", F.col("rank").cast("int"), "customer_id", "discounted", "undiscounted")


# Check statements for DuckDB: each restates one result over the stored tables.

_STOP_LABELS = "'www', 'm', 'l', 'com', 'org', 'r', 'sg', 'lm', 'live', 'ee', 'mail', 'captcha', 'search', 'com/'"

REFERRER_SITE_CTE = """
sites AS (
  SELECT *, CASE WHEN c1 NOT IN (""" + _STOP_LABELS + """) THEN c1
                 WHEN c2 NOT IN (""" + _STOP_LABELS + """) THEN c2 END AS site
  FROM (
    SELECT *, string_split(rest, '.')[1] AS c1, split_part(string_split(rest, '.')[2], '/', 1) AS c2
    FROM (SELECT *, substr(lower(referring_site), strpos(lower(referring_site), '//') + 2) AS rest
          FROM shop_orders WHERE strpos(lower(referring_site), '//') > 0)
    WHERE strpos(rest, '.') > 0))
"""

SITE_LABELS_SQL = """
WITH """ + REFERRER_SITE_CTE + """
SELECT o.shop, o.id, o.referring_site, s.site FROM shop_orders o
LEFT JOIN (SELECT DISTINCT referring_site, site FROM sites) s ON o.referring_site = s.referring_site
"""

REFERRAL_BY_SHOP_SQL = """
WITH """ + REFERRER_SITE_CTE + """
SELECT shop, upper(left(site, 1)) || lower(substr(site, 2)) AS site,
       CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(18,2)) AS revenue, COUNT(*) AS orders
FROM sites WHERE site IS NOT NULL GROUP BY 1, 2
"""

REFERRAL_WITH_ALL_SQL = """
WITH """ + REFERRER_SITE_CTE + """, s AS (
  SELECT shop, upper(left(site, 1)) || lower(substr(site, 2)) AS site, total_price FROM sites WHERE site IS NOT NULL)
SELECT shop, site, CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(18,2)) AS revenue, COUNT(*) AS orders
FROM s GROUP BY 1, 2
UNION ALL
SELECT 'all', site, CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(18,2)), COUNT(*) FROM s GROUP BY 2
"""

DISCOUNT_ELIGIBLE_CTE = """
eligible AS (
  SELECT * FROM shop_orders
  WHERE customer IS NOT NULL AND customer.id IS NOT NULL AND id IS NOT NULL AND total_price IS NOT NULL
    AND current_total_price IS NOT NULL AND current_total_discounts IS NOT NULL AND line_items IS NOT NULL
    AND discount_codes IS NOT NULL AND discount_applications IS NOT NULL AND shipping_address IS NOT NULL)
"""

CHANNEL_CASE = """CASE WHEN contains(lower(tags), 'shopee') THEN 'Shopee'
     WHEN contains(lower(tags), 'instagram') THEN 'Instagram' ELSE 'Shopify' END"""

CHANNEL_LABELS_SQL = "SELECT shop, id, tags, " + CHANNEL_CASE + " AS channel FROM shop_orders"

ORDERS_BY_CHANNEL_SQL = """
WITH """ + DISCOUNT_ELIGIBLE_CTE + """, c AS (SELECT shop, """ + CHANNEL_CASE + """ AS channel FROM eligible)
SELECT shop, channel, COUNT(*) AS orders FROM c GROUP BY 1, 2
UNION ALL SELECT 'all', channel, COUNT(*) FROM c GROUP BY 2
"""

DISCOUNT_SPLIT_SQL = """
WITH """ + DISCOUNT_ELIGIBLE_CTE + """, c AS (
  SELECT shop, CASE WHEN len(discount_codes) > 0 THEN 'Discounted' ELSE 'Undiscounted' END AS label FROM eligible)
SELECT shop, label, COUNT(*) AS orders FROM c GROUP BY 1, 2
UNION ALL SELECT 'all', label, COUNT(*) FROM c GROUP BY 2
"""

DISCOUNTS_AGAINST_REVENUE_SQL = """
WITH t AS (
  SELECT shop, SUM(current_total_discounts) AS d, SUM(current_total_price) AS r FROM shop_orders GROUP BY 1
  UNION ALL SELECT 'all', SUM(current_total_discounts), SUM(current_total_price) FROM shop_orders)
SELECT shop, 'Total discounts' AS category, CAST(COALESCE(d, 0) AS DECIMAL(18,2)) AS amount FROM t
UNION ALL SELECT shop, 'Total revenue', CAST(COALESCE(r, 0) AS DECIMAL(18,2)) FROM t
"""

APPLIED_DISCOUNT_TOTALS_SQL = """
WITH """ + DISCOUNT_ELIGIBLE_CTE + """, v AS (
  SELECT shop, total_price, COALESCE(discount_applications[1].value, 0) AS first_value FROM eligible),
t AS (SELECT shop, SUM(first_value) AS d, SUM(total_price) AS r FROM v GROUP BY 1
      UNION ALL SELECT 'all', SUM(first_value), SUM(total_price) FROM v)
SELECT shop, 'Total discounts' AS category, CAST(COALESCE(d, 0) AS DECIMAL(18,2)) AS amount FROM t
UNION ALL SELECT shop, 'Total revenue', CAST(COALESCE(r, 0) AS DECIMAL(18,2)) FROM t
"""

TOP_DISCOUNT_CODES_SQL = """
WITH """ + DISCOUNT_ELIGIBLE_CTE + """, c AS (
  SELECT shop, discount_codes[1].code AS code FROM eligible WHERE discount_codes[1].code IS NOT NULL),
n AS (SELECT shop, code, COUNT(*) AS orders FROM c GROUP BY 1, 2
      UNION ALL SELECT 'all', code, COUNT(*) FROM c GROUP BY 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY shop ORDER BY orders DESC, code) AS INTEGER) AS rank FROM n)
SELECT shop, rank, code, orders FROM r WHERE rank <= 10
"""

TOP_CUSTOMER_DISCOUNT_MIX_SQL = """
WITH """ + DISCOUNT_ELIGIBLE_CTE + """, c AS (
  SELECT shop, customer.id AS customer_id, len(discount_codes) > 0 AS has_code FROM eligible),
n AS (SELECT shop, customer_id, COUNT(*) FILTER (WHERE has_code) AS discounted,
             COUNT(*) FILTER (WHERE NOT has_code) AS undiscounted FROM c GROUP BY 1, 2
      UNION ALL SELECT 'all', customer_id, COUNT(*) FILTER (WHERE has_code), COUNT(*) FILTER (WHERE NOT has_code)
      FROM c GROUP BY 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY shop ORDER BY discounted + undiscounted DESC, customer_id)
             AS INTEGER) AS rank FROM n)
SELECT shop, rank, customer_id, discounted, undiscounted FROM r WHERE rank <= 10
"""

DISCOUNT_FLAGS_SQL = """
SELECT shop, id, COALESCE(len(discount_codes) > 0, false) AS has_discount, discount_codes[1].code AS code
FROM shop_orders
"""
