"""Paid revenue series and order-count series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.prepare import paid_orders
from orderlens.schema import MONEY


def zero_money():
    """0.00 as decimal(18,2)."""
    return F.lit(0).cast(MONEY)


def money_sum(col: str):
    """Exact decimal sum that stays decimal(18,2); nulls add nothing, none gives 0.00."""
    return F.coalesce(F.sum(col), zero_money()).cast(MONEY)


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Paid revenue per shop and processed day; days without paid orders are absent."""
    return (
        paid_orders(orders)
        .groupBy("shop", F.col("processed_date").alias("date"))
        .agg(money_sum("total_price").alias("revenue"))
    )


def net_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per shop and processed day after refunds, every order counted once at its latest version.

    Versions with the same update time are told apart by their amounts, time and
    status, lowest first and nulls last.
    """
    def nulls_last(name: str):
        return F.struct(F.col(name).isNull(), F.col(name).alias("value")).alias(name)

    ties = ("current_total_price", "total_price", "processed_at", "financial_status")
    age = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.lit("2000-01-01").cast("timestamp_ntz"))
    latest = orders.where(F.col("id").isNotNull() & F.col("updated_at").isNotNull()).groupBy("shop", "id").agg(
        F.min(F.struct(age.alias("age"), *map(nulls_last, ties))).alias("o"))
    sold = latest.select("shop", *[F.col(f"o.{c}.value").alias(c) for c in ties]).where(
        F.col("financial_status").isin("paid", "partially_refunded", "refunded")).dropna(
        subset=["processed_at", "total_price", "current_total_price"])
    days = sold.groupBy("shop", F.to_date("processed_at").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("gross"), F.sum("current_total_price").alias("net"))
    return days.select("shop", "date", "orders", F.col("gross").cast(MONEY), (F.col("gross") - F.col("net")).cast(MONEY).alias("refunded"),
                       F.col("net").cast(MONEY))


def total_revenue(orders: DataFrame) -> DataFrame:
    """Lifetime paid revenue per shop and its share of all shops' paid revenue."""
    per_shop = paid_orders(orders).groupBy("shop").agg(money_sum("total_price").alias("revenue"))
    # One row per shop: the window spans a handful of rows.
    grand = F.sum("revenue").over(Window.partitionBy())
    return per_shop.select(
        "shop", "revenue",
        F.when(grand != 0, F.col("revenue").cast("double") / grand.cast("double")).alias("share"),
    )


def revenue_by_shop(orders: DataFrame, shops: Sequence[str]) -> DataFrame:
    """Daily paid revenue side by side, one column per shop, 0.00 where a shop sold nothing."""
    shops = list(shops)
    daily = daily_revenue(orders.where(F.col("shop").isin(shops)))
    wide = daily.groupBy("date").pivot("shop", shops).agg(F.first("revenue"))
    return wide.select("date", *[F.coalesce(F.col(s), zero_money()).cast(MONEY).alias(s) for s in shops])


def revenue_common_dates(orders: DataFrame, shops: Sequence[str]) -> DataFrame:
    """Daily paid revenue of the listed shops on the dates when every one of them sold.

    Daily totals are formed before the shops are put side by side, so order
    rows are never multiplied by a join.
    """
    shops = list(shops)
    daily = daily_revenue(orders.where(F.col("shop").isin(shops)))
    wide = daily.groupBy("date").pivot("shop", shops).agg(F.first("revenue"))
    cond = F.lit(True)
    for s in shops:
        cond = cond & F.col(s).isNotNull()
    return wide.where(cond).select("date", *[F.col(s).cast(MONEY).alias(s) for s in shops])


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Orders created per shop and calendar day, any status."""
    return (
        orders.where(F.col("created_at").isNotNull())
        .groupBy("shop", F.to_date("created_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def collect_series(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """One row per key with aligned lists of ``columns``, in ``order`` ascending.

    Meant for chart payloads whose length is bounded (days, ranks), never
    for lists that grow with the number of orders.
    """
    packed = df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(order, *columns))).alias("_s"))
    return packed.select(*keys, *[F.transform("_s", _field(c)).alias(c) for c in [order, *columns]])


def _field(name: str):
    return lambda x: x[name]


def revenue_chart_series(orders: DataFrame) -> DataFrame:
    """Each shop's daily paid revenue as aligned date-text and value lists.

    A shop's series has one entry per selling day, so each list is bounded by
    the calendar, not by the number of orders.
    """
    daily = daily_revenue(orders).withColumn("day", F.date_format("date", "yyyy-MM-dd"))
    series = collect_series(daily, ["shop"], "date", ["day", "revenue"])
    return series.select("shop", F.col("day").alias("dates"), F.col("revenue").alias("revenues"))


# Check statements for DuckDB: each restates one result over the stored tables.

PAID_ORDERS_SQL = """
SELECT shop, id, CAST(processed_at AS DATE) AS processed_date, total_price
FROM shop_orders WHERE financial_status = 'paid' AND processed_at IS NOT NULL
"""

DAILY_PAID_REVENUE_SQL = """
SELECT shop, CAST(processed_at AS DATE) AS date,
       CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(18,2)) AS revenue
FROM shop_orders WHERE financial_status = 'paid' AND processed_at IS NOT NULL
GROUP BY 1, 2
"""

TOTAL_PAID_REVENUE_SQL = """
WITH r AS (
  SELECT shop, CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(18,2)) AS revenue
  FROM shop_orders WHERE financial_status = 'paid' AND processed_at IS NOT NULL GROUP BY 1)
SELECT shop, revenue,
       CASE WHEN SUM(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share
FROM r
"""

SIX_SHOP_DAILY_REVENUE_SQL = """
WITH d AS (""" + DAILY_PAID_REVENUE_SQL + """)
SELECT date,
""" + ",\n".join(
    f"  CAST(COALESCE(SUM(CASE WHEN shop = '{s}' THEN revenue END), 0) AS DECIMAL(18,2)) AS \"{s}\""
    for s in ("KT", "MW", "OB", "RS", "ZA", "PL")
) + """
FROM d WHERE shop IN ('KT', 'MW', 'OB', 'RS', 'ZA', 'PL') GROUP BY date
"""

COMMON_DATE_REVENUE_SQL = """
WITH d AS (""" + DAILY_PAID_REVENUE_SQL + """)
SELECT date,
""" + ",\n".join(
    f"  CAST(SUM(CASE WHEN shop = '{s}' THEN revenue END) AS DECIMAL(18,2)) AS \"{s}\""
    for s in ("KT", "MW", "OB")
) + """
FROM d WHERE shop IN ('KT', 'MW', 'OB') GROUP BY date
HAVING COUNT(DISTINCT shop) = 3
"""

DAILY_ORDER_COUNTS_SQL = """
SELECT shop, CAST(created_at AS DATE) AS date, COUNT(*) AS orders
FROM shop_orders WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

REVENUE_CHART_SERIES_SQL = """
WITH d AS (""" + DAILY_PAID_REVENUE_SQL + """)
SELECT shop, list(strftime(date, '%Y-%m-%d') ORDER BY date) AS dates, list(revenue ORDER BY date) AS revenues
FROM d GROUP BY shop
"""

NET_REVENUE_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY shop, id ORDER BY updated_at DESC, current_total_price NULLS LAST,
                               total_price NULLS LAST, processed_at NULLS LAST, financial_status NULLS LAST) AS n
  FROM shop_orders WHERE id IS NOT NULL AND updated_at IS NOT NULL)
SELECT shop, CAST(processed_at AS DATE) AS date, COUNT(*) AS orders, CAST(SUM(total_price) AS DECIMAL(18,2)) AS gross,
       CAST(SUM(total_price) - SUM(current_total_price) AS DECIMAL(18,2)) AS refunded,
       CAST(SUM(current_total_price) AS DECIMAL(18,2)) AS net
FROM v WHERE n = 1 AND financial_status IN ('paid', 'partially_refunded', 'refunded') AND processed_at IS NOT NULL
  AND total_price IS NOT NULL AND current_total_price IS NOT NULL
GROUP BY 1, 2
"""
