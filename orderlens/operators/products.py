"""Units sold per product and best-seller lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import normalize_title
from orderlens.operators.prepare import explode_line_items
from orderlens.operators.ranking import top_k
from orderlens.operators.sqltext import LINE_ITEMS_CTE, normalized
from orderlens.schema import MONEY
from orderlens.scopes import scoped_agg

TEST_LISTING = "Testing"
DEFAULT_HORIZONS = (7, 30, 365)


def _product_items(orders: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Units per raw title with its normalized product name; test listings are dropped after aggregating.

    Adding up equal titles first leaves one name to normalize per title instead of one per line item.
    """
    items = explode_line_items(orders, carry).where(F.col("title").isNotNull())
    titles = items.groupBy("shop", *carry, "title").agg(F.sum(F.col("quantity").cast("long")).alias("quantity"))
    return titles.withColumn("product", normalize_title(F.col("title")))


def _listed(df: DataFrame) -> DataFrame:
    # A filter on the group key, applied after aggregating so that the name is
    # normalized once per item instead of again for a pushed-down filter.
    return df.where(~F.col("product").contains(TEST_LISTING))


def _units():
    return F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0).cast("long")).alias("quantity")


def product_quantities(orders: DataFrame) -> DataFrame:
    """Units sold per normalized product in each shop and across shops."""
    sums = scoped_agg(_product_items(orders).select("shop", "product", "quantity"), ["product"], _units())
    return _listed(sums).select("shop", "product", "quantity")


def top_products(orders: DataFrame, k: int = 20) -> DataFrame:
    """Lifetime best sellers by units per scope; ties by product name."""
    ranked = top_k(product_quantities(orders), ["shop"], [F.desc("quantity"), F.asc("product")], k)
    return ranked.select("shop", F.col("rank").cast("int"), "product", "quantity")


def product_revenue(items: DataFrame, shops: DataFrame) -> DataFrame:
    """Units and sales value per shop and product from sold ``items`` (``shop``, ``title``, ``quantity``, ``price``).

    Values are in the shop's own currency, before discounts, so they are not added up
    across shops. Items without a title, price or quantity are left out.
    """
    known = items.where(F.col("title").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull())
    sums = known.withColumn("product", normalize_title(F.col("title"))).groupBy("shop", "product").agg(
        _units().alias("units"), F.sum(F.col("price") * F.col("quantity")).cast(MONEY).alias("revenue"))
    return _listed(sums).join(shops.select("shop", "currency"), "shop", "left").select("shop", "product", "currency", "units", "revenue")


def top_products_trailing(orders: DataFrame, as_of: str, horizons: Sequence[int] = DEFAULT_HORIZONS,
                          k: int = 20) -> DataFrame:
    """Best sellers over trailing horizons before ``as_of``.

    Orders are filtered once on the widest horizon (a range predicate that
    reaches the scan); each order is then repeated for every horizon it falls
    in, and one aggregate serves all horizons and scopes.
    """
    as_of_date = F.to_date(F.lit(as_of))
    widest = max(horizons)
    recent = orders.where(F.col("processed_at") >= F.date_sub(as_of_date, widest).cast("timestamp_ntz"))
    recent = recent.withColumn("age", F.datediff(as_of_date, F.to_date("processed_at")))
    recent = recent.withColumn(
        "past_days",
        F.explode(F.filter(F.array(*[F.lit(int(h)) for h in horizons]), lambda h: F.col("age") <= h)),
    )
    items = _product_items(recent, carry=["past_days"]).select("shop", "past_days", "product", "quantity")
    sums = _listed(scoped_agg(items, ["past_days", "product"], _units()))
    ranked = top_k(sums, ["shop", "past_days"], [F.desc("quantity"), F.asc("product")], k)
    return ranked.select("shop", F.col("past_days").cast("int"), F.col("rank").cast("int"), "product", "quantity")


# Check statements for DuckDB: each restates one result over the stored tables.

_PRODUCT_ITEMS_CTE = LINE_ITEMS_CTE + f""", products AS (
  SELECT shop, processed_at, {normalized('title')} AS product, quantity FROM items
  WHERE title IS NOT NULL AND NOT contains({normalized('title')}, 'Testing'))
"""

PRODUCT_UNITS_SQL = "WITH " + _PRODUCT_ITEMS_CTE + """
SELECT shop, product, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity FROM products GROUP BY 1, 2
UNION ALL SELECT 'all', product, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) FROM products GROUP BY 2
"""

TOP_20_PRODUCTS_SQL = """
WITH q AS (""" + PRODUCT_UNITS_SQL + """),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY shop ORDER BY quantity DESC, product) AS INTEGER) AS rank FROM q)
SELECT shop, rank, product, quantity FROM r WHERE rank <= 20
"""

TOP_20_PRODUCTS_TRAILING_SQL = "WITH " + _PRODUCT_ITEMS_CTE + """,
h AS (SELECT p.*, CAST(d AS INTEGER) AS past_days FROM products p, (VALUES (7), (30), (365)) t(d)
      WHERE processed_at IS NOT NULL AND DATE '2023-02-28' - CAST(processed_at AS DATE) <= d),
q AS (SELECT shop, past_days, product, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity FROM h GROUP BY 1, 2, 3
      UNION ALL SELECT 'all', past_days, product, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) FROM h GROUP BY 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY shop, past_days ORDER BY quantity DESC, product) AS INTEGER)
      AS rank FROM q)
SELECT shop, past_days, rank, product, quantity FROM r WHERE rank <= 20
"""
