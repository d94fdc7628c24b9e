"""Order baskets for market-basket analysis.

Baskets are built per order with array higher-order functions, so building
them never shuffles; only mining and vocabulary counts aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.lexicon import OTHERS, all_matches, first_match
from orderlens.functions.text import normalize_title
from orderlens.operators.prepare import LISTING_PHRASES
from orderlens.operators.sqltext import normalized

# Normalized item names that are never real products in unit and material baskets.
UNIT_EXCLUDED = ("Testing", "Live Sale $1 Listing")
# Normalized product names that are test listings.
PRODUCT_EXCLUDED = ("Testing",)


def _no_phrase(text: Column, phrases: Sequence[str]) -> Column:
    cond = F.lit(True)
    for p in phrases:
        cond = cond & ~text.contains(p)
    return cond


def _sorted_set(arr: Column) -> Column:
    return F.array_sort(F.array_distinct(arr))


def title_items(line_items: Column) -> Column:
    """Distinct lower-cased titles of a basket, without test and live-sale listings."""
    titles = F.transform(F.coalesce(line_items, F.array()), lambda x: F.lower(x["title"]))
    kept = F.filter(titles, lambda t: t.isNotNull() & _no_phrase(t, LISTING_PHRASES))
    return _sorted_set(kept)


def product_baskets(orders: DataFrame) -> DataFrame:
    """One basket per order row: its distinct lower-cased titles. Empty baskets stay."""
    return orders.select("shop", "id", title_items(F.col("line_items")).alias("items"))


def product_title_baskets(orders: DataFrame) -> DataFrame:
    """One basket per order row: its distinct normalized product names, test listings removed."""
    names = F.transform(F.coalesce(F.col("line_items"), F.array()), lambda x: normalize_title(x["title"]))
    kept = F.filter(names, lambda t: t.isNotNull() & _no_phrase(t, PRODUCT_EXCLUDED))
    return orders.select("shop", "id", _sorted_set(kept).alias("items"))


def _unit_items(line_items: Column) -> Column:
    """Items with a positive quantity: normalized name (and its lower case), test and live-sale listings removed."""
    positive = F.filter(line_items, lambda x: F.coalesce(x["quantity"], F.lit(0)) > 0)
    named = F.transform(positive, lambda x: F.struct(
        normalize_title(x["name"]).alias("name"), x["quantity"].alias("quantity")))
    kept = F.filter(named, lambda x: F.coalesce(_no_phrase(x["name"], UNIT_EXCLUDED), F.lit(True)))
    return F.transform(kept, lambda x: F.struct(x["name"].alias("name"), F.lower(x["name"]).alias("lname"),
                                                  x["quantity"].alias("quantity")))


def unit_baskets(orders: DataFrame, categories: Sequence[str], materials: Sequence[str]) -> DataFrame:
    """Each order's normalized item names repeated by quantity, with aligned labels."""
    rows = orders.where(F.col("id").isNotNull() & F.col("line_items").isNotNull())
    labelled = F.transform(_unit_items(F.col("line_items")), lambda x: F.array_repeat(F.struct(
        x["name"].alias("name"),
        first_match(x["lname"], categories).alias("category"),
        first_match(x["lname"], materials).alias("material"),
    ), x["quantity"]))
    units = F.flatten(labelled)
    return rows.select("shop", "id", units.alias("u")).select(
        "shop", "id",
        F.transform("u", lambda x: x["name"]).alias("items"),
        F.transform("u", lambda x: x["category"]).alias("categories"),
        F.transform("u", lambda x: x["material"]).alias("materials"),
    )


def material_baskets(orders: DataFrame, materials: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Orders as sets of materials; baskets with any unmatched item, or none, are dropped.

    ``carry`` names extra order columns to keep beside each basket.
    """
    rows = orders.where(F.col("id").isNotNull() & F.col("line_items").isNotNull())
    labels = F.transform(_unit_items(F.col("line_items")), lambda x: first_match(x["lname"], materials))
    # Spark moves a filter below a projection and would label twice, but not below an explode.
    out = rows.select("shop", "id", *carry, F.explode(F.array(labels)).alias("labels"))
    out = out.where((F.size("labels") > 0) & ~F.array_contains("labels", OTHERS))
    return out.select("shop", "id", *carry, _sorted_set(F.col("labels")).alias("items"))


def category_baskets(orders: DataFrame, keywords: Sequence[str], min_items: int = 0, carry: Sequence[str] = ()) -> DataFrame:
    """Orders touching more than one category keyword, as sorted keyword sets.

    Hits are counted with repeats over the basket's distinct titles before
    they are made distinct, so one title matching two keywords qualifies.
    Baskets of fewer than ``min_items`` distinct titles are dropped. ``carry`` names
    extra order columns to keep beside each basket.
    """
    hits = F.transform(title_items(F.col("line_items")), lambda t: all_matches(t, keywords))
    # As above, the explode keeps the filter from repeating the labels.
    out = orders.select("shop", "id", *carry, F.explode(F.array(hits)).alias("hits"))
    out = out.where((F.size("hits") >= min_items) & (F.aggregate("hits", F.lit(0), lambda acc, h: acc + F.size(h)) > 1))
    return out.select("shop", "id", *carry, _sorted_set(F.flatten("hits")).alias("items"))


def basket_matrix(baskets: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Basket-by-item incidence rows: one per basket and vocabulary item."""
    vocab = F.array(*[F.lit(v) for v in vocabulary]) if vocabulary else F.array().cast("array<string>")
    return baskets.select("shop", "id", "items", F.explode(vocab).alias("item")).select(
        "shop", "id", "item", F.array_contains("items", F.col("item")).alias("present")
    )


def basket_vocabulary(baskets: DataFrame) -> DataFrame:
    """Distinct items over all baskets, with the number of baskets holding each."""
    return baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("baskets")
    )


# Check statements for DuckDB: each restates one result over the stored tables.

_TITLE_ITEMS = """list_sort(list_distinct(list_filter(
    list_transform(CASE WHEN line_items IS NULL THEN [] ELSE line_items END, lambda x: lower(x.title)),
    lambda t: t IS NOT NULL AND NOT contains(t, 'testing') AND NOT contains(t, 'live sale'))))"""

PRODUCT_BASKETS_SQL = f"SELECT shop, id, CAST({_TITLE_ITEMS} AS VARCHAR[]) AS items FROM shop_orders"

BASKET_VOCABULARY_SQL = f"""
SELECT item, COUNT(*) AS baskets FROM (SELECT unnest({_TITLE_ITEMS}) AS item FROM shop_orders) GROUP BY item
"""


def _keywords_sql(lexicon: str) -> str:
    """A one-row table ``kw(kws)`` holding the lexicon's keywords in priority order."""
    return (f"(SELECT list(keyword ORDER BY priority) AS kws FROM (SELECT keyword, MIN(priority) AS priority "
            f"FROM lexicon_terms WHERE lexicon = '{lexicon}' GROUP BY keyword)) kw")


CATEGORY_BASKETS_SQL = f"""
WITH b AS (SELECT shop, id, list_transform({_TITLE_ITEMS}, lambda t: list_filter(kws, lambda k: contains(t, k)))
           AS hits FROM shop_orders, {_keywords_sql('multi')})
SELECT shop, id, list_sort(list_distinct(flatten(hits))) AS items FROM b
WHERE list_sum(list_transform(hits, lambda h: len(h))) > 1
"""

_UNIT_ITEMS = f"""list_filter(
    list_transform(line_items, lambda x: {{'name': {normalized('x.name')}, 'quantity': COALESCE(x.quantity, 0)}}),
    lambda y: y.quantity > 0 AND COALESCE(NOT contains(y.name, 'Testing') AND NOT contains(y.name, 'Live Sale $1 Listing'), true))"""

MATERIAL_BASKETS_SQL = f"""
WITH b AS (
  SELECT shop, id, list_transform({_UNIT_ITEMS},
         lambda y: COALESCE(list_filter(kws, lambda k: contains(lower(y.name), k))[1], 'others')) AS labels
  FROM shop_orders, {_keywords_sql('material')} WHERE id IS NOT NULL AND line_items IS NOT NULL)
SELECT shop, id, list_sort(list_distinct(labels)) AS items FROM b
WHERE len(labels) > 0 AND NOT list_contains(labels, 'others')
"""

MATERIAL_MATRIX_SQL = f"""
WITH b AS ({MATERIAL_BASKETS_SQL}),
v AS (SELECT DISTINCT keyword AS item FROM lexicon_terms WHERE lexicon = 'material')
SELECT b.shop, b.id, v.item, list_contains(b.items, v.item) AS present FROM b CROSS JOIN v
"""

FREQUENT_TITLE_PAIRS_SQL = f"""
WITH b AS (SELECT row_number() OVER () AS basket, {_TITLE_ITEMS} AS items FROM shop_orders),
n AS (SELECT COUNT(*) AS n FROM b),
e AS (SELECT basket, unnest(items) AS item FROM b),
p AS (SELECT x.item AS a, y.item AS c, COUNT(*) AS freq FROM e x JOIN e y ON x.basket = y.basket AND x.item < y.item
      GROUP BY 1, 2)
SELECT [a, c] AS items, 2 AS size, CAST(freq AS DOUBLE) / n AS support FROM p, n WHERE freq * 100 >= n
"""


def _subset_itemsets_sql(baskets_sql: str, scoped: bool, min_support: str) -> str:
    """Frequent itemsets by enumerating every subset of every basket (small baskets only)."""
    scope = ("SELECT * FROM raw UNION ALL SELECT * REPLACE ('all' AS shop) FROM raw" if scoped
             else "SELECT * REPLACE ('all' AS shop) FROM raw")
    return f"""
WITH raw AS ({baskets_sql}), b AS ({scope}),
n AS (SELECT shop, COUNT(*) AS n FROM b GROUP BY shop),
s AS (SELECT shop, list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS items
      FROM (SELECT shop, items, unnest(range(1, CAST(pow(2, len(items)) AS BIGINT))) AS mask FROM b)),
c AS (SELECT shop, items, COUNT(*) AS freq FROM s GROUP BY shop, items)
SELECT c.shop, c.items, c.freq, CAST(c.freq AS DOUBLE) / n.n AS support, n.n AS n
FROM c JOIN n USING (shop) WHERE c.freq >= {min_support} * n.n
"""


MATERIAL_ITEMSETS_CTE = _subset_itemsets_sql(MATERIAL_BASKETS_SQL, True, "0.01")
CATEGORY_ITEMSETS_CTE = _subset_itemsets_sql(CATEGORY_BASKETS_SQL, False, "0.02")

FREQUENT_MATERIAL_ITEMSETS_SQL = f"SELECT shop, items, freq, support FROM ({MATERIAL_ITEMSETS_CTE})"


def _top_sql(itemsets_cte: str, with_shop: bool) -> str:
    cols = "shop, rank, items, support" if with_shop else "rank, items, support"
    return f"""
WITH f AS ({itemsets_cte}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY shop ORDER BY freq DESC, items) AS INTEGER) AS rank FROM f)
SELECT {cols} FROM r WHERE rank <= 10
"""


def _rules_sql(itemsets_cte: str) -> str:
    return f"""
WITH f AS ({itemsets_cte}),
m AS (SELECT shop, items, freq, n, unnest(range(1, CAST(pow(2, len(items)) AS BIGINT) - 1)) AS mask
      FROM f WHERE len(items) >= 2),
sp AS (SELECT shop, freq AS c_s, n,
              list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
              list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent FROM m)
SELECT sp.shop, sp.antecedent, sp.consequent, CAST(c_s AS DOUBLE) / sp.n AS support,
       CAST(c_s AS DOUBLE) / a.freq AS confidence, CAST(c_s AS DOUBLE) * sp.n / (CAST(a.freq AS DOUBLE) * b.freq) AS lift,
       CAST(c_s AS DOUBLE) / sp.n - (CAST(a.freq AS DOUBLE) / sp.n) * (CAST(b.freq AS DOUBLE) / sp.n) AS leverage,
       CASE WHEN c_s = a.freq THEN NULL
            ELSE (1 - CAST(b.freq AS DOUBLE) / sp.n) / (1 - CAST(c_s AS DOUBLE) / a.freq) END AS conviction,
       c_s, a.freq AS c_a, b.freq AS c_b, sp.n
FROM sp JOIN f a ON a.shop = sp.shop AND a.items = sp.antecedent
        JOIN f b ON b.shop = sp.shop AND b.items = sp.consequent
"""


MATERIAL_TOP_ITEMSETS_SQL = _top_sql(MATERIAL_ITEMSETS_CTE, True)
CATEGORY_TOP_ITEMSETS_SQL = _top_sql(CATEGORY_ITEMSETS_CTE, False)
MATERIAL_RULE_LIFTS_SQL = f"SELECT shop, antecedent, consequent, lift FROM ({_rules_sql(MATERIAL_ITEMSETS_CTE)})"
MATERIAL_RULES_LIFT_AT_LEAST_ONE_SQL = f"""
SELECT shop, antecedent, consequent, support, confidence, lift, leverage, conviction
FROM ({_rules_sql(MATERIAL_ITEMSETS_CTE)}) WHERE c_s * n >= c_a * c_b
"""
CATEGORY_RULES_LIFT_AT_LEAST_ONE_SQL = f"""
SELECT antecedent, consequent, support, confidence, lift
FROM ({_rules_sql(CATEGORY_ITEMSETS_CTE)}) WHERE c_s * n >= c_a * c_b
"""
