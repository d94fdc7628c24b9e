"""What customers buy together and what they come back for.

Both analyses start from the distinct products of each order or customer, so
repeated order rows change nothing, and count over small keys that are combined
before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.text import normalize_title
from orderlens.operators.ranking import top_k
from orderlens.sources.tables import stored

#: Product names with one of these texts are listings, not products.
NO_PRODUCTS = ("Testing", "Live Sale $1 Listing")

#: Customers with at most this many products get by with the first partners of each product.
FEW_PRODUCTS = 50

#: Most rows of first partners that are sent whole to every executor.
BROADCAST_PARTNERS = 1_000_000

#: Owned products per task; each is looked up with a few partners, at most ``FEW_PRODUCTS`` and k.
TASK_PRODUCTS = 50_000


def ordered_products(orders: DataFrame) -> DataFrame:
    """``shop``, ``id``, ``customer_id``, ``created_at`` and ``product`` of every line item with a real product."""
    # Names come out of an explode, so the filters below don't compute them again.
    items = orders.where("id IS NOT NULL").select("shop", "id", F.col("customer.id").alias("customer_id"), "created_at", F.explode_outer(
        F.transform("line_items.title", normalize_title)).alias("product"))
    listed = F.lit(False)
    for text in NO_PRODUCTS:
        listed = listed | F.col("product").contains(text)
    return items.where((F.col("product") != "") & ~listed)


def bought_together(products: DataFrame, min_baskets: int = 3) -> DataFrame:
    """``confidence`` that a basket with ``product`` also holds ``partner``, per shop, for pairs in enough baskets.

    ``place`` numbers the partners of a product, the most frequent first.
    """
    baskets = products.groupBy("shop", "id").agg(F.collect_set("product").alias("items"))
    each = baskets.select("shop", "items", F.explode("items").alias("product"))
    single = each.groupBy("shop", "product").agg(F.count("*").alias("baskets"))
    pairs = (each.select("shop", "product", F.explode("items").alias("partner")).where("product != partner")
             .groupBy("shop", "product", "partner").agg(F.count("*").alias("together")).where(F.col("together") >= min_baskets))
    order = Window.partitionBy("shop", "product").orderBy(F.desc("together"), "partner")
    return pairs.join(single, ["shop", "product"]).select(
        "shop", "product", "partner", (F.col("together") / F.col("baskets")).alias("confidence"), F.row_number().over(order).alias("place"))


def _best_unowned(owned: DataFrame, partners: DataFrame, k: int) -> DataFrame:
    """The ``k`` best partners of each customer's products that the customer doesn't own."""
    # At most ``owned`` of the first k + owned partners drop out as owned, so none further down can be among the best k.
    near = owned.join(partners, ["shop", "product"]).where(F.col("place") <= k + F.col("owned"))
    scores = near.groupBy("shop", "customer_id", F.col("partner").alias("product")).agg(
        F.max("confidence").alias("score"), F.min("place").alias("place"))
    return top_k(scores.where("place > 0"), ["shop", "customer_id"], [F.desc("score"), F.col("product")], k).select(
        "shop", "customer_id", "rank", "product", "score")


def recommend_products(orders: DataFrame, k: int = 5, min_baskets: int = 3) -> DataFrame:
    """Up to ``k`` products per shop and customer that are most often bought with one they own.

    A product's ``score`` is its greatest confidence with any owned product; equal
    scores are ordered by name. Customers for whom nothing is left have no row.

    Customers are dealt to tasks of bounded size, which look up the first partners of
    every product and keep the rest of the work to themselves. The few customers with
    more than ``FEW_PRODUCTS`` products need longer lists and are joined by shuffling.
    """
    products = stored(ordered_products(orders).select("shop", "id", "customer_id", "product").distinct(), "ordered-products")
    owned = stored(products.where("customer_id IS NOT NULL").select("shop", "customer_id", "product").distinct(), "owned-products")
    pairs = bought_together(products, min_baskets)
    # Each product is its own partner at place 0, which marks it as owned.
    itself = products.select("shop", "product").distinct().select(
        "shop", "product", F.col("product").alias("partner"), F.lit(None).cast("double").alias("confidence"), F.lit(0).alias("place"))
    partners = stored(pairs.unionByName(itself), "product-partners")
    first = partners.where(F.col("place") <= k + FEW_PRODUCTS)
    if first.count() <= BROADCAST_PARTNERS:
        first = F.broadcast(first)
    dealt = owned.repartition(owned.count() // TASK_PRODUCTS + 1, "shop", "customer_id").withColumn(
        "owned", F.count("*").over(Window.partitionBy("shop", "customer_id")))
    return _best_unowned(dealt.where(F.col("owned") <= FEW_PRODUCTS), first, k).unionByName(
        _best_unowned(dealt.where(F.col("owned") > FEW_PRODUCTS), partners, k))


def follow_up_products(orders: DataFrame, min_followers: int = 3) -> DataFrame:
    """Products that customers buy in a later order than a given product, per shop.

    ``followers`` counts customers, ``share`` relates them to all buyers of ``product``,
    and ``lift`` compares that with the share of ``next_product`` among all customers.
    An order counts from its earliest row.
    """
    rows = ordered_products(orders).where("customer_id IS NOT NULL AND created_at IS NOT NULL")
    # Line items may be listings only, so the time of an order comes from all of its rows.
    times = orders.where("id IS NOT NULL AND customer.id IS NOT NULL").groupBy("shop", F.col("customer.id").alias("customer_id"), "id").agg(
        F.min("created_at").alias("at"))
    bought = rows.select("shop", "customer_id", "id", "product").distinct().join(times, ["shop", "customer_id", "id"])
    spans = stored(bought.groupBy("shop", "customer_id", "product").agg(F.min("at").alias("first"), F.max("at").alias("last")), "purchase-spans")
    buyers = spans.groupBy("shop", "product").agg(F.count("*").alias("buyers"))
    customers = spans.select("shop", "customer_id").distinct().groupBy("shop").agg(F.count("*").alias("customers"))
    # A product with too few buyers can't have enough followers on either side.
    spans = spans.join(buyers.where(F.col("buyers") >= min_followers), ["shop", "product"], "left_semi")
    later = spans.select("shop", "customer_id", F.col("product").alias("next_product"), F.col("last").alias("next_last"))
    pairs = (spans.join(later, ["shop", "customer_id"]).where("first < next_last AND product != next_product")
             .groupBy("shop", "product", "next_product").agg(F.count("*").alias("followers")).where(F.col("followers") >= min_followers))
    share = F.col("followers") / F.col("buyers")
    return (pairs.join(buyers, ["shop", "product"])
            .join(buyers.select("shop", F.col("product").alias("next_product"), F.col("buyers").alias("next_buyers")), ["shop", "next_product"])
            .join(F.broadcast(customers), "shop")
            .select("shop", "product", "next_product", "followers", share.alias("share"),
                    (share / (F.col("next_buyers") / F.col("customers"))).alias("lift")))
