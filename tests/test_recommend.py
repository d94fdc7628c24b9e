"""Recommendations and follow-up products against a plain loop over all pairs."""

import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.functions.text import normalize_title
from orderlens.operators import recommend
from orderlens.sources.tables import read_orders


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def orders(spark, data_root, request):
    return read_orders(spark, f"{data_root}/{request.param}").cache()


@pytest.fixture(scope="module")
def items(orders):
    """(shop, order, customer, created, product) of all line items that are products."""
    rows = orders.where("id is not null").selectExpr("shop", "id", "customer.id c", "created_at t", "explode(line_items) i").select(
        "shop", "id", "c", "t", normalize_title(F.col("i.title")).alias("p")).collect()
    return [tuple(r) for r in rows if r.p and "Testing" not in r.p and "Live Sale $1 Listing" not in r.p]


def test_recommendations(orders, items):
    baskets, owned = defaultdict(set), defaultdict(set)
    for shop, order, customer, _, product in items:
        baskets[shop, order].add(product)
        if customer is not None:
            owned[shop, customer].add(product)
    single, together = defaultdict(int), defaultdict(int)
    for (shop, _), products in baskets.items():
        for a in products:
            single[shop, a] += 1
        for a, b in itertools.permutations(products, 2):
            together[shop, a, b] += 1
    partners = defaultdict(dict)
    for (shop, a, b), n in together.items():
        if n >= 3:
            partners[shop, a][b] = n / single[shop, a]
    expected = {}
    for (shop, customer), products in owned.items():
        scores = defaultdict(float)
        for a in products:
            for b, score in partners[shop, a].items():
                if b not in products:
                    scores[b] = max(scores[b], score)
        for rank, (score, b) in enumerate(sorted((-s, b) for b, s in scores.items())[:5], 1):
            expected[shop, customer, rank] = (b, -score)
    found = {(r.shop, r.customer_id, r.rank): (r["product"], r.score) for r in recommend.recommend_products(orders).collect()}
    assert expected and found == expected


def test_follow_ups(orders, items):
    placed, bought = {}, defaultdict(set)
    for r in orders.selectExpr("shop", "customer.id c", "id", "created_at t").collect():
        if None not in tuple(r):
            placed[r.shop, r.c, r.id] = min(r.t, placed.get((r.shop, r.c, r.id), r.t))
    for shop, order, customer, created, product in items:
        if customer is not None and created is not None:
            bought[shop, customer].add((placed[shop, customer, order], product))
    pairs, buyers, customers = defaultdict(int), defaultdict(int), defaultdict(int)
    for (shop, _), own in bought.items():
        customers[shop] += 1
        for p in {p for _, p in own}:
            buyers[shop, p] += 1
        for a, b in {(a, b) for (s, a), (t, b) in itertools.product(own, own) if s < t and a != b}:
            pairs[shop, a, b] += 1
    expected = {(shop, a, b, n): (n / buyers[shop, a], n / buyers[shop, a] / (buyers[shop, b] / customers[shop]))
                for (shop, a, b), n in pairs.items() if n >= 3}
    found = {tuple(r)[:4]: (r.share, r.lift) for r in recommend.follow_up_products(orders).collect()}
    assert expected and found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_tasks_stay_small_and_large_collections_are_served(spark, monkeypatch):
    """Made-up orders: customer 0 owns more products than the short partner lists cover."""
    monkeypatch.setattr(recommend, "FEW_PRODUCTS", 2)
    monkeypatch.setattr(recommend, "TASK_PRODUCTS", 10)
    baskets = [(c, n) for c in range(1, 31) for n in (c % 10, (c + 1) % 10)] + [(0, n) for n in range(8)]
    rows = spark.createDataFrame(baskets, "c long, n int").groupBy("c").agg(F.collect_list("n").alias("n"))
    orders = rows.selectExpr("'A' AS shop", "c AS id", "named_struct('id', c) AS customer", "timestamp_ntz'2022-01-01' AS created_at",
                             "transform(n, x -> named_struct('title', concat('P', x))) AS line_items")
    found = recommend.recommend_products(orders)
    assert found.rdd.getNumPartitions() >= 7  # 68 owned products in tasks of about 10
    best = {(r.customer_id, r.rank): r["product"] for r in found.collect()}
    assert {best[0, 1], best[0, 2]} == {"P8", "P9"} and (0, 3) not in best
    assert best[1, 1] == "P0" and best[1, 2] == "P3"
