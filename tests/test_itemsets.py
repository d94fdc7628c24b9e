"""Frequent itemsets and rules against brute-force counting."""

import itertools
import random
from fractions import Fraction

import pytest

from orderlens.operators import itemsets
from orderlens.operators.prepare import LISTING_PHRASES
from orderlens.plans import jobs
from orderlens.sources.tables import read_orders


def baskets_df(spark, baskets, shop="all"):
    return spark.createDataFrame([(shop, sorted(set(b))) for b in baskets], "shop string, items array<string>")


def brute_force(baskets, min_support):
    n = len(baskets)
    counts = {}
    for b in baskets:
        items = sorted(set(b))
        for k in range(1, len(items) + 1):
            for s in itertools.combinations(items, k):
                counts[s] = counts.get(s, 0) + 1
    return {s: c for s, c in counts.items() if Fraction(c, n) >= Fraction(str(min_support))}


def test_rules_with_multi_item_sides(spark):
    b = [list("abc"), list("abc"), list("ab"), list("c"), []]
    df = baskets_df(spark, b)
    found = itemsets.frequent_itemsets(df, 0.4)
    assert found.count() == 7
    rules = itemsets.association_rules(found).collect()
    assert len(rules) == 12
    ab = [r for r in rules if r["antecedent"] == ["a"] and r["consequent"] == ["b"]][0]
    assert ab["support"] == pytest.approx(0.6) and ab["confidence"] == pytest.approx(1.0)
    assert ab["lift"] == pytest.approx(5 / 3) and ab["conviction"] is None
    assert any(len(r["consequent"]) == 2 for r in rules)


def test_support_threshold_is_exact(spark):
    b = [["x"]] * 7 + [["y"]] * 93
    found = {tuple(r["items"]): r["freq"] for r in itemsets.frequent_itemsets(baskets_df(spark, b), 0.07).collect()}
    assert found[("x",)] == 7


def test_matches_brute_force_per_scope(spark):
    rng = random.Random(7)
    vocab = list("abcdefg")
    data = {shop: [rng.sample(vocab, rng.randint(0, 4)) for _ in range(60)] for shop in ("S1", "S2")}
    rows = [(shop, sorted(set(b))) for shop, bs in data.items() for b in bs]
    df = spark.createDataFrame(rows, "shop string, items array<string>")
    found = itemsets.frequent_itemsets(df, 0.1).collect()
    for shop, bs in data.items():
        got = {tuple(r["items"]): r["freq"] for r in found if r["shop"] == shop}
        assert got == brute_force(bs, 0.1)
    rules = itemsets.association_rules(itemsets.frequent_itemsets(df, 0.1))
    kept = itemsets.lift_at_least(rules, 1.0).collect()
    for r in kept:
        assert r["c_s"] * r["n"] >= r["c_a"] * r["c_b"]
    lifts = {(r["shop"], tuple(r["antecedent"]), tuple(r["consequent"])): r["lift"] for r in rules.collect()}
    for (shop, a, c), lift in lifts.items():
        assert lifts[(shop, c, a)] == pytest.approx(lift)


def test_subset_support_is_at_least_superset_support(spark):
    rng = random.Random(3)
    b = [rng.sample(list("abcdef"), rng.randint(1, 5)) for _ in range(80)]
    got = {tuple(r["items"]): r["support"] for r in itemsets.frequent_itemsets(baskets_df(spark, b), 0.05).collect()}
    for items, support in got.items():
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert got[sub] >= support


def test_top_itemsets_break_ties_by_items(spark):
    b = [["b"], ["a"], ["a", "b"], ["c"]]
    top = itemsets.top_itemsets(itemsets.frequent_itemsets(baskets_df(spark, b), 0.25), 3).collect()
    assert [tuple(r["items"]) for r in top] == [("a",), ("b",), ("a", "b")]


def test_scopes_of_different_sizes_and_odd_names(spark):
    rng = random.Random(21)
    vocab = list("abcdef")
    sizes = {"small shop": 20, "it's big": 400, "mid|size": 90}
    data = {s: [rng.sample(vocab, rng.randint(1, 4)) for _ in range(n)] for s, n in sizes.items()}
    rows = [(s, sorted(set(b))) for s, bs in data.items() for b in bs]
    found = itemsets.frequent_itemsets(spark.createDataFrame(rows, "shop string, items array<string>"), 0.05).collect()
    for s, bs in data.items():
        got = {tuple(r["items"]): r["freq"] for r in found if r["shop"] == s}
        assert got == brute_force(bs, 0.05)
        assert all(r["baskets"] == sizes[s] for r in found if r["shop"] == s)


def test_multi_item_category_rules_match_counts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    words = jobs.keywords(spark, folder, "multi")
    sets = []
    for row in read_orders(spark, folder).select("line_items").collect():
        titles = {i["title"].lower() for i in row["line_items"] or [] if i and i["title"] is not None}
        titles = {t for t in titles if not any(p in t for p in LISTING_PHRASES)}
        hits = [w for t in titles for w in words if w in t]
        if len(titles) >= 2 and len(hits) > 1:
            sets.append(frozenset(hits))
    rules = jobs.multi_item_category_rules(spark, folder).collect()
    assert rules
    for r in rules:
        a, b = set(r["antecedent"]), set(r["consequent"])
        both, only_a, only_b = (sum(part <= s for s in sets) for part in (a | b, a, b))
        assert both >= 0.05 * len(sets) and both >= 0.1 * only_a
        assert abs(r["support"] - both / len(sets)) < 1e-12 and abs(r["confidence"] - both / only_a) < 1e-12
        assert abs(r["lift"] - both * len(sets) / (only_a * only_b)) < 1e-9
