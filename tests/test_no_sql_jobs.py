"""Jobs without a check statement, tested against exact or brute-force versions."""

import itertools
from fractions import Fraction

from pyspark.sql import functions as F

from orderlens.operators import baskets, customers, itemsets, profile, segmentation
from orderlens.plans import jobs
from tests.orders import frame, order


def test_unit_baskets_repeat_by_quantity_with_aligned_labels(spark):
    df = frame(spark, [
        order("A", 1, 1, "2021-01-01 00:00:00", items=[
            ("t", "[Sale] bone china cup (S)", 2), ("t", "Iron pot", 0), ("t", "glass jar", None),
            ("t", "Testing Listing - Do Not Buy", 3), ("t", "Live Sale $1 Listing", 1), ("t", "mystery", 1)]),
        order("A", None, 1, "2021-01-01 00:00:00", items=[("t", "cup", 1)]),
    ])
    got = baskets.unit_baskets(df, ["pot", "cup"], ["china", "bone china", "iron"]).collect()
    assert len(got) == 1
    row = got[0]
    assert row["items"] == ["Bone China Cup", "Bone China Cup", "Mystery"]
    assert row["categories"] == ["cup", "cup", "others"]
    assert row["materials"] == ["china", "china", "others"]


def test_material_baskets_drop_unmatched_and_empty(spark):
    df = frame(spark, [
        order("A", 1, 1, "2021-01-01 00:00:00", items=[("t", "Iron pot", 1), ("t", "glass jar", 1)]),
        order("A", 2, 1, "2021-01-01 00:00:00", items=[("t", "Iron pot", 1), ("t", "cast iron pan", 2)]),
        order("A", 3, 1, "2021-01-01 00:00:00", items=[("t", "Iron pot", 0)]),
        order("A", 4, 1, "2021-01-01 00:00:00", items=[]),
    ])
    got = {r["id"]: r["items"] for r in baskets.material_baskets(df, ["iron", "cast iron", "glass"]).collect()}
    assert got == {1: ["glass", "iron"], 2: ["iron"]}


def test_approximate_cohorts_are_close_to_exact(spark, data_root):
    orders = spark.read.parquet(f"{data_root}/sf0.01/shop_orders.parquet")
    exact = {(r["shop"], r["cohort"], r["order_month"]): r["customers"] for r in customers.cohort_counts(orders).collect()}
    approx = {(r["shop"], r["cohort"], r["order_month"]): r["customers"]
              for r in customers.approx_cohort_counts(orders).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approximate_quartiles_are_within_rank_tolerance(spark, data_root):
    orders = spark.read.parquet(f"{data_root}/sf0.01/shop_orders.parquet")
    got = {r["shop"]: r for r in profile.approx_order_value_quantiles(orders).collect()}
    values = {}
    for r in orders.where(F.col("total_price").isNotNull()).select("shop", "total_price").collect():
        values.setdefault(r["shop"], []).append(float(r["total_price"]))
        values.setdefault("all", []).append(float(r["total_price"]))
    for shop, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[shop]["orders"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo = vs[max(0, int((q - 0.01) * n) - 1)]
            hi = vs[min(n - 1, int((q + 0.01) * n) + 1)]
            assert lo <= got[shop][col] <= hi


def brute_force_itemsets(baskets_, min_support, max_size=3):
    n = len(baskets_)
    need = Fraction(str(min_support)) * n
    counts = {}
    for b in baskets_:
        for k in range(1, min(len(b), max_size) + 1):
            for s in itertools.combinations(sorted(b), k):
                counts[s] = counts.get(s, 0) + 1
    return {s: c for s, c in counts.items() if c >= need}


def test_product_itemsets_match_brute_force(spark, data_root):
    base = f"{data_root}/sf0.001"
    got = {tuple(r["items"]): r["freq"] for r in jobs.product_itemsets(spark, base).collect()}
    rows = baskets.product_title_baskets(spark.read.parquet(f"{base}/shop_orders.parquet")).collect()
    expected = brute_force_itemsets([set(r["items"]) for r in rows], 0.01)
    assert max((len(k) for k in got), default=0) <= 3
    assert got == expected


def test_score_profile_and_points_are_consistent(spark, data_root):
    orders = spark.read.parquet(f"{data_root}/sf0.001/shop_orders.parquet")
    segments = segmentation.rfm_segments(orders).persist()
    per_scope = {r["shop"]: r["count"] for r in segments.groupBy("shop").count().collect()}
    prof = segmentation.rfm_score_profile(segments).groupBy("shop").agg(F.sum("customers").alias("n")).collect()
    assert {r["shop"]: r["n"] for r in prof} == per_scope
    points = segmentation.segment_points(segments)
    kept = segments.where((F.col("revenue") < 50000) & (F.col("frequency") < 2000)).count()
    assert points.count() == 3 * kept
    for r in segments.collect():
        band = "Low-Value" if r["score"] <= 2 else "Mid-Value" if r["score"] <= 5 else "High-Value"
        assert r["segment"] == band


def test_value_report_fills_contact_defaults(spark):
    df = frame(spark, [
        order("A", 1, 7, "2021-01-01 00:00:00", first_name=None, email=None),
        order("A", 2, 8, "2021-02-01 00:00:00", first_name="Ana", email="a@x.example"),
    ])
    got = {r["customer_id"]: (r["name"], r["email"]) for r in segmentation.customer_value_report(df).collect()
           if r["shop"] == "A"}
    assert got == {7: ("-", "No Email"), 8: ("Ana", "a@x.example")}


def test_rules_from_itemsets_keep_exact_confidence(spark):
    b = [["a", "b"]] * 3 + [["a"]] * 47 + [["c"]] * 50
    df = spark.createDataFrame([("all", x) for x in b], "shop string, items array<string>")
    rules = itemsets.association_rules(itemsets.frequent_itemsets(df, 0.03))
    kept = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"]
            for r in itemsets.confidence_at_least(rules, 0.06).collect()}
    assert kept == {(("a",), ("b",)): 3 / 50, (("b",), ("a",)): 1.0}
    assert itemsets.confidence_at_least(rules, 0.0601).count() == 1


def test_exact_quantiles_match_numpy(spark):
    import random

    import numpy as np
    rng = random.Random(9)
    a = [float(rng.choice([1, 2, 2, 3, 5, 8, 13])) for _ in range(500)] + [None] * 7
    rows = [(x, 4.0, None) for x in a]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    got = profile.exact_quantiles(df, ["a", "b", "c"])
    present = [x for x in a if x is not None]
    for q in (0.25, 0.5, 0.75):
        assert abs(got[("a", q)] - float(np.percentile(present, q * 100))) < 1e-9
        assert got[("b", q)] == 4.0
        assert ("c", q) not in got
