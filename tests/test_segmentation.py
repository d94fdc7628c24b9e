"""One-dimensional k-means value bands against a plain Lloyd loop."""

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from orderlens.operators import segmentation


def rfm_frame(spark, rows):
    rows = [(s, c, r, f, Decimal(str(m))) for s, c, r, f, m in rows]
    return spark.createDataFrame(rows, "shop string, customer_id bigint, recency bigint, frequency bigint, "
                                       "revenue decimal(18,2)")


def lloyd(values):
    distinct = sorted(set(values))
    n = len(distinct)
    centres = sorted({float(distinct[(n * j + 7) // 8 - 1]) for j in (1, 3, 5, 7)})
    while True:
        members = {i: [] for i in range(len(centres))}
        for v in values:
            d = [abs(float(v) - c) for c in centres]
            members[d.index(min(d))].append(v)
        moved = sorted(float(Fraction(sum(Fraction(str(x)) for x in m)) / len(m)) if m else centres[i]
                       for i, m in members.items())
        if moved == centres:
            return centres
        centres = moved


def ranks_for(spark, rows, feature):
    got = segmentation.cluster_feature(rfm_frame(spark, rows)).where(F.col("feature") == feature)
    return {r["customer_id"]: r["cluster_rank"] for r in got.collect()}


def test_eight_values_make_four_ordered_bands(spark):
    values = [1, 2, 10, 11, 50, 51, 100, 101]
    rows = [("A", i, v, v, v) for i, v in enumerate(values)]
    assert [ranks_for(spark, rows, "frequency")[i] for i in range(8)] == [0, 0, 1, 1, 2, 2, 3, 3]
    assert [ranks_for(spark, rows, "recency")[i] for i in range(8)] == [3, 3, 2, 2, 1, 1, 0, 0]


def test_two_distinct_values_give_two_bands(spark):
    rows = [("A", i, 5 if i % 2 else 9, 1, 1) for i in range(6)]
    assert set(ranks_for(spark, rows, "recency").values()) == {0, 1}
    assert set(ranks_for(spark, rows, "frequency").values()) == {0}


def test_matches_plain_lloyd_and_ignores_partitioning(spark):
    rng = random.Random(11)
    rows = [("A", i, rng.randint(0, 900), rng.randint(1, 40), round(rng.uniform(5, 3000), 2)) for i in range(400)]
    df = rfm_frame(spark, rows)
    got = segmentation.cluster_feature(df).where(F.col("feature") == "revenue")
    centres = lloyd([r[4] for r in rows])
    for r in got.collect():
        v = float(r["value"])
        d = [abs(v - c) for c in centres]
        assert r["cluster_rank"] == d.index(min(d))
    again = segmentation.cluster_feature(df.repartition(7)).select("feature", "customer_id", "cluster_rank")
    assert sorted(again.collect()) == sorted(segmentation.cluster_feature(df).select(
        "feature", "customer_id", "cluster_rank").collect())


def test_segments_from_scores(spark):
    rows = [("A", i, v, v, v) for i, v in enumerate([1, 2, 10, 11, 50, 51, 100, 101])]
    seg = segmentation.rfm_segments_from(rfm_frame(spark, rows)).collect()
    assert {r["segment"] for r in seg} <= {"Low-Value", "Mid-Value", "High-Value"}
    for r in seg:
        assert r["score"] == r["r_rank"] + r["f_rank"] + r["m_rank"]


def test_centres_of_every_feature_match_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [("A", i, rng.randint(0, 500), rng.randint(1, 30), round(rng.uniform(1, 900), 2)) for i in range(300)]
    weighted = segmentation.feature_values(rfm_frame(spark, rows)).groupBy("shop", "feature", "value").agg(
        F.count(F.lit(1)).alias("weight"))
    assert segmentation.kmeans_centres(weighted) == {
        ("A", name): lloyd([r[2 + n] for r in rows]) for n, name in enumerate(segmentation.FEATURES)}
