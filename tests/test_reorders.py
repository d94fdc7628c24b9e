"""Reorder forecasts: what they rest on, and whether they beat one chance for everybody."""

import math

from pyspark.sql import functions as F

from orderlens.operators.reorders import predict_reorders
from tests.orders import frame, order


def test_forecasts_beat_the_true_share(spark, data_root):
    orders = spark.read.parquet(f"{data_root}/sf0.01/shop_orders.parquet")
    rows = predict_reorders(orders, "2022-12-01").collect()
    share = sum(r["reordered"] for r in rows) / len(rows)

    def loss(chance):
        return -sum(math.log(chance(r) if r["reordered"] else 1 - chance(r)) for r in rows) / len(rows)

    assert loss(lambda r: r["probability"]) < 0.97 * loss(lambda r: share)
    # Later orders decide who reordered, but no probability.
    early = predict_reorders(orders.where(F.col("created_at") < "2022-12-01"), "2022-12-01").collect()
    later = {r["customer_id"]: r["probability"] for r in rows}
    assert not any(r["reordered"] for r in early) and {r["customer_id"] for r in early} == set(later)
    assert all(abs(r["probability"] - later[r["customer_id"]]) <= 2e-6 for r in early)


def test_window_bounds_and_histories_without_both_outcomes(spark):
    df = frame(spark, [
        order("A", 1, 1, "2021-05-31 23:59:59"), order("B", 2, 1, "2021-06-01 00:00:00"),
        order("A", 3, 2, "2021-05-01 00:00:00"), order("A", 4, 2, "2021-08-30 00:00:00"),
        order("A", 5, 3, "2021-05-01 00:00:00"), order("A", 6, 3, "2021-08-29 23:59:59"), order("A", 7, 4, "2021-06-02 00:00:00"),
    ])
    got = {r["customer_id"]: (r["reordered"], r["probability"]) for r in predict_reorders(df, "2021-06-01").collect()}
    assert {c: again for c, (again, _) in got.items()} == {1: True, 2: False, 3: True}
    assert all(0 < p < 1 for _, p in got.values())
    assert predict_reorders(df.limit(0), "2021-06-01").count() == 0
