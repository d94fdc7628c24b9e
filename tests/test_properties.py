"""Properties: additive 'all' rows are sums of the shops; results ignore partitioning."""

from collections import defaultdict

import pytest

from orderlens.operators import customers, marketing, products, revenue


def _split(rows, key, value):
    shops, every = defaultdict(int), {}
    for r in rows:
        k = tuple(r[c] for c in key)
        if r["shop"] == "all":
            every[k] = r[value]
        else:
            shops[k] += r[value]
    return dict(shops), every


@pytest.mark.parametrize("fn, key, value", [
    (marketing.referral_rollup, ["site"], "orders"),
    (marketing.referral_rollup, ["site"], "revenue"),
    (marketing.orders_by_channel, ["channel"], "orders"),
    (marketing.discount_order_split, ["label"], "orders"),
    (marketing.discount_vs_revenue, ["category"], "amount"),
    (marketing.applied_discount_totals, ["category"], "amount"),
    (products.product_quantities, ["product"], "quantity"),
])
def test_all_rows_sum_the_shops(spark, data_root, fn, key, value):
    orders = spark.read.parquet(f"{data_root}/sf0.001/shop_orders.parquet")
    shops, every = _split(fn(orders).collect(), key, value)
    assert shops == every


@pytest.mark.parametrize("fn", [revenue.daily_revenue, customers.cohort_counts, customers.lifecycle_segments,
                                customers.reorder_rate, products.top_products])
def test_results_ignore_partitioning(spark, data_root, fn):
    orders = spark.read.parquet(f"{data_root}/odd/shop_orders.parquet")
    one = sorted(tuple(r) for r in fn(orders).collect())
    many = sorted(tuple(r) for r in fn(orders.repartition(7)).collect())
    assert one == many


def test_period_zero_retention_is_one(spark, data_root):
    orders = spark.read.parquet(f"{data_root}/odd/shop_orders.parquet")
    cells = customers.retention_matrix(orders).where("period = 0").collect()
    assert cells and all(r["retention"] == 1.0 for r in cells)
