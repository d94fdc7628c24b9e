"""Hand-worked results on six small orders."""

import datetime as dt
from decimal import Decimal

from orderlens.operators import customers, marketing, revenue
from orderlens.sources import snapshot
from tests.orders import frame, order, six_orders


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_revenue(spark):
    got = rows(revenue.daily_revenue(six_orders(spark)), "shop", "date", "revenue")
    assert got == [("A", dt.date(2021, 1, 10), Decimal("15.50")), ("A", dt.date(2021, 3, 1), Decimal("20.25")),
                   ("B", dt.date(2021, 9, 2), Decimal("7.00"))]


def test_referral_rollup_is_not_doubled(spark):
    got = rows(marketing.referral_rollup(six_orders(spark)).where("shop = 'all'"), "site", "revenue", "orders")
    assert got == [("Google", Decimal("18.50"), 3), ("Instagram", Decimal("7.00"), 1)]


def test_channels_and_discount_split(spark):
    orders = six_orders(spark)
    assert rows(marketing.orders_by_channel(orders).where("shop = 'all'"), "channel", "orders") == [
        ("Instagram", 1), ("Shopee", 2), ("Shopify", 3)]
    assert rows(marketing.discount_order_split(orders).where("shop = 'all'"), "label", "orders") == [
        ("Discounted", 4), ("Undiscounted", 2)]


def test_top_codes_keep_the_most_common_code(spark):
    got = rows(marketing.top_discount_codes(six_orders(spark)).where("shop = 'all'"), "rank", "code", "orders")
    assert got == [(1, "X", 3), (2, "Y", 1)]


def test_reorder_rate(spark):
    got = dict(rows(customers.reorder_rate(six_orders(spark)), "shop", "reorder_pct"))
    assert got == {"A": Decimal("33.33"), "B": Decimal("0.00"), "all": Decimal("50.00")}


def test_retention_cells_are_null_when_empty(spark):
    m = customers.retention_matrix(six_orders(spark)).where("shop = 'all' AND cohort = DATE'2021-01-01'")
    cells = {r["period"]: r["retention"] for r in m.collect()}
    assert {r["cohort_size"] for r in m.collect()} == {2}
    assert cells[0] == 1.0 and cells[2] == 0.5 and cells[8] == 0.5
    assert all(v is None for p, v in cells.items() if p not in (0, 2, 8))


def test_lifecycle_recency_counts_elapsed_days_to_scope_end(spark):
    seg = customers.lifecycle_segments(six_orders(spark))
    every = {r["customer_id"]: (r["recency"], r["lifecycle"]) for r in seg.where("shop = 'all'").collect()}
    assert every == {1: (364, "Dormant"), 2: (180, "Dormant"), 3: (0, "Active"), 4: (179, "Active")}
    shop_a = {r["customer_id"]: (r["recency"], r["lifecycle"]) for r in seg.where("shop = 'A'").collect()}
    assert shop_a[2] == (414, "Extinct")


def test_latest_order_ties_go_to_the_higher_id(spark):
    from tests.orders import frame, order
    df = frame(spark, [order("A", 1, 9, "2021-01-01 00:00:00", email="old"),
                       order("A", 2, 9, "2021-01-01 00:00:00", email="new")])
    got = customers.latest_orders(df).collect()
    assert [(r["id"], r["email"]) for r in got] == [(2, "new")]


def test_ranking_by_first_name(spark):
    from tests.orders import frame, order
    df = frame(spark, [
        order("A", 1, 5, "2021-01-01 00:00:00", first_name="Ana", spent="10.00", tags="shopee"),
        order("A", 2, 6, "2021-01-02 00:00:00", first_name="Ana", spent="30.00", phone=None),
        order("A", 3, None, "2021-01-03 00:00:00", first_name="Bo"),
        order("A", 4, 7, "2021-01-04 00:00:00", first_name=None),
        order("A", 5, 8, "2021-01-05 00:00:00", first_name="Cy", address=False),
    ])
    got = {r["name"]: (r["customer_id"], r["channel"], r["total_spent"], r["orders"])
           for r in customers.customer_ranking_by_name(df).collect()}
    assert got == {
        "Ana": (6, "shopee", Decimal("30.00"), 1),
        "": (0, "shopify", Decimal("0.00"), 1),
        "Cy": (8, "shopify", None, 1),
    }


def test_revenue_per_code_and_channel(spark):
    orders = six_orders(spark)
    codes = {(r.shop, r.code): (r.orders, str(r.revenue), round(r.average_order_value, 4)) for r in marketing.discount_code_revenue(orders).collect()}
    assert codes == {("A", "X"): (3, "35.75", 11.9167), ("B", "Y"): (1, "7.00", 7.0),
                     ("all", "X"): (3, "35.75", 11.9167), ("all", "Y"): (1, "7.00", 7.0)}
    months = {(r.shop, r.channel, str(r.month)): str(r.revenue) for r in marketing.channel_monthly_revenue(orders).collect()}
    assert months["A", "Shopee", "2021-01-01"] == "10.50" and months["all", "Shopify", "2021-09-01"] == "7.00"
    assert len(months) == 8


def test_days_between_orders_across_months(spark):
    rows = [order("A", i, 1, t, items=[("t", "n", 1)]) for i, t in enumerate(
        ["2021-01-30 23:00:00", "2021-02-01 01:00:00", "2021-02-01 01:00:00", "2021-06-01 00:00:00"])]
    rows += [order("B", 9, 1, "2021-02-03 01:00:00", items=[("t", "n", 1)]), rows[1]]
    found = {(r.shop, r.days): r.intervals for r in customers.repeat_purchase_interval(frame(spark, rows)).collect()}
    assert found == {("A", 1): 1, ("A", 0): 1, ("A", 119): 1, ("all", 1): 1, ("all", 0): 1, ("all", 2): 1, ("all", 117): 1}


def test_shop_codes_keep_leading_zeros(spark, scratch_dir):
    rows = frame(spark, [order(shop, 1, 1, "2021-01-01 00:00:00") for shop in ("01", "1")])
    path = f"{scratch_dir}/snapshot"
    snapshot.snapshot_orders(rows, path)
    assert sorted(r.shop for r in snapshot.upsert_order_snapshot(rows, path).collect()) == ["01", "1"]
