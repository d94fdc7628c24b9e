"""Page ingest, export decoding, snapshots, merges and exports."""

import csv
import datetime as dt
import glob
import json
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.functions.pyliteral import is_python_literal
from orderlens.operators import products
from orderlens.plans import refresh
from orderlens.sources import exports, pages, resume, sinks, snapshot
from tests.orders import frame, order

SHOPS_SCHEMA = "shop string, shop_name string, utc_offset_minutes int, currency string, api_host string, opened_on date"
PAGES_SCHEMA = "page_id bigint, shop string, since_id bigint, fetched_at timestamp_ntz, http_status int, body string"


def shops(spark):
    return spark.createDataFrame([("KT", "Kettle", 480, "SGD", "kettle.example", dt.date(2019, 3, 1))], SHOPS_SCHEMA)


def page(pid, body, fetched, status=200, since=None):
    return (pid, "KT", since, dt.datetime.fromisoformat(fetched), status, body)


def api_order(oid, total="45.00", status="paid", created="2021-03-04T10:22:31+08:00"):
    # Made-up API order with members the typed schema does not know.
    return {"id": oid, "order_number": 1000 + oid, "created_at": created, "processed_at": created,
            "financial_status": status, "total_price": total, "current_total_price": total,
            "current_total_discounts": " 1.50 ", "tags": "Instagram", "referring_site": None, "gateway": "manual",
            "customer": {"id": 77, "first_name": "Ana", "email": "A@X.EXAMPLE", "total_spent": "99.9", "extra": 1},
            "shipping_address": {"first_name": "Ana", "phone": None, "city": "Town"},
            "line_items": [{"title": "[Sale] Jar", "name": "Jar - Sage", "quantity": 2, "price": "3.00"}],
            "discount_codes": [{"code": "VIP 10", "amount": "1.50"}], "discount_applications": [{"value": "1.5"}]}


def test_page_validation_and_ingest(spark):
    good = json.dumps({"orders": [api_order(1), api_order(2)]})
    newer = json.dumps({"orders": [api_order(2, total="50.00", status="refunded")]})
    rows = [
        page(1, good, "2023-01-01 00:00:00"),
        page(2, newer, "2023-01-02 00:00:00"),
        page(3, good[: len(good) // 2], "2023-01-03 00:00:00"),
        page(4, "<html>502 Bad Gateway</html>", "2023-01-04 00:00:00", status=502),
        page(5, '{"errors": "Exceeded 2 calls per second"}', "2023-01-05 00:00:00", status=429),
        page(6, '{"errors": "none"}', "2023-01-06 00:00:00"),
        page(7, '{"orders": []}', "2023-01-07 00:00:00", since=2),
    ]
    df = spark.createDataFrame(rows, PAGES_SCHEMA)
    problems = {r["page_id"]: r["reason"] for r in pages.validate_order_pages(df).collect()}
    assert problems == {3: "not_json", 4: "status", 5: "status", 6: "no_orders"}
    got = {r["id"]: r for r in pages.ingest_order_pages(df, shops(spark)).collect()}
    assert sorted(got) == [1, 2]
    assert got[2]["financial_status"] == "refunded" and got[2]["total_price"] == Decimal("50.00")
    one = got[1]
    assert one["created_at"] == dt.datetime(2021, 3, 4, 10, 22, 31)
    assert one["current_total_discounts"] == Decimal("1.50")
    assert one["customer"]["id"] == 77 and one["customer"]["email"] == "A@X.EXAMPLE"
    assert one["line_items"][0]["quantity"] == 2 and one["discount_codes"][0]["code"] == "VIP 10"
    cursors = {r["shop"]: r["since_id"] for r in pages.resume_cursors(pages.ingest_order_pages(df, shops(spark))).collect()}
    assert cursors == {"KT": 2}


EXPORT_COLUMNS = ["shop", "export_row", "id", "order_number", "created_at", "processed_at", "financial_status",
                  "total_price", "current_total_price", "current_total_discounts", "tags", "referring_site",
                  "customer", "shipping_address", "line_items", "discount_codes", "discount_applications"]


def export_row(row_id, oid, created, total, customer, items):
    return ("KT", row_id, oid, "1", created, created, " paid ", total, total, "0", None, None,
            customer, "{'first_name': 'Ana', 'phone': None}", items, "[]", "nan")


def test_export_decoding(spark):
    rows = [
        export_row("0", "4500000139895.0", "2022-02-28T16:30:00Z", " 103.9\t",
                   "{'id': 6800000000062, 'first_name': 'Zo\\xeb', 'email': None, 'total_spent': '12.345'}",
                   "[{'title': \"Tiger's Eye\", 'name': 'Smile \\U0001F600', 'quantity': 2, 'taxable': True}]"),
        export_row("1", "12", "not a date", "abc", "{'id': 5, 'first_name': 'unterminated}", "nan"),
        export_row("2", "x1", None, "5", None, "[{'title': 'a'}, {'title': 'b'}]"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EXPORT_COLUMNS))
    got = {r["export_row"]: r for r in exports.decode_order_exports(raw, shops(spark)).collect()}
    first = got["0"]
    assert first["id"] == 4500000139895 and first["total_price"] == Decimal("103.90")
    assert first["created_at"] == dt.datetime(2022, 3, 1, 0, 30) and first["financial_status"] == "paid"
    assert first["customer"]["first_name"] == "Zoë" and first["customer"]["total_spent"] == Decimal("12.35")
    assert first["line_items"][0]["title"] == "Tiger's Eye" and first["line_items"][0]["name"] == "Smile \U0001F600"
    assert first["discount_applications"] is None and first["discount_codes"] == []
    second = got["1"]
    assert second["customer"] is None and second["created_at"] is None and second["total_price"] is None
    assert got["2"]["id"] is None and [i["title"] for i in got["2"]["line_items"]] == ["a", "b"]
    quarantined = {(r["export_row"], r["column"]) for r in exports.export_quarantine(raw).collect()}
    assert quarantined == {("1", "customer")}
    checks = {(r["export_row"], r["check"]) for r in exports.validate_order_exports(raw).collect()}
    assert checks == {("1", "created_at"), ("1", "total_price"), ("1", "customer"), ("2", "id"), ("2", "created_at")}


def versions(spark):
    return frame(spark, [
        order("A", 1, 1, "2021-01-01 10:00:00", status="paid", updated="2021-01-01 11:00:00"),
        order("A", 1, 1, "2021-01-01 10:00:00", status="refunded", updated="2021-02-01 11:00:00"),
        order("A", 2, 1, "2021-01-03 10:00:00", updated="2021-01-03 11:00:00"),
        order("B", 3, 2, "2021-01-02 10:00:00", updated="2021-01-02 11:00:00"),
        order("B", None, 2, "2021-01-02 10:00:00", updated="2021-01-02 11:00:00"),
    ])


def test_snapshot_is_reused_unless_refreshed(spark, scratch_dir):
    path = f"{scratch_dir}/snap"
    first = snapshot.snapshot_orders(versions(spark), path)
    assert {(r["shop"], r["id"], r["financial_status"]) for r in first.collect()} == {
        ("A", 1, "refunded"), ("A", 2, "paid"), ("B", 3, "paid")}
    files = sorted(glob.glob(f"{path}/data/*/in_shop=A/*/*.parquet"), reverse=True)
    newest_first = [r["id"] for f in files for r in spark.read.parquet(f).collect()]
    assert newest_first == [2, 1]
    changed = frame(spark, [order("A", 9, 1, "2021-05-01 10:00:00")])
    assert snapshot.snapshot_orders(changed, path).count() == 3
    refreshed = snapshot.snapshot_orders(changed, path, refresh=True, shops=["A"])
    assert {(r["shop"], r["id"]) for r in refreshed.collect()} == {("A", 9), ("B", 3)}


def test_upsert_keeps_newest_and_replays_cleanly(spark, scratch_dir):
    path = f"{scratch_dir}/snap"
    all_rows = versions(spark)
    newer = all_rows.where(F.col("updated_at") >= F.lit("2021-02-01").cast("timestamp_ntz"))
    older = all_rows.where(F.col("updated_at") < F.lit("2021-02-01").cast("timestamp_ntz"))
    snapshot.upsert_order_snapshot(newer, path)
    snapshot.upsert_order_snapshot(older, path)
    once = sorted(snapshot.read_snapshot(spark, path).collect())
    snapshot.upsert_order_snapshot(older, path)
    assert sorted(snapshot.read_snapshot(spark, path).collect()) == once
    assert {(r["id"], r["financial_status"]) for r in once} == {(1, "refunded"), (2, "paid"), (3, "paid")}


def test_merge_twice_changes_nothing(spark, scratch_dir):
    existing = spark.createDataFrame([(1, "old")], "k int, v string")
    incoming = spark.createDataFrame([(1, "new"), (2, "new")], "k int, v string")
    assert sorted(sinks.merge_result(existing, incoming, ["k"]).collect()) == [(1, "new"), (2, "new")]
    assert sorted(sinks.merge_result(existing, incoming, ["k"], update=False).collect()) == [(1, "old"), (2, "new")]
    root = f"{scratch_dir}/table"
    sinks.merge_into_versioned(spark, root, incoming, ["k"], initial=existing)
    first = sorted(sinks.read_latest(spark, root).collect())
    sinks.merge_into_versioned(spark, root, incoming, ["k"], initial=existing)
    assert sorted(sinks.read_latest(spark, root).collect()) == first
    assert sinks.committed_versions(spark, root) == [1, 2]


def test_csv_export_has_headers_per_folder(spark, scratch_dir):
    df = spark.createDataFrame([("A", "Active", 1, "Ana"), ("all", "Active", 1, "Ana")],
                               "shop string, lifecycle string, customer_id bigint, name string")
    sinks.export_csv(df, f"{scratch_dir}/out", {"name": "Name", "customer_id": "Customer ID"}, ["lifecycle", "shop"])
    files = glob.glob(f"{scratch_dir}/out/lifecycle=Active/shop=all/*.csv")
    with open(files[0], newline="") as fh:
        assert next(csv.reader(fh)) == ["Name", "Customer ID"]


def test_union_shops_tags_rows(spark):
    from orderlens.scopes import union_shops
    a = spark.createDataFrame([(1, "x")], "id bigint, tags string")
    b = spark.createDataFrame([(1,)], "id bigint")
    got = sorted(tuple(r) for r in union_shops({"A": a, "B": b}).select("shop", "id", "tags").collect())
    assert got == [("A", 1, "x"), ("B", 1, None)]


def test_collect_series_aligns_lists(spark):
    from orderlens.operators.revenue import collect_series
    df = spark.createDataFrame([("A", 2, "b"), ("A", 1, "a"), ("B", 1, "c")], "shop string, n int, v string")
    got = {r["shop"]: (r["n"], r["v"]) for r in collect_series(df, ["shop"], "n", ["v"]).collect()}
    assert got == {"A": ([1, 2], ["a", "b"]), "B": ([1], ["c"])}


def test_refresh_all_results_stores_every_table(spark, data_root):
    from orderlens.plans import reports
    summary = {r["table"]: r["rows"] for r in reports.refresh_all_results(spark, f"{data_root}/sf0.001").collect()}
    expected = {"revenue", "discounts", "topCustomers", "referrals", "lifetimeProducts", "filteredProducts",
                "sourceOrders", "discountsRevenue", "mbaCategory1", "mbaCategory2", "mbaCrystal1", "mbaCrystal2",
                "retention", "valueSegments"}
    assert expected <= set(summary)
    assert all(summary[t] > 0 for t in ("revenue", "topCustomers", "lifetimeProducts", "sourceOrders", "mbaCrystal1"))


def test_only_complete_page_bodies_count(spark):
    one = json.dumps(api_order(1))
    # Made-up bodies, some of them deliberately damaged.
    bodies = {
        1: '{"orders": []} junk', 2: '{"orders": []}] junk', 3: "{'orders': []}", 4: "", 5: '{"orders": []', 6: "[1]",
        7: "7", 8: '{"orders": {"id": 1}}', 9: '[{"orders": []}]', 10: '{"orders": null}',
        11: '{"orders": [1, null, "x", [], ' + one + "]}", 12: '{"next": 1, "next": 2, "orders": [' + one + "]}",
        13: ' \n{"orders": []} ',
    }
    df = spark.createDataFrame([page(n, b, "2023-01-01 00:00:00") for n, b in bodies.items()], PAGES_SCHEMA)
    problems = {r["page_id"]: r["reason"] for r in pages.validate_order_pages(df).collect()}
    assert problems == dict.fromkeys(range(1, 6), "not_json") | dict.fromkeys(range(6, 11), "no_orders")
    found = pages.page_orders(df, shops(spark)).collect()
    assert sorted((r["page_id"], r["id"]) for r in found) == [(11, 1), (12, 1)]
    assert all(r["total_price"] == Decimal("45.00") and r["customer"]["id"] == 77 for r in found)


def test_python_literals_are_read_whole(spark):
    # Made-up cells, some of them deliberately damaged.
    good = ["[]", "[1, 2,]", "['a', ]", "[(1, 'b'), (2,)]", "[{'a': 1, 'a': 2}]", "['(x, ]', ',)']"]
    bad = ["[] x", "[]]", "[,]", "[ , ]", "(1, 2)", "[1", "['a]", "{'a': 1}"]
    df = spark.createDataFrame([(c,) for c in good + bad], "cell string")
    found = {r["cell"]: r["ok"] for r in df.select("cell", is_python_literal(F.col("cell"), "list").alias("ok")).collect()}
    assert found == dict.fromkeys(good, True) | dict.fromkeys(bad, False)


def test_product_revenue_takes_prices_of_the_latest_paid_fetch(spark):
    def sold(oid, items, **more):
        return api_order(oid, **more) | {"line_items": items}

    jar = {"title": "[Sale] Jar", "quantity": 2, "price": "3.005"}
    rows = [
        page(1, json.dumps({"orders": [sold(1, [jar]), sold(2, [jar]), sold(4, [jar], created="soon")]}), "2023-01-01 00:00:00"),
        page(2, json.dumps({"orders": [sold(2, [jar], status="refunded"), sold(3, [
            jar | {"price": 4, "quantity": -1}, jar | {"price": None}, jar | {"quantity": "x"}, jar | {"title": None},
            jar | {"title": "Testing Listing"}, {"title": "cup", "quantity": "3", "price": " 1.10 "}])]}), "2023-01-02 00:00:00"),
        page(3, json.dumps({"orders": [sold(1, [jar])]}), "2023-01-03 00:00:00"),
    ]
    items = pages.sold_items(spark.createDataFrame(rows, PAGES_SCHEMA), shops(spark))
    got = {tuple(r) for r in products.product_revenue(items, shops(spark)).collect()}
    assert got == {("KT", "Jar", "SGD", 1, Decimal("2.02")), ("KT", "Cup", "SGD", 3, Decimal("3.30"))}


def test_figures_of_each_run_equal_those_of_all_orders_so_far(spark, data_root, tmp_path):
    fetched = spark.read.parquet(f"{data_root}/sf0.001/order_page_runs.parquet").withColumnRenamed("fetch_id", "page_id")
    known_shops = spark.read.parquet(f"{data_root}/sf0.001/shops.parquet")
    store = f"{tmp_path}/store"
    half = sorted(tuple(r) for r in refresh.refresh_runs(fetched.where("run_no <= 2"), known_shops, store).collect())
    # A run that stopped before its figures were written: its partial sums are not counted.
    sinks.write_new_version(spark.createDataFrame([("all", "Jar", 10**9)], refresh.UNITS), f"{store}/run-00000003/units")
    got = sorted(tuple(r) for r in refresh.refresh_runs(fetched, known_shops, store).collect())
    assert {r for r in half if r[1] == "all"} <= set(got)
    assert got == sorted(tuple(r) for r in refresh.refresh_runs(fetched, known_shops, store).collect())

    orders = [r.asDict(recursive=True) for r in resume.ingest_runs(fetched, known_shops, store).collect()]
    best = {n: {r["shop"]: r["product"] for r in products.top_products(resume.read_stored_orders(spark, store, list(range(n + 1))), 1).collect()}
            for n in {r[0] for r in got}}
    for run_no, shop, added, count, customers, revenue, top in got:
        known = [o for o in orders if o["run_no"] <= run_no and shop in ("all", o["shop"])]
        paid = [o["total_price"] or 0 for o in known if o["financial_status"] == "paid" and o["processed_at"]]
        assert (added, count) == (sum(o["run_no"] == run_no for o in known), len(known))
        assert customers == len({o["customer"]["id"] for o in known if o["customer"] and o["customer"]["id"] is not None})
        assert (revenue, top) == (sum(paid, Decimal("0.00")), best[run_no].get(shop))


def test_runs_resume_from_the_stored_order(spark, tmp_path):
    def body(*orders):
        return json.dumps({"orders": list(orders)})

    rows = [
        (*page(1, body(api_order(1), api_order(2)), "2023-01-01 00:00:00"), 1),
        (*page(2, body(api_order(2, status="refunded"), api_order(3)), "2023-01-02 00:00:00"), 2),
        (*page(3, body(api_order(3, total="9.00")), "2023-01-02 01:00:00"), 2),
        (*page(4, body(api_order(4))[:50], "2023-01-03 00:00:00"), 3),
        (*page(5, body(api_order(4)), "2023-01-04 00:00:00"), 4),
    ]
    fetched = spark.createDataFrame(rows, PAGES_SCHEMA + ", run_no int")
    store = f"{tmp_path}/store"

    def stored(runs):
        got = resume.ingest_runs(fetched.where(F.col("run_no") <= runs), shops(spark), store).collect()
        return sorted((r["id"], r["run_no"], r["financial_status"], str(r["total_price"])) for r in got)

    first = [(1, 1, "paid", "45.00"), (2, 1, "paid", "45.00")]
    assert stored(1) == first
    # A run that stopped before its cursors were written: its orders are not counted and found again.
    sinks.write_new_version(spark.createDataFrame([("KT", 99, 2)], "shop string, id long, run_no int"),
                            f"{store}/run-00000002/orders")
    expected = [*first, (3, 2, "paid", "9.00"), (4, 4, "paid", "45.00")]
    assert stored(4) == expected
    assert stored(4) == expected
    assert resume.read_cursors(spark, store, 3).collect() == [("KT", 3)]
