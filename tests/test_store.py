"""The lasting result store: what a refresh changes, and that repeating it changes nothing."""

from orderlens.operators import products
from orderlens.plans import store
from orderlens.sources import sinks


def test_changes_are_counted_by_key(spark):
    schema = "shop string, n int, share double"
    before = spark.createDataFrame([("A", 1, 0.1), ("A", None, None), ("B", 1, 0.5), ("C", 1, 0.5)], schema)
    after = spark.createDataFrame([("A", 1, 0.1 + 1e-12), ("A", None, None), ("B", 1, 0.6), (None, 1, 0.5)], schema)
    assert store.count_changes(before, after, ["shop", "n"]).collect() == [(4, 1, 1, 1, 2)]


def test_repeated_refresh_changes_nothing(spark, tmp_path):
    history = spark.createDataFrame([("A", "d1", 5), ("A", "d2", 7)], "shop string, date string, revenue int")
    fresh = {
        "daily_revenue": spark.createDataFrame([("A", "d2", 8), ("A", "d3", 1)], history.schema),
        "orders_by_channel": spark.createDataFrame([("A", "shopee", 3)], "shop string, channel string, orders int"),
    }
    first = store.refresh_store(spark, str(tmp_path), fresh, history).collect()
    assert first == [("daily_revenue", 3, 1, 1, 0, 1), ("orders_by_channel", 1, 1, 0, 0, 0)]
    again = store.refresh_store(spark, str(tmp_path), fresh, history).collect()
    assert again == [("daily_revenue", 3, 0, 0, 0, 3), ("orders_by_channel", 1, 0, 0, 0, 1)]
    # A refresh that stopped while writing leaves a folder without its end mark.
    (tmp_path / "orders_by_channel" / "v=00000009").mkdir()
    assert sinks.read_latest(spark, f"{tmp_path}/orders_by_channel").count() == 1


def test_titles_are_added_up_before_they_are_normalized(spark):
    orders = spark.sql("""SELECT * FROM VALUES ('A', 1L, array(named_struct('title', 'red  ring', 'name', 'n', 'quantity', 2))),
        ('A', 2L, array(named_struct('title', 'Red ring*', 'name', 'n', 'quantity', 3), named_struct('title', 'Bead', 'name', 'n', 'quantity', NULL))),
        ('B', 3L, array(named_struct('title', 'red  ring', 'name', 'n', 'quantity', 1))) AS t(shop, id, line_items)""")
    sold = products.product_quantities(orders)
    assert sorted(sold.collect()) == [("A", "Bead", 0), ("A", "Red Ring", 5), ("B", "Red Ring", 1), ("all", "Bead", 0), ("all", "Red Ring", 6)]
    plan = sold._jdf.queryExecution().optimizedPlan().toString().splitlines()
    lowest = max(i for i, line in enumerate(plan) if "initcap" in line)
    assert any("Aggregate" in line for line in plan[lowest:])
