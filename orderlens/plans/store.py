"""A lasting store of result tables that every refresh brings up to date.

Each result is a versioned table below the store's folder. A refresh writes new
versions and readers take the newest finished one, so a refresh that stops midway
leaves the last complete tables readable, and repeating it changes nothing more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import baskets, itemsets, marketing, products, revenue
from orderlens.operators.customers import customer_ranking
from orderlens.plans import jobs
from orderlens.scopes import ALL_SCOPE, with_all_scope
from orderlens.session import new_work_path
from orderlens.sources import sinks
from orderlens.sources.tables import read_orders, read_table, stored

#: Columns that identify a row of each stored result.
RESULT_KEYS = {
    "daily_revenue": ("shop", "date"),
    "top_discount_codes": ("shop", "rank"),
    "customer_ranking": ("shop", "customer_id"),
    "referral_rollup": ("shop", "site"),
    "top_products": ("shop", "rank"),
    "top_products_trailing": ("shop", "past_days", "rank"),
    "orders_by_channel": ("shop", "channel"),
    "discount_vs_revenue": ("shop", "category"),
    "category_top_itemsets": ("rank",),
    "category_rules": ("antecedent", "consequent"),
    "material_top_itemsets": ("shop", "rank"),
    "material_rules": ("shop", "antecedent", "consequent"),
}


def result_tables(orders: DataFrame, materials: DataFrame, categories: DataFrame,
                  as_of: str = jobs.REPORT_AS_OF) -> dict[str, DataFrame]:
    """Every stored result, computed from ``orders`` and their material and category baskets."""
    material_sets = itemsets.frequent_itemsets(with_all_scope(materials), jobs.MATERIAL_SUPPORT)
    category_sets = itemsets.frequent_itemsets(categories.withColumn("shop", F.lit(ALL_SCOPE)), jobs.CATEGORY_SUPPORT)
    category_rules = itemsets.lift_at_least(itemsets.association_rules(category_sets), 1.0)
    return {
        "daily_revenue": revenue.daily_revenue(orders.where(F.col("total_price").isNotNull())),
        "top_discount_codes": marketing.top_discount_codes(orders),
        "customer_ranking": customer_ranking(orders),
        "referral_rollup": marketing.referral_rollup(orders),
        "top_products": products.top_products(orders),
        "top_products_trailing": products.top_products_trailing(orders, as_of),
        "orders_by_channel": marketing.orders_by_channel(orders),
        "discount_vs_revenue": marketing.discount_vs_revenue(orders),
        "category_top_itemsets": itemsets.top_itemsets(category_sets).select("rank", "items", "support"),
        "category_rules": category_rules.select("antecedent", "consequent", "support", "confidence", "lift"),
        "material_top_itemsets": itemsets.top_itemsets(material_sets).select("shop", "rank", "items", "support"),
        "material_rules": itemsets.association_rules(material_sets).select("shop", "antecedent", "consequent", "lift"),
    }


def _same(before: Column, after: Column, kind: str) -> Column:
    if kind != "double":
        return before.eqNullSafe(after)
    near = F.abs(before - after) <= 1e-9 * F.greatest(F.abs(before), F.abs(after))
    return before.eqNullSafe(after) | F.coalesce(near, F.lit(False))


def count_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: how many rows ``after`` holds, and how many were added, changed, removed and left as they were."""
    types = {f.name: f.dataType.typeName() for f in after.schema if f.name not in keys}
    old, new = (df.select(F.struct(*keys).alias("key"), F.struct(F.lit(1), *types).alias(side))
                for df, side in ((before, "old"), (after, "new")))
    same = F.lit(True)
    for name, kind in types.items():
        same = same & _same(F.col(f"old.{name}"), F.col(f"new.{name}"), kind)
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    both = ~added & ~removed
    return old.join(new, "key", "full").agg(
        F.count_if(~removed).alias("stored_rows"), F.count_if(added).alias("added"), F.count_if(both & ~same).alias("changed"),
        F.count_if(removed).alias("removed"), F.count_if(both & same).alias("unchanged"))


def refresh_store(spark: SparkSession, store: str, results: dict[str, DataFrame], history: DataFrame) -> DataFrame:
    """Bring the store up to date and return what changed in each result.

    Daily revenue is merged into the stored days, which start with ``history``; all
    other results are replaced.
    """
    changes = None
    for name, fresh in results.items():
        root, keys = f"{store.rstrip('/')}/{name}", RESULT_KEYS[name]
        before = sinks.read_latest(spark, root)
        if name == "daily_revenue":
            before = history if before is None else before
            path = sinks.merge_into_versioned(spark, root, fresh, keys, initial=history)
        else:
            before = fresh.limit(0) if before is None else before
            path = sinks.write_new_version(fresh, root)
        found = count_changes(before, spark.read.parquet(path), keys).select(F.lit(name).alias("result"), "*")
        changes = found if changes is None else changes.unionByName(found)
    return changes


def result_store_refresh(spark: SparkSession, base_dir: str, new_from: str = "2023-01-01") -> DataFrame:
    """Refresh one store before and after the orders changed since ``new_from`` arrive, and report the changes."""
    orders = read_orders(spark, base_dir)
    history = read_table(spark, base_dir, "revenue_history").select("shop", "date", "revenue").distinct()
    # Labelling items takes longest, so each order's baskets are stored and serve both refreshes.
    tables = (
        orders,
        stored(baskets.material_baskets(orders, jobs.keywords(spark, base_dir, "material"), ["updated_at"]), "material-baskets"),
        stored(baskets.category_baskets(orders, jobs.keywords(spark, base_dir, "multi"), carry=["updated_at"]), "category-baskets"),
    )
    store = new_work_path(spark, "result-store")
    earlier = tuple(table.where(F.col("updated_at") < F.lit(new_from).cast("timestamp_ntz")) for table in tables)
    first, second = (refresh_store(spark, store, result_tables(*known), history).select(F.lit(n).alias("refresh"), "*")
                     for n, known in enumerate((earlier, tables), 1))
    return first.unionByName(second)
