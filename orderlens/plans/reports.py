"""Batch refreshes that store several results, streaming jobs and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import baskets, customers, itemsets, marketing, products, revenue, segmentation
from orderlens.plans import jobs
from orderlens.scopes import ALL_SCOPE, with_all_scope
from orderlens.session import new_work_path
from orderlens.sources import sinks
from orderlens.sources.tables import read_orders, read_table, table_path
from orderlens.streaming import aggregates, ingest

LIFECYCLE_HEADERS = {
    "name": "Name", "email": "Email", "customer_id": "Customer ID", "last_order_id": "Last Order ID",
    "last_order_at": "Last Order Date", "recency": "Days Since Last Purchase", "frequency": "Purchase Frequency",
}
VALUE_REPORT_HEADERS = {
    "customer_id": "Customer ID", "name": "Name", "email": "Email", "segment": "Customer Current Value",
    "recency": "Days Since Last Purchase", "frequency": "Purchase Frequency", "revenue": "Total Lifetime Revenue",
}


def _summary(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in written.items()]
    return spark.createDataFrame(rows, "table string, path string, rows bigint")


def stored_result(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so that several uses compute it once."""
    path = new_work_path(df.sparkSession, name)
    sinks.overwrite_result(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---- streaming --------------------------------------------------------------

def stream_ingest_order_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the page-ingest stream over every stored page, then read the order table."""
    root = new_work_path(spark, "page-stream")
    query = ingest.start_page_ingest(spark, table_path(base_dir, "order_pages"), read_table(spark, base_dir, "shops"),
                                     root, f"{root}/_checkpoint")
    query.awaitTermination()
    return ingest.read_ingested_orders(spark, root)


def streaming_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the live daily-revenue stream over the stored orders, then read the stored table."""
    root = new_work_path(spark, "revenue-stream")
    query = aggregates.start_daily_revenue(spark, table_path(base_dir, "shop_orders"), f"{root}/table",
                                           f"{root}/_checkpoint")
    query.awaitTermination()
    return sinks.read_latest(spark, f"{root}/table")


def streaming_orders_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the live channel-count stream over the stored orders, then read the stored table."""
    root = new_work_path(spark, "channel-stream")
    query = aggregates.start_orders_by_channel(spark, table_path(base_dir, "shop_orders"), f"{root}/table",
                                               f"{root}/_checkpoint")
    query.awaitTermination()
    return sinks.read_latest(spark, f"{root}/table")


# ---- stored bundles -----------------------------------------------------------

def _discount_tables(orders: DataFrame) -> dict[str, DataFrame]:
    return {
        "sourceOrders": marketing.orders_by_channel(orders),
        "discountSplit": marketing.discount_order_split(orders),
        "discounts": marketing.top_discount_codes(orders),
        "customerDiscountMix": marketing.top_customer_discount_mix(orders),
        "discountsRevenue": marketing.discount_vs_revenue(orders),
    }


def _product_tables(orders: DataFrame, as_of: str) -> dict[str, DataFrame]:
    return {
        "lifetimeProducts": products.top_products(orders),
        "filteredProducts": products.top_products_trailing(orders, as_of),
    }


def _write_all(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    written = {}
    for name, df in tables.items():
        path = f"{root}/{name}"
        sinks.overwrite_result(df, path)
        written[name] = path
    return written


def discount_report_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel counts, discount split, top codes, customer mix and discount totals, stored together."""
    orders = read_orders(spark, base_dir)
    return _summary(spark, _write_all(spark, new_work_path(spark, "discount-report"), _discount_tables(orders)))


def product_sales_tables(spark: SparkSession, base_dir: str, as_of: str = jobs.REPORT_AS_OF) -> DataFrame:
    """Lifetime and trailing best-seller tables for every scope, stored in one refresh."""
    orders = read_orders(spark, base_dir)
    return _summary(spark, _write_all(spark, new_work_path(spark, "product-sales"), _product_tables(orders, as_of)))


def read_trailing_products(spark: SparkSession, base_dir: str, shop: str = "KT", past_days: int = 30,
                           as_of: str = jobs.REPORT_AS_OF) -> DataFrame:
    """The trailing best sellers of one scope and horizon, read from the stored table of all of them."""
    path = f"{new_work_path(spark, 'trailing-products')}/filteredProducts"
    sinks.overwrite_result(products.top_products_trailing(read_orders(spark, base_dir), as_of), path)
    return sinks.read_result(spark, path, shop, past_days)


def lifecycle_lists(orders: DataFrame) -> DataFrame:
    """Lifecycle segments with display defaults for missing names and emails."""
    seg = customers.lifecycle_segments(orders)
    return seg.select(
        "shop", "lifecycle", "customer_id",
        F.coalesce(F.col("name"), F.lit("-")).alias("name"),
        F.coalesce(F.col("email"), F.lit("No Email")).alias("email"),
        "last_order_id", "last_order_at", "recency", "frequency",
    )


def export_lifecycle_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headed customer CSVs, one folder per lifecycle and scope; returns the listed rows."""
    lists = stored_result(lifecycle_lists(read_orders(spark, base_dir)), "lifecycle-rows")
    sinks.export_csv(lists, new_work_path(spark, "lifecycle-lists"), LIFECYCLE_HEADERS, ["lifecycle", "shop"])
    return lists


def export_value_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headed value-report CSVs, one folder per scope; returns the reported rows."""
    report = stored_result(segmentation.customer_value_report(read_orders(spark, base_dir)), "value-rows")
    sinks.export_csv(report, new_work_path(spark, "value-report"), VALUE_REPORT_HEADERS, ["shop"])
    return report


def segmentation_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifecycle lists, value segments, scatter data and CSV exports for every scope."""
    orders = read_orders(spark, base_dir)
    root = new_work_path(spark, "segmentation")
    profile = stored_result(customers.customer_profile(orders), "customer-profile")
    segments = stored_result(segmentation.rfm_segments_from(profile), "value-segments")
    lists = lifecycle_lists(orders)
    contacts = profile.select(
        "shop", "customer_id",
        F.coalesce(F.col("name"), F.lit("-")).alias("name"),
        F.coalesce(F.col("email"), F.lit("No Email")).alias("email"),
    )
    report = segments.join(contacts, ["shop", "customer_id"]).select(
        "shop", "customer_id", "name", "email", "segment", "recency", "frequency", "revenue"
    )
    tables = {
        "lifecycleSegments": lists,
        "valueSegments": segments,
        "scoreProfile": segmentation.rfm_score_profile(segments),
        "segmentPoints": segmentation.segment_points(segments),
        "valueReport": report,
    }
    written = _write_all(spark, root, tables)
    sinks.export_csv(spark.read.parquet(written["lifecycleSegments"]), f"{root}/csv/lifecycle",
                     LIFECYCLE_HEADERS, ["lifecycle", "shop"])
    sinks.export_csv(spark.read.parquet(written["valueReport"]), f"{root}/csv/value",
                     VALUE_REPORT_HEADERS, ["shop"])
    return _summary(spark, written)


def refresh_all_results(spark: SparkSession, base_dir: str, as_of: str = jobs.REPORT_AS_OF) -> DataFrame:
    """Recompute every stored analysis from one order snapshot in one batch.

    Daily revenue is merged into the stored revenue history; the other tables are
    replaced. Each result reads only the order columns it needs.
    """
    orders = read_orders(spark, base_dir)
    root = new_work_path(spark, "results")
    mat = with_all_scope(baskets.material_baskets(orders, jobs.keywords(spark, base_dir, "material")))
    mat_sets = itemsets.frequent_itemsets(mat, jobs.MATERIAL_SUPPORT)
    mat_rules = itemsets.association_rules(mat_sets)
    cat = baskets.category_baskets(orders, jobs.keywords(spark, base_dir, "multi")).withColumn(
        "shop", F.lit(ALL_SCOPE))
    cat_sets = itemsets.frequent_itemsets(cat, jobs.CATEGORY_SUPPORT)
    cat_rules = itemsets.lift_at_least(itemsets.association_rules(cat_sets), 1.0)
    replaced = {
        **_product_tables(orders, as_of),
        "sourceOrders": marketing.orders_by_channel(orders),
        "discountsRevenue": marketing.discount_vs_revenue(orders),
        "mbaCategory1": itemsets.top_itemsets(cat_sets).select("rank", "items", "support"),
        "mbaCategory2": cat_rules.select("antecedent", "consequent", "lift"),
        "mbaCrystal1": itemsets.top_itemsets(mat_sets).select("shop", "rank", "items", "support"),
        "mbaCrystal2": mat_rules.select("shop", "antecedent", "consequent", "lift"),
        "discounts": marketing.top_discount_codes(orders),
        "topCustomers": customers.customer_ranking(orders),
        "referrals": marketing.referral_rollup(orders),
        "retention": customers.retention_matrix(orders),
        "valueSegments": segmentation.rfm_segments(orders),
    }
    written = _write_all(spark, root, replaced)
    stored_revenue = read_table(spark, base_dir, "revenue_history").select("shop", "date", "revenue").distinct()
    written["revenue"] = sinks.merge_into_versioned(
        spark, f"{root}/revenue", revenue.daily_revenue(orders), ["shop", "date"], initial=stored_revenue)
    return _summary(spark, written)
