"""One job per analysis, each taking a session and the folder holding the tables.

The folder holds ``shop_orders``, ``order_pages``, ``order_exports``,
``shops``, ``lexicon_terms`` and ``revenue_history`` as Parquet. Parameters
default to the standard report settings (top 20 products, top 10 codes,
horizons of 7, 30 and 365 days, support thresholds of the basket reports).
Jobs that store results write below the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.lexicon import lexicon_keywords
from orderlens.operators import (
    baskets,
    customers,
    enrich,
    itemsets,
    marketing,
    prepare,
    products,
    profile,
    recommend,
    reorders,
    revenue,
    segmentation,
)
from orderlens.schema import VERSIONED_ORDER_COLUMNS
from orderlens.scopes import ALL_SCOPE, with_all_scope
from orderlens.session import new_work_path
from orderlens.sources import exports, pages, resume, sinks, snapshot
from orderlens.sources.tables import read_by_shop, read_orders, read_table

# The report date of the order history: trailing windows end here.
REPORT_AS_OF = "2023-02-28"
REVENUE_SHOPS = ("KT", "MW", "OB", "RS", "ZA", "PL")
COMMON_DATE_SHOPS = ("KT", "MW", "OB")
MATERIAL_SUPPORT = 0.01
CATEGORY_SUPPORT = 0.02
PRODUCT_SUPPORT = 0.01
PRODUCT_RULE_THRESHOLD = 0.06


def keywords(spark: SparkSession, base_dir: str, lexicon: str) -> list[str]:
    """Keywords of one lexicon of the ``lexicon_terms`` table, in priority order."""
    return lexicon_keywords(read_table(spark, base_dir, "lexicon_terms"), lexicon)


# ---- filters and projections ------------------------------------------------

def eligible_customer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders fit for customer analyses."""
    return prepare.carry_order_columns(prepare.eligible_customer_orders(read_orders(spark, base_dir)))


def eligible_discount_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders fit for channel and discount analyses."""
    return prepare.carry_order_columns(prepare.eligible_discount_orders(read_orders(spark, base_dir)))


def trim_string_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw export with edge white space removed from every text column."""
    return prepare.trim_string_columns(read_table(spark, base_dir, "order_exports"))


def fill_contact_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.fill_contact_defaults(read_orders(spark, base_dir))


def extract_order_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.extract_order_fields(read_orders(spark, base_dir))


def paid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.paid_orders(read_orders(spark, base_dir))


def trailing_orders(spark: SparkSession, base_dir: str, as_of: str = REPORT_AS_OF, days: int = 30) -> DataFrame:
    return prepare.carry_order_columns(prepare.trailing_orders(read_orders(spark, base_dir), as_of, days))


def explode_line_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.explode_line_items(read_orders(spark, base_dir))


def exclude_listing_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items without test and live-sale listings."""
    return prepare.exclude_items(prepare.explode_line_items(read_orders(spark, base_dir)))


def distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.distinct_orders(read_orders(spark, base_dir))


# ---- per-row labels ---------------------------------------------------------

def normalize_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.normalize_titles(read_orders(spark, base_dir))


def strip_title_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.strip_title_suffix(read_orders(spark, base_dir))


def order_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order date, processed date and order month of every stored order."""
    return enrich.order_calendar(read_orders(spark, base_dir))


def classify_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.classify_channel(read_orders(spark, base_dir))


def label_referrers(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.label_referrers(read_orders(spark, base_dir))


def flag_discounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.flag_discounts(read_orders(spark, base_dir))


def tag_item_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    kw = keywords(spark, base_dir, "material")
    return enrich.tag_items_first_match(read_orders(spark, base_dir), kw, "material")


def tag_item_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    kw = keywords(spark, base_dir, "category")
    return enrich.tag_items_first_match(read_orders(spark, base_dir), kw, "category")


def tag_title_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    kw = keywords(spark, base_dir, "multi")
    return enrich.tag_title_keywords(read_orders(spark, base_dir), kw)


# ---- revenue ----------------------------------------------------------------

def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.daily_revenue(read_orders(spark, base_dir))


def total_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.total_revenue(read_orders(spark, base_dir))


def revenue_by_shop(spark: SparkSession, base_dir: str, shops: Sequence[str] = REVENUE_SHOPS) -> DataFrame:
    return revenue.revenue_by_shop(read_orders(spark, base_dir), shops)


def revenue_common_dates(spark: SparkSession, base_dir: str, shops: Sequence[str] = COMMON_DATE_SHOPS) -> DataFrame:
    return revenue.revenue_common_dates(read_orders(spark, base_dir), shops)


def daily_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.daily_order_counts(read_orders(spark, base_dir))


def revenue_chart_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.revenue_chart_series(read_orders(spark, base_dir))


def read_shop_revenue(spark: SparkSession, base_dir: str, shop: str = "KT") -> DataFrame:
    """One shop's stored daily revenue in date order."""
    stored = read_table(spark, base_dir, "revenue_history")
    return stored.where(F.col("shop") == shop).select("date", "revenue").orderBy("date")


def merge_daily_revenue(spark: SparkSession, base_dir: str, update: bool = True) -> DataFrame:
    """Upsert fresh daily paid revenue into the stored revenue table.

    The stored table seeds a versioned copy in the shared folder; the merged
    table is committed as a new version, never over the table being read.
    """
    orders = read_orders(spark, base_dir).where(F.col("total_price").isNotNull())
    incoming = revenue.daily_revenue(orders)
    stored = read_table(spark, base_dir, "revenue_history").select("shop", "date", "revenue").distinct()
    root = new_work_path(spark, "revenue")
    path = sinks.merge_into_versioned(spark, root, incoming, ["shop", "date"], update=update, initial=stored)
    return spark.read.parquet(path)


# ---- referrals, channels, discounts -----------------------------------------

def referral_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return marketing.referral_performance(read_orders(spark, base_dir))


def referral_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return marketing.referral_rollup(read_orders(spark, base_dir))


def orders_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return marketing.orders_by_channel(read_orders(spark, base_dir))


def discount_order_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return marketing.discount_order_split(read_orders(spark, base_dir))


def discount_vs_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return marketing.discount_vs_revenue(read_orders(spark, base_dir))


def applied_discount_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return marketing.applied_discount_totals(read_orders(spark, base_dir))


def top_discount_codes(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return marketing.top_discount_codes(read_orders(spark, base_dir), k)


def top_customer_discount_mix(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return marketing.top_customer_discount_mix(read_orders(spark, base_dir), k)


# ---- products ---------------------------------------------------------------

def product_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.product_quantities(read_orders(spark, base_dir))


def top_products(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return products.top_products(read_orders(spark, base_dir), k)


def top_products_trailing(spark: SparkSession, base_dir: str, as_of: str = REPORT_AS_OF,
                          horizons: Sequence[int] = products.DEFAULT_HORIZONS, k: int = 20) -> DataFrame:
    return products.top_products_trailing(read_orders(spark, base_dir), as_of, horizons, k)


# ---- customers --------------------------------------------------------------

def customer_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_ranking(read_orders(spark, base_dir))


def customer_ranking_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_ranking_by_name(read_orders(spark, base_dir))


def order_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.order_frequency(read_orders(spark, base_dir))


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_cohorts(read_orders(spark, base_dir))


def latest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.latest_orders(read_orders(spark, base_dir))


def reorder_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.reorder_rate(read_orders(spark, base_dir))


def orders_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.orders_per_customer(read_orders(spark, base_dir))


def cohort_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.cohort_counts(read_orders(spark, base_dir))


def retention_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.retention_matrix(read_orders(spark, base_dir))


def approx_cohort_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.approx_cohort_counts(read_orders(spark, base_dir))


def customer_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_recency(read_orders(spark, base_dir))


def lifecycle_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.lifecycle_segments(read_orders(spark, base_dir))


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_rfm(read_orders(spark, base_dir))


def cluster_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    return segmentation.cluster_feature(customers.customer_rfm(read_orders(spark, base_dir)))


def rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return segmentation.rfm_segments(read_orders(spark, base_dir))


def rfm_score_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return segmentation.rfm_score_profile(segmentation.rfm_segments(read_orders(spark, base_dir)))


def segment_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return segmentation.segment_points(segmentation.rfm_segments(read_orders(spark, base_dir)))


def customer_value_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return segmentation.customer_value_report(read_orders(spark, base_dir))


# ---- baskets and rules --------------------------------------------------------

def product_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.product_baskets(read_orders(spark, base_dir))


def unit_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.unit_baskets(read_orders(spark, base_dir), keywords(spark, base_dir, "category"),
                                keywords(spark, base_dir, "material"))


def category_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.category_baskets(read_orders(spark, base_dir), keywords(spark, base_dir, "multi"))


def material_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.material_baskets(read_orders(spark, base_dir), keywords(spark, base_dir, "material"))


def basket_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    vocab = sorted(set(keywords(spark, base_dir, "material")))
    return baskets.basket_matrix(material_baskets(spark, base_dir), vocab)


def basket_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.basket_vocabulary(product_baskets(spark, base_dir))


def _all_scope(df: DataFrame) -> DataFrame:
    return df.withColumn("shop", F.lit(ALL_SCOPE))


def _material_itemsets(spark: SparkSession, base_dir: str, min_support: float) -> DataFrame:
    b = with_all_scope(material_baskets(spark, base_dir))
    return itemsets.frequent_itemsets(b, min_support)


def frequent_itemsets(spark: SparkSession, base_dir: str, min_support: float = MATERIAL_SUPPORT) -> DataFrame:
    """Frequent material itemsets per shop and across shops."""
    return _material_itemsets(spark, base_dir, min_support).select("shop", "items", "freq", "support")


def material_top_itemsets(spark: SparkSession, base_dir: str, min_support: float = MATERIAL_SUPPORT,
                          k: int = 10) -> DataFrame:
    found = _material_itemsets(spark, base_dir, min_support)
    return itemsets.top_itemsets(found, k)


def material_rules(spark: SparkSession, base_dir: str, min_support: float = MATERIAL_SUPPORT) -> DataFrame:
    found = _material_itemsets(spark, base_dir, min_support)
    return itemsets.association_rules(found).select("shop", "antecedent", "consequent", "lift")


def association_rules(spark: SparkSession, base_dir: str, min_support: float = MATERIAL_SUPPORT,
                      min_lift: float = 1.0) -> DataFrame:
    found = _material_itemsets(spark, base_dir, min_support)
    rules = itemsets.lift_at_least(itemsets.association_rules(found), min_lift)
    return rules.select("shop", "antecedent", "consequent", "support", "confidence", "lift", "leverage", "conviction")


def _category_itemsets(spark: SparkSession, base_dir: str, min_support: float) -> DataFrame:
    b = _all_scope(category_baskets(spark, base_dir))
    return itemsets.frequent_itemsets(b, min_support)


def category_top_itemsets(spark: SparkSession, base_dir: str, min_support: float = CATEGORY_SUPPORT,
                          k: int = 10) -> DataFrame:
    found = _category_itemsets(spark, base_dir, min_support)
    return itemsets.top_itemsets(found, k).select("rank", "items", "support")


def category_rules(spark: SparkSession, base_dir: str, min_support: float = CATEGORY_SUPPORT,
                   min_lift: float = 1.0) -> DataFrame:
    found = _category_itemsets(spark, base_dir, min_support)
    rules = itemsets.lift_at_least(itemsets.association_rules(found), min_lift)
    return rules.select("antecedent", "consequent", "support", "confidence", "lift")


def multi_item_category_rules(spark: SparkSession, base_dir: str, min_items: int = 2, min_support: float = 0.05,
                              min_confidence: float = 0.1) -> DataFrame:
    """Category rules across all shops from orders of several different products, by confidence."""
    found = baskets.category_baskets(read_orders(spark, base_dir), keywords(spark, base_dir, "multi"), min_items)
    rules = itemsets.association_rules(itemsets.frequent_itemsets(_all_scope(found), min_support))
    return itemsets.confidence_at_least(rules, min_confidence).select(
        "antecedent", "consequent", "support", "confidence", "lift", "leverage", "conviction")


def _product_itemsets(spark: SparkSession, base_dir: str, min_support: float) -> DataFrame:
    b = _all_scope(baskets.product_title_baskets(read_orders(spark, base_dir)))
    return itemsets.frequent_itemsets(b, min_support)


def product_itemsets(spark: SparkSession, base_dir: str, min_support: float = PRODUCT_SUPPORT) -> DataFrame:
    found = _product_itemsets(spark, base_dir, min_support)
    return found.select("items", "freq", "support")


def product_rules_by_confidence(spark: SparkSession, base_dir: str, min_support: float = PRODUCT_SUPPORT,
                                min_confidence: float = PRODUCT_RULE_THRESHOLD) -> DataFrame:
    found = _product_itemsets(spark, base_dir, min_support)
    rules = itemsets.confidence_at_least(itemsets.association_rules(found), min_confidence)
    return rules.select("antecedent", "consequent", "support", "confidence", "lift")


def product_rules_by_lift(spark: SparkSession, base_dir: str, min_support: float = PRODUCT_SUPPORT,
                          min_lift: float = PRODUCT_RULE_THRESHOLD) -> DataFrame:
    found = _product_itemsets(spark, base_dir, min_support)
    rules = itemsets.lift_at_least(itemsets.association_rules(found), min_lift)
    return rules.select("antecedent", "consequent", "support", "confidence", "lift")


def frequent_pairs(spark: SparkSession, base_dir: str, min_support: float = PRODUCT_SUPPORT) -> DataFrame:
    """Frequent pairs of lower-cased product titles across all shops."""
    found = itemsets.frequent_itemsets(_all_scope(product_baskets(spark, base_dir)), min_support)
    return itemsets.itemsets_of_size(found, 2).select("items", "size", "support")


# ---- profile ------------------------------------------------------------------

def profile_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.profile_orders(read_orders(spark, base_dir))


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.approx_order_value_quantiles(read_orders(spark, base_dir))


def net_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.net_revenue(read_orders(spark, base_dir))


def cohort_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.cohort_lifetime_value(read_orders(spark, base_dir))


def lifecycle_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.lifecycle_transitions(read_orders(spark, base_dir))


def discount_code_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return marketing.discount_code_revenue(read_orders(spark, base_dir))


def channel_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return marketing.channel_monthly_revenue(read_orders(spark, base_dir))


def repeat_purchase_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.repeat_purchase_interval(read_orders(spark, base_dir))


def recommend_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five products per customer that are most often bought with what they own."""
    return recommend.recommend_products(read_orders(spark, base_dir))


def follow_up_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that customers come back for after buying a given one."""
    return recommend.follow_up_products(read_orders(spark, base_dir))


def predict_reorders(spark: SparkSession, base_dir: str, as_of: str = "2022-12-01") -> DataFrame:
    """How likely every customer was, at ``as_of``, to order again within 90 days, and whether they did."""
    return reorders.predict_reorders(read_orders(spark, base_dir), as_of)


# ---- raw forms and stored snapshots -------------------------------------------

def validate_order_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.validate_order_pages(read_table(spark, base_dir, "order_pages"))


def ingest_order_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed orders from stored page bodies, written partitioned by shop.

    Also stores the quarantined pages and the per-shop resume cursor.
    """
    raw = read_table(spark, base_dir, "order_pages")
    shops = read_table(spark, base_dir, "shops")
    root = new_work_path(spark, "page-ingest")
    pages.validate_order_pages(raw).write.parquet(f"{root}/quarantine")
    orders = pages.ingest_order_pages(raw, shops)
    path = sinks.write_new_version(orders, f"{root}/orders", partition_by=["shop"])
    stored = read_by_shop(spark, path)
    pages.resume_cursors(stored).write.parquet(f"{root}/cursors")
    return stored.select(*pages.ORDER_COLUMNS)


def product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and sales value per product and shop, from the unit prices in fetched orders."""
    shops = read_table(spark, base_dir, "shops")
    return products.product_revenue(pages.sold_items(read_table(spark, base_dir, "order_pages"), shops), shops)


def resume_order_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order table after all fetched refresh runs, each resumed from the stored cursors."""
    fetched = read_table(spark, base_dir, "order_page_runs").withColumnRenamed("fetch_id", "page_id")
    return resume.ingest_runs(fetched, read_table(spark, base_dir, "shops"), new_work_path(spark, "order-store"))


def decode_order_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed orders from the text export; undecodable cells are quarantined alongside."""
    raw = read_table(spark, base_dir, "order_exports")
    rows = exports.decoded_export_rows(raw, read_table(spark, base_dir, "shops"))
    exports.quarantined_cells(rows).write.parquet(new_work_path(spark, "export-quarantine"))
    return exports.typed_exports(rows)


def validate_order_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.validate_order_exports(read_table(spark, base_dir, "order_exports"))


def parse_order_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.parse_order_calendar(read_table(spark, base_dir, "order_exports"), read_table(spark, base_dir, "shops"))


def snapshot_orders(spark: SparkSession, base_dir: str, refresh: bool = False, store: str | None = None) -> DataFrame:
    """The per-shop snapshot of latest order versions.

    With a ``store`` folder, later calls find the snapshot again and reuse it unless ``refresh``.
    """
    return snapshot.snapshot_orders(read_orders(spark, base_dir), store or new_work_path(spark, "snapshot"), refresh=refresh)


def upsert_order_snapshot(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Backfill a snapshot by applying the order history in yearly batches of update time.

    The batches are applied newest year first, so older versions keep
    arriving after newer ones and must not replace them.
    """
    orders = read_orders(spark, base_dir).where(F.col("updated_at").isNotNull())
    years = sorted((r[0] for r in orders.select(F.year("updated_at")).distinct().collect()), reverse=True)
    path = store or new_work_path(spark, "snapshot")
    result = None
    for year in years:
        result = snapshot.upsert_order_snapshot(orders.where(F.year("updated_at") == year), path)
    if result is None:
        return spark.createDataFrame([], orders.select(*VERSIONED_ORDER_COLUMNS).schema)
    return result


# Check statements for DuckDB: each restates one result over the stored tables.

SHOP_KT_STORED_REVENUE_SQL = "SELECT date, revenue FROM revenue_history WHERE shop = 'KT' ORDER BY date"

MERGED_DAILY_REVENUE_SQL = """
WITH incoming AS (
  SELECT shop, CAST(processed_at AS DATE) AS date, CAST(SUM(total_price) AS DECIMAL(18,2)) AS revenue
  FROM shop_orders WHERE financial_status = 'paid' AND processed_at IS NOT NULL AND total_price IS NOT NULL
  GROUP BY 1, 2),
stored AS (SELECT DISTINCT shop, date, revenue FROM revenue_history)
SELECT COALESCE(i.shop, s.shop) AS shop, COALESCE(i.date, s.date) AS date, COALESCE(i.revenue, s.revenue) AS revenue
FROM incoming i FULL OUTER JOIN stored s ON i.shop = s.shop AND i.date = s.date
"""

LATEST_ORDER_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT shop, id, order_number, created_at, processed_at, financial_status, total_price, current_total_price,
         current_total_discounts, tags, referring_site, customer, shipping_address, line_items, discount_codes,
         discount_applications, updated_at,
         row_number() OVER (PARTITION BY shop, id ORDER BY updated_at DESC) AS rn
  FROM shop_orders WHERE id IS NOT NULL AND updated_at IS NOT NULL)
WHERE rn = 1
"""
