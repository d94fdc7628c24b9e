"""Every job with a check statement agrees with DuckDB on the same tables."""

import pytest

from orderlens.operators import baskets, customers, enrich, marketing, prepare, products, profile, revenue
from orderlens.plans import jobs, reports
from orderlens.testing import compare, duckdb_over

PAIRS = [
    (jobs.daily_revenue, revenue.DAILY_PAID_REVENUE_SQL),
    (jobs.paid_orders, revenue.PAID_ORDERS_SQL),
    (jobs.total_revenue, revenue.TOTAL_PAID_REVENUE_SQL),
    (jobs.revenue_by_shop, revenue.SIX_SHOP_DAILY_REVENUE_SQL),
    (jobs.revenue_common_dates, revenue.COMMON_DATE_REVENUE_SQL),
    (jobs.daily_order_counts, revenue.DAILY_ORDER_COUNTS_SQL),
    (jobs.revenue_chart_series, revenue.REVENUE_CHART_SERIES_SQL),
    (jobs.profile_orders, profile.ORDER_PROFILE_SQL),
    (jobs.label_referrers, marketing.SITE_LABELS_SQL),
    (jobs.referral_performance, marketing.REFERRAL_BY_SHOP_SQL),
    (jobs.referral_rollup, marketing.REFERRAL_WITH_ALL_SQL),
    (jobs.classify_channel, marketing.CHANNEL_LABELS_SQL),
    (jobs.order_calendar, enrich.ORDER_CALENDAR_SQL),
    (jobs.orders_by_channel, marketing.ORDERS_BY_CHANNEL_SQL),
    (jobs.discount_order_split, marketing.DISCOUNT_SPLIT_SQL),
    (jobs.discount_vs_revenue, marketing.DISCOUNTS_AGAINST_REVENUE_SQL),
    (jobs.applied_discount_totals, marketing.APPLIED_DISCOUNT_TOTALS_SQL),
    (jobs.top_discount_codes, marketing.TOP_DISCOUNT_CODES_SQL),
    (jobs.top_customer_discount_mix, marketing.TOP_CUSTOMER_DISCOUNT_MIX_SQL),
    (jobs.flag_discounts, marketing.DISCOUNT_FLAGS_SQL),
    (jobs.eligible_customer_orders, prepare.CUSTOMER_ELIGIBLE_ORDERS_SQL),
    (jobs.eligible_discount_orders, prepare.DISCOUNT_ELIGIBLE_ORDERS_SQL),
    (jobs.fill_contact_defaults, prepare.CONTACT_DEFAULTS_SQL),
    (jobs.extract_order_fields, prepare.FLAT_ORDER_FIELDS_SQL),
    (jobs.trailing_orders, prepare.TRAILING_30_DAY_ORDERS_SQL),
    (jobs.explode_line_items, prepare.LINE_ITEM_ROWS_SQL),
    (jobs.exclude_listing_items, prepare.LISTED_ITEM_ROWS_SQL),
    (jobs.distinct_orders, prepare.DISTINCT_CUSTOMER_ORDERS_SQL),
    (jobs.trim_string_columns, prepare.TRIMMED_EXPORT_SQL),
    (jobs.normalize_titles, enrich.PRODUCT_NAMES_SQL),
    (jobs.strip_title_suffix, enrich.NAMES_WITHOUT_SUFFIX_SQL),
    (jobs.tag_item_materials, enrich.ITEM_MATERIALS_SQL),
    (jobs.tag_item_categories, enrich.ITEM_CATEGORIES_SQL),
    (jobs.tag_title_keywords, enrich.TITLE_KEYWORDS_SQL),
    (jobs.product_quantities, products.PRODUCT_UNITS_SQL),
    (jobs.top_products, products.TOP_20_PRODUCTS_SQL),
    (jobs.top_products_trailing, products.TOP_20_PRODUCTS_TRAILING_SQL),
    (jobs.customer_ranking, customers.CUSTOMER_SPEND_RANKING_SQL),
    (jobs.customer_ranking_by_name, customers.FIRST_NAME_RANKING_SQL),
    (jobs.order_frequency, customers.ORDER_FREQUENCY_SQL),
    (jobs.customer_cohorts, customers.CUSTOMER_COHORTS_SQL),
    (jobs.latest_orders, customers.LATEST_CUSTOMER_ORDERS_SQL),
    (jobs.reorder_rate, customers.REORDER_RATE_SQL),
    (jobs.orders_per_customer, customers.ORDERS_PER_CUSTOMER_SQL),
    (jobs.cohort_counts, customers.COHORT_COUNTS_SQL),
    (jobs.retention_matrix, customers.RETENTION_MATRIX_SQL),
    (jobs.customer_recency, customers.CUSTOMER_RECENCY_SQL),
    (jobs.customer_rfm, customers.CUSTOMER_RFM_SQL),
    (jobs.lifecycle_segments, customers.LIFECYCLE_SEGMENTS_SQL),
    (jobs.product_baskets, baskets.PRODUCT_BASKETS_SQL),
    (jobs.basket_vocabulary, baskets.BASKET_VOCABULARY_SQL),
    (jobs.category_baskets, baskets.CATEGORY_BASKETS_SQL),
    (jobs.material_baskets, baskets.MATERIAL_BASKETS_SQL),
    (jobs.basket_matrix, baskets.MATERIAL_MATRIX_SQL),
    (jobs.frequent_pairs, baskets.FREQUENT_TITLE_PAIRS_SQL),
    (jobs.frequent_itemsets, baskets.FREQUENT_MATERIAL_ITEMSETS_SQL),
    (jobs.material_top_itemsets, baskets.MATERIAL_TOP_ITEMSETS_SQL),
    (jobs.material_rules, baskets.MATERIAL_RULE_LIFTS_SQL),
    (jobs.association_rules, baskets.MATERIAL_RULES_LIFT_AT_LEAST_ONE_SQL),
    (jobs.category_top_itemsets, baskets.CATEGORY_TOP_ITEMSETS_SQL),
    (jobs.category_rules, baskets.CATEGORY_RULES_LIFT_AT_LEAST_ONE_SQL),
    (jobs.read_shop_revenue, jobs.SHOP_KT_STORED_REVENUE_SQL),
    (jobs.merge_daily_revenue, jobs.MERGED_DAILY_REVENUE_SQL),
    (jobs.net_revenue, revenue.NET_REVENUE_SQL),
    (jobs.cohort_lifetime_value, customers.COHORT_LIFETIME_VALUE_SQL),
    (jobs.lifecycle_transitions, customers.LIFECYCLE_TRANSITIONS_SQL),
    (reports.streaming_daily_revenue, revenue.DAILY_PAID_REVENUE_SQL),
    (reports.streaming_orders_by_channel, marketing.ORDERS_BY_CHANNEL_SQL),
]

# Where two different rows tie on (shop, id, updated_at) either may be kept, so snapshots compare on keys.
SNAPSHOT_KEYS_SQL = "SELECT shop, id, updated_at FROM (" + jobs.LATEST_ORDER_VERSIONS_SQL + ")"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duckdb_over(path)


@pytest.mark.parametrize("job, sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_check_sql(spark, folder, job, sql):
    path, con = folder
    ok, msg = compare(job(spark, path), con, sql)
    assert ok, msg


@pytest.mark.parametrize("job", [jobs.snapshot_orders, jobs.upsert_order_snapshot], ids=lambda j: j.__name__)
def test_snapshots_keep_latest_versions(spark, folder, job):
    path, con = folder
    ok, msg = compare(job(spark, path).select("shop", "id", "updated_at"), con, SNAPSHOT_KEYS_SQL)
    assert ok, msg
