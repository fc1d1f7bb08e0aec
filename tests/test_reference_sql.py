"""Every report with reference SQL equals that SQL run in DuckDB, on the
regular tables and on the small copy with nulls, repeats and odd values."""

import os

import pytest

from varejo.operators import calendar, customers, facts, finance, labels, merging, metrics, products, quality
from varejo.operators import quantiles, recommendations, sampling
from varejo.plans import reports
from varejo.streaming import feed

from .helpers import assert_same_rows, rows_of_spark, rows_of_sql

CASES = {
    "sales_fact": (reports.sales_fact, facts.SALES_FACT_SQL),
    "line_measures": (reports.line_measures, facts.LINE_MEASURES_SQL),
    "customer_regions": (reports.customer_regions, facts.CUSTOMER_REGIONS_SQL),
    "sales_selection": (reports.sales_selection, facts.SALES_SELECTION_SQL),
    "sales_domain": (reports.sales_domain, facts.SALES_DOMAIN_SQL),
    "completed_order_items": (reports.completed_order_items, facts.COMPLETED_ORDER_ITEMS_SQL),
    "bi_sales_cube": (reports.bi_sales_cube, finance.BI_SALES_CUBE_SQL),
    "financial_summary": (reports.financial_summary, finance.FINANCIAL_SUMMARY_SQL),
    "monthly_trend": (reports.monthly_trend, finance.MONTHLY_TREND_SQL),
    "revenue_by_region": (reports.revenue_by_region, finance.REVENUE_BY_REGION_SQL),
    "state_summary": (reports.state_summary, finance.STATE_SUMMARY_SQL),
    "top_states": (reports.top_states, finance.TOP_STATES_SQL),
    "weekly_revenue": (reports.weekly_revenue, finance.WEEKLY_REVENUE_SQL),
    "channel_summary": (reports.channel_summary, finance.CHANNEL_SUMMARY_SQL),
    "delivery_lead_times": (reports.delivery_lead_times, finance.DELIVERY_LEAD_TIMES_SQL),
    "customer_cohorts": (reports.customer_cohorts, customers.CUSTOMER_COHORTS_SQL),
    "cohort_counts": (reports.cohort_counts, customers.COHORT_COUNTS_SQL),
    "cohort_retention": (reports.cohort_retention, customers.COHORT_RETENTION_SQL),
    "cohort_revenue": (reports.cohort_revenue, customers.COHORT_REVENUE_SQL),
    "rfm_scores": (reports.rfm_scores, customers.RFM_SCORES_SQL),
    "rfm_segments": (reports.rfm_segments, customers.RFM_SEGMENTS_SQL),
    "segment_mix": (reports.segment_mix, customers.SEGMENT_MIX_SQL),
    "segment_by_region": (reports.segment_by_region, customers.SEGMENT_BY_REGION_SQL),
    "customer_profile": (reports.customer_profile, customers.CUSTOMER_PROFILE_SQL),
    "product_catalog": (reports.product_catalog, products.PRODUCT_CATALOG_SQL),
    "harmonise_values": (reports.harmonise_values, labels.HARMONISE_VALUES_SQL),
    "lifecycle_mix": (reports.lifecycle_mix, products.LIFECYCLE_MIX_SQL),
    "product_sales": (reports.product_sales, products.PRODUCT_SALES_SQL),
    "catalog_sales": (reports.catalog_sales, products.CATALOG_SALES_SQL),
    "lifecycle_reasons": (reports.lifecycle_reasons, products.LIFECYCLE_REASONS_SQL),
    "top_products": (reports.top_products, products.TOP_PRODUCTS_SQL),
    "basket_pairs": (reports.basket_pairs, products.BASKET_PAIRS_SQL),
    "top_pairs": (reports.top_pairs, products.TOP_PAIRS_SQL),
    "pick_weights": (reports.pick_weights, products.PICK_WEIGHTS_SQL),
    "product_quantity_totals": (reports.product_quantity_totals,
                                products.PRODUCT_QUANTITY_TOTALS_SQL),
    "product_leaderboard": (reports.product_leaderboard, products.PRODUCT_LEADERBOARD_SQL),
    "leaderboard_lifecycle": (reports.leaderboard_lifecycle, products.LEADERBOARD_LIFECYCLE_SQL),
    "regional_revenue_totals": (reports.regional_revenue_totals,
                                metrics.REGIONAL_REVENUE_TOTALS_SQL),
    "daily_active_customers": (reports.daily_active_customers, metrics.DAILY_ACTIVE_CUSTOMERS_SQL),
    "daily_metrics_rollup": (reports.daily_metrics_rollup, metrics.DAILY_METRICS_ROLLUP_SQL),
    "day_snapshot": (reports.day_snapshot, metrics.DAY_SNAPSHOT_SQL),
    "growth_factor": (reports.growth_factor, metrics.GROWTH_FACTOR_SQL),
    "revenue_quantiles": (reports.revenue_quantiles, quantiles.REVENUE_QUANTILES_SQL),
    "table_counts": (reports.table_counts, quality.TABLE_COUNTS_SQL),
    "item_rule_violations": (reports.item_rule_violations, quality.ITEM_RULE_VIOLATIONS_SQL),
    "column_violations": (reports.column_violations, quality.COLUMN_VIOLATIONS_SQL),
    "duplicate_keys": (reports.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    "orphan_references": (reports.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    "fill_defaults": (reports.fill_defaults, quality.FILL_DEFAULTS_SQL),
    "late_deliveries": (reports.late_deliveries, quality.LATE_DELIVERIES_SQL),
    "bulk_purchases": (reports.bulk_purchases, quality.BULK_PURCHASES_SQL),
    "price_errors": (reports.price_errors, quality.PRICE_ERRORS_SQL),
    "orders_before_signup": (reports.orders_before_signup, quality.ORDERS_BEFORE_SIGNUP_SQL),
    "suggested_cost": (reports.suggested_cost, quality.SUGGESTED_COST_SQL),
    "entity_labels": (reports.entity_labels, quality.ENTITY_LABELS_SQL),
    "market_event_tags": (reports.market_event_tags, calendar.MARKET_EVENT_TAGS_SQL),
    "cap_per_customer": (reports.cap_per_customer, sampling.CAP_PER_CUSTOMER_SQL),
    "stream_line_ingest": (reports.stream_line_ingest, feed.STREAM_LINE_INGEST_SQL),
    "stream_daily_metrics": (reports.stream_daily_metrics, feed.STREAM_DAILY_METRICS_SQL),
    "stream_product_leaderboard": (reports.stream_product_leaderboard,
                                   feed.STREAM_PRODUCT_LEADERBOARD_SQL),
    "product_recommendations": (reports.product_recommendations, recommendations.PRODUCT_RECOMMENDATIONS_SQL),
    "merge_customers": (reports.merge_customers, merging.MERGE_CUSTOMERS_SQL),
    "segment_migration": (reports.segment_migration, customers.SEGMENT_MIGRATION_SQL),
    "published_totals": (reports.published_totals, metrics.PUBLISHED_TOTALS_SQL),
    "sales_cube_updates": (reports.sales_cube_updates, finance.SALES_CUBE_UPDATES_SQL),
    "late_line_corrections": (reports.late_line_corrections, feed.LATE_LINE_CORRECTIONS_SQL),
    "stream_regional_totals": (reports.stream_regional_totals, feed.STREAM_REGIONAL_TOTALS_SQL),
}

# Reports whose row order is part of their result.
ORDERED = {"product_catalog", "top_states", "monthly_trend", "weekly_revenue",
           "delivery_lead_times"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    fn, sql = CASES[name]
    got = rows_of_spark(fn(spark, base))
    want = rows_of_sql(base, sql)
    assert_same_rows(got, want, ordered=name in ORDERED)
