"""Each job against the same result stated in SQL and run in DuckDB.

Runs on the smallest folder and on the folder of odd rows (nulls,
repeated rows, repeated keys).
"""

import pytest

from kirana.checking import compare, duckdb_result, spark_rows
from kirana.plans import (catalog, changes, customers, insights, market, orders, privacy, repair, restatement, stock, streams,
                          toolkit)

CASES = {
    "count_orders": (orders.count_orders, orders.COUNT_ORDERS_SQL),
    "revenue_for_status": (orders.revenue_for_status, orders.REVENUE_FOR_STATUS_SQL),
    "avg_price_by_category": (orders.avg_price_by_category, orders.AVG_PRICE_BY_CATEGORY_SQL),
    "revenue_by_status": (orders.revenue_by_status, orders.REVENUE_BY_STATUS_SQL),
    "price_range_by_category": (orders.price_range_by_category, orders.PRICE_RANGE_BY_CATEGORY_SQL),
    "extreme_products": (orders.extreme_products, orders.EXTREME_PRODUCTS_SQL),
    "categories_above_avg": (orders.categories_above_avg, orders.CATEGORIES_ABOVE_AVG_SQL),
    "conditional_counts": (orders.conditional_counts, orders.CONDITIONAL_COUNTS_SQL),
    "price_tier": (orders.price_tier_products, orders.PRICE_TIER_SQL),
    "median_price_by_category": (orders.median_price_by_category, orders.MEDIAN_PRICE_BY_CATEGORY_SQL),
    "table_scan": (orders.table_scan, orders.TABLE_SCAN_SQL),
    "project_columns": (orders.project_columns, orders.PROJECT_COLUMNS_SQL),
    "distinct_values": (orders.distinct_values, orders.DISTINCT_VALUES_SQL),
    "filter_equals": (orders.filter_equals, orders.FILTER_EQUALS_SQL),
    "filter_category_price": (orders.filter_category_price, orders.FILTER_CATEGORY_PRICE_SQL),
    "filter_like_prefix": (orders.filter_like_prefix, orders.FILTER_LIKE_PREFIX_SQL),
    "filter_between_excluding": (orders.filter_between_excluding, orders.FILTER_BETWEEN_EXCLUDING_SQL),
    "filter_year_range": (orders.filter_year_range, orders.FILTER_YEAR_RANGE_SQL),
    "sort_descending": (orders.sort_descending, orders.SORT_DESCENDING_SQL),
    "join_inner": (orders.join_inner, orders.JOIN_INNER_SQL),
    "join_left": (orders.join_left, orders.JOIN_LEFT_SQL),
    "join_order_details": (orders.join_order_details, orders.JOIN_ORDER_DETAILS_SQL),
    "join_left_all_columns": (orders.join_left_all_columns, orders.JOIN_LEFT_ALL_COLUMNS_SQL),
    "join_right": (orders.join_right, orders.JOIN_RIGHT_SQL),
    "join_full_outer": (orders.join_full_outer, orders.JOIN_FULL_OUTER_SQL),
    "customers_without_orders": (orders.customers_without_orders, orders.CUSTOMERS_WITHOUT_ORDERS_SQL),
    "revenue_by_category_from_lines": (orders.revenue_by_category_from_lines,
                                       orders.REVENUE_BY_CATEGORY_FROM_LINES_SQL),
    "customer_spend_ranking": (orders.customer_spend_ranking, orders.CUSTOMER_SPEND_RANKING_SQL),
    "monthly_revenue_by_status": (orders.monthly_revenue_by_status, orders.MONTHLY_REVENUE_BY_STATUS_SQL),
    "revenue_by_state": (orders.revenue_by_state, orders.REVENUE_BY_STATE_SQL),
    "order_total_reconciliation": (orders.order_total_reconciliation,
                                   orders.ORDER_TOTAL_RECONCILIATION_SQL),
    "low_stock_report": (orders.low_stock_report, orders.LOW_STOCK_REPORT_SQL),
    "top_products_per_category": (insights.top_products_per_category,
                                  insights.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "customer_order_gaps": (insights.customer_order_gaps, insights.CUSTOMER_ORDER_GAPS_SQL),
    "daily_orders_running_total": (insights.daily_orders_running_total,
                                   insights.DAILY_ORDERS_RUNNING_TOTAL_SQL),
    "shopper_email_clusters": (insights.shopper_email_clusters, insights.SHOPPER_EMAIL_CLUSTERS_SQL),
    "cohort_repeat_rate": (insights.cohort_repeat_rate, insights.COHORT_REPEAT_RATE_SQL),
    "category_name_variants": (insights.category_name_variants, insights.CATEGORY_NAME_VARIANTS_SQL),
    "customer_latest_order": (insights.customer_latest_order, insights.CUSTOMER_LATEST_ORDER_SQL),
    "co_purchase_pairs": (insights.co_purchase_pairs, insights.CO_PURCHASE_PAIRS_SQL),
    "co_purchase_lift": (insights.co_purchase_lift, insights.CO_PURCHASE_LIFT_SQL),
    "basket_size_distribution": (insights.basket_size_distribution,
                                 insights.BASKET_SIZE_DISTRIBUTION_SQL),
    "repeat_interval_by_category": (insights.repeat_interval_by_category,
                                    insights.REPEAT_INTERVAL_BY_CATEGORY_SQL),
    "category_revenue_trend": (insights.category_revenue_trend,
                               insights.CATEGORY_REVENUE_TREND_SQL),
    "city_state_conflicts": (insights.city_state_conflicts, insights.CITY_STATE_CONFLICTS_SQL),
    "late_order_arrivals": (insights.late_order_arrivals, insights.LATE_ORDER_ARRIVALS_SQL),
    "price_elasticity_by_category": (insights.price_elasticity_by_category,
                                     insights.PRICE_ELASTICITY_BY_CATEGORY_SQL),
    "discount_effect_by_category": (insights.discount_effect_by_category,
                                    insights.DISCOUNT_EFFECT_BY_CATEGORY_SQL),
    "lapsed_customers": (insights.lapsed_customers, insights.LAPSED_CUSTOMERS_SQL),
    "stock_cover_days": (insights.stock_cover_days, insights.STOCK_COVER_DAYS_SQL),
    "reorder_suggestions": (insights.reorder_suggestions, insights.REORDER_SUGGESTIONS_SQL),
    "weekday_order_pattern": (insights.weekday_order_pattern, insights.WEEKDAY_ORDER_PATTERN_SQL),
    "category_share_by_state": (insights.category_share_by_state,
                                insights.CATEGORY_SHARE_BY_STATE_SQL),
    "first_order_category_retention": (insights.first_order_category_retention,
                                       insights.FIRST_ORDER_CATEGORY_RETENTION_SQL),
    "submission_outcome_summary": (changes.submission_outcome_summary,
                                   changes.SUBMISSION_OUTCOME_SUMMARY_SQL),
    "orders_with_customer_history": (customers.orders_with_customer_history,
                                     customers.ORDERS_WITH_CUSTOMER_HISTORY_SQL),
    "merge_duplicate_customers": (customers.merge_duplicate_customers,
                                  customers.MERGE_DUPLICATE_CUSTOMERS_SQL),
    "build_products_from_catalog": (market.build_products_from_catalog, market.BUILD_PRODUCTS_FROM_CATALOG_SQL),
    "price_position_in_market": (market.price_position_in_market, market.PRICE_POSITION_IN_MARKET_SQL),
    "allocate_stock_to_orders": (stock.allocate_stock_to_orders, stock.ALLOCATE_STOCK_TO_ORDERS_SQL),
    "month_end_order_status": (restatement.month_end_order_status, restatement.MONTH_END_ORDER_STATUS_SQL),
    "restate_daily_sales": (restatement.restate_daily_sales, restatement.RESTATE_DAILY_SALES_SQL),
    "repair_shop_orders": (repair.repair_shop_orders, repair.REPAIR_SHOP_ORDERS_SQL),
    "erase_inactive_customers": (privacy.erase_inactive_customers, privacy.ERASE_INACTIVE_CUSTOMERS_SQL),
    "clean_catalog_export": (catalog.clean_catalog_export, catalog.CLEAN_CATALOG_EXPORT_SQL),
    "rounded_means": (catalog.rounded_means, catalog.ROUNDED_MEANS_SQL),
    "filter_greater": (catalog.filter_greater, catalog.FILTER_GREATER_SQL),
    "top_popular_products": (catalog.top_popular_products, catalog.TOP_POPULAR_PRODUCTS_SQL),
    "top_categories": (catalog.top_categories, catalog.TOP_CATEGORIES_SQL),
    "drop_duplicates": (catalog.drop_duplicates, catalog.DROP_DUPLICATES_SQL),
    "head_rows": (catalog.head_rows, catalog.HEAD_ROWS_SQL),
    "tail_rows": (catalog.tail_rows, catalog.TAIL_ROWS_SQL),
    "catalog_latest_listing": (catalog.catalog_latest_listing, catalog.CATALOG_LATEST_LISTING_SQL),
    "catalog_price_tiers_by_category": (catalog.catalog_price_tiers_by_category,
                                        catalog.CATALOG_PRICE_TIERS_BY_CATEGORY_SQL),
    "catalog_discount_check": (catalog.catalog_discount_check, catalog.CATALOG_DISCOUNT_CHECK_SQL),
    "catalog_price_spread": (catalog.catalog_price_spread, catalog.CATALOG_PRICE_SPREAD_SQL),
    "price_change_history": (catalog.price_change_history, catalog.PRICE_CHANGE_HISTORY_SQL),
    "cheapest_site_by_code": (catalog.cheapest_site_by_code, catalog.CHEAPEST_SITE_BY_CODE_SQL),
    "add_column": (changes.add_column, changes.ADD_COLUMN_SQL),
    "add_column_default": (changes.add_column_default, changes.ADD_COLUMN_DEFAULT_SQL),
    "update_where": (changes.update_where, changes.UPDATE_WHERE_SQL),
    "merge_shopper_updates": (changes.merge_shopper_updates, changes.MERGE_SHOPPER_UPDATES_SQL),
    "merge_order_updates": (changes.merge_order_updates, changes.MERGE_ORDER_UPDATES_SQL),
    "shopper_change_audit": (changes.shopper_change_audit, changes.SHOPPER_CHANGE_AUDIT_SQL),
    "order_change_audit": (changes.order_change_audit, changes.ORDER_CHANGE_AUDIT_SQL),
    "strip_currency": (toolkit.strip_price_marks, toolkit.STRIP_PRICE_MARKS_SQL),
    "to_numeric": (toolkit.parse_scraped_prices, toolkit.PARSE_SCRAPED_PRICES_SQL),
    "add_constant": (toolkit.add_quantity, toolkit.ADD_QUANTITY_SQL),
    "derive_total_amount": (toolkit.listing_total_amount, toolkit.LISTING_TOTAL_AMOUNT_SQL),
    "derive_popularity": (toolkit.listing_popularity, toolkit.LISTING_POPULARITY_SQL),
    "order_status_transitions": (changes.order_status_transitions,
                                 changes.ORDER_STATUS_TRANSITIONS_SQL),
    "load_shop_tables": (changes.load_shop_tables, changes.LOAD_SHOP_TABLES_SQL),
    "audit_shop_constraints": (changes.audit_shop_constraints, changes.AUDIT_SHOP_CONSTRAINTS_SQL),
    "load_product_submissions": (changes.load_product_submissions, changes.LOAD_PRODUCT_SUBMISSIONS_SQL),
    "layout_partitioned": (changes.layout_partitioned, changes.LAYOUT_PARTITIONED_SQL),
    "layout_bucketed": (changes.layout_bucketed, changes.LAYOUT_BUCKETED_SQL),
    "layout_date_sorted": (changes.layout_date_sorted, changes.LAYOUT_DATE_SORTED_SQL),
    "sql_query": (changes.sql_query, changes.SQL_QUERY_SQL),
    "stream_daily_status_counts": (streams.stream_daily_status_counts,
                                   streams.STREAM_DAILY_STATUS_COUNTS_SQL),
    "stream_product_units": (streams.stream_product_units, streams.STREAM_PRODUCT_UNITS_SQL),
    "ingest_order_updates_stream": (streams.ingest_order_updates_stream,
                                    streams.INGEST_ORDER_UPDATES_STREAM_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    cols, rows = spark_rows(job(spark, data_dir))
    ref_cols, ref_rows = duckdb_result(sql, data_dir)
    assert compare(cols, rows, ref_cols, ref_rows) == []


def test_ordered_results_keep_their_order(spark, small_dir):
    rows = orders.revenue_by_status(spark, small_dir).collect()
    revenue = [r["total_revenue"] for r in rows if r["total_revenue"] is not None]
    assert revenue == sorted(revenue, reverse=True)
    tail = [r["line_no"] for r in catalog.tail_rows(spark, small_dir).collect()]
    assert tail == sorted(tail)
    cover = [r["cover_days"] for r in insights.stock_cover_days(spark, small_dir).collect()]
    known = [c for c in cover if c is not None]
    assert known == sorted(known) and cover == known + [None] * (len(cover) - len(known))
