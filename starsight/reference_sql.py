"""Reference SQL of the queries, for DuckDB over the same tables registered as views.

Each statement states what its query returns in plain SQL; the tests compare every query
with its statement on the test tables.
"""

from starsight import blocks
from starsight.plans import (affinity, categories, identity, journeys, loads, orders,
                             products, quality, star_load, trends)
from starsight.sources import changes, feed, landing

REFERENCE_SQL = {
    "sales_by_year": trends.SALES_BY_YEAR_SQL,
    "sales_by_year_month": trends.SALES_BY_YEAR_MONTH_SQL,
    "sales_by_month_start": trends.SALES_BY_MONTH_START_SQL,
    "sales_by_month_name": trends.SALES_BY_MONTH_NAME_SQL,
    "monthly_running_sales": trends.MONTHLY_RUNNING_SALES_SQL,
    "yearly_running_sales": trends.YEARLY_RUNNING_SALES_SQL,
    "yearly_running_sales_and_price": trends.YEARLY_RUNNING_SALES_AND_PRICE_SQL,
    "monthly_sales_rollup": trends.MONTHLY_SALES_ROLLUP_SQL,
    "moving_average_sales_3m": trends.MOVING_AVERAGE_SALES_3M_SQL,
    "daily_sales": trends.DAILY_SALES_SQL,
    "sales_anomaly_days": trends.SALES_ANOMALY_DAYS_SQL,
    "returns_by_month": trends.RETURNS_BY_MONTH_SQL,
    "shipping_performance": trends.SHIPPING_PERFORMANCE_SQL,
    "product_yearly_performance": products.PRODUCT_YEARLY_PERFORMANCE_SQL,
    "category_contribution": products.CATEGORY_CONTRIBUTION_SQL,
    "product_cost_bands": products.PRODUCT_COST_BANDS_SQL,
    "subcategory_contribution": products.SUBCATEGORY_CONTRIBUTION_SQL,
    "product_line_contribution": products.PRODUCT_LINE_CONTRIBUTION_SQL,
    "cost_band_revenue": products.COST_BAND_REVENUE_SQL,
    "category_subcategory_rollup": products.CATEGORY_SUBCATEGORY_ROLLUP_SQL,
    "category_monthly_trend": products.CATEGORY_MONTHLY_TREND_SQL,
    "category_yoy_growth": products.CATEGORY_YOY_GROWTH_SQL,
    "product_monthly_running_sales": products.PRODUCT_MONTHLY_RUNNING_SALES_SQL,
    "top_products_by_year": products.TOP_PRODUCTS_BY_YEAR_SQL,
    "pareto_products": products.PARETO_PRODUCTS_SQL,
    "product_lifecycle": products.PRODUCT_LIFECYCLE_SQL,
    "category_margin_by_year": products.CATEGORY_MARGIN_BY_YEAR_SQL,
    "order_fulfilment_sla": products.ORDER_FULFILMENT_SLA_SQL,
    "returns_by_category": products.RETURNS_BY_CATEGORY_SQL,
    "late_shipment_customers": journeys.LATE_SHIPMENT_CUSTOMERS_SQL,
    "follow_up_purchases": journeys.FOLLOW_UP_PURCHASES_SQL,
    "sales_with_customer_history": journeys.SALES_WITH_CUSTOMER_HISTORY_SQL,
    "category_price_trend": categories.CATEGORY_PRICE_TREND_SQL,
    "revenue_change_drivers": categories.REVENUE_CHANGE_DRIVERS_SQL,
    "load_star_schema": star_load.LOAD_STAR_SCHEMA_SQL,
    "order_summary": orders.ORDER_SUMMARY_SQL,
    "median_order_value_by_year": orders.MEDIAN_ORDER_VALUE_BY_YEAR_SQL,
    "market_basket_pairs": orders.MARKET_BASKET_PAIRS_SQL,
    "orphan_sales_products": quality.ORPHAN_SALES_PRODUCTS_SQL,
    "orphan_sales_customers": quality.ORPHAN_SALES_CUSTOMERS_SQL,
    "duplicate_sales_rows": quality.DUPLICATE_SALES_ROWS_SQL,
    "duplicate_dimension_keys": quality.DUPLICATE_DIMENSION_KEYS_SQL,
    "customers_without_sales": quality.CUSTOMERS_WITHOUT_SALES_SQL,
    "products_never_sold": quality.PRODUCTS_NEVER_SOLD_SQL,
    "amount_price_mismatch": quality.AMOUNT_PRICE_MISMATCH_SQL,
    "sales_quality_summary": quality.SALES_QUALITY_SUMMARY_SQL,
    "load_sales_landing": landing.LOAD_SALES_LANDING_SQL,
    "landing_rejects": landing.LANDING_REJECTS_SQL,
    "landing_lateness": landing.LANDING_LATENESS_SQL,
    "upsert_sales_lines": landing.UPSERT_SALES_LINES_SQL,
    "load_products_csv": feed.LOAD_PRODUCTS_CSV_SQL,
    "product_feed_rejects": feed.PRODUCT_FEED_REJECTS_SQL,
    "upsert_products_from_feed": feed.UPSERT_PRODUCTS_FROM_FEED_SQL,
    "apply_customer_updates": changes.APPLY_CUSTOMER_UPDATES_SQL,
    "customer_history": changes.CUSTOMER_HISTORY_SQL,
    "frequent_product_sets": affinity.FREQUENT_PRODUCT_SETS_SQL,
    "next_purchase_survival": journeys.NEXT_PURCHASE_SURVIVAL_SQL,
    "clean_customers": identity.CLEAN_CUSTOMERS_SQL,
    "reconcile_sales_exports": loads.RECONCILE_SALES_EXPORTS_SQL,
    "project_columns": blocks.PROJECT_COLUMNS_SQL,
    "filter_not_null": blocks.FILTER_NOT_NULL_SQL,
    "compare_and": blocks.COMPARE_AND_SQL,
    "between_inclusive": blocks.BETWEEN_INCLUSIVE_SQL,
    "case_label": blocks.CASE_LABEL_SQL,
    "group_by_keys": blocks.GROUP_BY_KEYS_SQL,
    "group_sum": blocks.GROUP_SUM_SQL,
    "group_count_distinct": blocks.GROUP_COUNT_DISTINCT_SQL,
    "group_count": blocks.GROUP_COUNT_SQL,
    "group_min_max": blocks.GROUP_MIN_MAX_SQL,
    "extract_year": blocks.EXTRACT_YEAR_SQL,
    "extract_month": blocks.EXTRACT_MONTH_SQL,
    "year_label": blocks.YEAR_LABEL_SQL,
    "arithmetic": blocks.ARITHMETIC_SQL,
    "grand_total": blocks.GRAND_TOTAL_SQL,
}
