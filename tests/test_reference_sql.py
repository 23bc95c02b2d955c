"""Every job with a reference SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from tabula.plans import (
    epidemic,
    epidemic_reports,
    files,
    housing,
    marketing,
    price_history,
    prices,
    raw_orders,
    retail,
    shop,
    shop_integrity,
    shop_operations,
    shop_reports,
)
from tabula.streaming import monthly_sales, order_intake, vaccinations
from tests.helpers import assert_matches_sql

SHOP = ["shop_customers", "shop_orders", "shop_products", "shop_order_items", "shop_payments"]
EPI = ["epi_cases", "epi_vaccinations"]

CASES = [
    (shop.top_customers_job, shop.TOP_CUSTOMERS_SQL, SHOP),
    (shop.above_own_average_job, shop.ABOVE_OWN_AVERAGE_SQL, SHOP),
    (shop.purchase_gaps_job, shop.PURCHASE_GAPS_SQL, SHOP),
    (shop.above_average_customers_job, shop.ABOVE_AVERAGE_CUSTOMERS_SQL, SHOP),
    (shop.customer_lifetime_job, shop.CUSTOMER_LIFETIME_SQL, SHOP),
    (shop.monthly_cumulative_job, shop.MONTHLY_CUMULATIVE_SQL, SHOP),
    (shop.monthly_growth_job, shop.MONTHLY_GROWTH_SQL, SHOP),
    (shop.order_quartiles_job, shop.ORDER_QUARTILES_SQL, SHOP),
    (shop.largest_order_per_month_job, shop.LARGEST_ORDER_PER_MONTH_SQL, SHOP),
    (shop.order_vs_month_job, shop.ORDER_VS_MONTH_SQL, SHOP),
    (shop.serial_customers_job, shop.SERIAL_CUSTOMERS_SQL, SHOP),
    (shop_reports.cohort_retention_job, shop_reports.COHORT_RETENTION_SQL, SHOP),
    (shop_reports.customer_segments_job, shop_reports.CUSTOMER_SEGMENTS_SQL, SHOP),
    (shop_reports.product_performance_job, shop_reports.PRODUCT_PERFORMANCE_SQL, SHOP),
    (shop_reports.sales_cube_job, shop_reports.SALES_CUBE_SQL, SHOP),
    (shop_reports.bought_together_job, shop_reports.BOUGHT_TOGETHER_SQL, SHOP),
    (shop_operations.receivables_aging_job, shop_operations.RECEIVABLES_AGING_SQL, SHOP),
    (shop_operations.restock_plan_job, shop_operations.RESTOCK_PLAN_SQL, SHOP),
    (shop_operations.merge_customers_job, shop_operations.MERGE_CUSTOMERS_SQL, SHOP),
    (monthly_sales.job, monthly_sales.MONTHLY_SALES_STREAM_SQL, SHOP),
    (shop_integrity.check_unique_job, shop_integrity.CHECK_UNIQUE_SQL, SHOP),
    (shop_integrity.check_rows_job, shop_integrity.CHECK_ROWS_SQL, SHOP),
    (shop_integrity.check_foreign_keys_job, shop_integrity.CHECK_FOREIGN_KEYS_SQL, SHOP),
    (shop_integrity.cascade_delete_job, shop_integrity.CASCADE_DELETE_SQL, SHOP),
    (shop_integrity.declare_tables_job, shop_integrity.DECLARE_TABLES_SQL, SHOP),
    (shop_integrity.load_validated_job, shop_integrity.LOAD_VALIDATED_SQL, SHOP),
    (shop_integrity.amount_mismatch_job, shop_integrity.AMOUNT_MISMATCH_SQL, SHOP),
    (shop_integrity.payment_reconciliation_job, shop_integrity.PAYMENT_RECONCILIATION_SQL, SHOP),
    (raw_orders.order_count_job, raw_orders.ORDER_COUNT_SQL, ["raw_orders"]),
    (raw_orders.duplicate_ids_job, raw_orders.DUPLICATE_IDS_SQL, ["raw_orders"]),
    (raw_orders.unique_customers_job, raw_orders.UNIQUE_CUSTOMERS_SQL, ["raw_orders"]),
    (raw_orders.country_counts_job, raw_orders.COUNTRY_COUNTS_SQL, ["raw_orders"]),
    (raw_orders.amount_status_job, raw_orders.AMOUNT_STATUS_SQL, ["raw_orders"]),
    (raw_orders.unparsed_dates_job, raw_orders.UNPARSED_DATES_SQL, ["raw_orders"]),
    (raw_orders.audit_job, raw_orders.AUDIT_SQL, ["raw_orders"]),
    (raw_orders.clean_orders_job, raw_orders.CLEAN_ORDERS_SQL, ["raw_orders"]),
    (raw_orders.repair_dates_job, raw_orders.REPAIR_DATES_SQL, ["raw_orders"]),
    (raw_orders.intake_job, raw_orders.INTAKE_SQL, ["raw_orders"]),
    (order_intake.job, raw_orders.CLEAN_ORDERS_SQL, ["raw_orders"]),
    (raw_orders.total_revenue_job, raw_orders.TOTAL_REVENUE_SQL, ["raw_orders"]),
    (raw_orders.sales_by_country_job, raw_orders.SALES_BY_COUNTRY_SQL, ["raw_orders"]),
    (raw_orders.top_customers_job, raw_orders.TOP_CUSTOMERS_SQL, ["raw_orders"]),
    (raw_orders.daily_sales_job, raw_orders.DAILY_SALES_SQL, ["raw_orders"]),
    (raw_orders.rows_to_review_job, raw_orders.ROWS_TO_REVIEW_SQL, ["raw_orders"]),
    (raw_orders.repeated_orders_job, raw_orders.REPEATED_ORDERS_SQL, ["raw_orders"]),
    (epidemic.country_rows_job, epidemic.COUNTRY_ROWS_SQL, EPI),
    (epidemic.case_fatality_job, epidemic.CASE_FATALITY_SQL, EPI),
    (epidemic.population_share_job, epidemic.POPULATION_SHARE_SQL, EPI),
    (epidemic.peak_infection_job, epidemic.PEAK_INFECTION_SQL, EPI),
    (epidemic.deaths_by_country_job, epidemic.DEATHS_BY_COUNTRY_SQL, EPI),
    (epidemic.deaths_by_rollup_job, epidemic.DEATHS_BY_ROLLUP_SQL, EPI),
    (epidemic.global_daily_job, epidemic.GLOBAL_DAILY_SQL, EPI),
    (epidemic.global_totals_job, epidemic.GLOBAL_TOTALS_SQL, EPI),
    (epidemic.vaccinations_latest_job, epidemic.VACCINATIONS_LATEST_SQL, EPI),
    (epidemic.rolling_vaccinations_job, epidemic.ROLLING_VACCINATIONS_SQL, EPI),
    (epidemic.percent_vaccinated_job, epidemic.PERCENT_VACCINATED_SQL, EPI),
    (epidemic.percent_vaccinated_staged_job, epidemic.PERCENT_VACCINATED_STAGED_SQL, EPI),
    (epidemic.panel_load_job, epidemic.PANEL_LOAD_SQL, EPI),
    (epidemic_reports.weekly_incidence_job, epidemic_reports.WEEKLY_INCIDENCE_SQL, EPI),
    (epidemic_reports.country_report_job, epidemic_reports.COUNTRY_SUMMARY_SQL, EPI),
    (vaccinations.job, vaccinations.ROLLING_VACCINATIONS_STREAM_SQL, EPI),
    (housing.standardize_date_job, housing.STANDARDIZE_DATE_SQL, ["property_sales"]),
    (housing.address_candidates_job, housing.ADDRESS_CANDIDATES_SQL, ["property_sales"]),
    (housing.fill_address_job, housing.FILL_ADDRESS_SQL, ["property_sales"]),
    (housing.split_property_address_job, housing.SPLIT_PROPERTY_ADDRESS_SQL, ["property_sales"]),
    (housing.split_owner_address_job, housing.SPLIT_OWNER_ADDRESS_SQL, ["property_sales"]),
    (housing.vacant_counts_job, housing.VACANT_COUNTS_SQL, ["property_sales"]),
    (housing.normalize_vacant_job, housing.NORMALIZE_VACANT_SQL, ["property_sales"]),
    (housing.find_duplicates_job, housing.FIND_DUPLICATES_SQL, ["property_sales"]),
    (housing.remove_duplicates_job, housing.REMOVE_DUPLICATES_SQL, ["property_sales"]),
    (housing.clean_job, housing.CLEAN_SQL, ["property_sales"]),
    (retail.revenue_by_product_job, retail.REVENUE_BY_PRODUCT_SQL, ["retail_sales"]),
    (retail.revenue_by_region_job, retail.REVENUE_BY_REGION_SQL, ["retail_sales"]),
    (retail.daily_revenue_job, retail.DAILY_REVENUE_SQL, ["retail_sales"]),
    (retail.region_trend_job, retail.REGION_TREND_SQL, ["retail_sales"]),
    (retail.revenue_forecast_job, retail.REVENUE_FORECAST_SQL, ["retail_sales"]),
    (retail.date_summary_job, retail.DATE_SUMMARY_SQL, ["retail_sales"]),
    (retail.kpis_job, retail.KPIS_SQL, ["retail_sales"]),
    (retail.revenue_histogram_job, retail.REVENUE_HISTOGRAM_SQL, ["retail_sales"]),
    (prices.schema_profile_job, prices.SCHEMA_PROFILE_SQL, ["asset_prices"]),
    (prices.describe_job, prices.DESCRIBE_SQL, ["asset_prices"]),
    (prices.null_counts_job, prices.NULL_COUNTS_SQL, ["asset_prices"]),
    (prices.duplicate_count_job, prices.DUPLICATE_COUNT_SQL, ["asset_prices"]),
    (prices.correlation_job, prices.CORRELATION_SQL, ["asset_prices"]),
    (prices.histogram_auto_job, prices.HISTOGRAM_AUTO_SQL, ["asset_prices"]),
    (prices.density_curve_job, prices.DENSITY_CURVE_SQL, ["asset_prices"]),
    (prices.box_stats_job, prices.BOX_STATS_SQL, ["asset_prices"]),
    (prices.iqr_outliers_job, prices.IQR_OUTLIERS_SQL, ["asset_prices"]),
    (prices.scatter_points_job, prices.SCATTER_POINTS_SQL, ["asset_prices"]),
    (prices.market_answers_job, prices.MARKET_ANSWERS_SQL, ["asset_prices"]),
    (prices.unusual_volume_periods_job, prices.UNUSUAL_VOLUME_PERIODS_SQL, ["asset_prices"]),
    (prices.trend_job, prices.TREND_SQL, ["asset_prices"]),
    (price_history.clean_prices_job, price_history.CLEAN_PRICES_SQL, ["asset_prices"]),
    (price_history.drawdowns_job, price_history.DRAWDOWNS_SQL, ["asset_prices"]),
    (marketing.funnel_job, marketing.FUNNEL_SQL, ["events"]),
    (files.route_plan_job, files.ROUTE_PLAN_SQL, ["file_listing"]),
    (files.missing_folders_job, files.MISSING_FOLDERS_SQL, ["file_listing"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql, tables):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"{root} not present")
    assert_matches_sql(job(spark, root), root, tables, sql)
