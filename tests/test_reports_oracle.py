"""Every report job against its reference SQL, run by DuckDB."""

import pytest

from spokewise.plans import reports as r
from tests.conftest import data_dir
from tests.oracle import assert_same

# (job, reference SQL, whether row order is part of the result)
CASES = {
    "quantity_by_year": (r.quantity_by_year_report, r.QUANTITY_BY_YEAR_SQL, True),
    "price_by_year": (r.price_by_year_report, r.PRICE_BY_YEAR_SQL, True),
    "revenue_by_year": (r.revenue_by_year_report, r.REVENUE_BY_YEAR_SQL, True),
    "quantity_by_year_category": (r.quantity_by_year_category_report, r.QUANTITY_BY_YEAR_CATEGORY_SQL, False),
    "revenue_by_year_category": (r.revenue_by_year_category_report, r.REVENUE_BY_YEAR_CATEGORY_SQL, False),
    "year_over_year_quantity": (r.year_over_year_quantity_report, r.YEAR_OVER_YEAR_QUANTITY_SQL, True),
    "top_products_per_year": (r.top_products_per_year_report, r.TOP_PRODUCTS_PER_YEAR_SQL, False),
    "top_customers_per_year": (r.top_customers_per_year_report, r.TOP_CUSTOMERS_PER_YEAR_SQL, False),
    "order_date_bounds": (r.order_date_bounds_report, r.ORDER_DATE_BOUNDS_SQL, False),
    "join_orders_products": (r.join_orders_products_report, r.JOIN_ORDERS_PRODUCTS_SQL, False),
    "customer_order_summary": (r.customer_order_summary_report, r.CUSTOMER_ORDER_SUMMARY_SQL, False),
    "largest_orders": (r.largest_orders_report, r.LARGEST_ORDERS_SQL, True),
    "monthly_top_products": (r.monthly_top_products_report, r.MONTHLY_TOP_PRODUCTS_SQL, False),
    "order_listing": (r.order_listing_report, r.ORDER_LISTING_SQL, False),
    "order_page": (r.order_page_report, r.ORDER_PAGE_SQL, True),
    "order_page_walk": (r.order_page_walk_report, r.ORDER_PAGE_WALK_SQL, False),
    "filter_date_range": (r.filter_date_range_report, r.FILTER_DATE_RANGE_SQL, False),
    "daily_quantity": (r.daily_quantity_report, r.DAILY_QUANTITY_SQL, True),
    "cumulative_daily_quantity": (r.cumulative_daily_quantity_report, r.CUMULATIVE_DAILY_QUANTITY_SQL, True),
    "rolling_7_day_quantity": (r.rolling_7_day_quantity_report, r.ROLLING_7_DAY_QUANTITY_SQL, True),
    "monthly_quantity": (r.monthly_quantity_report, r.MONTHLY_QUANTITY_SQL, True),
    "monthly_new_customer_units": (r.monthly_new_customer_units_report, r.MONTHLY_NEW_CUSTOMER_UNITS_SQL, True),
    "quantity_by_customer": (r.quantity_by_customer_report, r.QUANTITY_BY_CUSTOMER_SQL, False),
    "quantity_by_product": (r.quantity_by_product_report, r.QUANTITY_BY_PRODUCT_SQL, False),
    "quantity_by_shop": (r.quantity_by_shop_report, r.QUANTITY_BY_SHOP_SQL, False),
    "top_customers": (r.top_customers_report, r.TOP_CUSTOMERS_SQL, True),
    "top_products": (r.top_products_report, r.TOP_PRODUCTS_SQL, True),
    "product_totals_with_attributes": (r.product_totals_with_attributes_report, r.PRODUCT_TOTALS_WITH_ATTRIBUTES_SQL, False),
    "top_products_per_category": (r.top_products_per_category_report, r.TOP_PRODUCTS_PER_CATEGORY_SQL, False),
    "category_quantity": (r.category_quantity_report, r.CATEGORY_QUANTITY_SQL, False),
    "shop_totals_with_location": (r.shop_totals_with_location_report, r.SHOP_TOTALS_WITH_LOCATION_SQL, False),
    "top_shops": (r.top_shops_report, r.TOP_SHOPS_SQL, True),
    "top_shops_by_customer": (r.top_shops_by_customer_report, r.TOP_SHOPS_BY_CUSTOMER_SQL, True),
    "shop_density_points": (r.shop_density_points_report, r.SHOP_DENSITY_POINTS_SQL, False),
    "shop_density_points_weighted": (r.shop_density_points_weighted_report, r.SHOP_DENSITY_POINTS_WEIGHTED_SQL, False),
    "quantity_by_city": (r.quantity_by_city_report, r.QUANTITY_BY_CITY_SQL, False),
    "shop_density_grid": (r.shop_density_grid_report, r.SHOP_DENSITY_GRID_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, folder):
    job, sql, ordered = CASES[name]
    path = data_dir(folder)
    assert_same(job(spark, path), sql, path, ordered=ordered)
