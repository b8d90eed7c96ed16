"""DuckDB SQL for the control totals of the 18 reports."""

from tillhouse.reports import (
    customer_sql,
    period_sql,
    product_sql,
    quality_sql,
    store_sql,
    supplier_sql,
)

# Each report's query and its last column, which is summed as the control total.
_CONTROL_TOTAL_SOURCES = {
    "product_top10_best_selling": (product_sql.BEST_SELLERS, "total_quantity_sold"),
    "product_revenue_by_category": (
        product_sql.REVENUE_BY_CATEGORY,
        "category_revenue",
    ),
    "product_rating_reviews": (product_sql.REVIEWED_PRODUCTS, "reviews_count"),
    "customer_top10_by_spending": (customer_sql.TOP_SPENDERS, "total_revenue"),
    "customer_distribution_by_country": (
        customer_sql.PURCHASES_BY_COUNTRY,
        "customers_count",
    ),
    "customer_avg_check": (customer_sql.AVERAGE_CHECKS, "avg_check"),
    "time_monthly_yearly_trends": (period_sql.MONTHLY_REVENUE, "revenue"),
    "time_revenue_period_comparison": (
        period_sql.MONTH_OVER_MONTH,
        "revenue_growth_pct",
    ),
    "time_avg_order_by_month": (period_sql.AVERAGE_ORDER_BY_MONTH, "avg_order_amount"),
    "store_top5_by_revenue": (store_sql.TOP_STORES, "total_revenue"),
    "store_distribution_city_country": (store_sql.REVENUE_BY_LOCATION, "revenue"),
    "store_avg_check": (store_sql.AVERAGE_ORDER_VALUES, "avg_check"),
    "supplier_top5_by_revenue": (supplier_sql.TOP_SUPPLIERS, "total_revenue"),
    "supplier_avg_product_price": (supplier_sql.AVERAGE_PRICES, "avg_product_price"),
    "supplier_distribution_by_country": (supplier_sql.REVENUE_BY_COUNTRY, "revenue"),
    "quality_products_high_low_rating": (quality_sql.RATING_EXTREMES, "avg_rating"),
    "quality_rating_sales_correlation": (
        quality_sql.CORRELATION,
        "rating_sales_correlation",
    ),
    "quality_most_reviewed_products": (quality_sql.MOST_REVIEWED, "reviews_count"),
}

CONTROL_TOTALS = " UNION ALL ".join(f"""
    SELECT '{name}' AS mart_name, count(*) AS row_count, sum({column})::double AS control_total
    FROM ({query})
    """ for name, (query, column) in _CONTROL_TOTAL_SOURCES.items())
