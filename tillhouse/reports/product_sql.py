"""The product reports in DuckDB SQL."""

from tillhouse.functions.rules_sql import asc_nulls_first_sql, total
from tillhouse.reports.wide_sql import WIDE_SALES

_DISPLAY_COLUMNS = [
    f"product_{name}" for name in "name category brand color size material".split()
]
SHOWN = ", ".join(_DISPLAY_COLUMNS)
BY_SHOWN = asc_nulls_first_sql(*_DISPLAY_COLUMNS)

SOLD_PRODUCTS = f"""
SELECT product_id, {SHOWN}, product_rating AS rating, product_reviews AS reviews,
    count(*) AS orders_count, sum(quantity)::bigint AS total_quantity_sold,
    {total("total_price")} AS total_revenue
FROM ({WIDE_SALES}) WHERE product_id IS NOT NULL GROUP BY ALL
"""

BEST_SELLERS = f"""
SELECT {SHOWN}, total_quantity_sold FROM ({SOLD_PRODUCTS})
ORDER BY total_quantity_sold DESC, total_revenue DESC, {BY_SHOWN} LIMIT 10
"""

REVENUE_BY_CATEGORY = f"""
SELECT product_category, {total("total_price")} AS category_revenue
FROM ({WIDE_SALES}) WHERE product_category IS NOT NULL GROUP BY ALL
"""

REVIEWED_PRODUCTS = f"""
SELECT {SHOWN}, rating::double AS avg_rating, reviews::bigint AS reviews_count
FROM ({SOLD_PRODUCTS})
"""

PRODUCT_THEME = f"""
SELECT product_id, product_name, product_category, rating, reviews, orders_count,
    total_quantity_sold, total_revenue, category_revenue,
    row_number() OVER (ORDER BY total_quantity_sold DESC, total_revenue DESC, product_id) sales_rank
FROM ({SOLD_PRODUCTS}) LEFT JOIN ({REVENUE_BY_CATEGORY}) USING (product_category)
"""
