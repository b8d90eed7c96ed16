"""DuckDB SQL for the product drill-downs."""

from tillhouse.functions.rules_sql import mean
from tillhouse.plans.merges_sql import STORED_PRODUCTS, UPSERTED_PRODUCTS

PRODUCT_CATALOG = STORED_PRODUCTS

CLEARANCE_LIST = """
SELECT id, name, expiry_date, quantity FROM wh_product
WHERE quantity > 0 AND expiry_date IS NOT NULL ORDER BY expiry_date, quantity DESC, id
"""

EXPIRING_STOCK = f"""
SELECT year(expiry_date)::int AS expiry_year, month(expiry_date)::int AS expiry_month,
    count(*) AS products_count, sum(quantity)::bigint AS units
FROM ({CLEARANCE_LIST}) GROUP BY ALL
"""

CURRENT_STOCK = f"SELECT id, quantity FROM ({UPSERTED_PRODUCTS})"

BRAND_RATINGS = """
SELECT l.name AS product_brand, avg(rating) AS avg_rating
FROM wh_product p JOIN wh_lookup l ON l.id = p.brand_id GROUP BY ALL
"""

LAST_SALES = """
SELECT product_id, max(sale_date) AS last_sale_date, max(unit_price) AS highest_price
FROM wh_fact GROUP BY ALL
"""

PRICE_COVERAGE = """
SELECT product_id, count(*) AS orders_count, count(unit_price) AS priced_orders
FROM wh_fact GROUP BY ALL
"""

REALISED_PRICES = f"""
SELECT product_id, {mean("total_price", per="sum(quantity)")} AS revenue_per_unit
FROM wh_fact GROUP BY ALL HAVING sum(quantity) > 0
"""
