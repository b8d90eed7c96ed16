"""DuckDB SQL equivalents of the sale-level drilldowns."""

from tillhouse.functions.rules_sql import correlation_sql

LARGEST_SALES = "SELECT * FROM wh_fact ORDER BY total_price DESC, id LIMIT 10"

IRREGULAR_SALES = """
SELECT * FROM wh_fact
WHERE unit_price IS NULL OR quantity = 0 OR sign(quantity) <> sign(total_price)
"""

SALES_LEDGER = """
SELECT id, sale_date, 'sale' AS kind, total_price AS received, NULL AS refunded
FROM wh_fact WHERE total_price >= 0
UNION ALL
SELECT id, sale_date, 'refund', NULL, abs(total_price) FROM wh_fact WHERE total_price < 0
"""

DISCOUNTED_SALES = """
SELECT id, total_price, (listed - total_price)::decimal(26,2) AS discount,
    (listed - total_price) / nullif(listed, 0) AS discount_share
FROM (SELECT *, quantity * unit_price::decimal(26,2) AS listed FROM wh_fact)
WHERE listed <> total_price
"""

DEDUPLICATED_SALES = "SELECT DISTINCT * EXCLUDE (id) FROM wh_fact"

FIRST_PURCHASES = """
SELECT customer_id, sale_date, id, store_id, product_id, total_price FROM wh_fact
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sale_date, id) = 1
"""

PRICE_QUANTITY_CORRELATION = f"""
SELECT {correlation_sql("unit_price", "quantity")} AS price_quantity_correlation
FROM wh_fact WHERE unit_price IS NOT NULL
"""
