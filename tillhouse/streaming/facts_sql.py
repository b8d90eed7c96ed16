"""DuckDB SQL equivalent of the streaming fact load, with store IDs ranked by natural key."""

from tillhouse.functions.rules_sql import STAGED_SALES

DELIVERED_FACTS = f"""
SELECT batch_no, sale_date, sale_customer_id AS customer_id, sale_seller_id AS seller_id,
    sale_product_id AS product_id,
    dense_rank() OVER (
        ORDER BY store_name, store_location, store_city, store_state, store_country
    ) AS store_id,
    sale_quantity AS quantity, sale_total_price AS total_price, product_price AS unit_price
FROM ({STAGED_SALES})
"""
