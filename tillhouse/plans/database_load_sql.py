"""DuckDB SQL for a database's fact rows after all batches are loaded, omitting new fact ids."""

from tillhouse.functions.rules_sql import STAGED_SALES
from tillhouse.plans.incremental_load_sql import ACCEPTED_RECORDS
from tillhouse.plans.merges_sql import (
    UPSERTED_CUSTOMERS,
    UPSERTED_PRODUCTS,
    UPSERTED_SELLERS,
)

FACTS_WITH_MEMBERS = f"""
WITH accepted AS ({ACCEPTED_RECORDS})
SELECT * FROM (
    WITH staged_batches AS (FROM accepted), facts AS (
        SELECT f.id AS stored_id, f.* EXCLUDE (id, store_id), s.name AS store_name
        FROM wh_fact f LEFT JOIN wh_store s ON s.id = f.store_id
        UNION ALL
        SELECT NULL, sale_date, sale_customer_id, sale_seller_id, sale_product_id, sale_quantity,
            sale_total_price, product_price, store_name
        FROM ({STAGED_SALES})
    )
    SELECT f.* EXCLUDE (store_name), p.name AS product_name, c.email AS customer_email,
        e.email AS seller_email, store_name
    FROM facts f
    LEFT JOIN ({UPSERTED_PRODUCTS}) p ON p.id = f.product_id
    LEFT JOIN ({UPSERTED_CUSTOMERS}) c ON c.id = f.customer_id
    LEFT JOIN ({UPSERTED_SELLERS}) e ON e.id = f.seller_id
)
"""
