"""DuckDB SQL for the refreshed reports, fully recomputed from all sales."""

from tillhouse.functions.rules_sql import STAGED_SALES, asc_nulls_first_sql, total

MONTHLY_REVENUE_CHANGES = f"""
WITH sales (batch_no, sales_year, sales_month, amount) AS (
    SELECT batch_no, year(sale_date)::int, month(sale_date)::int, sale_total_price
    FROM ({STAGED_SALES})
    UNION ALL
    SELECT NULL, year(sale_date)::int, month(sale_date)::int, total_price FROM wh_fact
)
SELECT batch_no, sales_year, sales_month, count(*) AS sales_added,
    {total("amount")} AS revenue_added,
    (sum(sum(amount)) OVER (PARTITION BY sales_year, sales_month ORDER BY batch_no NULLS FIRST)
    )::decimal(18,2) AS revenue
FROM sales GROUP BY batch_no, sales_year, sales_month QUALIFY batch_no IS NOT NULL
"""

CATEGORY_REVENUE_CHANGE = f"""
WITH stored_as AS (SELECT p.id, l.name FROM wh_product p JOIN wh_lookup l ON l.id = p.category_id),
delivered_as AS (
    SELECT sale_product_id, product_category AS name FROM staged_batches
    QUALIFY 1 = row_number() OVER (PARTITION BY sale_product_id
        ORDER BY batch_no DESC, {asc_nulls_first_sql("id", "product_name", "product_category")})
), sales AS (
    SELECT product_id, total_price FROM wh_fact
    UNION ALL SELECT sale_product_id, sale_total_price FROM ({STAGED_SALES})
), sides (product_category, earlier, later) AS (
    SELECT s.name, total_price, 0 FROM wh_fact JOIN stored_as s ON s.id = product_id
    UNION ALL
    SELECT if(d.sale_product_id IS NULL, s.name, d.name), 0, total_price
    FROM sales
    LEFT JOIN stored_as s ON s.id = product_id
    LEFT JOIN delivered_as d ON d.sale_product_id = product_id
)
SELECT product_category, {total("earlier")} AS revenue_before, {total("later")} AS revenue_after
FROM sides WHERE product_category IS NOT NULL GROUP BY ALL
"""
