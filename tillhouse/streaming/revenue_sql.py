"""Batch equivalents of the streaming revenue tables in DuckDB SQL."""

from tillhouse.functions.rules_sql import STAGED_SALES, total

MONTHLY_SALES = f"""
SELECT year(sale_date)::int AS sales_year, month(sale_date)::int AS sales_month,
    count(*) AS orders_count, sum(sale_quantity)::bigint AS items_sold,
    {total("sale_total_price")} AS revenue
FROM ({STAGED_SALES}) GROUP BY ALL
"""

DAILY_SALES_BY_COUNTRY = f"""
SELECT sale_date, coalesce(n.name, 'Unknown') AS customer_country, count(*) AS orders_count,
    {total("sale_total_price")} AS revenue, max(received_at::date - sale_date)::int max_delay_days
FROM ({STAGED_SALES}) s
LEFT JOIN wh_customer c ON c.id = s.sale_customer_id LEFT JOIN wh_country n ON n.id = c.country_id
GROUP BY 1, 2
"""
