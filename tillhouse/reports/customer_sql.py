"""The customer reports in DuckDB SQL."""

from tillhouse.functions.rules_sql import mean, total
from tillhouse.reports.wide_sql import WIDE_SALES

_BUYERS = f"""
SELECT customer_id, concat_ws(' ', customer_first_name, customer_last_name) AS customer_full_name,
    customer_country, count(*) AS orders_count, {total("total_price")} AS total_revenue,
    {mean("total_price")} AS avg_check
FROM ({WIDE_SALES}) GROUP BY ALL
"""

TOP_SPENDERS = f"""
SELECT customer_full_name, total_revenue FROM ({_BUYERS})
ORDER BY total_revenue DESC, customer_full_name LIMIT 10
"""

PURCHASES_BY_COUNTRY = f"""
SELECT customer_country, count(*) AS customers_count FROM ({WIDE_SALES}) GROUP BY ALL
"""

BUYERS_BY_COUNTRY = f"""
SELECT customer_country, count(DISTINCT customer_id) AS customers_count
FROM ({WIDE_SALES}) GROUP BY ALL
"""

AVERAGE_CHECKS = f"SELECT customer_full_name, avg_check FROM ({_BUYERS})"

CUSTOMER_THEME = f"""
SELECT *, count(*) OVER (PARTITION BY customer_country) AS country_customers,
    row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS spending_rank
FROM ({_BUYERS})
"""
