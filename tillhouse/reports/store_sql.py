"""The store reports in DuckDB SQL."""

from tillhouse.functions.rules_sql import mean, total
from tillhouse.reports.wide_sql import WIDE_SALES

_STORE_TOTALS = f"""
SELECT store_id, store_name, store_city, store_country, count(*) AS orders_count,
    {total("total_price")} AS total_revenue, {mean("total_price")} AS avg_check
FROM ({WIDE_SALES}) GROUP BY ALL
"""

TOP_STORES = f"""
SELECT store_name, total_revenue FROM ({_STORE_TOTALS})
ORDER BY total_revenue DESC, store_name NULLS FIRST LIMIT 5
"""

REVENUE_BY_LOCATION = f"""
SELECT store_country, store_city, {total("total_price")} AS revenue FROM ({WIDE_SALES}) GROUP BY ALL
"""

AVERAGE_ORDER_VALUES = f"SELECT store_name, avg_check FROM ({_STORE_TOTALS})"

STORE_REPORT = f"""
SELECT *,
    (sum(total_revenue) OVER (PARTITION BY store_country, store_city))::decimal(18,2) city_revenue,
    (sum(total_revenue) OVER (PARTITION BY store_country))::decimal(18,2) AS country_revenue,
    row_number() OVER (ORDER BY total_revenue DESC, store_id) AS revenue_rank
FROM ({_STORE_TOTALS})
"""
