"""The supplier reports in DuckDB SQL."""

from tillhouse.functions.rules_sql import mean, total
from tillhouse.reports.wide_sql import WIDE_SALES

_SUPPLIER_TOTALS = f"""
SELECT supplier_id, supplier_name, supplier_country, count(DISTINCT product_id) AS products_sold,
    {total("total_price")} AS total_revenue, {mean("unit_price")} AS avg_product_price
FROM ({WIDE_SALES}) WHERE supplier_id IS NOT NULL GROUP BY ALL
"""

TOP_SUPPLIERS = f"""
SELECT supplier_name, total_revenue FROM ({_SUPPLIER_TOTALS})
ORDER BY total_revenue DESC, supplier_name LIMIT 5
"""

AVERAGE_PRICES = f"SELECT supplier_name, avg_product_price FROM ({_SUPPLIER_TOTALS})"

REVENUE_BY_COUNTRY = f"""
SELECT supplier_country, {total("total_revenue")} AS revenue FROM ({_SUPPLIER_TOTALS}) GROUP BY ALL
"""

SUPPLIER_REPORT = f"""
SELECT *, (sum(total_revenue) OVER (PARTITION BY supplier_country))::decimal(18,2) country_revenue,
    row_number() OVER (ORDER BY total_revenue DESC, supplier_id) AS revenue_rank
FROM ({_SUPPLIER_TOTALS})
"""
