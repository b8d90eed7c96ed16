"""DuckDB SQL for the additional revenue breakdowns."""

from tillhouse.functions.rules_sql import growth_pct_sql, total
from tillhouse.reports.period_sql import MONTHLY_REVENUE, YEARLY_REVENUE
from tillhouse.reports.wide_sql import WIDE_SALES

_REVENUE = f"{total('total_price')} AS revenue"

REVENUE_BY_BRAND = f"""
SELECT product_brand, {_REVENUE} FROM ({WIDE_SALES}) WHERE product_brand IS NOT NULL GROUP BY ALL
"""

STORE_ASSORTMENTS = f"""
SELECT store_id, product_id, sum(quantity)::bigint AS units, {_REVENUE} FROM wh_fact GROUP BY ALL
"""

CROSS_BORDER_REVENUE = f"""
SELECT customer_country, store_country, supplier_country, {_REVENUE}
FROM ({WIDE_SALES}) GROUP BY ALL
"""

SELLER_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY revenue DESC, seller_id) AS revenue_rank
FROM (SELECT seller_id, {_REVENUE} FROM wh_fact GROUP BY ALL)
"""

STORE_TRENDS = f"""
SELECT *, lag(revenue) OVER (PARTITION BY store_id ORDER BY sales_year, sales_month) AS prev_revenue
FROM (
    SELECT store_id, year(sale_date)::int AS sales_year, month(sale_date)::int AS sales_month,
        {_REVENUE}
    FROM wh_fact GROUP BY ALL
)
"""

YEARLY_GROWTH = f"""
SELECT sales_year, revenue, {growth_pct_sql("revenue", "earlier")} AS growth_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY sales_year) AS earlier FROM ({YEARLY_REVENUE}))
"""

BEST_AND_WORST_MONTH = f"""
SELECT * FROM ({MONTHLY_REVENUE})
QUALIFY 1 IN (
    row_number() OVER (ORDER BY revenue DESC, sales_year, sales_month),
    row_number() OVER (ORDER BY revenue, sales_year, sales_month)
)
"""
