"""The time reports in DuckDB SQL."""

from tillhouse.functions.rules_sql import growth_pct_sql, mean, total

_MONTHS = f"""
SELECT year(sale_date)::int AS sales_year, month(sale_date)::int AS sales_month,
    count(*) AS orders_count, sum(quantity)::bigint AS items_sold,
    {total("total_price")} AS revenue, {mean("total_price")} AS avg_order_amount
FROM wh_fact GROUP BY ALL
"""

MONTHLY_REVENUE = f"SELECT sales_year, sales_month, revenue FROM ({_MONTHS})"

YEARLY_REVENUE = f"""
SELECT year(sale_date)::int AS sales_year, {total("total_price")} AS revenue
FROM wh_fact GROUP BY ALL
"""

MONTH_OVER_MONTH = f"""
SELECT sales_year, sales_month, revenue AS period_revenue, earlier AS prev_period_revenue,
    (revenue - coalesce(earlier, 0))::decimal(18,2) AS revenue_diff,
    {growth_pct_sql("revenue", "earlier")} AS revenue_growth_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY sales_year, sales_month) AS earlier FROM ({_MONTHS}))
"""

AVERAGE_ORDER_BY_MONTH = f"""
SELECT month(sale_date)::int AS sales_month, {mean("total_price")} AS avg_order_amount
FROM wh_fact GROUP BY ALL
"""

TIME_THEME = f"""
SELECT m.*, y.revenue AS year_revenue, m.revenue / nullif(y.revenue, 0) AS year_share,
    e.revenue AS last_year_revenue, {growth_pct_sql("m.revenue", "e.revenue")} AS yearly_growth_pct
FROM ({_MONTHS}) m
JOIN ({YEARLY_REVENUE}) y ON y.sales_year = m.sales_year
LEFT JOIN ({_MONTHS}) e ON e.sales_year = m.sales_year - 1 AND e.sales_month = m.sales_month
"""
