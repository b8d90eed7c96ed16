"""DuckDB reference query for the actual and prior-year revenue used to evaluate the forecast."""

from tillhouse.functions.rules_sql import total
from tillhouse.reports.wide_sql import WIDE_SALES

TEST_MONTH_REVENUE = f"""
WITH sales AS (
    SELECT product_category, date_trunc('month', sale_date) AS sold, total_price FROM ({WIDE_SALES})
), tested AS (
    SELECT product_category, (SELECT max(sold) FROM sales) - to_months(unnest(range(6))::int) AS due
    FROM (
        SELECT DISTINCT product_category FROM sales
        WHERE sold <= (SELECT max(sold) FROM sales) - INTERVAL 6 MONTH
    )
)
SELECT product_category, year(due)::int AS sales_year, month(due)::int AS sales_month,
    {total("if(sold = due, total_price, 0)")} AS actual_revenue,
    {total("if(sold = due - INTERVAL 1 YEAR, total_price, 0)")} AS last_year_revenue
FROM tested JOIN sales USING (product_category) GROUP BY ALL
"""
